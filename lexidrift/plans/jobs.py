"""One job per report: each takes a Spark session and the folder holding the
input tables, and returns a DataFrame.

Jobs that store results write under the shared folder named by
``spark.checkpoint.dir`` (a fresh sub-folder per run) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexidrift.config import DEFAULT, Thresholds
from lexidrift.functions.tags import pos_class
from lexidrift.operators import approx as A
from lexidrift.operators import clean as C
from lexidrift.operators import dictionaries as D
from lexidrift.operators import entities as E
from lexidrift.operators import names as N
from lexidrift.operators import scoring as S
from lexidrift.operators import tagging as G
from lexidrift.operators import tokens as T
from lexidrift.plans import monthly as M
from lexidrift.plans.corpus import Corpus
from lexidrift.session import new_run_dir, stored, stored_in_buckets
from lexidrift.sources import feed as FD
from lexidrift.sources import posts as P
from lexidrift.sources import resources as R
from lexidrift.sources import writers as W
from lexidrift.sources.tables import read_posts_table, read_table


def _corpus(spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT) -> Corpus:
    return Corpus.load(spark, data_dir, thresholds)


def _clean_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """The corpus whose tokens come from cleaned text, for jobs that go from raw posts to results."""
    return Corpus.load(spark, data_dir, clean=True)


def _normalized(c: Corpus) -> DataFrame:
    """Normalised text of current posts, with their period."""
    return c.dated.select("post_id", "period", *[e.alias(n) for n, e in C.normalized_columns().items()])


# Posts and the feed ---------------------------------------------------------

def deduplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every post, with copy and version counts."""
    return P.deduplicate_posts(read_posts_table(spark, data_dir))


def parse_post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC timestamp and monthly period of every current post."""
    return P.parse_post_dates(_corpus(spark, data_dir).current)


def filter_month(spark: SparkSession, data_dir: str, month: int = 2, year: int | None = None) -> DataFrame:
    """Current posts written in one calendar month (February by default)."""
    return P.filter_month(_corpus(spark, data_dir).dated, month, year)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line parsed with the six-field post schema; bad lines in ``corrupt``."""
    return FD.read_posts(read_table(spark, data_dir, "post_feed"))


def ingest_post_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed records, written partitioned by period; invalid lines written to a quarantine table."""
    out = new_run_dir(spark, "ingest_post_feed")
    records, bad = FD.ingest_feed(read_table(spark, data_dir, "post_feed"))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    W.write_partitioned(records, f"{out}/posts", ["period"])
    return spark.read.parquet(f"{out}/posts").select(*FD.TYPED_COLUMNS)


def upsert_feed_into_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid feed records into the stored posts table by post id, in place and idempotently."""
    from lexidrift.sources.store import merge_into_posts_table, write_posts_table
    out = new_run_dir(spark, "posts_table")
    write_posts_table(P.deduplicate_posts(read_posts_table(spark, data_dir)), out)
    records, _ = FD.ingest_feed(read_table(spark, data_dir, "post_feed"))
    return merge_into_posts_table(spark, out, records)


def resume_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-by-batch feed ingest with durable commits; restartable at any point."""
    from lexidrift.sources.store import ingest_feed_batches
    out = new_run_dir(spark, "resume_feed_ingest")
    return ingest_feed_batches(read_table(spark, data_dir, "post_feed"), out)


# Resources -------------------------------------------------------------------

def read_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shipped word lists as one typed lookup table."""
    return R.read_word_lists(read_table(spark, data_dir, "resource_lines"))


def read_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sense lexicon, one row per word and sense rank, with a validity flag."""
    return R.read_senses(read_table(spark, data_dir, "senses"))


def build_base_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base sentiment per word and class, senses weighted by 1/rank."""
    return R.build_base_lexicon(R.read_senses(read_table(spark, data_dir, "senses")))


def lexicon_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many base entries lean positive, negative, are zero or balanced."""
    return D.lexicon_stats(build_base_lexicon(spark, data_dir))


def fit_tag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus word's most frequent part-of-speech tag."""
    return R.fit_tag_table(read_table(spark, data_dir, "tagged_corpus"))


def read_learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored learned lexicons, one score per period, method and word."""
    return R.read_learned_lexicon(read_table(spark, data_dir, "prior_lexicon"))


def build_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every typed resource table once and report their sizes."""
    res = R.Resources.load(spark, data_dir)
    lists = res.word_lists()
    tables = {name: lists.filter(F.col("list_name") == name)
              for name in ("slang", "contractions", "opposites", "stop_words", "dictionary")}
    tables["senses"] = res.sense_rows()
    tables["base_lexicon"] = R.build_base_lexicon(res.sense_rows())
    tables["tag_table"] = R.fit_tag_table(res.tagged_corpus)
    tables["index"] = res.word_index
    tables["exceptions"] = res.irregular_forms
    out = new_run_dir(spark, "resources")
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    counts = [spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("resource"), "n_rows") for name in tables]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# Cleaning ----------------------------------------------------------------------

def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, white-space-collapsed text of every current post."""
    return C.normalize_text(_corpus(spark, data_dir).current)


def strip_social_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text without @mentions and hash signs."""
    return C.strip_social_markup(C.normalize_text(_corpus(spark, data_dir).current))


def strip_social_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text without any token holding '@' or '#'."""
    return C.strip_social_tokens(C.normalize_text(_corpus(spark, data_dir).current))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence of current posts."""
    return C.extract_hashtags(_normalized(_corpus(spark, data_dir)))


def hashtag_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and posts of each hashtag per month."""
    return C.hashtag_monthly_counts(C.extract_hashtags(_normalized(_corpus(spark, data_dir))))


def strip_web_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text without HTML entities and URLs."""
    return C.strip_web_noise(C.normalize_text(_corpus(spark, data_dir).current))


def strip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text without free-standing numbers."""
    return C.strip_numbers(C.normalize_text(_corpus(spark, data_dir).current))


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text reduced to ASCII letters, digits and single spaces."""
    return C.strip_symbols(C.normalize_text(_corpus(spark, data_dir).current))


def expand_slang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slang tokens replaced by their expansions, with the hits."""
    c = _corpus(spark, data_dir)
    return C.expand_slang(C.normalize_text(c.current), c.resources.word_list("slang"))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contraction tokens replaced by their full forms."""
    c = _corpus(spark, data_dir)
    return C.expand_contractions(C.normalize_text(c.current), c.resources.word_list("contractions"))


def resolve_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """re-/pre- tokens joined or stripped against the dictionary."""
    c = _corpus(spark, data_dir)
    return C.resolve_prefixes(C.normalize_text(c.current), c.resources.word_list("dictionary"))


def collapse_elongation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elongated letters shortened against the dictionary."""
    c = _corpus(spark, data_dir)
    return C.collapse_elongation(C.normalize_text(c.current), c.resources.word_list("dictionary"))


def slang_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slang replacements per month in each of two passes."""
    c = _corpus(spark, data_dir)
    return C.slang_stats(_normalized(c), c.resources.word_list("slang"))


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-pass cleaning of current posts: clean text, hashtags and slang hits of each pass."""
    c = _corpus(spark, data_dir)
    r = c.resources
    return C.clean_posts(_normalized(c), r.word_list("slang"), r.word_list("contractions"), r.word_list("dictionary"))


# Token chain -------------------------------------------------------------------

def tag_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of current posts with Penn tag and coarse class."""
    return _corpus(spark, data_dir).tokens.select(*T.TOKEN_COLUMNS)


def dictionary_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: tokens, dictionary tokens and the language gate's reason."""
    return _corpus(spark, data_dir).gate.select("post_id", "period", "n_tokens", "n_dict", "reject_reason")


def filter_token_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of gated posts with at least three characters."""
    return _corpus(spark, data_dir).length_ok.select(*T.TOKEN_COLUMNS)


def filter_token_length_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of gated posts with three to eleven characters."""
    c = _corpus(spark, data_dir, Thresholds(max_word_length=11))
    return c.length_ok.select(*T.TOKEN_COLUMNS)


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each gated word per month."""
    return _corpus(spark, data_dir).frequencies


def prune_rare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gated token with its monthly count and whether it is kept."""
    return _corpus(spark, data_dir).pruned.select("post_id", "idx", "period", "word", "n_period", "kept")


def build_lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One base form per corpus word and class."""
    c = _corpus(spark, data_dir)
    return T.build_lemma_table(c.vocabulary, c.resources.lemmas(), c.resources.index())


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tokens with inflected verbs and plural nouns in base form."""
    return _corpus(spark, data_dir).lemmatized


def normalize_negators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatised tokens with none/no rewritten as not any."""
    return _corpus(spark, data_dir).negators


def apply_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens after binding each 'not' to its verb or adjective."""
    return _corpus(spark, data_dir).negated


def drop_bare_negators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negation output without the 'not's left unbound."""
    return T.drop_bare_negators(_corpus(spark, data_dir).negated)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final tokens: negation output without stop words."""
    return _corpus(spark, data_dir).final


def require_min_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's final token count and first rejection reason."""
    return _corpus(spark, data_dir).reasons.select("post_id", "period", "n_final", "reject_reason")


def preprocess_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts to final tokens and rejection reasons, one row per post with its token list."""
    c = _clean_corpus(spark, data_dir)
    toks = c.final.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "word", "tag", "pos_class", "negated"))).alias("tokens")
    )
    return c.reasons.join(toks, "post_id", "left").select(
        "post_id", "period", "gold", "reject_reason", "n_final",
        F.coalesce("tokens", F.array().cast(toks.schema["tokens"].dataType)).alias("tokens"),
    )


# Scoring and dictionaries ------------------------------------------------------

def score_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final token's lexicon score."""
    return _corpus(spark, data_dir).token_scores.select(
        "post_id", "idx", "word", "tag", "pos_class", "negated", "score")


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's mean lexicon score and label."""
    return _corpus(spark, data_dir).scored


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per month, given label and predicted label."""
    return D.confusion_matrix(_corpus(spark, data_dir).scored)


def drop_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted scored posts."""
    return D.drop_rejected(_corpus(spark, data_dir).scored)


def oov_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown final tokens of accepted posts with their post's labels."""
    return _corpus(spark, data_dir).oov


def lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored final tokens of accepted posts with their post's label."""
    c = _corpus(spark, data_dir)
    return D.lexicon_words(c.token_scores, c.scored)


def oov_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-level dictionaries of unknown words per month."""
    return _corpus(spark, data_dir).token_stats


def oov_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-level dictionaries of unknown words per month."""
    return _corpus(spark, data_dir).post_stats


def monthly_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four monthly dictionaries of unknown words, by label source and unit."""
    return _clean_corpus(spark, data_dir).dictionaries


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, label source and unit: total, positive and negative counts."""
    return _corpus(spark, data_dir).totals


def share_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon learned per month by class share."""
    return _corpus(spark, data_dir).share


def pmi_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon learned per month by PMI, scaled to [-1, 1]."""
    return _corpus(spark, data_dir).pmi


def score_posts_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts re-scored with the month's gold share lexicon blended in."""
    c = _corpus(spark, data_dir)
    return c.enriched(c.learned_from_share("gold"))


def rejection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per month and rejection reason."""
    return D.rejection_stats(_corpus(spark, data_dir).reasons)


def rank_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every word in its monthly post-level dictionary."""
    return D.rank_words(_corpus(spark, data_dir).post_stats)


def top_oov_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent unknown words of each monthly dictionary."""
    return D.top_oov_words(_corpus(spark, data_dir).post_stats, 20)


def lexicon_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of accepted posts' final text the lexicon covers, per month."""
    c = _corpus(spark, data_dir)
    return D.lexicon_coverage(c.token_scores, c.scored)


def accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and accuracy of the lexicon's labels per month and class."""
    return D.accuracy_by_month(_corpus(spark, data_dir).scored)


def polar_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final words per month in posts labelled positive or negative."""
    c = _corpus(spark, data_dir)
    return D.polar_word_frequencies(c.final, c.scored)


def word_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown words whose learned sentiment flips between consecutive months."""
    return D.word_drift_report(_corpus(spark, data_dir).share)


def emerging_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words frequent in a month that never occurred before."""
    return D.emerging_words(_corpus(spark, data_dir).frequencies)


def compare_base_and_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, posts by base label and enriched label."""
    c = _corpus(spark, data_dir)
    return D.compare_labels(c.scored, c.enriched(c.learned_from_share("gold")))


def prior_month_lexicon(c: Corpus, stored: DataFrame, method: str = "avg") -> DataFrame:
    """For each period, the lexicon learned one month earlier: this run's gold lexicon by ``method`` if
    that month has one, else the stored one of that month.  Keyed to the period it applies to."""
    learned = (c.share if method == "avg" else c.pmi).filter("label_source = 'gold'")
    own = learned.select(F.add_months("period", 1).alias("period"), "word", "score")
    covered = own.select("period").distinct()
    old = stored.filter(F.col("method") == method).select(F.add_months("period", 1).alias("period"), "word", "score")
    return own.unionByName(old.join(F.broadcast(covered), "period", "left_anti"))


def rescore_with_prior_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month re-scored with the lexicon of the month before; written partitioned by period."""
    c = _corpus(spark, data_dir)
    stored = R.read_learned_lexicon(read_table(spark, data_dir, "prior_lexicon"))
    scored = c.enriched(prior_month_lexicon(c, stored))
    out = new_run_dir(spark, "rescored_prior")
    W.write_partitioned(scored, out, ["period"])
    return spark.read.parquet(out).select(*S.SCORED_COLUMNS)


def evaluate_lexicon_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how often the base lexicon and the two lexicons learned one month earlier agree with the given labels."""
    c = _corpus(spark, data_dir)
    stored = R.read_learned_lexicon(read_table(spark, data_dir, "prior_lexicon"))
    labelled = {"base": c.scored, **{method: c.enriched(prior_month_lexicon(c, stored, method)) for method in ("avg", "pmi")}}
    return D.label_agreement(labelled)


def author_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's posts per month by predicted label."""
    c = _corpus(spark, data_dir)
    return D.author_sentiment(c.scored, c.dated)


def rescore_with_learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-score posts with the latest stored 'avg' lexicon of an earlier month; written by period."""
    c = _clean_corpus(spark, data_dir)
    stored = R.read_learned_lexicon(read_table(spark, data_dir, "prior_lexicon")).filter(F.col("method") == "avg")
    periods = c.dated.filter(F.col("period").isNotNull()).select("period").distinct()
    stored_periods = stored.select(F.col("period").alias("_lex_period")).distinct()
    # As-of pairing of each post period with the latest stored period before it.
    pairing = periods.join(F.broadcast(stored_periods), F.col("_lex_period") < F.col("period")).groupBy(
        "period").agg(F.max("_lex_period").alias("_lex_period"))
    learned = stored.join(F.broadcast(pairing), stored["period"] == pairing["_lex_period"]).select(
        pairing["period"], "word", "score")
    scored = c.enriched(learned)
    out = new_run_dir(spark, "rescored_learned")
    W.write_partitioned(scored.select("post_id", "period", "gold", "reject_reason", "pred", "score"), out, ["period"])
    return spark.read.parquet(out)


def sentiment_bearing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown words naming a gazetteer entity, with post counts and learned score."""
    c = _corpus(spark, data_dir)
    g = E.normalize_gazetteer(c.resources.gazetteer).filter(F.col("n_words") == 1).select(
        F.col("phrase").alias("word"), "entity_class")
    stats = c.post_stats.filter(F.col("label_source") == "gold")
    share = c.learned_from_share("gold")
    return stats.join(F.broadcast(g), "word").join(share, ["period", "word"], "left").select(
        "period", "word", "entity_class", "n_total", "n_pos", "n_neg", "score")


def self_training_lexicon(spark: SparkSession, data_dir: str, max_rounds: int = 10) -> DataFrame:
    """Alternate learning a share lexicon from predicted labels and re-scoring, until labels settle.

    Each round's labels are stored in the shared folder, so the plan does not
    grow with the rounds and a lost executor recomputes one round at most.
    Everything that the rounds join lies in buckets of post ids.
    """
    c = _corpus(spark, data_dir)
    reasons = c.scored.select("post_id", "period", "gold", "reject_reason")
    with_base = stored_in_buckets(S.base_scores(c.final, c.resources.base_lexicon(), c.corpus_lemmas).select(
        "post_id", "period", "word", "tag", "pos_class", "negated", "base"), "self_training/tokens", "post_id")
    initial = c.scored.select("post_id", "period", "gold", "pred")
    oov = c.oov.select("post_id", "period", "word", "tag", "gold")
    labels, rounds = initial, 0
    for r in range(1, max_rounds + 1):
        stats = D.oov_post_stats(oov.join(labels.select("post_id", "pred"), "post_id"))
        lex = stored(D.share_lexicon(stats.filter(F.col("label_source") == "pred"), c.t.min_each_class).select(
            "period", "word", "score"), "self_training/lexicon")
        tokens = S.blend_scores(with_base, lex, c.t.blend_alpha)
        new = stored_in_buckets(S.score_posts(reasons, tokens, c.t.score_decimals).select("post_id", "period", "gold", "pred"),
                                "self_training/labels", "post_id")
        changed = new.alias("n").join(labels.alias("o"), "post_id").filter(F.col("n.pred") != F.col("o.pred")).count()
        labels, rounds = new, r
        if changed == 0:
            break
    return initial.join(labels.select("post_id", F.col("pred").alias("pred_final")), "post_id").select(
        "post_id", "period", "gold", F.col("pred").alias("pred_initial"), "pred_final",
        F.lit(rounds).cast("int").alias("n_rounds"))


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named-entity class of every post token by longest gazetteer match."""
    c = _corpus(spark, data_dir)
    g = c.resources.gazetteer
    max_words = E.normalize_gazetteer(g).agg(F.max("n_words")).first()[0] or 1
    return E.tag_entities(c.tokens, g, int(max_words))


def _sentence_rows(spark: SparkSession, data_dir: str, is_test: bool) -> DataFrame:
    return read_table(spark, data_dir, "tagged_sentences").filter(F.col("is_test") == is_test)


def tag_pos_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-of-speech tags of post tokens, each chosen to suit the whole post."""
    words = _corpus(spark, data_dir).tokens.select("post_id", "idx", "word")
    tags = G.tag_sentences(words, G.fit_tagger(_sentence_rows(spark, data_dir, False)), "post_id", "idx", ("word",))
    return tags.select("*", pos_class(F.col("tag")).alias("pos_class"))


def compare_taggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out sentences tagged word by word and in context, by taggers that have not seen them."""
    plain = R.fit_tag_table(_sentence_rows(spark, data_dir, False).withColumn("word", G.plain_word(F.col("word"))))
    return G.compare_taggers(_sentence_rows(spark, data_dir, True), plain, G.fit_tagger(_sentence_rows(spark, data_dir, False)))


def tagger_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each tagger is right on held-out sentences, per true tag and overall."""
    return G.tagger_accuracy(compare_taggers(spark, data_dir), _sentence_rows(spark, data_dir, True))


def _longest_phrase(gazetteer: DataFrame) -> int:
    return E.normalize_gazetteer(gazetteer).agg(F.max("n_words")).first()[0] or 1


def find_unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in held-out sentences, also those that the gazetteer lacks; a third of its phrases is withheld to measure this."""
    known, _ = N.split_gazetteer(read_table(spark, data_dir, "gazetteer"))
    learn, rows = (_sentence_rows(spark, data_dir, is_test).select("sentence_id", "position", "word") for is_test in (False, True))
    return N.find_names(learn, rows, known, _longest_phrase(known))


def unlisted_names_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the withheld gazetteer phrases that are found in held-out sentences, per class and overall."""
    _, held_out = N.split_gazetteer(read_table(spark, data_dir, "gazetteer"))
    return N.names_found(find_unlisted_names(spark, data_dir), held_out, _longest_phrase(held_out))


# Written outputs -------------------------------------------------------------

def short_rows(c: Corpus) -> DataFrame:
    """``period, gold, pred, text`` of every scored post; text is its final words, negated ones as not_word."""
    word = F.when(F.col("negated"), F.concat(F.lit("not_"), F.col("word"))).otherwise(F.col("word"))
    toks = c.final.groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct("idx", word.alias("w")))).alias("_t"))
    return c.scored.join(toks, "post_id", "left").select(
        "period", "gold", "pred",
        F.coalesce(F.array_join(F.transform("_t", lambda x: x["w"]), " "), F.lit("")).alias("text"))


def write_scored_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short form of scored posts written as quoted CSV by month, read back."""
    return W.write_scored_short(short_rows(_corpus(spark, data_dir)), new_run_dir(spark, "scored_short"))


def long_rows(c: Corpus) -> DataFrame:
    """Every scored post with its labels, tagged text and word lists; words are written word_TAG.

    ``c`` must read cleaned text.  Each step's tokens are folded once per post, so no token table is joined with another.
    """
    tagged = F.concat_ws("_", "word", "tag")
    final = c.token_scores.groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct(
        "idx", F.when(F.col("negated"), F.concat(F.lit("not_"), tagged)).otherwise(tagged).alias("shown"),
        F.when(F.col("score").isNull(), tagged).alias("unknown")))).alias("_final"))
    rare = c.pruned.filter(~F.col("kept")).groupBy("post_id").agg(F.array_sort(F.collect_list(F.struct("idx", tagged.alias("shown")))).alias("_rare"))
    accepted, empty = F.col("reject_reason").isNull(), F.array().cast("array<string>")
    unknown = F.filter("_final.unknown", lambda w: w.isNotNull())
    return (c.scored.join(final, "post_id", "left").join(rare, "post_id", "left")
            .join(c.cleaned.select("post_id", "hashtags", "slang1", "slang2"), "post_id", "left").select(
                "post_id", "period", "gold", "pred", F.round("score", c.t.score_decimals).alias("score"), "reject_reason",
                F.coalesce(F.when(accepted, F.array_join("_final.shown", " ")), F.lit("")).alias("text"),
                F.coalesce(F.when(accepted, unknown), empty).alias("oov_words"),
                *[F.coalesce(name, empty).alias(name) for name in ("hashtags", "slang1", "slang2")],
                F.coalesce("_rare.shown", empty).alias("rare_words")))


def write_scored_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of scored posts, from raw text to labels and word lists, written as quoted CSV by month, read back."""
    return W.write_scored_long(long_rows(_clean_corpus(spark, data_dir)), new_run_dir(spark, "scored_long"))


def write_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dictionaries and monthly hashtag counts written partitioned; dictionaries read back."""
    c = _corpus(spark, data_dir)
    out = new_run_dir(spark, "dictionaries")
    W.write_partitioned(c.dictionaries, f"{out}/dictionaries", ["period", "label_source", "unit"])
    W.write_partitioned(C.hashtag_monthly_counts(C.extract_hashtags(_normalized(c))), f"{out}/hashtags", ["period"])
    back = spark.read.parquet(f"{out}/dictionaries")
    return back.select("period", "label_source", "unit", *D.STATS_COLUMNS[2:])


def write_learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and PMI lexicons written as tab-separated files and read back."""
    c = _corpus(spark, data_dir)
    out = new_run_dir(spark, "learned_lexicon")
    W.write_learned_lexicons(c.share, c.pmi, out)
    return W.read_learned_files(spark, out)


def export_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of accepted posts written as text, one line per occurrence, by month; read back."""
    c = _clean_corpus(spark, data_dir)
    accepted = c.scored.filter(F.col("reject_reason").isNull()).select("post_id")
    tags = C.extract_hashtags(_normalized(c)).join(accepted, "post_id", "left_semi")
    out = new_run_dir(spark, "hashtags")
    W.write_partitioned(tags.select("period", "hashtag"), out, ["period"], fmt="text")
    return spark.read.schema("value string, period date").text(out).select(
        "period", F.col("value").alias("hashtag"))


def generate_share_lexicon_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts to a share lexicon file per month and label source, read back."""
    c = _clean_corpus(spark, data_dir)
    out = new_run_dir(spark, "share_lexicon")
    W.write_learned_lexicons(c.share, c.pmi.limit(0), out)
    return W.read_learned_files(spark, out).filter(F.col("method") == "avg")


def generate_pmi_lexicon_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posts to a PMI lexicon file per month and label source, read back."""
    c = _clean_corpus(spark, data_dir)
    out = new_run_dir(spark, "pmi_lexicon")
    W.write_learned_lexicons(c.share.limit(0), c.pmi, out)
    return W.read_learned_files(spark, out).filter(F.col("method") == "pmi")


def score_and_export_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post, write scored posts with reasons and the confusion matrix by month; read back."""
    c = _clean_corpus(spark, data_dir)
    out = new_run_dir(spark, "scored")
    W.write_partitioned(c.scored, f"{out}/posts", ["period"])
    W.write_partitioned(D.confusion_matrix(spark.read.parquet(f"{out}/posts")), f"{out}/confusion", ["period"])
    return spark.read.parquet(f"{out}/posts").select(*S.SCORED_COLUMNS)


def _posts_before_and_after_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current posts, and the same with the feed merged into them; stored, as every later step reads one or both."""
    before = stored(P.deduplicate_posts(read_posts_table(spark, data_dir)).drop("n_copies", "n_versions"), "posts_before")
    records, _ = FD.ingest_feed(read_table(spark, data_dir, "post_feed"))
    after = FD.upsert_posts(before, records).withColumnRenamed("arrived_at", "ingested_at").drop("source", "changed")
    return before, stored(after, "posts_after")


def refresh_touched_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute post-level dictionaries only for months whose posts a feed merge changed."""
    from lexidrift.sources.store import touched_periods
    res = R.Resources.load(spark, data_dir)
    before, after = _posts_before_and_after_feed(spark, data_dir)
    out = new_run_dir(spark, "post_dictionaries")
    W.write_partitioned(Corpus(before, res, deduplicated=True).post_stats, out, ["period"])
    touched = stored(touched_periods(before, after), "touched_periods")
    in_touched = P.with_period(after).join(F.broadcast(touched), "period", "left_semi").drop("ts", "period")
    fresh = Corpus(in_touched, res, deduplicated=True).post_stats
    W.replace_periods(fresh, touched, out)
    return spark.read.parquet(out).join(F.broadcast(touched), "period", "left_semi").select(*D.STATS_COLUMNS)


def update_monthly_outputs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store all monthly outputs of the current posts, merge the feed, and redo only the months that it changed.

    Returns the stored word dictionaries of all months.  A run with the ``out`` folder of an earlier one goes on from there.
    """
    resources = R.Resources.load(spark, data_dir)
    before, after = _posts_before_and_after_feed(spark, data_dir)
    outputs = M.monthly_outputs(spark, out or new_run_dir(spark, "monthly_outputs"))
    if not outputs.parts():
        M.store_all_months(before, resources, outputs)
    M.update_months(before, after, resources, outputs)
    return outputs.read("dictionaries").select(*M.DICTIONARY_COLUMNS)


# Large-vocabulary counting ----------------------------------------------------

def approx_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of frequent words per month."""
    return A.approx_word_frequencies(_corpus(spark, data_dir).frequencies)


def approx_distinct_authors_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per frequent word and month."""
    c = _corpus(spark, data_dir)
    toks = c.length_ok.join(c.current.select("post_id", "author"), "post_id")
    return A.approx_distinct_authors(toks, c.frequencies)


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most used hashtags per month."""
    return A.approx_top_hashtags(hashtag_monthly_counts(spark, data_dir))
