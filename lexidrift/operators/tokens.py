"""The token chain: tagging, the dictionary gate, length and frequency filters,
base forms, negation and stop words, and the rejection reason of every post.

All steps work on a long table with one row per token, keyed by ``(post_id, idx)``.
Joins with word tables broadcast them if they are small; per-post windows and
aggregates shuffle by ``post_id`` where a stored stage has lost that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.functions.tags import DEFAULT_TAG, INFLECTED_TAGS, pos_class
from lexidrift.functions.text import tokenize

TOKEN_COLUMNS = ["post_id", "period", "gold", "idx", "word", "tag", "pos_class"]
NEGATED_COLUMNS = ["post_id", "idx", "period", "gold", "word", "tag", "pos_class", "negated"]

# Reasons a post is rejected, in the order they are tested.
REASON_BLANK = "blank"
REASON_NOT_IN_DICTIONARY = "not_in_dictionary"
REASON_ONLY_SHORT_WORDS = "only_short_words"
REASON_ONLY_RARE_WORDS = "only_rare_words"
REASON_ONLY_STOP_WORDS = "only_stop_words"
REASON_TOO_FEW_TOKENS = "too_few_tokens"


def _by_post():
    return Window.partitionBy("post_id").orderBy("idx")


def tag_pos(dated: DataFrame, tag_table: DataFrame) -> DataFrame:
    """Word tokens of dated posts, each with a Penn tag (tag table, else NN) and its class.

    Words are the maximal runs of a-z, 0-9 and apostrophe of the lower-cased
    text; ``idx`` is the word's position from 0.
    """
    words = dated.filter(F.col("period").isNotNull() & F.col("text").isNotNull()).select(
        "post_id", "period", "gold", F.posexplode(tokenize(F.col("text"))).alias("idx", "word")
    )
    tagged = words.join(tag_table.select("word", F.col("tag").alias("_tag")), "word", "left")
    tag = F.coalesce(F.col("_tag"), F.lit(DEFAULT_TAG))
    return tagged.select(
        "post_id", "period", "gold", F.col("idx").cast("int").alias("idx"), "word",
        tag.alias("tag"), pos_class(tag).alias("pos_class"),
    )


def dictionary_gate(dated: DataFrame, tokens: DataFrame, dictionary: DataFrame,
                    min_hits: int = 2) -> DataFrame:
    """Per dated post: token count, dictionary-token count and the gate's reject reason.

    ``blank`` when the post has no token, ``not_in_dictionary`` when fewer than
    ``min_hits`` tokens are dictionary words (repeats counted).
    """
    flagged = tokens.join(dictionary.select("word", F.lit(1).alias("_in_dict")), "word", "left")
    per_post = flagged.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("_in_dict").alias("_d")
    )
    posts = dated.filter(F.col("period").isNotNull()).select("post_id", "period", "gold")
    gate = posts.join(per_post, "post_id", "left").select(
        "post_id", "period", "gold",
        F.coalesce("_n", F.lit(0)).cast("int").alias("n_tokens"),
        F.coalesce("_d", F.lit(0)).cast("int").alias("n_dict"),
    )
    reason = (
        F.when(F.col("n_tokens") == 0, F.lit(REASON_BLANK))
        .when(F.col("n_dict") < min_hits, F.lit(REASON_NOT_IN_DICTIONARY))
    )
    return gate.withColumn("reject_reason", reason)


def filter_token_length(tokens: DataFrame, gate: DataFrame, min_len: int = 3,
                        max_len: int | None = None) -> DataFrame:
    """Tokens of posts that passed the gate whose word has ``min_len`` (to ``max_len``) characters."""
    passed = gate.filter(F.col("reject_reason").isNull()).select("post_id")
    cond = F.length("word") >= min_len
    if max_len is not None:
        cond = cond & (F.length("word") <= max_len)
    return tokens.join(passed, "post_id", "left_semi").filter(cond)


def word_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences of each word per period, ignoring tag and negation (map-side combined)."""
    return tokens.groupBy("period", "word").agg(F.count(F.lit(1)).alias("n"))


def prune_rare_words(tokens: DataFrame, frequencies: DataFrame, min_count: int = 11) -> DataFrame:
    """Every token with its word's count in its period and whether it is frequent enough to keep.

    The frequency table grows with the vocabulary, so no broadcast is forced.
    Pass one that is persisted or stored: an aggregate between the shuffle and the
    join would keep adaptive execution from splitting hot words.
    """
    counts = frequencies.select("period", "word", F.col("n").alias("n_period"))
    return tokens.join(counts, ["period", "word"], "inner").withColumn(
        "kept", F.col("n_period") >= min_count
    )


def vocabulary(tokens: DataFrame) -> DataFrame:
    """Distinct ``(word, pos_class)`` of tokens in a lexicon class (a, n, r, v)."""
    return tokens.filter(F.col("pos_class").isin("a", "n", "r", "v")).select("word", "pos_class").distinct()


def build_lemma_table(vocab: DataFrame, lookup: DataFrame, word_index: DataFrame) -> DataFrame:
    """One base form per corpus ``(word, pos_class)``: irregular form, suffix rule, index word or itself."""
    in_index = word_index.select("word", "pos_class", F.lit(True).alias("_in_index"))
    joined = vocab.join(lookup, ["word", "pos_class"], "left").join(in_index, ["word", "pos_class"], "left")
    return joined.select(
        "word", "pos_class",
        F.coalesce("lemma", "word").alias("lemma"),
        F.coalesce("source", F.when(F.col("_in_index"), "index"), F.lit("none")).alias("source"),
    )


def corpus_lemmas(vocab: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows of the lemma table whose lemma differs from the word, for the corpus vocabulary.

    The corpus vocabulary is streamed against the broadcast lookup, so the
    result is bounded by the lookup's size.
    """
    return vocab.join(lookup, ["word", "pos_class"], "inner").select("word", "pos_class", "lemma")


def lemmatize(pruned: DataFrame, lookup: DataFrame, min_len: int = 3) -> DataFrame:
    """Kept tokens, with inflected verbs and plural nouns replaced by their base form.

    Tokens left shorter than ``min_len`` are dropped; ``original`` keeps the
    word before.
    """
    kept = pruned.filter("kept")
    joined = kept.join(lookup.select("word", "pos_class", "lemma"), ["word", "pos_class"], "left")
    word = F.when(F.col("tag").isin(*INFLECTED_TAGS), F.coalesce("lemma", "word")).otherwise(F.col("word"))
    return joined.select(
        "post_id", "idx", "period", "gold", word.alias("word"), F.col("word").alias("original"),
        "tag", "pos_class",
    ).filter(F.length("word") >= min_len)


def normalize_negators(tokens: DataFrame) -> DataFrame:
    """Rewrite 'none of', 'none' and 'no' as the two tokens not/RB any/DT; renumber ``idx``."""
    w = _by_post()
    is_neg = F.col("word").isin("none", "no")
    dropped = (F.col("word") == "of") & F.coalesce(F.lag("word").over(w) == "none", F.lit(False))
    width = F.when(F.col("_drop"), 0).when(is_neg, 2).otherwise(1)
    # How many tokens stand before this one afterwards: both windows share one sort.
    before = F.coalesce(F.sum(width).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = tokens.withColumn("_drop", dropped).withColumn("_start", before).filter(~F.col("_drop"))

    def part(sub, word, tag, cls):
        return F.struct(F.lit(sub).alias("sub"), word.alias("word"), tag.alias("tag"), cls.alias("pos_class"))

    parts = F.when(
        is_neg,
        F.array(part(0, F.lit("not"), F.lit("RB"), F.lit("r")), part(1, F.lit("any"), F.lit("DT"), F.lit("other"))),
    ).otherwise(F.array(part(0, F.col("word"), F.col("tag"), F.col("pos_class"))))
    exploded = placed.select("post_id", "_start", "period", "gold", F.explode(parts).alias("_p"))
    return exploded.select(
        "post_id", (F.col("_start") + F.col("_p.sub")).cast("int").alias("idx"),
        "period", "gold", F.col("_p.word").alias("word"), F.col("_p.tag").alias("tag"),
        F.col("_p.pos_class").alias("pos_class"),
    )


def apply_negation(tokens: DataFrame, opposites: DataFrame, reach: int = 4) -> DataFrame:
    """Bind each not/RB to the first verb or adjective among the next ``reach`` tokens.

    The 'not' and the tokens between are deleted; the target adjective is
    swapped for its opposite if it has one, any other target is marked
    negated.  ``idx`` must be contiguous from 0 within a post.
    """
    w = _by_post()
    is_not = (F.col("word") == "not") & (F.col("tag") == "RB")
    candidate = F.when(F.col("pos_class").isin("v", "a"), F.col("idx"))
    target = F.when(is_not, F.min(candidate).over(w.rowsBetween(1, reach)))
    with_target = tokens.withColumn("_target", target)
    scope = with_target.withColumn("_end", F.max("_target").over(w.rowsBetween(-reach, 0)))
    kept = scope.filter(F.col("_end").isNull() | (F.col("idx") >= F.col("_end")))
    opp = opposites.select(F.col("word").alias("_ow"), F.col("replacement").alias("_opposite"))
    joined = kept.join(opp, F.col("word") == F.col("_ow"), "left")
    is_target = F.coalesce(F.col("idx") == F.col("_end"), F.lit(False))
    swap = is_target & (F.col("pos_class") == "a") & F.col("_opposite").isNotNull()
    return joined.select(
        "post_id", "idx", "period", "gold",
        F.when(swap, F.col("_opposite")).otherwise(F.col("word")).alias("word"),
        "tag", "pos_class", (is_target & ~swap).alias("negated"),
    )


def drop_bare_negators(tokens: DataFrame) -> DataFrame:
    """Remove every not/RB left after negation (the ones with no target)."""
    return tokens.filter(~((F.col("word") == "not") & (F.col("tag") == "RB")))


def mark_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``is_stop``: the word is on the stop list."""
    stop = stop_words.select(F.col("word").alias("_sw"), F.lit(True).alias("_stop"))
    return tokens.join(stop, F.col("word") == F.col("_sw"), "left").withColumn(
        "is_stop", F.coalesce("_stop", F.lit(False))
    ).drop("_sw", "_stop")


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokens whose word is not a stop word: each post's final tokens."""
    return tokens.join(stop_words.select("word"), "word", "left_anti").select(*NEGATED_COLUMNS)


def require_min_tokens(gate: DataFrame, pruned: DataFrame, marked: DataFrame, n: int = 3) -> DataFrame:
    """Every gated post with its count of final tokens and its first rejection reason.

    ``pruned`` holds every length-filtered token with its ``kept`` flag, and
    ``marked`` the negation output with its ``is_stop`` flag, so two per-post
    aggregates cover all stages.
    """
    stage1 = pruned.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("_n_len"), F.count_if(F.col("kept")).alias("_n_kept")
    )
    stage2 = marked.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("_n_neg"), F.count_if(~F.col("is_stop")).alias("_n_final")
    )
    j = gate.join(stage1, "post_id", "left").join(stage2, "post_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    reason = F.coalesce(
        F.col("reject_reason"),
        F.when(z("_n_len") == 0, F.lit(REASON_ONLY_SHORT_WORDS)),
        F.when(z("_n_kept") == 0, F.lit(REASON_ONLY_RARE_WORDS)),
        F.when((z("_n_neg") > 0) & (z("_n_final") == 0), F.lit(REASON_ONLY_STOP_WORDS)),
        F.when(z("_n_final") < n, F.lit(REASON_TOO_FEW_TOKENS)),
    )
    return j.select("post_id", "period", "gold", z("_n_final").cast("int").alias("n_final"),
                    reason.alias("reject_reason"))
