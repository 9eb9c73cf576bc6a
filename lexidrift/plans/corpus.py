"""One corpus of posts wired through every stage of the analysis.

:class:`Corpus` builds each stage's DataFrame once, on first use, from the
stages before it.  Stages that several others read are stored when they are
first asked for; the rest stays a plan until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexidrift.config import DEFAULT, Thresholds
from lexidrift.functions.text import normalize
from lexidrift.operators import dictionaries as D
from lexidrift.operators import scoring as S
from lexidrift.operators import tokens as T
from lexidrift.operators.clean import clean_posts
from lexidrift.session import new_run_dir, stored_in_buckets
from lexidrift.sources.posts import deduplicate_posts, with_period
from lexidrift.sources.resources import Resources
from lexidrift.sources.tables import read_posts_table


class Corpus:
    """Posts plus resources, with every stage of the analysis as a lazily built DataFrame."""

    def __init__(self, posts: DataFrame, resources: Resources, thresholds: Thresholds = DEFAULT,
                 deduplicated: bool = False, materialize: bool = True, clean: bool = False):
        """With ``clean``, all stages from the tokens on read the cleaned text instead of the raw one."""
        self.raw_posts = posts
        self.resources = resources
        self.t = thresholds
        self._deduplicated = deduplicated
        self.materialize = materialize
        self.clean = clean

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store a stage that several later stages read, and return it as read back.

        Later plans stay small, a lost executor costs a re-read, and Spark knows the
        size of the table: joins broadcast it if it is small, and can split hot keys if not.
        """
        if not self.materialize:
            return df
        path = new_run_dir(df.sparkSession, f"corpus/{name}")
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def _keep_by_post(self, df: DataFrame, name: str) -> DataFrame:
        """Store a stage in buckets of post ids, so that no later step by post shuffles its rows."""
        return stored_in_buckets(df, f"corpus/{name}", "post_id") if self.materialize else df

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT, clean: bool = False) -> "Corpus":
        """The corpus of the ``posts`` table in ``data_dir`` with the resources stored beside it."""
        return cls(read_posts_table(spark, data_dir), Resources.load(spark, data_dir), thresholds, clean=clean)

    # Posts ---------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        """One current version per post id."""
        if self._deduplicated:
            return self.raw_posts
        return deduplicate_posts(self.raw_posts)

    @cached_property
    def dated(self) -> DataFrame:
        """Current posts with ``ts`` and ``period``."""
        return self._keep_by_post(with_period(self.current), "posts")

    @cached_property
    def cleaned(self) -> DataFrame:
        """Current posts after the two cleaning passes: clean text, hashtags and slang hits."""
        norm = self.dated.select("post_id", "period", normalize(F.col("text")).alias("clean_text"))
        lists = [self.resources.word_list(name) for name in ("slang", "contractions", "dictionary")]
        return clean_posts(norm, *lists)

    @cached_property
    def texts(self) -> DataFrame:
        """Dated posts with the text that the token chain reads."""
        if not self.clean:
            return self.dated
        return self.dated.drop("text").join(self.cleaned.select("post_id", F.col("clean_text").alias("text")), "post_id")

    # Tokens --------------------------------------------------------------
    @cached_property
    def tokens(self) -> DataFrame:
        return self._keep_by_post(T.tag_pos(self.texts, self.resources.tag_table()), "tokens")

    @cached_property
    def gate(self) -> DataFrame:
        return self._keep_by_post(T.dictionary_gate(self.dated, self.tokens, self.resources.word_list("dictionary"),
                                                    self.t.min_dictionary_words), "gate")

    @cached_property
    def length_ok(self) -> DataFrame:
        return T.filter_token_length(self.tokens, self.gate, self.t.min_word_length, self.t.max_word_length)

    @cached_property
    def frequencies(self) -> DataFrame:
        # Stored, so that joins with the tokens see a plain shuffle on this side and can split hot words.
        return self._keep(T.word_frequencies(self.length_ok), "frequencies")

    @cached_property
    def pruned(self) -> DataFrame:
        return self._keep_by_post(T.prune_rare_words(self.length_ok, self.frequencies, self.t.min_word_count), "pruned")

    @cached_property
    def vocabulary(self) -> DataFrame:
        return T.vocabulary(self.tokens)

    @cached_property
    def corpus_lemmas(self) -> DataFrame:
        """Lemma-table rows whose lemma differs from the word; never larger than the lemma lookup."""
        return self._keep(T.corpus_lemmas(self.vocabulary, self.resources.lemmas()), "lemmas")

    @cached_property
    def lemmatized(self) -> DataFrame:
        return T.lemmatize(self.pruned, self.resources.lemmas(), self.t.min_word_length)

    @cached_property
    def negators(self) -> DataFrame:
        return T.normalize_negators(self.lemmatized)

    @cached_property
    def negated(self) -> DataFrame:
        return T.apply_negation(self.negators, self.resources.word_list("opposites"), self.t.negation_reach)

    @cached_property
    def marked(self) -> DataFrame:
        return self._keep_by_post(T.mark_stop_words(self.negated, self.resources.word_list("stop_words")), "marked")

    @cached_property
    def final(self) -> DataFrame:
        """Final tokens: negation output without stop words."""
        return self.marked.filter(~F.col("is_stop")).select(*T.NEGATED_COLUMNS)

    @cached_property
    def reasons(self) -> DataFrame:
        return T.require_min_tokens(self.gate, self.pruned, self.marked, self.t.min_final_tokens)

    # Scores --------------------------------------------------------------
    @cached_property
    def token_scores(self) -> DataFrame:
        return S.score_tokens(self.final, self.resources.base_lexicon(), self.corpus_lemmas)

    @cached_property
    def scored(self) -> DataFrame:
        return self._keep_by_post(S.score_posts(self.reasons, self.token_scores, self.t.score_decimals), "scored")

    def enriched(self, learned: DataFrame) -> DataFrame:
        """Posts re-scored with ``learned`` (``period, word, score``) blended into the base scores."""
        return S.score_posts_enriched(self.reasons, self.final, self.resources.base_lexicon(),
                                      self.corpus_lemmas, self._keep(learned, "learned"), self.t.blend_alpha, self.t.score_decimals)

    # Dictionaries ----------------------------------------------------------
    @cached_property
    def oov(self) -> DataFrame:
        # Stored, as each dictionary and both label sources read it.
        return self._keep_by_post(D.oov_words(self.token_scores, self.scored), "unknown_words")

    @cached_property
    def token_stats(self) -> DataFrame:
        return D.oov_token_stats(self.oov)

    @cached_property
    def post_stats(self) -> DataFrame:
        return D.oov_post_stats(self.oov)

    @cached_property
    def totals(self) -> DataFrame:
        return D.class_totals(self.scored, self.final)

    @cached_property
    def share(self) -> DataFrame:
        return D.share_lexicon(self.post_stats, self.t.min_each_class)

    @cached_property
    def pmi(self) -> DataFrame:
        return D.pmi_lexicon(self.post_stats, self.totals, self.t.min_each_class)

    def learned_from_share(self, label_source: str = "gold") -> DataFrame:
        """The share lexicon of one label source as ``period, word, score``."""
        return self.share.filter(F.col("label_source") == label_source).select("period", "word", "score")

    @cached_property
    def dictionaries(self) -> DataFrame:
        """The four monthly dictionaries: {gold, pred} x {token, post}."""
        tok = self.token_stats.withColumn("unit", F.lit("token"))
        post = self.post_stats.withColumn("unit", F.lit("post"))
        cols = ["period", "label_source", "unit", *D.STATS_COLUMNS[2:]]
        return tok.select(*cols).unionByName(post.select(*cols))



