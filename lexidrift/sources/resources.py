"""Language resources as typed tables: word lists, sense lexicon, tag table, lemma rules.

Every resource is a DataFrame read from the given tables, never a file baked into the
library.  Each is stored once per run (:func:`lexidrift.session.sized`), so Spark knows its
size in bytes and broadcasts it only if it is small.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexidrift.functions.text import trim_white_space
from lexidrift.session import sized
from lexidrift.sources.tables import read_table

# Word lists whose lines are 'key::value' pairs.
PAIR_LISTS = ["slang", "contractions", "opposites"]
# Coarse classes the sense lexicon and the lemmatiser know.
LEXICON_CLASSES = ["a", "n", "r", "v"]

# WordNet's published detachment rules: (class, suffix, replacement) in the
# order they are tried.  Adverbs have none.
SUFFIX_RULES = [
    ("n", "s", ""), ("n", "ses", "s"), ("n", "xes", "x"), ("n", "zes", "z"),
    ("n", "ches", "ch"), ("n", "shes", "sh"), ("n", "men", "man"), ("n", "ies", "y"),
    ("v", "s", ""), ("v", "ies", "y"), ("v", "es", "e"), ("v", "es", ""),
    ("v", "ed", "e"), ("v", "ed", ""), ("v", "ing", "e"), ("v", "ing", ""),
    ("a", "er", ""), ("a", "est", ""), ("a", "er", "e"), ("a", "est", "e"),
]


def read_word_lists(resource_lines: DataFrame) -> DataFrame:
    """One typed lookup table of all word lists: ``list_name, word, replacement``.

    Lines lose a trailing CR and surrounding white space; empty lines are
    skipped.  Pair lists split at the first '::'; the dictionary keeps the text
    before the first comma; stop words are the line.  Case is kept.  When a word
    repeats within a list the line with the largest ``line_no`` wins.
    """
    line = trim_white_space(F.regexp_replace(F.col("line"), "\r$", ""))
    lines = resource_lines.select("list_name", "line_no", line.alias("line")).filter(F.col("line") != "")
    sep = F.locate("::", F.col("line"))
    comma = F.locate(",", F.col("line"))
    is_pair = F.col("list_name").isin(*PAIR_LISTS)
    word = (
        F.when(is_pair & (sep > 0), trim_white_space(F.expr("substring(line, 1, locate('::', line) - 1)")))
        .when(F.col("list_name") == "dictionary",
              trim_white_space(F.when(comma > 0, F.expr("substring(line, 1, locate(',', line) - 1)"))
                               .otherwise(F.col("line"))))
        .when(F.col("list_name") == "stop_words", F.col("line"))
    )
    replacement = F.when(is_pair, trim_white_space(F.expr("substring(line, locate('::', line) + 2)")))
    parsed = lines.select("list_name", "line_no", word.alias("word"), replacement.alias("replacement"))
    parsed = parsed.filter(F.col("word").isNotNull() & (F.col("word") != ""))
    return (
        parsed.groupBy("list_name", "word")
        .agg(F.max(F.struct("line_no", "replacement")).alias("_last"))
        .select("list_name", "word", F.col("_last.replacement").alias("replacement"))
    )


def read_senses(senses: DataFrame) -> DataFrame:
    """One row per ``word#rank`` member of every sense row, with a validity flag.

    The word is the text before the last '#', trimmed and lower-cased; the rank
    the integer after it.  Malformed rows are kept with ``valid`` false.
    """
    members = senses.select(
        "synset_id", "pos_class", "pos", "neg",
        F.explode(F.split(trim_white_space(F.col("terms")), r"\s+")).alias("member"),
    ).filter(F.col("member") != "")
    pattern = r"^(.*)#([^#]*)$"
    word = F.lower(trim_white_space(F.regexp_extract("member", pattern, 1)))
    rank = F.col("member").rlike(pattern)
    out = members.select(
        "synset_id", "pos_class",
        F.when(rank & (word != ""), word).alias("word"),
        F.when(rank, F.expr(r"try_cast(regexp_extract(member, '^(.*)#([^#]*)$', 2) AS INT)")).alias("sense_rank"),
        "pos", "neg",
    )
    valid = (
        F.col("pos").isNotNull() & F.col("neg").isNotNull()
        & F.col("pos").between(0.0, 1.0) & F.col("neg").between(0.0, 1.0)
        & (F.col("pos") + F.col("neg") <= 1.0)
        & F.col("pos_class").isin(*LEXICON_CLASSES)
        & F.col("word").isNotNull() & (F.col("sense_rank") > 0)
    )
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def build_base_lexicon(sense_rows: DataFrame) -> DataFrame:
    """One entry per ``(word, pos_class)``: senses averaged with weight 1/rank.

    A repeated ``(word, pos_class, sense_rank)`` keeps the row with the largest
    ``synset_id``.  ``objectivity = 1 - pos - neg`` and ``score = pos - neg``.
    """
    senses = (
        sense_rows.filter("valid")
        .groupBy("word", "pos_class", "sense_rank")
        .agg(F.max(F.struct("synset_id", "pos", "neg")).alias("_s"))
        .select("word", "pos_class", "sense_rank", "_s.pos", "_s.neg")
    )
    w = 1.0 / F.col("sense_rank")
    agg = senses.groupBy("word", "pos_class").agg(
        (F.sum(F.col("pos") * w) / F.sum(w)).alias("pos"),
        (F.sum(F.col("neg") * w) / F.sum(w)).alias("neg"),
    )
    return agg.select(
        "word", "pos_class", "pos", "neg",
        (F.lit(1.0) - F.col("pos") - F.col("neg")).alias("objectivity"),
        (F.col("pos") - F.col("neg")).alias("score"),
    )


def fit_tag_table(tagged_corpus: DataFrame) -> DataFrame:
    """Each corpus word's most frequent tag, ties to the lowest tag; words folded to lower case."""
    words = tagged_corpus.select(F.lower(F.trim("word")).alias("word"), "tag").filter(
        F.col("tag").isNotNull() & (F.col("word") != "")
    )
    counts = words.groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n_tag"))
    best = counts.groupBy("word").agg(
        F.min(F.struct((-F.col("n_tag")).alias("neg_n"), "tag")).alias("_best"),
        F.sum("n_tag").alias("n"),
    )
    return best.select("word", F.col("_best.tag").alias("tag"), "n", (-F.col("_best.neg_n")).alias("n_tag"))


def suffix_rules(spark: SparkSession) -> DataFrame:
    """The detachment rules as a table ``pos_class, priority, suffix, replacement``."""
    rows = [(cls, i + 1, suf, rep) for i, (cls, suf, rep) in enumerate(SUFFIX_RULES)]
    return spark.createDataFrame(rows, "pos_class string, priority int, suffix string, replacement string")


def lemma_lookup(word_index: DataFrame, irregular_forms: DataFrame) -> DataFrame:
    """Every ``(word, pos_class)`` whose base form differs from the plain index lookup.

    Built from the resources alone, so its size is bounded by them: irregular
    forms first (smallest lemma if several), then each suffix rule run
    backwards from every index word, so a word whose first matching rule yields
    an index word is listed with that word as lemma.  Columns
    ``word, pos_class, lemma, source``.
    """
    spark = word_index.sparkSession
    index = word_index.select(F.col("word").alias("base"), "pos_class")
    rules = F.broadcast(suffix_rules(spark))
    generated = index.join(rules, "pos_class").filter(F.col("base").endswith(F.col("replacement"))).select(
        F.concat(F.expr("substring(base, 1, length(base) - length(replacement))"), F.col("suffix")).alias("word"),
        "pos_class", "priority", F.col("base").alias("lemma"),
    )
    irregular = irregular_forms.select("word", "pos_class", F.lit(0).alias("priority"), "lemma")
    best = generated.unionByName(irregular).groupBy("word", "pos_class").agg(
        F.min(F.struct("priority", "lemma")).alias("_b")
    )
    return best.select(
        "word", "pos_class", F.col("_b.lemma").alias("lemma"),
        F.when(F.col("_b.priority") == 0, "irregular").otherwise("rule").alias("source"),
    )


def read_learned_lexicon(prior_lexicon: DataFrame) -> DataFrame:
    """Stored learned lexicons as ``period, method, word, top_tag, score, support``.

    Blank words and rows missing a needed value are skipped; words are trimmed
    and lower-cased.  ``avg`` rows score ``value1 - value2``, ``pmi`` rows
    ``value1``.  A repeated word keeps the row with the largest ``entry_id``.
    """
    word = F.lower(trim_white_space(F.col("word")))
    score = (
        F.when(F.col("method") == "avg", F.col("value1") - F.col("value2"))
        .when(F.col("method") == "pmi", F.col("value1"))
    )
    rows = prior_lexicon.select(
        "entry_id", "period", "method", word.alias("word"), "top_tag", score.alias("score"), "support"
    ).filter(F.col("word").isNotNull() & (F.col("word") != "") & F.col("score").isNotNull())
    return (
        rows.groupBy("period", "method", "word")
        .agg(F.max(F.struct("entry_id", "top_tag", "score", "support")).alias("_r"))
        .select("period", "method", "word", "_r.top_tag", "_r.score", "_r.support")
    )


@dataclass
class Resources:
    """All language resources of one run, typed and ready to join against.

    Built lazily from the resource tables; each is checked for size once and
    then broadcast wherever it is joined.
    """

    resource_lines: DataFrame
    senses: DataFrame
    word_index: DataFrame
    irregular_forms: DataFrame
    tagged_corpus: DataFrame
    gazetteer: DataFrame | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Resources":
        """Read the resource tables from ``data_dir``."""
        def t(name):
            return read_table(spark, data_dir, name)
        return cls(
            resource_lines=t("resource_lines"), senses=t("senses"), word_index=t("word_index"),
            irregular_forms=t("irregular_forms"), tagged_corpus=t("tagged_corpus"), gazetteer=t("gazetteer"),
        )

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def word_lists(self) -> DataFrame:
        return self._memo("word_lists", lambda: read_word_lists(self.resource_lines))

    def word_list(self, name: str) -> DataFrame:
        """Rows of one list as ``word, replacement``, stored once."""
        return self._memo(("list", name), lambda: sized(
            self.word_lists().filter(F.col("list_name") == name).select("word", "replacement"), name))

    def sense_rows(self) -> DataFrame:
        return self._memo("senses", lambda: read_senses(self.senses))

    def base_lexicon(self) -> DataFrame:
        return self._memo("base", lambda: sized(build_base_lexicon(self.sense_rows()), "base_lexicon"))

    def tag_table(self) -> DataFrame:
        return self._memo("tags", lambda: sized(fit_tag_table(self.tagged_corpus), "tag_table"))

    def index(self) -> DataFrame:
        return self._memo("index", lambda: sized(self.word_index.select("word", "pos_class"), "word_index"))

    def lemmas(self) -> DataFrame:
        return self._memo("lemmas", lambda: sized(lemma_lookup(self.word_index, self.irregular_forms), "lemmas"))
