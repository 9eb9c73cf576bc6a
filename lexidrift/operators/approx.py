"""Counting for very large vocabularies: frequent-word counts, distinct authors, top hashtags.

Word counts are exact hash aggregates with map-side combine: the shuffle
carries at most one partial row per distinct key and map task, which scales
with the vocabulary, not the corpus.  Distinct authors use HyperLogLog++
(``approx_count_distinct``), whose state per key is a few kilobytes however
many authors there are, so a hot account or a hot word never grows it.
Top-k lists use a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_word_frequencies(frequencies: DataFrame, min_count: int = 11) -> DataFrame:
    """``period, word, n_est`` for words counted at least ``min_count`` times in their period."""
    return frequencies.filter(F.col("n") >= min_count).select("period", "word", F.col("n").cast("double").alias("n_est"))


def approx_distinct_authors(tokens: DataFrame, frequencies: DataFrame, min_count: int = 11,
                            rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null authors per frequent ``(period, word)``.

    ``tokens`` needs ``period, word, author``.  Only frequent words are kept
    (a join with the frequency table) before the sketch aggregation.
    """
    frequent = frequencies.filter(F.col("n") >= min_count).select("period", "word")
    t = tokens.filter(F.col("author").isNotNull()).join(frequent, ["period", "word"], "left_semi")
    est = t.groupBy("period", "word").agg(F.approx_count_distinct("author", rsd).alias("_n"))
    return frequent.join(est, ["period", "word"], "left").select(
        "period", "word", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("n_authors_est")
    )


def approx_top_hashtags(hashtag_counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags of each period with their counts."""
    w = Window.partitionBy("period").orderBy(F.col("n").desc(), F.col("hashtag").asc())
    return hashtag_counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select(
        "period", "hashtag", F.col("n").cast("double").alias("n_est")
    )
