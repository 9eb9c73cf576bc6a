"""Current posts: one version per post id, with its UTC timestamp and monthly period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexidrift.functions.dates import parse_post_date, period_of

VERSION_COLUMNS = ["gold", "post_date", "query", "author", "text"]


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Reduce delivered post records to the current version of each post.

    The current version is the row with the latest ``ingested_at``; ties go to
    the larger text, then gold, post_date, author and query, nulls lowest.
    ``n_copies`` counts the records of the post and ``n_versions`` the distinct
    (gold, post_date, query, author, text) among them, nulls equal.

    Two aggregations with map-side combine: the first folds exact repeats per
    version, the second picks the winner per post.  A post id delivered very
    many times therefore never reaches one task as raw rows.  The output is
    hash-partitioned by ``post_id``, which every per-post step downstream reuses.
    """
    versions = posts.groupBy("post_id", *VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("ingested_at").alias("_latest")
    )
    order = F.struct(
        F.col("_latest").alias("ingested_at"), "text", "gold", "post_date", "author", "query"
    )
    current = versions.groupBy("post_id").agg(
        F.max(order).alias("_kept"),
        F.sum("_copies").alias("n_copies"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return current.select(
        "post_id", "_kept.gold", "_kept.post_date", "_kept.query", "_kept.author", "_kept.text",
        "_kept.ingested_at", "n_copies", "n_versions",
    )


def with_period(df: DataFrame, date_col: str = "post_date") -> DataFrame:
    """Add ``ts`` (UTC instant of the source date string) and ``period`` (its UTC month)."""
    return df.withColumn("ts", parse_post_date(F.col(date_col))).withColumn("period", period_of(F.col("ts")))


def parse_post_dates(current: DataFrame) -> DataFrame:
    """``post_id, ts, period`` of current posts."""
    return with_period(current).select("post_id", "ts", "period")


def filter_month(dated: DataFrame, month: int = 2, year: int | None = None) -> DataFrame:
    """Posts whose UTC timestamp falls in ``month``, of any year or of ``year`` only.

    With a year the test is an equality on ``period``, which a table
    partitioned by period answers by pruning partitions.
    """
    if year is not None:
        cond = F.col("period") == F.make_date(F.lit(year), F.lit(month), F.lit(1))
    else:
        cond = F.month(F.col("period")) == month
    return dated.filter(F.col("ts").isNotNull() & cond).select("post_id", "ts", "period")
