"""Ranking of rows within a few large groups without sending a group to one task.

A window ``partitionBy(group).orderBy(...)`` puts each whole group into a
single task; a month's vocabulary can be far too large for that.  Here the
rows are range-partitioned on (group, order) so every task sorts a slice of
bounded size, each row gets its position inside its slice, and the sizes of
the slices that precede it in the same group are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.session import stored


def rank_within_groups(df: DataFrame, groups: list[str], order: list[Column],
                       rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows of the same group that come before in ``order``.

    ``order`` must be a total order inside each group (ties get distinct,
    arbitrary ranks otherwise).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    # Slices are cut at sampled bounds: sizes and positions must come from one and the same cut, so it is stored.
    sliced = stored(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slice", F.spark_partition_id())
        # Position inside the slice: the low 33 bits of the increasing id.
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_slice").cast("long"), 33)),
        "slices",
    )
    slices = sliced.groupBy("_slice", *groups).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    ranked = sliced.join(F.broadcast(offsets), ["_slice", *groups], "inner")
    return ranked.withColumn(
        rank_col, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast("int")
    ).drop("_slice", "_pos", "_first", "_offset")
