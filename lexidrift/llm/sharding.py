"""Deal documents into shards of nearly equal size, keeping groups together.

Longest-processing-time scheduling: groups go, largest first, to the shard with
the least load, which a heap finds.  Only groups that weigh enough to matter are
scheduled one by one; there can be no more than ``shards * HEAVY_PARTS`` of them.
All others are dealt by hash into a fixed number of bins, and a bin is scheduled
as if it were one group.  The schedule has a bounded size for any input.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexidrift.llm.storage import RunFolder

# A group is heavy if it has at least this part of a shard's fair share.
HEAVY_PARTS = 512
BINS = 1 << 15
# Slots are numbered in this many independent parts of each shard.
SLOT_PARTS = 256


def schedule(sizes: dict, shards: int) -> dict:
    """Shard of each key: largest first, each to the least-loaded shard (ties: lowest key, lowest shard)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        placed[key] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row of ``docs``.

    ``size`` is the UTF-8 length of ``text`` plus ``overhead`` bytes; null has length 0.
    Rows with equal texts share a shard (null texts form one group, empty texts
    another).  ``slot`` numbers the rows of a shard from 0 without gaps.  Shard sizes
    differ by little more than the largest bin, unless one group alone exceeds a fair
    share.  The columns of ``docs`` are returned as the struct ``document``.
    """
    folder = RunFolder(docs.sparkSession, "sharding")
    text = F.col("text").cast("string")
    group = F.xxhash64(F.coalesce(F.sha2(text, 256), F.lit("")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                       (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead).alias("size"),
                       group.alias("grp"))
    groups = folder.keep(rows.groupBy("grp").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    heavy = F.col("size") * shards * HEAVY_PARTS >= total
    binned = F.pmod("grp", F.lit(BINS))
    bins = groups.filter(~heavy).groupBy(binned.alias("key")).agg(F.sum("size").alias("size"))
    sizes = {("group", r["grp"]): r["size"] for r in groups.filter(heavy).toLocalIterator()}
    sizes |= {("bin", r["key"]): r["size"] for r in bins.toLocalIterator()}
    placed = schedule(sizes, shards)

    def table(kind, name):
        spark = docs.sparkSession
        return F.broadcast(spark.createDataFrame([(k, s) for (what, k), s in placed.items() if what == kind],
                                                 f"{kind}_key long, {name} int"))

    dealt = (rows.join(table("group", "own"), F.col("grp") == F.col("group_key"), "left")
             .join(table("bin", "shared"), binned == F.col("bin_key"), "left")
             .select("document", "size", F.coalesce("own", "shared").alias("shard")))
    return number_slots(dealt, F.xxhash64("document.doc_id"), folder)


def number_slots(dealt: DataFrame, order, folder: RunFolder) -> DataFrame:
    """Number the rows of each shard from 0 without bringing a whole shard into one task."""
    dealt = dealt.withColumn("part", F.pmod(order, F.lit(SLOT_PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = folder.keep(dealt.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")), "slot-starts")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(F.col("document.doc_id"), "size"))
    return (dealt.withColumn("within", within).join(F.broadcast(starts), ["shard", "part"])
            .select("document", "size", "shard", (F.col("first") + F.col("within") - 1).alias("slot")))
