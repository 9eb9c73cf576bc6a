"""From raw documents to token files: the stages of the corpus pipeline in order.

A stage takes ``(spark, docs, data_dir)`` and returns the rows to go on with, with the
columns of ``documents``; the last one returns the place of each document in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexidrift.llm import decontamination, jaccard_join, jobs, source_mixing, toxicity
from lexidrift.llm.storage import RunFolder
from lexidrift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below the threshold."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, data_dir))
    return scored.filter(F.col("score") < jobs.TOXIC_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id.

    Two documents are near duplicates if their sets of five-word shingles overlap by 80 %
    or more.  Documents without words are all kept, and so are rows without an id.  Ids may
    repeat, with the same text or another, so rows are compared by a key of their own.
    """
    folder = RunFolder(spark, "near-duplicates")
    rows = folder.keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    named = rows.filter("document.doc_id is not null")
    groups = jaccard_join.jaccard_join(named.select(F.col("row").alias("doc_id"), "document.text"), size=5, percent=80)
    # Only rows of groups of two or more can go, so single documents are not looked at again.
    grouped = folder.keep(groups.filter("n_links > 0").select(F.col("doc_id").alias("row"), "component_id"), "grouped")
    members = grouped.join(named.select("row", "document.doc_id"), "row").withColumn("place", F.struct("doc_id", "row"))
    first = members.groupBy("component_id").agg(F.min("place").alias("first"))
    repeats = folder.keep(members.join(first, "component_id").filter("place > first").select("row"), "repeats")
    return rows.join(repeats, "row", "left_anti").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats passages of benchmark items."""
    marked = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.filter(~F.col("contaminated")).select("document.*")


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small languages; every document is used at least once."""
    rates = source_mixing.mix_sources(docs, jobs.labelled_languages(spark, data_dir), lowest=1.0)
    return source_mixing.apply_rates(docs, rates).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    return jobs.encode_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_languages),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads what the one before has stored."""
    folder = RunFolder(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = folder.keep(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
