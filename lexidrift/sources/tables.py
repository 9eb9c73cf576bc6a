"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each input table is read with; only these reach the scan.
POSTS_COLUMNS = ["post_id", "gold", "post_date", "query", "author", "text", "ingested_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered post records, one row per delivery."""
    return read_table(spark, data_dir, "posts").select(*POSTS_COLUMNS)
