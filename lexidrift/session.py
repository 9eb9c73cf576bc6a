"""Session-level helpers: the shared work folder and stored resource tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables or cut lineage keep their files there, so that
    every executor can read them after a task or an executor is lost.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder if not done yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lexidrift/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Store a table that several later steps read in the shared folder, and return it as read back.

    Its steps then run once, however often it is read.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, name: str, key: str) -> DataFrame:
    """Store a table in buckets of ``key`` in the shared folder, and return it as read back.

    Joins, groupings and windows by ``key`` then read whole buckets, so its rows are not shuffled again.
    """
    spark = df.sparkSession
    path, table = new_run_dir(spark, name), f"lexidrift_{uuid.uuid4().hex}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, key).write.bucketBy(n, key).option("path", path).saveAsTable(table)
    back = spark.table(table)
    # The catalog is only needed to learn the buckets; the files of an external table stay.
    spark.sql(f"DROP TABLE {table}")
    return back


def sized(df: DataFrame, name: str) -> DataFrame:
    """Store a resource table in the shared folder and return it as read back.

    Spark then knows its size in bytes: joins broadcast it if it is under the
    session's threshold.  If not, they shuffle, and as a stored table brings a plain
    shuffle, adaptive execution can split the keys that are hot on the other side.
    """
    return stored(df, f"resources/{name}")
