"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexidrift.session import new_run_dir


class RunFolder:
    """A fresh folder for one run of an operator, below ``spark.checkpoint.dir``.

    ``keep`` writes a table there and returns it as read back.  That cuts the
    lineage, survives the loss of executors, and gives later joins a plain
    shuffle on this side, which adaptive execution can split when a key is hot.
    """

    def __init__(self, spark: SparkSession, operator: str):
        self.spark = spark
        self.path = new_run_dir(spark, operator)

    def keep(self, table: DataFrame, name: str, **options) -> DataFrame:
        path = f"{self.path}/{name}"
        table.write.options(**options).parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
