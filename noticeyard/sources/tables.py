"""Reading the stored tables of a warehouse folder.

A warehouse folder holds one Parquet table per name (``<root>/<name>.parquet``,
a file or a folder of part files).  Every read uses the fixed schema of
:mod:`noticeyard.schemas`, so column pruning and filter pushdown reach the
Parquet scan and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from noticeyard.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Warehouse:
    """The tables of one warehouse folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
