"""Tables that a job keeps for itself while it runs.

They go to the cluster's shared checkpoint folder, so a lost executor costs no
more than the tasks it had, and their file sizes let Spark choose its joins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from noticeyard.sources.staging import checkpoint_dir


class Scratch:
    """Named tables in a new folder of their own."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, f"{checkpoint_dir(spark)}/scratch-{uuid.uuid4()}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written as a compressed table, and read from there."""
        df.write.option("compression", "zstd").parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Deletes stored tables; nothing that is still to be computed may read them."""
        context = self.spark.sparkContext
        for name in names:
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
