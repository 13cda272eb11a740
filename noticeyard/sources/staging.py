"""Materializing intermediate results.

A load reads its staged rows several times (new types, publications, jobs,
metrics).  They are written once to the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which also cuts the lineage: a lost executor
re-reads the written rows instead of re-parsing the feed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; a single machine without one gets a folder of its own."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder once and read it from there on."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, as a compressed table: a step that needs a few of many columns reads only these."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
