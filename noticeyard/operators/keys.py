"""Keys and dedup helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row of each key in the given order.

    ``row_number() = 1`` plans as a partial ``WindowGroupLimit`` before the
    shuffle, so each map task sends at most one row per key and a hot key does
    not pile up in one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def scalar(df: DataFrame, expr: Column, default=None):
    """One aggregate value, computed by Spark and returned to the caller."""
    value = df.agg(expr.alias("v")).first()["v"]
    return default if value is None else value


def assign_consecutive_ids(df: DataFrame, keys: Sequence[str], id_col: str, start: int,
                           partitions: int | None = None) -> DataFrame:
    """Give each row a unique id in ``start, start + 1, ...`` without a global sort.

    Rows are hash-partitioned on ``keys`` and sorted within each partition;
    only the per-partition row counts (one small row per partition) reach the
    driver, which turns them into offsets.  Hash partitioning and the sort make
    the numbering deterministic for the same input, so a rerun gives the same ids.
    ``keys`` must identify rows.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartition(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    counts = {r["_part"]: r["count"] for r in placed.groupBy("_part").count().collect()}
    offsets, total = [], 0
    for p in range(n):
        offsets.append(total)
        total += counts.get(p, 0)
    base = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1)
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (placed.withColumn(id_col, F.lit(start).cast("long") + base + local)
            .drop("_part", "_row"))
