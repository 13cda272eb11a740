"""Approximate aggregates with bounded memory per group.

Distinct counts use theta sketches, frequent values an item sketch and quantiles
the Greenwald-Khanna sketch of ``percentile_approx``; all merge partial sketches map-side, so a hot group
costs one sketch per task, not one row per input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeyard.operators.feed_analytics import delivery_lag_minutes

# A distinct-count sketch keeps 2^14 values: counts up to that are exact, larger ones within about 1%.
DISTINCT_LOG_SIZE = 14
# Values tracked by the frequent-value sketch; counts are exact while no more different ones occur.
TRACKED_VALUES = 10000
# percentile_approx accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Estimated distinct ``value`` per ``group``, from one sketch each; exact for groups that fit their sketch."""
    sketch = F.theta_sketch_agg(value, DISTINCT_LOG_SIZE)
    return rows.groupBy(group).agg(F.theta_sketch_estimate(sketch).cast("double").alias("distinct_ids"))


def approx_quantiles(rows: DataFrame, group: str, value: str, probs: dict[str, float],
                     count_name: str) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``group``."""
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.percentile_approx(value, p, QUANTILE_ACCURACY).cast("double").alias(name) for name, p in probs.items()])


def heavy_hitters(values: DataFrame, column: str, min_share: float = 0.045) -> DataFrame:
    """Values whose share of the rows is at least ``min_share``, with their share.

    One pass: a sketch of bounded size per task finds the frequent values, nulls included.
    """
    top = F.expr(f"approx_top_k(`{column}`, {math.ceil(1 / min_share)}, {TRACKED_VALUES})")
    found = values.agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).select("rows", F.explode("top").alias("x"))
    return found.select(F.col("x.item").alias(column), (F.col("x.count") / F.col("rows")).alias("share")).filter(
        F.col("share") >= min_share)


def lag_quantiles(staged: DataFrame) -> DataFrame:
    """Approximate delivery-lag percentiles per market."""
    lag = staged.filter(F.col("publication_date").isNotNull()).select(
        "market_run_id", delivery_lag_minutes().alias("lag"))
    return approx_quantiles(lag, "market_run_id", "lag", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, "rows")
