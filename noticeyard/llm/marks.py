"""Sets of hashes as bits of a fixed size, so that a task can tell which rows others may need, whatever the corpus holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes are marked in so many 64-bit words, whatever the size of the corpus.
MARKS = 1 << 20


def marks(values: DataFrame) -> np.ndarray:
    """A bit for each value of the only column; others may share it."""
    value = values.columns[0]
    rows = values.groupBy(F.expr(f"{value} & {MARKS - 1}L").alias("slot")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned({value}, 20) & 63L AS int)))").alias("bits")).toArrow()
    found = np.zeros(MARKS, np.uint64)
    found[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return found


def marked(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Whether each of the unsigned ``values`` has a bit: all that were marked, and few others."""
    return (found[values & np.uint64(MARKS - 1)] >> (values >> np.uint64(20) & np.uint64(63)) & np.uint64(1)).astype(bool)
