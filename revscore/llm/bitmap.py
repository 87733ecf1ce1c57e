"""A bitmap of hashes, small enough to send to every task whatever its input.

It lets tasks drop most rows that cannot find a partner in a later join. It
never drops a row that can: with more hashes it only lets more rows pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB


def build_bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of 64-bit hashes; Spark merges the bits before they are fetched."""
    h = F.col(column)
    cell = F.shiftright(h, 6).bitwiseAND(F.lit(BITS // 64 - 1))
    cells = (hashes.where(h.isNotNull()).groupBy(cell.alias("cell"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast(`{column}` & 63 as int)))").alias("bits"))
             .toArrow())
    bitmap = np.zeros(BITS // 64, np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bitmap


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that are certainly not in the bitmap."""
    cells = (hashes >> np.uint64(6)) & np.uint64(BITS // 64 - 1)
    return (bitmap[cells] >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)
