"""Sets of 64-bit keys as bit tables of fixed size, small enough to send to every task.

A key in the set is always found; another one is taken for a member about as
often as bits are set. So a table can leave out work, but never a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 8 MB, whatever the number of keys.
BITS = 1 << 26


def bit_table(keys: DataFrame, key: str) -> np.ndarray:
    """The table of all values of the bigint column ``key``."""
    bit = F.pmod(key, F.lit(BITS))
    words = (keys.groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({key}, 64) as int))")).alias("bits")).toArrow())
    table = np.zeros(BITS // 64, np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set."""
    bit = keys.view(np.int64) % BITS
    return (table[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1
