"""A fixed-size set of 64-bit hashes that tasks consult before they shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 22


def hash_filter(hashes: DataFrame, column: Column) -> np.ndarray:
    """Which of 2^BITS slots the values of ``column`` fall into, as a bit set.

    The driver receives a slot number at most once, so the filter stays at half
    a megabyte however many hashes there are; with very many it lets more
    through, which costs time but no results.
    """
    slots = hashes.select(F.shiftrightunsigned(column, 64 - BITS).alias("slot")).distinct().toPandas()["slot"]
    held = np.zeros(1 << BITS, dtype=bool)
    held[slots.to_numpy(dtype=np.int64)] = True
    return np.packbits(held, bitorder="little")


def may_hold(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash (unsigned), False if it is certainly not in the set."""
    slot = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (held[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
