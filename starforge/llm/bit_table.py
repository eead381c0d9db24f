"""A bit table of fixed size, by which workers skip hashes that a set does not hold.

What the table lets through may still be missing from the set, so an exact step has to follow. The more hashes
the set has, the more others pass; the table itself stays as large as it is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def build(hashes: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The table for a column of 64-bit hashes: ``bits`` / 8 bytes."""
    slot = F.pmod(column, F.lit(bits))
    # Spark makes a piece of 32,768 bits at a time.
    parts = hashes.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("bits")).collect()
    table = np.zeros(bits // 8, np.uint8)
    for part in parts:
        table[part.part * 4096 : (part.part + 1) * 4096] = np.frombuffer(part.bits, np.uint8)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether the set may hold it."""
    slot = hashes.view(np.int64) % (8 * len(table))
    return table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1
