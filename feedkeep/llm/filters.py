"""A filter of known keys for tasks: it may let others pass, but never stops a known one."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key; about one of so many unknown keys passes.
BITS_PER_KEY = 16
#: Largest filter, 64 MB. With more keys than it can tell apart, more unknown ones pass; results stay the same.
MAX_BITS = 1 << 29


class KeyFilter(NamedTuple):
    bits: bytes

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """For each 64-bit key, whether it may be known."""
        table = np.frombuffer(self.bits, np.uint8)
        slots = keys.view(np.uint64) & np.uint64(8 * len(table) - 1)
        return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame) -> KeyFilter:
    """The filter of a table's ``key`` column, whose size grows with the number of keys up to a bound.

    Tasks set the bits; the driver gets 64 of them a row.
    """
    n_bits = 1 << 16
    n_keys = keys.count()
    while n_bits < min(n_keys * BITS_PER_KEY, MAX_BITS):
        n_bits *= 2
    slots = keys.select(F.col("key").bitwiseAND(F.lit(n_bits - 1)).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow()
    table = np.zeros(n_bits // 64, "<i8")
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return KeyFilter(table.tobytes())
