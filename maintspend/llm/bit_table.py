"""Bit tables: a small filter that tells most absent 64-bit keys from present ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 27  # largest size (log2) of a table, 16 MB


def bit_table(keys: DataFrame, spare: int = 256) -> np.ndarray:
    """One bit for the lower end of every ``key``. Keys without their bit are in no row; a full table rules out less.

    The table goes to every task, so it is halved as long as it keeps ``spare`` bits for each one set.
    """
    bits = keys.groupBy(F.shiftright(F.col("key").bitwiseAND((1 << _BITS) - 1), 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(key & 63))")).alias("bits")).toArrow()
    table = np.zeros(1 << _BITS - 6, np.int64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    while len(table) > 1 and np.bitwise_count(table.view(np.uint64)).sum() * spare <= len(table) * 32:
        table = table[:len(table) // 2] | table[len(table) // 2:]
    return table


def has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low = keys.view(np.int64) & (len(table) * 64 - 1)
    return table[low >> 6] >> (low & 63) & 1 == 1
