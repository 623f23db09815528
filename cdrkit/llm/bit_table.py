"""A table of bits that tells which keys may be known, of the same size for any number of keys."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 27
PART = 15


def bit_table(keys: DataFrame, column: str = "key") -> np.ndarray:
    """Set the bit of every key. Keys are 64-bit numbers whose first bits are spread evenly.

    Where keys share a bit, unknown ones pass too, so what passes must still be checked.
    """
    table = np.zeros((1 << BITS - PART, 1 << PART - 3), np.uint8)
    bit = F.shiftrightunsigned(column, 64 - BITS)
    parts = keys.groupBy(F.shiftright(bit, PART).alias("part")).agg(
        F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << PART) - 1))).alias("bits"))
    for row in parts.collect():  # at most as many rows as the table has
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = (keys >> np.uint64(64 - BITS)).astype(np.int64)
    return (table[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1
