"""A fixed-size membership filter for 64-bit keys, to drop rows before a join.

The filter is a plain bitmap of ``2**BITS`` bits, so what is broadcast never grows with the data.
A key that was put in always passes; others pass at the rate at which the bitmap is full, and the
join behind the filter removes them. Filling up costs speed, never rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - BITS)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of all values of a long column, built on the executors and merged in Spark."""
    slot = _slot(F.col(column))
    blocks = (keys.where(F.col(column).isNotNull())
              .groupBy(F.bitmap_bucket_number(slot).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
              .collect())  # at most 2**BITS bits in all
    # Spark numbers bitmap blocks from 1, except that value 0 alone is in block 0.
    flags = np.zeros((1 << BITS) + (1 << 16), dtype=np.uint8)
    for row in blocks:
        bits = np.unpackbits(np.frombuffer(bytes(row.bits), np.uint8), bitorder="little")
        start = (row.block - 1) * len(bits) + 1 if row.block else 0
        flags[start:start + len(bits)] |= bits
    return np.packbits(flags, bitorder="little")


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the (unsigned 64-bit) keys may be in the filter."""
    slot = keys >> np.uint64(64 - BITS)
    return (bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def may_be_in(keys: DataFrame, column: str) -> Callable[[Column], Column] | None:
    """A test of long columns against the values of ``keys``, or None if there are none.

    Only the tested column is sent to Python, so rows with long texts can be split by it cheaply.
    """
    bitmap = key_filter(keys, column)
    if not bitmap.any():
        return None
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        return pd.Series(passes(shared.value, values.to_numpy().view(np.uint64)))
    return test
