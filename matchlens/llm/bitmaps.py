"""Sets of 64-bit numbers as bitmaps of a fixed size, to skip rows before a shuffle.

A bitmap may hold a number that was never put in, but never misses one.  Users
therefore get whole results at any size; a fuller bitmap only skips less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.stages import shuffles_removed

BITS = 27  # 16 MB, whatever the size of the data
_BUCKET = 32768  # bits in each of Spark's partial bitmaps


def bitmap_of(df: DataFrame, column: str, width: int = 64) -> np.ndarray:
    """The bitmap of a column of hashes of ``width`` bits; two bits stand for each number."""
    places = [F.shiftrightunsigned(column, width - BITS) + 1, F.col(column).bitwiseAND((1 << BITS) - 1) + 1]
    with shuffles_removed(df.sparkSession):
        parts = (df.select(F.explode(F.array(*places)).alias("place"))
                 .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))).collect()
    bitmap = np.zeros(1 << (BITS - 3), dtype=np.uint8)
    for row in parts:
        first = (row["bucket"] - 1) * (_BUCKET // 8)
        bitmap[first:first + _BUCKET // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap


def contains(bitmap: np.ndarray, values: np.ndarray, width: int = 64) -> np.ndarray:
    """For each unsigned number of ``width`` bits, whether the bitmap may hold it."""
    result = np.ones(len(values), dtype=bool)
    for places in (values >> np.uint64(width - BITS), values & np.uint64((1 << BITS) - 1)):
        result &= (bitmap[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return result
