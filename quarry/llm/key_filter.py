"""A fixed-size test for keys, to leave out most rows before a shuffle.

The keys of a table set bits in a bitmap of one size for every input.  The test is true
for each of these keys and, as long as the bitmap is not crowded, for few others, so an
exact join goes after it.  With more keys than the bitmap is made for, more rows pass
and the join moves more; its result stays the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**27 bits, 16 MB: a tenth of the other rows pass at about 14 million keys.
BITS = 27
#: Bits in one bitmap of ``bitmap_construct_agg``.
PAGE_BITS = 15


class Bitmap:
    """Bits by number; travels compressed, so that a table of few keys stays small."""

    def __init__(self, data: bytes | np.ndarray) -> None:
        self.data = np.frombuffer(data, np.uint8)

    def __reduce__(self) -> tuple:
        return unpacked, (zlib.compress(self.data, 1),)

    def holds(self, places: np.ndarray) -> np.ndarray:
        return (self.data[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def unpacked(packed: bytes) -> Bitmap:
    return Bitmap(zlib.decompress(packed))


def slot_of(key: Column) -> Column:
    """The bit that stands for a key."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BITS)


def key_filter(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that is true for every value in the only column of ``keys``."""
    slot = slot_of(F.col(keys.columns[0]))
    bits = keys.select(F.shiftright(slot, PAGE_BITS).alias("page"), (slot % (1 << PAGE_BITS)).alias("bit"))
    pages = bits.repartition("page").groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros((1 << (BITS - PAGE_BITS), 1 << (PAGE_BITS - 3)), np.uint8)
    for page, found in pages.collect():
        bitmap[page] = np.frombuffer(found, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(Bitmap(bitmap.reshape(-1)))

    @F.arrow_udf("boolean")
    def is_set(slots: pa.Array) -> pa.Array:
        return pa.array(shared.value.holds(slots.to_numpy(zero_copy_only=False)))

    return lambda key: is_set(slot_of(key))
