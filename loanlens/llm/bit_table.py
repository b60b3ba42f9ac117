"""A table of bits that tells tasks which keys may be wanted, in the same few megabytes for every corpus.

It may say yes too often, the more so the more keys there are, but never no. Whoever asks it must check what it lets pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 26


def bit_table(keys: DataFrame) -> bytes:
    """TABLE_BITS bits in all, set where the ``key`` of a row falls. Keys are 64-bit hashes."""
    spot = F.shiftrightunsigned("key", 64 - TABLE_BITS) + 1
    buckets = keys.groupBy(F.bitmap_bucket_number(spot).alias("bucket"))
    table = bytearray(1 << TABLE_BITS - 3)
    for row in buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")).toLocalIterator():
        start = (row["bucket"] - 1) * len(row["bits"])
        table[start : start + len(row["bits"])] = row["bits"]
    return bytes(table)


def is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be among those that the table was made from."""
    spots = keys >> np.uint64(64 - TABLE_BITS)
    return table[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8) & 1 > 0
