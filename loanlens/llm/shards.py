"""Sharding into contiguous runs of atomic groups with the smallest possible largest shard.

Equal texts form a group that no cut may split. Groups are ordered by the hash of their text and gathered into a fixed
number of slices, so the list that the cuts are searched on has a bounded length for any corpus. The slices around the
cuts are then divided further and the search is repeated, which places each cut between single groups, or a few of them
in a very large corpus. Everything else is DataFrame work.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

#: Number of hash slices, and of parts that a slice around a cut is divided into. The driver holds one sum for each.
SLICES, PARTS = 1 << 16, 1 << 12
#: Blocks that a shard's rows are numbered in; each is small, whatever the texts are.
BLOCKS = 1 << 12


def greedy_cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Slices before the end of each shard, filling one after the other; None if the capacity is too small."""
    cuts, filled = [], 0
    for _ in range(shards):
        cut = bisect_right(ends, filled + capacity)
        cuts.append(cut)
        filled = ends[cut - 1] if cut else 0
    return cuts if cuts[-1] == len(ends) else None


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all sizes, by binary search."""
    ends = list(accumulate(sizes))
    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if greedy_cuts(ends, middle, shards) else (middle + 1, high)
    return low


def minimax_partition(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size. A size above the fair share gets a shard of its own; the rest is cut into runs.

    Without such sizes this is the contiguous partition whose largest shard is as small as possible.
    """
    shard_of, alone, left = [0] * len(sizes), 0, sum(sizes)
    rest = sorted(range(len(sizes)), key=lambda k: -sizes[k])
    while rest and shards - alone > 1 and sizes[rest[0]] * (shards - alone) > left:
        left -= sizes[rest[0]]
        shard_of[rest.pop(0)] = alone
        alone += 1
    rest.sort()
    kept = [sizes[k] for k in rest]
    cuts = greedy_cuts(list(accumulate(kept)), smallest_capacity(kept, shards - alone), shards - alone) or []
    start = 0
    for shard, cut in enumerate(cuts, alone):
        for k in rest[start:cut]:
            shard_of[k] = shard
        start = cut
    return shard_of


def _runs(slice_column: Column, slices: list[int], shard_of: list[int]) -> Column:
    """The shard of a slice as a lookup in a literal map of run starts; the slices are in ascending order."""
    starts = [k for k in range(len(slices)) if k == 0 or shard_of[k] != shard_of[k - 1]]
    found = F.lit(shard_of[0] if shard_of else 0)
    for k in starts[1:]:
        found = F.when(slice_column >= slices[k], F.lit(shard_of[k])).otherwise(found)
    return found.cast("int")


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    ``size`` is the text's UTF-8 length plus one. Shards hold near equal bytes (``law`` is "bytes", so ``grown_shard``,
    which only a key-based law defines, is null); equal texts share a shard. ``slot`` numbers a shard's documents
    from 0 without gaps. A null text counts as empty, repeated rows each get a slot, an empty table gives no rows, and
    a group larger than a fair share gets a shard of its own.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - 28).alias("spot"),  # its slice, and its part of that
            F.pmod(F.xxhash64(docs["doc_id"], F.lit("block")), F.lit(BLOCKS)).cast("int").alias("block"),
        ),
        "shard-rows",
    )
    spot = F.col("spot")
    slice_start = (F.floor(spot / PARTS) * PARTS).cast("long")
    sums = sorted(tuple(r) for r in rows.groupBy(slice_start).agg(F.sum("size")).collect())  # at most SLICES rows
    shard_of = minimax_partition([size for _, size in sums], shards)
    near = {
        sums[j][0]
        for k in range(1, len(sums))
        if shard_of[k] != shard_of[k - 1]
        for j in range(max(k - 2, 0), min(k + 2, len(sums)))
    }
    divided = rows.where(slice_start.isin(*near)) if near else rows.limit(0)
    parts = [tuple(r) for r in divided.groupBy("spot").agg(F.sum("size")).collect()]  # at most PARTS for each of these
    sums = sorted([entry for entry in sums if entry[0] not in near] + parts)
    shard_of = minimax_partition([size for _, size in sums], shards)
    placed = rows.withColumn("shard", _runs(spot, [s for s, _ in sums], shard_of))

    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "block")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
