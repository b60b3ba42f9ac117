"""Exact removal of long substrings that a corpus repeats, at byte level.

Every byte is removed that a string of LENGTH bytes covers which also starts earlier in the corpus (a smaller doc_id,
or the same document further left). Strings never cross documents and are judged on the input.

The strings of a text are dealt out by anchors: the anchor of a string is its GRAM-byte piece with the least hash, so
equal strings have equal anchors, and neighbouring strings mostly share one. All strings of one anchor form a run.

1. Runs with equal bytes settle at once: all but the earliest are removed. Each task does so for its own runs before
   anything is shuffled, so a text with a million copies sends no more rows than there are tasks.
2. Runs that differ but share their anchor's piece are contested: some of their strings may be equal. Their bytes are
   fetched, the suffixes from the anchors on are sorted by hash comparison, and strings are equal when they agree on
   both sides of the anchor. Found strings are compared byte by byte before anything is removed.
3. Where very many different runs contest one piece (the edges of a passage that everyone quotes), they are dealt out
   anew by pieces of LONG_GRAM bytes. Strings that still meet then differ in their last few bytes only, so there are no
   more of them than ways to go on for a few letters, however many documents quote the passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored
from loanlens.llm.suffix_sort import sort_suffixes
from loanlens.llm.text import SliceHashes, mix, text_blocks
from loanlens.llm.units import gather

LENGTH = 100
GRAM = 32
#: Runs that a task settles among themselves at once.
RUNS_AT_ONCE = 1 << 20
#: Different runs with one piece from which on they are dealt out by longer pieces.
CROWD, LONG_GRAM = 256, 90
#: Bytes of runs, and of contested fragments, that a task compares at once; hashing takes some 40 times the fragments.
RUN_BYTES, FRAGMENT_BYTES = 1 << 25, 1 << 22

RUN_NAMES = ["piece", "run", "doc_id", "place"]
RUN_SCHEMA = "piece long, run long, doc_id long, place long"
TOP = np.uint64(0xFFFFFFFF00000000)


def packed(start: np.ndarray, strings: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """A run as one number: its start, its number of strings and the anchor's distance from the start."""
    return start << 16 | strings << 8 | anchor


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 16, place >> 8 & 255, place & 255


def text_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of all texts in a block: piece hash, hash of all bytes, number of the text, place in it."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    hashes, count = SliceHashes(data), len(data) - GRAM + 1
    grams = mix((hashes.sums[GRAM:] - hashes.sums[:-GRAM]) * hashes.inverses[:count])
    least, width, step = grams & TOP | np.arange(count, dtype=np.uint64), LENGTH - GRAM + 1, 1
    while step * 2 <= width:
        least, step = np.minimum(least[:-step], least[step:]), step * 2
    if step < width:
        least = np.minimum(least[: step - width], least[width - step :])
    anchor = (least & ~TOP).astype(np.int64)  # of the string that starts here
    for end in bounds[1:-1].tolist():
        anchor[max(end - LENGTH + 1, 0) : end] = -1  # would cross into the next text
    starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    ends = np.concatenate((starts[1:], [len(anchor)]))
    valid = anchor[starts] >= 0
    starts, ends = starts[valid], ends[valid]
    anchor = anchor[starts]
    text = np.searchsorted(bounds, starts, side="right") - 1
    run = mix(hashes.of(starts, ends + LENGTH - 1) + (ends - starts).astype(np.uint64))
    return grams[anchor], run, text, packed(starts - bounds[text], ends - starts, anchor - starts)


def earliest(doc: np.ndarray, place: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the first occurrence of each distinct key in corpus order, and rows that only repeat another row."""
    order = np.lexsort((place, doc, *keys))
    first, copy = np.zeros(len(doc), dtype=bool), np.zeros(len(doc), dtype=bool)
    new = np.zeros(len(doc), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    first[order] = new
    copy[order[1:]] = ~new[1:] & (doc[order][1:] == doc[order][:-1]) & (place[order][1:] == place[order][:-1])
    return first, copy


def _batch(piece: np.ndarray, run: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(x).view(np.int64)) for x in (piece, run, doc, place)]
    return pa.RecordBatch.from_arrays(columns, names=RUN_NAMES)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of all documents; ``place`` is negative (inverted) where a run is known to repeat an earlier one."""
    held: list[tuple[np.ndarray, ...]] = []

    def settle() -> pa.RecordBatch:
        piece, run, doc, place = (np.concatenate(x) for x in zip(*held))
        first, copy = earliest(doc, place, run, piece)
        spread = mix(doc.astype(np.uint64))  # settled runs need no partner, so they go anywhere
        columns = np.where(first, piece, spread), run, doc, np.where(first, place, ~place)
        return _batch(*(column[~copy] for column in columns))

    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for row, data, bounds in text_blocks(batch.column("text")):
            piece, run, text, place = text_runs(data, bounds)
            held.append((piece, run, ids[row + text], place))
            if sum(len(x[0]) for x in held) > RUNS_AT_ONCE:
                yield settle()
                held = []
    if held:
        yield settle()


def whole_pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Cut rows in order of piece into tables of little more than ``most`` bytes, none of which ends within a piece."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if size >= most:
            last = held[-1].column("piece")[-1].as_py()
            rest = int(np.searchsorted(batch.column("piece").to_numpy(), last, side="right"))
            if rest:
                held.append(batch.slice(0, rest))
            if rest == len(batch):
                continue
            yield pa.Table.from_batches(held)
            held, size, batch = [], 0, batch.slice(rest)
        if len(batch):
            held.append(batch)
            size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _contest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From all runs in order of piece, those that repeat (place inverted) and those contested; ``run`` marks crowds."""
    for table in whole_pieces(batches, RUN_BYTES):
        yield from _contest_pieces(table)


def _contest_pieces(table: pa.Table) -> Iterator[pa.RecordBatch]:
    piece, run, doc, place = (table.column(name).to_numpy() for name in RUN_NAMES)
    known = place < 0
    yield _batch(*(x[known] for x in (piece, run, doc, place)))
    piece, run, doc, place = (x[~known] for x in (piece, run, doc, place))
    first, copy = earliest(doc, place, run, piece)
    again = ~first & ~copy
    yield _batch(*(x[again] for x in (piece, run, doc)), ~place[again])
    piece, doc, place = (x[first] for x in (piece, doc, place))
    _, which, counts = np.unique(piece, return_inverse=True, return_counts=True)
    rivals = counts[which]
    crowd = (rivals > CROWD).astype(np.int64)
    yield _batch(*(x[rivals > 1] for x in (piece, crowd, doc, place)))


def fragments(data: np.ndarray, place: np.ndarray, piece: np.ndarray, crowd: np.ndarray) -> tuple[np.ndarray, ...]:
    """The contested runs of a text for the next shuffle: piece, place, and where their bytes start and end."""
    start, strings, anchor = unpacked(place)
    if crowd.any():
        many, few = np.flatnonzero(crowd), np.flatnonzero(crowd == 0)
        one = gather(start[many], strings[many])  # every string of the crowded runs
        hashes, steps = SliceHashes(data), np.arange(LENGTH - LONG_GRAM + 1)
        longer = mix(hashes.of(one[:, None] + steps, one[:, None] + steps + LONG_GRAM))
        least = longer.argmin(axis=1)
        owner = np.repeat(many, strings[many])
        heads = np.flatnonzero(
            np.concatenate(([True], (np.diff(one + least) != 0) | (np.diff(one) != 1) | (np.diff(owner) != 0)))
        )
        start = np.concatenate((start[few], one[heads]))
        strings = np.concatenate((strings[few], np.diff([*heads, len(one)])))
        anchor = np.concatenate((anchor[few], least[heads]))
        piece = np.concatenate((piece[few], longer[heads, least[heads]].view(np.int64)))
    return piece, packed(start, strings, anchor), start, start + strings + LENGTH - 1


def _cut_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["piece", "doc_id", "place", "bytes"]
    for batch in batches:
        docs = batch.column("doc_id").to_pylist()
        runs = batch.column("runs")
        for row, data, bounds in text_blocks(batch.column("text")):
            pieces, ids, places, cuts = [], [], [], []
            for k in range(len(bounds) - 1):
                text = data[bounds[k] : bounds[k + 1]]
                own = runs[row + k].values
                piece, place, start, end = fragments(
                    text, *(own.field(name).to_numpy(zero_copy_only=False) for name in ("place", "piece", "run"))
                )
                raw = text.tobytes()
                pieces.append(piece)
                places.append(place)
                ids.append(np.full(len(piece), docs[row + k]))
                cuts += [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
            columns = [pa.array(np.concatenate(x)) for x in (pieces, ids, places)]
            batch_out = pa.RecordBatch.from_arrays([*columns, pa.array(cuts, pa.binary())], names=names)
            # Equal fragments of one block: the earliest stands for all, the others are settled here.
            numbers: dict[bytes, int] = {}
            keys = np.array([numbers.setdefault(cut, len(numbers)) for cut in cuts], dtype=np.int64)
            first, copy = earliest(columns[1].to_numpy(), columns[2].to_numpy(), keys, columns[0].to_numpy())
            yield batch_out.filter(pa.array(first))
            if not (first | copy).all():
                rest = batch_out.filter(pa.array(~first & ~copy))
                settled = [rest.column(0), rest.column(1), pa.array(~rest.column(2).to_numpy())]
                yield pa.RecordBatch.from_arrays([*settled, pa.nulls(len(rest), pa.binary())], names=names)


def repeated_strings(
    piece: np.ndarray, doc: np.ndarray, place: np.ndarray, cuts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Of contested runs, the strings that also start earlier: (number of the run, start in the document)."""
    order = np.lexsort((place, doc, piece))
    piece, place = piece[order], place[order]
    start, strings, anchor = unpacked(place)
    data = np.frombuffer(b"".join(cuts[k] for k in order.tolist()), dtype=np.uint8)
    sizes = strings + LENGTH - 1
    base = np.cumsum(sizes) - sizes
    at = base + anchor
    hashes = SliceHashes(data)
    groups = np.unique(piece, return_counts=True)[1]
    ranked, shared = sort_suffixes(data, hashes, at, base + sizes - at, groups)
    after = np.concatenate((shared[1:], [0]))
    reach = np.maximum(shared, after)  # the most that a suffix shares with any other
    rows, places = [], []
    for left in range(LENGTH - GRAM + 1):
        own = anchor[ranked]
        use = (reach >= LENGTH - left) & (left <= own) & (left > own - strings[ranked])
        if not use.any():
            continue
        right_class = np.cumsum(shared < LENGTH - left)[use]
        run = ranked[use]
        keys = mix(hashes.of(at[run] - left, at[run])) + mix(right_class.astype(np.uint64))
        by_age = np.argsort(run)  # runs are numbered in corpus order within a piece
        run, keys = run[by_age], keys[by_age]
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        again = first[which] != np.arange(len(run))
        here, there = at[run[again]] - left, at[run[first[which[again]]]] - left
        span = np.arange(LENGTH)
        for k in range(0, len(here), 1 << 14):  # hashes may collide, bytes may not
            part = slice(k, k + (1 << 14))
            same = (data[here[part, None] + span] == data[there[part, None] + span]).all(axis=1)
            if not same.all():
                raise ArithmeticError("two different strings have the same hash; change BASE and run again")
        rows.append(run[again])
        places.append(start[run[again]] + anchor[run[again]] - left)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return order[np.concatenate(rows)], np.concatenate(places)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settled strings as stretches (doc_id, start, strings), from fragments in order of piece."""
    for table in whole_pieces(batches, FRAGMENT_BYTES):
        yield from _settle_pieces(table)


def _settle_pieces(table: pa.Table) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "strings"]
    place = table.column("place").to_numpy()
    known = place < 0
    start, strings, _ = unpacked(~place[known])
    columns = [pa.array(table.column("doc_id").to_numpy()[known]), pa.array(start), pa.array(strings)]
    yield pa.RecordBatch.from_arrays(columns, names=names)
    table = table.filter(pa.array(~known))
    if not len(table):
        return
    table = table.filter(
        pa.array(~earliest(*(table.column(name).to_numpy() for name in ("doc_id", "place", "piece")))[1])
    )
    doc = table.column("doc_id").to_numpy()
    cuts = table.column("bytes").to_pylist()
    run, start = repeated_strings(table.column("piece").to_numpy(), doc, table.column("place").to_numpy(), cuts)
    doc = doc[run]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    heads = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)))[: len(doc)])
    lengths = np.diff(np.concatenate((heads, [len(doc)])))
    columns = [pa.array(doc[heads]), pa.array(start[heads]), pa.array(lengths.astype(np.int64))]
    yield pa.RecordBatch.from_arrays(columns, names=names)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"]
    for batch in batches:
        stretches = batch.column("stretches")
        rows = []
        for row, data, bounds in text_blocks(batch.column("text")):
            for k in range(len(bounds) - 1):
                text = data[bounds[k] : bounds[k + 1]]
                spans, kept = [], text
                if stretches[row + k].is_valid:
                    own = stretches[row + k].values
                    start, strings = (own.field(n).to_numpy(zero_copy_only=False) for n in ("start", "strings"))
                    edge = np.zeros(len(text) + 1, dtype=np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + strings + LENGTH - 1, -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                    spans, kept = turns.reshape(-1, 2).tolist(), text[~gone]
                rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept.tobytes()).hexdigest(), spans))
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(),) * 3 + (pa.string(),))]
        removed = pa.array([r[4] for r in rows], pa.list_(pa.list_(pa.int64())))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, removed], names=names)


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the removed byte ranges.

    ``doc_id`` is a whole number below 2**62 and defines which copy is the earliest; rows without one come last. Rows
    that repeat a doc_id must repeat its text too; they are one document and all get its result. Null texts count as
    empty, and texts below 100 bytes lose nothing. Other columns are not read.
    """
    text, given = docs["text"].cast("string"), docs["doc_id"].cast("long")
    last = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62)
    texts = docs.select(F.coalesce(given, last).alias("doc_id"), text.alias("text"))
    runs = texts.mapInArrow(_find_runs, RUN_SCHEMA).repartition("piece").sortWithinPartitions("piece")
    runs = runs.mapInArrow(_contest, RUN_SCHEMA)
    runs = stored(runs, "text-runs")
    contested = runs.where("place >= 0").groupBy("doc_id")
    contested = contested.agg(F.collect_list(F.struct("piece", "run", "place")).alias("runs"))
    cut = texts.join(contested, "doc_id").mapInArrow(_cut_fragments, "piece long, doc_id long, place long, bytes binary")
    late = cut.repartition("piece").sortWithinPartitions("piece")
    late = late.mapInArrow(_settle, "doc_id long, start long, strings long")
    place = F.bitwise_not("place")
    early = runs.where("place < 0").select(
        "doc_id", F.shiftright(place, 16).alias("start"), F.shiftright(place, 8).bitwiseAND(255).alias("strings")
    )
    stretches = early.union(late).groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("stretches"))
    removed = texts.join(stretches, "doc_id", "left").mapInArrow(
        _remove,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<array<long>>",
    )
    return removed.withColumn("doc_id", F.when(F.col("doc_id") < 1 << 62, F.col("doc_id")))
