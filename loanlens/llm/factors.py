"""Removes long word sequences that a corpus holds more than once, wherever they stand.

The idea is that of relative Lempel-Ziv parsing: a document is split into factors, each the copy of a stretch that also
stands elsewhere, and whatever is repeated lies inside a long factor or across the border of two.

Every window of WINDOW words has an anchor, its GRAM-word piece with the least hash. Equal windows have equal anchors, so
the corpus is its own reference, indexed in blocks by anchor: a window can only occur in the block of its own anchor.

1. Neighbouring windows with one anchor form a stretch. Stretches that occur in full somewhere else become factors; most
   repeated text is settled by them, at one row for a dozen words.
2. At the borders of the factors, a stretch may be new as a whole and still hold a repeated window. There, windows are
   looked up one by one, if their anchor's block has more than one stretch.

Each task first settles what repeats among its own texts, so copies don't pile up under one key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.bit_table import bit_table, is_set
from loanlens.llm.storage import stored
from loanlens.llm.text import BASE, SliceHashes, mix, text_blocks, word_bounds
from loanlens.llm.units import gather

WINDOW, GRAM = 35, 12
#: Stretches that a task settles among themselves at once.
ROWS_AT_ONCE = 1 << 20

#: A stretch: its anchor and contents (hashed), which place it is, and its windows in the document; start is -1 for one
#: that others may be copies of, but that needs no answer itself. ``again`` is true for a known copy.
NAMES = ["anchor", "contents", "place", "doc", "mark", "start", "windows"]
STRETCHES = ", ".join(f"{name} long" for name in NAMES) + ", again boolean"


def block_stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of all texts in a block: anchor, text, start (in words of the block), windows; and window hashes."""
    starts, ends, firsts = word_bounds(data, bounds)
    letters = SliceHashes(data)
    words = mix(letters.of(starts, ends) + (ends - starts).astype(np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * letters.powers[: len(words)])))

    def contents(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((sums[last] - sums[first]) * letters.inverses[first] + (last - first).astype(np.uint64))

    count = len(words) - WINDOW + 1
    if count < 1:
        nothing = np.zeros(0, np.int64)
        return nothing.astype(np.uint64), nothing, nothing, nothing, firsts, contents
    place = np.arange(len(words) - GRAM + 1)
    grams = contents(place, place + GRAM)
    low = np.uint64(0xFFFFFFFF)
    least, width, step = grams & ~low | place.astype(np.uint64), WINDOW - GRAM + 1, 1
    while step * 2 <= width:
        least, step = np.minimum(least[:-step], least[step:]), step * 2
    if step < width:
        least = np.minimum(least[: step - width], least[width - step :])
    anchor = (least & low).astype(np.int64)
    texts = np.searchsorted(firsts, np.arange(count), side="right") - 1
    inside = np.arange(count) + WINDOW <= firsts[texts + 1]
    heads = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (texts[1:] != texts[:-1]))))
    windows = np.add.reduceat(inside.astype(np.int64), heads)  # a text's last windows would cross into the next text
    heads, windows = heads[windows > 0], windows[windows > 0]
    return grams[anchor[heads]], texts[heads], heads, windows, firsts, contents


def joined_spans(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans in the order of their documents, with neighbours joined."""
    order = np.lexsort((start, mark, doc))
    doc, mark, start, windows = (x[order] for x in (doc, mark, start, windows))
    ends = start + windows
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (start[1:] != ends[:-1])
    heads = np.flatnonzero(new)
    return doc[heads], mark[heads], start[heads], np.add.reduceat(windows, heads) if len(heads) else windows


def settled(rows: list[np.ndarray]) -> pa.RecordBatch:
    """Of equal stretches one stays to be compared with other tasks' stretches; the others' answer is known."""
    order = np.lexsort((rows[1], rows[0]))
    anchor, contents, place, doc, mark, start, windows = (x[order] for x in rows)
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (contents[1:] != contents[:-1])
    heads = np.flatnonzero(new)
    again = np.minimum.reduceat(place, heads) != np.maximum.reduceat(place, heads)
    known = ~new & (start >= 0) & np.repeat(again, np.diff([*heads, len(new)]))
    spans = joined_spans(*(x[known] for x in (doc, mark, start, windows)))
    lone = mix(spans[0].astype(np.uint64) + spans[1].astype(np.uint64))  # these have no partners and go anywhere
    columns = [
        np.concatenate((a[heads].view(np.int64), b.view(np.int64)))
        for a, b in zip((anchor, contents, place, doc, mark, start, windows), (lone, lone, lone, *spans))
    ]
    flags = np.concatenate((again, np.ones(len(lone), dtype=bool)))
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(flags)], names=[*NAMES, "again"])


def _stretch_finder(rows_at_once: int, shared=None):
    """Finds stretches; with a table of contested anchors, the single windows at the borders of known factors."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if shared is None else np.frombuffer(shared.value, dtype=np.uint8)
        held, size = [], 0
        for batch in batches:
            docs, marks = (batch.column(name).to_numpy() for name in ("doc", "mark"))
            for row, data, bounds in text_blocks(batch.column("text")):
                anchor, text, start, windows, firsts, contents = block_stretches(data, bounds)
                answered = np.zeros(len(anchor), dtype=bool)
                if table is not None:
                    wanted = np.flatnonzero(is_set(table, anchor))
                    factors = batch.column("spans").slice(row, len(bounds) - 1)
                    covered = in_spans(factors, firsts)
                    start, repeat = gather(start[wanted], windows[wanted]), np.repeat(wanted, windows[wanted])
                    anchor, text, windows, answered = anchor[repeat], text[repeat], np.ones_like(start), covered[start]
                if not len(anchor):
                    continue
                doc, mark, own = docs[row + text], marks[row + text], start - firsts[text]
                place = mix(mix(doc.astype(np.uint64) * np.uint64(BASE) + mark.astype(np.uint64)) + own.astype(np.uint64))
                held.append(
                    (anchor, contents(start, start + windows + WINDOW - 1), place, doc, mark, np.where(answered, -1, own), windows)
                )
                size += len(anchor)
                if size > rows_at_once:
                    yield settled([np.concatenate(part) for part in zip(*held)])
                    held, size = [], 0
        if held:
            yield settled([np.concatenate(part) for part in zip(*held)])

    return find


def in_spans(spans: pa.Array, firsts: np.ndarray, more: int = 0) -> np.ndarray:
    """For each word of a block, whether a window of its text's spans starts there; with ``more``, or so many before."""
    lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    start, windows = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "windows"))
    start = start + np.repeat(firsts[:-1], lengths)
    edge = np.zeros(firsts[-1] + 1, dtype=np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + windows + more, -1)
    return np.cumsum(edge) > 0


def copies(stretches: DataFrame) -> DataFrame:
    """All stretches, with ``again`` set where an equal one has another place."""
    equal = Window.partitionBy("anchor", "contents")
    other = F.min("place").over(equal) != F.max("place").over(equal)
    return stretches.withColumn("again", other | F.max("again").over(equal))


def spans_of_documents(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, data, bounds in text_blocks(batch.column("text")):
            raw = data.tobytes()
            texts = [raw[a:b].split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            firsts = np.concatenate(([0], np.cumsum([len(words) for words in texts]))).astype(np.int64)
            stays = ~in_spans(batch.column("spans").slice(row, len(texts)), firsts, WINDOW - 1)
            for words, first in zip(texts, firsts.tolist()):
                kept = list(compress(words, stays[first : first + len(words)].tolist()))
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
        arrays = [batch.column("doc_id"), *columns, batch.column("spans")]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_removed", "kept_sha256", "spans"])


def remove_repeated_passages(docs: DataFrame, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256, and the spans of repeated windows (start, windows).

    A word goes when it lies in WINDOW consecutive words that also start anywhere else, in the same document or another;
    so no copy of a repeated passage stays. ``kept_sha256`` is that of the other words, joined by single spaces.

    ``doc_id`` is a whole number and may be null. Null texts count as empty, and those with fewer than WINDOW words lose
    nothing. Rows that repeat both doc_id and text are one document and all get its result. Other columns are not read.
    """
    doc_id = docs["doc_id"].cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(0)).alias("doc"),
        F.xxhash64(doc_id.isNull(), docs["text"].cast("string")).alias("mark"),
        docs["text"].cast("string").alias("text"),
    )
    stretches = stored(copies(texts.mapInArrow(_stretch_finder(rows_at_once), STRETCHES)), "stretches")
    blocks = stretches.groupBy(F.col("anchor").alias("key"))
    contested = blocks.agg((F.bool_and("again") | (F.min("contents") == F.max("contents"))).alias("plain")).where("!plain")
    shared = docs.sparkSession.sparkContext.broadcast(bit_table(contested))
    factors = stretches.where("again AND start >= 0").select("doc", "mark", "start", "windows")
    parsed = texts.join(spans_of_documents(factors), ["doc", "mark"], "left")
    borders = copies(parsed.mapInArrow(_stretch_finder(rows_at_once, shared), STRETCHES)).where("again AND start >= 0")
    everything = stored(spans_of_documents(factors.union(borders.select(factors.columns))), "repeated-spans")
    return texts.join(everything, ["doc", "mark"], "left").mapInArrow(
        _remove,
        "doc_id long, n_words long, n_removed long, kept_sha256 string, spans array<struct<start: long, windows: long>>",
    )
