"""Benchmark decontamination: find benchmark passages in documents, also slightly edited ones.

The q-gram lemma: one edit destroys at most q of a passage's q-grams, so a passage with few edits still shares many of
them with its source, all near one diagonal (place in the document minus place in the benchmark). Shared q-grams are
counted in overlapping bands of diagonals, for every window of a passage's least length. What reaches the bound is
verified by an alignment within a band, which may also reach beyond the shared q-grams. Where the whole has too many
edits, the longest stretch in it that has few enough counts.

Letter case (A-Z) and the kind and amount of white space make no difference.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loanlens.llm.text import IS_SPACE, LOWER, SliceHashes, text_blocks
from loanlens.llm.units import gather

GRAM = 12
#: Characters of an item that must occur together; of a shorter item, SHORT_PERCENT percent.
PASSAGE, SHORT_PERCENT = 80, 80
#: Edits allowed for each hundred characters.
EDIT_PERCENT = 5
#: Benchmark bytes indexed at once; a larger benchmark is worked on in several blocks.
BLOCK_BYTES = 8 << 20
#: Items are searched for stretches in parts of this many bytes, which overlap by a passage.
PART = 640
SLOTS = 1 << 22


def squeezed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with one blank for each run of white space, and the place of each in the input."""
    space = IS_SPACE[data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    places = np.flatnonzero(keep)
    return np.where(space[places], np.uint8(0x20), LOWER[data[places]]), places


def banded_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Edit distance of two byte strings, or ``most`` + 1 if it is larger; only diagonals within ``most`` are filled."""
    if len(a) == len(b) and np.array_equal(a, b):
        return 0
    if abs(len(a) - len(b)) > most:
        return most + 1
    shifts = np.arange(-most, most + 1)  # cell k of row i stands for a[:i] against b[:i + shifts[k]]
    row = np.where(shifts >= 0, shifts, most + 1)
    padded = np.concatenate((np.full(most + 1, -1), b, np.full(2 * most + 1, -1)))
    for i, byte in enumerate(a, 1):
        ends = i + shifts
        row = np.minimum(row + (padded[ends + most] != byte), np.append(row[1:], most) + 1)
        row = np.where(ends == 0, i, row)
        row = np.where((ends < 0) | (ends > len(b)), most + 1, row)
        row = np.minimum.accumulate(row - shifts) + shifts  # insertions
        if row.min() > most:
            return most + 1
    return int(min(row[len(b) - len(a) + most], most + 1))


def longest_stretch(a: np.ndarray, b: np.ndarray, need: int, width: int) -> tuple[int, int, int] | None:
    """The part of ``b`` that holds the longest stretch of ``a`` within the allowed edits, as (start, end, edits).

    The stretch has at least ``need`` bytes and starts and ends on equal ones; None if there is none. All starts are
    aligned at once, on diagonals within ``width``, and given up when what is left of ``a`` cannot make up for their
    edits; the time grows with the square of the length of ``a``.
    """
    shifts = np.arange(-width, width + 1)
    edit = len(shifts)  # a cell is its edits times this, plus the diagonal that it started on
    never = edit * (len(a) + len(b) + 2)
    padded = np.concatenate((np.full(width, -1), b, np.full(len(a) + width, -1)))
    starts = np.arange(len(a) - need + 1)
    cells = np.tile(np.arange(edit), (len(starts), 1))
    best = None
    for size in range(1, len(a) + 1):
        inside = starts + size <= len(a)
        starts, cells = starts[inside], cells[inside]
        if not len(starts):
            break
        ends = starts + size - 1
        equal = padded[ends[:, None] + shifts + width] == a[ends][:, None]
        matched = np.where(equal, cells, never)
        if size >= need:
            at = int(matched.argmin())
            edits, origin = divmod(int(matched.flat[at]), edit)
            if edits <= size * EDIT_PERCENT // 100:
                row, shift = divmod(at, edit)
                best = int(starts[row]) + origin - width, int(ends[row]) + shift - width + 1, edits
        if size > 1:
            matched = np.minimum(matched, cells + edit)
            matched[:, :-1] = np.minimum(matched[:, :-1], cells[:, 1:] + edit)
        cells = np.minimum.accumulate(matched - shifts * edit, axis=1) + shifts * edit  # insertions
        alive = cells.min(axis=1) // edit <= (len(a) - starts) * EDIT_PERCENT // 100
        starts, cells = starts[alive], cells[alive]
    return best


def unrepeated(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the places hold a q-gram that none of the GRAM q-grams before it equals.

    A ruler of dashes or the like has as many equal q-grams as characters; only its first ones are kept, in the benchmark
    and in the documents alike.
    """
    fresh = np.ones(len(places), dtype=bool)
    for back in range(1, GRAM + 1):
        fresh &= (places < back) | (hashes[places] != hashes[np.maximum(places - back, 0)])
    return fresh


@dataclass
class GramIndex:
    """The q-grams of a block of benchmark items, all items laid end to end."""

    data: np.ndarray
    bounds: np.ndarray
    need: np.ndarray
    grams: np.ndarray
    places: np.ndarray
    threshold: np.ndarray
    slack: int
    tiny: dict[bytes, list[int]]  # items shorter than a q-gram; they count where they are the whole text

    @classmethod
    def of(cls, texts: list[str]) -> GramIndex:
        parts = [squeezed(np.frombuffer(text.strip().encode(), dtype=np.uint8))[0] for text in texts]
        sizes = np.array([len(part) for part in parts], dtype=np.int64)
        data, bounds = np.concatenate(parts), np.concatenate(([0], np.cumsum(sizes)))
        need = np.where(sizes < 2 * GRAM, sizes, np.minimum(PASSAGE, sizes * SHORT_PERCENT // 100))
        edits = np.where(sizes < 2 * GRAM, 0, need * EDIT_PERCENT // 100 + 1)
        owner = np.repeat(np.arange(len(parts)), sizes)
        starts = np.arange(max(len(data) - GRAM + 1, 0))
        hashes = SliceHashes(data).of(starts, starts + GRAM)
        starts = starts[(owner[starts] == owner[starts + GRAM - 1]) & unrepeated(hashes, starts)]
        # The least number of q-grams in any window of `need` bytes, less what the edits and the window's start may cost.
        kept = np.concatenate((np.zeros(len(data) + 1, dtype=np.int64), [0]))
        kept[starts + 1] = 1
        kept = np.cumsum(kept)
        least = np.zeros(len(parts), dtype=np.int64)
        for k, (first, last, size) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), need.tolist())):
            if size >= GRAM:
                windows = np.arange(first, last - size + 1)
                least[k] = (kept[windows + size - GRAM + 1] - kept[windows]).min()
        threshold = np.maximum(least - GRAM * edits - 1, 1)
        order = np.argsort(hashes[starts], kind="stable")
        tiny: dict[bytes, list[int]] = {}
        for k in np.flatnonzero((sizes > 0) & (sizes < GRAM)).tolist():
            tiny.setdefault(parts[k].tobytes(), []).append(k)
        slack = int(edits.max(initial=0)) + 1
        return cls(data, bounds, need, hashes[starts][order], starts[order], threshold, slack, tiny)

    def slots(self) -> np.ndarray:
        """Marks the hashes that occur, by their highest bits."""
        marks = np.zeros(SLOTS, dtype=bool)
        marks[(self.grams >> np.uint64(42)).astype(np.int64)] = True
        return marks

    def regions(self, data: np.ndarray, bounds: np.ndarray, marks: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Verified regions as (text, item, start, end, edits), in bytes of the block, the longest of each pair first."""
        text, at = squeezed(data)
        edges = np.searchsorted(at, bounds)
        starts = np.arange(max(len(text) - GRAM + 1, 0))
        hashes = SliceHashes(text).of(starts, starts + GRAM)
        best: dict[tuple[int, int], tuple[int, int, int, int, int]] = {}
        for short in np.flatnonzero(np.diff(edges) <= GRAM + 1).tolist() if self.tiny else ():
            whole = text[edges[short] : edges[short + 1]].tobytes()
            for item in self.tiny.get(whole.strip(), ()):
                first = int(edges[short]) + len(whole) - len(whole.lstrip())
                best[short, item] = (short, item, first, first + len(whole.strip()), 0)
        starts = np.flatnonzero(marks[(hashes >> np.uint64(42)).astype(np.int64)])
        starts = starts[unrepeated(hashes, starts)]
        low = np.searchsorted(self.grams, hashes[starts])
        high = np.searchsorted(self.grams, hashes[starts], side="right")
        i, j = np.repeat(starts, high - low), self.places[gather(low, high - low)]
        doc = np.searchsorted(edges, i, side="right") - 1
        inside = i + GRAM <= edges[doc + 1]
        i, j, doc = i[inside], j[inside], doc[inside]
        item = np.searchsorted(self.bounds, j, side="right") - 1

        # Every hit lies in two bands, so hits on diagonals within `slack` of each other share one of them.
        diagonal = i - j + len(self.data)
        width = 2 * self.slack
        band = np.concatenate((diagonal // width * 2, (diagonal + self.slack) // width * 2 + 1))
        i, j, doc, item = (np.tile(x, 2) for x in (i, j, doc, item))
        order = np.lexsort((i, band, item, doc))
        i, j, doc, item, band = (x[order] for x in (i, j, doc, item, band))
        group = np.cumsum(
            np.concatenate(([False], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (band[1:] != band[:-1])))[: len(i)]
        )
        key = group * (2 * len(text) + PASSAGE) + i
        reach = np.searchsorted(key, key + self.need[item] + self.slack - GRAM, side="right")  # hits of one window
        full = np.flatnonzero(reach - np.arange(len(i)) >= self.threshold[item])
        if len(full):  # windows that overlap belong to one region
            fresh = np.concatenate(([True], full[1:] >= np.maximum.accumulate(reach[full])[:-1]))
            heads = full[fresh]
            tails = np.maximum.reduceat(reach[full], np.flatnonzero(fresh)) - 1
            for head, tail in zip(heads.tolist(), tails.tolist()):
                pair = int(doc[head]), int(item[head])
                span = int(j[head : tail + 1].min()), int(j[head : tail + 1].max()) + GRAM
                limits = int(edges[pair[0]]), int(edges[pair[0] + 1])
                found = self.verified(text, limits, pair[1], (int(i[head]), int(i[tail]) + GRAM), span)
                if found and (pair not in best or best[pair][3] - best[pair][2] < found[1] - found[0]):
                    best[pair] = (*pair, *found)
        return [(d, q, int(at[a]), int(at[b - 1]) + 1, e) for d, q, a, b, e in best.values()]


    def verified(
        self, text: np.ndarray, limits: tuple[int, int], item: int, region: tuple[int, int], span: tuple[int, int]
    ) -> tuple[int, int, int] | None:
        """The longest passage around a region of a text that matches a span of an item, as (start, end, edits).

        Both are extended by what a passage may have beyond its first and last shared q-gram.
        """
        need, more = int(self.need[item]), PASSAGE
        before = min(more, span[0] - int(self.bounds[item]))
        after = min(more, int(self.bounds[item + 1]) - span[1])
        a = self.data[span[0] - before : span[1] + after]
        start = max(region[0] - before, limits[0])
        b = text[start : min(region[1] + after, limits[1])]
        most = len(a) * EDIT_PERCENT // 100
        edits = banded_distance(a, b, most) if len(a) >= need else most + 1
        if edits <= most:
            return start, start + len(b), edits
        # The text may begin or end within the extension, so places in it are counted from the region.
        lead, width, best = region[0] - before - start, 4 * self.slack, None
        padded = np.concatenate((np.full(-lead, -1), b)) if lead < 0 else b
        whole = longest_stretch(a, padded, len(a), width) if len(a) >= need else None
        if whole:
            return start + min(lead, 0) + whole[0], start + min(lead, 0) + whole[1], whole[2]
        for first in range(0, max(len(a) - PASSAGE, 1), PART - PASSAGE):
            low = max(first - width, 0)
            part = longest_stretch(a[first : first + PART], padded[low : first + PART + width], need, width + first - low)
            if part and (best is None or part[1] - part[0] > best[1] - best[0]):
                best = part[0] + low, part[1] + low, part[2]
        return best and (start + min(lead, 0) + best[0], start + min(lead, 0) + best[1], best[2])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[tuple[list, GramIndex]]:
    """The benchmark's item ids and index, in blocks of bounded size."""
    items = benchmark.select("item_id", benchmark["text"].cast("string").alias("text"))
    items = items.where(F.trim("text") != "")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()  # about BLOCK_BYTES
        if rows:
            yield [row["item_id"] for row in rows], GramIndex.of([row["text"] for row in rows])


def _shared(docs: DataFrame, index: GramIndex) -> Callable[[pa.Array], Iterator[tuple[int, np.ndarray, list]]]:
    known = docs.sparkSession.sparkContext.broadcast(index)

    def scan(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list]]:
        marks = known.value.slots()
        for row, data, bounds in text_blocks(texts):
            yield row, data, [(row + d, bounds[d], *rest) for d, *rest in known.value.regions(data, bounds, marks)]

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, start, end, edits.

    The range is the longest such passage found, in characters, end exclusive. Items shorter than two q-grams must occur
    without an edit, and those shorter than one must be the whole text. Null and empty items are left out; null and empty
    texts contain nothing. Repeated documents or items each give rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType
    schema = f"doc_id {id_type}, item_id {item_type.simpleString()}, start long, end long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items, index in benchmark_blocks(benchmark):
        scan = _shared(docs, index)

        def search(batches: Iterator[pa.RecordBatch], scan=scan, items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, ids, ranges = [], [], []
                for _, data, regions in scan(batch.column("text")):
                    for row, first, item, start, end, edits in regions:
                        chars = np.cumsum((data[first:end] & 0xC0) != 0x80)
                        begin = int(chars[start - first - 1]) if start > first else 0
                        rows.append(row)
                        ids.append(items[item])
                        ranges.append((begin, int(chars[-1]), edits))
                columns = [batch.column("doc_id").take(pa.array(rows, pa.int64()))]
                columns.append(pa.array(ids, to_arrow_type(item_type)))
                columns += [pa.array([r[k] for r in ranges], pa.int64()) for k in range(3)]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "start", "end", "edits"])

        texts = docs.select("doc_id", docs["text"].cast("string").alias("text"))
        found = found.union(texts.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without the documents that contain a benchmark passage; nothing is shuffled.

    Null and empty texts stay. Repeated rows stay or go alike.
    """
    place = docs.columns.index("text")
    for _, index in benchmark_blocks(benchmark):
        scan = _shared(docs, index)

        def clean(batches: Iterator[pa.RecordBatch], scan=scan) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for _, _, regions in scan(batch.column(place)):
                    keep[[region[0] for region in regions]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
