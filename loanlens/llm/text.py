"""Byte-level helpers that the text operators share: bounded blocks, words, slice hashes and shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

#: White space as the word pattern [^\x20\x09-\x0D]+ has it.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column of texts into (first row, UTF-8 bytes, bounds); row i of a block is data[bounds[i]:bounds[i + 1]].

    A null text counts as an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text's start and the end of the last."""
    inside = ~IS_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word ends where its text ends
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking odd value for every byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


class SliceHashes:
    """Polynomial hashes modulo 2**64 of any slices of a buffer, each in constant time, from one running sum.

    Equal slices have equal hashes wherever they lie. Unequal ones may collide, so results that must be exact compare
    the bytes of slices with equal hashes.
    """

    powers = inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        if size > len(SliceHashes.powers):  # kept for the next block
            SliceHashes.powers, SliceHashes.inverses = (np.full(size, b, dtype=np.uint64) for b in (BASE, INVERSE))
            for powers in (SliceHashes.powers, SliceHashes.inverses):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        self.sums = np.zeros(size, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[: size - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of `words` lower-cased words, hashed to 64 bits.

    A text with fewer words has its whole word sequence as the only shingle; one without words has none.
    """
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, bounds)
    hashes = mix(SliceHashes(data).of(starts, ends) + (ends - starts).astype(np.uint64))
    rolled = hashes[: max(len(hashes) - words + 1, 0)].copy()
    for k in range(1, words):
        rolled = rolled * np.uint64(BASE) + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if last - first >= words:
            yield np.unique(rolled[first : last - words + 1])
        elif last > first:
            value = np.uint64(last - first)
            with np.errstate(over="ignore"):
                for h in hashes[first:last]:
                    value = value * np.uint64(BASE) + h
            yield mix(np.array([value], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def string_blocks(texts: pa.Array, block_bytes: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Like text_blocks, with the texts as strings."""
    for row, _, bounds in text_blocks(texts, block_bytes):
        yield row, [text or "" for text in texts.slice(row, len(bounds) - 1).to_pylist()]
