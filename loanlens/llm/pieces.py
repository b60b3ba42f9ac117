"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

The pieces and scores of a byte-pair model are used as they are. While the agenda of a unit's candidate merges is
worked off, best score first, each candidate is skipped when its keyed hash falls below the dropout rate. The same
seed gives the same segmentation on any machine; another seed gives another one. Every occurrence of a word draws
anew. All units of a block are worked on at once, one merge type of each unit at a time.

Texts are not normalized, and characters without a piece, the piece's own space mark among them, become byte pieces.
So decoding gives back every text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from loanlens.llm.text import mix, string_blocks
from loanlens.llm.units import gather

SPACE = "▁"
NEVER = np.int64(1) << 40
#: Characters whose merges are worked off together, few enough for the processor's cache.
CHARS_AT_ONCE = 1 << 17
#: White space among all code points.
WHITE = np.zeros(0x110000, dtype=bool)
WHITE[[code for code in range(0x3001) if chr(code).isspace()]] = True


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


class PieceModel:
    """Tables of a byte-pair piece model."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=os.path.expandvars(path))
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        names = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int64)
        plain = {names[i]: i for i in range(size) if i not in special and not model.is_byte(i)}

        self.char_ids = np.full(0x110000, -1, dtype=np.int64)
        for name, i in plain.items():
            if len(name) == 1 and name != SPACE:
                self.char_ids[ord(name)] = i
        self.char_ids[0x20] = plain[SPACE]

        scores = np.array([model.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        merges = {}
        for name, i in plain.items():
            for k in range(1, len(name)):
                left, right = plain.get(name[:k]), plain.get(name[k:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = i
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()], dtype=np.int64)
        self.ranks = ranks[self.merged].astype(np.int64)

        raw = [b"" if i in special else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for byte, i in enumerate(self.byte_ids.tolist()):
            raw[i] = bytes([byte])
        self.piece_lengths = np.array([len(piece) for piece in raw], dtype=np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(raw), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes that the pieces stand for."""
        return self.piece_bytes[gather(self.piece_starts[ids], self.piece_lengths[ids])].tobytes()

    def encode_units(self, units: list[str], dropout: float = 0.0, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all units, one after the other, and how many each has."""
        lengths = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
        seeds = np.full(len(units), seed & (2**64 - 1), dtype=np.uint64)
        return self._encode(code_points(units), lengths, dropout, seeds)

    def encode_texts(self, texts: list[str], dropout: float, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and how many each has. Every word draws by its text's seed and its position.

        A text is cut before single spaces between two characters that are not white space; no piece spans such a place.
        """
        chars = code_points(texts)
        bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)))))
        first = np.zeros(len(chars) + 1, dtype=bool)
        first[bounds] = True
        space = WHITE[chars]
        after = np.append(space[1:], False) & ~first[1:]
        before = np.append(False, space[:-1]) & ~first[:-1]
        starts = np.flatnonzero(first[:-1] | ((chars == 0x20) & ~before & ~after))
        lengths = np.diff(np.append(starts, len(chars)))
        heads = np.searchsorted(starts, bounds)
        position = gather(np.zeros(len(texts), dtype=np.int64), np.diff(heads))
        seeds = mix(np.repeat(seeds, np.diff(heads)) + position.astype(np.uint64))

        parts, counts, unit = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
        while unit < len(starts):
            end = max(int(np.searchsorted(starts, starts[unit] + CHARS_AT_ONCE)), unit + 1)
            begin, stop = int(starts[unit]), int(starts[end - 1] + lengths[end - 1])
            ids, count = self._encode(chars[begin:stop], lengths[unit:end], dropout, seeds[unit:end])
            parts.append(ids)
            counts.append(count)
            unit = end
        return np.concatenate(parts), np.diff(np.cumsum(np.concatenate(counts))[heads])

    def _encode(
        self, chars: np.ndarray, lengths: np.ndarray, dropout: float, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        chars = chars.astype(np.int64)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        place = gather(np.zeros(len(lengths), dtype=np.int64), lengths)
        limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        marks = mix(chars.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(marks)))
        ends = np.cumsum(lengths)
        unit_keys = mix(sums[ends] - sums[ends - lengths] + seeds)

        ids = self.char_ids[chars]
        ids = np.where(ids < 0, -1 - chars, ids)  # a character without a piece merges with nothing
        rank, merged = np.full(len(ids), NEVER), np.zeros(len(ids), dtype=np.int64)

        def look_up(at: np.ndarray) -> None:
            """Set the candidate merge of each symbol in ``at`` with the one after it."""
            rank[at] = NEVER
            at = at[at + 1 < len(ids)]
            at = at[(owner[at] == owner[at + 1]) & (ids[at] >= 0) & (ids[at + 1] >= 0)]
            pair = ids[at] << 32 | ids[at + 1]
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            hit = self.pairs[found] == pair
            at, found = at[hit], found[hit]
            if limit:
                spot = (place[at] << 40 | place[at + 1] << 20).astype(np.uint64) + self.merged[found].astype(np.uint64)
                taken = mix(mix(spot) ^ unit_keys[owner[at]]) >= limit
                at, found = at[taken], found[taken]
            rank[at], merged[at] = self.ranks[found], self.merged[found]

        done: list[tuple[np.ndarray, np.ndarray]] = []
        look_up(np.arange(len(ids)))
        while len(ids):
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.concatenate((heads, [len(ids)])))
            best = np.repeat(np.minimum.reduceat(rank, heads), sizes)
            over = best == NEVER
            if over.any():
                done.append((owner[over], ids[over]))
                left = ~over
                ids, owner, place, rank, merged, best = (x[left] for x in (ids, owner, place, rank, merged, best))
                if not len(ids):
                    break
            chosen = np.flatnonzero(rank == best)
            # In a run of overlapping equal merges, every other one counts, from the left.
            fresh = np.concatenate(([True], (chosen[1:] != chosen[:-1] + 1) | (owner[chosen[1:]] != owner[chosen[:-1]])))
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            ids[chosen] = merged[chosen]
            stale = np.zeros(len(ids), dtype=bool)
            stale[chosen] = True
            stale[np.maximum(chosen - 1, 0)] = True
            keep = np.ones(len(ids), dtype=bool)
            keep[chosen + 1] = False
            ids, owner, place, rank, merged, stale = (x[keep] for x in (ids, owner, place, rank, merged, stale))
            look_up(np.flatnonzero(stale))

        owner = np.concatenate([o for o, _ in done] or [owner])
        ids = np.concatenate([i for _, i in done] or [ids])
        order = np.argsort(owner, kind="stable")
        owner, ids = owner[order], ids[order]
        if (ids < 0).any():
            owner, ids = self._with_bytes(owner, ids)
        return ids.astype(np.uint32), np.bincount(owner, minlength=len(lengths))

    def _with_bytes(self, owner: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = {int(i): chr(-1 - int(i)).encode("utf-8", "surrogatepass") for i in np.unique(ids[ids < 0])}
        counts = np.ones(len(ids), dtype=np.int64)
        odd = np.flatnonzero(ids < 0)
        counts[odd] = [len(raw[i]) for i in ids[odd].tolist()]
        spread = np.repeat(ids, counts)
        spread[spread < 0] = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in ids[odd].tolist()), np.uint8)]
        return np.repeat(owner, counts), spread


@lru_cache(1)
def piece_model(path: str) -> PieceModel:
    """The model; a Python worker keeps it from task to task."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Per document: doc_id, piece ids, n_pieces, and whether decoding them gave the text back.

    The seed, the document's id and a word's position in it choose which merges are skipped, so each occurrence of a
    word draws its own segmentation. Null and empty texts have no pieces. Repeated rows each get a row; other columns
    are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "ids", "n_pieces", "restored"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for row, texts in string_blocks(batch.column("text")):
                keys = batch.column("doc_id").slice(row, len(texts))
                seeds = [blake2b(f"{seed}:{key}".encode(), digest_size=8).digest() for key in keys.to_pylist()]
                ids, counts = model.encode_texts(texts, dropout, np.frombuffer(b"".join(seeds), dtype=np.uint64))
                bounds = np.concatenate(([0], np.cumsum(counts)))
                sizes = np.concatenate(([0], np.cumsum(model.piece_lengths[ids])))[bounds]
                decoded = model.decode(ids)
                restored = [
                    decoded[sizes[i] : sizes[i + 1]] == text.encode("utf-8", "surrogatepass")
                    for i, text in enumerate(texts)
                ]
                columns = [
                    keys,
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))),
                    pa.array(counts, pa.int64()),
                    pa.array(restored, pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, ids array<int>, n_pieces long, restored boolean"
    )
