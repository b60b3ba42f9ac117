"""Token files: Arrow streams of equal-length sequences and masks that are read in place.

A corpus is tokenized in ascending document order. Each task writes one file, in which documents follow each other
without gaps: record batches of fixed-size lists, all of SEQUENCE ids and SEQUENCE mask bits, so the place of any
token follows from its number. Only a file's last sequence is padded; the mask is 0 there.

Every attempt of a task writes a file of its own name, and only files named in the stored index count. A repeated or
half-finished task therefore does no harm.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.storage import scratch_path, stored
from loanlens.llm.text import string_blocks
from loanlens.llm.units import UnitEncoder, gather

SEQUENCE = 2048
BATCH_ROWS = 128
#: Units that the tokenizer gets as one text.
UNITS_AT_ONCE = 256


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(others)}


@lru_cache(2)
def library_encoder(path: str, plain_names: bool = False) -> UnitEncoder:
    """An encoder of the tokenizers library; a Python worker keeps it, and its cache, from task to task.

    Environment variables in the path are those of the process that encodes. With ``plain_names``, the name of a special
    token in a text is ordinary text; otherwise the library turns it into that token.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already has a task on every core
    tokenizer = Tokenizer.from_file(os.path.expandvars(path))
    tokenizer.encode_special_tokens = plain_names

    blank = byte_letters()[ord(" ")]
    after_blank = np.zeros(1 + max(tokenizer.get_vocab().values(), default=0), dtype=bool)
    after_blank[[i for name, i in tokenizer.get_vocab().items() if name[:1] == blank]] = True

    def encode_each(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [encoding.ids for encoding in tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(lengths.sum())), lengths

    def encode_joined(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Units with one blank each, at their start: in the joined text, a token with a blank starts each of them."""
        ids, _ = encode_each(["".join(units[k : k + UNITS_AT_ONCE]) for k in range(0, len(units), UNITS_AT_ONCE)])
        starts = np.flatnonzero(after_blank[ids])
        if len(starts) != len(units):  # a special token took a blank in
            return encode_each(units)
        return ids, np.diff(starts, append=len(ids))

    def encode(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        one_blank = np.array([unit[:1] == " " and unit.count(" ") == 1 for unit in units], dtype=bool)
        order = np.argsort(~one_blank, kind="stable")
        joined = int(one_blank.sum())
        parts = [units[k] for k in order.tolist()]
        (ids, lengths), (more_ids, more_lengths) = encode_joined(parts[:joined]), encode_each(parts[joined:])
        ids, lengths = np.concatenate((ids, more_ids)), np.concatenate((lengths, more_lengths))
        place = np.argsort(order)
        return ids[gather((np.cumsum(lengths) - lengths)[place], lengths[place])], lengths[place]

    encoder = UnitEncoder(encode)
    encoder.vocabulary = tokenizer.get_vocab_size()
    return encoder


class TokenWriter:
    """Appends ids to a new token file; ids take two bytes each if the vocabulary allows it."""

    def __init__(self, path: str, vocabulary: int):
        self.kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32
        lists = [pa.list_(kind, SEQUENCE) for kind in (pa.from_numpy_dtype(self.kind), pa.bool_())]
        self.schema = pa.schema([("ids", lists[0]), ("mask", lists[1])])
        system, local = pyarrow.fs.FileSystem.from_uri(path)
        system.create_dir(os.path.dirname(local), recursive=True)
        self.sink = system.open_output_stream(local)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        full = SEQUENCE * BATCH_ROWS
        if self.held >= full:
            data = np.concatenate(self.waiting)
            whole = len(data) // full * full
            for start in range(0, whole, full):
                self._write(data[start : start + full], full)
            self.waiting, self.held = [data[whole:]], len(data) - whole

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), SEQUENCE) for values in (ids, mask)]
        self.stream.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.written += used

    def close(self) -> None:
        if self.held:
            data = np.concatenate(self.waiting)
            self._write(np.pad(data, (0, -len(data) % SEQUENCE)), len(data))
        self.stream.close()
        self.sink.close()


class TokenReader:
    """Random access to a token file. On a local disk the file is mapped, and arrays are views of it."""

    def __init__(self, path: str):
        system, local = pyarrow.fs.FileSystem.from_uri(path)
        mapped = isinstance(system, pyarrow.fs.LocalFileSystem)
        self.source = pa.memory_map(local) if mapped else system.open_input_stream(local)
        with pa.ipc.open_stream(self.source) as stream:
            self.batches = list(stream)

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence k."""
        ids, mask = (column[k % BATCH_ROWS].values for column in self.batches[k // BATCH_ROWS].columns)
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` on."""
        size, parts = SEQUENCE * BATCH_ROWS, []
        while count > 0:
            ids = self.batches[start // size].column(0).flatten().to_numpy()
            part = ids[start % size : start % size + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Tokenize all documents into files and return their index: doc_id, file, position, n_tokens and start.

    ``position`` counts tokens in the file, ``start`` those of all documents before. Documents are in ascending doc_id
    order, nulls first, repeated ids in order of their text. Null and empty texts have the end id only. ``folder``
    must be one that all executors see; it defaults to a new one beside the session's checkpoints.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "file_no", "file", "position", "n_tokens"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        path = f"{folder}/part-{number:06d}-{uuid.uuid4().hex}.arrows"
        encoder, writer, position = library_encoder(tokenizer_path), None, 0
        for batch in batches:
            for row, texts in string_blocks(batch.column("text")):
                writer = writer or TokenWriter(path, max(encoder.vocabulary, end_id + 1))
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, np.uint32(end_id))
                writer.append(ids)
                counts = counts + 1
                places = position + np.cumsum(counts) - counts
                position += len(ids)
                rows = len(texts)
                columns = [
                    batch.column("doc_id").slice(row, rows),
                    pa.array(np.full(rows, number), pa.int64()),
                    pa.array([path] * rows, pa.string()),
                    pa.array(places, pa.int64()),
                    pa.array(counts, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        if writer:
            writer.close()

    ordered = (
        docs.select("doc_id", docs["text"].cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    index = stored(
        ordered.mapInArrow(write, f"doc_id {id_type}, file_no long, file string, position long, n_tokens long"),
        "token-index",
    )
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = index.groupBy("file_no").agg(F.sum("n_tokens").alias("tokens"))
    offsets = offsets.select("file_no", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    return index.join(offsets, "file_no").select(
        "doc_id", "file", "position", "n_tokens", (F.col("offset") + F.col("position")).alias("start")
    )


def read_token_checksums(index: DataFrame) -> DataFrame:
    """Read every indexed document's tokens back from the files: doc_id, start, n_tokens and ids_crc32."""
    id_type = index.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            sums = []
            for file, position, count in zip(*(batch.column(c).to_pylist() for c in ("file", "position", "n_tokens"))):
                if file != path:
                    path, reader = file, TokenReader(file)
                sums.append(zlib.crc32(np.ascontiguousarray(reader.tokens(position, count), dtype="<u4")))
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return (
        index.repartition("file")
        .sortWithinPartitions("file", "position")
        .mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
    )
