"""Removal of repeated strings where very many texts quote one passage, and with odd rows. All texts are made up."""

import hashlib
import random

import pyarrow as pa

from loanlens.llm.substrings import CROWD, remove_repeated_substrings, whole_pieces


def invented(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice("abcdé fgh") for _ in range(size))


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Texts in the order of their ids, those without one last; rows that repeat both are one document."""
    documents = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    seen, results = set(), {}
    for row in documents:
        raw = (row[1] or "").encode()
        gone = set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k : k + 100])
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        results[row] = (row[0], len(raw), len(gone), hashlib.sha256(kept).hexdigest())
    return sorted((results[row] for row in rows), key=str)


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()), key=str)


def test_a_passage_that_very_many_texts_quote(spark):
    passage = invented(1, 400)
    rows = [(k, invented(100 + k, 5 + k % 130) + passage + invented(9000 + k, k % 140)) for k in range(2 * CROWD)]
    rows += [(5000 + k, invented(100 + k, 5 + k % 130)[-3:] + passage[: 150 + k]) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(remove_repeated_substrings(docs.repartition(7))) == brute_force(rows)


def test_repeated_rows_are_one_document_and_rows_without_an_id_come_last(spark):
    one, two = invented(2, 700), invented(3, 300)
    rows = [(7, one), (7, one), (3, two), (9, one[200:500] + two), (None, two), (None, two), (None, one[:50] * 4), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 4):
        assert found(remove_repeated_substrings(docs.repartition(parts))) == brute_force(rows)


def test_a_task_compares_a_bounded_part_of_its_pieces_at_once():
    pieces = sorted(random.Random(4).choices(range(-50, 50), k=2000)) + [60] * 300
    batches = pa.table({"piece": pa.array(pieces, pa.int64())}).to_batches(max_chunksize=70)
    tables = [table.column("piece").to_pylist() for table in whole_pieces(iter(batches), 800)]
    assert sum(tables, []) == pieces
    assert all(one[-1] < other[0] for one, other in zip(tables, tables[1:]))
    assert max(map(len, tables[:-1])) < 300
