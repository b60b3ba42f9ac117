"""Removal of repeated passages against looking at every window. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from loanlens.llm.factors import remove_repeated_passages

DOCS = "doc_id long, text string, n_words string, spans string"


def invented(seed: int, words: int, letters: str = "abcdefghij") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(1, 5))) for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    base = [invented(k, 20 + 11 * k) for k in range(20)]
    texts = [None, "", " \n", "one", *map(" ".join, base), *map("\n ".join, base[5:9]), " ".join(base[3] * 3)]
    texts += ["la " * 90, "la " * 34, "la " * 35, "é" * 200]
    header = invented(99, 60)
    for k in range(60):  # a passage that many texts quote, with other words around it or within
        quoted = header[: 30 + k % 31] + ["changed"] * (k % 7 == 0) + header[30 + k % 31 :]
        texts.append(" ".join(invented(200 + k, k % 40) + quoted + invented(300 + k, 25)))
    for k in range(30):  # near copies
        words = list(base[15 + k % 5])
        words[(k * 37) % len(words)] = f"new{k}"
        texts.append(" ".join(words))
    made = [(k, text, "x", "y") for k, text in enumerate(texts)]
    return made + [made[10], made[23], (None, texts[12], "x", "y"), (None, " ".join(invented(7777, 50)), "x", "y")]


def brute_force(rows) -> list[tuple]:
    documents = {(row[0], row[1]): re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in rows}
    places = defaultdict(set)
    for key, words in documents.items():
        for k in range(len(words) - 34):
            places[tuple(words[k : k + 35])].add((key, k))
    expected = []
    for row in rows:
        words = documents[row[0], row[1]]
        gone = {k + j for k in range(len(words) - 34) if len(places[tuple(words[k : k + 35])]) > 1 for j in range(35)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((row[0], len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(expected, key=str)


@pytest.mark.parametrize("at_once", [1 << 20, 50])
def test_equals_looking_at_every_window(spark, rows, at_once):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = remove_repeated_passages(docs, at_once).drop("spans").collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows)
    assert remove_repeated_passages(docs.where("false")).count() == 0
