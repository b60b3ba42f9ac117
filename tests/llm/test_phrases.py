"""Collocations against counting every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanlens.llm import phrases
from loanlens.llm.phrases import mine_collocations

DOCS = "doc_id long, text string, lang string, n string, word string"


def invented(seed: int) -> str:
    draw = random.Random(seed)
    words = []
    for _ in range(draw.randint(0, 90)):
        words += draw.choice([["New", "york", "City"], ["é,"], ["a"], ["b"], ["of", "the"], ["c.d"], ["x\ny"], ["Z!"]])
    return draw.choice([" ", "  ", "\t"]).join(words)


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " \t", "...", "\n", "new york city", *map(invented, range(120)), *map(invented, range(0, 120, 2))]
    return [(k, t, random.Random(k).choice(["en", "fr", None, "und"]), "x", "y") for k, t in enumerate(texts)]


def brute_force(rows, longest: int, least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    expected = []
    for lang, found in counts.items():
        total = sum(n for words, n in found.items() if len(words) == 1)
        often = {words: n for words, n in found.items() if len(words) > 1 and n >= least}
        scored = []
        for words, a in often.items():
            longer = [w for w, n in often.items() if len(w) > len(words) and n >= a]
            if any(w[i : i + len(words)] == words for w in longer for i in range(len(w))):
                continue
            cuts = [(found[words[:k]], found[words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * total // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(expected)


@pytest.mark.parametrize("least, top", [(2, 40), (9, 2000)])
def test_equals_counting_every_phrase(spark, rows, least, top):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = sorted(map(tuple, mine_collocations(docs, least=least, top=top).collect()))
    assert got == brute_force(rows, 5, least, top)
    assert len(got) > 60


def test_filters_lose_nothing_and_no_documents_give_no_rows(spark, rows):
    ids = np.random.default_rng(1).integers(0, 1 << 63, (500, 4)).astype(np.uint64)
    keys = phrases.permuted(ids[:, 0], ids[:, 1:])
    assert (phrases.restored(keys, ids[:, 1:]) == ids[:, 0]).all()
    twice = np.concatenate((keys, keys))
    filters = phrases.filters(twice, np.concatenate((ids[:, 1:],) * 2), np.ones(1000, np.int64), 1)
    merge = phrases._phrase_merger(4, 1, 2)
    back = [merge(pa.Table.from_batches([filters.slice(k, 1)])) for k in range(len(filters))]
    found = {tuple(row) for table in back for row in table.column("ids").to_pylist()}
    assert found == set(map(tuple, ids.view(np.int64).tolist()))
    assert mine_collocations(spark.createDataFrame(rows, DOCS).where("false")).count() == 0

