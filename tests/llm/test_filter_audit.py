"""The filter audit against removing documents one order at a time. All texts are made up for the tests."""

import random
import re
from itertools import permutations

import pytest

from loanlens.llm.filter_audit import COUNTS, audit_filters, lattice_paths

DOCS = "doc_id long, text string, source string, n_words string, docs string"


def invented(seed: int) -> str:
    draw = random.Random(seed)
    words = [draw.choice(["lorem", "Ipsum", "DOLOR", "sit", "amet,", "été"]) for _ in range(draw.choice([3, 150, 260]))]
    words += [f"w{k}" for k in range(draw.choice([0, 200]))]
    return draw.choice([" ", "\n", " \t "]).join(words) + draw.choice(["", "", " #tag", " a|b"])


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", "", " \n", "one", *map(invented, range(40)), *map(invented, range(0, 40, 3)), invented(3)]
    made = [(k, t, random.Random(k).choice(["web", "mail", None, ""]), "x", "y") for k, t in enumerate(texts)]
    return made + [made[7], (None, texts[9], "web", "x", "y"), (None, texts[9], "web", "x", "y")]


@pytest.fixture(scope="module")
def marks():
    return [(k, k % 2, int(k % 5 == 0)) for k in range(0, 50, 2)] + [(3, None, None), (4, 1, 0), (None, 1, 1)]


def failures(row, first: dict) -> str:
    doc_id, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    flags = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and doc_id > first[text],
    }
    return "".join(name for name, fails in flags.items() if fails)


def brute_force(rows, marks) -> dict:
    first: dict = {}
    for row in rows:
        if row[0] is not None:
            first[row[1] or ""] = min(first.get(row[1] or "", row[0]), row[0])
    good = {m[0] for m in marks if m[1] == 1 and m[0] is not None}
    toxic = {m[0] for m in marks if m[2] == 1 and m[0] is not None}
    expected = {}
    for part in {row[2] or "" for row in rows}:
        docs = [(row[0], failures(row, first)) for row in rows if (row[2] or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                share[name] += len(gone)
                expected[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(name in d[1] for d in docs) - len(gone), sum(d[1] == name for d in docs),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                ]
        for (of, order, step), counts in expected.items():
            if of == part:
                counts.append(share[order[step - 1]])
    return expected


def test_equals_removing_documents_in_every_order(spark, rows, marks):
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = audit_filters(spark.createDataFrame(rows, DOCS).repartition(3), labels).collect()
    got = {(r["part"], r["filter_order"], r["step"]): [r[name] for name in COUNTS] for r in found}
    assert len(found) == len(got)
    assert got == brute_force(rows, marks)


def test_no_documents_give_no_rows(spark, rows, marks):
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    assert audit_filters(docs.where("false"), labels).count() == 0
    assert audit_filters(docs, labels.where("false")).where("good_lost + toxic_lost > 0").count() == 0


def test_every_order_runs_through_every_level():
    reaching, leaving = lattice_paths(5)
    for level in range(6):
        assert sum(reaching[s] * leaving[s] for s in range(32) if s.bit_count() == level) == 120
