"""Recall of edited benchmark passages, short items and rulers. All texts are made up for the tests."""

import random
import time

import numpy as np
import pytest

from loanlens.llm.decontaminate import EDIT_PERCENT, PASSAGE, GramIndex, find_contamination

LETTERS = "abcdefghijklmnopqrstuvwxyz "


def invented(draw: random.Random, size: int) -> str:
    return "x" + "".join(draw.choice(LETTERS) for _ in range(size - 2)).replace("  ", "ab") + "y"


def edited(draw: random.Random, text: str, places: list[int]) -> str:
    parts = list(text)
    for place in places:
        new = draw.choice("0123456789")
        parts[place] = draw.choice(["", new, parts[place] + new])
    return "".join(parts)


def hits(index: GramIndex, text: str) -> list:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return index.regions(data, np.array([0, len(data)]), index.slots())


@pytest.mark.parametrize("size", [80, 100, 140, 200, 390, 1500])
def test_every_passage_within_its_budget_is_found(size):
    draw, missed = random.Random(size), []
    for _ in range(1200 // size + 3):
        item = invented(draw, size)
        most = size * EDIT_PERCENT // 100
        spread = [int((k + 0.5) * size / most) for k in range(most)]
        for places in (draw.sample(range(1, size - 1), most), spread, list(range(3, 3 + most))):
            text = edited(draw, item, places)
            around = invented(draw, draw.choice([2, 300])), invented(draw, draw.choice([2, 300]))
            if not hits(GramIndex.of([item, "other item of the benchmark"]), f"{around[0]} {text} {around[1]}"):
                missed.append(places)
    assert not missed


def test_places_near_the_ends_and_in_even_steps():
    draw = random.Random(5)
    item = invented(draw, 80)
    for places in ([10, 70], [30, 42, 54]):
        assert hits(GramIndex.of([item]), "z " + edited(draw, item, places) + " z")


def test_other_texts_are_left_alone():
    draw = random.Random(6)
    index = GramIndex.of([invented(draw, 200) for _ in range(50)])
    half = index.data[: PASSAGE // 2].tobytes().decode()
    assert not hits(index, " ".join([invented(draw, 5000), half, invented(draw, 5000)]))


def test_short_items_match_exactly(spark):
    items = spark.createDataFrame([(1, "what is 3 x 4 ?"), (2, "yes"), (3, None), (4, " ")], "item_id long, text string")
    texts = ["So what is  3 X 4 ? Twelve.", "what is 3 x 5 ?", " Yes ", "yes or no", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["start"], r["end"]) for r in find_contamination(docs, items).collect()}
    assert found == {(0, 1, 3, 19), (2, 2, 1, 4)}


def test_rulers_take_no_longer_than_other_texts():
    draw = random.Random(7)
    rulers = ["-" * 2000, "=-" * 1000, invented(draw, 200) + "-" * 500]
    index = GramIndex.of(rulers)
    for text in ("-" * 200_000, "-=" * 100_000, "- " * 100_000):
        start = time.process_time()
        hits(index, text)
        assert time.process_time() - start < 5
    assert hits(index, "see " + rulers[2] + " end")
