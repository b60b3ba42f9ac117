"""Quality measurements of lines and symbols against plain Python. All texts are made up for the test."""

import random
import re

import pyarrow as pa

from loanlens.llm.quality import MEASURES, measure_block, passes, quality_ledger
from loanlens.llm.text import text_blocks

ODD = [None, "", "...", "- ...", "a\n- b\n-\n", "x ..\n. . .", "é...\n* é…", "\n\n- a\n\n- a\n- a\n- a ..."]


def invented(seed: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(["a", "-", "*", ".", "...", " ", "\n", "\n- ", "é", "#|", "b b\n"]) for _ in range(60))


def plain(text: str | None) -> dict:
    lines = [words for line in (text or "").split("\n") if (words := re.findall(r"[^\x20\x09-\x0D]+", line))]
    whole = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(whole) - len(set(whole)),
        "n_bullet_lines": sum(words[0][0] in "-*+" for words in lines),
        "n_open_lines": sum(words[-1].endswith("...") for words in lines),
    }


def test_measures_of_lines_equal_plain_python():
    texts = ODD + [invented(k) for k in range(400)]
    row = 0
    for _, data, bounds in text_blocks(pa.array(texts), block_bytes=500):
        found = measure_block(data, bounds)
        assert set(found) == set(MEASURES)
        for k in range(len(bounds) - 1):
            want = plain(texts[row])
            assert {name: int(found[name][k]) for name in want} == want, texts[row]
            row += 1
    assert row == len(texts)


def test_later_policies_leave_earlier_ones_as_they_are(spark):
    words = " ".join(f"word{k}" for k in range(30))
    listed = "\n".join(f"- item number {k} here" for k in range(12))
    rows = spark.createDataFrame([(1, words), (2, listed), (3, "few"), (4, None)], "doc_id long, text string")
    verdicts = quality_ledger(rows).select("doc.doc_id", passes("base-1"), passes("prose-1"), passes("prose-2")).collect()
    assert {tuple(row) for row in verdicts} == {
        (1, True, True, True), (2, True, True, False), (3, False, False, False), (4, False, False, False)
    }
