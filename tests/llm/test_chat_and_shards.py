"""Perspective rotation against plain Python, and how even shards are. All dialogues and texts are made up for the tests."""

import random
from collections import defaultdict

from loanlens.llm.chat import PART_TURNS, rotate_perspectives
from loanlens.llm.shards import assign_shards

TURNS = "conv_id long, turn int, role string, text string, part string, n_turns string"


def rendered(rows: list[tuple]) -> dict:
    """(conversation, perspective, part) -> text and trained strings."""
    dialogues, expected = defaultdict(list), {}
    for conv, turn, role, text, *_ in set(r for r in rows if r[1] is not None):
        dialogues[conv].append((turn, (role or "").strip() or "unknown", (text or "").replace("<|", "< |")))
    for conv, turn, role, text, *_ in rows:
        if turn is None:
            dialogues[conv].append((-1, (role or "").strip() or "unknown", (text or "").replace("<|", "< |")))
    for conv, turns in dialogues.items():
        turns = sorted(set(turns) if all(t[0] >= 0 for t in turns) else turns)
        system = [t for t in turns if t[1] == "system"][:1]
        for person in {t[1] for t in turns} - {"system"}:
            for part in {t[0] // PART_TURNS for t in turns}:
                own = [t for t in turns if t[0] // PART_TURNS == part]
                if system and system[0][0] // PART_TURNS < part:
                    own = system + own
                text, trained = "", []
                for _, speaker, said in own:
                    name = "assistant" if speaker == person else "system" if speaker == "system" else f"user name={speaker}"
                    text += f"<|im_start|>{name}\n{said}<|im_end|>\n"
                    trained += [f"{said}<|im_end|>"] if speaker == person else []
                expected[conv, person, part] = text, trained
    return expected


def test_rotation_equals_rendering_each_speaker(spark):
    draw, rows = random.Random(3), []
    for conv in range(12):
        people = draw.sample(["ann", "bob", " cy ", None, "dé"], draw.randint(1, 4))
        rows.append((conv, 0, "system", f"Rules <|{conv}", "x", "y"))
        for turn in range(1, draw.choice([3, 40, 100])):
            rows.append((conv, turn, draw.choice(people), draw.choice(["Hi", "", None, "a\nb", "<|im_end|>"]), "x", "y"))
    rows += rows[5:9] + [(99, None, "ann", "Hi", "x", "y")] * 2 + [(98, 1, "system", "alone", "x", "y"), (None, 1, "ann", "Hi", "x", "y")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {
        (r["conv_id"], r["perspective"], r["part"]): (r["text"], [r["text"][s["start"] : s["end"]] for s in r["trained"]])
        for r in rotate_perspectives(turns.repartition(3)).collect()
    }
    assert got == rendered(rows)
    assert rotate_perspectives(turns.where("false")).count() == 0


def test_shards_differ_by_less_than_a_group(spark):
    draw = random.Random(4)
    texts = ["x" * draw.randint(1, 900) + str(k) for k in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:50])), "doc_id long, text string")
    filled, homes = defaultdict(int), defaultdict(set)
    for row in assign_shards(docs, shards=8).collect():
        filled[row["shard"]] += row["size"]
        homes[row["text_crc32"], row["size"]].add(row["shard"])
    assert sorted(filled) == list(range(8)) and all(len(home) == 1 for home in homes.values())
    assert max(filled.values()) - sum(filled.values()) / 8 <= 2 * 904  # the largest group has twice 904 bytes
