"""Quality rules over whole documents, kept as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger stores the measurements and one bit per failed rule, so a
policy (a named, versioned set of rules) is a bit mask: applying another version, or asking what a rule alone costs,
reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import BASE, SliceHashes, mix, text_blocks, word_bounds

WINDOW_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_bullet_lines", "n_open_lines")

IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

IS_BULLET = np.zeros(256, dtype=bool)
IS_BULLET[list(b"-*+")] = True

#: Rule k has bit k. A rule holds true where a document fails. New rules go to the end, so stored ledgers stay valid.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "5 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines AND n_dup_lines >= 3",
    "odd_word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
    "mostly_bullets": "10 * n_bullet_lines > 9 * n_lines",
    "cut_off_lines": "10 * n_open_lines > 3 * n_lines",
}

#: Policies by name and version; each lists the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("too_few_words", "repeated_passages"),
    "prose-1": ("too_few_words", "repeated_passages", "symbol_heavy", "repeated_lines", "odd_word_length"),
    "prose-2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def measure_block(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The measurements of each text in a block, in the order of MEASURES."""
    texts = len(bounds) - 1
    starts, ends, firsts = word_bounds(data, bounds)
    hashes = SliceHashes(data)
    words = np.diff(firsts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])

    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[starts] += 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
    word_chars = per_text(in_word & ((data & 0xC0) != 0x80))

    # Lines: each text is cut at its newlines; a line counts when a word starts in it.
    breaks = np.flatnonzero(data == 0x0A)
    heads = np.sort(np.concatenate((bounds[:-1], breaks + 1)))
    per_text_lines = np.diff(np.searchsorted(breaks, bounds)) + 1
    owner = np.repeat(np.arange(texts), per_text_lines)
    tails = np.concatenate((heads[1:], [len(data)])) - 1  # before the newline
    tails[np.cumsum(per_text_lines) - 1] += 1  # a text's last line has none
    first, past = np.searchsorted(starts, heads), np.searchsorted(starts, tails)  # words of each line
    full = past > first
    heads, tails, owner, first, last = heads[full], tails[full], owner[full], first[full], past[full] - 1
    n_lines = np.bincount(owner, minlength=texts)
    lines = mix(hashes.of(heads, tails) + (tails - heads).astype(np.uint64)) + mix(owner.astype(np.uint64))
    _, kept = np.unique(lines, return_index=True)
    n_dup_lines = n_lines - np.bincount(owner[kept], minlength=texts)

    # Lines that begin with a bullet, and lines that end in three dots (the last bytes of a word of three or more).
    bullets = IS_BULLET[data[starts[first]]]
    dots = np.concatenate((np.zeros(3, np.int64), np.cumsum(data == 0x2E)))
    open_lines = (ends[last] - starts[last] >= 3) & (dots[ends[last] + 2] - dots[ends[last] - 1] == 3)

    # Windows of eight words that occur twice or more in a text; every word that one covers counts once.
    word = mix(hashes.of(starts, ends) + (ends - starts).astype(np.uint64))
    text_of = np.repeat(np.arange(texts), words)
    count = max(len(word) - WINDOW_WORDS + 1, 0)
    rolled = word[:count].copy()
    for k in range(1, WINDOW_WORDS):
        rolled = rolled * np.uint64(BASE) + word[k : k + count]
    whole = np.flatnonzero(text_of[:count] == text_of[len(word) - count :]) if count else np.zeros(0, np.int64)
    keys = mix(rolled[whole]) + mix(text_of[whole].astype(np.uint64))
    _, which, found = np.unique(keys, return_inverse=True, return_counts=True)
    again = whole[found[which] > 1]
    cover = np.zeros(len(word) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW_WORDS, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
    return {
        "n_words": words,
        "word_chars": word_chars,
        "n_symbols": per_text(IS_SYMBOL[data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": np.diff(covered[firsts]),
        "n_lines": n_lines,
        "n_bullet_lines": np.bincount(owner[bullets], minlength=texts),
        "n_open_lines": np.bincount(owner[open_lines], minlength=texts),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        parts = [measure_block(data, bounds) for _, data, bounds in text_blocks(texts)]
        columns = [
            pa.array(np.concatenate([p[name] for p in parts]) if parts else [], type=pa.int64()) for name in MEASURES
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], names=["doc", *MEASURES])


def failure_bits() -> Column:
    """One bit for every failed rule, from the measurement columns."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("long")


def quality_ledger(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc`` (a struct of the carried columns), the measurements and ``failed_rules``.

    A null or empty text has no words and fails ``too_few_words``. Repeated rows each get a row. The carried columns
    (all by default) sit in the struct, so their names may equal those of the measurements.
    """
    carried = F.struct(*[docs[name] for name in (carry or docs.columns)]).alias("doc")
    packed = docs.select(carried, docs["text"].cast("string").alias("text"))
    doc_type = packed.schema["doc"].dataType.simpleString()
    measured = packed.mapInArrow(_measure, f"doc {doc_type}, " + ", ".join(f"{name} long" for name in MEASURES))
    return measured.withColumn("failed_rules", failure_bits())


def passes(policy: str) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation_report(ledger: DataFrame) -> DataFrame:
    """Per policy and rule: documents failing the rule, and documents that only this rule rejects.

    One pass over the ledger; the bit masks are summed before any shuffle.
    """
    names = list(RULES)
    wanted = [(policy, rule) for policy, rules in POLICIES.items() for rule in rules]
    bits = F.col("failed_rules")
    sums = []
    for k, (policy, rule) in enumerate(wanted):
        bit = F.lit(1 << names.index(rule))
        alone = bits.bitwiseAND(F.lit(policy_mask(policy))) == bit
        sums += [F.count_if(bits.bitwiseAND(bit) != 0).alias(f"f{k}"), F.count_if(alone).alias(f"a{k}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(policy).alias("policy"),
                F.lit(rule).alias("rule"),
                F.col(f"f{k}").alias("failing"),
                F.col(f"a{k}").alias("rejected_by_this_alone"),
            )
            for k, (policy, rule) in enumerate(wanted)
        ]
    )
    return ledger.agg(*sums).select(F.inline(rows))
