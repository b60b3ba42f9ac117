"""Collocations: phrases whose words occur together far more often than apart, mined exactly per language.

A phrase can only be frequent if the two phrases are that are one word shorter, so the corpus is read once for each
length and only such phrases are counted. Whether a shorter phrase is frequent is asked of a bit table, which may say
yes too often but never no, and has the same size for every corpus.

Counts are kept in quotient filters. A phrase is packed as the 64-bit ids of its words; the first of them is permuted
with all the others, which can be undone, so nothing of the phrase is lost. The permuted id's first bytes, the quotient,
say where the phrase belongs, and only the remainder is stored, sorted, beside the other ids and the counter. Each task
makes such filters of its texts, and those of one quotient are merged like sorted lists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.bit_table import bit_table, is_set
from loanlens.llm.storage import stored
from loanlens.llm.text import BASE, INVERSE, LOWER, SliceHashes, mix, text_blocks, word_bounds

LONGEST, LEAST, TOP = 5, 100, 2000
#: Phrases that a task holds before it packs them into filters, and distinct words before it passes them on.
PHRASES_AT_ONCE, WORDS_AT_ONCE = 1 << 21, 1 << 19
#: Words of the corpus for each quotient, at most; a quotient has one byte at least.
WORDS_A_QUOTIENT = 1 << 22

#: Lower-cases A-Z and turns whatever ends a piece into a newline; a newline therefore always ends one.
FOLD = LOWER.copy()
FOLD[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 0x0A
FOLD_BYTES = FOLD.tobytes()

FILTER_SCHEMA = "quotient int, remainders binary, others binary, counters binary"


def unmix(x: np.ndarray) -> np.ndarray:
    """Undoes ``mix``."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def permuted(first: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A phrase's first id, permuted by the others (one row for each phrase)."""
    for column in others.T:
        first = mix(first * np.uint64(BASE) + column)
    return first


def restored(key: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The first id again."""
    for column in others.T[::-1]:
        key = (unmix(key) - column) * np.uint64(INVERSE)
    return key


def word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, language: np.ndarray) -> np.ndarray:
    return mix(SliceHashes(data).of(starts, ends) + (ends - starts).astype(np.uint64) + language)


def language_id(language: str) -> int:
    raw = np.frombuffer(f"{language} ".encode(), dtype=np.uint8)
    return int(mix(SliceHashes(raw).of(np.array([0]), np.array([len(raw)])))[0])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each language with their ids and counts."""
    counts: dict[str, Counter] = {}

    def pack() -> Iterator[pa.RecordBatch]:
        for language, found in counts.items():
            words = list(found)
            ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
            starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
            data = np.frombuffer(b"".join(words), dtype=np.uint8)
            ids = word_ids(data, starts, ends, np.uint64(language_id(language)))
            numbers = np.fromiter(found.values(), dtype=np.int64, count=len(words))
            text = pa.array(words, pa.binary()).cast(pa.string())
            columns = [pa.array([language] * len(words)), text, pa.array(ids.view(np.int64)), pa.array(numbers)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "id", "n"])

    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for row, data, bounds in text_blocks(batch.column("text")):
            folded = data.tobytes().translate(FOLD_BYTES)
            for k, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                if words := folded[start:end].split():
                    counts.setdefault(languages[row + k], Counter()).update(words)
            if sum(map(len, counts.values())) > WORDS_AT_ONCE:
                yield from pack()
                counts.clear()
    yield from pack()


def phrase_starts(ids: np.ndarray, piece: np.ndarray, words: int, table: np.ndarray) -> np.ndarray:
    """Places where a phrase of so many words lies in one piece and may be frequent."""
    count = max(len(ids) - words + 2, 0)  # places of phrases that are one word shorter
    shorter = np.lib.stride_tricks.sliding_window_view(ids, words - 1)[:count] if count else ids[:0, None]
    frequent = is_set(table, permuted(shorter[:, 0], shorter[:, 1:]))
    return np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[: count - 1] == piece[words - 1 :])) if count > 1 else ()


def merged(keys: np.ndarray, others: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in the order of their keys, with the counters of equal ones added up."""
    order = np.argsort(keys, kind="stable")
    keys, others, counts = keys[order], others[order], counts[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (others[1:] != others[:-1]).any(axis=1)
    if (new[1:] & (keys[1:] == keys[:-1])).any():  # different phrases with one key: put each one's entries together
        order = np.lexsort((*others.T, keys))
        keys, others, counts = keys[order], others[order], counts[order]
        new[1:] = (keys[1:] != keys[:-1]) | (others[1:] != others[:-1]).any(axis=1)
    heads = np.flatnonzero(new)
    return keys[heads], others[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def filters(keys: np.ndarray, others: np.ndarray, counts: np.ndarray, quotient_bytes: int) -> pa.RecordBatch:
    """One quotient filter as rows, one for each quotient that occurs."""
    keys, others, counts = merged(keys, others, counts)
    quotients = (keys >> np.uint64(64 - 8 * quotient_bytes)).astype(np.int32)
    heads = np.flatnonzero(np.concatenate(([True], quotients[1:] != quotients[:-1]))[: len(keys)])
    spans = list(zip(heads.tolist(), [*heads[1:].tolist(), len(keys)]))
    remainders = keys.view(np.uint8).reshape(-1, 8)[:, : 8 - quotient_bytes]
    columns = [remainders, others, counts.astype(np.uint32)]
    packed = [pa.array([column[a:b].tobytes() for a, b in spans], pa.binary()) for column in columns]
    return pa.RecordBatch.from_arrays(
        [pa.array(quotients[heads]), *packed], names=["quotient", "remainders", "others", "counters"]
    )


def _phrase_counter(words: int, quotient_bytes: int, shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, size = np.frombuffer(shared.value, dtype=np.uint8), [], 0

        def pack() -> pa.RecordBatch:
            keys, others = (np.concatenate(part) for part in zip(*held))
            return filters(keys, others, np.ones(len(keys), dtype=np.int64), quotient_bytes)

        for batch in batches:
            languages = batch.column("lang").to_pylist()
            known = {language: language_id(language) for language in set(languages)}
            marks = np.array([known[language] for language in languages], dtype=np.uint64)
            for row, data, bounds in text_blocks(batch.column("text")):
                data = FOLD[data]
                starts, ends, firsts = word_bounds(data, bounds)
                texts = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
                ids = word_ids(data, starts, ends, marks[row + texts])
                piece = np.cumsum(data == 0x0A)[starts] + texts  # texts and breaks only ever add to it
                at = phrase_starts(ids, piece, words, table)
                if len(at):
                    phrases = np.lib.stride_tricks.sliding_window_view(ids, words)[at]
                    held.append((permuted(phrases[:, 0], phrases[:, 1:]), phrases[:, 1:]))
                    size += len(at)
                if size > PHRASES_AT_ONCE:
                    yield pack()
                    held, size = [], 0
        if held:
            yield pack()

    return count


def _phrase_merger(words: int, quotient_bytes: int, least: int):
    def merge(table: pa.Table) -> pa.Table:
        """Merges all filters of one quotient and returns the phrases that are frequent enough."""
        remainders = np.frombuffer(b"".join(table.column("remainders").to_pylist()), dtype=np.uint8)
        remainders = remainders.reshape(-1, 8 - quotient_bytes)
        keys = np.zeros((len(remainders), 8), dtype=np.uint8)
        keys[:, : 8 - quotient_bytes] = remainders
        top = np.uint64(table.column("quotient")[0].as_py()) << np.uint64(64 - 8 * quotient_bytes)
        others = np.frombuffer(b"".join(table.column("others").to_pylist()), dtype=np.uint64)
        counts = np.frombuffer(b"".join(table.column("counters").to_pylist()), dtype=np.uint32)
        keys, others, counts = merged(
            keys.view(np.uint64)[:, 0] | top, others.reshape(-1, words - 1), counts.astype(np.int64)
        )
        often = counts >= least
        keys, others, counts = keys[often], others[often], counts[often]
        ids = np.column_stack((restored(keys, others), others)).astype(np.uint64).view(np.int64)
        offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * words)
        phrases = pa.ListArray.from_arrays(offsets, pa.array(ids.ravel()))
        return pa.table({"ids": phrases, "key": pa.array(keys.view(np.int64)), "n": pa.array(counts)})

    return merge


def frequent_phrases(texts: DataFrame, words: DataFrame, n_words: int, longest: int, least: int) -> DataFrame:
    """All phrases of one to ``longest`` words found ``least`` times or more: ids and n."""
    spark, quotient_bytes = texts.sparkSession, 1
    while n_words >> 8 * quotient_bytes > WORDS_A_QUOTIENT and quotient_bytes < 3:
        quotient_bytes += 1
    found = [words.select(F.array("id").alias("ids"), F.col("id").alias("key"), "n")]
    for length in range(2, longest + 1):
        shared = spark.sparkContext.broadcast(bit_table(found[-1]))
        counted = texts.mapInArrow(_phrase_counter(length, quotient_bytes, shared), FILTER_SCHEMA)
        phrases = counted.groupBy("quotient").applyInArrow(
            _phrase_merger(length, quotient_bytes, least), "ids array<long>, key long, n long"
        )
        found.append(stored(phrases, "phrases"))
    everything = found[0]
    for phrases in found[1:]:
        everything = everything.union(phrases)
    return everything.select("ids", "n")


def mine_collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Per language the ``top`` phrases by score: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; a phrase has 2 to ``longest`` words within one
    piece and occurs ``least`` times or more. ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut that
    makes the lowest score, and ``n`` all words of the language; the score is 1000 * a * n / (l * r), rounded down.
    Phrases that only occur inside one longer phrase are left out.

    ``docs`` needs text and lang; a null language is ``und``. Null and empty texts add nothing, repeated rows count each
    time, other columns are not read, and without frequent phrases there are no rows.
    """
    texts = docs.select(
        F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), docs["text"].cast("string").alias("text")
    )
    clash = F.raise_error(F.lit("two words have the same id; change BASE and run again"))
    spelling = F.struct("lang", "word")
    vocabulary = texts.mapInArrow(_count_words, "lang string, word string, id long, n long").groupBy("id").agg(
        F.when(F.min(spelling) == F.max(spelling), F.min(spelling)).otherwise(clash).alias("is"), F.sum("n").alias("n")
    )
    vocabulary = stored(vocabulary.select("id", "is.*", "n"), "words")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    n_words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = vocabulary.where(F.col("n") >= least)
    counts = stored(frequent_phrases(texts, words, n_words, longest, least), "phrase-counts")

    phrases = counts.where("size(ids) > 1")
    inner = phrases.where("size(ids) > 2").select(
        F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"), "n"
    )
    spelled = (
        phrases.join(inner, ["ids", "n"], "left_anti")
        .select("ids", F.col("n").alias("a"), F.posexplode("ids").alias("place", "id"))
        .join(words.select("id", "lang", "word"), "id")
        .groupBy("ids", "a", "lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("ids", "a", "lang", F.array_join("words.word", " ").alias("phrase"))
    )
    cuts = spelled.join(totals, "lang").select("*", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("cut"))
    cuts = cuts.withColumns(
        {"left": F.expr("slice(ids, 1, cut)"), "right": F.expr("slice(ids, cut + 1, size(ids) - cut)")}
    )
    cuts = cuts.join(counts.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    exact = {name: f"cast({name} as decimal(19, 0))" for name in ("l", "r", "n", "1000 * a")}  # products pass 64 bits
    score = F.expr(f"({exact['1000 * a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    scored = (
        cuts.groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))  # a language's phrases are ranked in shares first
    leading = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    ranked = leading.where(F.col("place") <= top).withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
