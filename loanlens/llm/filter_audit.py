"""How document filters interact: what each removes in every order, and its fair share over all orders.

A document is described by the set of filters it fails, so each part of a corpus shrinks to one row per set. Applying
filters in some order walks up the lattice of filter subsets, from no filter to all of them. The number of orders that
run through an edge of that lattice is the number of ways to reach its lower end times the number of ways to go on from
its upper end. Weighting what the edges remove by that number gives each filter's Shapley share; the steps of a single
order are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Filters by letter; a condition is true where a text fails. COPY stands for a text that a smaller doc_id already has.
COPY = "copy"
FILTERS: dict[str, str] = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_symbols > 0",
    "E": COPY,
}
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_measures(text: Column) -> list[Column]:
    """What the conditions of FILTERS refer to; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return [
        F.size(words).alias("n_words"),
        F.size(F.array_distinct(words)).alias("n_distinct"),
        F.length(text).alias("n_chars"),
        (F.length(text) - F.length(F.translate(text, CAPITALS, ""))).alias("n_capitals"),
        (F.length(text) - F.length(F.translate(text, "#$%&*|", ""))).alias("n_symbols"),
        F.sha2(text, 256).alias("digest"),
    ]


def failed_filters(docs: DataFrame, labels: DataFrame, part: str, filters: dict[str, str]) -> DataFrame:
    """Documents per part and set of failed filters: part, failed (bit k: filter k), docs, good, toxic."""
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(filters.values()) if rule != COPY]
    copy_bit = sum(1 << k for k, rule in enumerate(filters.values()) if rule == COPY)
    measured = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"),
        *text_measures(docs["text"]),
    ).select("doc_id", "part", "digest", sum(bits, F.lit(0)).alias("failed"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    kind = ["part", "failed", "good", "toxic"]
    rows = (
        measured.join(marks, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("digest", "doc_id", *kind)
        .agg(F.count(F.lit(1)).alias("docs"))
    )
    # A text's documents of one kind shrink to one row before its copies meet, so a text with very many copies is small.
    texts = rows.groupBy("digest", F.col("doc_id").isNull().alias("unnamed"), *kind).agg(
        F.sum("docs").alias("docs"), F.min("doc_id").alias("first"), F.min_by("docs", "doc_id").alias("first_docs")
    )
    least = F.min("first").over(Window.partitionBy("digest"))
    originals = F.when(F.col("unnamed"), F.col("docs")).when(F.col("first") == least, F.col("first_docs")).otherwise(0)
    texts = texts.withColumn("originals", originals)
    split = F.inline(
        F.array(
            F.struct(F.col("failed"), F.col("originals").alias("docs")),
            F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("docs") - F.col("originals")).alias("docs")),
        )
    )
    return (
        texts.select("part", "good", "toxic", split)
        .groupBy("part", "failed")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"),
        )
    )


def lattice_paths(count: int) -> tuple[list[int], list[int]]:
    """For every subset of ``count`` filters: orders that lead to it from none, and orders that lead from it to all."""
    full = (1 << count) - 1
    reaching, leaving = [1] * (full + 1), [1] * (full + 1)
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << k] for k in range(count) if state >> k & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << k] for k in range(count) if not state >> k & 1)
    return reaching, leaving


def lattice_edges(count: int) -> list[tuple[int, int, int]]:
    """Edges of the subset lattice: (filters applied before, the next filter's bit, orders that take this edge)."""
    reaching, leaving = lattice_paths(count)
    return [
        (state, 1 << k, reaching[state] * leaving[state | 1 << k])
        for state in range(1 << count)
        for k in range(count)
        if not state >> k & 1
    ]


def audit_filters(
    docs: DataFrame, labels: DataFrame, part: str = "source", filters: dict[str, str] = FILTERS
) -> DataFrame:
    """One row per part, filter order and step, with what that step does: COUNTS, as whole numbers.

    ``docs`` needs doc_id, text and the column ``part``; a null part counts as ''. Null texts count as empty and are
    copies of each other. Rows that repeat a doc_id with its text are all originals or all copies; rows without a doc_id
    are never copies, nor do they make others copies. ``labels`` has doc_id, quality and toxic; if it repeats a doc_id,
    any 1 counts. Other columns are not read. No documents give no rows. All orders are listed, so their number is the
    factorial of that of the filters.
    """
    spark, letters = docs.sparkSession, list(filters)
    sets = failed_filters(docs, labels, part, filters)
    state, bit, failed = F.col("state"), F.col("bit"), F.col("failed")
    passed_before, fails = failed.bitwiseAND(state) == 0, failed.bitwiseAND(bit) != 0

    def total(condition: Column, column: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    edges = F.array(*[F.struct(*map(F.lit, edge)) for edge in lattice_edges(len(letters))])
    edges = edges.cast("array<struct<state:int,bit:int,orders:long>>")
    removals = (
        sets.select("*", F.inline(edges))
        .groupBy("part", "state", "bit", "orders")
        .agg(
            total(passed_before & ~fails).alias("kept"),
            total(passed_before & fails).alias("removed"),
            total(~passed_before & fails).alias("redundant"),
            total(failed == bit).alias("unique_fails"),
            total(passed_before & fails, "good").alias("good_lost"),
            total(passed_before & fails, "toxic").alias("toxic_lost"),
        )
    )
    shares = removals.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = [
        ("".join(order), k + 1, sum(1 << letters.index(x) for x in order[:k]), 1 << letters.index(order[k]))
        for order in permutations(letters)
        for k in range(len(order))
    ]
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    return (
        removals.join(shares, ["part", "bit"])
        .join(F.broadcast(steps), ["state", "bit"])  # as many rows as there are orders and steps, whatever the input
        .select("part", "filter_order", "step", *COUNTS)
    )
