"""Repeatable Bernoulli sampling that does not depend on partitioning.

Each row's fate comes from a hash of the seed and the row's values, not
from a per-task random stream, so the same input and seed give the same
rows however the data is split.  Identical rows are first counted
together and each copy then draws on its own (copy number in the hash),
so copies are kept independently too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies that one row of work draws for; larger groups are dealt out in blocks of this size.
_BLOCK = 10_000


def hash_uniform(*cols: Column) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of the given columns."""
    h = F.xxhash64(*cols)
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(2**53))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The copies of a row are numbered and split into blocks, which spread
    over tasks; each copy has a draw of its own, however many there are.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    blocks = copies.withColumn("__first", F.explode(F.sequence(F.lit(1).cast("long"), "__copies", F.lit(_BLOCK).cast("long"))))
    blocks = blocks.repartition("__first", *cols)
    row = F.struct(*[F.col(c) for c in cols])
    last = F.least(F.col("__first") + _BLOCK - 1, F.col("__copies"))
    drawn = F.filter(
        F.sequence("__first", last),
        lambda copy: hash_uniform(F.lit(int(seed)).cast("long"), row, copy) < F.lit(float(fraction)),
    )
    return blocks.select(row.alias("__r"), F.explode(drawn)).select("__r.*")
