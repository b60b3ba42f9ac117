"""What changes between two builds of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

PRECISION = 1e-9


def _same(old: Column, new: Column, is_double: bool) -> Column:
    """Equal values, NULL and NaN each equal to itself only; doubles may differ in the last places."""
    if not is_double:
        return old.eqNullSafe(new)
    near = F.abs(old - new) <= PRECISION * F.greatest(F.abs(old), F.abs(new))
    return old.eqNullSafe(new) | F.coalesce(near & ~F.isnan(old) & ~F.isnan(new), F.lit(False))


def compare_builds(old: DataFrame, new: DataFrame, key: str = "credit_application_id") -> DataFrame:
    """One row per column but the key: column_name, in_both, changed, only_old, only_new.

    Each build holds a key once.  All columns are counted in one pass over the joined builds.
    """
    columns = [field for field in old.schema if field.name != key]
    sides = {
        side: df.select(key, F.struct(*[field.name for field in columns]).alias(side))
        for side, df in (("old", old), ("new", new))
    }
    joined = sides["old"].join(sides["new"], key, "full_outer")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = [
        F.count_if(both & ~_same(F.col("old")[f.name], F.col("new")[f.name], isinstance(f.dataType, DoubleType)))
        for f in columns
    ]
    totals = joined.agg(
        F.count_if(both).alias("in_both"),
        F.count_if(F.col("new").isNull()).alias("only_old"),
        F.count_if(F.col("old").isNull()).alias("only_new"),
        F.array(
            *[F.struct(F.lit(f.name).alias("column_name"), n.alias("changed")) for f, n in zip(columns, changed)]
        ).alias("columns"),
    )
    return totals.select("*", F.inline("columns")).select("column_name", "in_both", "changed", "only_old", "only_new")
