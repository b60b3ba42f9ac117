"""Running sums and previous-row values over ordered histories, skew-safe.

A customer's history is all rows sharing a key, in a total order.  The
plain way to get running counts, sums and ``lag`` is one window
partitioned by the key, but that sends every row of a key to one task:
a placeholder customer holding a third of all rows would become a single
task holding a third of the data.

:func:`ordered_scan` does so for histories of ordinary length, and cuts
only the long ones into consecutive chunks (for example one per hour of
submission time).  These take a two-level scan:

1. a window partitioned by (key, chunk) gives each row its running values
   *within* its chunk; an ordinary history is a single chunk;
2. an aggregate per (key, chunk) of the long histories gives each chunk's
   totals and its last row; a window over these small per-chunk rows,
   partitioned by key, gives each chunk the totals of all earlier chunks
   and the last row of the chunk before it;
3. a join on (key, chunk) adds the chunk offsets to the in-chunk values.

The big rows are shuffled once, by (key, chunk), which also partitions
the join, so only the per-chunk table of the long histories moves again.
A hot key is spread over as many tasks as it has chunks, and the per-key
window in step 2 holds one row per chunk, which is bounded by the time span
rather than by the number of rows.

Which histories are long is counted by hash of the key, so the counts are
few however many keys there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

_MIN_CHUNK = -(2**62)
#: Keys are counted in so many groups; the histories in a group of more rows than this are cut into chunks.
KEY_GROUPS, ROWS_AT_ONCE = 1 << 16, 250_000


def _non_null_key(df: DataFrame, name: str, idx: int) -> dict[str, Column]:
    """Two never-NULL columns that together compare like ``name`` with NULL = NULL."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        default = F.lit("")
    elif isinstance(dtype, NumericType):
        default = F.lit(0).cast(dtype)
    else:
        raise TypeError(f"history key {name!r} must be a string or number, not {dtype}")
    col = F.col(name)
    return {
        f"__key{idx}_null": col.isNull(),
        f"__key{idx}": F.coalesce(col, default),
    }


def _key_group(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))


def long_histories(df: DataFrame, keys: Sequence[str]) -> Column:
    """The groups of keys that have more than ``ROWS_AT_ONCE`` rows, as an array."""
    counts = df.groupBy(_key_group(*keys).alias("__group")).agg(F.count(F.lit(1)).alias("__rows"))
    return counts.where(F.col("__rows") > ROWS_AT_ONCE).agg(F.collect_list("__group")).scalar()


def _in_long_history(df: DataFrame, keys: Sequence[str]) -> Column:
    """Whether a row's key may have more than ``ROWS_AT_ONCE`` rows."""
    return F.array_contains(long_histories(df, keys), _key_group(*keys))


def join_histories(
    rows: DataFrame,
    per_key: DataFrame,
    on: tuple[str, str],
    long: Column,
    how: str = "inner",
    where: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Join rows to a table with one row per history; rows of long histories and all others come apart.

    ``on`` names the key in both tables (NULL equal to NULL); that of ``per_key`` is dropped.  ``long`` is what
    :func:`long_histories` finds.  Few histories are long, so their part of ``per_key`` is broadcast and their rows
    stay where they are.  The others are shuffled by key, which a scan of them then needs no more.
    """
    key, other = on
    matching = F.col(key).eqNullSafe(F.col(other))
    matching = matching if where is None else matching & where
    is_long, of_long = (F.array_contains(long, _key_group(name)) for name in on)
    return (
        rows.where(is_long).join(F.broadcast(per_key.where(of_long)), matching, how).drop(other),
        rows.where(~is_long).join(per_key, matching, how).drop(other),
    )


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    sums: Mapping[str, Column] | None = None,
    lags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and previous-row values over each key's ordered history.

    ``keys``  columns whose equal values (NULL equal to NULL) form one history.
    ``order`` plain columns giving a total order within a key, each ascending
              with NULLs first.  Rows that tie on every order column must be
              interchangeable, or results among them are arbitrary.
    ``chunk`` a long that never decreases along ``order`` within a key and is
              never NULL; it cuts each long history into consecutive chunks.
    ``sums``  name -> numeric expression; the output column ``name`` is the
              sum over strictly earlier rows of the history (NULLs skipped),
              NULL when no earlier row has a value.
    ``lags``  name -> expression; the output column ``name`` is the value of
              the expression on the row just before (NULL on the first row),
              and ``__has_previous`` is true when such a row exists.
    """
    sums = dict(sums or {})
    lags = dict(lags or {})
    key_cols: dict[str, Column] = {}
    for idx, name in enumerate(keys):
        key_cols.update(_non_null_key(df, name, idx))
    key_names = list(key_cols)
    group = key_names + ["__chunk"]

    prepared = df.withColumns({**key_cols, "__long": _in_long_history(df, keys)})
    prepared = prepared.withColumn("__chunk", F.when(F.col("__long"), chunk).otherwise(F.lit(_MIN_CHUNK)))
    lag_struct = F.struct(F.lit(True).alias("__present"), *[expr.alias(n) for n, expr in lags.items()])

    # Step 1: running values within each (key, chunk).
    w_local = Window.partitionBy(*group).orderBy(*order)
    w_before = w_local.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {f"__local_{n}": F.sum(expr).over(w_before) for n, expr in sums.items()}
    local_cols["__local_prev"] = F.lag(lag_struct).over(w_local)
    local = prepared.drop("__long").withColumns(local_cols)

    # Step 2: per-chunk totals and last row of the long histories, then offsets from earlier chunks.
    chunk_aggs = [F.sum(expr).alias(f"__chunk_{n}") for n, expr in sums.items()]
    chunk_aggs.append(F.max_by(lag_struct, F.struct(*order)).alias("__chunk_last"))
    per_chunk = prepared.where("__long").groupBy(*group).agg(*chunk_aggs)
    w_chunks = Window.partitionBy(*key_names).orderBy("__chunk")
    w_chunks_before = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = {f"__offset_{n}": F.sum(f"__chunk_{n}").over(w_chunks_before) for n in sums}
    offset_cols["__offset_prev"] = F.lag("__chunk_last").over(w_chunks)
    offsets = per_chunk.select(*group, *[c.alias(n) for n, c in offset_cols.items()])

    # Step 3: combine; the join is on the columns the big side is already
    # partitioned by, so only the per-chunk offsets are shuffled for it.
    joined = local.join(offsets, on=group, how="left")
    out_cols: dict[str, Column] = {}
    for n in sums:
        loc, off = F.col(f"__local_{n}"), F.col(f"__offset_{n}")
        out_cols[n] = F.when(loc.isNull() & off.isNull(), F.lit(None)).otherwise(
            F.coalesce(off, F.lit(0)) + F.coalesce(loc, F.lit(0))
        )
    prev = F.coalesce(F.col("__local_prev"), F.col("__offset_prev"))
    for n in lags:
        out_cols[n] = prev.getField(n)
    out_cols["__has_previous"] = prev.isNotNull()
    result = joined.withColumns(out_cols)
    internal = set(group) | {f"__local_{n}" for n in sums} | {f"__offset_{n}" for n in sums}
    internal |= {"__local_prev", "__offset_prev"}
    return result.drop(*[c for c in result.columns if c in internal])


def chunk_none() -> Column:
    """A single chunk per key: the scan degenerates to one plain window."""
    return F.lit(_MIN_CHUNK).cast("long")
