"""Exact and approximate distribution statistics per group.

Exact order statistics are found without collecting a group: values are
counted per (group, value), an ordered scan over those counts gives each
distinct value its cumulative rank, and the wanted rank is picked out.
The scan cuts each group's value range into logarithmic buckets, so a
group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import nan_to_null
from loanlens.operators.history_scan import ordered_scan
from loanlens.sources.lake import stored_statistics

# Buckets per doubling of magnitude used to split a group's value range.
_BUCKETS_PER_OCTAVE = 1024
_BUCKET_OFFSET = 2_000_000


def value_bucket(value: Column) -> Column:
    """A long that never decreases as ``value`` grows: sign, then log2 magnitude."""
    size = F.least(F.abs(value), F.lit(sys.float_info.max))  # infinite values lie with the largest finite ones
    mag = F.floor(F.log2(size) * F.lit(_BUCKETS_PER_OCTAVE)).cast("long") + F.lit(_BUCKET_OFFSET)
    return (
        F.when(value > 0, mag)
        .when(value < 0, -mag)
        .otherwise(F.lit(0).cast("long"))
    )


def ranked_values(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group and distinct value: its rows ``__c``, the rows with smaller values ``__before``, the group's rows ``__n``.

    ``df`` holds (group, value) rows with NULLs already removed.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    sizes = counts.groupBy(group).agg(F.sum("__c").alias("__n"))
    scanned = ordered_scan(
        counts,
        keys=[group],
        order=[F.col(value)],
        chunk=value_bucket(F.col(value)),
        sums={"__before": F.col("__c")},
    ).withColumn("__before", F.coalesce(F.col("__before"), F.lit(0).cast("long")))
    return scanned.join(sizes.withColumnRenamed(group, "__g"), scanned[group].eqNullSafe(F.col("__g")))


def kth_smallest(df: DataFrame, group: str, value: str, rank: Column) -> DataFrame:
    """Per group, the value of 1-based ascending ``rank`` (an expression of ``__n``).

    ``df`` holds (group, value) rows with NULLs already removed; ``__n`` is
    the group's row count when ``rank`` is evaluated.
    """
    with_size = ranked_values(df, group, value).withColumn("__k", rank)
    hit = with_size.where((F.col("__before") < F.col("__k")) & (F.col("__k") <= F.col("__before") + F.col("__c")))
    return hit.select(group, F.col(value).alias("__kth"), "__n")


def quantile_cuts(df: DataFrame, group: str, value: str, parts: int = 10) -> DataFrame:
    """Per group, ``cuts``: the values of ascending rank ceil(k * n / parts) for k = 1 to parts - 1, each once, in order.

    ``df`` holds (group, value) rows with NULLs already removed.  Rows are counted per bucket of values first; only the
    values in buckets that hold a wanted rank are told apart, so few rows are moved however many values there are.
    """
    passed = F.expr(f"least({parts - 1}, {parts} * (__before + __c) div __n) > least({parts - 1}, {parts} * __before div __n)")

    def earlier(*keys: str, order: str) -> Column:
        rows = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("__c").over(rows), F.lit(0).cast("long"))

    bucketed = df.select(group, value, value_bucket(F.col(value)).alias("__bucket"))
    buckets = bucketed.groupBy(group, "__bucket").agg(F.count(F.lit(1)).alias("__c")).withColumns(
        {"__before": earlier(group, order="__bucket"), "__n": F.sum("__c").over(Window.partitionBy(group))}
    )
    hit = buckets.where(passed).select(
        F.col(group).alias("__g"), F.col("__bucket").alias("__b"), F.col("__before").alias("__below"), "__n"
    )
    hit = stored_statistics(hit, "quantile_buckets")
    same = bucketed[group].eqNullSafe(F.col("__g")) & (F.col("__bucket") == F.col("__b"))
    counts = bucketed.join(F.broadcast(hit), same).groupBy(group, "__bucket", "__below", "__n", value)
    ranked = counts.agg(F.count(F.lit(1)).alias("__c")).withColumn(
        "__before", F.col("__below") + earlier(group, "__bucket", order=value)
    )
    return ranked.where(passed).groupBy(group).agg(F.sort_array(F.collect_set(value)).alias("cuts"))


def lower_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group, the lower middle value: rank ceil(n / 2)."""
    return kth_smallest(df, group, value, F.floor((F.col("__n") + 1) / 2))


def amount_anomaly_scores(staged: DataFrame, limit: float = 5.0) -> DataFrame:
    """Robust distance of each amount from its category's median amount.

    Per category: M, the lower median of the amounts (NULL and NaN left
    out), and D, the lower median of |amount - M|.  Rows of categories with
    D > 0 get score = |amount - M| / D and ``is_anomaly`` = score > limit.
    """
    cat, amt = "product_category", "requested_credit_amount"
    valid = staged.where(nan_to_null(F.col(amt)).isNotNull()).select("credit_application_id", cat, amt)
    med = lower_median(valid.select(cat, amt), cat, amt).select(
        F.col(cat).alias("__cat"), F.col("__kth").alias("__m")
    )
    med = stored_statistics(med, "category_medians")
    with_med = valid.join(med, valid[cat].eqNullSafe(med["__cat"])).withColumn(
        "__dev", F.abs(F.col(amt) - F.col("__m"))
    )
    mad = lower_median(with_med.select(cat, "__dev"), cat, "__dev").select(
        F.col(cat).alias("__cat2"), F.col("__kth").alias("__d")
    )
    mad = stored_statistics(mad, "category_deviations")
    scored = with_med.join(mad, with_med[cat].eqNullSafe(mad["__cat2"])).where(F.col("__d") > 0)
    score = F.col("__dev") / F.col("__d")
    return scored.select(
        "credit_application_id",
        cat,
        amt,
        score.alias("score"),
        (score > F.lit(limit)).alias("is_anomaly"),
    )


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (NULL and NaN values left out).

    Each answer is a value of the group whose rank is within about
    n / ``accuracy`` of the exact rank; sketches merge across tasks.
    """
    v = nan_to_null(F.col(value))
    return (
        df.where(v.isNotNull())
        .groupBy(group)
        .agg(F.percentile_approx(v, list(quantiles), accuracy).alias("__q"))
    )


def approx_amount_quantiles_by_category(staged: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per category."""
    q = approx_quantiles(staged, "product_category", "requested_credit_amount", [0.5, 0.9, 0.99])
    return q.select(
        "product_category",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def approx_dti_median_by_store(staged: DataFrame) -> DataFrame:
    """Approximate median debt ratio per store; stores without ratios left out."""
    q = approx_quantiles(staged, "store_id", "monthly_debt_ratio", [0.5])
    return q.select("store_id", F.col("__q")[0].alias("median_dti"))


def approx_distinct_customers_by_day(staged: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct customers per submission day from mergeable HLL sketches.

    With 2^12 buckets the relative error is about 1.6%; small days stay in
    the sketch's exact list mode, so counts below a few hundred are exact.
    """
    ts = F.col("application_created_at")
    return (
        staged.where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("application_date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), lg_k)).alias("customers"))
    )


def heavy_customers(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all rows with a customer, with their counts.

    Counts are exact (a partial aggregate per customer); the total is a
    scalar subquery, so no row of the table meets another.
    """
    named = staged.where(F.col("customer_id").isNotNull())
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("customer_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") >= F.lit(share) * total)
