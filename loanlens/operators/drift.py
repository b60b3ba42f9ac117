"""How far the inputs of the approval model have moved since the period it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import nan_to_null
from loanlens.operators.distribution import quantile_cuts
from loanlens.operators.models import SCORING_CUTOFF
from loanlens.sources.lake import stored_statistics

TEXT_FEATURES = ("store_id", "product_category", "previous_application_status")
NUMERIC_FEATURES = (
    "requested_credit_amount",
    "declared_monthly_income",
    "monthly_debt_ratio",
    "historical_application_count",
    "total_past_requested_amount",
    "days_since_last_application",
    "income_to_gift_ratio",
    "is_high_debt_risk",
    "credit_expansion_ratio",
)
#: Shares below this count as this, so that a bin that is empty on one side still has a finite distance.
LEAST_SHARE = 0.0001


def feature_values(month: Column) -> list[Column]:
    """One row per feature: month, feature and its value as ``text`` or ``number``; NaN counts as missing."""
    texts = [(name, F.col(name), F.lit(None).cast("double")) for name in TEXT_FEATURES]
    numbers = [(name, F.lit(None).cast("string"), nan_to_null(F.col(name).cast("double"))) for name in NUMERIC_FEATURES]
    rows = [F.struct(F.lit(n).alias("feature"), t.alias("text"), x.alias("number")) for n, t, x in texts + numbers]
    return [month.alias("month"), F.inline(F.array(*rows))]


def binned_counts(fact: DataFrame, since: str) -> DataFrame:
    """Rows per month, feature and bin; the NULL month is the base period, the NULL bin holds missing values.

    Each text is a bin. Numbers are cut at the deciles of the base period.
    """
    date = F.col("application_date")
    month = F.when(date >= F.lit(since).cast("date"), F.trunc(date, "month"))
    values = fact.where(date.isNotNull()).select(*feature_values(month))
    based = values.where(F.col("month").isNull() & F.col("number").isNotNull()).select("feature", "number")
    cuts = stored_statistics(quantile_cuts(based, "feature", "number"), "feature_cuts")
    below = F.coalesce(F.size(F.filter("cuts", lambda cut: cut < F.col("number"))), F.lit(0))
    place = F.when(F.col("number").isNotNull(), F.greatest(below, F.lit(0)).cast("string")).otherwise(F.col("text"))
    binned = values.join(cuts, "feature", "left").select("month", "feature", place.alias("bin"))
    return binned.groupBy("month", "feature", "bin").agg(F.count(F.lit(1)).alias("n"))


def feature_drift(fact: DataFrame, since: str = SCORING_CUTOFF[:10]) -> DataFrame:
    """Per month from ``since`` on and feature: the population stability index against all rows before ``since``.

    With p and q a bin's share of the month and of the base period, ``drift`` is the sum of (p - q) * ln(p / q); NULL if
    nothing lies before ``since``. Rows without a date are left out, repeated rows count. All rows are counted into bins
    first, so what is compared has one row per month, feature and bin.
    """
    cells = stored_statistics(binned_counts(fact, since), "feature_bins")
    base = cells.where("month is null").select("feature", "bin", F.col("n").alias("base_n"))
    months = cells.where("month is not null")
    totals = months.groupBy("month", "feature").agg(
        F.sum("n").alias("applications"), F.sum(F.when(F.col("bin").isNull(), F.col("n")).otherwise(0)).alias("missing")
    )
    expected = totals.join(base, "feature").select("month", "feature", "bin", F.lit(0).alias("n"), "base_n")
    both = months.withColumn("base_n", F.lit(0)).union(expected).groupBy("month", "feature", "bin")
    shares = (
        both.agg(F.sum("n").alias("n"), F.sum("base_n").alias("base_n"))
        .join(totals, ["month", "feature"])
        .join(base.groupBy("feature").agg(F.sum("base_n").alias("base_total")), "feature", "left")
    )
    p = F.greatest(F.col("n") / F.col("applications"), F.lit(LEAST_SHARE))
    q = F.greatest(F.col("base_n") / F.col("base_total"), F.lit(LEAST_SHARE))
    distance = F.when(F.col("base_total").isNotNull(), (p - q) * F.ln(p / q))
    return shares.groupBy("month", "feature", "applications", "missing").agg(F.sum(distance).alias("drift")).select(
        "month", "feature", "applications", (F.col("missing") / F.col("applications")).alias("missing_share"), "drift"
    )
