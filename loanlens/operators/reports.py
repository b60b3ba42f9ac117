"""Grouped portfolio reports over the fact: mixes, bands, ranks and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import coerce_amount, hours_between, nan_to_null, status_label
from loanlens.operators.customers import rank_top
from loanlens.operators.kpis import approval_rate, kpi_aggregates, kpis_by
from loanlens.sources.lake import stored_statistics


def kpis_by_month_store(fact: DataFrame) -> DataFrame:
    """Monthly KPIs and approval rate per store (NULL month or store their own groups)."""
    month = F.trunc(F.col("application_date"), "month").alias("month")
    aggs = kpi_aggregates(percent_dti=False)
    out = fact.groupBy(month, F.col("store_id")).agg(
        approval_rate(F.col("application_status")).alias("approval_rate"), *aggs
    )
    return out.select(
        "month", "store_id", "approval_rate", "total_apps", "approved_amt", "rejected_amt", "avg_income", "avg_dti"
    )


def kpis_by_region(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """KPIs per sales region; rows without a matching branch go to a NULL region.

    The branch dimension is joined without a hint: Spark broadcasts it only
    when its measured size is under the broadcast threshold.
    """
    dim = branches.select(F.col("cod_store").alias("__store"), "region")
    joined = fact.join(dim, fact["store_id"] == dim["__store"], "left")
    return joined.groupBy("region").agg(
        F.count_distinct("__store").alias("stores"), *kpi_aggregates(percent_dti=False)
    )


def segment_mix_by_day(fact: DataFrame) -> DataFrame:
    """Share of each behavioral segment among a day's applications (NULL day a group)."""
    counts = fact.groupBy("application_date", "behavioral_risk_segment").agg(
        F.count(F.lit(1)).alias("applications")
    )
    per_day = Window.partitionBy("application_date")
    return counts.withColumn("share", F.col("applications") / F.sum("applications").over(per_day))


def status_transition_matrix(fact: DataFrame) -> DataFrame:
    """Counts of (previous status -> status) and their share per previous status."""
    counts = fact.groupBy("previous_application_status", "application_status").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    per_prev = Window.partitionBy("previous_application_status")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(per_prev))


def dti_band(ratio: Column) -> Column:
    """Tenth-wide bands of the debt ratio; 1.0 joins '0.9'; 'over_1', 'negative', 'missing'."""
    r = nan_to_null(ratio)
    tenth = F.least(F.floor(r * 10), F.lit(9))
    return (
        F.when(r.isNull(), F.lit("missing"))
        .when(r < 0, F.lit("negative"))
        .when(r > 1, F.lit("over_1"))
        .otherwise(F.format_string("%.1f", tenth / F.lit(10.0)))
    )


def dti_band_exposure(fact: DataFrame) -> DataFrame:
    """Applications, high-debt flags and capital per debt-ratio band."""
    label = status_label(F.col("application_status"))
    amount = coerce_amount(F.col("requested_credit_amount"))
    return fact.groupBy(dti_band(F.col("monthly_debt_ratio")).alias("band")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("is_high_debt_risk") == 1).alias("high_debt"),
        F.sum(amount).alias("requested"),
        F.coalesce(F.sum(F.when(label == "APPROVED", amount)), F.lit(0.0)).alias("approved_amt"),
        F.coalesce(F.sum(F.when(label == "REJECTED", amount)), F.lit(0.0)).alias("rejected_amt"),
    )


def top_stores_by_rejected_capital(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stores with the most rejected capital, ties by store id."""
    per_store = kpis_by(fact.where(F.col("store_id").isNotNull()), ["store_id"]).select(
        "store_id", "rejected_amt"
    )
    ranked = rank_top(per_store, [F.col("rejected_amt").desc(), F.col("store_id").asc()], n)
    return ranked.select("rank", "store_id", "rejected_amt")


def daily_store_rank(fact: DataFrame) -> DataFrame:
    """Stores ranked by applications each day (dense rank; ties share a rank)."""
    counts = (
        fact.where(F.col("application_date").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("application_date", "store_id")
        .agg(F.count(F.lit(1)).alias("applications"))
    )
    by_day = Window.partitionBy("application_date").orderBy(F.col("applications").desc())
    return counts.withColumn("rank", F.dense_rank().over(by_day).cast("int"))


# Gap buckets of the reapplication histogram, in order.
GAP_BUCKETS = ["0", "1", "2", "3", "4", "5", "6", "7", "8-14", "15-30", "31-90", "91+"]


def gap_bucket(days: Column) -> Column:
    """Bucket of a non-negative day gap: single days up to 7, then ranges."""
    return (
        F.when(days <= 7, days.cast("string"))
        .when(days <= 14, F.lit("8-14"))
        .when(days <= 30, F.lit("15-30"))
        .when(days <= 90, F.lit("31-90"))
        .otherwise(F.lit("91+"))
    )


def reapply_gap_histogram(fact: DataFrame) -> DataFrame:
    """Applications per bucket of days since the customer's previous application."""
    gaps = fact.where(F.col("days_since_last_application") >= 0)
    return gaps.groupBy(gap_bucket(F.col("days_since_last_application")).alias("gap_bucket")).agg(
        F.count(F.lit(1)).alias("applications")
    )


def late_arrivals_by_day(staged_with_ingestion: DataFrame) -> DataFrame:
    """Per submission day: records, records landing over 24 h late, largest delay in hours."""
    ts = F.col("application_created_at")
    delay = hours_between(F.col("ingested_at"), ts)
    return (
        staged_with_ingestion.where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("application_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(delay > 24.0).alias("late_records"),
            F.max(delay).alias("max_delay_hours"),
        )
    )


def applications_after_branch_closure(fact: DataFrame, branches: DataFrame) -> DataFrame:
    """Applications dated after their branch's closing day."""
    closed = branches.where(F.col("closed_on").isNotNull()).select(
        F.col("cod_store").alias("__store"), "closed_on"
    )
    joined = fact.join(closed, fact["store_id"] == closed["__store"])
    return joined.where(F.col("application_date") > F.col("closed_on")).select(
        "credit_application_id", "store_id", "application_date", "closed_on"
    )


def store_income_outliers(staged: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Applications whose income lies over ``z_limit`` population std devs from the store mean.

    Store statistics are one partial aggregate; they are joined back on the
    store (NULL store one group).  They are stored first, so that Spark
    picks the join strategy from their real size.
    """
    income = nan_to_null(F.col("declared_monthly_income"))
    valid = staged.where(income.isNotNull())
    stats = valid.groupBy("store_id").agg(
        F.avg(income).alias("__mean"), F.stddev_pop(income).alias("__std")
    ).withColumnRenamed("store_id", "__store")
    stats = stored_statistics(stats, "store_incomes")
    joined = valid.join(stats, valid["store_id"].eqNullSafe(stats["__store"]))
    dev = F.col("declared_monthly_income") - F.col("__mean")
    return joined.where((F.col("__std") > 0) & (F.abs(dev) > F.lit(z_limit) * F.col("__std"))).select(
        "credit_application_id",
        "store_id",
        "declared_monthly_income",
        (dev / F.col("__std")).alias("z"),
    )


#: A change point is more than chance above this strength; steady branches exceed it about once in a hundred.
CHANCE = 1.63


def store_approval_shifts(staged: DataFrame) -> DataFrame:
    """Per branch, the day from which its approval rate differs most from before, and whether that is more than chance.

    The largest distance between the running share of approvals and the running share of decisions marks the change.
    Decisions are counted per branch and day first, so what is ordered is one row a day.
    """
    decided = staged.where(F.col("application_status").isin("approved", "rejected") & F.col("store_id").isNotNull())
    days = (
        decided.groupBy("store_id", F.to_date("application_created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("application_status") == "approved").alias("a"))
        .where(F.col("day").isNotNull())
    )
    whole = Window.partitionBy("store_id")
    running = whole.orderBy("day")
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("decisions", "approved", "m", "am")}
    distance = F.abs(exact["decisions"] * exact["am"] - exact["approved"] * exact["m"])
    change = (
        days.select(
            "store_id",
            "day",
            F.sum("n").over(whole).alias("decisions"),
            F.sum("a").over(whole).alias("approved"),
            F.sum("n").over(running).alias("m"),
            F.sum("a").over(running).alias("am"),
            F.lead("day").over(running).alias("shift_date"),
        )
        .where(F.col("shift_date").isNotNull() & (F.col("approved") > 0) & (F.col("approved") < F.col("decisions")))
        .withColumn("distance", distance)
        .groupBy("store_id", "decisions", "approved")
        .agg(F.max_by(F.struct("m", "am", "shift_date", "distance"), F.struct("distance", -F.datediff("day", F.lit("1970-01-01")))).alias("at"))
    )
    n, a = F.col("decisions").cast("double"), F.col("approved").cast("double")
    strength = F.col("at.distance").cast("double") / F.sqrt(n * a * (n - a))
    return change.select(
        "store_id",
        "decisions",
        "at.shift_date",
        (F.col("at.am") / F.col("at.m")).alias("rate_before"),
        ((F.col("approved") - F.col("at.am")) / (F.col("decisions") - F.col("at.m"))).alias("rate_after"),
        strength.alias("strength"),
        (strength > CHANCE).alias("shifted"),
    )
