"""Per-customer analytics over the fact: summaries, streaks, episodes, velocity.

"Last row in history order" is taken with ``max_by`` over the history's
sort key, an aggregate Spark computes partially on every task, so a
placeholder customer holding a large share of rows never lands whole in
one task.  Sequential logic (streaks, episodes, 30-day windows) runs on
:func:`loanlens.operators.history_scan.ordered_scan`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import hour_bucket, nan_to_null, seconds_between
from loanlens.operators.history import history_chunk, history_order
from loanlens.operators.history_scan import ordered_scan
from loanlens.schema import FACT_COLUMNS

CUSTOMER = "customer_id"
TS = "application_created_at"


def history_key() -> Column:
    """Sort key of the history order as one comparable struct."""
    return F.struct(*history_order())


def customer_summary(fact: DataFrame) -> DataFrame:
    """One row per customer (NULL is one customer) summarizing its history."""
    return fact.groupBy(CUSTOMER).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct("credit_application_id").alias("distinct_ids"),
        F.min(TS).alias("first_at"),
        F.max(TS).alias("last_at"),
        F.coalesce(F.sum(nan_to_null(F.col("requested_credit_amount"))), F.lit(0.0)).alias(
            "total_requested"
        ),
        F.count_if(F.col("application_status") == "approved").alias("approved"),
        F.count_if(F.col("application_status") == "rejected").alias("rejected"),
        F.max_by("application_status", history_key()).alias("latest_status"),
        F.max("days_since_last_application").alias("max_gap_days"),
    )


def customer_latest_application(fact: DataFrame) -> DataFrame:
    """Each customer's last fact row in history order, all 18 columns.

    ``fact`` must carry ``history_position`` (see
    :func:`loanlens.operators.history.customer_credit_profile`) so that of
    two exact repeats the later one, with the later history values, wins.
    """
    latest = fact.groupBy(CUSTOMER).agg(
        F.max_by(F.struct(*[F.col(c) for c in FACT_COLUMNS]), F.col("history_position")).alias("__row")
    )
    return latest.select(*[F.col("__row").getField(c).alias(c) for c in FACT_COLUMNS])


def high_risk_reapply_alerts(fact: DataFrame) -> DataFrame:
    """Applications pending right after a rejection of the same customer."""
    return fact.where(F.col("behavioral_risk_segment") == "high_risk_reapply").select(
        "credit_application_id",
        CUSTOMER,
        "store_id",
        TS,
        "requested_credit_amount",
        "total_past_requested_amount",
        "days_since_last_application",
    )


def same_day_reapplications(fact: DataFrame) -> DataFrame:
    """Applications made less than 24 hours after the customer's previous one."""
    return fact.where(F.col("days_since_last_application") == 0).select(
        "credit_application_id",
        CUSTOMER,
        TS,
        "previous_application_status",
        "application_status",
    )


def credit_expansion_alerts(fact: DataFrame, threshold: float = 2.0, min_history: int = 3) -> DataFrame:
    """Applications asking at least ``threshold`` times the customer's whole past total."""
    return fact.where(
        (F.col("credit_expansion_ratio") >= threshold)
        & (F.col("historical_application_count") >= min_history)
    ).select(
        "credit_application_id",
        CUSTOMER,
        "historical_application_count",
        "total_past_requested_amount",
        "requested_credit_amount",
        "credit_expansion_ratio",
    )


def repeat_rejection_streaks(staged: DataFrame) -> DataFrame:
    """Customers whose longest run of consecutive rejections has at least 2 rows.

    A rejected row's run id is the number of non-rejected rows before it in
    the history, so consecutive rejections share a run id; runs are then
    plain (customer, run) aggregates.  Among equally long runs the earliest
    (smallest run id) wins.
    """
    rejected = F.col("application_status") == "rejected"
    scanned = ordered_scan(
        staged,
        keys=[CUSTOMER],
        order=history_order(),
        chunk=history_chunk(),
        sums={"__run": (~rejected).cast("long")},
    )
    runs = (
        scanned.where(rejected)
        .withColumn("__run", F.coalesce(F.col("__run"), F.lit(0).cast("long")))
        .groupBy(CUSTOMER, "__run")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min_by(TS, history_key()).alias("start_at"),
            F.max_by(TS, history_key()).alias("end_at"),
        )
    )
    best = runs.groupBy(CUSTOMER).agg(
        F.max_by(
            F.struct("length", "start_at", "end_at"),
            F.struct(F.col("length"), -F.col("__run")),
        ).alias("__best")
    )
    return best.where(F.col("__best.length") >= 2).select(
        CUSTOMER,
        F.col("__best.length").cast("long").alias("longest_streak"),
        F.col("__best.start_at").alias("streak_start_at"),
        F.col("__best.end_at").alias("streak_end_at"),
    )


EPISODE_GAP_SECONDS = 30 * 86400


def reapply_episodes(staged: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS) -> DataFrame:
    """Split each customer's timed history into episodes after quiet gaps.

    An episode starts at the first row and at every row more than
    ``gap_seconds`` after the row before.  Two ordered scans: the first
    finds the previous time, the second numbers episodes by counting starts.
    """
    timed = staged.where(F.col(TS).isNotNull())
    with_prev = ordered_scan(
        timed,
        keys=[CUSTOMER],
        order=history_order(),
        chunk=history_chunk(),
        lags={"__prev_ts": F.col(TS)},
    )
    starts = with_prev.withColumn(
        "__start",
        (~F.col("__has_previous") | (seconds_between(F.col(TS), F.col("__prev_ts")) > gap_seconds)).cast(
            "long"
        ),
    ).drop("__has_previous", "__prev_ts")
    numbered = ordered_scan(
        starts,
        keys=[CUSTOMER],
        order=[*history_order(), -F.col("__start")],  # of equal rows, the one that starts an episode comes first
        chunk=history_chunk(),
        sums={"__starts_before": F.col("__start")},
    ).withColumn(
        "episode_no", F.coalesce(F.col("__starts_before"), F.lit(0).cast("long")) + F.col("__start")
    )
    return numbered.groupBy(CUSTOMER, "episode_no").agg(
        F.min(TS).alias("start_at"),
        F.max(TS).alias("end_at"),
        F.count(F.lit(1)).alias("applications"),
        F.max_by("application_status", history_key()).alias("last_status"),
    )


def customer_velocity_30d(fact: DataFrame, days: int = 30) -> DataFrame:
    """Per row: the customer's applications and credit in (t - days, t], ties included.

    Built as a sweep rather than a range window, so a hot customer is not
    one task: every distinct (customer, time) becomes an entry weighted by
    its rows and amounts, and a probe at ``time - days``; one ordered scan
    gives running totals at both, and the window total is their difference.
    Money is summed as decimal(38,6) so the difference of two large running
    totals stays exact.
    """
    money = nan_to_null(F.col("requested_credit_amount")).cast("decimal(38,6)")
    points = (
        fact.where(F.col(TS).isNotNull())
        .groupBy(CUSTOMER, TS)
        .agg(F.count(F.lit(1)).alias("__n"), F.sum(money).alias("__a"))
    )
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    entries = points.select(
        CUSTOMER,
        F.col(TS).alias("__at"),
        F.lit(0).alias("__kind"),
        F.col(TS).alias("__ref"),
        "__n",
        F.coalesce(F.col("__a"), F.lit(0).cast("decimal(38,6)")).alias("__a"),
    )
    probes = points.select(
        CUSTOMER,
        (F.col(TS) - span).alias("__at"),
        F.lit(1).alias("__kind"),
        F.col(TS).alias("__ref"),
        F.lit(0).cast("long").alias("__n"),
        F.lit(0).cast("decimal(38,6)").alias("__a"),
    )
    events = entries.unionByName(probes)
    swept = ordered_scan(
        events,
        keys=[CUSTOMER],
        order=[F.col("__at"), F.col("__kind"), F.col("__ref")],
        chunk=hour_bucket(F.col("__at")),
        sums={"__n_before": F.col("__n"), "__a_before": F.col("__a")},
    )
    zero_a = F.lit(0).cast("decimal(38,6)")
    upper = swept.where(F.col("__kind") == 0).select(
        F.col(CUSTOMER).alias("__cust"),
        F.col("__ref").alias("__t"),
        (F.coalesce(F.col("__n_before"), F.lit(0).cast("long")) + F.col("__n")).alias("__n_upto"),
        (F.coalesce(F.col("__a_before"), zero_a) + F.col("__a")).alias("__a_upto"),
    )
    lower = swept.where(F.col("__kind") == 1).select(
        F.col(CUSTOMER).alias("__cust"),
        F.col("__ref").alias("__t"),
        F.coalesce(F.col("__n_before"), F.lit(0).cast("long")).alias("__n_out"),
        F.coalesce(F.col("__a_before"), zero_a).alias("__a_out"),
    )
    window_totals = upper.join(
        lower,
        (upper["__cust"].eqNullSafe(lower["__cust"])) & (upper["__t"] == lower["__t"]),
    ).select(
        upper["__cust"],
        upper["__t"],
        (F.col("__n_upto") - F.col("__n_out")).alias("apps_30d"),
        (F.col("__a_upto") - F.col("__a_out")).cast("double").alias("amount_30d"),
    )
    rows = fact.select("credit_application_id", CUSTOMER, TS)
    joined = rows.join(
        window_totals,
        rows[CUSTOMER].eqNullSafe(window_totals["__cust"]) & (rows[TS] == window_totals["__t"]),
        "left",
    )
    return joined.select("credit_application_id", CUSTOMER, TS, "apps_30d", "amount_30d")


def first_application_cohorts(fact: DataFrame) -> DataFrame:
    """Customers by month of their first dated application: size, returning, first approved."""
    dated_key = F.when(F.col("application_date").isNotNull(), history_key())
    per_customer = (
        fact.where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.min_by(F.struct("application_date", "application_status"), dated_key).alias("__first"),
        )
        .where(F.col("__first").isNotNull())
    )
    return per_customer.groupBy(
        F.trunc(F.col("__first.application_date"), "month").alias("cohort_month")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("__rows") >= 2).alias("returning"),
        F.count_if(F.col("__first.application_status") == "approved").alias("first_approved"),
    )


def applications_per_customer_distribution(staged: DataFrame) -> DataFrame:
    """How many customers made one, two, three ... applications (NULL customers left out)."""
    per_customer = (
        staged.where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(F.count(F.lit(1)).alias("applications"))
    )
    return per_customer.groupBy("applications").agg(F.count(F.lit(1)).alias("customers"))


def top_customers_by_requested_amount(staged: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the largest requested totals, ranked 1..n.

    The top-k is taken per task before the final merge, so only n rows
    per task reach the last step.
    """
    totals = (
        staged.where(F.col(CUSTOMER).isNotNull())
        .groupBy(CUSTOMER)
        .agg(
            F.coalesce(F.sum(nan_to_null(F.col("requested_credit_amount"))), F.lit(0.0)).alias(
                "total_requested"
            )
        )
    )
    return rank_top(totals, [F.col("total_requested").desc(), F.col(CUSTOMER).asc()], n).select(
        "rank", CUSTOMER, "total_requested"
    )


def rank_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(_single_window(order)).cast("int"),
    )
    return ranked


def _single_window(order: list[Column]):
    from pyspark.sql import Window

    # Ranks at most ``n`` rows already cut by the top-k above.
    return Window.partitionBy(F.lit(0)).orderBy(*order)


def reapply_after_rejection_rate(staged: DataFrame) -> DataFrame:
    """Per month of rejection: rejected customers, and how many of them applied again within 30, 60 and 90 days.

    Only the next later time of application matters for each rejection, so
    one pass over the distinct times of each customer is enough.  Rows
    without a customer or a time are left out.
    """
    at = F.col("application_created_at")
    times = (
        staged.where(F.col("customer_id").isNotNull() & at.isNotNull())
        .groupBy("customer_id", "application_created_at")
        .agg(F.bool_or(F.col("application_status") == "rejected").alias("rejected"))
    )
    scanned = ordered_scan(
        times, ["customer_id"], [at], hour_bucket(at), lags={"__since": F.when(F.col("rejected"), at)}
    )
    since = F.col("__since")
    again = scanned.where(since.isNotNull()).select(
        "customer_id", since.alias("rejected_at"), seconds_between(at, since).alias("wait")
    )
    rejections = times.where("rejected").select(
        "customer_id", at.alias("rejected_at"), F.lit(None).cast("decimal(20,6)").alias("wait")
    )
    per_customer = (
        rejections.unionByName(again)
        .groupBy("customer_id", F.trunc(F.to_date("rejected_at"), "month").alias("month"))
        .agg(F.min("wait").alias("wait"))
    )
    spans = (30, 60, 90)
    counts = per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("rejected_customers"),
        *[F.count_if(F.col("wait") <= days * 86400).alias(f"reapplied_{days}d") for days in spans],
    )
    rates = [(F.col(f"reapplied_{days}d") / F.col("rejected_customers")).alias(f"rate_{days}d") for days in spans]
    return counts.select("*", *rates)
