"""Customer history as of every application (the intermediate profile).

A history is all staged rows with the same customer_id, compared exactly,
with NULL customers forming one history.  It is ordered by submission
time, then application id, then the other staged columns, NULLs first,
which makes the order total: rows that still tie are identical.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import hour_bucket, nan_to_null, round_half_away, whole_days_between
from loanlens.operators.history_scan import ordered_scan
from loanlens.schema import PROFILE_COLUMNS

FIRST_TIME = "first_time"
NO_PREVIOUS_DAYS = -1


def history_order() -> list[Column]:
    """Total order of a customer's history, each column ascending, NULLs first."""
    return [
        F.col("application_created_at"),
        F.col("credit_application_id"),
        F.col("store_id"),
        F.col("product_category"),
        F.col("application_status"),
        F.col("requested_credit_amount"),
        F.col("declared_monthly_income"),
        F.col("monthly_debt_ratio"),
    ]


def history_chunk() -> Column:
    """Hour of submission: cuts long histories into consecutive chunks."""
    return hour_bucket(F.col("application_created_at"))


def amount_to_income_ratio(amount: Column, income: Column) -> Column:
    """``income_to_gift_ratio``: amount / income to 4 places when income > 0, else 0.0.

    The column keeps its historical name although it is amount over
    income.  NaN income counts as missing (ratio 0.0); a NULL or NaN amount
    with positive income gives NULL.
    """
    inc = nan_to_null(income)
    return F.when(inc > 0, round_half_away(nan_to_null(amount) / inc, 4)).otherwise(F.lit(0.0))


def customer_credit_profile(
    staged: DataFrame, with_position: bool = False, previous: Mapping[str, Column] | None = None
) -> DataFrame:
    """Staging rows plus five history columns, one row per staged row.

    historical_application_count: rows with a non-NULL id up to and including this one.
    total_past_requested_amount: sum of non-NULL, non-NaN amounts of strictly earlier rows (0.0 if none),
        summed as decimals of 6 places, so that it does not depend on how rows are spread; infinite ones are skipped.
    previous_application_status: status of the row just before ('first_time' if none).
    days_since_last_application: whole 24-hour periods since the row before (-1 if none or a time is NULL).
    income_to_gift_ratio: see :func:`amount_to_income_ratio`.

    With ``with_position`` a trailing ``history_position`` (1-based place of
    the row in its history) is added; it tells apart exact repeats, which
    otherwise tie on every order column.  ``previous`` adds columns with the
    value of an expression on the row just before (NULL if none).
    """
    previous = dict(previous or {})
    ts = F.col("application_created_at")
    scanned = ordered_scan(
        staged,
        keys=["customer_id"],
        order=history_order(),
        chunk=history_chunk(),
        sums={
            "__ids_before": F.col("credit_application_id").isNotNull().cast("long"),
            "__amount_before": nan_to_null(F.col("requested_credit_amount")).try_cast("decimal(28,6)"),
            **({"__rows_before": F.lit(1).cast("long")} if with_position else {}),
        },
        lags={"__prev_status": F.col("application_status"), "__prev_ts": ts, **previous},
    )
    prev_ts = F.col("__prev_ts")
    return scanned.select(
        *[F.col(c) for c in staged.columns if c in PROFILE_COLUMNS],
        (
            F.coalesce(F.col("__ids_before"), F.lit(0).cast("long"))
            + F.col("credit_application_id").isNotNull().cast("long")
        ).alias("historical_application_count"),
        F.coalesce(F.col("__amount_before").cast("double"), F.lit(0.0)).alias("total_past_requested_amount"),
        F.coalesce(F.col("__prev_status"), F.lit(FIRST_TIME)).alias("previous_application_status"),
        F.when(
            F.col("__has_previous") & prev_ts.isNotNull() & ts.isNotNull(),
            whole_days_between(ts, prev_ts),
        )
        .otherwise(F.lit(NO_PREVIOUS_DAYS).cast("long"))
        .alias("days_since_last_application"),
        amount_to_income_ratio(
            F.col("requested_credit_amount"), F.col("declared_monthly_income")
        ).alias("income_to_gift_ratio"),
        *[F.col(c) for c in staged.columns if c not in PROFILE_COLUMNS],
        *previous,
        *(
            [(F.coalesce(F.col("__rows_before"), F.lit(0).cast("long")) + 1).alias("history_position")]
            if with_position
            else []
        ),
    )
