"""Risk features on top of the profile: the credit risk fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import nan_to_null, round_half_away
from loanlens.schema import FACT_COLUMNS

HIGH_DEBT_THRESHOLD = 0.5


def application_date(ts: Column) -> Column:
    """Calendar date of the submission time; NULL stays NULL."""
    return F.to_date(ts)


def high_debt_flag(dti: Column, threshold: float = HIGH_DEBT_THRESHOLD) -> Column:
    """1 when the debt ratio is strictly above ``threshold``, else 0 (NULL and NaN give 0)."""
    return F.when(nan_to_null(dti) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("long")


def behavioral_segment(previous: Column, status: Column) -> Column:
    """Reapplying while pending right after a rejection, a repeat approval, or neither.

    The segment reads the current status, so it describes outcomes; it is
    not a feature for predicting the current decision.
    """
    return (
        F.when((previous == "rejected") & (status == "pending"), F.lit("high_risk_reapply"))
        .when((previous == "approved") & (status == "approved"), F.lit("loyal_active_client"))
        .otherwise(F.lit("standard_evaluation"))
    )


def credit_expansion_ratio(amount: Column, past_total: Column) -> Column:
    """Amount / past total to 4 places when the past total > 0, else 1.0.

    A NULL or NaN amount with a positive past total gives NULL.
    """
    return F.when(past_total > 0, round_half_away(nan_to_null(amount) / past_total, 4)).otherwise(
        F.lit(1.0)
    )


def credit_risk_fact(profile: DataFrame) -> DataFrame:
    """Profile rows plus application date, high-debt flag, segment and expansion ratio; a date they have is kept."""
    features = {
        "is_high_debt_risk": high_debt_flag(F.col("monthly_debt_ratio")),
        "behavioral_risk_segment": behavioral_segment(
            F.col("previous_application_status"), F.col("application_status")
        ),
        "credit_expansion_ratio": credit_expansion_ratio(
            F.col("requested_credit_amount"), F.col("total_past_requested_amount")
        ),
    }
    if "application_date" not in profile.columns:
        features["application_date"] = application_date(F.col("application_created_at"))
    extra = [c for c in profile.columns if c not in FACT_COLUMNS]
    return profile.withColumns(features).select(*FACT_COLUMNS, *extra)
