"""How far a month's reported KPIs moved after the month was closed.

Late records, corrections and decisions reach an application after its month
has ended. The state at a month's close is found per application: of the
versions known before the close, the deciding one is a grouped maximum, so
all months are computed in one pass and none needs a merge of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import try_parse_created_at
from loanlens.operators.feed import PAYLOAD, merge_status_feed
from loanlens.operators.kpis import kpis_by
from loanlens.operators.staging import stage_applications
from loanlens.schema import RAW_COLUMNS

#: KPIs that are 0 without applications; the means are NULL then.
TOTALS = ("total_apps", "approved_amt", "rejected_amt")


def month_of(time: Column) -> Column:
    return F.trunc(F.to_date(time), "month")


def known_versions(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every application; the greatest of those known at some time is the one valid then.

    A change from the feed outranks a landed record, as in the feed merge.
    """
    landed = raw.where(F.col("id_app").isNotNull()).select(
        "id_app",
        F.struct(
            F.lit(False).alias("fed"),
            F.col("ingested_at").alias("known_at"),
            F.lit(None).cast("long").alias("feed_seq"),
            *PAYLOAD,
            F.lit("I").alias("op"),
        ).alias("version"),
    )
    changes = feed.select(
        "id_app",
        F.struct(
            F.lit(True).alias("fed"),
            F.col("changed_at").alias("known_at"),
            F.col("feed_seq").cast("long").alias("feed_seq"),
            *PAYLOAD,
            "op",
        ).alias("version"),
    )
    return landed.union(changes)


def applications_at_close(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """The applications of each month as they stood when it closed: raw columns and ``month``."""
    versions = known_versions(raw, feed)
    submitted = month_of(try_parse_created_at(F.col("version.dt_created")))
    months = versions.select(F.col("id_app").alias("id"), submitted.alias("month")).where("month is not null").distinct()
    before_close = F.col("version.known_at") < F.add_months("month", 1).cast("timestamp_ntz")
    known = versions.join(months, F.col("id_app").eqNullSafe(F.col("id")) & before_close)
    valid = known.groupBy("id_app", "month").agg(F.max("version").alias("version"))
    valid = valid.where((F.col("version.op") != "D") & (submitted == F.col("month")))
    return valid.select("id_app", "version.*", "month").select(*RAW_COLUMNS, "month")


def _longways(staged: DataFrame, label: str) -> DataFrame:
    """One row per month and KPI."""
    kpis = kpis_by(staged, ["month"])
    names = [name for name in kpis.columns if name != "month"]
    return kpis.select("month", *[F.col(name).cast("double") for name in names]).unpivot("month", names, "metric", label)


def monthly_restatement(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Per month of submission and KPI: the value at the month's close and the value by now.

    The mean debt ratio stays a plain ratio. Applications without a submission time are left out.
    """
    at_close = stage_applications(applications_at_close(raw, feed), keep=["month"])
    by_now = stage_applications(merge_status_feed(raw, feed))
    by_now = by_now.withColumn("month", month_of(F.col("application_created_at"))).where("month is not null")
    both = _longways(at_close, "at_close").join(_longways(by_now, "final_value"), ["month", "metric"], "full_outer")
    empty = F.when(F.col("metric").isin(*TOTALS), F.lit(0.0))
    return both.select(
        "month", "metric", *[F.coalesce(name, empty).alias(name) for name in ("at_close", "final_value")]
    )
