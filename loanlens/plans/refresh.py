"""Full and incremental refreshes of the stored layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.comparison import compare_builds
from loanlens.operators.features import credit_risk_fact as build_fact
from loanlens.operators.history import customer_credit_profile as build_profile
from loanlens.operators.history_scan import join_histories, long_histories
from loanlens.operators.quality import quality_summary
from loanlens.operators.staging import stage_applications as build_staging
from loanlens.plans import layers
from loanlens.plans.applications import current_applications
from loanlens.schema import FACT_COLUMNS, RAW_COLUMNS
from loanlens.sources.inputs import landed_path, read_credit_app_raw
from loanlens.sources.lake import Lake
from loanlens.streaming.feed import initial_state

SUMMARY_TABLE = ("quality", "check_summary")


class DataQualityError(RuntimeError):
    """Raised when a data check fails; ``summary`` has a row for each check."""

    def __init__(self, summary: DataFrame):
        self.summary = summary
        self.failed = [r.asDict() for r in summary.where(~F.col("passed")).collect()]
        super().__init__("data checks failed: " + ", ".join(f"{r['check']}={r['failures']}" for r in self.failed))


def require_passed(summary: DataFrame) -> DataFrame:
    """The summary of data checks if all passed; :class:`DataQualityError` otherwise."""
    if summary.where(~F.col("passed")).isEmpty():
        return summary
    raise DataQualityError(summary)


def refresh_layers(lake: Lake, source: str) -> DataFrame:
    """Rebuild staging, profile and fact from a table or path, then run and record the checks.

    The checks read the published staging view after the tables are
    written; their summary is stored in the quality layer.  When any check
    fails, :class:`DataQualityError` is raised after everything is published
    and recorded.  Every table is replaced as a whole, so rerunning after a
    stop leaves the same tables as one clean run.
    """
    layers.build_layers(lake, source)
    summary = quality_summary(lake.spark.table(lake.catalog_name(*layers.STAGING_VIEW)))
    return require_passed(lake.publish(summary.coalesce(1), *SUMMARY_TABLE))


def refresh_layers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh from the landed table; the recorded checks, whether they passed or not."""
    try:
        return refresh_layers(Lake(spark), landed_path(base_dir))
    except DataQualityError as error:
        return error.summary


# ---------------------------------------------------------------- incremental fact

INCREMENTAL_FACT = ("analytics", "fct_credit_risk_incremental")
INCREMENTAL_PARTITION = ("application_date", "customer_bucket")
#: A day of the fact is divided by customer into parts of about so many rows.
ROWS_A_PART = 4_000_000


def customer_bucket(customer: Column, buckets: int) -> Column:
    """Stable part of a day that a customer id (NULL included) belongs to, such as ``0of4``."""
    return F.concat(F.pmod(F.xxhash64(customer), F.lit(buckets)).cast("string"), F.lit(f"of{buckets}"))


def bucket_count(staged: DataFrame) -> int:
    """How many parts the largest day needs."""
    days = staged.groupBy(F.to_date("application_created_at")).count()
    return 1 + (days.agg(F.max("count")).first()[0] or 0) // ROWS_A_PART


def build_incremental_fact(lake: Lake, raw: DataFrame, buckets: int | None = None) -> DataFrame:
    """Full build of a fact partitioned by application day and, where days are large, customer."""
    staged = build_staging(raw)
    bucket = customer_bucket(F.col("customer_id"), buckets or bucket_count(staged))
    fact = build_fact(build_profile(staged)).withColumn("customer_bucket", bucket)
    built = lake.replace_parts(fact, *INCREMENTAL_FACT, INCREMENTAL_PARTITION, layers.FACT_SORT, keep=False)
    return built.select(*FACT_COLUMNS)


def refresh_fact_incrementally(lake: Lake, all_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Bring the stored fact up to date with ``new_raw`` without a full rebuild.

    ``all_raw`` is every landed record, new ones included.  A new record
    can change the history of every later application of its customer, so
    those histories are recomputed.  Rows before a customer's earliest new
    record cannot change; only the parts that hold rows from there on are
    rewritten, with the other rows in them carried over.  The new parts take
    effect at once, so after a stop the refresh is simply run again.
    """
    stored = read_incremental_fact(lake)
    label = stored.select("customer_bucket").first()
    if label is None:
        return build_incremental_fact(lake, all_raw)
    bucket = customer_bucket(F.col("customer_id"), int(label[0].split("of")[1]))
    created = F.col("application_created_at")
    since = (
        build_staging(new_raw)
        .groupBy(F.col("customer_id").alias("__customer"))
        .agg(F.min(created).alias("__since"), F.bool_or(created.isNull()).alias("__undated"))
    )
    affected = F.col("__undated") | F.coalesce(created >= F.col("__since"), F.lit(False))  # undated rows come first
    staged, customer = build_staging(all_raw), ("customer_id", "__customer")
    long = long_histories(staged, ["customer_id"])
    histories = [
        part.withColumn("__affected", affected).drop("__since", "__undated")
        for part in join_histories(staged, since, customer, long)
    ]
    recomputed = reduce(DataFrame.union, [build_fact(build_profile(part)) for part in histories])
    recomputed = recomputed.where("__affected").drop("__affected")
    day = F.to_date(created).alias("__day")
    parts = reduce(DataFrame.union, histories).where("__affected").select(day, bucket.alias("__bucket")).distinct()
    same_part = F.col("application_date").eqNullSafe(F.col("__day")) & (F.col("customer_bucket") == F.col("__bucket"))
    in_parts = stored.join(F.broadcast(parts), same_part, "left_semi")
    carried = reduce(DataFrame.union, join_histories(in_parts, since, customer, long, "left_anti", affected))
    rows = recomputed.withColumn("customer_bucket", bucket)
    rows = rows.unionByName(carried.select(*rows.columns))
    return lake.replace_parts(rows, *INCREMENTAL_FACT, INCREMENTAL_PARTITION, layers.FACT_SORT).select(*FACT_COLUMNS)


def read_incremental_fact(lake: Lake) -> DataFrame:
    """The stored fact with the part that each row lies in."""
    return lake.spark.table(lake.catalog_name(*INCREMENTAL_FACT))


def incremental_fact_refresh(
    spark: SparkSession, base_dir: str, cutoff: str = "2026-06-01 00:00:00"
) -> DataFrame:
    """Build the fact from records landed before ``cutoff``, then refresh it with the rest."""
    lake = Lake(spark)
    raw = read_credit_app_raw(spark, base_dir)
    landed_at = F.col("ingested_at")
    limit = F.lit(cutoff).cast("timestamp_ntz")
    build_incremental_fact(lake, raw.where(landed_at < limit))
    return refresh_fact_incrementally(lake, raw, raw.where(landed_at >= limit))


# ---------------------------------------------------------------- merged applications

MERGED_FACT = ("analytics", "fct_credit_risk_current")


LANDED_FACT = ("analytics", "fct_credit_risk_landed")


def compare_fact_builds(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the change feed changes in the fact: the build without it against the build over the merged applications."""
    landed = initial_state(read_credit_app_raw(spark, base_dir)).select(*RAW_COLUMNS)
    old = layers.publish_fact(Lake(spark), build_profile(build_staging(landed)), LANDED_FACT)
    return compare_builds(old, fact_from_merged_applications(spark, base_dir))


def fact_from_merged_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk fact over the current application state after the change feed."""
    lake = Lake(spark)
    current = current_applications(spark, base_dir).select(*RAW_COLUMNS)
    layers.publish_fact(lake, build_profile(build_staging(current)), MERGED_FACT)
    return layers.read_fact(lake, MERGED_FACT)
