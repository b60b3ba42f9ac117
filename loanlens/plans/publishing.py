"""Publishing by name: layers that can be compared, and a fact that only holds checked applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions import nan_to_null
from loanlens.operators.extracts import load_raw_from_extracts
from loanlens.operators.features import credit_risk_fact
from loanlens.operators.feed import merge_status_feed
from loanlens.operators.history import customer_credit_profile
from loanlens.operators.quality import failed_row_checks, quality_summary
from loanlens.operators.staging import stage_applications
from loanlens.plans import layers
from loanlens.plans.refresh import require_passed
from loanlens.schema import FACT_COLUMNS, RAW_COLUMNS
from loanlens.sources.inputs import landed_path, read_app_status_feed, read_credit_app_raw, read_crm_extract_lines
from loanlens.sources.lake import Lake

LANDED_TABLE = ("landing", "credit_app_raw")

# ---------------------------------------------------------------- layers by name


def layer_totals(lake: Lake, layer: str, name: str) -> DataFrame:
    """One row on what a reader of ``layer.name`` finds: its kind, rows, ids, requested amount and time span."""
    table = lake.catalog_name(layer, name)
    kind = "view" if lake.spark.catalog.getTable(table).tableType == "VIEW" else "table"
    amount = nan_to_null(F.col("requested_credit_amount")).try_cast("decimal(28,6)")  # exact in any order
    rows = lake.spark.table(table)
    # Beside other totals, a count of distinct ids would move those totals' values with every id.
    distinct_ids = rows.agg(F.count_distinct("credit_application_id")).scalar()
    return rows.agg(
        F.lit(layer).alias("layer"),
        F.lit(kind).alias("kind"),
        F.count(F.lit(1)).alias("records"),
        F.max(distinct_ids).alias("distinct_ids"),
        F.coalesce(F.sum(amount).cast("double"), F.lit(0.0)).alias("requested_total"),
        F.min("application_created_at").alias("first_at"),
        F.max("application_created_at").alias("last_at"),
    )


def reconcile_layers(lake: Lake, source: str) -> DataFrame:
    """Build all layers from a named table, then read each back by name and total it.

    No layer drops or adds rows, so the rows agree in all but layer and kind.
    """
    layers.build_layers(lake, source)
    totals = [layer_totals(lake, *table) for table in (layers.STAGING_VIEW, layers.PROFILE_TABLE, layers.FACT_TABLE)]
    return totals[0].union(totals[1]).union(totals[2])


def layer_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the landed table under a name, build the layers from it and compare their totals."""
    lake = Lake(spark)
    source = lake.point_table(*LANDED_TABLE, landed_path(base_dir), read_credit_app_raw(spark, base_dir).schema)
    return reconcile_layers(lake, source)


# ---------------------------------------------------------------- the checked fact

#: Published and held-back rows share one table, so that both change in the same step.
CHECKED_TABLE = ("analytics", "checked_applications")
CHECKED_FACT = ("analytics", "fct_credit_risk_checked")
HELD_BACK = ("quality", "held_back_applications")


def collected_records(landed: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Landed records and valid extract lines together; the latter count as landed before all others."""
    extracted = load_raw_from_extracts(extract_lines).select(
        *RAW_COLUMNS, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz").alias("ingested_at")
    )
    return landed.select(*extracted.columns).union(extracted)


def publish_checked_fact(lake: Lake, records: DataFrame, feed: DataFrame) -> DataFrame:
    """Publish the fact over the current records that pass the row checks; hold the others back.

    A record held back counts in nobody's history, and no earlier version stands in for it.  Records without an id are
    held back too.  The rows are written aside and the six data checks run on what was written; if one fails,
    :class:`~loanlens.plans.refresh.DataQualityError` is raised and nothing changes for readers.  Otherwise the fact
    (``analytics.fct_credit_risk_checked``) and the records held back with the checks they fail
    (``quality.held_back_applications``) take effect in one step.
    """
    current = merge_status_feed(records, feed).select(*RAW_COLUMNS)
    nameless = records.where(F.col("id_app").isNull()).select(*RAW_COLUMNS)
    staged = stage_applications(current.union(nameless)).withColumn("failed_checks", failed_row_checks())
    staged = lake.write_scratch(staged, "checked_applications")
    passing = F.size("failed_checks") == 0
    fact = credit_risk_fact(customer_credit_profile(staged.where(passing)))
    held = staged.where(~passing).withColumn("application_date", F.to_date("application_created_at"))
    rows = fact.unionByName(held, allowMissingColumns=True)

    folder = lake.build(rows, *CHECKED_TABLE, partition_by=layers.FACT_PARTITION, sort_by=layers.FACT_SORT)
    require_passed(quality_summary(lake.read_build(folder, rows.schema).where(passing)))
    table = lake.point_table(*CHECKED_TABLE, folder, rows.schema, layers.FACT_PARTITION)
    columns = ", ".join(FACT_COLUMNS)
    lake.publish_view(*HELD_BACK, f"SELECT {columns}, failed_checks FROM {table} WHERE size(failed_checks) > 0")
    return lake.publish_view(*CHECKED_FACT, f"SELECT {columns} FROM {table} WHERE size(failed_checks) = 0")


def checked_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collect applications from all landed tables and publish the fact of those that pass the checks."""
    records = collected_records(read_credit_app_raw(spark, base_dir), read_crm_extract_lines(spark, base_dir))
    return publish_checked_fact(Lake(spark), records, read_app_status_feed(spark, base_dir))
