"""Streaming KPIs: overall and per application day, late records included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from loanlens.operators.kpis import kpi_aggregates, portfolio_kpis
from loanlens.operators.staging import stage_applications
from loanlens.schema import RAW_SCHEMA
from loanlens.sources.lake import Lake
from loanlens.streaming.common import last_stored_batch, read_batches, read_landing, run_available, write_batch

PORTFOLIO_TABLE = ("streams", "portfolio_kpis")
DAILY_TABLE = ("streams", "kpis_by_day")
DAILY_SCHEMA = StructType(
    [
        StructField("total_apps", LongType()),
        StructField("approved_amt", DoubleType()),
        StructField("rejected_amt", DoubleType()),
        StructField("avg_income", DoubleType()),
        StructField("avg_dti", DoubleType()),
        StructField("application_date", DateType()),
    ]
)


def run_portfolio_kpis(spark: SparkSession, landing_dir: str, lake: Lake) -> DataFrame:
    """Keep the five portfolio KPIs current; returns the stored row.

    The KPIs are one streaming aggregation whose running state lives in
    the checkpoint, so each record counts once across restarts; every
    batch stores the complete result as one row, and the last one counts.
    """
    stream = stage_applications(read_landing(spark, landing_dir, RAW_SCHEMA))
    kpis = portfolio_kpis(stream)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(lake, batch.coalesce(1), *PORTFOLIO_TABLE, batch_id)

    run_available(kpis, lake.path("_streams", "portfolio_kpis"), sink, output_mode="complete")
    stored = read_batches(lake, *PORTFOLIO_TABLE, schema=kpis.schema)
    return stored.where(F.col("batch_id") == last_stored_batch(lake, *PORTFOLIO_TABLE)).select(*kpis.columns)


def run_kpis_by_day(spark: SparkSession, landing_dir: str, lake: Lake) -> DataFrame:
    """Keep per-day KPIs current; a late record updates its own application day.

    Update mode emits only the days a batch changed, and a day's latest row
    counts, so history is revised however late a record lands.
    """
    stream = stage_applications(read_landing(spark, landing_dir, RAW_SCHEMA))
    day = F.to_date("application_created_at").alias("application_date")
    daily = stream.groupBy(day).agg(*kpi_aggregates(percent_dti=False))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(lake, batch, *DAILY_TABLE, batch_id)

    run_available(daily, lake.path("_streams", "kpis_by_day"), sink, output_mode="update")
    values = [field.name for field in DAILY_SCHEMA if field.name != "application_date"]
    stored = read_batches(lake, *DAILY_TABLE, schema=DAILY_SCHEMA)
    latest = F.max_by(F.struct(*values), "batch_id").alias("kpis")
    return stored.groupBy("application_date").agg(latest).select("application_date", "kpis.*")
