"""Streaming data-quality violations of landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from loanlens.operators.quality import violation_rows_without_uniqueness
from loanlens.operators.staging import stage_applications
from loanlens.schema import RAW_SCHEMA
from loanlens.sources.lake import Lake
from loanlens.streaming.common import read_batches, read_landing, run_available, write_batch

VIOLATIONS_TABLE = ("streams", "quality_violations")
RECORDS_TABLE = ("streams", "quality_records")
REPEATED_TABLE = ("streams", "quality_repeated_ids")

UNIQUE_CHECK = "unique_credit_application_id"


def _violation_struct() -> StructType:
    return StructType(
        [
            StructField("check", StringType()),
            StructField("credit_application_id", StringType()),
            StructField("customer_id", StringType()),
            StructField("ingested_at", TimestampNTZType()),
        ]
    )


def row_violations(staged: DataFrame) -> DataFrame:
    """Row-level checks of each record (everything but uniqueness); stateless."""
    return violation_rows_without_uniqueness(staged)


def run_quality_violations(spark: SparkSession, landing_dir: str, lake: Lake) -> DataFrame:
    """All violations of the records streamed so far, each once.

    Row checks need nothing but the record and are stored per micro-batch.  How often an id has landed is counted in
    Spark's streaming state; ids that have landed twice or more are noted, and joined back to the stored records.  So the
    first of two records is reported too, however much later the second one lands.
    """

    def store(table: tuple[str, str]):
        return lambda batch, batch_id: write_batch(lake, batch, *table, batch_id)

    staged = stage_applications(read_landing(spark, landing_dir, RAW_SCHEMA), keep=["ingested_at"])
    run_available(row_violations(staged), lake.path("_streams", "quality_violations"), store(VIOLATIONS_TABLE))
    named = staged.where(F.col("credit_application_id").isNotNull())
    records = named.select("credit_application_id", "customer_id", "ingested_at")
    run_available(records, lake.path("_streams", "quality_records"), store(RECORDS_TABLE))
    repeated = named.groupBy("credit_application_id").count().where("count > 1").select("credit_application_id")
    run_available(repeated, lake.path("_streams", "quality_repeated_ids"), store(REPEATED_TABLE), output_mode="update")

    fields = _violation_struct().fields
    violations = read_batches(lake, *VIOLATIONS_TABLE, schema=_violation_struct())
    seen = read_batches(lake, *RECORDS_TABLE, schema=StructType(fields[1:]))
    ids = read_batches(lake, *REPEATED_TABLE, schema=StructType(fields[1:2]))
    duplicates = seen.join(ids.select("credit_application_id").distinct(), "credit_application_id")
    names = [field.name for field in fields]
    return violations.select(names).union(duplicates.withColumn("check", F.lit(UNIQUE_CHECK)).select(names))
