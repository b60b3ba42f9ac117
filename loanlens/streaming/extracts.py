"""Streaming load of CRM extract files with validation and quarantine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from loanlens.schema import RAW_COLUMNS

from loanlens.operators.extracts import EXTRACT_COLUMNS, QUARANTINE_COLUMNS, classify_extract_lines, quarantined_lines, valid_extract_rows
from loanlens.sources.lake import Lake
from loanlens.streaming.common import last_stored_batch, read_batches, read_landing, run_available, write_batch

LINES_TABLE = ("streams", "crm_extract_lines")
LOADED_TABLE = ("streams", "credit_app_raw_extracts")
QUARANTINE_TABLE = ("streams", "crm_extract_quarantine")
LOADED_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType())]
    + [StructField(c, DoubleType() if c in ("amt_req", "val_income", "pct_debt_ratio") else StringType()) for c in RAW_COLUMNS]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("line", StringType()),
    ]
)
LINE_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)


def run_extract_load(spark: SparkSession, landing_dir: str, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Load landed extract files; returns (loaded, quarantined).

    Micro-batches only store their lines. New lines are then bound by the header of their file, whichever batch brought
    it, so a file may be spread over batches. A line counts where it was first seen: a file replayed after a restart, or
    offered again, adds nothing.
    """
    run_available(
        read_landing(spark, landing_dir, LINE_SCHEMA),
        lake.path("_streams", "extract_load"),
        lambda batch, batch_id: write_batch(lake, batch, *LINES_TABLE, batch_id),
    )
    append_new_lines(lake, LOADED_TABLE, valid_extract_rows)
    append_new_lines(lake, QUARANTINE_TABLE, quarantined_lines)
    loaded = read_batches(lake, *LOADED_TABLE, schema=LOADED_SCHEMA).select(*EXTRACT_COLUMNS)
    return loaded, read_batches(lake, *QUARANTINE_TABLE, schema=QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def append_new_lines(lake: Lake, table: tuple[str, str], pick: Callable[[DataFrame], DataFrame]) -> None:
    """Append what ``pick`` takes from the classified lines of the batches that the table doesn't have yet."""
    last, done = last_stored_batch(lake, *LINES_TABLE), last_stored_batch(lake, *table)
    if last == done:
        return
    lines = read_batches(lake, *LINES_TABLE, schema=LINE_SCHEMA)
    files = lines.where(F.col("batch_id") > done).select("file_name").distinct()
    first = lines.join(files, "file_name", "left_semi").groupBy("file_name", "line_no").agg(
        F.min_by("line", "batch_id").alias("line"), F.min("batch_id").alias("batch_id")
    )
    write_batch(lake, pick(classify_extract_lines(first).where(F.col("batch_id") > done)), *table, last)
