"""CRM extract files: bind CSV lines to the landed columns and validate them.

Extract lines arrive as rows (file_name, line_no, line).  Each file's line
1 is its header; data lines bind to the nine landed columns by header
name, so files with different column orders or extra columns load alike.
The header of each file is found with a join on file_name (one header row
per file), so no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import is_valid_created_at
from loanlens.schema import RAW_COLUMNS

NUMERIC_COLUMNS = ["amt_req", "val_income", "pct_debt_ratio"]
# Optional sign, digits, optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

EXTRACT_COLUMNS = ["file_name", "line_no"] + RAW_COLUMNS
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "line"]


def _text(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def classify_extract_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its bound fields and ``reason`` (NULL when valid).

    Headers, repeated headers and empty lines are dropped.  Reasons, first
    failing wins: 'field_count', 'bad_number', 'bad_time'.
    """
    text = _text(F.col("line"))
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("__file"),
        _text(F.col("line")).alias("__header_text"),
        F.split(_text(F.col("line")), ",", -1).alias("__header"),
    )
    data = lines.where(F.col("line_no") > 1).withColumn("__text", text).where(F.col("__text") != "")
    joined = data.join(headers, data["file_name"] == headers["__file"], "left")
    joined = joined.where(F.col("__header_text").isNull() | (F.col("__text") != F.col("__header_text")))
    fields = F.split(F.col("__text"), ",", -1)
    bound = {}
    for name in RAW_COLUMNS:
        pos = F.array_position(F.col("__header"), F.lit(name))
        raw_value = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
        bound[name] = F.when(raw_value == "", F.lit(None).cast("string")).otherwise(raw_value)
    with_fields = joined.withColumns({f"__f_{n}": v for n, v in bound.items()})
    count_ok = F.coalesce(F.size(fields) == F.size(F.col("__header")), F.lit(False))
    numbers_ok = F.lit(True)
    for name in NUMERIC_COLUMNS:
        v = F.col(f"__f_{name}")
        numbers_ok = numbers_ok & (v.isNull() | v.rlike(DECIMAL_PATTERN))
    time_value = F.col("__f_dt_created")
    time_ok = time_value.isNull() | is_valid_created_at(time_value)
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~time_ok, F.lit("bad_time"))
    )
    return with_fields.withColumn("reason", reason)


def valid_extract_rows(classified: DataFrame) -> DataFrame:
    """Valid lines as landed rows: numbers as doubles, other text kept exactly."""
    cols = [F.col("file_name"), F.col("line_no")]
    for name in RAW_COLUMNS:
        v = F.col(f"__f_{name}")
        cols.append((v.cast("double") if name in NUMERIC_COLUMNS else v).alias(name))
    return classified.where(F.col("reason").isNull()).select(*cols)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines with their first failing reason and the stored text unchanged."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def load_raw_from_extracts(lines: DataFrame) -> DataFrame:
    """Valid extract lines bound to the landed columns, keyed by (file_name, line_no)."""
    return valid_extract_rows(classify_extract_lines(lines))


def extract_quarantine_report(lines: DataFrame) -> DataFrame:
    """Extract lines rejected by validation, with the first reason each fails."""
    return quarantined_lines(classify_extract_lines(lines))
