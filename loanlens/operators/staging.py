"""Staging: landed records -> nine cleaned, typed columns (one row per record)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import normalize_text
from loanlens.functions.text import WHITESPACE_SQL
from loanlens.functions.time import CREATED_AT_PATTERN

UNKNOWN_STATUS = "unknown"


def normalize_status(col: Column, default: str = UNKNOWN_STATUS) -> Column:
    """Status normalized like the category; NULL becomes ``default``.

    Whitespace-only text becomes the empty string, which the
    accepted-values check then reports.
    """
    return F.coalesce(normalize_text(col), F.lit(default))


def staging_sql() -> dict[str, str]:
    """The nine staging expressions over the landed columns, in table order.

    They are SQL text because the staging layer is a permanent view, which is
    defined by text.  Ids are cast to strings unchanged (no trimming or case
    folding); category and status lose surrounding Unicode whitespace and
    their case; money and ratio columns are doubles with NULL and NaN kept.
    """
    category, status, created = (
        f"btrim({column}, {WHITESPACE_SQL})" for column in ("txt_prod_cat", "status_op", "dt_created")
    )
    parsed = f"to_timestamp_ntz({created}, '{CREATED_AT_PATTERN}')"
    unparseable = f"raise_error(concat('unparseable submission time: ', {created}))"
    return {
        "credit_application_id": "CAST(id_app AS STRING)",
        "customer_id": "CAST(cod_cli AS STRING)",
        "store_id": "CAST(cod_store AS STRING)",
        "product_category": f"lower({category})",
        "application_status": f"coalesce(lower({status}), '{UNKNOWN_STATUS}')",
        "requested_credit_amount": "CAST(amt_req AS DOUBLE)",
        "declared_monthly_income": "CAST(val_income AS DOUBLE)",
        "monthly_debt_ratio": "CAST(pct_debt_ratio AS DOUBLE)",
        "application_created_at": f"CASE WHEN {created} IS NOT NULL AND {parsed} IS NULL THEN {unparseable} ELSE {parsed} END",
    }


def stage_applications(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and type every landed record into the nine staging columns.

    Nothing is filtered or deduplicated: repeats and NULLs are kept so the
    data checks can see them.  A submission time that is not a real
    calendar time fails the job.  ``keep`` names landed columns (such as
    ``ingested_at``) to carry along after the nine.
    """
    return raw.select(*[F.expr(sql).alias(name) for name, sql in staging_sql().items()], *keep)


def staging_query(relation: str) -> str:
    """The staging rows of a table or file, given as SQL names it."""
    return f"SELECT {', '.join(f'{sql} AS {name}' for name, sql in staging_sql().items())} FROM {relation}"
