"""Data-quality checks over staged applications.

Each check returns its violations; no rows means the check passes.
:func:`quality_summary` evaluates all six at once and reports one row
per check.  Checks that count over the whole table (uniqueness, accepted
values) aggregate with map-side partial aggregation, so a hot id or
status never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.schema import ACCEPTED_STATUSES, STAGED_COLUMNS

ID = "credit_application_id"
AMOUNT = "requested_credit_amount"
STATUS = "application_status"


def check_unique(df: DataFrame, column: str = ID) -> DataFrame:
    """Non-NULL values found on more than one row, with ``n_records``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (NaN is not NULL), all staged columns."""
    return df.where(F.col(column).isNull()).select(*STAGED_COLUMNS)


def check_accepted_values(
    df: DataFrame, column: str = STATUS, values: Sequence[str] = ACCEPTED_STATUSES
) -> DataFrame:
    """Distinct values outside ``values``, with ``n_records``; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_positive(df: DataFrame, column: str = AMOUNT, id_column: str = ID) -> DataFrame:
    """Id and value of rows with ``column`` <= 0; NULL and NaN pass."""
    return df.where(F.col(column) <= 0).select(id_column, column)


def quality_summary(staged: DataFrame, declared: Mapping[str, Column | DataFrame] | None = None) -> DataFrame:
    """One row (check, failures, passed) per data check: the six built-in ones, then those declared by the caller.

    Row checks count rows (repeats each time); the uniqueness check counts
    distinct duplicated ids and the accepted-values check distinct bad
    statuses.  A declared check is a condition that is true on violating
    rows, or a query whose rows are the violations.
    """
    declared = dict(declared or {})
    conditions = {name: check for name, check in declared.items() if isinstance(check, Column)}
    row_counts = staged.agg(
        F.count_if(F.col(ID).isNull()).alias("not_null_credit_application_id"),
        F.count_if(F.col("customer_id").isNull()).alias("not_null_customer_id"),
        F.count_if(F.col(AMOUNT).isNull()).alias("not_null_requested_credit_amount"),
        F.count_if(F.col(AMOUNT) <= 0).alias("positive_requested_credit_amount"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    unique = check_unique(staged).agg(F.count(F.lit(1)).alias("unique_credit_application_id"))
    accepted = check_accepted_values(staged).agg(
        F.count(F.lit(1)).alias("accepted_values_application_status")
    )
    order = [
        "unique_credit_application_id",
        "not_null_credit_application_id",
        "not_null_customer_id",
        "accepted_values_application_status",
        "not_null_requested_credit_amount",
        "positive_requested_credit_amount",
        *declared,
    ]
    if len(set(order)) < len(order):
        raise ValueError("a declared check has the name of a built-in one")
    parts = [
        row_counts.unpivot([], [c for c in row_counts.columns], "check", "failures"),
        unique.unpivot([], unique.columns, "check", "failures"),
        accepted.unpivot([], accepted.columns, "check", "failures"),
    ]
    for name, check in declared.items():
        if name not in conditions:
            parts.append(check.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check"), "failures"))
    summary = reduce(DataFrame.unionByName, parts)
    position = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("check"))
    return summary.select(
        "check",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    ).orderBy(position)


def quality_by_store(staged: DataFrame) -> DataFrame:
    """Per store_id (NULL its own group): rows and failures of each row check.

    ``duplicate_id_rows`` counts rows whose id occurs more than once in the
    whole table, whatever the store; the duplicated ids are found with a
    partially aggregated count and joined back on id.
    """
    dup_ids = check_unique(staged).select(F.col(ID).alias("__dup_id"))
    flagged = staged.join(dup_ids, staged[ID] == dup_ids["__dup_id"], "left")
    return flagged.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(ID).isNull()).alias("null_ids"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count_if(F.col(AMOUNT).isNull()).alias("null_amounts"),
        F.count_if(~F.col(STATUS).isin(ACCEPTED_STATUSES)).alias("bad_status"),
        F.count_if(F.col(AMOUNT) <= 0).alias("non_positive_amounts"),
        F.count_if(F.col("__dup_id").isNotNull()).alias("duplicate_id_rows"),
    )


def store_quality_trend(staged: DataFrame) -> DataFrame:
    """Per store, month of application and data check: rows, failing rows and their share.

    NULL stores and NULL months are groups too.  Every row whose id occurs
    again anywhere in the table fails uniqueness.
    """
    dup_ids = check_unique(staged).select(F.col(ID).alias("__dup_id"))
    failures = {
        "unique_credit_application_id": F.col("__dup_id").isNotNull(),
        "not_null_credit_application_id": F.col(ID).isNull(),
        "not_null_customer_id": F.col("customer_id").isNull(),
        "accepted_values_application_status": ~F.col(STATUS).isin(ACCEPTED_STATUSES),
        "not_null_requested_credit_amount": F.col(AMOUNT).isNull(),
        "positive_requested_credit_amount": F.col(AMOUNT) <= 0,
    }
    counts = (
        staged.join(dup_ids, staged[ID] == dup_ids["__dup_id"], "left")
        .groupBy("store_id", F.trunc(F.to_date("application_created_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("records"), *[F.count_if(failed).alias(name) for name, failed in failures.items()])
    )
    return counts.unpivot(["store_id", "month", "records"], list(failures), "check", "failures").select(
        "store_id", "month", "check", "records", "failures", (F.col("failures") / F.col("records")).alias("share")
    )


def conflicting_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids landed with differing contents (corrections), not plain re-deliveries.

    Rows are compared on all columns with NULL = NULL and NaN = NaN (Spark
    grouping already treats both so).  Per id: rows, distinct versions and
    the first and last ingestion time; ids whose rows are all identical are
    left out.  Versions are counted by grouping (id, row) first, so a hot
    id is reduced map-side before it is shuffled.
    """
    cols = raw.columns
    versions = (
        raw.where(F.col("id_app").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    return (
        versions.groupBy("id_app")
        .agg(
            F.sum("__copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("n_versions") > 1)
    )


def orphan_store_codes(raw: DataFrame, branches: DataFrame) -> DataFrame:
    """Store codes used by applications with no branch row (exact comparison).

    Applications are counted per code first (partial aggregation), so the
    anti join only sees one row per distinct code.
    """
    per_code = (
        raw.where(F.col("cod_store").isNotNull())
        .groupBy("cod_store")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = branches.select("cod_store").distinct()
    return per_code.join(known, on="cod_store", how="left_anti")


def failed_row_checks() -> Column:
    """Names of the row checks that a staged row fails, as an array; NaN amounts pass."""
    amount = F.col(AMOUNT)
    checks = [
        ("not_null_credit_application_id", F.col(ID).isNull()),
        ("not_null_customer_id", F.col("customer_id").isNull()),
        ("not_null_requested_credit_amount", amount.isNull()),
        ("accepted_values_application_status", ~F.col(STATUS).isin(ACCEPTED_STATUSES)),
        ("positive_requested_credit_amount", F.coalesce(amount <= 0, F.lit(False))),
    ]
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))


def violation_rows_without_uniqueness(staged: DataFrame) -> DataFrame:
    """One row per (staged row, failed row check); ``staged`` carries ``ingested_at``."""
    return staged.select(F.explode(failed_row_checks()).alias("check"), ID, "customer_id", "ingested_at")


def violation_rows(staged: DataFrame) -> DataFrame:
    """One row per (staged row, failed check): check, id, customer and ingested_at.

    ``staged`` carries ``ingested_at``.  The uniqueness check reports every
    row whose non-NULL id occurs on more than one row of the table.
    """
    rows = violation_rows_without_uniqueness(staged)
    dup_ids = check_unique(staged).select(F.col(ID).alias("__dup"))
    dups = staged.join(dup_ids, staged[ID] == dup_ids["__dup"]).select(
        F.lit("unique_credit_application_id").alias("check"), ID, "customer_id", "ingested_at"
    )
    return rows.unionByName(dups)


def status_repairs(staged: DataFrame, most_edits: int = 2) -> DataFrame:
    """For each status outside the accepted ones, the accepted status that it most likely misspells.

    That is the one at the least edit distance, if it is at most ``most_edits`` away and no other is as near.  Only
    distinct statuses are compared.
    """
    options = [F.struct(F.levenshtein(STATUS, F.lit(v)).alias("distance"), F.lit(v).alias("to")) for v in ACCEPTED_STATUSES]
    nearest = F.array_sort(F.array(*options))
    clear = (nearest[0]["distance"] <= most_edits) & (nearest[0]["distance"] < nearest[1]["distance"])
    return check_accepted_values(staged).select(
        STATUS,
        "n_records",
        F.when(clear, nearest[0]["to"]).alias("suggestion"),
        F.when(clear, nearest[0]["distance"]).alias("distance"),
    )
