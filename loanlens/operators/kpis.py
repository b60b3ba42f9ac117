"""Portfolio KPIs of the executive report, overall and per group.

All KPIs are plain aggregates (partial on each task, final after the
shuffle), so only one row per group crosses the network and a hot group
costs nothing extra.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions import coerce_amount, nan_to_null, status_label

KPI_COLUMNS = ["total_apps", "approved_amt", "rejected_amt", "avg_income", "avg_dti"]

# Labels of the five lines of the executive report table, in report order.
KPI_LABELS = [
    "Total Credit Applications",
    "Total Approved Capital",
    "Total Rejected Capital",
    "Average Customer Income",
    "Average Debt-to-Income (DTI)",
]


def report_extract(fact: DataFrame) -> DataFrame:
    """Five report columns: status as an upper-case label, amount coerced to 0.0."""
    return fact.select(
        "credit_application_id",
        status_label(F.col("application_status")).alias("application_status"),
        coerce_amount(F.col("requested_credit_amount")).alias("requested_credit_amount"),
        "declared_monthly_income",
        "monthly_debt_ratio",
    )


def filter_by_status(extract: DataFrame, status: str = "APPROVED") -> DataFrame:
    """Rows of the report extract whose label equals ``status`` (trimmed, upper-cased)."""
    wanted = status.strip().upper()
    return extract.where(F.col("application_status") == F.lit(wanted))


def dti_as_percent(mean_dti: Column) -> Column:
    """Scale a mean ratio to percent only when it is below 1.0, as the report does."""
    return F.when(mean_dti < 1.0, mean_dti * 100.0).otherwise(mean_dti)


def kpi_aggregates(percent_dti: bool) -> list[Column]:
    """The five KPI aggregates over rows with the staged/fact columns."""
    label = status_label(F.col("application_status"))
    amount = coerce_amount(F.col("requested_credit_amount"))
    mean_dti = F.avg(nan_to_null(F.col("monthly_debt_ratio")))
    return [
        F.count(F.lit(1)).alias("total_apps"),
        F.coalesce(F.sum(F.when(label == "APPROVED", amount)), F.lit(0.0)).alias("approved_amt"),
        F.coalesce(F.sum(F.when(label == "REJECTED", amount)), F.lit(0.0)).alias("rejected_amt"),
        F.avg(nan_to_null(F.col("declared_monthly_income"))).alias("avg_income"),
        (dti_as_percent(mean_dti) if percent_dti else mean_dti).alias("avg_dti"),
    ]


def portfolio_kpis(fact: DataFrame) -> DataFrame:
    """One row: applications, approved and rejected capital, mean income, mean DTI (percent)."""
    return fact.agg(*kpi_aggregates(percent_dti=True))


def kpis_by(fact: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """The KPIs per group; the mean DTI stays a plain ratio."""
    return fact.groupBy(*keys).agg(*kpi_aggregates(percent_dti=False))


def format_money(col: Column) -> Column:
    """'$' and the value to 2 places with thousands separators, e.g. '$-1,234.56'."""
    return F.concat(F.lit("$"), F.format_number(col, 2))


def format_percent(col: Column) -> Column:
    """The value to 2 places without separators, then '%', e.g. '62.61%'."""
    return F.concat(F.regexp_replace(F.format_number(col, 2), ",", ""), F.lit("%"))


def kpi_table(kpis: DataFrame) -> DataFrame:
    """Five report lines (position, metric, value) from the one KPI row."""
    values = [
        F.col("total_apps").cast("string"),
        format_money(F.col("approved_amt")),
        format_money(F.col("rejected_amt")),
        format_money(F.col("avg_income")),
        format_percent(F.col("avg_dti")),
    ]
    lines = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("metric"), value.alias("value"))
            for i, (label, value) in enumerate(zip(KPI_LABELS, values))
        ]
    )
    return kpis.select(F.inline(lines)).select(
        F.col("position").cast("int"), "metric", "value"
    )


def approval_rate(status: Column) -> Column:
    """Approved rows over approved-or-rejected rows; NULL when there are none."""
    approved = F.count_if(status == "approved")
    decided = F.count_if(status.isin("approved", "rejected"))
    return F.when(decided > 0, approved / decided)


CUBE = {"by_day": "application_date", "by_region": "region", "by_category": "product_category"}
#: The finest level of the cube keeps what all others follow from: sums, counts and a sketch of the customers.
_CUBE_SUMS = ("total_apps", "approved_amt", "rejected_amt", "income_sum", "income_count", "dti_sum", "dti_count")


def cube_cells(staged: DataFrame, branches: DataFrame) -> DataFrame:
    """Sums, counts and a customer sketch per day, region and product category."""
    income, dti = nan_to_null(F.col("declared_monthly_income")), nan_to_null(F.col("monthly_debt_ratio"))
    total, approved, rejected, *_ = kpi_aggregates(percent_dti=False)
    sums = [F.sum(income).alias("income_sum"), F.count(income).alias("income_count")]
    sums += [F.sum(dti).alias("dti_sum"), F.count(dti).alias("dti_count")]
    regions = branches.select(F.col("cod_store").alias("store_id"), "region")
    return (
        staged.join(regions, "store_id", "left")
        .groupBy(F.to_date("application_created_at").alias("application_date"), "region", "product_category")
        .agg(total, approved, rejected, *sums, F.hll_sketch_agg("customer_id", 12).alias("customer_sketch"))
    )


def kpi_cube(cells: DataFrame) -> DataFrame:
    """The KPIs and distinct customers at every level of :data:`CUBE`, all from the finest one.

    A flag per level column tells whether a row is about one value of it; otherwise the column is NULL.
    """
    levels = [(F.grouping(column) == 0).alias(flag) for flag, column in CUBE.items()]
    sums = [F.sum(name).alias(name) for name in _CUBE_SUMS]
    customers = F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("customers")
    return cells.cube(*CUBE.values()).agg(*levels, *sums, customers).select(
        *CUBE,
        *CUBE.values(),
        "total_apps",
        "approved_amt",
        "rejected_amt",
        (F.col("income_sum") / F.nullif("income_count", F.lit(0))).alias("avg_income"),
        (F.col("dti_sum") / F.nullif("dti_count", F.lit(0))).alias("avg_dti"),
        "customers",
    )
