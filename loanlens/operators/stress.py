"""Crisis stress scenario applied to an existing application table.

Every row is assigned to the crisis or the healthy regime and gets a new
amount, income, debt ratio and status drawn from that regime.  Draws are
uniforms taken from a hash of the seed, the field and the row's values,
so the result is the same whatever the partitioning or row order and
needs no shuffle at all: the whole scenario is one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.sampling import hash_uniform


@dataclass(frozen=True)
class Regime:
    """Uniform ranges of one regime and the status it records."""

    amount: tuple[float, float]
    income: tuple[float, float]
    debt_ratio: tuple[float, float]
    status: str


# Crisis: large requests, low income, high debt, rejected.
CRISIS = Regime(amount=(5000.0, 15000.0), income=(400.0, 800.0), debt_ratio=(0.65, 0.95), status="REJECTED")
# Healthy: moderate requests, stable income, low debt, approved.
HEALTHY = Regime(amount=(500.0, 2000.0), income=(1200.0, 3500.0), debt_ratio=(0.10, 0.40), status="APPROVED")


def _draw(u: Column, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return F.round(F.lit(lo) + u * F.lit(hi - lo), 2)


def stress_portfolio(
    raw: DataFrame,
    crisis_share: float = 0.7,
    seed: int = 42,
    crisis: Regime = CRISIS,
    healthy: Regime = HEALTHY,
) -> DataFrame:
    """Replace amount, income, debt ratio and status of every row from its drawn regime."""
    row = F.struct(*[F.col(c) for c in raw.columns])
    seed_col = F.lit(int(seed)).cast("long")

    def u(field: str) -> Column:
        return hash_uniform(seed_col, F.lit(field), row)

    is_crisis = u("regime") < F.lit(float(crisis_share))

    def pick(field: str, attr: str) -> Column:
        draw = u(field)
        return F.when(is_crisis, _draw(draw, getattr(crisis, attr))).otherwise(_draw(draw, getattr(healthy, attr)))

    stressed = {
        "amt_req": pick("amt_req", "amount"),
        "val_income": pick("val_income", "income"),
        "pct_debt_ratio": pick("pct_debt_ratio", "debt_ratio"),
        "status_op": F.when(is_crisis, F.lit(crisis.status)).otherwise(F.lit(healthy.status)),
    }
    return raw.withColumns(stressed).select(*raw.columns)


def stress_exposure_by_store(stressed: DataFrame) -> DataFrame:
    """Per store code (NULL a group): rows, crisis rows, crisis share, crisis capital."""
    crisis = F.col("status_op") == CRISIS.status
    return (
        stressed.groupBy("cod_store")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(crisis).alias("crisis_rows"),
            F.coalesce(F.sum(F.when(crisis, F.col("amt_req"))), F.lit(0.0)).alias("rejected_amt"),
        )
        .withColumn("crisis_share", F.col("crisis_rows") / F.col("rows"))
        .select("cod_store", "rows", "crisis_rows", "crisis_share", "rejected_amt")
    )


def kpi_delta(baseline: DataFrame, stressed: DataFrame) -> DataFrame:
    """One row per KPI: baseline, stressed and their difference, as doubles."""
    names = baseline.columns

    def longways(kpis: DataFrame, label: str) -> DataFrame:
        return kpis.select(*[F.col(c).cast("double") for c in names]).unpivot([], names, "metric", label)

    both = longways(baseline, "baseline").join(longways(stressed, "stressed"), "metric")
    position = F.array_position(F.array(*[F.lit(c) for c in names]), F.col("metric"))
    return both.select(
        "metric", "baseline", "stressed", (F.col("stressed") - F.col("baseline")).alias("delta")
    ).orderBy(position)
