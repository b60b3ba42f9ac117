"""Hand-worked history and feature values on a few landed records."""

import datetime as dt

import pytest

from loanlens.operators import kpis
from loanlens.operators.features import credit_risk_fact
from loanlens.operators.history import customer_credit_profile
from loanlens.operators.staging import stage_applications
from loanlens.schema import RAW_SCHEMA

# Made-up applications covering midnight crossings, exact 24 h, ties, NULL
# times, zero and negative income and near-half rounding.
ROWS = [
    ("A01", "C1", 1000.0, 2000.0, 0.50, "STR-10", " TECH ", "2024-01-01 23:00:00", "REJECTED"),
    ("A02", "C1", 500.0, 2000.0, 0.51, "STR-10", "Home", "2024-01-02 01:00:00", " Pending "),
    ("A03", "C1", 2000.0, 3000.0, 0.20, "STR-20", "FASHION", "2024-01-03 01:00:00", "APPROVED"),
    ("A04", "C1", 700.0, 0.0, None, "STR-20", None, "2024-01-13 00:59:59", "approved"),
    ("A05", "C2", 300.0, None, 0.90, "STR-30", "TECH", "2024-01-05 12:00:00", None),
    ("A06", "C2", 600.0, -50.0, 0.10, "STR-30", "TECH", "2024-01-05 12:00:00", "UNDER_REVIEW"),
    ("A07", "C3", 400.0, 1200.0, 0.30, "STR-99", "HOME", None, "APPROVED"),
    ("A08", "C3", 3.0, 20000.0, 0.29, "STR-99", "HOME", "2024-02-01 00:00:00", "APPROVED"),
]

EXPECTED = {
    "A01": ("rejected", 1, 0.0, "first_time", -1, 0.5, 0, "standard_evaluation", 1.0),
    "A02": ("pending", 2, 1000.0, "rejected", 0, 0.25, 1, "high_risk_reapply", 0.5),
    "A03": ("approved", 3, 1500.0, "pending", 1, 0.6667, 0, "standard_evaluation", 1.3333),
    "A04": ("approved", 4, 3500.0, "approved", 9, 0.0, 0, "loyal_active_client", 0.2),
    "A05": ("unknown", 1, 0.0, "first_time", -1, 0.0, 1, "standard_evaluation", 1.0),
    "A06": ("under_review", 2, 300.0, "unknown", 0, 0.0, 0, "standard_evaluation", 2.0),
    "A07": ("approved", 1, 0.0, "first_time", -1, 0.3333, 0, "standard_evaluation", 1.0),
    "A08": ("approved", 2, 400.0, "approved", -1, 0.0001, 0, "loyal_active_client", 0.0075),
}


@pytest.fixture(scope="module")
def raw(spark):
    landed = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([r + (landed,) for r in ROWS], RAW_SCHEMA)


def test_fact_rows_match_hand_worked_values(raw):
    fact = credit_risk_fact(customer_credit_profile(stage_applications(raw)))
    got = {
        r["credit_application_id"]: (
            r["application_status"],
            r["historical_application_count"],
            r["total_past_requested_amount"],
            r["previous_application_status"],
            r["days_since_last_application"],
            r["income_to_gift_ratio"],
            r["is_high_debt_risk"],
            r["behavioral_risk_segment"],
            r["credit_expansion_ratio"],
        )
        for r in fact.collect()
    }
    assert got == EXPECTED


def test_kpi_table_of_golden_rows(raw):
    table = kpis.kpi_table(kpis.portfolio_kpis(stage_applications(raw))).orderBy("position").collect()
    assert [r["value"] for r in table] == ["8", "$3,103.00", "$1,000.00", "$4,021.43", "40.00%"]
    assert [r["position"] for r in table] == [1, 2, 3, 4, 5]


def test_history_does_not_depend_on_partitioning(raw):
    base = credit_risk_fact(customer_credit_profile(stage_applications(raw))).collect()
    shuffled = credit_risk_fact(customer_credit_profile(stage_applications(raw.repartition(5)))).collect()
    assert sorted(base) == sorted(shuffled)
