"""Stressed KPIs stay within the errors that their draws allow; the merged fact has one row per current application."""

import math

from loanlens.plans import jobs, refresh
from tests.conftest import data_dir


def test_stressed_kpis_meet_their_expectation(spark):
    kpis = {row.metric: row for row in jobs.stress_kpi_delta(spark, data_dir("sf0.01")).collect()}
    n = kpis["total_apps"].baseline
    assert kpis["total_apps"].stressed == n == jobs.staged_rows(spark, data_dir("sf0.01")).count()
    # Mean and mean square of one row's value: 30 percent draw from the healthy ranges, 70 percent from the crisis ones.
    def square(low, high):
        return (low * low + low * high + high * high) / 3

    healthy, crisis = 0.3, 0.7
    moments = {
        "approved_amt": (healthy * 1250, healthy * square(500, 2000), n),
        "rejected_amt": (crisis * 10000, crisis * square(5000, 15000), n),
        "avg_income": (1125, healthy * square(1200, 3500) + crisis * square(400, 800), 1),
        "avg_dti": (63.5, healthy * square(10, 40) + crisis * square(65, 95), 1),
    }
    for metric, (mean, mean_square, scale) in moments.items():
        error = math.sqrt((mean_square - mean * mean) / n) * scale
        assert abs(kpis[metric].stressed - mean * scale) <= 5 * error, metric
        assert kpis[metric].delta == kpis[metric].stressed - kpis[metric].baseline


def test_exposure_of_each_store_is_near_the_crisis_share(spark):
    stores = jobs.stress_exposure_by_store(spark, data_dir("sf0.01")).collect()
    assert sum(store.rows for store in stores) == jobs.staged_rows(spark, data_dir("sf0.01")).count()
    spread = 10000 / math.sqrt(12)
    for store in stores:
        assert abs(store.crisis_share - 0.7) <= 5 * math.sqrt(0.21 / store.rows)
        assert abs(store.rejected_amt - 10000 * store.crisis_rows) <= 5 * spread * math.sqrt(store.crisis_rows)


def test_merged_fact_holds_each_current_application_once(spark):
    base = data_dir("sf0.01")
    fact = refresh.fact_from_merged_applications(spark, base)
    current = jobs.merge_status_feed(spark, base)
    assert fact.count() == fact.select("credit_application_id").distinct().count() == current.count()
    assert fact.join(current, fact["credit_application_id"] == current["id_app"], "left_anti").count() == 0
