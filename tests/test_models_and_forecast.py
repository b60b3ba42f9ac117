"""Segments, risk scores, the volume forecast and medians, checked by laws and by hand."""

import datetime as dt

from pyspark.sql import functions as F
from loanlens.plans import jobs
from tests.conftest import data_dir


def test_every_customer_has_one_segment(spark):
    base = data_dir("sf0.001")
    segments = jobs.kmeans_customer_segments(spark, base)
    customers = jobs.staged_rows(spark, base).where("customer_id is not null").select("customer_id").distinct()
    assert segments.count() == customers.count() == segments.select("customer_id").distinct().count()
    assert {r.segment for r in segments.select("segment").distinct().collect()} == set(range(5))


def test_models_train_and_score_on_the_stored_fact(spark):
    base = data_dir("sf0.01")
    assert jobs.approval_model_train(spark, base).count() > 0
    risks = jobs.rejection_risk_by_customer(spark, base)
    assert risks.count() == risks.select("customer_id").distinct().count() > 0


def test_outliers_do_not_shuffle_all_rows(spark):
    plan = jobs.store_income_outliers(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_median_debt_ratio_is_near_the_exact_one(spark):
    base = data_dir("sf0.01")
    ratio = F.col("monthly_debt_ratio")
    valid = jobs.staged_rows(spark, base).where(ratio.isNotNull() & ~F.isnan(ratio))
    values = {}
    for row in valid.select("store_id", "monthly_debt_ratio").collect():
        values.setdefault(row.store_id, []).append(row.monthly_debt_ratio)
    got = jobs.approx_dti_median_by_store(spark, base).collect()
    assert {r.store_id for r in got} == set(values)
    for row in got:
        (median,) = [v for name, v in row.asDict().items() if "median" in name]
        below, through = (sum(test) for test in zip(*[(v < median, v <= median) for v in values[row.store_id]]))
        slack = 0.01 * len(values[row.store_id]) + 1
        assert below - slack <= len(values[row.store_id]) / 2 <= through + slack
