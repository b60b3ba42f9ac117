"""Laws of the randomized and approximate queries, checked against brute force."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.operators import distribution, kpis, sampling, stress
from loanlens.operators.features import credit_risk_fact
from loanlens.operators.history import customer_credit_profile
from loanlens.operators.staging import stage_applications
from loanlens.schema import RAW_SCHEMA
from loanlens.sources.inputs import read_credit_app_raw
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return read_credit_app_raw(spark, data_dir("sf0.01")).select(*RAW_SCHEMA.names).cache()


def test_stress_regimes_and_ranges(raw):
    out = stress.stress_portfolio(raw, 0.7, seed=11).toPandas()
    n = len(out)
    crisis = out["status_op"] == "REJECTED"
    share = crisis.mean()
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n)
    assert out.loc[crisis, "amt_req"].between(5000, 15000).all()
    assert out.loc[~crisis, "amt_req"].between(500, 2000).all()
    assert out.loc[crisis, "pct_debt_ratio"].between(0.65, 0.95).all()
    assert out.loc[~crisis, "val_income"].between(1200, 3500).all()
    mid, width = 10000.0, 10000.0
    se = width / math.sqrt(12) / math.sqrt(crisis.sum())
    assert abs(out.loc[crisis, "amt_req"].mean() - mid) <= 4 * se
    kept = ["id_app", "cod_cli", "cod_store", "txt_prod_cat", "dt_created"]
    before = sorted(map(tuple, raw.select(*kept).fillna("<null>").collect()))
    after = sorted(map(tuple, out[kept].fillna("<null>").itertuples(index=False)))
    assert before == after


def test_stress_ignores_partitioning_and_changes_with_seed(raw):
    a = sorted(map(tuple, stress.stress_portfolio(raw, 0.7, 5).collect()), key=str)
    b = sorted(map(tuple, stress.stress_portfolio(raw.repartition(7), 0.7, 5).collect()), key=str)
    c = sorted(map(tuple, stress.stress_portfolio(raw, 0.7, 6).collect()), key=str)
    assert a == b
    assert a != c


def test_sample_is_repeatable_sub_multiset_with_bounded_counts(raw):
    extract = kpis.report_extract(stage_applications(raw))
    s1 = sampling.bernoulli_sample(extract, 0.01, 3)
    s2 = sampling.bernoulli_sample(extract.repartition(5), 0.01, 3)
    rows1 = sorted(map(tuple, s1.collect()), key=str)
    assert rows1 == sorted(map(tuple, s2.collect()), key=str)
    full = pd.Series([tuple(r) for r in extract.collect()]).value_counts()
    kept = pd.Series([tuple(r) for r in rows1]).value_counts()
    assert all(full[k] >= v for k, v in kept.items())
    by_label = extract.groupBy("application_status").count().toPandas().set_index("application_status")["count"]
    kept_label = s1.groupBy("application_status").count().toPandas().set_index("application_status")["count"]
    for label, n in by_label.items():
        k = kept_label.get(label, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_quantiles_within_rank_error(raw):
    staged = stage_applications(raw)
    got = distribution.approx_amount_quantiles_by_category(staged).toPandas()
    pdf = staged.select("product_category", "requested_credit_amount").toPandas()
    pdf = pdf[pdf["requested_credit_amount"].notna()]
    for _, row in got.iterrows():
        cat = row["product_category"]
        vals = sorted(pdf.loc[pdf["product_category"] == cat, "requested_credit_amount"]) if cat is not None else sorted(
            pdf.loc[pdf["product_category"].isna(), "requested_credit_amount"]
        )
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_distinct_customers_within_error(raw):
    staged = stage_applications(raw)
    got = distribution.approx_distinct_customers_by_day(staged).toPandas().set_index("application_date")["customers"]
    exact = (
        staged.where(F.col("application_created_at").isNotNull())
        .groupBy(F.to_date("application_created_at").alias("d"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .toPandas()
        .set_index("d")["n"]
    )
    for day, n in exact.items():
        est = got[day]
        assert est == n if n < 10 else abs(est - n) <= 0.08 * n


def test_heavy_customers_bounds(raw):
    staged = stage_applications(raw)
    got = distribution.heavy_customers(staged).toPandas().set_index("customer_id")["estimated_rows"]
    counts = staged.where("customer_id IS NOT NULL").groupBy("customer_id").count().toPandas().set_index("customer_id")["count"]
    total = counts.sum()
    assert set(counts[counts >= 0.01 * total].index) <= set(got.index)
    assert all(counts[c] >= 0.005 * total and abs(got[c] - counts[c]) <= 0.001 * total for c in got.index)


def test_anomaly_scores_match_brute_force(raw):
    staged = stage_applications(raw)
    got = distribution.amount_anomaly_scores(staged).toPandas()
    pdf = staged.select("credit_application_id", "product_category", "requested_credit_amount").toPandas()
    pdf = pdf[pdf["requested_credit_amount"].notna()]
    pdf["product_category"] = pdf["product_category"].fillna("<null>")
    expected = []
    for cat, grp in pdf.groupby("product_category"):
        vals = sorted(grp["requested_credit_amount"])
        m = vals[(len(vals) + 1) // 2 - 1]
        devs = sorted(abs(v - m) for v in vals)
        d = devs[(len(devs) + 1) // 2 - 1]
        if d > 0:
            expected.extend(abs(v - m) / d for v in grp["requested_credit_amount"])
    assert len(got) == len(expected)
    assert sorted(got["score"]) == pytest.approx(sorted(expected))
