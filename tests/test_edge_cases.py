"""Single-value edge cases of staging, features and KPIs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.functions import coerce_amount, normalize_text
from loanlens.operators import kpis, quality
from loanlens.operators.features import high_debt_flag
from loanlens.operators.staging import normalize_status, stage_applications
from loanlens.schema import RAW_SCHEMA

LANDED = dt.datetime(2024, 3, 1)


def _raw(spark, rows):
    return spark.createDataFrame([r + (LANDED,) for r in rows], RAW_SCHEMA)


def _row(id_app="A1", cust="C1", amt=10.0, inc=100.0, dti=0.3, store="S", cat="x", ts="2024-01-05 03:04:05", st="approved"):
    return (id_app, cust, amt, inc, dti, store, cat, ts, st)


@pytest.mark.parametrize("text", ["\tTech\n", " Tech　", "  TECH  ", "tech\r"])
def test_category_padding_removed(spark, text):
    got = spark.range(1).select(normalize_text(F.lit(text)).alias("c")).first()["c"]
    assert got == "tech"


def test_blank_status_is_empty_not_unknown(spark):
    row = spark.range(1).select(
        normalize_status(F.lit("   ")).alias("blank"), normalize_status(F.lit(None).cast("string")).alias("null")
    ).first()
    assert row["blank"] == "" and row["null"] == "unknown"
    staged = stage_applications(_raw(spark, [_row(st="   ")]))
    assert quality.check_accepted_values(staged).collect()[0]["application_status"] == ""


@pytest.mark.parametrize("text", ["2024-1-5 3:4:5", "  2024-01-05 03:04:05 "])
def test_unpadded_or_padded_times_parse(spark, text):
    staged = stage_applications(_raw(spark, [_row(ts=text)]))
    assert staged.first()["application_created_at"] == dt.datetime(2024, 1, 5, 3, 4, 5)


@pytest.mark.parametrize(
    "text", ["2024-02-30 00:00:00", "2024-01-05", "2024-01-05T03:04:05", "2024-01-05 03:04:05.1"]
)
def test_invalid_times_fail_the_job(spark, text):
    staged = stage_applications(_raw(spark, [_row(ts=text)]))
    with pytest.raises(Exception):
        staged.collect()


def test_lenient_amount(spark):
    vals = spark.createDataFrame([("abc",), (None,), ("NaN",), ("12.5",)], "t string")
    got = [r[0] for r in vals.select(coerce_amount(F.col("t"))).collect()]
    assert got == [0.0, 0.0, 0.0, 12.5]


def test_nan_debt_ratio_is_not_high_and_left_out_of_mean(spark):
    staged = stage_applications(_raw(spark, [_row(dti=float("nan")), _row(id_app="A2", dti=0.4)]))
    flags = [r[0] for r in staged.select(high_debt_flag(F.col("monthly_debt_ratio"))).collect()]
    assert flags == [0, 0]
    assert kpis.portfolio_kpis(staged).first()["avg_dti"] == pytest.approx(40.0)


def test_two_null_ids_fail_not_null_only(spark):
    staged = stage_applications(_raw(spark, [_row(id_app=None), _row(id_app=None)]))
    assert quality.check_not_null(staged, "credit_application_id").count() == 2
    assert quality.check_unique(staged).count() == 0


def test_null_amount_fails_not_null_only(spark):
    staged = stage_applications(_raw(spark, [_row(amt=None)]))
    assert quality.check_not_null(staged, "requested_credit_amount").count() == 1
    assert quality.check_positive(staged).count() == 0


def test_mean_dti_of_one_is_not_scaled(spark):
    staged = stage_applications(_raw(spark, [_row(dti=1.0)]))
    table = kpis.kpi_table(kpis.portfolio_kpis(staged)).where("position = 5").first()
    assert table["value"] == "1.00%"


def test_empty_table_kpis(spark):
    staged = stage_applications(spark.createDataFrame([], RAW_SCHEMA))
    row = kpis.portfolio_kpis(staged).first()
    assert (row["total_apps"], row["approved_amt"], row["rejected_amt"]) == (0, 0.0, 0.0)
    assert row["avg_income"] is None and row["avg_dti"] is None


def test_summary_counts_distinct_bad_ids_and_statuses(spark):
    rows = [_row(id_app="D"), _row(id_app="D"), _row(id_app="D", st="BAD"), _row(id_app="E", st="bad ")]
    summary = {r["check"]: r["failures"] for r in quality.quality_summary(stage_applications(_raw(spark, rows))).collect()}
    assert summary["unique_credit_application_id"] == 1
    assert summary["accepted_values_application_status"] == 1
    assert summary["not_null_credit_application_id"] == 0
