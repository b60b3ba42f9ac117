"""Stored layout, partition pruning, refresh failure and incremental refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanlens.operators import extracts
from loanlens.operators.staging import stage_applications as build_staging
from loanlens.plans import jobs, layers, refresh
from loanlens.schema import RAW_SCHEMA
from loanlens.sources.inputs import landed_path
from loanlens.sources.lake import Lake
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_fact_is_partitioned_by_day_and_sorted(spark):
    fact = jobs.credit_risk_fact(spark, data_dir("sf0.001"))
    root = Lake(spark).current(*layers.FACT_TABLE).replace("file:", "")
    days = [d for d in os.listdir(root) if d.startswith("application_date=")]
    assert len(days) == fact.select("application_date").distinct().count()
    files = fact.withColumn("f", F.input_file_name()).select("f").distinct().collect()
    for (name,) in files[:20]:
        part = spark.read.parquet(name).select("store_id", "application_status").collect()
        keys = [(r[0] or "", r[1] or "") for r in part]
        assert keys == sorted(keys)


def test_rebuild_leaves_no_stale_day(spark):
    lake = Lake(spark)
    raw = jobs.read_credit_app_raw(spark, data_dir("sf0.001"))
    layers.build_layers(lake, layers.replace_raw(lake, raw))
    before = layers.read_fact(lake).select("application_date").distinct().count()
    layers.build_layers(lake, layers.replace_raw(lake, raw.where(F.trim(F.col("dt_created")) < "2025-06")))
    after = layers.read_fact(lake)
    assert after.where(F.col("application_date") >= F.lit("2025-06-01").cast("date")).count() == 0
    assert after.select("application_date").distinct().count() < before


def test_fact_for_day_prunes_partitions(spark):
    df = jobs.fact_for_day(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "application_date" in plan
    assert df.select("application_date").distinct().count() <= 1


def test_refresh_fails_after_publishing_and_recording(spark):
    with pytest.raises(refresh.DataQualityError):
        refresh.refresh_layers(Lake(spark), landed_path(data_dir("sf0.001")))
    lake = Lake(spark)
    summary = lake.read(*refresh.SUMMARY_TABLE)
    assert summary.count() == 6
    assert lake.exists(*layers.FACT_TABLE)
    recorded = refresh.refresh_layers_job(spark, data_dir("sf0.001"))
    assert sorted(recorded.collect()) == sorted(summary.collect())


def test_refresh_passes_on_clean_rows(spark):
    landed = dt.datetime(2024, 3, 1)
    rows = [("A1", "C1", 10.0, 100.0, 0.2, "S", "x", "2024-01-01 00:00:00", "approved", landed)]
    lake = Lake(spark)
    summary = refresh.refresh_layers(lake, layers.replace_raw(lake, spark.createDataFrame(rows, RAW_SCHEMA)))
    assert all(r["passed"] for r in summary.collect())


def test_incremental_refresh_equals_full_build(spark):
    base = data_dir("sf0.001")
    inc = refresh.incremental_fact_refresh(spark, base)
    full = jobs.fact_rows(spark, base)
    assert_same_rows(inc, full.columns, full.collect())


def test_a_stopped_refresh_leaves_the_old_fact_and_can_run_again(spark, monkeypatch):
    lake = Lake(spark, Lake(spark).path("test", "stopped_refresh"))
    raw = jobs.read_credit_app_raw(spark, data_dir("sf0.001"))
    new = raw.where(F.col("ingested_at") >= F.lit("2026-06-01").cast("timestamp_ntz"))
    before = refresh.build_incremental_fact(lake, raw.exceptAll(new)).count()

    def stopped(*args, **kwargs):  # the new parts are written, but not published yet
        raise KeyboardInterrupt

    monkeypatch.setattr(Lake, "_create_table", stopped)
    with pytest.raises(KeyboardInterrupt):
        refresh.refresh_fact_incrementally(lake, raw, new)
    monkeypatch.undo()
    assert refresh.read_incremental_fact(lake).count() == before
    full = jobs.fact_rows(spark, data_dir("sf0.001"))
    assert full.exceptAll(refresh.refresh_fact_incrementally(lake, raw, new)).count() == 0
    assert refresh.read_incremental_fact(lake).count() == full.count()


def test_refresh_leaves_other_partitions_and_equals_the_full_build_exactly(spark):
    lake = Lake(spark, Lake(spark).path("test", "narrow_refresh"))
    raw = jobs.read_credit_app_raw(spark, data_dir("sf0.001"))
    late = F.col("ingested_at") >= F.lit("2026-06-25").cast("timestamp_ntz")
    new = raw.where(late & (F.col("cod_cli") != "CLI-00000000"))
    refresh.build_incremental_fact(lake, raw.exceptAll(new), buckets=3)
    before = set(refresh.read_incremental_fact(lake).inputFiles())
    refreshed = refresh.refresh_fact_incrementally(lake, raw, new)
    after = set(refresh.read_incremental_fact(lake).inputFiles())

    first = {}
    for row in build_staging(new).collect():
        day = row.application_created_at
        first[row.customer_id] = min(first.get(row.customer_id) or day, day) if day else None
    full = jobs.fact_rows(spark, data_dir("sf0.001"))
    rows = full.withColumn("bucket", refresh.customer_bucket(F.col("customer_id"), 3)).collect()
    changed = {
        (str(r.application_date), r.bucket)
        for r in rows
        if r.customer_id in first
        and (first[r.customer_id] is None or (r.application_created_at and r.application_created_at >= first[r.customer_id]))
    }
    rewritten = {tuple(p.split("=")[1] for p in f.split("/")[-3:-1]) for f in before - after}
    assert rewritten <= {(day, str(bucket)) for day, bucket in changed}
    assert before & after
    assert full.exceptAll(refreshed).count() == 0 and refreshed.count() == full.count()


def test_one_day_is_read_from_the_stored_fact_of_the_same_records(spark):
    base = data_dir("sf0.001")
    jobs.credit_risk_fact(spark, base)
    lake = Lake(spark)
    builds = lake.builds(*layers.FACT_TABLE)
    want = jobs.fact_rows(spark, base).where("application_date = date'2026-03-15'")
    layers.build_layers(lake, layers.replace_raw(lake, jobs.read_credit_app_raw(spark, base).limit(0)))
    got = jobs.fact_for_day(spark, base)
    assert len(lake.builds(*layers.FACT_TABLE)) == len(builds) + 1
    assert_same_rows(got, want.columns, want.collect())


def test_extract_binding_by_header_name_and_reasons(spark):
    # Made-up extract lines: two column orders, an extra column, a CR
    # ending, a repeated header, a blank line and one line per reason.
    h1 = "id_app,cod_cli,amt_req,val_income,pct_debt_ratio,cod_store,txt_prod_cat,dt_created,status_op"
    h2 = "status_op,dt_created,id_app,cod_cli,cod_store,txt_prod_cat,amt_req,val_income,pct_debt_ratio,channel"
    lines = [
        ("a.csv", 1, h1 + "\r"),
        ("a.csv", 2, "A1,C1,10.5,100,0.2,S1,Tech ,2025-1-5 3:4:5,approved\r"),
        ("a.csv", 3, h1 + "\r"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "A2,C1,abc,100,0.2,S1,x,2025-01-05 03:04:05,approved"),
        ("a.csv", 6, "A3,C1,1,100,0.2,S1,x,2025-02-30 10:00:00,approved"),
        ("a.csv", 7, "A4,C1,1"),
        ("b.csv", 1, h2),
        ("b.csv", 2, "REJECTED, 2025-03-05 10:11:12 ,B1,C2,S2,,-5,,0.9,web"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    loaded = {r["id_app"]: r for r in extracts.load_raw_from_extracts(df).collect()}
    assert set(loaded) == {"A1", "B1"}
    assert loaded["A1"]["amt_req"] == 10.5 and loaded["A1"]["txt_prod_cat"] == "Tech "
    assert loaded["B1"]["amt_req"] == -5.0 and loaded["B1"]["txt_prod_cat"] is None
    assert loaded["B1"]["dt_created"] == " 2025-03-05 10:11:12 "
    reasons = {r["line_no"]: r["reason"] for r in extracts.extract_quarantine_report(df).collect()}
    assert reasons == {5: "bad_number", 6: "bad_time", 7: "field_count"}
