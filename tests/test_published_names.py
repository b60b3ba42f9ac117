"""Layers, checked applications and partitions under their names in the catalog."""

import datetime as dt

import pytest

from loanlens.operators import quality
from loanlens.operators.extracts import load_raw_from_extracts
from loanlens.operators.staging import stage_applications
from loanlens.plans import layers, publishing, refresh
from loanlens.schema import RAW_SCHEMA
from loanlens.sources import inputs
from loanlens.sources.lake import Lake
from tests.conftest import data_dir


def test_layers_agree_and_another_session_reads_them_by_name(spark):
    rows = {r["layer"]: r.asDict() for r in publishing.layer_reconciliation(spark, data_dir("odd")).collect()}
    assert [rows[name].pop("kind") for name in ("staging", "intermediate", "analytics")] == ["view", "table", "table"]
    totals = [{k: v for k, v in row.items() if k != "layer"} for row in rows.values()]
    assert totals[0] == totals[1] == totals[2]
    raw = inputs.read_credit_app_raw(spark, data_dir("odd"))
    assert totals[0]["records"] == raw.count()
    assert totals[0]["distinct_ids"] == raw.select("id_app").dropna().distinct().count()
    other = spark.newSession()
    for layer, name in (layers.STAGING_VIEW, layers.PROFILE_TABLE, layers.FACT_TABLE):
        assert other.table(f"{layer}.{name}").count() == totals[0]["records"]


def test_a_source_without_a_column_is_refused_by_its_name(spark):
    lake = Lake(spark)
    name = layers.replace_raw(lake, spark.createDataFrame([("A1",)], "id_app string"))
    with pytest.raises(ValueError, match="cod_cli"):
        publishing.reconcile_layers(lake, name)


def test_the_view_stages_like_the_operator(spark):
    view = layers.publish_staging(Lake(spark), inputs.landed_path(data_dir("odd")))
    direct = stage_applications(inputs.read_credit_app_raw(spark, data_dir("odd")))
    assert view.exceptAll(direct).count() == 0 and view.count() == direct.count()


def test_a_failed_check_or_a_stop_publishes_nothing(spark, monkeypatch):
    lake, landed = Lake(spark), dt.datetime(2024, 3, 1)
    feed = inputs.read_app_status_feed(spark, data_dir("sf0.001")).limit(0)

    def records(*ids):  # made-up applications
        made = [(i, "C1", 10.0, 100.0, 0.2, "S", "x", "2024-01-01 00:00:00", "approved", landed) for i in ids]
        return spark.createDataFrame([*made, (None, *made[0][1:])], RAW_SCHEMA)

    def published():
        held = spark.table("quality.held_back_applications").count()
        return [r[0] for r in spark.table("analytics.fct_credit_risk_checked").select("credit_application_id").collect()], held

    publishing.publish_checked_fact(lake, records("A1"), feed)
    assert published() == (["A1"], 1)
    failing = spark.createDataFrame([("some check", 1, False)], "check string, failures long, passed boolean")
    monkeypatch.setattr(publishing, "quality_summary", lambda staged: failing)
    with pytest.raises(refresh.DataQualityError, match="some check=1"):
        publishing.publish_checked_fact(lake, records("A2", "A3"), feed)
    monkeypatch.undo()
    assert published() == (["A1"], 1)

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(Lake, "point_table", stopped)
    with pytest.raises(KeyboardInterrupt):
        publishing.publish_checked_fact(lake, records("A2", "A3"), feed)
    monkeypatch.undo()
    assert published() == (["A1"], 1)
    publishing.publish_checked_fact(lake, records("A2", "A3"), feed)
    assert sorted(published()[0]) == ["A2", "A3"]
