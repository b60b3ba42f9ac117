"""Comparing builds of the fact, and looking up one customer in it."""

import math

from pyspark.sql import functions as F

from loanlens.operators.comparison import compare_builds
from loanlens.plans import jobs, layers, refresh
from loanlens.sources.inputs import landed_path
from loanlens.sources.lake import Lake
from tests.conftest import data_dir


def test_changes_are_counted_per_column(spark):
    nan = math.nan
    old = [("a", 1.0, "x"), ("b", nan, "x"), ("c", None, None), ("d", 1e9, "D"), ("e", nan, "x"), ("f", 0.0, "")]
    new = [("a", 1.0 + 1e-12, "y"), ("b", nan, "x"), ("c", nan, None), ("d", 1e9 + 5, "d"), ("e", 1.0, "x"), ("g", 0.0, "")]
    old, new = (spark.createDataFrame(rows, "id string, amount double, name string") for rows in (old, new))
    rows = {r["column_name"]: tuple(r)[1:] for r in compare_builds(old, new, "id").collect()}
    assert rows == {"amount": (5, 3, 1, 1), "name": (5, 2, 1, 1)}
    back = {r["column_name"]: tuple(r)[1:] for r in compare_builds(new, old, "id").collect()}
    assert back == rows
    assert compare_builds(old, old, "id").agg(F.sum("changed")).first()[0] == 0


def test_fact_builds_differ_by_what_the_feed_changed(spark):
    rows = refresh.compare_fact_builds(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 17 and len({(r["in_both"], r["only_old"], r["only_new"]) for r in rows}) == 1
    changed = {r["column_name"]: r["changed"] for r in rows}
    assert changed["application_status"] > 0 and rows[0]["in_both"] > 0


def test_a_customer_lookup_reads_fewer_rows_than_the_fact_has(spark):
    fact = layers.build_layers(Lake(spark), landed_path(data_dir("sf0.01")))
    found = fact.where(F.col("customer_id") == "CLI-10000001")
    plan = found._jdf.queryExecution().executedPlan()
    rows = plan.executeCollect()
    read = plan.collectLeaves().head().metrics().get("numOutputRows").get().value()
    assert 0 < len(rows) <= read < fact.count() / 2
