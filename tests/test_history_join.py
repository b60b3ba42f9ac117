"""Joins to one row per history give the same rows however long histories are, and leave long ones spread out."""

import pytest
from pyspark.sql import functions as F

from loanlens.operators import history_scan
from loanlens.operators.history_scan import join_histories, long_histories


@pytest.fixture
def rows(spark):
    # One customer and the missing customer have many rows each, 20 others five.
    customer = F.when(F.col("id") < 2000, "hot").when(F.col("id") >= 2500, F.concat(F.lit("k"), F.col("id") % 20))
    return spark.range(2600).select("id", customer.alias("customer"))


@pytest.fixture
def since(spark):
    return spark.createDataFrame([("hot", 1000), (None, 2100), ("k3", 0), ("absent", 0)], "name string, since long")


@pytest.mark.parametrize("limit", [0, 300, 250_000])
@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_join_equals_a_plain_join(rows, since, monkeypatch, limit, how):
    monkeypatch.setattr(history_scan, "ROWS_AT_ONCE", limit)
    later = F.col("id") >= F.col("since")
    long, others = join_histories(rows, since, ("customer", "name"), long_histories(rows, ["customer"]), how, later)
    plain = rows.join(since, F.col("customer").eqNullSafe(F.col("name")) & later, how).drop("name")
    assert long.columns == others.columns == plain.columns
    assert sorted(long.union(others).collect(), key=str) == sorted(plain.collect(), key=str)


def test_a_long_history_is_joined_where_its_rows_are(rows, since, monkeypatch):
    monkeypatch.setattr(history_scan, "ROWS_AT_ONCE", 300)
    since = since.hint("merge")
    long, others = join_histories(rows, since, ("customer", "name"), long_histories(rows, ["customer"]))
    tasks = long.where("customer = 'hot'").select(F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() > 1
    assert {row.customer for row in others.select("customer").distinct().collect()} == {"k3"}
