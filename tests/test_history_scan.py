"""The chunked history scan equals one plain window over each whole history."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.operators import history_scan
from loanlens.operators.history_scan import chunk_none, ordered_scan


@pytest.fixture(autouse=True, params=[0, 500, history_scan.ROWS_AT_ONCE], ids=["all-cut", "hot-cut", "none-cut"])
def rows_at_once(request, monkeypatch):
    monkeypatch.setattr(history_scan, "ROWS_AT_ONCE", request.param)
    return request.param


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot key holds about a third of the rows; NULL keys form one history.
        key = "hot" if rng.random() < 0.33 else (None if rng.random() < 0.05 else f"k{rng.randint(0, 60)}")
        t = rng.randint(0, 400)
        v = None if rng.random() < 0.05 else float(rng.randint(-5, 50))
        rows.append((key, t, i, v))
    return spark.createDataFrame(rows, "key string, t long, seq long, v double")


def _plain(df):
    w = Window.partitionBy("key").orderBy("t", "seq")
    return df.select(
        "seq",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.lag("v").over(w).alias("prev_v"),
        F.lag("t").over(w).isNotNull().alias("has_prev"),
    )


@pytest.mark.parametrize(
    "chunk",
    [lambda: F.floor(F.col("t") / 7).cast("long"), lambda: F.col("t"), chunk_none],
    ids=["weekly", "per-time", "single"],
)
def test_scan_matches_plain_window(events, chunk):
    scanned = ordered_scan(
        events,
        keys=["key"],
        order=[F.col("t"), F.col("seq")],
        chunk=chunk(),
        sums={"before": F.col("v")},
        lags={"prev_v": F.col("v")},
    ).select("seq", "before", "prev_v", F.col("__has_previous").alias("has_prev"))
    got = sorted(tuple(r) for r in scanned.collect())
    want = sorted(tuple(r) for r in _plain(events).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[2] == b[2] and a[3] == b[3]
        assert (a[1] is None and b[1] is None) or a[1] == pytest.approx(b[1])


def test_hot_key_spreads_over_chunks(events):
    chunks = events.where("key = 'hot'").select(F.floor(F.col("t") / 7)).distinct().count()
    assert chunks > 20


def test_only_long_histories_are_aggregated_by_chunk(events, rows_at_once):
    keys = {row.key for row in events.select("key").distinct().collect()}
    found = events.where(history_scan._in_long_history(events, ["key"])).select("key").distinct().collect()
    assert {row.key for row in found} == {0: keys, 500: {"hot"}}.get(rows_at_once, set())
