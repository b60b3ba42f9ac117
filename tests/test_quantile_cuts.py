"""Exact quantiles are found without moving every value."""

import math
import random

from loanlens.operators import distribution


def test_quantile_cuts_tell_values_apart_only_near_the_cuts(spark, monkeypatch):
    draw = random.Random(5)  # values are made up for the test
    values = {
        "wide": [draw.lognormvariate(3, 4) * draw.choice([-1, 1]) for _ in range(900)] + [math.inf, -math.inf, 0.0],
        "few": [1.0] * 40 + [2.5] * 3,
        "one": [7.0],
        "infinite": [math.inf] * 3,
    }
    stored = []
    keep = distribution.stored_statistics
    monkeypatch.setattr(distribution, "stored_statistics", lambda df, name: stored.append(keep(df, name)) or stored[-1])
    rows = spark.createDataFrame([(g, x) for g, xs in values.items() for x in xs], "g string, x double")
    got = {r.g: r.cuts for r in distribution.quantile_cuts(rows, "g", "x").collect()}
    assert got == {
        g: sorted({sorted(xs)[math.ceil(k * len(xs) / 10) - 1] for k in range(1, 10)}) for g, xs in values.items()
    }
    assert stored[0].where("__g = 'wide'").count() <= 9
