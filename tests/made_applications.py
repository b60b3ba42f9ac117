"""Landed applications and changes to them, made up for tests."""

import datetime as dt

from loanlens.schema import RAW_SCHEMA


def applications_and_changes(spark, count=40):
    """``count`` landed applications, and a feed that approves every third, deletes every fifth and adds one."""
    start = dt.datetime(2025, 3, 1)

    def values(k, status):
        return (f"CLI-{k % 7}", 100.0 + k, 900.0, 0.25, "STR-10", "HOME", f"2025-03-01 00:{k % 60:02}:00", status)

    landed = [(f"APP-{k}", *values(k, "PENDING"), start + dt.timedelta(minutes=k)) for k in range(count)]
    ops = [(k, "U") for k in range(0, count, 3)] + [(k, "D") for k in range(0, count, 5)] + [(count, "I")]
    feed = [
        (n, op, start + dt.timedelta(days=1, minutes=n), f"APP-{k}", *(values(k, "APPROVED") if op != "D" else [None] * 8))
        for n, (k, op) in enumerate(ops, 1)
    ]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields[:-1])
    return (
        spark.createDataFrame(landed, RAW_SCHEMA),
        spark.createDataFrame(feed, f"feed_seq long, op string, changed_at timestamp_ntz, {columns}"),
    )
