"""Streaming customer history that revises later rows when a late record lands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.history import customer_credit_profile
from loanlens.operators.history_scan import join_histories, long_histories
from loanlens.operators.staging import stage_applications
from loanlens.schema import PROFILE_COLUMNS, RAW_SCHEMA
from loanlens.sources.lake import Lake
from loanlens.streaming.common import last_batch, last_stored_batch, read_batches, read_landing, run_available, write_batch

LANDED_TABLE = ("streams", "profile_landed")
PROFILE_TABLE = ("streams", "customer_credit_profile")


def run_customer_profile(spark: SparkSession, landing_dir: str, lake: Lake) -> DataFrame:
    """Store what has landed, then bring the profile of every landed record up to date.

    Micro-batches are only stored, under their batch id, so a replay does not
    repeat them.  :func:`revise_profile` then takes all new ones at once.
    """
    stream = read_landing(spark, landing_dir, RAW_SCHEMA)
    run_available(
        stream,
        lake.path("_streams", "customer_credit_profile"),
        lambda batch, batch_id: write_batch(lake, batch, *LANDED_TABLE, batch_id),
    )
    return revise_profile(lake).select(*PROFILE_COLUMNS)


def revise_profile(lake: Lake) -> DataFrame:
    """Take the batches that the stored profile doesn't have yet into a new build of it.

    Customers in them get their whole history recomputed, which revises rows
    that a late record precedes; all other rows are carried over.  A build
    says up to which batch it goes, so a stop at any point loses nothing.
    """
    landed = read_batches(lake, *LANDED_TABLE, schema=RAW_SCHEMA)
    built = lake.read(*PROFILE_TABLE) if lake.builds(*PROFILE_TABLE) else None
    last, done = last_stored_batch(lake, *LANDED_TABLE), -1 if built is None else last_batch(built)
    if built is not None and last == done:
        return built
    touched = landed.where(F.col("batch_id") > done).select(F.col("cod_cli").alias("__cust")).distinct()
    long = long_histories(landed, ["cod_cli"])
    histories = join_histories(landed, touched, ("cod_cli", "__cust"), long, "left_semi")
    profile = reduce(DataFrame.union, [customer_credit_profile(stage_applications(rows)) for rows in histories])
    if built is not None:
        carried = reduce(DataFrame.union, join_histories(built, touched, ("customer_id", "__cust"), long, "left_anti"))
        profile = profile.unionByName(carried.select(*profile.columns))
    return lake.write(profile.withColumn("batch_id", F.lit(last).cast("long")), *PROFILE_TABLE)
