"""Intermediate tables in the folder that every executor and the driver share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.lake import Lake


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the session's checkpoint folder."""
    return f"{Lake(spark).checkpoint_dir().rstrip('/')}/loanlens/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back.

    The rows are then computed once, whatever reads them later, and a lost executor costs nothing but a reread.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
