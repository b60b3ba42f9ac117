"""The layered build: staging view, profile table, partitioned fact table, each under its name in the catalog.

A build starts from a source that has a name: a catalog table, or a path of
Parquet files.  Rows that are only a DataFrame are loaded as the raw table
first (:func:`replace_raw`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.features import application_date
from loanlens.operators.features import credit_risk_fact as build_fact
from loanlens.operators.history import customer_credit_profile as build_profile
from loanlens.operators.staging import staging_query
from loanlens.schema import FACT_COLUMNS, FACT_SCHEMA
from loanlens.sources.inputs import is_path, scan_applications
from loanlens.sources.lake import Lake

RAW_TABLE = ("raw", "credit_app_raw")
STAGING_VIEW = ("staging", "stg_credit_applications")
PROFILE_TABLE = ("intermediate", "int_customer_credit_profile")
FACT_TABLE = ("analytics", "fct_credit_risk_analytics")
FACT_PARTITION = ("application_date",)
FACT_SORT = ("store_id", "application_status")
FACT_LOOKUPS = ("customer_id",)
#: Raise it with every change of a formula, so that facts stored before are built anew.
FACT_VERSION = 1


def replace_raw(lake: Lake, raw: DataFrame) -> str:
    """Load rows as the raw table, in place of all earlier ones; returns its name."""
    lake.publish(raw, *RAW_TABLE)
    return lake.catalog_name(*RAW_TABLE)


def publish_staging(lake: Lake, source: str) -> DataFrame:
    """Publish the staging view over a table or path; nothing is stored.

    A source that lacks one of the nine landed columns is refused with their names.
    """
    scan_applications(lake.spark, source)
    return lake.publish_view(*STAGING_VIEW, staging_query(f"parquet.`{source}`" if is_path(source) else source))


def publish_profile(lake: Lake, staged: DataFrame) -> DataFrame:
    """Rebuild the intermediate profile table and return its stored rows."""
    return lake.publish(build_profile(staged), *PROFILE_TABLE)


def publish_fact(
    lake: Lake, profile: DataFrame, table: tuple[str, str] = FACT_TABLE, source: str | None = None
) -> DataFrame:
    """Rebuild the fact: one partition per application_date, sorted by store and status, with filters by customer."""
    dated = profile.withColumn("application_date", application_date(F.col("application_created_at")))
    return lake.publish(dated, *table, FACT_PARTITION, FACT_SORT, source, find_by=FACT_LOOKUPS, derive=build_fact)


def read_fact(lake: Lake, table: tuple[str, str] = FACT_TABLE) -> DataFrame:
    """The stored fact in its column order."""
    return lake.read(*table, schema=FACT_SCHEMA, columns=FACT_COLUMNS)


def build_layers(lake: Lake, source: str, version: str | None = None) -> DataFrame:
    """Staging, profile and fact in order; each layer reads the one before it back.

    ``version`` says what the source holds now, so that the fact can be found by it.
    """
    staged = publish_staging(lake, source)
    profile = publish_profile(lake, staged)
    return publish_fact(lake, profile, source=version)
