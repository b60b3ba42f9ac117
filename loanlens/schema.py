"""Column lists and schemas of every layer.

raw (9 landed columns + ingested_at) -> staging (9) -> profile (14) -> fact (18)
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Landed columns of an application record, in table order.
RAW_COLUMNS = [
    "id_app",
    "cod_cli",
    "amt_req",
    "val_income",
    "pct_debt_ratio",
    "cod_store",
    "txt_prod_cat",
    "dt_created",
    "status_op",
]

RAW_SCHEMA = StructType(
    [
        StructField("id_app", StringType()),
        StructField("cod_cli", StringType()),
        StructField("amt_req", DoubleType()),
        StructField("val_income", DoubleType()),
        StructField("pct_debt_ratio", DoubleType()),
        StructField("cod_store", StringType()),
        StructField("txt_prod_cat", StringType()),
        StructField("dt_created", StringType()),
        StructField("status_op", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

STAGED_COLUMNS = [
    "credit_application_id",
    "customer_id",
    "store_id",
    "product_category",
    "application_status",
    "requested_credit_amount",
    "declared_monthly_income",
    "monthly_debt_ratio",
    "application_created_at",
]

HISTORY_COLUMNS = [
    "historical_application_count",
    "total_past_requested_amount",
    "previous_application_status",
    "days_since_last_application",
    "income_to_gift_ratio",
]

PROFILE_COLUMNS = STAGED_COLUMNS + HISTORY_COLUMNS

FACT_COLUMNS = [
    "credit_application_id",
    "customer_id",
    "store_id",
    "application_date",
    "application_created_at",
    "product_category",
    "application_status",
    "requested_credit_amount",
    "declared_monthly_income",
    "monthly_debt_ratio",
    "historical_application_count",
    "total_past_requested_amount",
    "previous_application_status",
    "days_since_last_application",
    "income_to_gift_ratio",
    "is_high_debt_risk",
    "behavioral_risk_segment",
    "credit_expansion_ratio",
]

FACT_SCHEMA = StructType(
    [
        StructField("credit_application_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("store_id", StringType()),
        StructField("application_date", DateType()),
        StructField("application_created_at", TimestampNTZType()),
        StructField("product_category", StringType()),
        StructField("application_status", StringType()),
        StructField("requested_credit_amount", DoubleType()),
        StructField("declared_monthly_income", DoubleType()),
        StructField("monthly_debt_ratio", DoubleType()),
        StructField("historical_application_count", LongType()),
        StructField("total_past_requested_amount", DoubleType()),
        StructField("previous_application_status", StringType()),
        StructField("days_since_last_application", LongType()),
        StructField("income_to_gift_ratio", DoubleType()),
        StructField("is_high_debt_risk", LongType()),
        StructField("behavioral_risk_segment", StringType()),
        StructField("credit_expansion_ratio", DoubleType()),
    ]
)

# Statuses the accepted-values check allows after staging.
ACCEPTED_STATUSES = ["approved", "rejected", "pending", "under_review", "unknown"]
