"""How customers come back: applications sent twice, and the time until the next one."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions import epoch_seconds, hour_bucket, whole_days_between
from loanlens.operators.history_scan import ordered_scan

MINUTES = 10
TOLERANCE = 0.01
SUBMISSION = ["credit_application_id", "customer_id", "application_created_at", "requested_credit_amount"]


def double_submissions(staged: DataFrame, minutes: int = MINUTES, tolerance: float = TOLERANCE) -> DataFrame:
    """Applications that repeat an earlier one under another id: same customer, near amount, minutes apart.

    Times and amounts are cut into bins as wide as the distance allowed, and a record looks for earlier ones in its own
    and the neighbouring bins.  So the join has plain equal keys, and a placeholder customer's records are spread over
    as many tasks as they have bins.
    """
    amount, ts = F.col("requested_credit_amount"), F.col("application_created_at")
    records = staged.select(*SUBMISSION).dropna().where(~F.isnan(amount) & (amount > 0)).distinct()
    span = minutes * 60
    # Amounts within the tolerance differ by less than one bin on this scale.
    scale = F.floor(F.log(amount) / F.lit(-1.001 * math.log(1 - tolerance)))
    binned = records.withColumns({"time_bin": F.floor(epoch_seconds(ts) / span), "amount_bin": scale})
    earlier = binned.select(
        "customer_id",
        "time_bin",
        "amount_bin",
        F.struct(ts.alias("at"), F.col("credit_application_id").alias("id")).alias("earlier"),
        amount.alias("earlier_amount"),
    )
    probes = binned.select(
        *SUBMISSION,
        F.explode(F.array(F.col("time_bin") - 1, F.col("time_bin"))).alias("time_bin"),
        "amount_bin",
    ).withColumn("amount_bin", F.explode(F.array(*[F.col("amount_bin") + k for k in (-1, 0, 1)])))
    gap = epoch_seconds(ts) - epoch_seconds(F.col("earlier.at"))
    larger = F.greatest(amount, F.col("earlier_amount"))
    repeats = (
        probes.join(earlier, ["customer_id", "time_bin", "amount_bin"])
        .where(F.col("earlier") < F.struct(ts.alias("at"), F.col("credit_application_id").alias("id")))
        .where(F.col("credit_application_id") != F.col("earlier.id"))
        .where((gap <= span) & (F.abs(amount - F.col("earlier_amount")) <= F.lit(tolerance) * larger))
    )
    return (
        repeats.groupBy(*SUBMISSION)
        .agg(F.max("earlier").alias("earlier"))
        .select(*SUBMISSION, F.col("earlier.id").alias("earlier_application_id"), gap.alias("gap_seconds"))
    )


def time_to_next_application(staged: DataFrame) -> DataFrame:
    """Per product category, the share of customers still waiting after so many days (a Kaplan-Meier estimate).

    Customers who have not come back when the data ends count as waiting up to then.  ``days`` lists the lengths at
    which waits ended; ``at_risk`` counts waits of that length or longer.
    """
    ts = F.col("application_created_at")
    waits = staged.select("customer_id", "product_category", "application_created_at").dropna(
        subset=["customer_id", "application_created_at"]
    ).distinct()
    moments = waits.select("customer_id", "application_created_at").distinct().withColumn("back", -epoch_seconds(ts))
    # Scanned from the latest to the earliest, the row before is the next application.
    following = ordered_scan(moments, ["customer_id"], [F.col("back")], -hour_bucket(ts), lags={"next_at": ts})
    last = waits.agg(F.max("application_created_at").alias("last_at"))
    lengths = (
        waits.join(following.select("customer_id", "application_created_at", "next_at"), SUBMISSION[1:3])
        .join(F.broadcast(last))  # one row
        .select(
            "product_category",
            F.col("next_at").isNotNull().alias("ended"),
            whole_days_between(F.coalesce("next_at", "last_at"), ts).alias("days"),
        )
        .groupBy("product_category", "days")
        .agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("applied"))
    )
    category = Window.partitionBy("product_category")
    at_risk = F.sum("waits").over(category.orderBy(F.desc("days")))
    stay = F.product(1 - F.col("applied") / F.col("at_risk")).over(category.orderBy("days"))
    return (
        lengths.withColumn("at_risk", at_risk)
        .withColumn("still_waiting", stay)
        .where("applied > 0")
        .select("product_category", "days", "at_risk", "applied", "still_waiting")
    )
