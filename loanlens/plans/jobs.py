"""Jobs over the landed tables in ``base_dir``.

Each job takes ``(spark, base_dir)``, reads the tables it needs from that
folder, stores what its layer stores under the session's lake root, and
returns its result as a DataFrame.  Reports read the layers lazily; those
that need no history column start from the staging rows, so they never
run the history scan and read only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import (
    backtest,
    customers,
    distribution,
    drift,
    extracts,
    feed,
    kpis,
    models,
    quality,
    repeats,
    reports,
    restatement,
    sampling,
    stress,
    training,
)
from loanlens.operators.features import credit_risk_fact as build_fact
from loanlens.operators.history import customer_credit_profile as build_profile
from loanlens.operators.staging import stage_applications as build_staging
from loanlens.plans import applications, layers
from loanlens.schema import FACT_COLUMNS, FACT_SCHEMA, PROFILE_COLUMNS, RAW_SCHEMA
from loanlens.sources.inputs import (
    landed_path,
    landed_version,
    read_app_status_feed,
    read_credit_app_raw,
    read_crm_extract_lines,
    read_store_branch,
)
from loanlens.sources.lake import Lake

DEFAULT_SEED = 42


def staged_rows(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    """Staged rows of the landed table, lazily (nothing stored)."""
    return build_staging(read_credit_app_raw(spark, base_dir), keep=keep)


def fact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows of the landed table, lazily (nothing stored)."""
    return build_fact(build_profile(staged_rows(spark, base_dir)))


# ---------------------------------------------------------------- layers


def stage_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the staging view of every landed record (not stored)."""
    return layers.publish_staging(Lake(spark), landed_path(base_dir))


def customer_credit_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the intermediate profile table and return it."""
    lake = Lake(spark)
    staged = layers.publish_staging(lake, landed_path(base_dir))
    return layers.publish_profile(lake, staged)


def credit_risk_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild staging, profile and the date-partitioned fact; return the fact."""
    return layers.build_layers(Lake(spark), landed_path(base_dir), fact_version(spark, base_dir))


def fact_version(spark: SparkSession, base_dir: str) -> str:
    """Names the fact that the landed records and the formulas give as they are now."""
    return f"{landed_version(spark, base_dir)} {layers.FACT_VERSION}"


def fact_for_day(spark: SparkSession, base_dir: str, day: str = "2026-03-15") -> DataFrame:
    """One day of the stored fact; the date filter prunes the scan to that partition.

    The layers are built first only if no stored fact comes from the landed
    records as they are now.
    """
    return stored_fact(spark, base_dir).where(F.col("application_date") == F.lit(day).cast("date"))


def fact_for_customer(spark: SparkSession, base_dir: str, customer: str = "CLI-10000001") -> DataFrame:
    """One customer's rows of the stored fact; data that cannot hold the customer is skipped by its filters."""
    return stored_fact(spark, base_dir).where(F.col("customer_id") == customer)


def stored_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored fact of the landed records as they are now, built first if there is none."""
    stored = Lake(spark).builds(*layers.FACT_TABLE, source=fact_version(spark, base_dir))
    if not stored:
        return credit_risk_fact(spark, base_dir)
    return spark.read.schema(FACT_SCHEMA).parquet(stored[-1]).select(*FACT_COLUMNS)


def profile_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Customer history features using only applications made before ``as_of``."""
    staged = staged_rows(spark, base_dir)
    ts = F.col("application_created_at")
    before = staged.where(ts.isNull() | (ts < F.lit(as_of).cast("timestamp_ntz")))
    return build_profile(before).select(*PROFILE_COLUMNS)


# ---------------------------------------------------------------- checks


def check_unique_application_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_unique(staged_rows(spark, base_dir), "credit_application_id")


def check_not_null_application_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_not_null(staged_rows(spark, base_dir), "credit_application_id")


def check_not_null_customer_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_not_null(staged_rows(spark, base_dir), "customer_id")


def check_not_null_requested_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_not_null(staged_rows(spark, base_dir), "requested_credit_amount")


def check_accepted_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_accepted_values(staged_rows(spark, base_dir))


def check_positive_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.check_positive(staged_rows(spark, base_dir))


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_summary(staged_rows(spark, base_dir))


def declared_checks_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six data checks and three declared on top: dated rows, ratios within 0 to 1, branches that exist."""
    staged = staged_rows(spark, base_dir)
    ratio = F.col("monthly_debt_ratio")
    branches = read_store_branch(spark, base_dir).select(F.col("cod_store").alias("store_id"))
    declared = {
        "not_null_application_created_at": F.col("application_created_at").isNull(),
        "debt_ratio_in_range": staged.where(~F.isnan(ratio) & ~ratio.between(0, 1)),
        "known_store": staged.where(F.col("store_id").isNotNull()).join(branches, "store_id", "left_anti"),
    }
    return quality.quality_summary(staged, declared)


def store_quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.store_quality_trend(staged_rows(spark, base_dir))


def quality_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_by_store(staged_rows(spark, base_dir))


def conflicting_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.conflicting_duplicate_ids(read_credit_app_raw(spark, base_dir).select(*RAW_SCHEMA.names))


def orphan_store_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_store_codes(read_credit_app_raw(spark, base_dir), read_store_branch(spark, base_dir))


# ---------------------------------------------------------------- report


def report_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.report_extract(staged_rows(spark, base_dir))


def applications_with_status(spark: SparkSession, base_dir: str, status: str = "APPROVED") -> DataFrame:
    return kpis.filter_by_status(kpis.report_extract(staged_rows(spark, base_dir)), status)


def portfolio_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.portfolio_kpis(staged_rows(spark, base_dir))


def kpi_report_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five report lines, stored where the report reads them."""
    table = kpis.kpi_table(kpis.portfolio_kpis(staged_rows(spark, base_dir)))
    return Lake(spark).write(table.coalesce(1), "reports", "executive_kpi_table").orderBy("position")


def kpis_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = staged_rows(spark, base_dir)
    return kpis.kpis_by(staged, [F.to_date("application_created_at").alias("application_date")])


def kpis_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.kpis_by(staged_rows(spark, base_dir), ["store_id"])


def kpis_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.kpis_by(staged_rows(spark, base_dir), ["product_category"])


def kpis_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpis_by_region(staged_rows(spark, base_dir), read_store_branch(spark, base_dir))


def kpis_by_month_store(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = staged_rows(spark, base_dir).withColumn("application_date", F.to_date("application_created_at"))
    return reports.kpis_by_month_store(staged)


def segment_mix_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_mix_by_day(fact_rows(spark, base_dir))


def status_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_transition_matrix(fact_rows(spark, base_dir))


def dti_band_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = staged_rows(spark, base_dir)
    from loanlens.operators.features import high_debt_flag

    return reports.dti_band_exposure(staged.withColumn("is_high_debt_risk", high_debt_flag(F.col("monthly_debt_ratio"))))


def top_stores_by_rejected_capital(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_stores_by_rejected_capital(staged_rows(spark, base_dir))


def daily_store_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = staged_rows(spark, base_dir).withColumn("application_date", F.to_date("application_created_at"))
    return reports.daily_store_rank(staged)


def reapply_gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.reapply_gap_histogram(fact_rows(spark, base_dir))


def late_arrivals_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_arrivals_by_day(staged_rows(spark, base_dir, keep=["ingested_at"]))


def applications_after_branch_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = staged_rows(spark, base_dir).withColumn("application_date", F.to_date("application_created_at"))
    return reports.applications_after_branch_closure(staged, read_store_branch(spark, base_dir))


def store_income_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.store_income_outliers(staged_rows(spark, base_dir))


# ---------------------------------------------------------------- customers


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_summary(fact_rows(spark, base_dir))


def customer_latest_application(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = build_fact(build_profile(staged_rows(spark, base_dir), with_position=True))
    return customers.customer_latest_application(fact)


def high_risk_reapply_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.high_risk_reapply_alerts(fact_rows(spark, base_dir))


def same_day_reapplications(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.same_day_reapplications(fact_rows(spark, base_dir))


def repeat_rejection_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.repeat_rejection_streaks(staged_rows(spark, base_dir))


def reapply_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.reapply_episodes(staged_rows(spark, base_dir))


def customer_velocity_30d(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_velocity_30d(staged_rows(spark, base_dir))


def credit_expansion_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.credit_expansion_alerts(fact_rows(spark, base_dir))


def reapply_after_rejection_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.reapply_after_rejection_rate(staged_rows(spark, base_dir))


def first_application_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = staged_rows(spark, base_dir).withColumn("application_date", F.to_date("application_created_at"))
    return customers.first_application_cohorts(staged)


def applications_per_customer_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.applications_per_customer_distribution(staged_rows(spark, base_dir))


def top_customers_by_requested_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.top_customers_by_requested_amount(staged_rows(spark, base_dir))


# ---------------------------------------------------------------- distributions


def amount_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return distribution.amount_anomaly_scores(staged_rows(spark, base_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return distribution.approx_amount_quantiles_by_category(staged_rows(spark, base_dir))


def approx_dti_median_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return distribution.approx_dti_median_by_store(staged_rows(spark, base_dir))


def approx_distinct_customers_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return distribution.approx_distinct_customers_by_day(staged_rows(spark, base_dir))


def approx_heavy_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return distribution.heavy_customers(staged_rows(spark, base_dir))


def stratified_sample_by_status(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = DEFAULT_SEED
) -> DataFrame:
    return sampling.bernoulli_sample(kpis.report_extract(staged_rows(spark, base_dir)), fraction, seed)


# ---------------------------------------------------------------- stress


def stress_portfolio(
    spark: SparkSession, base_dir: str, crisis_share: float = 0.7, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Stress the landed table and store it as the lake's raw application table."""
    raw = read_credit_app_raw(spark, base_dir).select(*RAW_SCHEMA.names)
    stressed = stress.stress_portfolio(raw, crisis_share, seed)
    return Lake(spark).write(stressed, "raw", "credit_app_raw")


def stress_kpi_delta(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    raw = read_credit_app_raw(spark, base_dir).select(*RAW_SCHEMA.names)
    baseline = kpis.portfolio_kpis(build_staging(raw))
    stressed = kpis.portfolio_kpis(build_staging(stress.stress_portfolio(raw, 0.7, seed)))
    return stress.kpi_delta(baseline, stressed)


def stress_exposure_by_store(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    raw = read_credit_app_raw(spark, base_dir).select(*RAW_SCHEMA.names)
    return stress.stress_exposure_by_store(stress.stress_portfolio(raw, 0.7, seed))


# ---------------------------------------------------------------- feed and extracts


def merge_status_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every application: changes that are new to the stored table are merged into it."""
    return applications.current_applications(spark, base_dir)


def application_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every application with the period it was valid, stored as a table."""
    versions = feed.application_versions(read_credit_app_raw(spark, base_dir), read_app_status_feed(spark, base_dir))
    return Lake(spark).publish(versions, "raw", "credit_application_versions")


def feed_decision_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_decision_latency(read_app_status_feed(spark, base_dir))


def customer_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.status_stays(read_app_status_feed(spark, base_dir))


def feed_orphan_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.orphan_changes(read_credit_app_raw(spark, base_dir), read_app_status_feed(spark, base_dir))


def monthly_report_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and KPI: the value when the month closed and the value by now."""
    return restatement.monthly_restatement(
        read_credit_app_raw(spark, base_dir), read_app_status_feed(spark, base_dir)
    )


def load_raw_from_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate extract lines; store valid rows as the raw table and the rest as quarantine."""
    lake = Lake(spark)
    classified = lake.write_scratch(
        extracts.classify_extract_lines(read_crm_extract_lines(spark, base_dir)),
        "crm_extract_classified",
    )
    lake.write(extracts.quarantined_lines(classified), "raw", "crm_extract_quarantine")
    return lake.write(extracts.valid_extract_rows(classified), "raw", "credit_app_raw")


def extract_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines by reason; the lines themselves are stored next to the raw table."""
    lines = read_crm_extract_lines(spark, base_dir)
    Lake(spark).write(
        extracts.quarantined_lines(extracts.classify_extract_lines(lines)), "raw", "crm_extract_quarantine"
    )
    return extracts.extract_quarantine_report(lines)


# ---------------------------------------------------------------- models


def approval_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the approval classifier, store it, and return its coefficients."""
    model = models.train_approval_model(stored_fact(spark, base_dir))
    model.save(Lake(spark).new_build("models", "approval_model"))
    return models.model_coefficients(spark, model)


def approval_model_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of decided applications from the cutoff on, model trained before it."""
    fact = stored_fact(spark, base_dir)
    model = models.train_approval_model(fact)
    model.save(Lake(spark).new_build("models", "approval_model"))
    recent = models.labelled(fact).where(
        F.col("application_created_at") >= F.lit(models.SCORING_CUTOFF).cast("timestamp_ntz")
    )
    return models.score(model, recent).select("credit_application_id", "label", "score")


def rejection_risk_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = stored_fact(spark, base_dir)
    model = models.train_approval_model(fact)
    return models.rejection_risk_by_customer(fact, model)


def kmeans_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.kmeans_customer_segments(staged_rows(spark, base_dir))


def daily_volume_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = staged_rows(spark, base_dir).withColumn("application_date", F.to_date("application_created_at"))
    return models.daily_volume_forecast(staged)


def quality_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (record, failed check) pair with id, customer and landing time."""
    return quality.violation_rows(staged_rows(spark, base_dir, keep=["ingested_at"]))


# ---------------------------------------------------------------- portfolio changes and repeats


def kpi_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs at every level of day, region and category; the finest level is stored and gives all others."""
    cells = kpis.cube_cells(staged_rows(spark, base_dir), read_store_branch(spark, base_dir))
    return kpis.kpi_cube(Lake(spark).publish(cells, "reports", "kpi_cube_cells"))


def store_approval_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.store_approval_shifts(staged_rows(spark, base_dir))


def status_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.status_repairs(staged_rows(spark, base_dir))


def double_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeats.double_submissions(staged_rows(spark, base_dir))


def time_to_next_application(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeats.time_to_next_application(staged_rows(spark, base_dir))


def approval_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows for the approval model, stored where models are trained from."""
    rows = training.approval_training_set(read_credit_app_raw(spark, base_dir), read_app_status_feed(spark, base_dir))
    return Lake(spark).publish(rows, "models", "approval_training_set")


def approval_model_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A year of monthly retraining, each month scored by a model that knew only what had been decided before."""
    return backtest.backtest_approval_model(approval_training_set(spark, base_dir), merge_status_feed(spark, base_dir))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each model input has moved, per month, from the period the approval model was trained on."""
    return drift.feature_drift(stored_fact(spark, base_dir))
