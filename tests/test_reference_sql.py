"""Every job with a reference query returns the same rows as DuckDB running it."""

import pytest

from loanlens.plans import jobs
from loanlens.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck_query
from tests.conftest import data_dir

CASES = [
    ("stage_applications", jobs.stage_applications, ref.STAGE_APPLICATIONS_SQL),
    ("customer_credit_profile", jobs.customer_credit_profile, ref.CUSTOMER_CREDIT_PROFILE_SQL),
    ("credit_risk_fact", jobs.credit_risk_fact, ref.CREDIT_RISK_FACT_SQL),
    ("check_unique_application_id", jobs.check_unique_application_id, ref.CHECK_UNIQUE_APPLICATION_ID_SQL),
    ("check_not_null_application_id", jobs.check_not_null_application_id, ref.CHECK_NOT_NULL_APPLICATION_ID_SQL),
    ("check_not_null_customer_id", jobs.check_not_null_customer_id, ref.CHECK_NOT_NULL_CUSTOMER_ID_SQL),
    ("check_not_null_requested_amount", jobs.check_not_null_requested_amount, ref.CHECK_NOT_NULL_REQUESTED_AMOUNT_SQL),
    ("check_accepted_status", jobs.check_accepted_status, ref.CHECK_ACCEPTED_STATUS_SQL),
    ("check_positive_amount", jobs.check_positive_amount, ref.CHECK_POSITIVE_AMOUNT_SQL),
    ("quality_summary", jobs.quality_summary, ref.QUALITY_SUMMARY_SQL),
    ("quality_by_store", jobs.quality_by_store, ref.QUALITY_BY_STORE_SQL),
    ("conflicting_duplicate_ids", jobs.conflicting_duplicate_ids, ref.CONFLICTING_DUPLICATE_IDS_SQL),
    ("orphan_store_codes", jobs.orphan_store_codes, ref.ORPHAN_STORE_CODES_SQL),
    ("report_extract", jobs.report_extract, ref.REPORT_EXTRACT_SQL),
    ("applications_with_status", jobs.applications_with_status, ref.APPLICATIONS_WITH_STATUS_SQL),
    ("portfolio_kpis", jobs.portfolio_kpis, ref.PORTFOLIO_KPIS_SQL),
    ("kpis_by_day", jobs.kpis_by_day, ref.KPIS_BY_DAY_SQL),
    ("kpis_by_store", jobs.kpis_by_store, ref.KPIS_BY_STORE_SQL),
    ("kpis_by_category", jobs.kpis_by_category, ref.KPIS_BY_CATEGORY_SQL),
    ("kpis_by_region", jobs.kpis_by_region, ref.KPIS_BY_REGION_SQL),
    ("kpis_by_month_store", jobs.kpis_by_month_store, ref.KPIS_BY_MONTH_STORE_SQL),
    ("segment_mix_by_day", jobs.segment_mix_by_day, ref.SEGMENT_MIX_BY_DAY_SQL),
    ("status_transition_matrix", jobs.status_transition_matrix, ref.STATUS_TRANSITION_MATRIX_SQL),
    ("dti_band_exposure", jobs.dti_band_exposure, ref.DTI_BAND_EXPOSURE_SQL),
    ("top_stores_by_rejected_capital", jobs.top_stores_by_rejected_capital, ref.TOP_STORES_BY_REJECTED_CAPITAL_SQL),
    ("daily_store_rank", jobs.daily_store_rank, ref.DAILY_STORE_RANK_SQL),
    ("reapply_gap_histogram", jobs.reapply_gap_histogram, ref.REAPPLY_GAP_HISTOGRAM_SQL),
    ("late_arrivals_by_day", jobs.late_arrivals_by_day, ref.LATE_ARRIVALS_BY_DAY_SQL),
    ("applications_after_branch_closure", jobs.applications_after_branch_closure, ref.APPLICATIONS_AFTER_BRANCH_CLOSURE_SQL),
    ("store_income_outliers", jobs.store_income_outliers, ref.STORE_INCOME_OUTLIERS_SQL),
    ("customer_summary", jobs.customer_summary, ref.CUSTOMER_SUMMARY_SQL),
    ("customer_latest_application", jobs.customer_latest_application, ref.CUSTOMER_LATEST_APPLICATION_SQL),
    ("high_risk_reapply_alerts", jobs.high_risk_reapply_alerts, ref.HIGH_RISK_REAPPLY_ALERTS_SQL),
    ("same_day_reapplications", jobs.same_day_reapplications, ref.SAME_DAY_REAPPLICATIONS_SQL),
    ("credit_expansion_alerts", jobs.credit_expansion_alerts, ref.CREDIT_EXPANSION_ALERTS_SQL),
    ("repeat_rejection_streaks", jobs.repeat_rejection_streaks, ref.REPEAT_REJECTION_STREAKS_SQL),
    ("reapply_episodes", jobs.reapply_episodes, ref.REAPPLY_EPISODES_SQL),
    ("customer_velocity_30d", jobs.customer_velocity_30d, ref.CUSTOMER_VELOCITY_30D_SQL),
    ("first_application_cohorts", jobs.first_application_cohorts, ref.FIRST_APPLICATION_COHORTS_SQL),
    (
        "applications_per_customer_distribution",
        jobs.applications_per_customer_distribution,
        ref.APPLICATIONS_PER_CUSTOMER_DISTRIBUTION_SQL,
    ),
    ("top_customers_by_requested_amount", jobs.top_customers_by_requested_amount, ref.TOP_CUSTOMERS_BY_REQUESTED_AMOUNT_SQL),
    ("profile_as_of", jobs.profile_as_of, ref.PROFILE_AS_OF_SQL),
    ("fact_for_day", jobs.fact_for_day, ref.FACT_FOR_DAY_SQL),
    ("merge_status_feed", jobs.merge_status_feed, ref.MERGE_STATUS_FEED_SQL),
    ("declared_checks_summary", jobs.declared_checks_summary, ref.DECLARED_CHECKS_SUMMARY_SQL),
    ("store_quality_trend", jobs.store_quality_trend, ref.STORE_QUALITY_TREND_SQL),
    ("reapply_after_rejection_rate", jobs.reapply_after_rejection_rate, ref.REAPPLY_AFTER_REJECTION_RATE_SQL),
    ("customer_status_history", jobs.customer_status_history, ref.CUSTOMER_STATUS_HISTORY_SQL),
    ("feed_orphan_changes", jobs.feed_orphan_changes, ref.FEED_ORPHAN_CHANGES_SQL),
    ("monthly_report_restatement", jobs.monthly_report_restatement, ref.MONTHLY_RESTATEMENT_SQL),
    ("status_repairs", jobs.status_repairs, ref.STATUS_REPAIRS_SQL),
    ("double_submissions", jobs.double_submissions, ref.DOUBLE_SUBMISSIONS_SQL),
    ("store_approval_shifts", jobs.store_approval_shifts, ref.STORE_APPROVAL_SHIFTS_SQL),
    ("time_to_next_application", jobs.time_to_next_application, ref.TIME_TO_NEXT_APPLICATION_SQL),
    ("approval_training_set", jobs.approval_training_set, ref.APPROVAL_TRAINING_SET_SQL),
    ("feature_drift", jobs.feature_drift, ref.FEATURE_DRIFT_SQL),
    ("fact_for_customer", jobs.fact_for_customer, ref.FACT_FOR_CUSTOMER_SQL),
    ("application_versions", jobs.application_versions, ref.APPLICATION_VERSIONS_SQL),
    ("feed_decision_latency", jobs.feed_decision_latency, ref.FEED_DECISION_LATENCY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, dataset, name, job, sql):
    base = data_dir(dataset)
    names, rows = duck_query(base, sql)
    assert_same_rows(job(spark, base), names, rows)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cube_matches_reference_and_estimates_customers(spark, dataset):
    names, rows = duck_query(data_dir(dataset), ref.KPI_CUBE_SQL)
    cube = jobs.kpi_cube(spark, data_dir(dataset))
    assert_same_rows(cube.drop("customers"), names[:-1], [row[:-1] for row in rows])
    exact = {row[:6]: row[-1] for row in rows}
    for row in cube.collect():
        true = exact[tuple(row)[:6]]
        assert abs(row["customers"] - true) <= (0.08 * true if true >= 10 else 0)
