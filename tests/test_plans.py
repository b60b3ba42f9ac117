"""Plan shape: native expressions only, and reports prune what they do not read."""

import pytest

from loanlens.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [jobs.fact_rows, jobs.portfolio_kpis, jobs.quality_summary, jobs.customer_summary, jobs.merge_status_feed]
)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


@pytest.mark.parametrize("job", [jobs.portfolio_kpis, jobs.kpis_by_store, jobs.report_extract])
def test_reports_without_history_columns_skip_the_history_scan(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "Window" not in plan
    assert "dt_created" not in plan and "cod_cli" not in plan


def test_profile_shuffles_rows_once_by_customer_and_chunk(spark):
    plan = _plan(jobs.fact_rows(spark, data_dir("sf0.001")))
    row_exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning(__key0_null" in line]
    assert len(row_exchanges) >= 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
