"""Results do not depend on the session time zone (times are zone-free clock times)."""

import pytest

from loanlens.plans import jobs
from loanlens.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck_query
from tests.conftest import data_dir

CASES = [
    (jobs.credit_risk_fact, ref.CREDIT_RISK_FACT_SQL),
    (jobs.customer_velocity_30d, ref.CUSTOMER_VELOCITY_30D_SQL),
    (jobs.reapply_episodes, ref.REAPPLY_EPISODES_SQL),
    (jobs.late_arrivals_by_day, ref.LATE_ARRIVALS_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_daylight_saving_zone_gives_same_rows(spark, job, sql):
    base = data_dir("sf0.001")
    names, rows = duck_query(base, sql)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(job(spark, base), names, rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
