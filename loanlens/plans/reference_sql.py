"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the landed tables registered
as views under their own names (credit_app_raw, app_status_feed,
crm_extract_line, store_branch).  Tests run them in DuckDB and compare
with the Spark jobs; they are specifications, not the implementation.
"""

from loanlens.functions.text import WHITESPACE

_WS = "'" + WHITESPACE + "'"

STAGED_SQL = f"""
SELECT
  CAST(id_app AS VARCHAR) AS credit_application_id,
  CAST(cod_cli AS VARCHAR) AS customer_id,
  CAST(cod_store AS VARCHAR) AS store_id,
  lower(trim(txt_prod_cat, {_WS})) AS product_category,
  coalesce(lower(trim(status_op, {_WS})), 'unknown') AS application_status,
  CAST(amt_req AS DOUBLE) AS requested_credit_amount,
  CAST(val_income AS DOUBLE) AS declared_monthly_income,
  CAST(pct_debt_ratio AS DOUBLE) AS monthly_debt_ratio,
  strptime(trim(dt_created, {_WS}), '%Y-%m-%d %H:%M:%S') AS application_created_at
FROM credit_app_raw
"""

_HISTORY_WINDOW = """(PARTITION BY customer_id ORDER BY application_created_at NULLS FIRST,
  credit_application_id NULLS FIRST, store_id NULLS FIRST, product_category NULLS FIRST,
  application_status NULLS FIRST, requested_credit_amount NULLS FIRST,
  declared_monthly_income NULLS FIRST, monthly_debt_ratio NULLS FIRST)"""


def _nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def profile_sql(staged: str, with_position: bool = False) -> str:
    """The profile over a staged relation given as SQL text."""
    position = ", CAST(pos AS BIGINT) AS history_position" if with_position else ""
    return f"""
WITH staged AS ({staged}),
w AS (
  SELECT *,
    count(credit_application_id) OVER (h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
    CAST(sum(TRY_CAST({_nan_null('requested_credit_amount')} AS DECIMAL(28, 6)))
      OVER (h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE) AS past,
    lag(application_status) OVER h AS prev_status,
    lag(application_created_at) OVER h AS prev_ts,
    row_number() OVER h AS pos
  FROM staged
  WINDOW h AS {_HISTORY_WINDOW}
)
SELECT credit_application_id, customer_id, store_id, product_category, application_status,
  requested_credit_amount, declared_monthly_income, monthly_debt_ratio, application_created_at,
  CAST(c AS BIGINT) AS historical_application_count,
  coalesce(past, 0.0) AS total_past_requested_amount,
  coalesce(prev_status, 'first_time') AS previous_application_status,
  CASE WHEN prev_ts IS NULL OR application_created_at IS NULL THEN -1
       ELSE CAST(floor((epoch(application_created_at) - epoch(prev_ts)) / 86400) AS BIGINT) END
    AS days_since_last_application,
  CASE WHEN {_nan_null('declared_monthly_income')} > 0
       THEN round({_nan_null('requested_credit_amount')} / declared_monthly_income * 10000) / 10000
       ELSE 0.0 END AS income_to_gift_ratio{position}
FROM w
"""


def fact_sql(profile: str, with_position: bool = False) -> str:
    """The fact over a profile relation given as SQL text."""
    position = ", history_position" if with_position else ""
    return f"""
SELECT credit_application_id, customer_id, store_id,
  CAST(application_created_at AS DATE) AS application_date, application_created_at,
  product_category, application_status, requested_credit_amount, declared_monthly_income,
  monthly_debt_ratio, historical_application_count, total_past_requested_amount,
  previous_application_status, days_since_last_application, income_to_gift_ratio,
  CAST(CASE WHEN {_nan_null('monthly_debt_ratio')} > 0.5 THEN 1 ELSE 0 END AS BIGINT) AS is_high_debt_risk,
  CASE WHEN previous_application_status = 'rejected' AND application_status = 'pending' THEN 'high_risk_reapply'
       WHEN previous_application_status = 'approved' AND application_status = 'approved' THEN 'loyal_active_client'
       ELSE 'standard_evaluation' END AS behavioral_risk_segment,
  CASE WHEN total_past_requested_amount > 0
       THEN round({_nan_null('requested_credit_amount')} / total_past_requested_amount * 10000) / 10000
       ELSE 1.0 END AS credit_expansion_ratio{position}
FROM ({profile}) AS p
"""


PROFILE_SQL = profile_sql(STAGED_SQL)
FACT_SQL = fact_sql(PROFILE_SQL)

STAGE_APPLICATIONS_SQL = STAGED_SQL
CUSTOMER_CREDIT_PROFILE_SQL = PROFILE_SQL
CREDIT_RISK_FACT_SQL = FACT_SQL

_ACCEPTED = "('approved', 'rejected', 'pending', 'under_review', 'unknown')"

CHECK_UNIQUE_APPLICATION_ID_SQL = f"""
SELECT credit_application_id, CAST(count(*) AS BIGINT) AS n_records
FROM ({STAGED_SQL}) s WHERE credit_application_id IS NOT NULL
GROUP BY credit_application_id HAVING count(*) > 1
"""


def _not_null_sql(column: str) -> str:
    return f"SELECT * FROM ({STAGED_SQL}) s WHERE {column} IS NULL"


CHECK_NOT_NULL_APPLICATION_ID_SQL = _not_null_sql("credit_application_id")
CHECK_NOT_NULL_CUSTOMER_ID_SQL = _not_null_sql("customer_id")
CHECK_NOT_NULL_REQUESTED_AMOUNT_SQL = _not_null_sql("requested_credit_amount")

CHECK_ACCEPTED_STATUS_SQL = f"""
SELECT application_status, CAST(count(*) AS BIGINT) AS n_records
FROM ({STAGED_SQL}) s WHERE application_status NOT IN {_ACCEPTED}
GROUP BY application_status
"""

CHECK_POSITIVE_AMOUNT_SQL = f"""
SELECT credit_application_id, requested_credit_amount
FROM ({STAGED_SQL}) s WHERE requested_credit_amount <= 0 AND NOT isnan(requested_credit_amount)
"""

QUALITY_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SQL}),
counts AS (
  SELECT 'unique_credit_application_id' AS "check",
    (SELECT count(*) FROM (SELECT credit_application_id FROM s WHERE credit_application_id IS NOT NULL
                           GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_credit_application_id', count(*) FILTER (WHERE credit_application_id IS NULL) FROM s
  UNION ALL SELECT 'not_null_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM s
  UNION ALL SELECT 'accepted_values_application_status',
    (SELECT count(DISTINCT application_status) FROM s WHERE application_status NOT IN {_ACCEPTED})
  UNION ALL SELECT 'not_null_requested_credit_amount', count(*) FILTER (WHERE requested_credit_amount IS NULL) FROM s
  UNION ALL SELECT 'positive_requested_credit_amount',
    count(*) FILTER (WHERE requested_credit_amount <= 0 AND NOT isnan(requested_credit_amount)) FROM s
)
SELECT "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
"""

_LABEL = f"upper(trim(application_status, {_WS}))"
_AMOUNT = f"coalesce({_nan_null('requested_credit_amount')}, 0.0)"


def kpi_select(percent: bool) -> str:
    mean_dti = f"avg({_nan_null('monthly_debt_ratio')})"
    dti = f"CASE WHEN {mean_dti} < 1.0 THEN {mean_dti} * 100 ELSE {mean_dti} END" if percent else mean_dti
    return f"""CAST(count(*) AS BIGINT) AS total_apps,
  coalesce(sum(CASE WHEN {_LABEL} = 'APPROVED' THEN {_AMOUNT} END), 0.0) AS approved_amt,
  coalesce(sum(CASE WHEN {_LABEL} = 'REJECTED' THEN {_AMOUNT} END), 0.0) AS rejected_amt,
  avg({_nan_null('declared_monthly_income')}) AS avg_income,
  {dti} AS avg_dti"""


PORTFOLIO_KPIS_SQL = f"SELECT {kpi_select(True)} FROM ({FACT_SQL}) f"

REPORT_EXTRACT_SQL = f"""
SELECT credit_application_id, {_LABEL} AS application_status, {_AMOUNT} AS requested_credit_amount,
  declared_monthly_income, monthly_debt_ratio
FROM ({STAGED_SQL}) s
"""

APPLICATIONS_WITH_STATUS_SQL = f"SELECT * FROM ({REPORT_EXTRACT_SQL}) r WHERE application_status = 'APPROVED'"

KPIS_BY_DAY_SQL = f"""
SELECT application_date, {kpi_select(False)} FROM ({FACT_SQL}) f GROUP BY application_date
"""
KPIS_BY_STORE_SQL = f"SELECT store_id, {kpi_select(False)} FROM ({FACT_SQL}) f GROUP BY store_id"
KPIS_BY_CATEGORY_SQL = f"SELECT product_category, {kpi_select(False)} FROM ({FACT_SQL}) f GROUP BY product_category"
KPIS_BY_REGION_SQL = f"""
SELECT b.region, CAST(count(DISTINCT b.cod_store) AS BIGINT) AS stores, {kpi_select(False)}
FROM ({FACT_SQL}) f LEFT JOIN store_branch b ON f.store_id = b.cod_store
GROUP BY b.region
"""
KPIS_BY_MONTH_STORE_SQL = f"""
SELECT date_trunc('month', application_date)::DATE AS month, store_id,
  CASE WHEN count(*) FILTER (WHERE application_status IN ('approved', 'rejected')) > 0
       THEN count(*) FILTER (WHERE application_status = 'approved')::DOUBLE
            / count(*) FILTER (WHERE application_status IN ('approved', 'rejected')) END AS approval_rate,
  {kpi_select(False)}
FROM ({FACT_SQL}) f GROUP BY 1, 2
"""

SEGMENT_MIX_BY_DAY_SQL = f"""
SELECT application_date, behavioral_risk_segment, CAST(count(*) AS BIGINT) AS applications,
  count(*) / sum(count(*)) OVER (PARTITION BY application_date) AS share
FROM ({FACT_SQL}) f GROUP BY 1, 2
"""

STATUS_TRANSITION_MATRIX_SQL = f"""
SELECT previous_application_status, application_status, CAST(count(*) AS BIGINT) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY previous_application_status) AS share
FROM ({FACT_SQL}) f GROUP BY 1, 2
"""

DTI_BAND_EXPOSURE_SQL = f"""
WITH b AS (
  SELECT *, {_nan_null('monthly_debt_ratio')} AS r FROM ({FACT_SQL}) f
)
SELECT CASE WHEN r IS NULL THEN 'missing' WHEN r < 0 THEN 'negative' WHEN r > 1 THEN 'over_1'
            ELSE printf('%.1f', least(floor(r * 10), 9) / 10) END AS band,
  CAST(count(*) AS BIGINT) AS applications,
  CAST(count(*) FILTER (WHERE is_high_debt_risk = 1) AS BIGINT) AS high_debt,
  sum({_AMOUNT}) AS requested,
  coalesce(sum(CASE WHEN {_LABEL} = 'APPROVED' THEN {_AMOUNT} END), 0.0) AS approved_amt,
  coalesce(sum(CASE WHEN {_LABEL} = 'REJECTED' THEN {_AMOUNT} END), 0.0) AS rejected_amt
FROM b GROUP BY 1
"""

TOP_STORES_BY_REJECTED_CAPITAL_SQL = f"""
WITH s AS (
  SELECT store_id, coalesce(sum(CASE WHEN {_LABEL} = 'REJECTED' THEN {_AMOUNT} END), 0.0) AS rejected_amt
  FROM ({FACT_SQL}) f WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT CAST(row_number() OVER (ORDER BY rejected_amt DESC, store_id) AS INTEGER) AS rank, store_id, rejected_amt
FROM s ORDER BY rank LIMIT 10
"""

DAILY_STORE_RANK_SQL = f"""
WITH c AS (
  SELECT application_date, store_id, CAST(count(*) AS BIGINT) AS applications
  FROM ({FACT_SQL}) f WHERE application_date IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY application_date ORDER BY applications DESC) AS INTEGER) AS rank
FROM c
"""

REAPPLY_GAP_HISTOGRAM_SQL = f"""
SELECT CASE WHEN d <= 7 THEN CAST(d AS VARCHAR) WHEN d <= 14 THEN '8-14' WHEN d <= 30 THEN '15-30'
            WHEN d <= 90 THEN '31-90' ELSE '91+' END AS gap_bucket,
  CAST(count(*) AS BIGINT) AS applications
FROM (SELECT days_since_last_application AS d FROM ({FACT_SQL}) f WHERE days_since_last_application >= 0)
GROUP BY 1
"""

LATE_ARRIVALS_BY_DAY_SQL = f"""
WITH s AS (
  SELECT strptime(trim(dt_created, {_WS}), '%Y-%m-%d %H:%M:%S') AS ts, ingested_at FROM credit_app_raw
)
SELECT CAST(ts AS DATE) AS application_date, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE epoch(ingested_at) - epoch(ts) > 86400) AS BIGINT) AS late_records,
  max((epoch(ingested_at) - epoch(ts)) / 3600) AS max_delay_hours
FROM s WHERE ts IS NOT NULL GROUP BY 1
"""

APPLICATIONS_AFTER_BRANCH_CLOSURE_SQL = f"""
SELECT f.credit_application_id, f.store_id, f.application_date, b.closed_on
FROM ({FACT_SQL}) f JOIN store_branch b ON f.store_id = b.cod_store
WHERE b.closed_on IS NOT NULL AND f.application_date > b.closed_on
"""

STORE_INCOME_OUTLIERS_SQL = f"""
WITH s AS (SELECT * FROM ({STAGED_SQL}) x WHERE {_nan_null('declared_monthly_income')} IS NOT NULL),
st AS (SELECT store_id, avg(declared_monthly_income) AS m, stddev_pop(declared_monthly_income) AS sd
       FROM s GROUP BY store_id)
SELECT s.credit_application_id, s.store_id, s.declared_monthly_income, (s.declared_monthly_income - st.m) / st.sd AS z
FROM s JOIN st ON s.store_id IS NOT DISTINCT FROM st.store_id
WHERE st.sd > 0 AND abs(s.declared_monthly_income - st.m) > 3 * st.sd
"""

_ORDER_KEYS = """application_created_at NULLS FIRST, credit_application_id NULLS FIRST, store_id NULLS FIRST,
  product_category NULLS FIRST, application_status NULLS FIRST, requested_credit_amount NULLS FIRST,
  declared_monthly_income NULLS FIRST, monthly_debt_ratio NULLS FIRST"""

CUSTOMER_SUMMARY_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_ORDER_KEYS.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS rn_desc
           FROM ({FACT_SQL}) x)
SELECT customer_id, CAST(count(*) AS BIGINT) AS applications,
  CAST(count(DISTINCT credit_application_id) AS BIGINT) AS distinct_ids,
  min(application_created_at) AS first_at, max(application_created_at) AS last_at,
  coalesce(sum({_nan_null('requested_credit_amount')}), 0.0) AS total_requested,
  CAST(count(*) FILTER (WHERE application_status = 'approved') AS BIGINT) AS approved,
  CAST(count(*) FILTER (WHERE application_status = 'rejected') AS BIGINT) AS rejected,
  max(CASE WHEN rn_desc = 1 THEN application_status END) AS latest_status,
  max(days_since_last_application) AS max_gap_days
FROM f GROUP BY customer_id
"""

CUSTOMER_LATEST_APPLICATION_SQL = f"""
SELECT * EXCLUDE (history_position, rn_desc) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY history_position DESC) AS rn_desc
  FROM ({fact_sql(profile_sql(STAGED_SQL, True), True)}) x) WHERE rn_desc = 1
"""

HIGH_RISK_REAPPLY_ALERTS_SQL = f"""
SELECT credit_application_id, customer_id, store_id, application_created_at, requested_credit_amount,
  total_past_requested_amount, days_since_last_application
FROM ({FACT_SQL}) f WHERE behavioral_risk_segment = 'high_risk_reapply'
"""

SAME_DAY_REAPPLICATIONS_SQL = f"""
SELECT credit_application_id, customer_id, application_created_at, previous_application_status, application_status
FROM ({FACT_SQL}) f WHERE days_since_last_application = 0
"""

CREDIT_EXPANSION_ALERTS_SQL = f"""
SELECT credit_application_id, customer_id, historical_application_count, total_past_requested_amount,
  requested_credit_amount, credit_expansion_ratio
FROM ({FACT_SQL}) f WHERE credit_expansion_ratio >= 2.0 AND historical_application_count >= 3
"""

REPEAT_REJECTION_STREAKS_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_ORDER_KEYS}) AS pos,
    sum(CASE WHEN application_status = 'rejected' THEN 0 ELSE 1 END)
      OVER (PARTITION BY customer_id ORDER BY {_ORDER_KEYS} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM ({STAGED_SQL}) s
),
runs AS (
  SELECT customer_id, run, count(*) AS len, arg_min_null(application_created_at, pos) AS start_at,
    arg_max_null(application_created_at, pos) AS end_at
  FROM o WHERE application_status = 'rejected' GROUP BY customer_id, run
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY len DESC, run) AS r FROM runs
)
SELECT customer_id, CAST(len AS BIGINT) AS longest_streak, start_at AS streak_start_at, end_at AS streak_end_at
FROM best WHERE r = 1 AND len >= 2
"""

REAPPLY_EPISODES_SQL = f"""
WITH o AS (
  SELECT *, lag(application_created_at) OVER (PARTITION BY customer_id ORDER BY {_ORDER_KEYS}) AS prev_ts,
    row_number() OVER (PARTITION BY customer_id ORDER BY {_ORDER_KEYS}) AS pos
  FROM ({STAGED_SQL}) s WHERE application_created_at IS NOT NULL
),
e AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch(application_created_at) - epoch(prev_ts) > 2592000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY customer_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
  FROM o
)
SELECT customer_id, CAST(episode_no AS BIGINT) AS episode_no, min(application_created_at) AS start_at,
  max(application_created_at) AS end_at, CAST(count(*) AS BIGINT) AS applications,
  arg_max(application_status, pos) AS last_status
FROM e GROUP BY 1, 2
"""

CUSTOMER_VELOCITY_30D_SQL = f"""
WITH s AS ({STAGED_SQL}),
pts AS (
  SELECT customer_id, application_created_at AS t, count(*) AS n,
    sum({_nan_null('requested_credit_amount')}) AS a
  FROM s WHERE application_created_at IS NOT NULL GROUP BY 1, 2
),
win AS (
  SELECT p.customer_id, p.t, CAST(sum(q.n) AS BIGINT) AS apps_30d, coalesce(sum(q.a), 0.0) AS amount_30d
  FROM pts p JOIN pts q ON p.customer_id IS NOT DISTINCT FROM q.customer_id
    AND q.t > p.t - INTERVAL 30 DAYS AND q.t <= p.t
  GROUP BY 1, 2
)
SELECT s.credit_application_id, s.customer_id, s.application_created_at, win.apps_30d, win.amount_30d
FROM s LEFT JOIN win ON s.customer_id IS NOT DISTINCT FROM win.customer_id AND s.application_created_at = win.t
"""

FIRST_APPLICATION_COHORTS_SQL = f"""
WITH f AS (SELECT *, CAST(application_created_at AS DATE) AS application_date FROM ({STAGED_SQL}) s
           WHERE customer_id IS NOT NULL),
firsts AS (
  SELECT customer_id, count(*) AS n,
    arg_min(application_date, ({_ORDER_KEYS.replace(' NULLS FIRST', '')})) FILTER (WHERE application_date IS NOT NULL) AS d,
    arg_min(application_status, ({_ORDER_KEYS.replace(' NULLS FIRST', '')})) FILTER (WHERE application_date IS NOT NULL) AS st
  FROM f GROUP BY customer_id
)
SELECT date_trunc('month', d)::DATE AS cohort_month, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS returning,
  CAST(count(*) FILTER (WHERE st = 'approved') AS BIGINT) AS first_approved
FROM firsts WHERE d IS NOT NULL GROUP BY 1
"""

APPLICATIONS_PER_CUSTOMER_DISTRIBUTION_SQL = f"""
SELECT CAST(n AS BIGINT) AS applications, CAST(count(*) AS BIGINT) AS customers
FROM (SELECT customer_id, count(*) AS n FROM ({STAGED_SQL}) s WHERE customer_id IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

TOP_CUSTOMERS_BY_REQUESTED_AMOUNT_SQL = f"""
WITH t AS (
  SELECT customer_id, coalesce(sum({_nan_null('requested_credit_amount')}), 0.0) AS total_requested
  FROM ({STAGED_SQL}) s WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_requested DESC, customer_id) AS INTEGER) AS rank, customer_id, total_requested
FROM t ORDER BY rank LIMIT 100
"""

PROFILE_AS_OF_SQL = profile_sql(
    f"SELECT * FROM ({STAGED_SQL}) s0 WHERE application_created_at IS NULL "
    "OR application_created_at < TIMESTAMP '2026-01-01 00:00:00'"
)

FACT_FOR_DAY_SQL = f"SELECT * FROM ({FACT_SQL}) f WHERE application_date = DATE '2026-03-15'"

CONFLICTING_DUPLICATE_IDS_SQL = """
WITH v AS (
  SELECT id_app, count(*) AS copies, min(ingested_at) AS lo, max(ingested_at) AS hi
  FROM credit_app_raw WHERE id_app IS NOT NULL
  GROUP BY id_app, cod_cli, amt_req, val_income, pct_debt_ratio, cod_store, txt_prod_cat, dt_created, status_op, ingested_at
)
SELECT id_app, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
  min(lo) AS first_ingested_at, max(hi) AS last_ingested_at
FROM v GROUP BY id_app HAVING count(*) > 1
"""

ORPHAN_STORE_CODES_SQL = """
SELECT cod_store, CAST(count(*) AS BIGINT) AS n_rows FROM credit_app_raw
WHERE cod_store IS NOT NULL AND cod_store NOT IN (SELECT cod_store FROM store_branch)
GROUP BY cod_store
"""

QUALITY_BY_STORE_SQL = f"""
WITH s AS ({STAGED_SQL}),
d AS (SELECT credit_application_id FROM s WHERE credit_application_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT store_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE s.credit_application_id IS NULL) AS BIGINT) AS null_ids,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customers,
  CAST(count(*) FILTER (WHERE requested_credit_amount IS NULL) AS BIGINT) AS null_amounts,
  CAST(count(*) FILTER (WHERE application_status NOT IN {_ACCEPTED}) AS BIGINT) AS bad_status,
  CAST(count(*) FILTER (WHERE requested_credit_amount <= 0 AND NOT isnan(requested_credit_amount)) AS BIGINT) AS non_positive_amounts,
  CAST(count(*) FILTER (WHERE d.credit_application_id IS NOT NULL) AS BIGINT) AS duplicate_id_rows
FROM s LEFT JOIN d ON s.credit_application_id = d.credit_application_id
GROUP BY store_id
"""

MERGE_STATUS_FEED_SQL = """
WITH f AS (SELECT DISTINCT ON (feed_seq) * FROM app_status_feed ORDER BY feed_seq),
lf AS (SELECT DISTINCT ON (id_app) * FROM f ORDER BY id_app, changed_at DESC, feed_seq DESC),
lr AS (
  SELECT DISTINCT ON (id_app) * FROM credit_app_raw WHERE id_app IS NOT NULL
  ORDER BY id_app, ingested_at DESC NULLS LAST, cod_cli DESC NULLS LAST, amt_req DESC NULLS LAST,
    val_income DESC NULLS LAST, pct_debt_ratio DESC NULLS LAST, cod_store DESC NULLS LAST,
    txt_prod_cat DESC NULLS LAST, dt_created DESC NULLS LAST, status_op DESC NULLS LAST
)
SELECT coalesce(lf.id_app, lr.id_app) AS id_app,
  CASE WHEN lf.id_app IS NOT NULL THEN lf.cod_cli ELSE lr.cod_cli END AS cod_cli,
  CASE WHEN lf.id_app IS NOT NULL THEN lf.amt_req ELSE lr.amt_req END AS amt_req,
  CASE WHEN lf.id_app IS NOT NULL THEN lf.val_income ELSE lr.val_income END AS val_income,
  CASE WHEN lf.id_app IS NOT NULL THEN lf.pct_debt_ratio ELSE lr.pct_debt_ratio END AS pct_debt_ratio,
  CASE WHEN lf.id_app IS NOT NULL THEN lf.cod_store ELSE lr.cod_store END AS cod_store,
  CASE WHEN lf.id_app IS NOT NULL THEN lf.txt_prod_cat ELSE lr.txt_prod_cat END AS txt_prod_cat,
  CASE WHEN lf.id_app IS NOT NULL THEN lf.dt_created ELSE lr.dt_created END AS dt_created,
  CASE WHEN lf.id_app IS NOT NULL THEN lf.status_op ELSE lr.status_op END AS status_op,
  CASE WHEN lf.id_app IS NOT NULL THEN lf.changed_at ELSE lr.ingested_at END AS last_changed_at,
  lf.feed_seq AS last_feed_seq
FROM lr FULL OUTER JOIN lf ON lr.id_app = lf.id_app
WHERE lf.op IS NULL OR lf.op <> 'D'
"""

FEED_DECISION_LATENCY_SQL = f"""
WITH f AS (SELECT DISTINCT ON (feed_seq) * FROM app_status_feed ORDER BY feed_seq),
d AS (
  SELECT changed_at, lower(trim(status_op, {_WS})) AS decision,
    try_strptime(trim(dt_created, {_WS}), '%Y-%m-%d %H:%M:%S') AS created
  FROM f WHERE op IN ('I', 'U')
)
SELECT date_trunc('month', changed_at)::DATE AS month, decision, CAST(count(*) AS BIGINT) AS decisions,
  avg((epoch(changed_at) - epoch(created)) / 3600) AS avg_wait_hours,
  max((epoch(changed_at) - epoch(created)) / 3600) AS max_wait_hours
FROM d WHERE decision IN ('approved', 'rejected') AND created IS NOT NULL GROUP BY 1, 2
"""

DECLARED_CHECKS_SUMMARY_SQL = f"""
WITH s AS ({STAGED_SQL}),
more AS (
  SELECT 'not_null_application_created_at' AS "check",
    (SELECT count(*) FROM s WHERE application_created_at IS NULL) AS failures
  UNION ALL SELECT 'debt_ratio_in_range', (SELECT count(*) FROM s
    WHERE NOT isnan(monthly_debt_ratio) AND (monthly_debt_ratio < 0 OR monthly_debt_ratio > 1))
  UNION ALL SELECT 'known_store', (SELECT count(*) FROM s
    WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT cod_store FROM store_branch))
)
SELECT * FROM ({QUALITY_SUMMARY_SQL}) q
UNION ALL SELECT "check", CAST(failures AS BIGINT), failures = 0 FROM more
"""

STORE_QUALITY_TREND_SQL = f"""
WITH s AS (
  SELECT *, CAST(date_trunc('month', application_created_at) AS DATE) AS month,
    credit_application_id IS NOT NULL AND count(*) OVER (PARTITION BY credit_application_id) > 1 AS repeated
  FROM ({STAGED_SQL}) r
),
failed AS (
  SELECT store_id, month, unnest([
    {{'name': 'unique_credit_application_id', 'bad': repeated}},
    {{'name': 'not_null_credit_application_id', 'bad': credit_application_id IS NULL}},
    {{'name': 'not_null_customer_id', 'bad': customer_id IS NULL}},
    {{'name': 'accepted_values_application_status', 'bad': application_status NOT IN {_ACCEPTED}}},
    {{'name': 'not_null_requested_credit_amount', 'bad': requested_credit_amount IS NULL}},
    {{'name': 'positive_requested_credit_amount', 'bad': requested_credit_amount <= 0}}
  ]) AS c FROM s
)
SELECT store_id, month, c.name AS "check", CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (c.bad) AS BIGINT) AS failures, count(*) FILTER (c.bad) / count(*) AS share
FROM failed GROUP BY ALL
"""

REAPPLY_AFTER_REJECTION_RATE_SQL = f"""
WITH s AS (
  SELECT customer_id, application_created_at AS t, application_status FROM ({STAGED_SQL}) r
  WHERE customer_id IS NOT NULL AND application_created_at IS NOT NULL
),
rejections AS (SELECT DISTINCT customer_id, t FROM s WHERE application_status = 'rejected'),
waits AS (
  SELECT r.customer_id, CAST(date_trunc('month', r.t) AS DATE) AS month,
    (SELECT min(n.t) FROM s n WHERE n.customer_id = r.customer_id AND n.t > r.t) - r.t AS wait
  FROM rejections r
),
people AS (SELECT month, customer_id, min(wait) AS wait FROM waits GROUP BY ALL)
SELECT month, CAST(count(*) AS BIGINT) AS rejected_customers,
  CAST(count(*) FILTER (wait <= INTERVAL 30 DAY) AS BIGINT) AS reapplied_30d,
  CAST(count(*) FILTER (wait <= INTERVAL 60 DAY) AS BIGINT) AS reapplied_60d,
  CAST(count(*) FILTER (wait <= INTERVAL 90 DAY) AS BIGINT) AS reapplied_90d,
  count(*) FILTER (wait <= INTERVAL 30 DAY) / count(*) AS rate_30d,
  count(*) FILTER (wait <= INTERVAL 60 DAY) / count(*) AS rate_60d,
  count(*) FILTER (wait <= INTERVAL 90 DAY) / count(*) AS rate_90d
FROM people GROUP BY month
"""

FEED_ORPHAN_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT feed_seq, id_app, op, changed_at FROM app_status_feed),
p AS (
  SELECT *, last_value(CASE WHEN op IN ('I', 'D') THEN op END IGNORE NULLS) OVER (
    PARTITION BY id_app ORDER BY changed_at, feed_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM f
),
o AS (
  SELECT feed_seq, id_app, op, changed_at,
    CASE WHEN before = 'D' THEN 'already_deleted'
         WHEN before IS NULL AND NOT EXISTS (SELECT 1 FROM credit_app_raw r WHERE r.id_app = p.id_app) THEN 'never_landed'
    END AS reason, CAST(date_trunc('month', changed_at) AS DATE) AS month
  FROM p WHERE op IN ('U', 'D')
)
SELECT *, CAST(count(*) OVER (PARTITION BY month, reason) AS BIGINT) AS month_records FROM o WHERE reason IS NOT NULL
"""

CUSTOMER_STATUS_HISTORY_SQL = f"""
WITH f AS (
  SELECT DISTINCT feed_seq, id_app, changed_at,
    CASE WHEN op = 'D' THEN 'deleted' ELSE coalesce(lower(trim(status_op, {_WS})), 'unknown') END AS status
  FROM app_status_feed
),
m AS (SELECT *, lag(status) OVER (PARTITION BY id_app ORDER BY changed_at, feed_seq) AS before FROM f),
n AS (
  SELECT *, sum(CASE WHEN status IS DISTINCT FROM before THEN 1 ELSE 0 END)
    OVER (PARTITION BY id_app ORDER BY changed_at, feed_seq) AS stay_no FROM m
),
g AS (
  SELECT id_app, CAST(stay_no AS BIGINT) AS stay_no, any_value(status) AS status, CAST(count(*) AS BIGINT) AS changes,
    min(changed_at) AS entered_at FROM n GROUP BY ALL
),
e AS (SELECT *, lead(entered_at) OVER (PARTITION BY id_app ORDER BY stay_no) AS left_at FROM g)
SELECT *, (epoch_us(left_at) - epoch_us(entered_at)) / 3.6e9 AS hours FROM e
"""


def _merged_sql(raw: str, feed: str, key: str) -> str:
    """The raw columns of the current applications, for each value of ``key``."""
    columns = ["cod_cli", "amt_req", "val_income", "pct_debt_ratio", "cod_store", "txt_prod_cat", "dt_created", "status_op"]
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    chosen = ", ".join(f"CASE WHEN lf.op IS NOT NULL THEN lf.{c} ELSE lr.{c} END AS {c}" for c in columns)
    return f"""
SELECT coalesce(lf.{key}, lr.{key}) AS {key}, coalesce(lf.id_app, lr.id_app) AS id_app, {chosen}
FROM (SELECT DISTINCT ON ({key}, id_app) * FROM ({raw}) r WHERE id_app IS NOT NULL
      ORDER BY {key}, id_app, ingested_at DESC NULLS LAST, {ties}) lr
FULL OUTER JOIN (SELECT DISTINCT ON ({key}, id_app) * FROM ({feed}) f
      ORDER BY {key}, id_app, changed_at DESC, feed_seq DESC) lf ON lr.{key} = lf.{key} AND lr.id_app = lf.id_app
WHERE lf.op IS NULL OR lf.op <> 'D'
"""


_MONTHS = f"""
SELECT DISTINCT date_trunc('month', try_strptime(trim(dt_created, {_WS}), '%Y-%m-%d %H:%M:%S'))::DATE AS state
FROM (SELECT dt_created FROM credit_app_raw UNION ALL SELECT dt_created FROM app_status_feed)
"""


def _state_sql(until: str) -> str:
    """Merged applications in one state for each month, made only of what was known by then."""
    return _merged_sql(
        f"SELECT r.*, m.state FROM credit_app_raw r JOIN ({_MONTHS}) m ON {until.format('r.ingested_at')}",
        f"SELECT f.*, m.state FROM app_status_feed f JOIN ({_MONTHS}) m ON {until.format('f.changed_at')}",
        "state",
    )


def _month_kpis_sql(merged: str) -> str:
    staged = STAGED_SQL.replace("SELECT", "SELECT state,", 1).replace("FROM credit_app_raw", f"FROM ({merged}) a")
    return f"""SELECT state AS month, {kpi_select(False)} FROM ({staged}) s
WHERE date_trunc('month', application_created_at)::DATE = state GROUP BY 1"""


MONTHLY_RESTATEMENT_SQL = f"""
WITH c AS ({_month_kpis_sql(_state_sql("{} < m.state + INTERVAL 1 MONTH"))}),
n AS ({_month_kpis_sql(_state_sql("m.state IS NOT NULL"))}),
b AS (SELECT month, c, n FROM c FULL OUTER JOIN n USING (month))
SELECT month, 'total_apps' AS metric, coalesce(c.total_apps, 0)::DOUBLE AS at_close,
  coalesce(n.total_apps, 0)::DOUBLE AS final_value FROM b
UNION ALL SELECT month, 'approved_amt', coalesce(c.approved_amt, 0), coalesce(n.approved_amt, 0) FROM b
UNION ALL SELECT month, 'rejected_amt', coalesce(c.rejected_amt, 0), coalesce(n.rejected_amt, 0) FROM b
UNION ALL SELECT month, 'avg_income', c.avg_income, n.avg_income FROM b
UNION ALL SELECT month, 'avg_dti', c.avg_dti, n.avg_dti FROM b
"""


KPI_CUBE_SQL = f"""
SELECT grouping(application_date) = 0 AS by_day, grouping(region) = 0 AS by_region,
  grouping(product_category) = 0 AS by_category, application_date, region, product_category, {kpi_select(False)},
  CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT f.*, b.region FROM ({FACT_SQL}) f LEFT JOIN store_branch b ON f.store_id = b.cod_store) r
GROUP BY CUBE (application_date, region, product_category)
"""

STATUS_REPAIRS_SQL = f"""
WITH bad AS ({CHECK_ACCEPTED_STATUS_SQL}),
near AS (
  SELECT *, CAST(levenshtein(application_status, v) AS INTEGER) AS d
  FROM bad, (SELECT unnest(['approved', 'rejected', 'pending', 'under_review', 'unknown']) AS v) a
),
best AS (
  SELECT application_status, n_records, min(d) AS d, arg_min(v, d) AS v,
    count(*) FILTER (WHERE d = least) AS ties
  FROM (SELECT *, min(d) OVER (PARTITION BY application_status) AS least FROM near) n GROUP BY 1, 2
)
SELECT application_status, n_records, CASE WHEN d <= 2 AND ties = 1 THEN v END AS suggestion,
  CASE WHEN d <= 2 AND ties = 1 THEN d END AS distance
FROM best
"""

DOUBLE_SUBMISSIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT credit_application_id AS id, customer_id AS c, application_created_at AS t,
    requested_credit_amount AS x
  FROM ({STAGED_SQL}) s
  WHERE id IS NOT NULL AND c IS NOT NULL AND t IS NOT NULL AND x > 0 AND NOT isnan(x)
)
SELECT b.id AS credit_application_id, b.c AS customer_id, b.t AS application_created_at,
  b.x AS requested_credit_amount, max(row(a.t, a.id))[2] AS earlier_application_id,
  CAST(epoch(b.t) - epoch(max(a.t)) AS BIGINT) AS gap_seconds
FROM r a JOIN r b ON a.c = b.c AND a.id <> b.id AND (a.t < b.t OR (a.t = b.t AND a.id < b.id))
  AND b.t - a.t <= INTERVAL 10 MINUTE AND abs(a.x - b.x) <= 0.01::DOUBLE * greatest(a.x, b.x)
GROUP BY b.id, b.c, b.t, b.x
"""

STORE_APPROVAL_SHIFTS_SQL = f"""
WITH d AS (
  SELECT store_id AS s, application_date AS day, CAST(count(*) AS HUGEINT) AS n,
    CAST(count(*) FILTER (WHERE application_status = 'approved') AS HUGEINT) AS a
  FROM ({FACT_SQL}) f
  WHERE application_status IN ('approved', 'rejected') AND store_id IS NOT NULL AND application_date IS NOT NULL
  GROUP BY 1, 2
),
r AS (
  SELECT s, day, sum(n) OVER (PARTITION BY s) AS n, sum(a) OVER (PARTITION BY s) AS a,
    sum(n) OVER (PARTITION BY s ORDER BY day) AS m, sum(a) OVER (PARTITION BY s ORDER BY day) AS am,
    lead(day) OVER (PARTITION BY s ORDER BY day) AS next_day
  FROM d
),
top AS (
  SELECT DISTINCT ON (s) *, abs(n * am - a * m) AS dist FROM r WHERE next_day IS NOT NULL AND a > 0 AND a < n
  ORDER BY s, abs(n * am - a * m) DESC, day
)
SELECT s AS store_id, CAST(n AS BIGINT) AS decisions, next_day AS shift_date,
  am::DOUBLE / m::DOUBLE AS rate_before, (a - am)::DOUBLE / (n - m)::DOUBLE AS rate_after,
  dist::DOUBLE / sqrt(n::DOUBLE * a::DOUBLE * (n - a)::DOUBLE) AS strength,
  dist::DOUBLE / sqrt(n::DOUBLE * a::DOUBLE * (n - a)::DOUBLE) > 1.63 AS shifted
FROM top
"""

TIME_TO_NEXT_APPLICATION_SQL = f"""
WITH s AS (
  SELECT DISTINCT customer_id AS c, product_category AS p, application_created_at AS t FROM ({STAGED_SQL}) s
  WHERE c IS NOT NULL AND t IS NOT NULL
),
m AS (SELECT c, t, lead(t) OVER (PARTITION BY c ORDER BY t) AS next_t FROM (SELECT DISTINCT c, t FROM s) u),
w AS (
  SELECT p, next_t IS NOT NULL AS ended,
    CAST(floor((epoch(coalesce(next_t, (SELECT max(t) FROM s))) - epoch(t)) / 86400) AS BIGINT) AS days
  FROM s JOIN m USING (c, t)
),
g AS (SELECT p, days, count(*) AS n, count(*) FILTER (WHERE ended) AS applied FROM w GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY p ORDER BY days DESC) AS at_risk FROM g)
SELECT p AS product_category, days, CAST(at_risk AS BIGINT) AS at_risk, CAST(applied AS BIGINT) AS applied,
  (SELECT product(1 - q.applied / q.at_risk) FROM r q WHERE q.p IS NOT DISTINCT FROM r.p AND q.days <= r.days)
    AS still_waiting
FROM r WHERE applied > 0
"""

APPROVAL_TRAINING_SET_SQL = f"""
WITH merged AS ({MERGE_STATUS_FEED_SQL}),
staged AS ({STAGED_SQL.replace('FROM credit_app_raw', 'FROM merged')}),
before AS (
  SELECT credit_application_id AS id, application_created_at AS t, lag(credit_application_id) OVER h AS p
  FROM staged WINDOW h AS {_HISTORY_WINDOW}
),
by_feed AS (
  SELECT DISTINCT ON (b.id) b.id, coalesce(lower(trim(f.status_op, {_WS})), 'unknown') AS status
  FROM before b JOIN app_status_feed f ON f.id_app = b.p AND f.op IN ('I', 'U') AND f.changed_at <= b.t
  ORDER BY b.id, f.changed_at DESC, f.feed_seq DESC
),
by_landing AS (
  SELECT DISTINCT ON (b.id) b.id, coalesce(lower(trim(r.status_op, {_WS})), 'unknown') AS status
  FROM before b JOIN credit_app_raw r ON r.id_app = b.p AND r.ingested_at <= b.t
  ORDER BY b.id, r.ingested_at DESC, r.cod_cli DESC NULLS LAST, r.amt_req DESC NULLS LAST,
    r.val_income DESC NULLS LAST, r.pct_debt_ratio DESC NULLS LAST, r.cod_store DESC NULLS LAST,
    r.txt_prod_cat DESC NULLS LAST, r.dt_created DESC NULLS LAST, r.status_op DESC NULLS LAST
)
SELECT f.credit_application_id, f.customer_id, f.store_id, f.application_created_at, f.product_category,
  f.requested_credit_amount, f.declared_monthly_income, f.monthly_debt_ratio, f.historical_application_count,
  f.total_past_requested_amount,
  CASE WHEN b.p IS NULL THEN 'first_time' ELSE coalesce(bf.status, bl.status, 'unknown') END
    AS previous_application_status,
  f.days_since_last_application, f.income_to_gift_ratio, f.is_high_debt_risk, f.credit_expansion_ratio,
  CAST(f.application_status = 'approved' AS INTEGER) AS label
FROM ({fact_sql(profile_sql("SELECT * FROM staged"))}) f
JOIN before b ON b.id = f.credit_application_id
LEFT JOIN by_feed bf ON bf.id = b.id LEFT JOIN by_landing bl ON bl.id = b.id
WHERE f.application_status IN ('approved', 'rejected')
"""

FACT_FOR_CUSTOMER_SQL = f"SELECT * FROM ({FACT_SQL}) f WHERE customer_id = 'CLI-10000001'"

_RAW_VALUES = "cod_cli, amt_req, val_income, pct_debt_ratio, cod_store, txt_prod_cat, dt_created, status_op"
_RAW_TIES = ", ".join(f"{column} DESC NULLS LAST" for column in _RAW_VALUES.split(", "))

APPLICATION_VERSIONS_SQL = f"""
WITH f AS (
  SELECT DISTINCT ON (id_app, changed_at) id_app, changed_at AS t, op = 'D' AS gone, {_RAW_VALUES}
  FROM app_status_feed ORDER BY id_app, changed_at, feed_seq DESC
),
r AS (
  SELECT DISTINCT ON (id_app, ingested_at) id_app, ingested_at AS t, false AS gone, {_RAW_VALUES}
  FROM credit_app_raw a
  WHERE id_app IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f WHERE f.id_app = a.id_app AND f.t <= a.ingested_at)
  ORDER BY id_app, ingested_at, {_RAW_TIES}
),
e AS (SELECT id_app, t, row(gone, {_RAW_VALUES}) AS state, gone, {_RAW_VALUES} FROM (SELECT * FROM f UNION ALL SELECT * FROM r)),
c AS (
  SELECT *, lag(state) OVER w IS DISTINCT FROM state OR row_number() OVER w = 1 AS turn FROM e
  WINDOW w AS (PARTITION BY id_app ORDER BY t)
),
v AS (SELECT *, lead(t) OVER (PARTITION BY id_app ORDER BY t) AS until FROM c WHERE turn)
SELECT id_app, {_RAW_VALUES}, t AS valid_from, until AS valid_to FROM v WHERE NOT gone
"""

_DRIFT_TEXTS = ["store_id", "product_category", "previous_application_status"]
_DRIFT_NUMBERS = [
    "requested_credit_amount", "declared_monthly_income", "monthly_debt_ratio", "historical_application_count",
    "total_past_requested_amount", "days_since_last_application", "income_to_gift_ratio", "is_high_debt_risk",
    "credit_expansion_ratio",
]
_DRIFT_VALUES = " UNION ALL ".join(
    [f"SELECT month, '{c}' AS feature, {c} AS txt, NULL::DOUBLE AS num FROM f" for c in _DRIFT_TEXTS]
    + [f"SELECT month, '{c}', NULL, CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END FROM f" for c in _DRIFT_NUMBERS]
)
FEATURE_DRIFT_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN application_date >= DATE '2026-03-01' THEN date_trunc('month', application_date)::DATE END AS month
  FROM ({FACT_SQL}) f WHERE application_date IS NOT NULL
),
v AS ({_DRIFT_VALUES}),
ranked AS (
  SELECT feature, num, row_number() OVER (PARTITION BY feature ORDER BY num) AS rn, count(*) OVER (PARTITION BY feature) AS n
  FROM v WHERE month IS NULL AND num IS NOT NULL
),
cuts AS (SELECT feature, list(num) AS cut FROM ranked JOIN range(1, 10) k(k) ON rn = (k * n + 9) // 10 GROUP BY feature),
b AS (
  SELECT month, feature, CASE WHEN num IS NULL THEN coalesce('=' || txt, 'missing')
    ELSE coalesce(len(list_filter(cut, lambda c: c < num)), 0)::VARCHAR END AS bin
  FROM v LEFT JOIN cuts USING (feature)
),
cells AS (SELECT month, feature, bin, count(*) AS n FROM b WHERE month IS NOT NULL GROUP BY month, feature, bin),
base AS (
  SELECT *, sum(n) OVER (PARTITION BY feature) AS total
  FROM (SELECT feature, bin, count(*) AS n FROM b WHERE month IS NULL GROUP BY feature, bin) c
),
m AS (SELECT month, feature, sum(n) AS total, coalesce(sum(n) FILTER (WHERE bin = 'missing'), 0) AS missing FROM cells GROUP BY month, feature),
bins AS (SELECT month, feature, bin FROM cells UNION SELECT month, feature, bin FROM m JOIN base USING (feature)),
shares AS (
  SELECT m.month, m.feature, m.total, m.missing, greatest(coalesce(c.n, 0) / m.total, 0.0001::DOUBLE) AS p,
    CASE WHEN EXISTS (SELECT 1 FROM base) THEN greatest(coalesce(b.n / b.total, 0), 0.0001::DOUBLE) END AS q
  FROM bins JOIN m USING (month, feature)
  LEFT JOIN cells c ON c.month = bins.month AND c.feature = bins.feature AND c.bin = bins.bin
  LEFT JOIN base b ON b.feature = bins.feature AND b.bin = bins.bin
)
SELECT month, feature, CAST(total AS BIGINT) AS applications, missing / total AS missing_share, sum((p - q) * ln(p / q)) AS drift
FROM shares GROUP BY month, feature, total, missing
"""
