"""Plain-SQL statements (DuckDB dialect) of what the operators compute.

They read the five raw tables as views named after them and restate each
result independently of Spark, so the tests can compare the two. Statements
over the account master wrap ``account_master.sql`` as a ``master`` CTE.
"""

from __future__ import annotations

from pathlib import Path

ACCOUNT_MASTER_SQL = Path(__file__).with_name("account_master.sql").read_text()

ISO_DATE = ("CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
            " THEN try_cast({c} AS DATE) END")


def nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def over_master(select_sql: str) -> str:
    """``select_sql`` reading a relation named ``master``."""
    return f"WITH master AS ({ACCOUNT_MASTER_SQL}) {select_sql}"


LOAD_ACCOUNTS_SQL = f"""
SELECT DISTINCT account_id, account_name, industry, country,
       {ISO_DATE.format(c='signup_date')} AS signup_date,
       referral_source, plan_tier, seats, is_trial, churn_flag
FROM accounts"""

LOAD_SUBSCRIPTIONS_SQL = f"""
SELECT DISTINCT subscription_id, account_id, start_date, end_date, plan_tier, seats,
       {nan_null('mrr_amount')} AS mrr_amount, {nan_null('arr_amount')} AS arr_amount,
       is_trial, upgrade_flag, downgrade_flag, churn_flag, billing_frequency, auto_renew_flag
FROM subscriptions"""

LOAD_FEATURE_USAGE_SQL = "SELECT DISTINCT * FROM feature_usage"

LOAD_SUPPORT_TICKETS_SQL = f"""
SELECT DISTINCT ticket_id, account_id, submitted_at, closed_at,
       {nan_null('resolution_time_hours')} AS resolution_time_hours, priority,
       first_response_time_minutes, satisfaction_score, escalation_flag
FROM support_tickets"""

LOAD_CHURN_EVENTS_SQL = f"""
SELECT DISTINCT churn_event_id, account_id, {ISO_DATE.format(c='churn_date')} AS churn_date,
       reason_code, {nan_null('refund_amount_usd')} AS refund_amount_usd,
       preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation, feedback_text
FROM churn_events"""

SUBSCRIPTION_ROLLUP_SQL = f"""
SELECT account_id, count(*) AS total_subscriptions,
       avg({nan_null('mrr_amount')}) AS avg_mrr,
       count(*) FILTER (WHERE upgrade_flag) AS total_upgrades,
       count(*) FILTER (WHERE downgrade_flag) AS total_downgrades
FROM (SELECT DISTINCT * FROM subscriptions) WHERE account_id IS NOT NULL
GROUP BY account_id"""

USAGE_BY_SUBSCRIPTION_SQL = """
SELECT subscription_id,
       CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage,
       CAST(coalesce(sum(usage_duration_secs), 0) AS BIGINT) AS total_usage_duration,
       CAST(coalesce(sum(error_count), 0) AS BIGINT) AS total_errors,
       count(*) FILTER (WHERE is_beta_feature) AS beta_feature_usage
FROM (SELECT DISTINCT * FROM feature_usage) WHERE subscription_id IS NOT NULL
GROUP BY subscription_id"""

MAP_USAGE_TO_ACCOUNT_SQL = f"""
WITH u AS ({USAGE_BY_SUBSCRIPTION_SQL}),
s AS (SELECT DISTINCT subscription_id, account_id FROM subscriptions)
SELECT u.subscription_id, s.account_id, u.total_usage, u.total_usage_duration, u.total_errors,
       u.beta_feature_usage
FROM u LEFT JOIN s ON u.subscription_id = s.subscription_id"""

USAGE_BY_ACCOUNT_SQL = f"""
SELECT account_id,
       CAST(sum(total_usage) AS BIGINT) AS total_usage,
       CAST(sum(total_usage_duration) AS BIGINT) AS total_usage_duration,
       CAST(sum(total_errors) AS BIGINT) AS total_errors,
       CAST(sum(beta_feature_usage) AS BIGINT) AS beta_feature_usage
FROM ({MAP_USAGE_TO_ACCOUNT_SQL}) WHERE account_id IS NOT NULL GROUP BY account_id"""

SUPPORT_ROLLUP_SQL = f"""
SELECT account_id, count(*) AS total_tickets,
       avg({nan_null('resolution_time_hours')}) AS avg_resolution_time,
       avg(first_response_time_minutes) AS avg_first_response,
       avg(satisfaction_score) AS avg_satisfaction,
       count(*) FILTER (WHERE escalation_flag) AS escalation_count
FROM (SELECT DISTINCT * FROM support_tickets) WHERE account_id IS NOT NULL
GROUP BY account_id"""

CHURN_LABEL_SQL = """
SELECT account_id, count(*) AS churn_events, CAST(1 AS INTEGER) AS churned
FROM (SELECT DISTINCT * FROM churn_events) WHERE account_id IS NOT NULL
GROUP BY account_id"""

DATA_QUALITY_REPORT_SQL = f"""
WITH acc AS (SELECT DISTINCT account_id FROM accounts),
subs_ids AS (SELECT DISTINCT subscription_id FROM subscriptions),
q AS (
  SELECT 'accounts' AS table_name, 0 AS ord,
         (SELECT count(*) FROM accounts) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) AS d,
         0 AS null_refs, 0 AS orphan_refs,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)
          WHERE signup_date IS NOT NULL AND {ISO_DATE.format(c='signup_date')} IS NULL) AS bad_dates
  UNION ALL
  SELECT 'subscriptions', 1, (SELECT count(*) FROM subscriptions),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions) WHERE account_id IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions) s
          WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc)), 0
  UNION ALL
  SELECT 'feature_usage', 2, (SELECT count(*) FROM feature_usage),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM feature_usage)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM feature_usage)
          WHERE subscription_id IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM feature_usage)
          WHERE subscription_id IS NOT NULL
            AND subscription_id NOT IN (SELECT subscription_id FROM subs_ids
                                        WHERE subscription_id IS NOT NULL)), 0
  UNION ALL
  SELECT 'support_tickets', 3, (SELECT count(*) FROM support_tickets),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets) WHERE account_id IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM support_tickets)
          WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc)), 0
  UNION ALL
  SELECT 'churn_events', 4, (SELECT count(*) FROM churn_events),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_events)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_events) WHERE account_id IS NULL),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_events)
          WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc)),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM churn_events)
          WHERE churn_date IS NOT NULL AND {ISO_DATE.format(c='churn_date')} IS NULL))
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(rows - d AS BIGINT) AS repeated_rows,
       CAST(null_refs AS BIGINT) AS null_refs, CAST(orphan_refs AS BIGINT) AS orphan_refs,
       CAST(bad_dates AS BIGINT) AS bad_dates
FROM q ORDER BY ord"""

ORPHAN_ROWS_SQL = """
WITH acc AS (SELECT DISTINCT account_id FROM accounts),
sub AS (SELECT DISTINCT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL),
children AS (
  SELECT DISTINCT 'subscriptions' AS table_name, subscription_id AS row_id, account_id AS ref_id,
         account_id IN (SELECT account_id FROM acc) AS ok FROM subscriptions
  UNION ALL
  SELECT DISTINCT 'feature_usage', usage_id, subscription_id,
         subscription_id IN (SELECT subscription_id FROM sub) FROM feature_usage
  UNION ALL
  SELECT DISTINCT 'support_tickets', ticket_id, account_id,
         account_id IN (SELECT account_id FROM acc) FROM support_tickets
  UNION ALL
  SELECT DISTINCT 'churn_events', churn_event_id, account_id,
         account_id IN (SELECT account_id FROM acc) FROM churn_events)
SELECT table_name, row_id, ref_id,
       CASE WHEN ref_id IS NULL THEN 'null_ref' ELSE 'orphan' END AS reason
FROM children WHERE ref_id IS NULL OR NOT ok"""

BUILD_ACCOUNT_MASTER_SQL = ACCOUNT_MASTER_SQL

ACCOUNT_RATIOS_SQL = over_master("""
SELECT account_id, usage_per_subscription, tickets_per_subscription, error_rate, mrr_per_seat
FROM master""")

MASTER_PREVIEW_SQL = over_master("""
SELECT account_id, (SELECT count(*) FROM master) AS master_rows,
       CAST(28 AS INTEGER) AS master_columns
FROM master ORDER BY account_id LIMIT 5""")

KPIS_SQL = over_master("""
SELECT count(*) AS total_accounts, avg(churned) * 100.0 AS churn_rate_pct,
       avg(avg_mrr) AS avg_mrr FROM master""")

KPI_GRID_SQL = over_master("""
SELECT industry, plan_tier, count(*) AS accounts, avg(churned) * 100.0 AS churn_rate_pct,
       avg(avg_mrr) AS avg_mrr
FROM master GROUP BY industry, plan_tier ORDER BY industry, plan_tier""")

STATUS_COUNTS_SQL = over_master("""
SELECT CASE churned WHEN 0 THEN 'Active' WHEN 1 THEN 'Churned' END AS status,
       count(*) AS accounts
FROM master GROUP BY churned ORDER BY accounts DESC, status""")

USAGE_BY_STATUS_SQL = over_master("""
SELECT CASE churned WHEN 0 THEN 'Active' WHEN 1 THEN 'Churned' END AS status,
       avg(total_usage) AS avg_total_usage
FROM master GROUP BY churned ORDER BY status""")

TICKETS_BY_STATUS_SQL = over_master("""
SELECT CASE churned WHEN 0 THEN 'Active' WHEN 1 THEN 'Churned' END AS status,
       avg(total_tickets) AS avg_total_tickets
FROM master GROUP BY churned ORDER BY status""")

CHURN_BY_INDUSTRY_SQL = over_master("""
SELECT industry, avg(churned) AS churn_rate
FROM master GROUP BY industry ORDER BY churn_rate DESC, industry""")

CHURN_BY_PLAN_TIER_SQL = over_master("""
SELECT plan_tier, count(*) AS accounts, avg(churned) AS churn_rate
FROM master GROUP BY plan_tier ORDER BY churn_rate DESC, plan_tier""")

FILTER_OPTIONS_SQL = over_master("""
SELECT DISTINCT 'industry' AS dimension, industry AS value FROM master
UNION
SELECT DISTINCT 'plan_tier', plan_tier FROM master
ORDER BY dimension, value""")

FILTER_ACCOUNTS_SQL = over_master("""
SELECT account_id, industry, plan_tier, churned FROM master
WHERE industry IN ('DevTools', 'FinTech') AND plan_tier IN ('Pro', 'Enterprise')""")

TRAIN_TEST_SPLIT_SQL = """
SELECT account_id,
       CAST(concat('0x', substr(md5('split:42:' || account_id), 1, 8)) AS BIGINT)
         < 0.2 * 4294967296 AS is_test
FROM (SELECT DISTINCT account_id FROM accounts)"""

FEATURE_ADOPTION_SQL = """
WITH u AS (SELECT DISTINCT * FROM feature_usage),
s AS (SELECT DISTINCT subscription_id, account_id FROM subscriptions),
a AS (SELECT DISTINCT account_id FROM accounts),
per AS (
  SELECT u.feature_name, s.account_id, count(*) AS events,
         coalesce(sum(u.usage_count), 0) AS uses,
         coalesce(sum(u.usage_duration_secs), 0) AS secs,
         coalesce(sum(u.error_count), 0) AS errors
  FROM u JOIN s ON u.subscription_id = s.subscription_id
         JOIN a ON a.account_id = s.account_id
  GROUP BY 1, 2)
SELECT feature_name, count(*) AS accounts, CAST(sum(events) AS BIGINT) AS usage_events,
       CAST(sum(uses) AS BIGINT) AS total_usage, CAST(sum(secs) AS BIGINT) AS total_usage_duration,
       CAST(sum(errors) AS BIGINT) AS total_errors,
       CASE WHEN sum(uses) = 0 THEN NULL ELSE CAST(sum(errors) AS DOUBLE) / sum(uses) END
         AS errors_per_use
FROM per GROUP BY feature_name ORDER BY accounts DESC, feature_name"""

# Model features in long form: numbers (booleans as 0/1) under their own name,
# and a 0/1 indicator per text level except the first level in code-point order.
_NUMERIC_FEATURES = ["seats", "is_trial", "churn_flag", "total_subscriptions", "avg_mrr",
                     "total_upgrades", "total_downgrades", "total_usage",
                     "total_usage_duration", "total_errors", "beta_feature_usage",
                     "total_tickets", "avg_resolution_time", "avg_first_response",
                     "avg_satisfaction", "escalation_count", "usage_per_subscription",
                     "tickets_per_subscription", "error_rate", "mrr_per_seat"]
_TEXT_FEATURES = ["industry", "country", "referral_source", "plan_tier"]

_FEATURES_CTE = (
    "numbers AS (" + " UNION ALL ".join(
        f"SELECT account_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM master"
        for c in _NUMERIC_FEATURES) + "), "
    "texts AS (" + " UNION ALL ".join(
        f"SELECT account_id, '{c}' AS col, {c} AS val FROM master" for c in _TEXT_FEATURES)
    + "), "
    "levels AS (SELECT DISTINCT col, val FROM texts), "
    "firsts AS (SELECT col, min(val) AS first FROM levels GROUP BY col), "
    "indicators AS (SELECT t.account_id, l.col || '_' || l.val AS feature, "
    "CASE WHEN t.val = l.val THEN 1.0 ELSE 0.0 END AS value "
    "FROM texts t JOIN levels l ON t.col = l.col JOIN firsts f ON f.col = l.col "
    "WHERE l.val <> f.first), "
    "features AS (SELECT * FROM numbers UNION ALL SELECT * FROM indicators)")

ENCODE_FEATURES_SQL = over_master(
    f", {_FEATURES_CTE} SELECT account_id, feature, value FROM features")

STANDARDIZE_FEATURES_SQL = over_master(
    f", {_FEATURES_CTE}, "
    "split AS (SELECT account_id, CAST(concat('0x', substr(md5('split:42:' || account_id), 1, 8))"
    " AS BIGINT) < 0.2 * 4294967296 AS is_test FROM master), "
    "stats AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd FROM features "
    "JOIN split USING (account_id) WHERE NOT is_test GROUP BY feature) "
    "SELECT f.account_id, f.feature, CASE WHEN s.sd = 0 THEN f.value - s.mean "
    "ELSE (f.value - s.mean) / s.sd END AS z FROM features f JOIN stats s USING (feature)")
