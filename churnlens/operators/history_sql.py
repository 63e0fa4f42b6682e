"""Plain-SQL statements of the reports in ``history``, over the raw tables as delivered."""

READ_DATE = """CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({0} AS DATE) END"""

ROWS = f"""
WITH a AS (SELECT DISTINCT * REPLACE ({READ_DATE.format("signup_date")} AS signup_date,
                                      coalesce(industry, '0') AS industry, coalesce(plan_tier, '0') AS plan_tier,
                                      coalesce(referral_source, '0') AS referral_source) FROM accounts),
s AS (SELECT DISTINCT * REPLACE (CASE WHEN isnan(mrr_amount) THEN NULL ELSE mrr_amount END AS mrr_amount)
      FROM subscriptions),
u AS (SELECT DISTINCT * FROM feature_usage),
t AS (SELECT DISTINCT * FROM support_tickets),
c AS (SELECT account_id, CASE WHEN count(*) = count(d) THEN min(d) END AS churn_date
      FROM (SELECT account_id, {READ_DATE.format("churn_date")} AS d FROM churn_events) GROUP BY 1),
known AS (SELECT a.*, c.churn_date, c.account_id IS NOT NULL AS has_left FROM a LEFT JOIN c USING (account_id)
          WHERE c.account_id IS NULL OR c.churn_date IS NOT NULL)
"""

UPGRADE_FUNNEL_SQL = ROWS + """
SELECT industry, a.plan_tier, count(DISTINCT a.account_id) AS accounts, count(DISTINCT s.account_id) AS subscribed,
       count(DISTINCT s.account_id) FILTER (NOT s.is_trial) AS paying,
       count(DISTINCT s.account_id) FILTER (NOT s.is_trial AND s.upgrade_flag) AS upgraded
FROM a LEFT JOIN s USING (account_id) GROUP BY 1, 2
"""

USAGE_TREND_SQL = ROWS + """
SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month,
       CASE WHEN has_left THEN 'Churned' ELSE 'Active' END AS status,
       CAST(datediff('month', usage_date, churn_date) AS INT) AS months_to_churn,
       count(DISTINCT k.account_id) AS accounts, CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage,
       coalesce(sum(usage_count), 0) / count(DISTINCT k.account_id) AS usage_per_account
FROM u JOIN s USING (subscription_id) JOIN known k ON k.account_id = s.account_id
WHERE NOT has_left OR usage_date <= churn_date GROUP BY 1, 2, 3
"""

REVENUE_COHORTS_SQL = ROWS + """,
m AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT referral_source, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, month,
       count(DISTINCT a.account_id) AS accounts,
       count(DISTINCT s.account_id) FILTER (s.mrr_amount > 0) AS paying_accounts,
       coalesce(sum(s.mrr_amount), 0.0) AS mrr
FROM a JOIN m ON month >= date_trunc('month', signup_date)
LEFT JOIN s ON s.account_id = a.account_id AND start_date <= last_day(month) AND (end_date IS NULL OR end_date > last_day(month))
GROUP BY 1, 2, 3
"""

ACCOUNT_SNAPSHOTS_SQL = ROWS + """,
q AS (SELECT last_day(CAST(unnest(generate_series(DATE '2022-03-01', DATE '2026-12-01', INTERVAL 3 MONTH)) AS DATE)) AS d),
p AS (SELECT d, k.* FROM known k JOIN q ON signup_date <= d AND (churn_date IS NULL OR churn_date > d)),
running AS (SELECT d, account_id, count(*) AS n, sum(mrr_amount) AS mrr FROM s
            JOIN q ON start_date <= d AND (end_date IS NULL OR end_date > d) GROUP BY 1, 2),
used AS (SELECT d, account_id, sum(usage_count) FILTER (d - usage_date < 90) AS uses,
                sum(usage_count) FILTER (d - usage_date >= 90) AS before, sum(error_count) FILTER (d - usage_date < 90) AS errors
         FROM u JOIN s USING (subscription_id) JOIN q ON start_date <= d AND usage_date BETWEEN d - 179 AND d GROUP BY 1, 2),
asked AS (SELECT d, account_id, count(*) AS n FROM t JOIN q ON CAST(submitted_at AS DATE) BETWEEN d - 89 AND d GROUP BY 1, 2)
SELECT p.d AS snapshot_date, p.account_id, CAST(p.d - signup_date AS INT) AS days_since_signup,
       coalesce(running.n, 0) AS active_subscriptions, coalesce(running.mrr, 0.0) AS mrr,
       CAST(coalesce(uses, 0) AS BIGINT) AS usage_90d, CAST(coalesce(before, 0) AS BIGINT) AS usage_prior_90d,
       CAST(coalesce(errors, 0) AS BIGINT) AS errors_90d, coalesce(asked.n, 0) AS tickets_90d,
       CASE WHEN p.d < DATE '2026-12-31' THEN CAST(coalesce(churn_date <= p.d + 90, false) AS INT) END AS churned_next_90d
FROM p LEFT JOIN running USING (d, account_id) LEFT JOIN used USING (d, account_id) LEFT JOIN asked USING (d, account_id)
"""
