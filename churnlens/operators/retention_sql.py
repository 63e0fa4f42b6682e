"""Plain-SQL statements of the results of ``subscription_state``, ``retention``, ``activity`` and ``sequences``, over the raw tables as delivered."""

from churnlens.operators.history_sql import READ_DATE, ROWS

TICKET_ACCOUNT_STATE_SQL = ROWS + """,
state AS (
    SELECT ticket_id, count(subscription_id) AS active_subscriptions, coalesce(sum(s.seats), 0) AS seats, coalesce(sum(mrr_amount), 0.0) AS mrr,
           first(plan_tier ORDER BY start_date DESC, subscription_id) AS plan_tier
    FROM t LEFT JOIN s ON s.account_id = t.account_id AND start_date <= CAST(submitted_at AS DATE)
                      AND (end_date IS NULL OR end_date > CAST(submitted_at AS DATE))
    GROUP BY 1)
SELECT ticket_id, account_id, submitted_at, priority, plan_tier, active_subscriptions, CAST(seats AS BIGINT) AS seats, mrr
FROM t JOIN state USING (ticket_id)
"""

MRR_MOVEMENTS_SQL = ROWS + """,
m AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
paid AS (SELECT account_id, month, sum(greatest(coalesce(mrr_amount, 0), 0)) AS mrr FROM (SELECT DISTINCT account_id FROM s WHERE account_id IS NOT NULL)
         CROSS JOIN m LEFT JOIN s USING (account_id)
         WHERE start_date <= last_day(month) AND (end_date IS NULL OR end_date > last_day(month)) GROUP BY 1, 2),
every AS (SELECT account_id, m.month, coalesce(mrr, 0) AS now FROM (SELECT DISTINCT account_id FROM paid) CROSS JOIN m LEFT JOIN paid USING (account_id, month)),
moved AS (SELECT *, coalesce(lag(now) OVER own, 0) AS was, coalesce(max(now) OVER (own ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
          FROM every WINDOW own AS (PARTITION BY account_id ORDER BY month))
SELECT month, coalesce(sum(was), 0.0) AS opening_mrr, coalesce(sum(now) FILTER (most = 0), 0.0) AS new_mrr,
       coalesce(sum(now) FILTER (was = 0 AND most > 0), 0.0) AS returned_mrr,
       coalesce(sum(now - was) FILTER (was > 0 AND now > was), 0.0) AS expansion_mrr,
       coalesce(sum(was - now) FILTER (now > 0 AND now < was), 0.0) AS contraction_mrr,
       coalesce(sum(was) FILTER (now = 0), 0.0) AS lost_mrr, coalesce(sum(now), 0.0) AS closing_mrr
FROM m LEFT JOIN moved USING (month) WHERE month >= DATE '2022-01-01' GROUP BY 1
"""

TIME_TO_CHURN_SQL = ROWS + """,
spans AS (SELECT plan_tier, referral_source, coalesce(churn_date <= DATE '2026-12-31', false) AS has_gone,
                 CAST(least(coalesce(churn_date, DATE '2026-12-31'), DATE '2026-12-31') - signup_date AS INT) AS days
          FROM known WHERE signup_date IS NOT NULL),
steps AS (SELECT a.plan_tier, a.referral_source, a.days, count(*) AS at_risk, count(*) FILTER (b.days = a.days AND b.has_gone) AS churned
          FROM (SELECT DISTINCT plan_tier, referral_source, days FROM spans WHERE has_gone AND days >= 0) a
          JOIN spans b ON b.plan_tier = a.plan_tier AND b.referral_source = a.referral_source AND b.days >= a.days GROUP BY 1, 2, 3)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan_tier, referral_source ORDER BY days) AS staying FROM steps
"""

USAGE_BREAKS_SQL = ROWS + f""",
days AS (SELECT DISTINCT subscription_id, usage_date FROM u),
gaps AS (SELECT subscription_id, usage_date AS last_use_date, lead(usage_date) OVER (PARTITION BY subscription_id ORDER BY usage_date) AS next_use_date FROM days),
breaks AS (SELECT gaps.*, account_id, CAST(coalesce(next_use_date, end_date, DATE '2026-12-31') - last_use_date AS INT) AS days
           FROM gaps JOIN s USING (subscription_id)),
gone AS (SELECT DISTINCT account_id, {READ_DATE.format("churn_date")} AS churn_date FROM churn_events)
SELECT subscription_id, last_use_date, b.account_id, next_use_date, days, CAST(min(churn_date - last_use_date) AS INT) AS days_to_churn
FROM breaks b LEFT JOIN gone g ON g.account_id = b.account_id AND churn_date >= last_use_date
WHERE days > 30 GROUP BY 1, 2, 3, 4, 5
"""

USAGE_SHIFT_SQL = ROWS + """,
monthly AS (SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS month, coalesce(sum(usage_count), 0) AS uses
            FROM u JOIN s USING (subscription_id) WHERE account_id IS NOT NULL GROUP BY 1, 2),
every AS (SELECT account_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM monthly GROUP BY 1),
series AS (SELECT account_id, month, CAST(coalesce(uses, 0) AS DOUBLE) AS uses FROM every LEFT JOIN monthly USING (account_id, month)),
splits AS (SELECT a.account_id, a.month, avg(b.uses) FILTER (b.month < a.month) AS mean_before, avg(b.uses) FILTER (b.month >= a.month) AS mean_after,
                  var_pop(b.uses) * count(*) AS whole,
                  var_pop(b.uses) FILTER (b.month < a.month) * count(*) FILTER (b.month < a.month)
                  + var_pop(b.uses) FILTER (b.month >= a.month) * count(*) FILTER (b.month >= a.month) AS within
           FROM series a JOIN series b USING (account_id) GROUP BY 1, 2 HAVING count(*) FILTER (b.month < a.month) > 0),
least AS (SELECT account_id, min(within) AS least FROM splits GROUP BY 1)
SELECT account_id, first(month ORDER BY month) AS shift_month, first(mean_before ORDER BY month) AS mean_before,
       first(mean_after ORDER BY month) AS mean_after, 1 - any_value(least / whole) AS explained
FROM splits JOIN least USING (account_id) WHERE whole > 0 AND within <= least * (1 + 1e-9) + 1e-12 * whole GROUP BY 1
"""

#: Exact counts; the sketches may differ from them by some percent.
ACTIVE_ACCOUNTS_SQL = ROWS + """,
seen AS (SELECT DISTINCT account_id, industry, a.plan_tier, CAST(date_trunc('month', usage_date) AS DATE) AS used
         FROM u JOIN s USING (subscription_id) JOIN a USING (account_id)),
spans AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT industry, plan_tier, month, months, CAST(count(DISTINCT account_id) AS DOUBLE) AS active_accounts
FROM spans CROSS JOIN (VALUES (1), (3), (12)) AS l(months) JOIN seen ON used <= month AND used > month - to_months(months) GROUP BY 1, 2, 3, 4
"""

SILENT_ACCOUNTS_SQL = ROWS + """,
now AS (SELECT max(usage_date) AS t FROM u),
seen AS (SELECT account_id, max(usage_date) AS last_use_date FROM u JOIN s USING (subscription_id) WHERE account_id IS NOT NULL GROUP BY 1)
SELECT account_id, last_use_date, CAST(t - last_use_date AS INT) AS silent_days
FROM seen, now WHERE t - last_use_date > 30 AND account_id IN (SELECT account_id FROM s WHERE start_date <= t AND (end_date IS NULL OR end_date > t))
"""

FEATURE_SEQUENCES_SQL = ROWS + """,
used AS (SELECT DISTINCT account_id, has_left, feature_name AS f, usage_date AS d FROM u JOIN s USING (subscription_id) JOIN known k USING (account_id)
         WHERE usage_date BETWEEN coalesce(churn_date, DATE '2026-12-31') - 89 AND coalesce(churn_date, DATE '2026-12-31')),
n AS (SELECT count(DISTINCT account_id) FILTER (has_left) AS leavers, count(DISTINCT account_id) FILTER (NOT has_left) AS stayers FROM used),
had AS (SELECT account_id, a.has_left, [a.f, b.f] AS sequence FROM used a JOIN used b USING (account_id) WHERE a.d < b.d
        UNION SELECT account_id, a.has_left, [a.f, b.f, c.f] FROM used a JOIN used b USING (account_id) JOIN used c USING (account_id) WHERE a.d < b.d AND b.d < c.d)
SELECT sequence, count(*) FILTER (has_left) AS leavers, count(*) FILTER (has_left) / any_value(n.leavers) AS leaver_share,
       count(*) FILTER (NOT has_left) / nullif(any_value(n.stayers), 0) AS stayer_share
FROM had, n GROUP BY 1 HAVING count(*) FILTER (has_left) / any_value(n.leavers) >= 0.05
"""
