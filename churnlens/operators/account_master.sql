-- The account master in plain SQL (DuckDB dialect), over the five raw tables.
-- Used by the tests as an independent statement of what build_master returns.
WITH acc AS (SELECT DISTINCT * FROM accounts),
subs AS (SELECT DISTINCT * FROM subscriptions),
fu AS (SELECT DISTINCT * FROM feature_usage),
st AS (SELECT DISTINCT * FROM support_tickets),
ce AS (SELECT DISTINCT * FROM churn_events),
sub_r AS (
  SELECT account_id,
         count(subscription_id) AS total_subscriptions,
         avg(CASE WHEN isnan(mrr_amount) THEN NULL ELSE mrr_amount END) AS avg_mrr,
         count(*) FILTER (WHERE upgrade_flag) AS total_upgrades,
         count(*) FILTER (WHERE downgrade_flag) AS total_downgrades
  FROM subs WHERE account_id IS NOT NULL GROUP BY account_id),
use_s AS (
  SELECT subscription_id,
         CAST(coalesce(sum(usage_count), 0) AS BIGINT) AS total_usage,
         CAST(coalesce(sum(usage_duration_secs), 0) AS BIGINT) AS total_usage_duration,
         CAST(coalesce(sum(error_count), 0) AS BIGINT) AS total_errors,
         count(*) FILTER (WHERE is_beta_feature) AS beta_feature_usage
  FROM fu WHERE subscription_id IS NOT NULL GROUP BY subscription_id),
use_a AS (
  SELECT s.account_id,
         CAST(sum(u.total_usage) AS BIGINT) AS total_usage,
         CAST(sum(u.total_usage_duration) AS BIGINT) AS total_usage_duration,
         CAST(sum(u.total_errors) AS BIGINT) AS total_errors,
         CAST(sum(u.beta_feature_usage) AS BIGINT) AS beta_feature_usage
  FROM use_s u JOIN subs s ON u.subscription_id = s.subscription_id
  WHERE s.account_id IS NOT NULL GROUP BY s.account_id),
sup_r AS (
  SELECT account_id,
         count(ticket_id) AS total_tickets,
         avg(CASE WHEN isnan(resolution_time_hours) THEN NULL ELSE resolution_time_hours END)
           AS avg_resolution_time,
         avg(first_response_time_minutes) AS avg_first_response,
         avg(satisfaction_score) AS avg_satisfaction,
         count(*) FILTER (WHERE escalation_flag) AS escalation_count
  FROM st WHERE account_id IS NOT NULL GROUP BY account_id),
ch AS (SELECT DISTINCT account_id FROM ce WHERE account_id IS NOT NULL),
joined AS (
  SELECT a.account_id,
         coalesce(a.account_name, '0') AS account_name,
         coalesce(a.industry, '0') AS industry,
         coalesce(a.country, '0') AS country,
         CASE WHEN regexp_full_match(CAST(a.signup_date AS VARCHAR), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(a.signup_date AS DATE) END AS signup_date,
         coalesce(a.referral_source, '0') AS referral_source,
         coalesce(a.plan_tier, '0') AS plan_tier,
         CAST(coalesce(a.seats, 0) AS BIGINT) AS seats,
         coalesce(a.is_trial, false) AS is_trial,
         coalesce(a.churn_flag, false) AS churn_flag,
         CAST(coalesce(r.total_subscriptions, 0) AS BIGINT) AS total_subscriptions,
         CAST(coalesce(r.avg_mrr, 0) AS DOUBLE) AS avg_mrr,
         CAST(coalesce(r.total_upgrades, 0) AS BIGINT) AS total_upgrades,
         CAST(coalesce(r.total_downgrades, 0) AS BIGINT) AS total_downgrades,
         CAST(coalesce(u.total_usage, 0) AS BIGINT) AS total_usage,
         CAST(coalesce(u.total_usage_duration, 0) AS BIGINT) AS total_usage_duration,
         CAST(coalesce(u.total_errors, 0) AS BIGINT) AS total_errors,
         CAST(coalesce(u.beta_feature_usage, 0) AS BIGINT) AS beta_feature_usage,
         CAST(coalesce(t.total_tickets, 0) AS BIGINT) AS total_tickets,
         CAST(coalesce(t.avg_resolution_time, 0) AS DOUBLE) AS avg_resolution_time,
         CAST(coalesce(t.avg_first_response, 0) AS DOUBLE) AS avg_first_response,
         CAST(coalesce(t.avg_satisfaction, 0) AS DOUBLE) AS avg_satisfaction,
         CAST(coalesce(t.escalation_count, 0) AS BIGINT) AS escalation_count,
         CAST(CASE WHEN c.account_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS churned
  FROM acc a
  LEFT JOIN sub_r r ON r.account_id = a.account_id
  LEFT JOIN use_a u ON u.account_id = a.account_id
  LEFT JOIN sup_r t ON t.account_id = a.account_id
  LEFT JOIN ch c ON c.account_id = a.account_id)
SELECT *,
       CAST(total_usage AS DOUBLE) / (total_subscriptions + 1) AS usage_per_subscription,
       CAST(total_tickets AS DOUBLE) / (total_subscriptions + 1) AS tickets_per_subscription,
       CAST(total_errors AS DOUBLE) / (total_usage + 1) AS error_rate,
       CASE WHEN seats + 1 = 0 THEN 0.0 ELSE avg_mrr / (seats + 1) END AS mrr_per_seat
FROM joined
