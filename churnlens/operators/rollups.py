"""Per-account and per-subscription rollups of the raw tables.

Every function takes typed, de-duplicated tables (see ``sources.raw``) and
aggregates before anything is joined, so child tables never multiply each other.
Null group keys are dropped (they belong to no account), booleans are counted
with ``count_if`` and an all-null sum is 0.

Skew: a single subscription may carry a large share of all usage rows. Each
``groupBy`` here is computed map-side first (partial aggregation), so a hot key
reaches the shuffle as one partial row per input task, never as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import nan_to_null

USAGE_TOTALS = ["total_usage", "total_usage_duration", "total_errors", "beta_feature_usage"]


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0).cast("bigint"))


def subscription_rollup(subscriptions: DataFrame) -> DataFrame:
    """Per account: subscriptions, mean MRR (null and NaN skipped), upgrades, downgrades.

    Trial and ended subscriptions count too. Accounts are matched exactly and
    need not exist in ``accounts``.
    """
    return (subscriptions
            .where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count("subscription_id").alias("total_subscriptions"),
                 F.avg(nan_to_null("mrr_amount")).alias("avg_mrr"),
                 F.count_if(F.col("upgrade_flag")).alias("total_upgrades"),
                 F.count_if(F.col("downgrade_flag")).alias("total_downgrades")))


def usage_by_subscription(feature_usage: DataFrame) -> DataFrame:
    """Per subscription: summed usage count, duration and errors, and beta rows.

    ``beta_feature_usage`` counts rows, not weighted by ``usage_count``.
    """
    return (feature_usage
            .where(F.col("subscription_id").isNotNull())
            .groupBy("subscription_id")
            .agg(_zero_if_null(F.sum("usage_count")).alias("total_usage"),
                 _zero_if_null(F.sum("usage_duration_secs")).alias("total_usage_duration"),
                 _zero_if_null(F.sum("error_count")).alias("total_errors"),
                 F.count_if(F.col("is_beta_feature")).alias("beta_feature_usage")))


def map_usage_to_account(usage_totals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Attach the owning account to each subscription's usage totals.

    Unknown subscriptions, and subscriptions without an account, get a null
    ``account_id``. ``subscriptions`` must hold one row per subscription id.
    """
    owners = subscriptions.select("subscription_id", "account_id")
    return (usage_totals.join(owners, "subscription_id", "left")
            .select("subscription_id", "account_id", *USAGE_TOTALS))


def usage_by_account(mapped_usage: DataFrame) -> DataFrame:
    """Per account: the usage totals summed over its subscriptions."""
    return (mapped_usage
            .where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(*[_zero_if_null(F.sum(c)).alias(c) for c in USAGE_TOTALS]))


def support_rollup(support_tickets: DataFrame) -> DataFrame:
    """Per account: tickets, escalations and the means of resolution time,
    first response time and satisfaction (null and NaN skipped; null when none)."""
    return (support_tickets
            .where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count("ticket_id").alias("total_tickets"),
                 F.avg(nan_to_null("resolution_time_hours")).alias("avg_resolution_time"),
                 F.avg(F.col("first_response_time_minutes").cast("double"))
                 .alias("avg_first_response"),
                 F.avg(F.col("satisfaction_score").cast("double")).alias("avg_satisfaction"),
                 F.count_if(F.col("escalation_flag")).alias("escalation_count")))


def churn_label(churn_events: DataFrame) -> DataFrame:
    """Accounts with any churn event: the number of events and ``churned = 1``.

    Every event counts, reactivations and unreadable dates included; the
    account table's own churn flag is not consulted.
    """
    return (churn_events
            .where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count("churn_event_id").alias("churn_events"))
            .withColumn("churned", F.lit(1).cast("int")))


def churned_accounts(churn_events: DataFrame) -> DataFrame:
    """Accounts named by any churn event, with ``churned = 1``.

    Only existence matters here, so copies need no removal: one hash
    aggregation on the account id.
    """
    return (churn_events.where(F.col("account_id").isNotNull())
            .select("account_id").distinct()
            .withColumn("churned", F.lit(1).cast("int")))


def feature_adoption(feature_usage: DataFrame, subscriptions: DataFrame,
                     accounts: DataFrame) -> DataFrame:
    """Per feature: accounts that used it, total uses, time spent, errors, error rate.

    Usage is first totalled per (subscription, feature), which collapses even a
    very large subscription to one row per feature before it meets the
    subscription owners; accounts are then counted exactly per feature. Usage of
    unknown subscriptions, or of subscriptions whose account is unknown, counts
    nowhere, as in the master. ``feature_usage`` and ``subscriptions`` must be
    free of copies; ``accounts`` holds the known account ids.
    """
    per_subscription = (feature_usage.where(F.col("subscription_id").isNotNull())
                        .groupBy("subscription_id", "feature_name")
                        .agg(F.count(F.lit(1)).alias("events"),
                             _zero_if_null(F.sum("usage_count")).alias("uses"),
                             _zero_if_null(F.sum("usage_duration_secs")).alias("secs"),
                             _zero_if_null(F.sum("error_count")).alias("errors")))
    owners = (subscriptions.select("subscription_id", "account_id")
              .join(accounts.select("account_id"), "account_id"))
    per_account = (per_subscription.join(owners, "subscription_id")
                   .groupBy("feature_name", "account_id")
                   .agg(F.sum("events").alias("events"), F.sum("uses").alias("uses"),
                        F.sum("secs").alias("secs"), F.sum("errors").alias("errors")))
    return (per_account.groupBy("feature_name")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("events").cast("bigint").alias("usage_events"),
                 F.sum("uses").cast("bigint").alias("total_usage"),
                 F.sum("secs").cast("bigint").alias("total_usage_duration"),
                 F.sum("errors").cast("bigint").alias("total_errors"))
            .withColumn("errors_per_use",
                        F.try_divide(F.col("total_errors").cast("double"), F.col("total_usage")))
            .orderBy(F.desc("accounts"), "feature_name"))
