"""Reports that follow accounts through time: funnels, revenue cohorts, usage before churn, snapshots.

They take the raw tables, typed and without copies, and use only what was known at each date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import nan_to_null


def _text(column: str) -> Column:
    return F.coalesce(column, F.lit("0")).alias(column)


def upgrade_funnel(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per industry and first plan: accounts, and how many of them subscribed, paid and then upgraded."""
    paid = F.coalesce(~F.col("is_trial"), F.lit(False))
    stages = subscriptions.where("account_id is not null").groupBy("account_id").agg(
        F.lit(1).alias("subscribed"),
        F.max(paid.cast("int")).alias("paying"),
        F.max((paid & F.coalesce("upgrade_flag", F.lit(False))).cast("int")).alias("upgraded"))
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("subscribed", "paying", "upgraded")]
    joined = accounts.select("account_id", _text("industry"), _text("plan_tier")).join(stages, "account_id", "left")
    return joined.groupBy("industry", "plan_tier").agg(F.count(F.lit(1)).alias("accounts"), *counts)


def support_latency(accounts: DataFrame, tickets: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Waiting times by plan tier and size of the account, to see who waits longest.

    ``seats_from`` is the power of ten at or below the seats, 0 without any. Quantiles are
    approximate, by rank within 1 / ``accuracy``, so that no task sorts a whole group.
    """
    # The number of digits gives the power exactly, where a logarithm could round.
    power = F.rpad(F.lit("1"), F.length(F.col("seats").cast("string")), F.lit("0")).cast("bigint")
    owners = accounts.select("account_id", _text("plan_tier"), F.when(F.col("seats") >= 1, power).otherwise(0).alias("seats_from"))
    waits = {"first_response_minutes": F.col("first_response_time_minutes").cast("double"),
             "resolution_hours": nan_to_null("resolution_time_hours")}
    quantiles = [F.percentile_approx(wait, F.lit(p), F.lit(accuracy)).alias(f"{label}_{name}")
                 for name, wait in waits.items() for label, p in (("median", 0.5), ("p95", 0.95))]
    return tickets.join(owners, "account_id").groupBy("plan_tier", "seats_from").agg(
        F.count(F.lit(1)).alias("tickets"), *quantiles)


def churn_dates(churn_events: DataFrame) -> DataFrame:
    """(account_id, churn_date) with the first churn of each account; null if any of its dates can't be read."""
    known = F.count_if(F.col("churn_date").isNull()) == 0
    return churn_events.groupBy("account_id").agg(F.when(known, F.min("churn_date")).alias("churn_date"))


def usage_trend(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Monthly usage of accounts that churned, by the months left until then, and of those that stayed.

    Usage after an account's first churn doesn't count, nor do accounts with an unreadable churn
    date. Usage is summed per subscription and day before it meets the accounts, so a very
    large subscription reaches the joins as a few rows.
    """
    daily = usage.where("subscription_id is not null").groupBy("subscription_id", "usage_date").agg(
        F.coalesce(F.sum("usage_count"), F.lit(0)).alias("uses"))
    left = churn_dates(churn_events).withColumn("left", F.lit(True))
    owners = accounts.select("account_id").join(left, "account_id", "left").where("left is null or churn_date is not null")
    owned = subscriptions.select("subscription_id", "account_id").join(owners, "account_id")
    seen = daily.join(owned, "subscription_id").where("left is null or usage_date <= churn_date")
    month = F.trunc("usage_date", "month")
    ahead = F.months_between(F.trunc("churn_date", "month"), month).cast("int")
    keys = ["month", "status", "months_to_churn"]
    per_account = seen.groupBy(
        month.alias("month"), F.when(F.col("left"), "Churned").otherwise("Active").alias("status"),
        ahead.alias("months_to_churn"), "account_id").agg(F.sum("uses").alias("uses"))
    found = per_account.groupBy(keys).agg(F.count(F.lit(1)).alias("accounts"), F.sum("uses").alias("total_usage"))
    return found.withColumn("usage_per_account", F.col("total_usage") / F.col("accounts"))


def revenue_cohorts(accounts: DataFrame, subscriptions: DataFrame, until: dt.date) -> DataFrame:
    """Monthly revenue and paying accounts of each referral channel's signup cohorts, up to the month of ``until``.

    A subscription is active in a month on whose last day it runs.
    """
    last = F.lit(until.replace(day=1))
    members = accounts.where(F.col("signup_date").isNotNull()).select(
        "account_id", _text("referral_source"), F.trunc("signup_date", "month").alias("cohort_month"))
    keys = ["referral_source", "cohort_month"]
    months = members.where(F.col("cohort_month") <= last).groupBy(keys).agg(F.count(F.lit(1)).alias("accounts"))
    months = months.withColumn("month", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))))
    first = F.greatest(F.trunc("start_date", "month"), "cohort_month")
    final = F.least(last, F.coalesce(F.add_months(F.trunc("end_date", "month"), -1), last))
    active = subscriptions.join(members, "account_id").withColumn("first", first).withColumn("final", final).where("first <= final")
    active = active.select(*keys, "account_id", F.coalesce(nan_to_null("mrr_amount"), F.lit(0.0)).alias("mrr"),
                           F.explode(F.sequence("first", "final", F.expr("interval 1 month"))).alias("month"))
    per_account = active.groupBy(*keys, "month", "account_id").agg(F.sum("mrr").alias("mrr"), F.max(F.col("mrr") > 0).alias("pays"))
    revenue = per_account.groupBy(*keys, "month").agg(F.count_if("pays").alias("paying_accounts"), F.sum("mrr").alias("mrr"))
    return months.join(revenue, [*keys, "month"], "left").select(
        *keys, "month", "accounts", F.coalesce("paying_accounts", F.lit(0)).alias("paying_accounts"),
        F.coalesce("mrr", F.lit(0.0)).alias("mrr"))


def _snapshots_between(first: Column, last: Column, dates: Sequence[dt.date]) -> Column:
    """The dates from ``first`` to ``last``, one row each."""
    return F.explode(F.filter(F.array(*map(F.lit, dates)), lambda d: (d >= first) & (d <= last)))


def account_snapshots(tables: dict[str, DataFrame], dates: Sequence[dt.date], known_until: dt.date) -> DataFrame:
    """Every customer as it stood on each of ``dates``, and whether it left in the next 90 days.

    Only accounts that had signed up and not yet churned are listed; those with an unreadable
    date are left out. Nothing dated after a snapshot changes it but ``churned_next_90d``,
    which is null while ``known_until`` doesn't cover the 90 days. Each event is dealt to the
    few snapshots whose window holds it, summed per day first.
    """
    days = lambda column, n: F.date_add(column, n)
    end = F.lit(max(dates))
    left = churn_dates(tables["churn_events"]).withColumn("left", F.lit(True))
    people = tables["accounts"].where("signup_date is not null").select("account_id", "signup_date")
    people = people.join(left, "account_id", "left").where("left is null or churn_date is not null")
    people = people.withColumn("snapshot_date", _snapshots_between(F.col("signup_date"), F.coalesce(days("churn_date", -1), end), dates))

    subs = tables["subscriptions"].where("account_id is not null")
    running = subs.select("account_id", nan_to_null("mrr_amount").alias("mrr"), _snapshots_between(
        F.col("start_date"), F.coalesce(days("end_date", -1), end), dates).alias("snapshot_date"))
    running = running.groupBy("account_id", "snapshot_date").agg(F.count(F.lit(1)).alias("active_subscriptions"), F.sum("mrr").alias("mrr"))

    daily = tables["feature_usage"].where("subscription_id is not null").groupBy("subscription_id", "usage_date").agg(
        F.sum("usage_count").alias("uses"), F.sum("error_count").alias("errors"))
    daily = daily.join(subs.select("subscription_id", "account_id", "start_date"), "subscription_id")
    recent = F.datediff("snapshot_date", "usage_date") < 90
    used = daily.select("*", _snapshots_between(F.greatest("usage_date", "start_date"), days("usage_date", 179), dates).alias("snapshot_date"))
    used = used.groupBy("account_id", "snapshot_date").agg(
        F.sum(F.when(recent, F.col("uses"))).alias("usage_90d"), F.sum(F.when(~recent, F.col("uses"))).alias("usage_prior_90d"),
        F.sum(F.when(recent, F.col("errors"))).alias("errors_90d"))

    asked = F.col("submitted_at").cast("date")
    tickets = tables["support_tickets"].where("account_id is not null").select(
        "account_id", _snapshots_between(asked, days(asked, 89), dates).alias("snapshot_date"))
    tickets = tickets.groupBy("account_id", "snapshot_date").agg(F.count(F.lit(1)).alias("tickets_90d"))

    for part in (running, used, tickets):
        people = people.join(part, ["account_id", "snapshot_date"], "left")
    leaves = F.coalesce(F.col("churn_date") <= days("snapshot_date", 90), F.lit(False)).cast("int")
    counts = ["usage_90d", "usage_prior_90d", "errors_90d", "tickets_90d"]
    return people.select(
        "snapshot_date", "account_id", F.datediff("snapshot_date", "signup_date").alias("days_since_signup"),
        F.coalesce("active_subscriptions", F.lit(0)).alias("active_subscriptions"), F.coalesce("mrr", F.lit(0.0)).alias("mrr"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.when(days("snapshot_date", 90) <= F.lit(known_until), leaves).alias("churned_next_90d"))


def support_workload(tickets: DataFrame, ahead: int = 3, months: int = 12) -> DataFrame:
    """Tickets per priority and month: the last ``ahead`` months with what would have been forecast, and the next ones.

    A forecast goes on along the straight line through the ``months`` months before it starts,
    or as many as there are; what arrived later never enters it.
    """
    monthly = tickets.groupBy("priority", F.trunc("submitted_at", "month").alias("month")).agg(F.count(F.lit(1)).alias("tickets"))
    monthly = monthly.checkpoint()  # one row for each priority and month
    first, latest = monthly.agg(F.min("month"), F.max("month")).first()
    step = lambda n: F.add_months(F.lit(latest).cast("date"), n)
    starts = monthly.select("priority").distinct().withColumn("start", F.explode(F.array(step(1 - ahead), step(1))))
    # Months without tickets of a priority count as none.
    known = starts.withColumn("age", F.explode(F.sequence(F.lit(-months), F.lit(-1)))).withColumn("month", F.add_months("start", F.col("age")))
    known = known.where(F.col("month") >= F.lit(first)).join(monthly, ["priority", "month"], "left")
    n = F.coalesce("tickets", F.lit(0)).cast("double")
    lines = known.groupBy("priority", "start").agg(F.avg(n).alias("mean"), F.avg("age").alias("middle"), F.regr_slope(n, F.col("age")).alias("slope"))
    rows = starts.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(ahead - 1)))).join(lines, ["priority", "start"], "left")
    line = F.col("mean") + F.coalesce("slope", F.lit(0.0)) * (F.col("ahead") - F.col("middle"))
    rows = rows.select("priority", F.add_months("start", F.col("ahead")).alias("month"), F.greatest(F.lit(0.0), F.coalesce(line, F.lit(0.0))).alias("forecast"))
    return rows.join(monthly, ["priority", "month"], "left").select(
        "priority", "month", F.when(F.col("month") <= step(0), F.coalesce("tickets", F.lit(0))).alias("tickets"), "forecast")
