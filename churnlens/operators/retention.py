"""How long customers stay, and what their usage did before they left.

Usage is reduced to days or months per subscription or account first. What is then ordered by time has at most
one row for each day or month of the calendar, however many events a subscription has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.history import churn_dates


def time_to_churn_curves(accounts: DataFrame, churn_events: DataFrame, until: dt.date) -> DataFrame:
    """The share of customers that stay for at least so many days, per first plan and referral channel.

    Accounts that hadn't left by ``until`` count as at risk up to then and not as staying for ever
    (the Kaplan-Meier estimate). Accounts with an unreadable signup or churn date are left out.
    """
    text = lambda name: F.coalesce(name, F.lit("0")).alias(name)
    keys = ["plan_tier", "referral_source"]
    first = churn_dates(churn_events).withColumn("has_events", F.lit(True))
    known = accounts.select("account_id", "signup_date", *map(text, keys)).join(first, "account_id", "left")
    known = known.where("signup_date is not null and (has_events is null or churn_date is not null)")
    left = F.coalesce(F.col("churn_date") <= F.lit(until), F.lit(False))
    days = F.datediff(F.when(left, F.col("churn_date")).otherwise(F.lit(until)), "signup_date")
    ends = known.select(*keys, days.alias("days"), left.cast("long").alias("left")).where("days >= 0")
    daily = ends.groupBy(*keys, "days").agg(F.count(F.lit(1)).alias("ended"), F.sum("left").alias("churned"))
    by_days = Window.partitionBy(keys).orderBy("days")
    at_risk = F.sum("ended").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    steps = daily.withColumn("at_risk", at_risk).where("churned > 0")
    staying = F.product(1 - F.col("churned") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return steps.select(*keys, "days", "at_risk", "churned", staying.alias("staying"))


def usage_breaks(subscriptions: DataFrame, usage: DataFrame, churn_events: DataFrame, until: dt.date, longer_than: int = 30) -> DataFrame:
    """Pauses of more than ``longer_than`` days in each subscription's usage, and how soon the account left afterwards.

    The time from the last use to the end of the subscription, or to ``until`` if it goes on, counts as well.
    """
    used = usage.where("subscription_id is not null").groupBy("subscription_id").agg(F.sort_array(F.collect_set("usage_date")).alias("used"))
    left = churn_events.where("churn_date is not null").groupBy("account_id").agg(F.collect_set("churn_date").alias("left"))
    owned = subscriptions.select("subscription_id", "account_id", "end_date").join(left, "account_id", "left")
    ends = F.transform("used", lambda day, i: F.struct(day.alias("last_use_date"), F.get("used", i + 1).alias("next_use_date")))
    stretches = used.join(owned, "subscription_id").select("subscription_id", "account_id", "end_date", "left", F.inline(ends))
    days = F.datediff(F.coalesce("next_use_date", "end_date", F.lit(until)), "last_use_date")
    next_churn = F.array_min(F.filter("left", lambda d: d >= F.col("last_use_date")))
    return stretches.withColumn("days", days).where(F.col("days") > longer_than).select(
        "subscription_id", "last_use_date", "account_id", "next_use_date", "days", F.datediff(next_churn, "last_use_date").alias("days_to_churn"))


def usage_shift_month(subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """The month from which each account's monthly usage differed most from before.

    Of all ways to split the months into an earlier and a later part, the one is taken whose parts vary least
    around their own means; ``explained`` is the share of the variance that the split removes. Months
    without usage count as 0. Accounts whose months are all equal have no row.
    """
    monthly = usage.where("subscription_id is not null").groupBy("subscription_id", F.trunc("usage_date", "month").alias("month")).agg(
        F.coalesce(F.sum("usage_count"), F.lit(0)).alias("uses"))
    owned = subscriptions.where("account_id is not null").select("subscription_id", "account_id")
    monthly = monthly.join(owned, "subscription_id").groupBy("account_id", "month").agg(F.sum("uses").alias("uses"))
    whole = monthly.groupBy("account_id").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.sum("uses").alias("total"), F.sum(F.col("uses").cast("decimal(38,0)") * F.col("uses")).cast("decimal(38,0)").alias("squares"))
    months = lambda a, b: F.months_between(a, b).cast("int")
    whole = whole.where("first < last").withColumn("n", months("last", "first") + 1)
    months_of = whole.select("*", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    series = months_of.join(monthly, ["account_id", "month"], "left")
    by_month = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    splits = series.withColumn("before", F.sum(F.coalesce("uses", F.lit(0))).over(by_month)).where("month > first").withColumn("k", months("month", "first"))
    # Whole numbers keep the sums exact: n * k * (n - k) times the squared differences within the parts.
    exact = lambda text: F.expr(text).cast("decimal(38,0)")
    splits = splits.withColumn("spread", exact("n * squares - cast(total as decimal(38,0)) * total")).withColumn("apart", exact("cast(n * before - k * total as decimal(38,0))"))
    within = exact("spread * (k * (n - k)) - apart * apart").cast("double") / F.expr("double(n) * k * (n - k)")
    splits = splits.where("spread > 0").withColumn("within", within)
    least = F.min("within").over(Window.partitionBy("account_id"))
    best = splits.withColumn("least", least).where(F.col("within") <= F.col("least") * (1 + 1e-9)).groupBy("account_id").agg(F.min(
        F.struct("month", "before", "k", "n", "total", "least", "spread")).alias("s"))
    return best.select(
        "account_id", F.col("s.month").alias("shift_month"), F.expr("s.before / double(s.k)").alias("mean_before"),
        F.expr("(s.total - s.before) / double(s.n - s.k)").alias("mean_after"), F.expr("1 - s.least / (double(s.spread) / s.n)").alias("explained"))
