"""What customers had at a point in time: the state behind each support ticket, and monthly recurring revenue.

A subscription runs from its start date until the day before its end date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import nan_to_null


def _months(first: Column, last: Column) -> Column:
    """One row for the first day of each month from ``first`` to ``last``; none if they are in the wrong order."""
    first, last = F.trunc(first, "month"), F.trunc(last, "month")
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))))


def ticket_account_state(tickets: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each ticket with the plan, seats, revenue and number of its account's subscriptions on the day it was opened.

    The plan is that of the subscription started last, or of the smallest id among several. Tickets
    whose account had none stay, with zeros and a null plan. Later subscriptions change nothing.

    Subscriptions are cut at month ends. Whole months are summed per account and month, and only the at most
    two broken months of each subscription meet the single days with tickets. So a large account
    is spread over as many tasks as it has months and days, and none of its tickets meets all its subscriptions.
    """
    day = F.col("submitted_at").cast("date")
    asked = tickets.select("ticket_id", "account_id", "submitted_at", "priority", day.alias("day"))
    earliest, latest = asked.agg(F.min("day"), F.max("day")).first()
    earliest, latest = (F.lit(d).cast("date") for d in (earliest, latest))

    running = subscriptions.where("account_id is not null and start_date is not null").select(
        "account_id", "start_date", "end_date", F.lit(1).alias("active_subscriptions"), F.coalesce("seats", F.lit(0)).alias("seats"),
        F.coalesce(nan_to_null("mrr_amount"), F.lit(0.0)).alias("mrr"),
        # The smallest belongs to the latest start.
        F.struct((-F.unix_date("start_date")).alias("order"), "subscription_id", "plan_tier").alias("latest"))
    last = F.least(latest, F.coalesce(F.date_add("end_date", -1), latest))
    parts = running.select("*", _months(F.greatest("start_date", earliest), last).alias("month"))
    whole = (F.col("start_date") <= F.col("month")) & F.coalesce(F.col("end_date") > F.last_day("month"), F.lit(True))
    totals = [F.sum("active_subscriptions").alias("active_subscriptions"), F.sum("seats").alias("seats"), F.sum("mrr").alias("mrr"), F.min("latest").alias("latest")]

    days = asked.where("account_id is not null").select("account_id", "day", F.trunc("day", "month").alias("month")).distinct()
    on_day = (F.col("start_date") <= F.col("day")) & F.coalesce(F.col("end_date") > F.col("day"), F.lit(True))
    broken = days.join(parts.where(~whole), ["account_id", "month"]).where(on_day)
    monthly = days.join(parts.where(whole).groupBy("account_id", "month").agg(*totals), ["account_id", "month"])
    columns = ["account_id", "day", "active_subscriptions", "seats", "mrr", "latest"]
    state = broken.select(columns).union(monthly.select(columns)).groupBy("account_id", "day").agg(*totals)
    zero = lambda name, value: F.coalesce(name, F.lit(value)).alias(name)
    return asked.join(state, ["account_id", "day"], "left").select(
        "ticket_id", "account_id", "submitted_at", "priority", F.col("latest.plan_tier").alias("plan_tier"),
        zero("active_subscriptions", 0), zero("seats", 0), zero("mrr", 0.0))


def mrr_movements(subscriptions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How recurring revenue changed in each month from ``first`` to ``last``, split by cause.

    An account's revenue in a month is that of its subscriptions that run on the month's last day. It
    is new in the account's first month with revenue, returned after months without, else expanded or
    contracted; what an account no longer pays at all is lost.
    """
    amount = F.greatest(F.coalesce(nan_to_null("mrr_amount"), F.lit(0.0)), F.lit(0.0))
    paying = subscriptions.where("account_id is not null").select("account_id", "start_date", "end_date", amount.alias("mrr")).where("mrr > 0")
    # It runs on the last day of a month if it ends in a later month or not at all.
    final = F.least(F.lit(last), F.coalesce(F.add_months(F.trunc("end_date", "month"), -1), F.lit(last)))
    monthly = paying.select("account_id", "mrr", _months(F.col("start_date"), final).alias("month"))
    monthly = monthly.groupBy("account_id", "month").agg(F.sum("mrr").alias("mrr"))
    own = Window.partitionBy("account_id").orderBy("month")  # one row for each month at most
    before, next_month = F.add_months("month", -1), F.add_months("month", 1)
    steps = monthly.select(
        "month", "mrr", F.lag("month").over(own).alias("previous"), F.lag("mrr").over(own).alias("was"),
        F.coalesce(F.lead("month").over(own) == next_month, F.lit(False)).alias("stays"))
    zero, mrr, change = F.lit(0.0), F.col("mrr"), F.col("mrr") - F.col("was")
    kept = F.coalesce(F.col("previous") == before, F.lit(False))
    now = F.struct(
        F.col("month"), zero.alias("opening_mrr"), F.when(F.col("previous").isNull(), mrr).otherwise(zero).alias("new_mrr"),
        F.when(F.col("previous").isNotNull() & ~kept, mrr).otherwise(zero).alias("returned_mrr"),
        F.when(kept & (change > 0), change).otherwise(zero).alias("expansion_mrr"),
        F.when(kept & (change < 0), -change).otherwise(zero).alias("contraction_mrr"), zero.alias("lost_mrr"), mrr.alias("closing_mrr"))
    later = F.struct(
        next_month.alias("month"), mrr.alias("opening_mrr"), zero.alias("new_mrr"), zero.alias("returned_mrr"), zero.alias("expansion_mrr"),
        zero.alias("contraction_mrr"), F.when(F.col("stays"), zero).otherwise(mrr).alias("lost_mrr"), zero.alias("closing_mrr"))
    moved = steps.select(F.inline(F.array(now, later)))
    sums = [c for c in moved.columns if c != "month"]
    moved = moved.groupBy("month").agg(*[F.sum(c).alias(c) for c in sums])
    months = subscriptions.sparkSession.range(1).select(_months(F.lit(first), F.lit(last)).alias("month"))
    return months.join(moved, "month", "left").select("month", *[F.coalesce(c, zero).alias(c) for c in sums])
