"""Distinct active accounts for any span of months and any segments, from stored monthly sketches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the sketch size. Counts are off by about 0.8 % (one standard deviation), small ones less.
SKETCH_SIZE = 14

SEGMENT = ("industry", "plan_tier")


def monthly_activity(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame) -> DataFrame:
    """(industry, plan_tier, month, accounts): a sketch of the accounts of each segment that used the product in each month.

    Usage is reduced to months per subscription before it meets the accounts. Sketches of several months or
    segments can be merged without counting an account twice.
    """
    months = usage.where("subscription_id is not null").select("subscription_id", F.trunc("usage_date", "month").alias("month")).distinct()
    text = lambda name: F.coalesce(name, F.lit("0")).alias(name)
    owners = subscriptions.where("account_id is not null").select("subscription_id", "account_id").join(
        accounts.select("account_id", *map(text, SEGMENT)), "account_id")
    seen = months.join(owners, "subscription_id")
    return seen.groupBy(*SEGMENT, "month").agg(F.hll_sketch_agg("account_id", SKETCH_SIZE).alias("accounts"))


def active_accounts(activity: DataFrame, first: dt.date, last: dt.date, lengths: Sequence[int] = (1, 3, 12), by: Sequence[str] = SEGMENT) -> DataFrame:
    """Accounts active in the spans of so many months that end with each month from ``first`` to ``last``.

    ``activity`` is what :func:`monthly_activity` returns; ``by`` names the segments to keep apart,
    none for all accounts together.
    """
    spans = F.explode(F.array(*map(F.lit, lengths))).alias("months")
    ahead = activity.select("*", spans).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("months") - 1)))
    spans = ahead.withColumn("month", F.add_months("month", F.col("ahead"))).where(F.col("month").between(F.lit(first), F.lit(last)))
    count = F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double")
    return spans.groupBy(*by, "month", "months").agg(count.alias("active_accounts"))
