"""Orders of feature use that set customers who leave apart from those who stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.history import churn_dates


def recent_features(accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, churn_events: DataFrame, until: dt.date, days: int = 90) -> DataFrame:
    """(account_id, left, feature, used): the sorted days on which each account used each feature in the ``days`` days before it left.

    For accounts that never left, these are the days up to ``until``. Accounts with an unreadable churn date
    are left out, as are those without any such use.
    """
    left = churn_dates(churn_events).withColumn("left", F.lit(True))
    people = accounts.select("account_id").join(left, "account_id", "left").where("left is null or churn_date is not null")
    people = people.select("account_id", F.coalesce("left", F.lit(False)).alias("left"), F.coalesce("churn_date", F.lit(until)).alias("end"))
    owned = subscriptions.select("subscription_id", "account_id").join(people, "account_id")
    daily = usage.where("subscription_id is not null").select("subscription_id", "feature_name", "usage_date").distinct()
    seen = daily.join(owned, "subscription_id").where((F.col("usage_date") <= F.col("end")) & (F.datediff("end", "usage_date") < days))
    return seen.groupBy("account_id", "left", F.col("feature_name").alias("feature")).agg(F.sort_array(F.collect_set("usage_date")).alias("used"))


def sequences_before_churn(features: DataFrame, share: float = 0.05) -> DataFrame:
    """Sequences of two or three features that at least ``share`` of the leavers used in that order, each on a later day.

    ``features`` is what :func:`recent_features` returns. A sequence can only be common if each part of it
    is, so accounts are searched for triples only where their pairs are common among the leavers, and for
    pairs only of common features. (sequence, leavers, leaver_share, stayer_share)
    """
    features = features.checkpoint()
    people = features.select("account_id", "left").distinct()
    leavers, stayers = people.agg(F.count_if("left"), F.count_if(~F.col("left"))).first()
    common = F.count_if("left") / F.lit(max(leavers, 1)) >= share

    def named(prefix: str) -> DataFrame:
        day = F.col("used")
        return single.select("account_id", "left", F.col("feature").alias(prefix), F.get(day, F.lit(0)).alias(f"{prefix}_first"),
                             F.get(day, F.size(day) - 1).alias(f"{prefix}_last"), day.alias(f"{prefix}_days"))

    single = features.join(features.groupBy("feature").agg(common.alias("common")).where("common").select("feature"), "feature")
    a, b, c = (named(p) for p in "abc")
    pairs = a.join(b.drop("left"), "account_id").where("a_first < b_last")
    count = [F.count_if("left").alias("leavers"), F.count_if(~F.col("left")).alias("stayers")]
    found = pairs.groupBy("a", "b").agg(*count).where(F.col("leavers") / F.lit(max(leavers, 1)) >= share).checkpoint()
    known = pairs.join(found.select("a", "b"), ["a", "b"])
    triples = known.join(c.drop("left"), "account_id").where("exists(b_days, d -> d > a_first and d < c_last)")
    for ends in (("b", "c"), ("a", "c")):
        triples = triples.join(found.select(F.col("a").alias(ends[0]), F.col("b").alias(ends[1])), list(ends), "left_semi")
    longer = triples.groupBy("a", "b", "c").agg(*count).where(F.col("leavers") / F.lit(max(leavers, 1)) >= share)
    every = found.select(F.array("a", "b").alias("sequence"), "leavers", "stayers").union(longer.select(F.array("a", "b", "c"), "leavers", "stayers"))
    return every.select("sequence", "leavers", (F.col("leavers") / F.lit(leavers)).alias("leaver_share"),
                        (F.col("stayers") / F.lit(stayers or None)).cast("double").alias("stayer_share"))
