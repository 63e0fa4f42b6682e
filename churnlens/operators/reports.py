"""Dashboard reports over the account master.

Each function takes the master (optionally with a ``churn_risk_score`` column)
and returns a small DataFrame. Breakdowns are hash aggregations with map-side
partial aggregation; top-k lists use distributed top-k (per-partition top-k,
then a merge), so no full sort and no single-task group ever holds the data.
Text values are compared exactly: case and spaces matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import (
    nan_to_null,
    risk_segment,
    salted_hash,
    segment_frame,
    status_label,
)

SCORE = "churn_risk_score"


# ---------------------------------------------------------------- selection

def filter_options(master: DataFrame) -> DataFrame:
    """The industries and plan tiers a user can select, as (dimension, value)."""
    return (master.unpivot([], ["industry", "plan_tier"], "dimension", "value")
            .distinct().orderBy("dimension", "value"))


def filter_accounts(master: DataFrame, industries: Sequence[str] | None = None,
                    plan_tiers: Sequence[str] | None = None) -> DataFrame:
    """Accounts whose industry AND plan tier are in the chosen lists.

    ``None`` keeps every value; an empty list keeps nothing. The predicate is a
    plain ``IN`` list, so it is pushed down to a stored master's Parquet scan.
    """
    cond = F.lit(True)
    for column, values in (("industry", industries), ("plan_tier", plan_tiers)):
        if values is None:
            continue
        values = list(values)
        cond = cond & (F.col(column).isin(values) if values else F.lit(False))
    return master.where(cond)


def high_risk_cohort(scored: DataFrame, threshold: float = 0.6,
                     extra: Sequence[str] = ()) -> DataFrame:
    """Accounts scored strictly above ``threshold``; a null or NaN score is out.

    Keeps the account, its score, label and ``avg_mrr``, plus any ``extra`` columns.
    """
    return (scored.where(nan_to_null(SCORE) > F.lit(threshold))
            .select("account_id", nan_to_null(SCORE).alias(SCORE), "churned", "avg_mrr",
                    *extra))


# ---------------------------------------------------------------- headline numbers

def kpis(master: DataFrame) -> DataFrame:
    """Accounts, churn rate in percent and the unweighted mean of ``avg_mrr``.

    An empty selection gives 0 accounts and null rate and revenue.
    """
    return master.agg(F.count(F.lit(1)).alias("total_accounts"),
                      (F.avg("churned") * 100.0).alias("churn_rate_pct"),
                      F.avg("avg_mrr").alias("avg_mrr"))


def kpi_grid(master: DataFrame, by: Sequence[str] = ("industry", "plan_tier")) -> DataFrame:
    """The headline numbers for every combination of the ``by`` columns."""
    return (master.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("accounts"),
                 (F.avg("churned") * 100.0).alias("churn_rate_pct"),
                 F.avg("avg_mrr").alias("avg_mrr"))
            .orderBy(*by))


def status_counts(master: DataFrame) -> DataFrame:
    """Accounts per status, largest first; a status with no accounts has no row."""
    return (master.groupBy("churned").agg(F.count(F.lit(1)).alias("accounts"))
            .select(status_label("churned").alias("status"), "accounts")
            .orderBy(F.desc("accounts"), "status"))


def _by_status(master: DataFrame, column: str, name: str) -> DataFrame:
    return (master.groupBy("churned").agg(F.avg(column).alias(name))
            .select(status_label("churned").alias("status"), name)
            .orderBy("status"))


def usage_by_status(master: DataFrame) -> DataFrame:
    """Mean ``total_usage`` of active and of churned accounts."""
    return _by_status(master, "total_usage", "avg_total_usage")


def tickets_by_status(master: DataFrame) -> DataFrame:
    """Mean ``total_tickets`` of active and of churned accounts."""
    return _by_status(master, "total_tickets", "avg_total_tickets")


def churn_by_industry(master: DataFrame) -> DataFrame:
    """Churn rate (a fraction) per industry, highest first."""
    return (master.groupBy("industry").agg(F.avg("churned").alias("churn_rate"))
            .orderBy(F.desc("churn_rate"), "industry"))


def churn_by_plan_tier(master: DataFrame) -> DataFrame:
    """Accounts and churn rate (a fraction) per first plan tier, highest rate first."""
    return (master.groupBy("plan_tier")
            .agg(F.count(F.lit(1)).alias("accounts"), F.avg("churned").alias("churn_rate"))
            .orderBy(F.desc("churn_rate"), "plan_tier"))


# ---------------------------------------------------------------- risk lists

def top_risk(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest scores, ties broken by ``account_id``; churned accounts included.

    Planned as a distributed top-k (``TakeOrderedAndProject``); ranks are then
    numbered over those ``k`` rows only.
    """
    top = (scored.select("account_id", "account_name", "industry", "plan_tier",
                         nan_to_null(SCORE).alias(SCORE))
           .orderBy(F.desc_nulls_last(SCORE), "account_id").limit(k))
    order = Window.orderBy(F.desc_nulls_last(SCORE), "account_id")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "account_id",
                      "account_name", "industry", "plan_tier", SCORE)


def top_risk_by_group(scored: DataFrame, group: str = "industry", k: int = 10,
                      salt_buckets: int = 64) -> DataFrame:
    """The ``k`` highest scores within each value of ``group``, ranked from 1.

    One group may hold a large share of all accounts, so the top-k runs in two
    rounds: first within (group, salt) slices, where the salt is a hash of the
    account id spread over ``salt_buckets`` values, then within the group over
    at most ``k * salt_buckets`` survivors. The result is exact.
    """
    base = scored.select(group, "account_id", "account_name", "plan_tier",
                         nan_to_null(SCORE).alias(SCORE))
    order = [F.desc_nulls_last(SCORE), F.col("account_id")]
    salted = base.withColumn("_salt", salted_hash("topk", 0, "account_id") % salt_buckets)
    first = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(group, "_salt").orderBy(*order)))
        .where(F.col("_r") <= k).drop("_r", "_salt"))
    ranked = first.withColumn("rank", F.row_number().over(
        Window.partitionBy(group).orderBy(*order)).cast("int"))
    return (ranked.where(F.col("rank") <= k)
            .select(group, "rank", "account_id", "account_name", "plan_tier", SCORE))


# ---------------------------------------------------------------- score distribution

def score_bins(score, bins: int = 20):
    """Equal-width bin (1..bins) of a score in [0, 1]; null outside [0, 1].

    Bin b holds (b-1)/bins <= s < b/bins and the last bin also s = 1. The
    candidate bin from ``floor(s * bins)`` is corrected against the same bounds
    the report prints, so a score on an edge lands exactly as the bounds say.
    """
    s = nan_to_null(score)
    b = F.floor(s * bins).cast("int") + 1
    lower = (b - 1).cast("double") / bins
    upper = b.cast("double") / bins
    fixed = F.when(s < lower, b - 1).when(s >= upper, b + 1).otherwise(b)
    return F.when((s >= 0) & (s <= 1), F.least(fixed, F.lit(bins)))


def _bin_frame(spark, bins: int) -> DataFrame:
    return spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        ((F.col("id") - 1).cast("double") / bins).alias("lower"),
        (F.col("id").cast("double") / bins).alias("upper"))


def risk_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Accounts per equal-width score bin over [0, 1]; empty bins show 0.

    Null scores and scores outside [0, 1] count in no bin.
    """
    counts = (scored.select(score_bins(SCORE, bins).alias("bin")).where(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias("accounts")))
    return (_bin_frame(scored.sparkSession, bins).join(counts, "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce("accounts", F.lit(0).cast("bigint")).alias("accounts"))
            .orderBy("bin"))


def score_calibration(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Per score bin: accounts, mean score and observed churn rate (null when empty)."""
    stats = (scored.select(score_bins(SCORE, bins).alias("bin"),
                           nan_to_null(SCORE).alias("s"), "churned")
             .where(F.col("bin").isNotNull())
             .groupBy("bin").agg(F.count(F.lit(1)).alias("accounts"),
                                 F.avg("s").alias("mean_score"),
                                 F.avg("churned").alias("churn_rate")))
    return (_bin_frame(scored.sparkSession, bins).join(stats, "bin", "left")
            .select("bin", F.coalesce("accounts", F.lit(0).cast("bigint")).alias("accounts"),
                    "mean_score", "churn_rate")
            .orderBy("bin"))


def risk_segment_assignment(scored: DataFrame) -> DataFrame:
    """Every account with its score and Low / Medium / High risk segment."""
    return scored.select("account_id", nan_to_null(SCORE).alias(SCORE),
                         risk_segment(SCORE).alias("risk_segment"))


def _segment_stats(scored: DataFrame) -> DataFrame:
    return (scored.select(risk_segment(SCORE).alias("risk_segment"), "churned")
            .where(F.col("risk_segment").isNotNull())
            .groupBy("risk_segment")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("churned") == 1).alias("churned_accounts")))


def risk_segment_counts(scored: DataFrame) -> DataFrame:
    """Accounts per risk segment, all three segments listed, largest first."""
    dim = segment_frame(scored.sparkSession)
    return (dim.join(_segment_stats(scored), "risk_segment", "left")
            .select("risk_segment",
                    F.coalesce("accounts", F.lit(0).cast("bigint")).alias("accounts"),
                    "segment_order")
            .orderBy(F.desc("accounts"), "segment_order").drop("segment_order"))


def risk_segment_churn(scored: DataFrame) -> DataFrame:
    """Observed churn per risk segment: accounts, churned accounts and their rate."""
    dim = segment_frame(scored.sparkSession)
    zero = F.lit(0).cast("bigint")
    return (dim.join(_segment_stats(scored), "risk_segment", "left")
            .select("risk_segment", F.coalesce("accounts", zero).alias("accounts"),
                    F.coalesce("churned_accounts", zero).alias("churned_accounts"),
                    F.try_divide(F.col("churned_accounts").cast("double"),
                                 F.col("accounts")).alias("churn_rate"),
                    "segment_order")
            .orderBy("segment_order").drop("segment_order"))
