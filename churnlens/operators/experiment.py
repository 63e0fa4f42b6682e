"""Retention campaign what-if on the high-risk cohort.

The estimate applies an assumed effect to past labels: treated accounts churn
``factor`` times as often, as an expected value, not a random redraw. It
measures nothing and runs no significance test. Arms come from a salted MD5 of
the account id, so they are repeatable and do not depend on row order or
partitioning.

Every number of one request comes from a single aggregation over the cohort
with grouping sets (per arm, and the whole cohort), so the cohort is scanned
once; the few resulting rows are then combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import salted_hash

CONTROL, TREATMENT = "Control", "Treatment"
MIN_COHORT = 21          # the what-if needs more than 20 accounts
TREATMENT_FACTOR = 0.8   # treated accounts churn 20% less
ARM_SEED = 42


def cohort_guard(cohort: DataFrame, min_size: int = MIN_COHORT) -> DataFrame:
    """One row: the cohort's size and whether it is large enough (>= ``min_size``)."""
    return cohort.agg(F.count(F.lit(1)).alias("cohort_size")).select(
        "cohort_size", (F.col("cohort_size") >= min_size).alias("eligible"))


def assign_arms(cohort: DataFrame, seed: int = ARM_SEED) -> DataFrame:
    """Add ``group``: Control when the hash of ``'ab:<seed>:<account_id>'`` is below 2**31."""
    arm = F.when(salted_hash("ab", seed, "account_id") < F.lit(2 ** 31), F.lit(CONTROL)) \
        .otherwise(F.lit(TREATMENT))
    return cohort.withColumn("group", arm)


def simulated_churn(arms: DataFrame, factor: float = TREATMENT_FACTOR) -> DataFrame:
    """Add ``simulated_churn``: ``churned``, times ``factor`` in the Treatment arm."""
    churned = F.col("churned").cast("double")
    return arms.withColumn(
        "simulated_churn",
        F.when(F.col("group") == TREATMENT, churned * factor).otherwise(churned))


def _what_if_stats(simulated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per arm and per whole cohort (within ``by``), in one aggregation.

    Returns one row per non-empty arm with arm_size, churn_rate, cohort_size,
    control_rate, treatment_rate and cohort_mrr.
    """
    by = list(by)
    x = F.col("simulated_churn")
    stats = simulated.groupingSets(
        [[*by, "group"], by], *by, "group"
    ).agg(F.count(F.lit(1)).alias("n"),
          F.avg(x).alias("rate"),
          F.avg(F.when(F.col("group") == CONTROL, x)).alias("control_rate"),
          F.avg(F.when(F.col("group") == TREATMENT, x)).alias("treatment_rate"),
          F.avg("avg_mrr").alias("mrr"),
          F.grouping("group").alias("is_total"))
    # At most three rows per `by` value: two arms and their total.
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    total = F.col("is_total") == 1
    return (stats
            .withColumn("cohort_size", F.max(F.when(total, F.col("n"))).over(w))
            .withColumn("control_rate", F.max(F.when(total, F.col("control_rate"))).over(w))
            .withColumn("treatment_rate",
                        F.max(F.when(total, F.col("treatment_rate"))).over(w))
            .withColumn("cohort_mrr", F.max(F.when(total, F.col("mrr"))).over(w))
            .where(~total)
            .select(*by, "group", F.col("n").alias("arm_size"),
                    F.col("rate").alias("churn_rate"), "cohort_size", "control_rate",
                    "treatment_rate", "cohort_mrr"))


def retention_what_if(cohort: DataFrame, seed: int = ARM_SEED,
                      factor: float = TREATMENT_FACTOR, min_size: int = MIN_COHORT,
                      by: Sequence[str] = ()) -> DataFrame:
    """The what-if per arm: arm size and churn rate, with the cohort's uplift and
    revenue saved repeated on each arm row.

    ``uplift`` is the Control rate minus the Treatment rate (null when an arm is
    empty; may be negative). ``revenue_saved`` is uplift times the cohort size
    times the cohort's mean ``avg_mrr``. A cohort smaller than ``min_size`` gives
    no rows. With ``by`` (for example ``["industry"]``) the what-if runs
    separately within each value, as a user choosing one value at a time would.
    """
    stats = _what_if_stats(simulated_churn(assign_arms(cohort, seed), factor), by)
    uplift = F.col("control_rate") - F.col("treatment_rate")
    return (stats.where(F.col("cohort_size") >= min_size)
            .select(*by, "group", "arm_size", "churn_rate", "cohort_size",
                    uplift.alias("uplift"),
                    (uplift * F.col("cohort_size") * F.col("cohort_mrr")).alias("revenue_saved"))
            .orderBy(*by, "group"))


def arm_churn_rates(cohort: DataFrame, seed: int = ARM_SEED, factor: float = TREATMENT_FACTOR,
                    min_size: int = MIN_COHORT) -> DataFrame:
    """Mean simulated churn per non-empty arm; no rows for a too-small cohort."""
    return retention_what_if(cohort, seed, factor, min_size).select("group", "churn_rate")


def campaign_uplift(cohort: DataFrame, seed: int = ARM_SEED, factor: float = TREATMENT_FACTOR,
                    min_size: int = MIN_COHORT) -> DataFrame:
    """One row: uplift and revenue saved; no rows for a too-small cohort."""
    x = F.col("simulated_churn")
    uplift = (F.avg(F.when(F.col("group") == CONTROL, x))
              - F.avg(F.when(F.col("group") == TREATMENT, x)))
    return (simulated_churn(assign_arms(cohort, seed), factor)
            .agg(uplift.alias("uplift"), F.count(F.lit(1)).alias("n"),
                 F.avg("avg_mrr").alias("mrr"))
            .where(F.col("n") >= min_size)
            .select("uplift", (F.col("uplift") * F.col("n") * F.col("mrr")).alias("revenue_saved")))
