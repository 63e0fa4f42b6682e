"""Score quality: ROC AUC (exact and approximate) and score quantiles.

All three run as distributed jobs; only scalars (an AUC, counts, a bounded
list of bucket edges) reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import nan_to_null

AUC_SCHEMA = "auc double, positives bigint, negatives bigint"


def _labelled(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.select(nan_to_null(score).alias("score"),
                     F.col(label).cast("double").alias("label")).where(
        F.col("score").isNotNull() & F.col("label").isNotNull())


def class_counts(df: DataFrame, label: str = "churned") -> tuple[int, int]:
    """(positives, negatives) of a 0/1 label."""
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"),
                 F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row["p"]), int(row["n"])


def exact_auc(df: DataFrame, score: str, label: str = "churned") -> float | None:
    """Exact area under the ROC curve; tied scores count half.

    MLlib's evaluator with ``numBins=0`` groups rows by distinct score, sorts the
    distinct scores across the cluster and integrates the full curve, so the
    result is exact. Null when either class is absent.
    """
    data = _labelled(df, score, label)
    p, n = class_counts(data, "label")
    if p == 0 or n == 0:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def roc_auc(df: DataFrame, score: str = "churn_risk_score", label: str = "churned"
            ) -> DataFrame:
    """One row: exact AUC of ``score`` against ``label`` and the class counts."""
    data = _labelled(df, score, label).cache()
    try:
        p, n = class_counts(data, "label")
        auc = exact_auc(data, "score", "label") if p and n else None
    finally:
        data.unpersist()
    return df.sparkSession.createDataFrame([(auc, p, n)], AUC_SCHEMA)


def roc_auc_approx(df: DataFrame, score: str = "churn_risk_score", label: str = "churned",
                   buckets: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """One row: approximate AUC from equal-frequency score buckets, exact class counts.

    Scores are cut at approximate quantiles (a mergeable sketch instead of a
    sort of all distinct scores), each bucket's positives and negatives are
    counted with a hash aggregation, and the AUC is integrated over at most
    ``buckets`` rows. Pairs inside one bucket count half, so the error is at most
    about ``1 / (2 * buckets)`` absolute; tied scores always share a bucket.
    Only the ``buckets - 1`` edges reach the Spark driver.
    """
    data = _labelled(df, score, label)
    probs = [i / buckets for i in range(1, buckets)]
    row = data.agg(F.percentile_approx("score", probs, accuracy).alias("e")).first()
    edges = sorted(set(row["e"] or [0.0]))  # no rows have no quantiles
    bucketizer = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="score",
                            outputCol="bucket")
    per_bucket = bucketizer.transform(data).groupBy("bucket").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))
    # At most `buckets` rows from here on.
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    curve = per_bucket.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    totals = curve.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("area"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    zero = F.lit(0).cast("bigint")
    return totals.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("area") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"),
        F.coalesce(F.col("positives").cast("bigint"), zero).alias("positives"),
        F.coalesce(F.col("negatives").cast("bigint"), zero).alias("negatives"))


def score_quantiles(df: DataFrame, score: str = "churn_risk_score",
                    probabilities: Sequence[float] = tuple(i / 10 for i in range(1, 10)),
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a score, one row per probability.

    Each returned score is a value some account has; its rank error is at most
    ``1 / accuracy`` of the row count (default 0.01%).
    """
    probs = [float(p) for p in probabilities]
    q = df.select(F.percentile_approx(nan_to_null(score), probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "score")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        "score").orderBy("p")
