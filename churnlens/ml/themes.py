"""Themes in the comments of leaving customers.

Comments are sets of words, weighted by how rare these are, and are grouped by halving the largest group
in two until there are enough (bisecting k-means on the angle between comments).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words are hashed into so many features.
WORD_FEATURES = 1 << 16


def _best(rows: DataFrame, keep: int, *group: str) -> DataFrame:
    """The `keep` rows with the highest lift in each group."""
    order = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("lift"), "word"))
    return rows.withColumn("_order", order).where(F.col("_order") <= keep)


def comment_themes(events: DataFrame, themes: int = 8, words: int = 3, seed: int = 7) -> DataFrame:
    """(churn_event_id, theme, theme_words) for each of ``events`` whose feedback_text holds a letter.

    Words are runs of letters and digits in any script, in lower case; only which words a comment has matters.
    Themes are numbered from 1. theme_words are the words whose share in the theme's
    comments exceeds that in all others the most.
    """
    found = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("feedback_text"), F.lit(r"([\p{L}\p{N}]+)"))))
    comments = events.where(F.col("feedback_text").rlike(r"\p{L}")).select("churn_event_id", found.alias("words")).checkpoint()
    # Equal comments are one point with the weight of all.
    points = comments.groupBy("words").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    if points.isEmpty():
        return comments.select("churn_event_id", F.lit(1).alias("theme"), F.lit("").alias("theme_words"))
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES, binary=True), IDF(inputCol="counts", outputCol="rarity"),
        Normalizer(inputCol="rarity", outputCol="features"),
        BisectingKMeans(k=themes, seed=seed, weightCol="weight", distanceMeasure="euclidean", predictionCol="group"),
    ]).fit(points)
    placed = model.transform(points).select("words", "weight", (F.col("group") + 1).alias("theme")).checkpoint()

    sizes = placed.groupBy("theme").agg(F.sum("weight").alias("size"))  # a row for each theme
    total = placed.agg(F.sum("weight")).first()[0]
    held = placed.select("theme", "weight", F.explode("words").alias("word")).groupBy("theme", "word").agg(F.sum("weight").alias("n"))
    everywhere = held.groupBy("word").agg(F.sum("n").alias("all"))
    rest = F.greatest(F.lit(total) - F.col("size"), F.lit(1.0))
    lifts = held.join(everywhere, "word").join(F.broadcast(sizes), "theme").withColumn("lift", F.col("n") / F.col("size") - (F.col("all") - F.col("n")) / rest)
    # The best of each part first, so that no task ranks all words of a theme.
    best = _best(_best(lifts.withColumn("part", F.pmod(F.hash("word"), F.lit(64))), words, "theme", "part"), words, "theme")
    named = best.groupBy("theme").agg(F.array_sort(F.collect_list(F.struct("_order", "word"))).alias("best"))
    named = named.select("theme", F.array_join(F.col("best.word"), " ").alias("theme_words"))
    return comments.join(placed.select("words", "theme"), "words").join(F.broadcast(named), "theme").select("churn_event_id", "theme", "theme_words")
