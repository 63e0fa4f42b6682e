"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are how much of a text its lexicon words make up, how near they stand to words that
address the reader, and the rates of capitals, of `!` and `?`, and of letters replaced by signs.
The lexicon of word beginnings is learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.decontamination import plain_words

#: At most about so many labelled texts of each label are used to fit the model.
TRAINING_TEXTS = 4000

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "vous", "votre", "ti", "usted", "ustedes", "vosotros")
#: Lengths of the word beginnings that can enter the lexicon, besides whole words.
STEMS = (4, 5, 6)
#: Characters within which a word that addresses the reader counts as near.
NEAR = 40

FEATURES = ("hits", "hits_per_100_words", "distinct_hits", "strongest", "near_reader", "capitals", "exclaimed", "obfuscated")


def _beginnings(words: str) -> set[str]:
    """Each word with the word before it, and its beginnings: what the lexicon is chosen from."""
    return {" " + w + " " for w in words.split(" ") if len(w) > 3} | {" " + w[:n] for w in words.split(" ") for n in STEMS if len(w) >= n}


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The word beginnings of each text, once; in toxic texts once for each word they stand behind."""
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = plain_words(text).split(" ")
            found = {(key, before if toxic else "") for before, word in zip(["", *words], words) for key in _beginnings(word)}
            yield pd.DataFrame(list(found), columns=["key", "before"], dtype=object).assign(toxic=toxic)


def learn_lexicon(texts: DataFrame, support: int = 5, strength: float = 3.0) -> dict[str, float]:
    """Log odds of the word beginnings that are far commoner in the toxic ones of `texts` (text, toxic).

    Occurrences behind the same word count once, so that copies of a text don't make its words toxic.
    Only the lexicon comes to the driver.
    """
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    found = texts.select("text", "toxic").mapInPandas(_occurrences, "key string, before string, toxic int")
    found = found.groupBy("key", "before", "toxic").count().groupBy("key")
    found = found.agg(F.sum("toxic").alias("behind"), F.sum(F.when(F.col("toxic") == 0, F.col("count")).otherwise(0)).alias("clean"))
    odds = F.log((F.col("behind") + 0.5) / (totals.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (totals.get(0, 0) + 1))
    chosen = found.where(F.col("behind") >= support).select("key", odds.alias("odds")).where(F.col("odds") >= strength)
    return {r["key"]: r["odds"] for r in chosen.collect()}


class TextFeatures:
    """Computes FEATURES of whole texts with one pass for all lexicon entries."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self._entries = ahocorasick.Automaton()
        for key, odds in lexicon.items():
            self._entries.add_word(key, (key, odds))
        for word in SECOND_PERSON:
            self._entries.add_word(f" {word} ", (None, lexicon.get(f" {word} ", 0.0)))
        self._entries.make_automaton()

    def __call__(self, text: str | None) -> list[float]:
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        if not len(data):
            return [0.0] * len(FEATURES)
        words = " " + plain_words(text) + " "
        hits, readers = {}, []
        for end, (key, odds) in self._entries.iter(words):
            if key is None:
                readers.append(end)
            else:
                start = end - len(key)
                hits[start] = max(hits.get(start, ("", 0.0)), (key, odds), key=lambda h: h[1])
        near = sum(any(abs(r - h) <= NEAR for r in readers[max(0, i - 2) : i + 2]) for h, i in zip(hits, np.searchsorted(readers, list(hits)))) if readers else 0
        upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
        letter = upper | lower | (data >= 128)
        sign = np.isin(data, np.frombuffer(b"*@$#0134", dtype=np.uint8))
        hidden = (letter[:-2] & sign[1:-1] & letter[2:]).sum() if len(data) > 2 else 0
        letters, n_words = max(1, int(letter.sum())), words.count(" ")
        return [
            float(len(hits)), 100 * len(hits) / n_words, float(len({k for k, _ in hits.values()})), max((o for _, o in hits.values()), default=0.0),
            100 * near / n_words, 100 * int(upper.sum()) / letters, 100 * int(np.isin(data, (33, 63)).sum()) / n_words, 100 * int(hidden) / n_words,
        ]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def with_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """`docs` (text) with a vector `features`."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = TextFeatures(shared.value)
        for batch in batches:
            yield pd.Series([features(text) for text in batch])

    return docs.withColumn("features", array_to_vector(compute("text")))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks as 0 or 1.

    About TRAINING_TEXTS of each label are used, chosen by a hash of the id before their texts are
    fetched. Half of these give the lexicon, a quarter the trees and a quarter the calibration,
    by a hash of the text, so that copies stay together. Rows without a text, id or label don't
    count. Without rows of both labels there is nothing to learn, and every score is 0.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel({}, None, None)
    share = F.when(F.col("toxic") == 1, TRAINING_TEXTS / counts[1]).otherwise(TRAINING_TEXTS / counts[0])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) < share * (1 << 30))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")  # bounded by TRAINING_TEXTS
    rows = rows.select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(4)).cast("int").alias("part")).checkpoint()
    lexicon = learn_lexicon(rows.where("part > 1"))
    weight = F.when(F.col("toxic") == 1, max(1.0, counts[1] / TRAINING_TEXTS)).otherwise(max(1.0, counts[0] / TRAINING_TEXTS))
    fitted = with_features(rows.where("part < 2"), lexicon)
    fitted = fitted.select("part", "features", F.col("toxic").cast("double").alias("label"), weight.alias("weight")).checkpoint()
    if fitted.where("part = 1").select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, None, None)
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=5, cacheNodeIds=False).fit(fitted.where("part = 1"))
    judged = trees.transform(fitted.where("part = 0")).select("label", "weight", vector_to_array("probability")[1].alias("margin"))
    calibration = None
    if judged.select("label").distinct().count() == 2:
        calibration = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(judged)
    return ToxicityModel(lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs` (doc_id, text), whole texts; null ones count as empty.

    score is the probability that the text would be labelled toxic, predicted whether it is one half or more.
    """
    docs = docs.select("doc_id", "text")
    if model.trees is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    judged = model.trees.transform(with_features(docs, model.lexicon).drop("text"))
    judged = judged.select("doc_id", vector_to_array("probability")[1].alias("margin"))
    if model.calibration is not None:
        judged = model.calibration.transform(judged).withColumn("margin", F.col("prediction") * 0.999 + F.col("margin") * 0.001)
    return judged.select("doc_id", F.col("margin").alias("score"), (F.col("margin") >= 0.5).cast("int").alias("predicted"))
