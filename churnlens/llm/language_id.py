"""Language identification: multinomial logistic regression on TF-IDF of hashed character n-grams.

The weights are fitted by follow-the-regularised-leader steps with L1 and L2 penalties, which
leave most of them zero, and a temperature calibrated on documents left out of the fit makes the
scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most about so many documents of all languages together are used to fit the model.
TRAINING_DOCUMENTS = 2000
#: N-grams are hashed into so many buckets.
BUCKETS = 1 << 15

_SCALE = 100.0  # so that a weight of 1 matters for an n-gram that is 1 % of a text


def ngram_buckets(text: str) -> np.ndarray:
    """The buckets of all runs of one, two and three characters of the text in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    one = (codes + np.uint32(1)) * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + codes[2:]
    runs = np.concatenate([one, two * np.uint32(0x27D4EB2F), three * np.uint32(0x165667B1)])
    runs = (runs ^ (runs >> np.uint32(16))) * np.uint32(0x2C1B3C6D)
    return (runs >> np.uint32(17)).astype(np.int32)


def has_letter(text: str | None) -> bool:
    """Whether a character is a letter; signs for numbers, as in x² or Ⅷ, are none."""
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """languages[k] is predicted where the mean of weights[:, k] over a text's n-grams is largest."""

    languages: list[str]
    weights: np.ndarray  # buckets x languages, with the inverse document frequency in them
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, probability); `und` with 0 for a text that is null or has no letter."""
        if not self.languages or not has_letter(text):
            return "und", 0.0
        total, buckets = np.zeros(len(self.languages)), ngram_buckets(text)
        for at in range(0, len(buckets), 1 << 16):
            total += self.weights[buckets[at : at + (1 << 16)]].sum(axis=0, dtype=np.float64)
        shares = _softmax(_SCALE * total / len(buckets) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]], buckets: int, classes: int, passes: int = 3,
    rate: float = 0.5, l1: float = 0.5, l2: float = 0.1,
) -> np.ndarray:
    """Weights (buckets x classes) from rows of (positions, values, class)."""
    pulls, squares = np.zeros((buckets, classes)), np.zeros((buckets, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2), 0.0)

    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            z, n = pulls[at], squares[at]
            now = weights(z, n)
            error = _softmax(values @ now)
            error[label] -= 1
            slope = values[:, None] * error
            more = n + slope * slope
            pulls[at] = z + slope - (np.sqrt(more) - np.sqrt(n)) / rate * now
            squares[at] = more
    return weights(pulls, squares)


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of `labelled` (doc_id, text, lang) with a language and a letter in the text.

    The document frequencies cover every row. The weights are fitted on about TRAINING_DOCUMENTS
    rows, the same number for each language as far as there are so many, chosen by a hash of
    the id. With no usable row, every text is `und`.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), 1.0)

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, documents = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[:-1] += np.bincount(ngram_buckets(text), minlength=BUCKETS) > 0
                documents += 1
        seen[-1] = documents
        yield pd.DataFrame({"bucket": np.flatnonzero(seen), "n": seen[seen > 0]})

    summed = rows.select("text").mapInPandas(frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(BUCKETS + 1)
    frequency[summed["bucket"]] = summed["n"]
    inverse = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.1

    share = TRAINING_DOCUMENTS / len(languages)
    wanted = F.coalesce(*[F.when(F.col("lang") == name, F.lit(share / counts[name])) for name in languages])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) < wanted * (1 << 30))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = []
            for text, language in zip(batch["text"], batch["lang"]):
                if has_letter(text):
                    buckets = ngram_buckets(text)
                    tally = np.bincount(buckets, minlength=BUCKETS)
                    at = np.flatnonzero(tally)
                    held.append((at.astype(np.int32), (tally[at] / len(buckets)).astype(np.float32), language))
            yield pd.DataFrame(held, columns=["at", "share", "lang"])

    sample = chosen.mapInPandas(features, "at array<int>, share array<float>, lang string").toPandas()
    codes = {name: i for i, name in enumerate(languages)}
    fitted = [(at, s * inverse[at] * _SCALE, codes[name]) for at, s, name in zip(sample["at"], sample["share"], sample["lang"])]
    held_out, rest = fitted[::5], [r for i, r in enumerate(fitted) if i % 5]
    weights = fit_ftrl(rest or fitted, BUCKETS, len(languages))
    model = LanguageModel(languages, (weights * inverse[:, None]).astype(np.float32), 1.0)
    model.temperature = calibrate_temperature(np.array([v @ weights[at] for at, v, _ in held_out]), [k for *_, k in held_out])
    return model


def calibrate_temperature(scores: np.ndarray, labels: list[int]) -> float:
    """The divisor of the scores that makes the labels likeliest; 1 without any."""
    if not labels:
        return 1.0
    loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 61), key=loss))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` (text) with lang_pred and score, the probability of that language, for every whole text.

    All columns of `docs` are kept, but those named like the two new ones are replaced. Texts
    that are null or have no letter are `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    # Called non-deterministic so that a filter on the result doesn't compute it a second time.
    found = docs.drop("lang_pred", "score").withColumn("_found", predict.asNondeterministic()("text"))
    return found.select("*", "_found.lang_pred", "_found.score").drop("_found")
