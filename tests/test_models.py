"""Feature encoding, split, z-scores, the logistic solution, and trained models."""

import hashlib

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from churnlens.ml import features as feats
from churnlens.operators.reference_sql import (
    ENCODE_FEATURES_SQL,
    STANDARDIZE_FEATURES_SQL,
    TRAIN_TEST_SPLIT_SQL,
)
from churnlens.plans.training import (
    encode_features,
    standardize_features,
    train_test_split,
)
from support import assert_same_rows, data_dir, duck_frame


VECTOR_SCHEMA = T.StructType([T.StructField("features", VectorUDT())])


def test_one_hot_drops_first_sorted_level(spark):
    train = spark.createDataFrame([("Pro", 1.0), ("Basic", 2.0), ("Enterprise", 3.0)],
                                  "plan_tier string, seats double")
    spec = feats.feature_spec(train)
    assert spec.names == ["seats", "plan_tier_Enterprise", "plan_tier_Pro"]
    enc = feats.encoding_pipeline(spec)
    rows = spark.createDataFrame([("Basic", 0.0), ("Enterprise", 0.0), ("Pro", 0.0),
                                  ("Gold", 0.0), (None, 0.0)], "plan_tier string, seats double")
    got = [list(r[0]) for r in enc.transform(rows).select(vector_to_array("features")).collect()]
    assert [g[1:] for g in got] == [[0, 0], [1, 0], [0, 1], [0, 0], [0, 0]]


def test_single_level_column_gives_no_feature(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0)], "country string, seats double")
    assert feats.feature_spec(df).names == ["seats"]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(Vectors.dense([v, 5.0]),) for v in (1.0, 2.0, 3.0)],
                               VECTOR_SCHEMA)
    scaler = feats.fit_standardizer(df)
    got = [list(r[0]) for r in scaler.transform(df).select(vector_to_array("scaled")).collect()]
    assert [g[0] for g in got] == pytest.approx([-1.224744871, 0.0, 1.224744871])
    test = spark.createDataFrame([(Vectors.dense([2.0, 7.0]),)], VECTOR_SCHEMA)
    # A constant training column is only centred.
    assert list(scaler.transform(test).select(vector_to_array("scaled")).first()[0]) == \
        pytest.approx([0.0, 2.0])


def test_split_matches_sql(spark):
    folder = data_dir("odd")
    assert_same_rows(train_test_split(spark, folder), duck_frame(folder, TRAIN_TEST_SPLIT_SQL),
                     ["account_id"])


def test_split_is_the_hash_rule(spark):
    ids = [f"A-{i:04d}" for i in range(300)]
    got = {r[0]: r[1] for r in feats.train_test_split(
        spark.createDataFrame([(k,) for k in ids], "account_id string")).collect()}
    for k in ids:
        h = int(hashlib.md5(f"split:42:{k}".encode()).hexdigest()[:8], 16)
        assert got[k] == (h < 0.2 * 2 ** 32)


def newton_logistic(x, y, iters=50):
    """Minimise 1/2 |w|^2 + sum log(1 + exp(-(2y-1)(b + x.w))), intercept unpenalised."""
    n, p = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(p + 1)
    penalty = np.diag([0.0] + [1.0] * p)
    for _ in range(iters):
        prob = 1 / (1 + np.exp(-a @ theta))
        grad = a.T @ (prob - y) + penalty @ theta
        hess = a.T @ (a * (prob * (1 - prob))[:, None]) + penalty
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_long_features_match_sql(spark):
    folder = data_dir("odd")
    assert_same_rows(encode_features(spark, folder), duck_frame(folder, ENCODE_FEATURES_SQL),
                     ["account_id", "feature"], rel=1e-12)
    assert_same_rows(standardize_features(spark, folder),
                     duck_frame(folder, STANDARDIZE_FEATURES_SQL), ["account_id", "feature"],
                     rel=1e-7, abs_tol=1e-9)


def test_columns_with_very_many_levels_are_hashed(spark, monkeypatch):
    monkeypatch.setattr(feats, "MOST_LEVELS", 5)
    monkeypatch.setattr(feats, "HASHED_FEATURES", 8)
    rows = [(str(i), i % 2, f"note {i}", "ab"[i % 2], 0.5) for i in range(40)] + [("none", 0, None, None, 0.5)]
    master = spark.createDataFrame(rows, "account_id string, churned int, notes string, plan_tier string, avg_mrr double")
    spec = feats.feature_spec(master)
    assert spec.names == ["avg_mrr", "plan_tier_b", *(f"notes#{i}" for i in range(8))] and spec.categorical == {"plan_tier": ["a", "b"]}
    found = feats.long_features(feats.encoding_pipeline(spec, spark=spark).transform(master), spec.names)
    assert found.where("feature like 'notes#%' and value = 1").count() == 40 and found.count() == 41 * 10
