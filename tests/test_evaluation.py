"""ROC AUC (exact and approximate) against a brute-force count, and quantiles."""

import random

import pytest

from churnlens.operators.evaluation import roc_auc, roc_auc_approx, score_quantiles


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def frame(spark, pairs):
    return spark.createDataFrame(pairs, "churn_risk_score double, churned int")


def test_worked_auc(spark):
    pairs = [(0.35, 1), (0.4, 1), (0.8, 1), (0.1, 0), (0.4, 0), (0.8, 0)]
    row = roc_auc(frame(spark, pairs)).first()
    assert row["auc"] == pytest.approx(5 / 9) and (row["positives"], row["negatives"]) == (3, 3)


def test_auc_against_brute_force(spark):
    rng = random.Random(7)
    pairs = [(round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(600)]
    want = brute_auc(pairs)
    assert roc_auc(frame(spark, pairs)).first()["auc"] == pytest.approx(want, rel=1e-12)
    approx = roc_auc_approx(frame(spark, pairs)).first()
    assert approx["auc"] == pytest.approx(want, rel=0.01)
    continuous = [(rng.random() + 0.3 * y, y) for _, y in pairs]
    assert roc_auc_approx(frame(spark, continuous), buckets=50).first()["auc"] == \
        pytest.approx(brute_auc(continuous), rel=0.01)


def test_one_class_gives_null(spark):
    for pairs in ([(0.1, 1), (0.2, 1)], [(0.1, 0)]):
        assert roc_auc(frame(spark, pairs)).first()["auc"] is None
        assert roc_auc_approx(frame(spark, pairs)).first()["auc"] is None


def test_approximate_auc_of_no_rows_is_null(spark):
    empty = spark.createDataFrame([], "churn_risk_score double, churned int")
    row = roc_auc_approx(empty).first()
    assert (row["auc"], row["positives"], row["negatives"]) == (None, 0, 0)


def test_quantile_rank_error(spark):
    rng = random.Random(3)
    scores = sorted(round(rng.random(), 2) for _ in range(2000))
    got = score_quantiles(frame(spark, [(s, 0) for s in scores])).collect()
    assert [r["p"] for r in got] == pytest.approx([i / 10 for i in range(1, 10)])
    n = len(scores)
    for r in got:
        assert r["score"] in scores
        below = sum(s < r["score"] for s in scores)
        at_or_below = sum(s <= r["score"] for s in scores)
        assert abs(below - r["p"] * n) <= 0.01 * n or abs(at_or_below - r["p"] * n) <= 0.01 * n


from hypothesis import given, settings  # noqa: E402
from hypothesis import strategies as st  # noqa: E402


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=20), st.integers(0, 1)),
                min_size=2, max_size=60))
def test_exact_auc_property(spark, raw_pairs):
    pairs = [(s / 20, y) for s, y in raw_pairs]
    row = roc_auc(frame(spark, pairs)).first()
    labels = {y for _, y in pairs}
    if labels != {0, 1}:
        assert row["auc"] is None
    else:
        assert row["auc"] == pytest.approx(brute_auc(pairs), rel=1e-12)
