"""Column expressions: strict dates, NaN, key hash, ratios, labels and bins."""

import hashlib
import math

from pyspark.sql import functions as F

from churnlens.functions.columns import (
    iso_date,
    key_hash,
    nan_to_null,
    plus_one_ratio,
    risk_segment,
    status_label,
)
from churnlens.operators.reports import score_bins


def test_iso_date_is_strict(spark):
    rows = [("2024-02-29",), ("2023-02-30",), ("2023-2-3",), (" 2023-02-03",), ("31/12/2023",),
            ("",), ("N/A",), (None,), ("2023-02-03 ",), ("2023-02-03",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(iso_date("s").cast("string")).collect()]
    assert got == ["2024-02-29", None, None, None, None, None, None, None, None, "2023-02-03"]


def test_nan_to_null(spark):
    got = [r[0] for r in spark.createDataFrame([(1.5,), (float("nan"),), (None,)], "x double")
           .select(nan_to_null("x")).collect()]
    assert got == [1.5, None, None]


def test_key_hash_matches_md5_prefix(spark):
    texts = ["ab:42:A-7", "split:42:A-00aa50ea8e0fa9eb", "ünïcödé ✓"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(key_hash("t")).collect()]
    want = [int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) for t in texts]
    assert got == want
    assert got[0] == 3034693344


def test_plus_one_ratio(spark):
    df = spark.createDataFrame([(30, 2), (0, 0), (5, -1), (7, None)], "a long, b long")
    got = [r[0] for r in df.select(plus_one_ratio("a", "b")).collect()]
    assert got[0] == 10.0 and got[1] == 0.0 and got[2] == 0.0 and got[3] == 0.0


def test_status_label(spark):
    got = [r[0] for r in spark.createDataFrame([(0,), (1,), (2,), (None,)], "c int")
           .select(status_label("c")).collect()]
    assert got == ["Active", "Churned", None, None]


def test_risk_segment_edges(spark):
    scores = [0.0, 0.3, 0.31, 0.6, 0.61, 1.0, 1.1, None, float("nan"), -0.1]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in scores], "s double")
           .select(risk_segment("s")).collect()]
    assert got == [None, "Low Risk", "Medium Risk", "Medium Risk", "High Risk", "High Risk",
                   None, None, None, None]


def test_score_bins_on_every_hundredth(spark):
    scores = [k / 100 for k in range(0, 101)] + [-0.01, 1.01, None]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in scores], "s double")
           .select(score_bins(F.col("s"), 20)).collect()]
    for s, b in zip(scores, got):
        if s is None or s < 0 or s > 1:
            assert b is None
        elif s == 1.0:
            assert b == 20
        else:
            assert (b - 1) / 20 <= s < b / 20, (s, b)
    assert not any(isinstance(b, float) and math.isnan(b) for b in got)
