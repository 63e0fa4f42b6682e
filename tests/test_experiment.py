"""Retention what-if: guard, repeatable arms, expected-value effect, uplift."""

import hashlib

import pytest

from churnlens.operators import experiment


def arm_of(account_id: str, seed: int = 42) -> str:
    h = int(hashlib.md5(f"ab:{seed}:{account_id}".encode("utf-8")).hexdigest()[:8], 16)
    return "Control" if h < 2 ** 31 else "Treatment"


def ids_by_arm(n_control: int, n_treatment: int) -> list[str]:
    control, treatment, i = [], [], 0
    while len(control) < n_control or len(treatment) < n_treatment:
        key = f"acct-{i}"
        (control if arm_of(key) == "Control" else treatment).append(key)
        i += 1
    return control[:n_control] + treatment[:n_treatment]


def cohort(spark, ids, churned, mrr=100.0):
    return spark.createDataFrame([(k, 0.9, c, mrr) for k, c in zip(ids, churned)],
                                 "account_id string, churn_risk_score double, churned int, "
                                 "avg_mrr double")


def test_guard_refuses_twenty(spark):
    for size, eligible in ((20, False), (21, True), (0, False)):
        df = cohort(spark, [f"k{i}" for i in range(size)], [1] * size)
        row = experiment.cohort_guard(df).first()
        assert (row["cohort_size"], row["eligible"]) == (size, eligible)
        assert (experiment.retention_what_if(df).count() > 0) == eligible
        assert (experiment.campaign_uplift(df).count() > 0) == eligible


def test_arms_follow_the_hash(spark):
    ids = [f"acct-{i}" for i in range(50)]
    got = {r["account_id"]: r["group"] for r in
           experiment.assign_arms(cohort(spark, ids, [0] * 50).repartition(5)).collect()}
    assert got == {k: arm_of(k) for k in ids}


def test_worked_uplift(spark):
    ids = ids_by_arm(12, 12)
    churned = ([1] * 9 + [0] * 3) * 2
    df = cohort(spark, ids, churned)
    rates = {r["group"]: r["churn_rate"] for r in experiment.arm_churn_rates(df).collect()}
    assert rates == {"Control": pytest.approx(0.75), "Treatment": pytest.approx(0.6)}
    row = experiment.campaign_uplift(df).first()
    assert row["uplift"] == pytest.approx(0.15) and row["revenue_saved"] == pytest.approx(360)
    rows = experiment.retention_what_if(df).collect()
    assert [r["group"] for r in rows] == ["Control", "Treatment"]
    assert all(r["cohort_size"] == 24 and r["arm_size"] == 12 for r in rows)
    assert all(r["revenue_saved"] == pytest.approx(360) for r in rows)
    sim = {r["simulated_churn"] for r in
           experiment.simulated_churn(experiment.assign_arms(df)).collect()}
    assert sim <= {0.0, 0.8, 1.0}


def test_empty_arm_gives_null_uplift(spark):
    ids = ids_by_arm(25, 0)
    df = cohort(spark, ids, [1] * 25)
    rows = experiment.retention_what_if(df).collect()
    assert len(rows) == 1 and rows[0]["group"] == "Control"
    assert rows[0]["uplift"] is None and rows[0]["revenue_saved"] is None
    assert experiment.campaign_uplift(df).first()["uplift"] is None


def test_by_group_runs_each_group_alone(spark):
    ids = ids_by_arm(15, 15)
    df = cohort(spark, ids, [1, 0] * 15)
    grouped = df.withColumn("industry", df.account_id.substr(-1, 1).isin("1", "3", "5", "7", "9"))
    grouped = grouped.withColumn("industry", grouped.industry.cast("string"))
    got = experiment.retention_what_if(grouped, by=["industry"], min_size=5).collect()
    for industry in {r["industry"] for r in got}:
        part = grouped.where(grouped.industry == industry)
        alone = experiment.retention_what_if(part, min_size=5).collect()
        mine = [r for r in got if r["industry"] == industry]
        assert [(r["group"], r["arm_size"], r["uplift"]) for r in mine] == \
            [(r["group"], r["arm_size"], r["uplift"]) for r in alone]
