"""The account master: a worked example, the SQL statement on real tables, and laws."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators.master import build_master, master_preview
from churnlens.operators.reference_sql import ACCOUNT_MASTER_SQL, MASTER_PREVIEW_SQL
from churnlens.plans.build import master_from_tables
from churnlens.schemas import MASTER_COLUMNS
from churnlens.sources.raw import read_tables
from support import assert_same_rows, data_dir, duck_frame, raw_tables


def worked_example(spark):
    # Made-up accounts and activity for the test, chosen to hit every fill rule.
    return raw_tables(
        spark,
        accounts=[
            dict(account_id="a1", industry="DevTools", plan_tier="Pro", seats=9,
                 signup_date="2024-01-05"),
            dict(account_id="a2", industry="EdTech", plan_tier="Basic", seats=4,
                 signup_date="not-a-date"),
            dict(account_id="a3", industry="DevTools", plan_tier="Enterprise", seats=0,
                 signup_date="2024-03-01"),
            dict(account_id="a4", industry=None, plan_tier="Basic", seats=None,
                 signup_date="2024-04-01"),
        ],
        subscriptions=[
            dict(subscription_id="s1", account_id="a1", mrr_amount=100.0, upgrade_flag=True,
                 downgrade_flag=False),
            dict(subscription_id="s2", account_id="a1", mrr_amount=300.0, upgrade_flag=True,
                 downgrade_flag=True),
            dict(subscription_id="s3", account_id="a2", mrr_amount=50.0, upgrade_flag=False,
                 downgrade_flag=False),
            dict(subscription_id="s4", account_id="a4", mrr_amount=None, upgrade_flag=False,
                 downgrade_flag=False),
            dict(subscription_id="s5", account_id=None, mrr_amount=999.0, upgrade_flag=True,
                 downgrade_flag=True),
        ],
        feature_usage=[
            dict(usage_id="u1", subscription_id="s1", usage_count=10, usage_duration_secs=100,
                 error_count=1, is_beta_feature=True),
            dict(usage_id="u2", subscription_id="s1", usage_count=5, usage_duration_secs=50,
                 error_count=0, is_beta_feature=False),
            dict(usage_id="u3", subscription_id="s2", usage_count=15, usage_duration_secs=150,
                 error_count=2, is_beta_feature=True),
            dict(usage_id="u4", subscription_id="s3", usage_count=None, usage_duration_secs=20,
                 error_count=1, is_beta_feature=False),
            dict(usage_id="u5", subscription_id="s9", usage_count=7, usage_duration_secs=70,
                 error_count=7, is_beta_feature=True),
            # A re-delivered copy of u1 counts once.
            dict(usage_id="u1", subscription_id="s1", usage_count=10, usage_duration_secs=100,
                 error_count=1, is_beta_feature=True),
        ],
        support_tickets=[
            dict(ticket_id="t1", account_id="a1", resolution_time_hours=10.0,
                 first_response_time_minutes=30, satisfaction_score=4, escalation_flag=False),
            dict(ticket_id="t2", account_id="a1", resolution_time_hours=20.0,
                 first_response_time_minutes=90, satisfaction_score=None, escalation_flag=True),
            dict(ticket_id="t3", account_id="a2", resolution_time_hours=5.0,
                 first_response_time_minutes=15, satisfaction_score=None, escalation_flag=False),
            dict(ticket_id="t4", account_id="a2", resolution_time_hours=float("nan"),
                 first_response_time_minutes=None, satisfaction_score=None,
                 escalation_flag=False),
        ],
        churn_events=[dict(churn_event_id="c1", account_id="a2"),
                      dict(churn_event_id="c2", account_id="a2"),
                      dict(churn_event_id="c3", account_id="a9")],
    )


def test_worked_example(spark):
    got = {r["account_id"]: r.asDict() for r in build_master(worked_example(spark)).collect()}
    assert sorted(got) == ["a1", "a2", "a3", "a4"]
    a1, a2, a3, a4 = (got[k] for k in ("a1", "a2", "a3", "a4"))
    assert (a1["total_subscriptions"], a1["avg_mrr"], a1["total_upgrades"],
            a1["total_downgrades"]) == (2, 200.0, 2, 1)
    assert (a1["total_usage"], a1["total_usage_duration"], a1["total_errors"],
            a1["beta_feature_usage"]) == (30, 300, 3, 2)
    assert (a1["total_tickets"], a1["avg_resolution_time"], a1["avg_first_response"],
            a1["avg_satisfaction"], a1["escalation_count"]) == (2, 15.0, 60.0, 4.0, 1)
    assert a1["churned"] == 0 and a2["churned"] == 1 and a3["churned"] == 0
    assert a1["usage_per_subscription"] == 10.0
    assert a1["tickets_per_subscription"] == pytest.approx(2 / 3)
    assert a1["error_rate"] == pytest.approx(3 / 31)
    assert a1["mrr_per_seat"] == 20.0
    # a2: NaN resolution skipped, null usage count sums to 0, bad date is null.
    assert (a2["total_tickets"], a2["avg_resolution_time"], a2["avg_first_response"],
            a2["avg_satisfaction"]) == (2, 5.0, 15.0, 0.0)
    assert (a2["total_usage"], a2["total_usage_duration"], a2["error_rate"]) == (0, 20, 1.0)
    assert a2["signup_date"] is None and a2["mrr_per_seat"] == 10.0
    assert a2["tickets_per_subscription"] == 1.0
    # a3: nothing joined, all zero; a4: null industry is '0', null seats 0, null MRR 0.
    assert (a3["total_subscriptions"], a3["avg_mrr"], a3["total_tickets"]) == (0, 0.0, 0)
    assert (a4["industry"], a4["seats"], a4["avg_mrr"], a4["total_subscriptions"]) == \
        ("0", 0, 0.0, 1)
    assert a4["is_trial"] is False and a4["account_name"] == "0"


def test_schema(spark):
    master = build_master(worked_example(spark))
    assert [(f.name, f.dataType.simpleString()) for f in master.schema.fields] == \
        [(c, "bigint" if t == "bigint" else t) for c, t in MASTER_COLUMNS]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_sql(spark, name):
    folder = data_dir(name)
    assert_same_rows(master_from_tables(spark, folder), duck_frame(folder, ACCOUNT_MASTER_SQL),
                     ["account_id"])


def test_preview_matches_sql(spark):
    folder = data_dir("odd")
    assert_same_rows(master_preview(master_from_tables(spark, folder)),
                     duck_frame(folder, MASTER_PREVIEW_SQL), None)


def test_laws_on_odd_tables(spark):
    raw = read_tables(spark, data_dir("odd"))
    master = build_master(raw).cache()
    accounts = raw["accounts"].select("account_id").distinct().count()
    assert master.count() == accounts
    assert master.select("account_id").distinct().count() == accounts
    # Usage is conserved apart from rows whose subscription or account is unknown.
    subs = raw["subscriptions"].select("subscription_id", "account_id").distinct()
    known = (raw["feature_usage"].distinct()
             .join(subs, "subscription_id")
             .join(raw["accounts"].select("account_id").distinct(), "account_id")
             .agg(F.sum("usage_count")).first()[0])
    assert master.agg(F.sum("total_usage")).first()[0] == known
    # The result does not depend on partitioning (means may differ in the last bits).
    shuffled = build_master({t: df.repartition(7) for t, df in raw.items()})
    assert_same_rows(shuffled, master.toPandas(), ["account_id"], rel=1e-12)
    master.unpersist()
