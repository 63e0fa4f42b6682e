"""Physical plans keep the properties the jobs rely on at scale."""

import os
import tempfile
from contextlib import contextmanager

from pyspark.sql import functions as F

from churnlens.operators import reports
from churnlens.operators.quality import orphan_rows
from churnlens.plans import jobs
from churnlens.plans.build import master_from_tables
from churnlens.sources.raw import read_tables
from churnlens.sources.store import RunStore
from support import data_dir

FORBIDDEN = ("SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin",
             "BatchEvalPython", "ArrowEvalPython")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_master_plan_at_cluster_sizes(spark):
    with no_broadcast(spark):
        plan = physical(master_from_tables(spark, data_dir("sf0.01")))
    for word in FORBIDDEN:
        assert word not in plan, word
    # Copies, rollups and usage mapping: ten shuffles, the four master joins add none.
    assert plan.count("Exchange hashpartitioning") <= 10
    assert plan.count("SortMergeJoin") == 5


def test_hot_keys_are_pre_aggregated(spark):
    plan = physical(jobs.usage_by_subscription(spark, data_dir("sf0.01")))
    # The shuffle on subscription_id carries partial sums, not raw usage rows.
    before_exchange = plan.split("Exchange hashpartitioning(subscription_id")[1]
    assert "partial_sum" in before_exchange


def test_reports_prune_unused_tables(spark):
    # A path of its own, as other tests store masters; plans cut off long ones.
    exports = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/odd"
    os.symlink(data_dir("odd"), exports)
    plan = jobs.kpis(spark, exports)._jdf.queryExecution().executedPlan().toString()
    assert "feature_usage" not in plan and "support_tickets" not in plan
    assert "accounts.parquet" in plan and "churn_events.parquet" in plan


def test_selection_reaches_the_stored_master_scan(spark, store_root):
    run = RunStore(spark, store_root).begin()
    stored = run.write_table(master_from_tables(spark, data_dir("odd")), "master")
    run.commit()
    plan = physical(reports.filter_accounts(stored, ["DevTools"], ["Pro"]))
    # A one-value IN list is planned as an equality.
    assert "EqualTo(industry,DevTools)" in plan and "EqualTo(plan_tier,Pro)" in plan


def test_top_risk_is_a_distributed_top_k(spark):
    scored = master_from_tables(spark, data_dir("odd")).withColumn("churn_risk_score",
                                                                   F.rand(1))
    plan = physical(reports.top_risk(scored, 10))
    assert "TakeOrderedAndProject" in plan


def test_only_rows_with_dangling_references_are_shuffled(spark):
    with no_broadcast(spark):
        plan = physical(orphan_rows(read_tables(spark, data_dir("odd"))))
    # The checked references are copied to the rows, not the rows dealt by reference.
    assert plan.count("BroadcastHashJoin") == 4
