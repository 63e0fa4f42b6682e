"""Streaming rollups equal the batch rollups, across files, restarts and re-deliveries."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import rollups
from churnlens.sources.raw import drop_copies, read_raw, table_path
from churnlens.streaming import rollups as stream
from support import assert_same_rows, data_dir

CASES = [
    (stream.USAGE, rollups.usage_by_subscription, "usage_date"),
    (stream.USAGE, rollups.usage_by_subscription, None),
    # Delivered in date order and, below, out of order: no row may be dropped.
    (stream.SUPPORT, rollups.support_rollup, "submitted_at"),
    (stream.SUPPORT, rollups.support_rollup, None),
    (stream.SUBSCRIPTIONS, rollups.subscription_rollup, "start_date"),
    (stream.CHURN, rollups.churn_label, None),
]


@pytest.mark.parametrize("spec,batch_rollup,order", CASES,
                         ids=[f"{c[0].table}-{c[2] or 'unordered'}" for c in CASES])
def test_stream_equals_batch_across_files_and_restarts(spark, store_root, spec, batch_rollup,
                                                       order):
    raw_path = table_path(data_dir("odd"), spec.table)
    raw = spark.read.parquet(raw_path)
    # Deliver the table as three files, oldest first, then a fourth file that
    # re-delivers a sample of earlier rows (copies must count once).
    source = f"{store_root}/source"
    key = stream.RAW_KEYS[spec.table]
    bucket = F.abs(F.hash(key)) % 3 if order is None else F.ntile(3).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order, key))
    staged = raw.withColumn("_part", bucket)
    for part in range(3):
        (staged.where(F.col("_part") == part + (0 if order is None else 1)).drop("_part")
         .coalesce(1).write.parquet(f"{source}/part{part}"))
    out = f"{store_root}/out"
    files = f"{source}/part*/*.parquet"
    stream.run_rollup_stream(spark, files, spec, out)
    first = stream.current_rollup(spark, out, spec.key)
    want = batch_rollup(drop_copies(read_raw(spark, raw_path, spec.table), spec.table))
    assert_same_rows(first, want.toPandas(), [spec.key], rel=1e-9)
    # A snapshot of the current rollup changes nothing a reader sees.
    stream.compact_rollup(spark, out, spec.key)
    assert stream.batches_since_snapshot(spark, out) == 0
    assert_same_rows(stream.current_rollup(spark, out, spec.key), want.toPandas(), [spec.key],
                     rel=1e-9)
    # Restart with a new file of re-delivered rows: nothing is counted twice.
    raw.sample(fraction=0.2, seed=1).coalesce(1).write.parquet(f"{source}/part9")
    stream.run_rollup_stream(spark, files, spec, out)
    again = stream.current_rollup(spark, out, spec.key)
    assert_same_rows(again, want.toPandas(), [spec.key], rel=1e-9)


def test_a_replaced_export_is_counted_anew(spark, store_root):
    whole = spark.read.parquet(table_path(data_dir("odd"), "support_tickets"))
    export = f"{store_root}/support_tickets.parquet"
    for rows in (whole.limit(100), whole, whole):
        rows.coalesce(1).write.mode("overwrite").parquet(export)
        found = stream.support_rollup_stream(spark, store_root)
        want = rollups.support_rollup(drop_copies(read_raw(spark, export, "support_tickets"), "support_tickets"))
        assert_same_rows(found, want.toPandas(), ["account_id"], rel=1e-9)


def test_many_small_files_are_one_batch(spark, store_root):
    whole = spark.read.parquet(table_path(data_dir("odd"), "churn_events"))
    whole.repartition(6).write.parquet(f"{store_root}/source")
    stream.run_rollup_stream(spark, f"{store_root}/source", stream.CHURN, f"{store_root}/out")
    assert stream.batches_since_snapshot(spark, f"{store_root}/out") == 1
