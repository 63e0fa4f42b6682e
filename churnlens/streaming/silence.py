"""Alerts, while usage streams in, for subscribed accounts that have stopped using the product.

Time is told by the usage itself: its latest date so far is the clock, and an account is silent when the clock
has run some days past its last use. All that has to be remembered is the last use of each subscription. The
latest date stays the latest however late or often an event arrives, so no event is dropped and none needs to
be recognised as a copy.

Every micro-batch ``n`` writes the folders ``batch_id=n`` of three tables, and replaces them if it is
replayed after a stop: ``last_use`` (per subscription), ``alerts`` (the accounts silent then) and
``changes`` (alerts raised, and alerts withdrawn because the account was used again or is no longer subscribed).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import dataset_root
from churnlens.sources.raw import drop_copies, read_raw, table_path
from churnlens.sources.store import list_dirs
from churnlens.streaming.rollups import BATCH_BYTES, open_stream, stream_folder

#: An account is silent after more than so many days without use.
SILENT_DAYS = 30


def silent_accounts(last_use: DataFrame, subscriptions: DataFrame, longer_than: int = SILENT_DAYS) -> DataFrame:
    """(account_id, last_use_date, silent_days) for accounts that are subscribed now but haven't used the product for long.

    ``last_use`` (subscription_id, usage_date) has the last use of each subscription; now is the latest of all,
    those without a known subscription included. An account counts with all its subscriptions, ended ones too.
    """
    now = last_use.agg(F.max("usage_date")).first()[0]
    now = F.lit(now).cast("date")
    subscribed = (F.col("start_date") <= now) & F.coalesce(F.col("end_date") > now, F.lit(True))
    owned = subscriptions.where("account_id is not null").join(last_use, "subscription_id", "left")
    accounts = owned.groupBy("account_id").agg(F.max("usage_date").alias("last_use_date"), F.max(subscribed).alias("subscribed"))
    silent = accounts.withColumn("silent_days", F.datediff(now, "last_use_date"))
    return silent.where(F.col("subscribed") & (F.col("silent_days") > longer_than)).drop("subscribed")


def _batches(spark: SparkSession, folder: str, before: int | None = None) -> list[int]:
    ids = sorted(int(name.removeprefix("batch_id=")) for name in list_dirs(spark, folder) if name.startswith("batch_id="))
    return [i for i in ids if before is None or i < before]


def _alert_on(out_dir: str, subscriptions: DataFrame) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = lambda table, number: f"{out_dir}/{table}/batch_id={number}"
        put = lambda rows, table: rows.write.mode("overwrite").parquet(path(table, batch_id))
        # A replay of this batch starts from what the one before it left.
        previous = _batches(spark, f"{out_dir}/last_use", before=batch_id)[-1:]
        seen = batch.select("subscription_id", "usage_date")
        if previous:
            seen = seen.union(spark.read.parquet(path("last_use", previous[0])).select("subscription_id", "usage_date"))
        put(seen.groupBy("subscription_id").agg(F.max("usage_date").alias("usage_date")), "last_use")
        put(silent_accounts(spark.read.parquet(path("last_use", batch_id)), subscriptions), "alerts")
        alerts = spark.read.parquet(path("alerts", batch_id))
        before = spark.read.parquet(path("alerts", previous[0])) if previous else alerts.limit(0)
        raised = alerts.join(before, "account_id", "left_anti").withColumn("change", F.lit("raised"))
        withdrawn = before.join(alerts, "account_id", "left_anti").withColumn("change", F.lit("withdrawn"))
        put(raised.unionByName(withdrawn), "changes")

    return write_batch


def run_silence_stream(spark: SparkSession, source: str, subscriptions: DataFrame, out_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
    """Take in every usage file at ``source`` that ``out_dir`` doesn't cover yet, raising and withdrawing alerts on the way."""
    stream = open_stream(spark, source, "feature_usage", ("subscription_id", "usage_date"), batch_bytes)
    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(_alert_on(out_dir, subscriptions))
    writer.trigger(availableNow=True).start().awaitTermination()


def current_alerts(spark: SparkSession, out_dir: str, subscriptions: DataFrame) -> DataFrame:
    """The accounts silent as of all usage taken in so far, by the ``subscriptions`` of today."""
    newest = _batches(spark, f"{out_dir}/last_use")[-1:]
    last_use = spark.read.parquet(f"{out_dir}/last_use/batch_id={newest[0]}") if newest else spark.createDataFrame([], "subscription_id string, usage_date date")
    return silent_accounts(last_use, subscriptions)


def silent_account_alerts_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the usage exports into alerts, resumably, and return those that stand."""
    source = table_path(raw_dir, "feature_usage")
    raw = read_raw(spark, table_path(raw_dir, "subscriptions"), "subscriptions")
    subscriptions = drop_copies(raw, "subscriptions", ["account_id", "start_date", "end_date"])
    out_dir = stream_folder(spark, source, f"{dataset_root(spark, raw_dir)}/streams/silence")
    run_silence_stream(spark, source, subscriptions, out_dir)
    return current_alerts(spark, out_dir, subscriptions)
