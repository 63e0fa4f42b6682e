"""Structured Streaming versions of the rollups.

Raw export files are read as a stream, in file order. Re-delivered copies are
dropped by key, the rollup is kept as streaming state, and every micro-batch
writes the rows it changed. The sink is idempotent: batch ``n`` always writes
folder ``batch_id=n`` in overwrite mode, so a batch replayed after a failure
replaces its own output, and the checkpoint makes a restarted query resume
with the first batch not yet committed. The current rollup is the latest row
per key over all batch folders, which equals the batch rollup of everything
read so far. A committed snapshot of that rollup is written every so many
batches, and reads start from the newest snapshot.

Rows may arrive in any order and however late, so the ids of all rows are
remembered, without a watermark: copies never count twice and no row is dropped.
The state grows with the number of rows; with the RocksDB state store provider it
lives on local disk of the executors, partitioned by key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import rollups
from churnlens.schemas import RAW_KEYS
from churnlens.session import dataset_root
from churnlens.sources.raw import bind_schema, table_path
from churnlens.sources.store import RunStore, file_table, hadoop_path, list_dirs


#: A batch reads about so much, be it one file or thousands.
BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class StreamRollup:
    table: str
    key: str                                   # the rollup's group key
    columns: tuple[str, ...]                   # input columns the rollup reads
    rollup: Callable[[DataFrame], DataFrame]


USAGE = StreamRollup("feature_usage", "subscription_id",
                     ("subscription_id", "usage_date", "usage_count", "usage_duration_secs",
                      "error_count", "is_beta_feature"),
                     rollups.usage_by_subscription)
SUPPORT = StreamRollup("support_tickets", "account_id",
                       ("account_id", "resolution_time_hours", "first_response_time_minutes",
                        "satisfaction_score", "escalation_flag"),
                       rollups.support_rollup)
SUBSCRIPTIONS = StreamRollup("subscriptions", "account_id",
                             ("account_id", "mrr_amount", "upgrade_flag", "downgrade_flag"),
                             rollups.subscription_rollup)
CHURN = StreamRollup("churn_events", "account_id", ("account_id",), rollups.churn_label)


def open_stream(spark: SparkSession, source: str, table: str, columns: tuple[str, ...], batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The key and ``columns`` of raw ``table`` as a stream over the Parquet files at ``source``, copies included."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # Files count whatever their timestamp: by default, those a week older than the newest don't.
    reader = reader.option("maxFileAge", "36500d")
    fs, hpath = hadoop_path(spark, source)
    if fs.isFile(hpath):
        # A table kept as one file: watch its folder, for that file name only.
        reader = reader.option("pathGlobFilter", hpath.getName())
        source = hpath.getParent().toString()
    return bind_schema(reader.parquet(source), table).select(RAW_KEYS[table], *columns)


def rollup_stream(spark: SparkSession, source: str, spec: StreamRollup, out_dir: str,
                  batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The streaming rollup of ``spec`` over the Parquet files at ``source``.

    Returns the streaming DataFrame of rollup updates (update output mode);
    :func:`run_rollup_stream` runs it into ``out_dir``.
    """
    typed = open_stream(spark, source, spec.table, spec.columns, batch_bytes)
    # No watermark: a row counts however late it arrives, and its copies never count twice.
    return spec.rollup(typed.dropDuplicates([RAW_KEYS[spec.table]]))


def _writer(out_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
    return write_batch


def run_rollup_stream(spark: SparkSession, source: str, spec: StreamRollup, out_dir: str,
                      batch_bytes: int = BATCH_BYTES) -> None:
    """Process every file available at ``source`` and stop; resumable from ``out_dir``."""
    updates = rollup_stream(spark, source, spec, out_dir, batch_bytes)
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(_writer(out_dir))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _snapshots(spark: SparkSession, out_dir: str) -> RunStore:
    return RunStore(spark, f"{out_dir}/snapshots")


def _batch_ids(spark: SparkSession, out_dir: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in list_dirs(spark, f"{out_dir}/updates")
                  if name.startswith("batch_id="))


def current_rollup(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """The latest row per key: the newest snapshot plus the batches written after it.

    Batch folders are partitions of one table, so the filter on ``batch_id``
    keeps older folders from being read at all.
    """
    updates = spark.read.parquet(f"{out_dir}/updates")
    snapshot = _snapshots(spark, out_dir).latest()
    if snapshot is not None:
        upto = spark.read.parquet(snapshot.path("upto")).first()["batch_id"]
        rows = spark.read.parquet(snapshot.path("rollup"))
        updates = updates.where(F.col("batch_id") > upto).unionByName(
            rows.select(*updates.columns))
    values = [c for c in updates.columns if c not in (key, "batch_id")]
    latest = updates.groupBy(key).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_rollup(spark: SparkSession, out_dir: str, key: str) -> None:
    """Write a committed snapshot of the current rollup, tagged with the last batch
    it covers. Later reads start from it; no batch folder is removed."""
    batches = _batch_ids(spark, out_dir)
    if not batches:
        return
    upto = batches[-1]
    rollup = current_rollup(spark, out_dir, key).withColumn("batch_id", F.lit(upto))
    run = _snapshots(spark, out_dir).begin()
    run.write_table(rollup, "rollup")
    run.write_table(spark.createDataFrame([(upto,)], "batch_id int"), "upto")
    run.commit()


def batches_since_snapshot(spark: SparkSession, out_dir: str) -> int:
    snapshot = _snapshots(spark, out_dir).latest()
    batches = _batch_ids(spark, out_dir)
    if snapshot is None:
        return len(batches)
    upto = spark.read.parquet(snapshot.path("upto")).first()["batch_id"]
    return sum(1 for b in batches if b > upto)


def stream_folder(spark: SparkSession, source: str, root: str) -> str:
    """Where the stream over the files at ``source`` keeps its state, below ``root``.

    A stream reads each file name once. If a file that it may have read was replaced or removed, its
    rows can't be taken back from the rollup, so the stream starts anew in another folder.
    """
    store, files = RunStore(spark, f"{root}/files"), file_table(spark, source)
    last = store.latest()
    folder = None
    if last:
        known = spark.read.parquet(last.path("files"))
        folder = spark.read.parquet(last.path("folder")).first()["folder"]
        if not known.join(files, ["path", "length", "modificationTime"], "left_anti").isEmpty():
            folder = None
    run = store.begin()
    folder = folder or run.run_id
    run.write_table(files, "files")
    run.write_table(spark.createDataFrame([(folder,)], "folder string"), "folder")
    run.commit()
    return f"{root}/{folder}"


def _job(spec: StreamRollup, compact_after: int = 50):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        source = table_path(raw_dir, spec.table)
        out_dir = stream_folder(spark, source, f"{dataset_root(spark, raw_dir)}/streams/{spec.table}")
        run_rollup_stream(spark, source, spec, out_dir)
        if batches_since_snapshot(spark, out_dir) >= compact_after:
            compact_rollup(spark, out_dir, spec.key)
        return current_rollup(spark, out_dir, spec.key)
    job.__name__ = f"{spec.table}_rollup_stream"
    job.__doc__ = (f"Stream {spec.table} into its rollup, resumably, and return the "
                   f"current rollup per {spec.key}.")
    return job


usage_rollup_stream = _job(USAGE)
support_rollup_stream = _job(SUPPORT)
subscription_rollup_stream = _job(SUBSCRIPTIONS)
churn_label_stream = _job(CHURN)
