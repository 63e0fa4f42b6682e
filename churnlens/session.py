"""Spark session settings and the shared storage location.

Jobs never pick a machine-local folder on their own: every stored table, model
and streaming checkpoint lives below the folder the cluster names in
``spark.checkpoint.dir`` (or the one set with ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale. Adaptive execution re-plans
# joins from runtime sizes (a rollup is broadcast only when it is measured to be
# small), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "churnlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def has_storage(spark: SparkSession) -> bool:
    """Whether a folder for stored results is set; reports work without one."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, models and stream checkpoints.

    Read from ``spark.checkpoint.dir``; falls back to the checkpoint folder set on
    the SparkContext. Raises when neither is set, rather than guessing a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


# Bumped whenever the layout of stored results changes, so results written in
# an older layout are never read back.
STORAGE_LAYOUT = 4


def dataset_root(spark: SparkSession, input_dir: str, area: str = "churnlens") -> str:
    """A stable storage folder for results derived from the tables in ``input_dir``."""
    tag = hashlib.sha1(input_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{storage_root(spark)}/{area}-v{STORAGE_LAYOUT}/{tag}"
