"""The account master and the scored master as CSV, for people and tools that can't read the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.plans.build import build_account_master, input_fingerprint, results_store
from churnlens.plans.training import scored_master, score_accounts
from churnlens.schemas import MASTER_COLUMNS
from churnlens.session import dataset_root
from churnlens.sources.master_io import read_master, write_master
from churnlens.sources.store import RunStore


def csv_exports(spark: SparkSession, raw_dir: str) -> RunStore:
    """Where the exports lie: the newest run is the one that counts, and holds ``master.csv`` and, if scored, ``scored_master.csv``."""
    return RunStore(spark, f"{dataset_root(spark, raw_dir)}/exports")


def _current(spark: SparkSession, raw_dir: str, part: str) -> bool:
    return results_store(spark, raw_dir).latest(part, input_fingerprint(spark, raw_dir)) is not None


def export_master_csv(spark: SparkSession, raw_dir: str, scored: bool = True) -> DataFrame:
    """Write the master and, if ``scored``, the master with its churn risk score as CSV; returns the last one read back.

    What is missing for the present exports is built or trained first; stored tables are not changed. Both
    files become visible together, in place of those of the export before.
    """
    if not _current(spark, raw_dir, "master"):
        build_account_master(spark, raw_dir)
    if scored and not _current(spark, raw_dir, "scored"):
        score_accounts(spark, raw_dir)
    columns = [name for name, _ in MASTER_COLUMNS]
    stored = results_store(spark, raw_dir).latest("master", input_fingerprint(spark, raw_dir))
    run = csv_exports(spark, raw_dir).begin()
    write_master(spark.read.parquet(stored.path("master")).select(columns), run.path("master.csv"), "csv")
    if scored:
        write_master(scored_master(spark, raw_dir).select(*columns, F.col("churn_risk_score")), run.path("scored_master.csv"), "csv")
    run.commit()
    return read_master(spark, run.path("scored_master.csv" if scored else "master.csv"), "csv")
