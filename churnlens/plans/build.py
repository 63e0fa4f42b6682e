"""Building the account master from a folder of raw exports, and where its results are kept.

``master_from_tables`` is the lazy plan (nothing runs until an action).
``build_account_master`` runs the monthly build and stores the result as a
committed run, so a build stopped half way never leaves a partial or doubled
master behind. Masters, models and scores of one dataset are runs of one store,
each marked with the inputs it was made from. Reports read the stored master
if it was made from the present inputs by the present code (filters and column
pruning then reach its Parquet scan); otherwise they use the lazy plan.
"""

from __future__ import annotations

import hashlib
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.master import build_master
from churnlens.schemas import TABLES
from churnlens.session import dataset_root, has_storage
from churnlens.sources.raw import read_tables, table_path
from churnlens.sources.store import RunStore, file_table, list_files


def master_from_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The account master as one lazy plan over the raw exports in ``raw_dir``."""
    return build_master(read_tables(spark, raw_dir))


def results_store(spark: SparkSession, raw_dir: str) -> RunStore:
    """Masters, models and scores made from the exports in ``raw_dir``."""
    return RunStore(spark, f"{dataset_root(spark, raw_dir)}/results")


def build_account_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the master, store it as a new committed run and return the stored table.

    The previous master stays readable until the new one is committed; readers
    of :func:`stored_master` switch to the new one at the commit.
    """
    inputs = input_fingerprint(spark, raw_dir)
    run = results_store(spark, raw_dir).begin()
    stored = run.write_table(master_from_tables(spark, raw_dir), "master")
    run.commit(inputs)
    return stored


def report_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored master if it was made from the present inputs, else the lazy plan."""
    if has_storage(spark):
        store = results_store(spark, raw_dir)
        # The inputs are looked at only if there is a master at all.
        if store.latest("master"):
            run = store.latest("master", input_fingerprint(spark, raw_dir))
            if run:
                return spark.read.parquet(run.path("master"))
    return master_from_tables(spark, raw_dir)


def current_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored master of the present inputs, for jobs that go over it several times: built first if there is none."""
    run = results_store(spark, raw_dir).latest("master", input_fingerprint(spark, raw_dir))
    return spark.read.parquet(run.path("master")) if run else build_account_master(spark, raw_dir)


def stored_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The latest committed master built from ``raw_dir``, even if newer exports lie there by now."""
    return results_store(spark, raw_dir).read_table("master")


@cache
def _code_fingerprint() -> str:
    """A digest of the modules that the stored results depend on."""
    digest = hashlib.sha1()
    for package in ("churnlens", "churnlens.functions", "churnlens.ml", "churnlens.operators", "churnlens.sources"):
        for module in sorted(resources.files(package).iterdir(), key=lambda m: m.name):
            if module.name.endswith(".py"):
                digest.update(module.read_bytes())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, raw_dir: str) -> str:
    """A digest of every input file's path, size and modification time, and of the code that reads them.

    Results with the same fingerprint are those that a new run would give. A report asks for it each time, so
    a few files are listed without a Spark job. Many are compared by Spark tasks, and only a count
    and a sum of hashes come back.
    """
    paths = [table_path(raw_dir, t) for t in TABLES]
    if (listed := list_files(spark, *paths)) is not None:
        return hashlib.sha1(f"{_code_fingerprint()}|{listed}".encode()).hexdigest()[:16]
    files = file_table(spark, *paths)
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    found = files.agg(F.count(F.lit(1)), total).first()
    return hashlib.sha1(f"{_code_fingerprint()}|{found[0]}|{found[1]}".encode()).hexdigest()[:16]
