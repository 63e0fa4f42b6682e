"""Versioned storage of job outputs with an all-or-nothing commit.

A job writes every output of one run into a fresh folder
``<root>/run=<run id>/<name>`` and, only after all of them are complete, drops
an empty ``_COMMITTED`` marker into the run folder. Readers take the newest
committed run. A job stopped half way leaves an uncommitted folder that no
reader ever sees, and a rerun simply commits a new run, so there is always
exactly one complete, consistent set of outputs and never a mix of two runs.

Run ids start with a UTC timestamp, so they sort by time. Older runs are kept
for rollback; removing them is left to the operator's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random tag."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) handles for ``path`` through the session's Hadoop settings."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (overwriting one that exists)."""
    fs, hpath = hadoop_path(spark, path)
    fs.create(hpath, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when ``path`` does not exist."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


class Run:
    """One run's output folder. Nothing in it is visible until :meth:`commit`."""

    def __init__(self, spark: SparkSession, root: str, run_id: str):
        self.spark = spark
        self.root = root
        self.run_id = run_id
        self.folder = f"{root}/run={run_id}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None
                    ) -> DataFrame:
        """Write ``df`` as Parquet under this run and return a frame reading it back."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def commit(self, inputs: str | None = None) -> None:
        """Make the run visible; ``inputs`` names the input data that it was made from."""
        if inputs:
            touch(self.spark, f"{self.folder}/_INPUTS-{inputs}")
        touch(self.spark, f"{self.folder}/{COMMIT_MARKER}")

    @property
    def committed(self) -> bool:
        return path_exists(self.spark, f"{self.folder}/{COMMIT_MARKER}")


class RunStore:
    """The runs of one job below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self, run_id: str | None = None) -> Run:
        return Run(self.spark, self.root, run_id or new_run_id())

    def committed_runs(self) -> list[Run]:
        """Committed runs, oldest first."""
        runs = []
        for name in sorted(list_dirs(self.spark, self.root)):
            if name.startswith("run="):
                run = Run(self.spark, self.root, name[len("run="):])
                if run.committed:
                    runs.append(run)
        return runs

    def latest(self, part: str | None = None, inputs: str | None = None) -> Run | None:
        """The newest committed run, if asked for of those that hold ``part`` or were made from ``inputs``."""
        for name in sorted(list_dirs(self.spark, self.root), reverse=True):
            if name.startswith("run="):
                run = Run(self.spark, self.root, name[len("run="):])
                wanted = [COMMIT_MARKER] + [part] * bool(part) + [f"_INPUTS-{inputs}"] * bool(inputs)
                if all(path_exists(self.spark, run.path(w)) for w in wanted):
                    return run
        return None

    def read_table(self, name: str) -> DataFrame:
        run = self.latest(name)
        if run is None:
            raise FileNotFoundError(f"no committed run with {name!r} below {self.root}")
        return self.spark.read.parquet(run.path(name))


def file_table(spark: SparkSession, *paths: str) -> DataFrame:
    """(path, modificationTime, length) of every file at ``paths``; their contents are not read."""
    session = spark.newSession()
    # Only names are read, so a few tasks do for any volume of data.
    session.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 60))
    files = session.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return files.select("path", "modificationTime", "length")


#: A folder with more files is listed by Spark tasks.
LISTED_FILES = 1000


def list_files(spark: SparkSession, *paths: str) -> list[tuple[str, int, int]] | None:
    """(path, length, modification time) of every file at ``paths``, sorted; None if there are over LISTED_FILES."""
    places = [hadoop_path(spark, path) for path in paths]
    if sum(fs.getContentSummary(hpath).getFileCount() for fs, hpath in places) > LISTED_FILES:
        return None
    found = []
    for fs, hpath in places:
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def write_committed(spark: SparkSession, root: str, tables: dict[str, DataFrame]
                    ) -> tuple[Run, dict[str, DataFrame]]:
    """Write ``tables`` as one run below ``root``, commit it, and read them back."""
    run = RunStore(spark, root).begin()
    stored = {name: run.write_table(df, name) for name, df in tables.items()}
    run.commit()
    return run, stored
