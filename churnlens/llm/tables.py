"""Small helpers on DataFrames that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A table is copied to all executors only if it was counted to have no more rows than this.
BROADCAST_ROWS = 1_000_000

#: So many texts at most go to a Python process at once.
BATCH_TEXTS = 1000


def bound_batches(spark: SparkSession) -> None:
    """From now on, the session passes at most BATCH_TEXTS rows at once to Python processes.

    Spark's own bound suits narrow rows. A batch of whole texts is held several times over, on both
    sides, while the next one is on its way.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_TEXTS:
        spark.conf.set(setting, BATCH_TEXTS)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`table`, computed once, with a broadcast hint if it has at most `rows` narrow rows."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= rows else table


def fold(doc_id: str, folds: int = 5) -> Column:
    """Which of `folds` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def with_computed(table: DataFrame, name: str, value: Column) -> DataFrame:
    """`table` with the column `name`, computed once for each row however often it is used.

    The optimizer copies an expression to every place that uses its column, but not out of explode.
    """
    return table.drop(name).select("*", F.explode_outer(F.array(value)).alias(name))
