"""Reading and writing the account master (and the scored master) by path.

Parquet keeps the declared types. CSV (header row, doubled-quote escaping,
multi-line text allowed) is read back as text and cast by column name to the
master's declared types, so a CSV master round-trips to the same typed table.
Writers never write over the path they read from: callers pass a new path for
scored output, and a write into an existing path fails unless ``overwrite``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import iso_date, nan_to_null
from churnlens.schemas import MASTER_COLUMNS

#: Header row, inner quotes doubled, no blanks trimmed.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

SCORED_COLUMNS = MASTER_COLUMNS + [("churn_risk_score", "double")]


def _typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    present = set(df.columns)
    out = []
    for name, target in columns:
        if name not in present:
            continue
        c = F.col(name)
        if target == "date":
            out.append(iso_date(c).alias(name))
        elif target in ("bigint", "int"):
            # Whole numbers may be written as "4.0", but large ones lose digits on the way through double.
            out.append(F.coalesce(c.try_cast(target), c.try_cast("double").try_cast(target)).alias(name))
        elif target == "double":
            out.append(nan_to_null(c.try_cast("double")).alias(name))
        else:
            out.append(c.try_cast(target).alias(name))
    extra = [F.col(c) for c in df.columns if c not in {n for n, _ in columns}]
    return df.select(*out, *extra)


def read_master(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The master (scored or not) stored at ``path``, with declared types."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # An unquoted empty field is null and a quoted one empty text, so null needs a mark that no text has.
        text = (spark.read.options(**CSV).option("multiLine", True)
                .option("nullValue", "\x00null").option("emptyValue", "").csv(path))
        return _typed(text, SCORED_COLUMNS)
    raise ValueError(f"unsupported format {fmt!r}")


def write_master(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = False
                 ) -> None:
    """Write the master (or the scored master) to ``path`` as Parquet or CSV."""
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV).option("nullValue", "").option("emptyValue", '""').csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
