"""Reading the five raw exports with declared types.

Columns are bound by header name and cast to the declared type, so column order
in the file does not matter. Text dates are parsed strictly (bad text becomes
null), NaN amounts become null, and re-delivered copies are dropped by key.
Parquet is the default format; CSV exports (header row, doubled-quote escaping)
are read as text first and cast by name, which also reads integers written as
``4.0`` and keeps the country code ``NA`` as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import iso_date, nan_to_null
from churnlens.schemas import RAW_KEYS, RAW_SCHEMAS, TABLES, TEXT_DATE_COLUMNS


def table_path(base_dir: str, table: str, fmt: str = "parquet", prefix: str = "") -> str:
    """Location of one raw export inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{prefix}{table}.{fmt}"


def _cast(source: Column, source_type: T.DataType, target: str) -> Column:
    if target == "date":
        if isinstance(source_type, T.DateType):
            return source
        if isinstance(source_type, (T.TimestampType, T.TimestampNTZType)):
            return source.cast("date")
        return iso_date(source)
    if target == "bigint" and isinstance(source_type, T.StringType):
        # Integers exported as "4.0" read through double.
        return source.try_cast("double").try_cast("bigint")
    if target == "double":
        # Every double in these exports is an amount or a duration: NaN means missing.
        return nan_to_null(source if not isinstance(source_type, T.StringType)
                           else source.try_cast("double"))
    return source.try_cast(target)


def bind_schema(df: DataFrame, table: str, keep_extra: bool = False,
                parse_dates: bool = True) -> DataFrame:
    """Select the declared columns of ``table`` by name, cast to declared types.

    A declared column missing from the input becomes a typed null, except the key,
    which must be present. Undeclared columns are dropped unless ``keep_extra``.
    With ``parse_dates=False`` the text date columns stay text, for checks that
    need to see what was delivered.
    """
    declared = RAW_SCHEMAS[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    key = RAW_KEYS[table]
    if key not in present:
        raise ValueError(f"{table}: key column {key!r} is missing")
    cols = []
    for name, target in declared:
        if name not in present:
            cols.append(F.lit(None).cast(target).alias(name))
            continue
        source_type = present[name]
        if not parse_dates and TEXT_DATE_COLUMNS.get(table) == name:
            cols.append(F.col(name).cast("string").alias(name))
            continue
        cols.append(_cast(F.col(name), source_type, target).alias(name))
    if keep_extra:
        names = {n for n, _ in declared}
        cols += [F.col(c) for c in df.columns if c not in names]
    return df.select(*cols)


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
             keep_extra: bool = False, parse_dates: bool = True) -> DataFrame:
    """Read one raw export as-is (copies included) with the declared schema."""
    if table not in RAW_SCHEMAS:
        raise ValueError(f"unknown table {table!r}; expected one of {TABLES}")
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        # Everything as text first: an explicit schema would bind by position.
        df = (spark.read.option("header", True).option("escape", '"')
              # Names and comments may hold line breaks. An unquoted empty field is null and a
              # quoted one empty text, so null needs a mark that no text has.
              .option("multiLine", table in ("accounts", "churn_events"))
              .option("nullValue", "\x00null").option("emptyValue", "")
              .option("mode", "PERMISSIVE").csv(path))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return bind_schema(df, table, keep_extra=keep_extra, parse_dates=parse_dates)


def drop_copies(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Keep each row once; re-delivered copies are whole-row duplicates.

    With ``columns``, only the key plus those columns are kept, and the copies
    are dropped after that projection: the scan reads only what the caller needs
    and the de-duplication shuffles only those bytes. Rows are first
    hash-partitioned by the table's key, so copies meet in one task and the
    result comes out clustered by key (a later join or grouping on the key needs
    no second shuffle). Because rows equal in the key are exact copies, the
    hash aggregation over the kept columns equals de-duplicating by key
    (``dropDuplicates`` on a key would plan a sort-based aggregation for the
    text columns).
    """
    key = RAW_KEYS[table]
    if columns is not None:
        df = df.select(key, *[c for c in columns if c != key])
    return df.repartition(key).distinct()


def load_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Typed, de-duplicated raw table."""
    return drop_copies(read_raw(spark, path, table, fmt), table)


def load_accounts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Accounts with ``signup_date`` parsed strictly and copies dropped."""
    return load_table(spark, path, "accounts", fmt)


def load_subscriptions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Subscriptions with NaN amounts as null and copies dropped."""
    return load_table(spark, path, "subscriptions", fmt)


def load_feature_usage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Feature usage events, each event once."""
    return load_table(spark, path, "feature_usage", fmt)


def load_support_tickets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Support tickets with NaN durations as null and copies dropped."""
    return load_table(spark, path, "support_tickets", fmt)


def load_churn_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Churn events with ``churn_date`` parsed strictly and copies dropped."""
    return load_table(spark, path, "churn_events", fmt)


def read_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet",
                prefix: str = "") -> dict[str, DataFrame]:
    """All five raw exports as typed frames, copies still included."""
    return {t: read_raw(spark, table_path(base_dir, t, fmt, prefix), t, fmt) for t in TABLES}


def load_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet",
                prefix: str = "") -> dict[str, DataFrame]:
    """All five raw exports, typed and de-duplicated."""
    return {t: drop_copies(df, t) for t, df in read_tables(spark, base_dir, fmt, prefix).items()}


def stage_exports(spark: SparkSession, csv_dir: str, staged_dir: str, prefix: str = "") -> str:
    """Turn CSV exports named ``<prefix><table>.csv`` into the Parquet folder that every job reads.

    Text is read once, however many jobs follow. Text dates stay as delivered, for the
    quality checks. Returns ``staged_dir``, which must be new.
    """
    for table in TABLES:
        rows = read_raw(spark, table_path(csv_dir, table, "csv", prefix), table, "csv", parse_dates=False)
        rows.write.parquet(table_path(staged_dir, table))
    return staged_dir
