"""Helpers shared by the tests: test-data location, DuckDB views, frame comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events")


def data_dir(name: str) -> str:
    """Folder of one test-data set (``sf0.01``, ``odd``, ...) below ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{name}"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for path in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return v.tolist()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 \
            else a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None,
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """The Spark result equals ``expected`` as a set of rows (ordered when ``key`` is None)."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    if key:
        plain = lambda c: c.map(tuple) if len(c) and isinstance(c.iloc[0], np.ndarray) else c
        got = got.sort_values(key, kind="stable", key=plain).reset_index(drop=True)
        expected = expected.sort_values(key, kind="stable", key=plain).reset_index(drop=True)
    g, e = rows_of(got, columns), rows_of(expected, columns)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(columns, rg, re_):
            assert same_value(a, b, rel, abs_tol), \
                f"row {i} column {c}: {a!r} != {b!r}\n{rg}\n{re_}"


def frame(spark, table: str, rows: list[dict]):
    """A raw table as delivered (text dates stay text) from a few dict rows, bound to
    the declared schema; missing columns are null."""
    from churnlens.schemas import RAW_SCHEMAS, TEXT_DATE_COLUMNS
    from churnlens.sources.raw import bind_schema

    types = [(c, "string" if TEXT_DATE_COLUMNS.get(table) == c else t)
             for c, t in RAW_SCHEMAS[table]]
    schema = ", ".join(f"{c} {t}" for c, t in types)
    names = [c for c, _ in types]
    df = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)
    return bind_schema(df, table)


def raw_tables(spark, **tables):
    """All five raw tables from dict rows; unnamed tables are empty."""
    from churnlens.schemas import TABLES

    return {t: frame(spark, t, tables.get(t, [])) for t in TABLES}
