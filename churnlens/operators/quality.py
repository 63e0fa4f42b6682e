"""Checks on the raw exports before the monthly build.

``data_quality_report`` counts, per table, re-delivered copies, missing and
dangling references and unreadable dates. ``orphan_rows`` lists the child rows
whose reference is missing or dangling, so they can be stored apart and
repaired.

Both collapse each child table by reference value before looking at the
parent: a reference held by a large share of all rows (one very large
subscription, say) becomes a single pre-aggregated row, and only those rows are
joined to the parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import is_bad_date
from churnlens.schemas import RAW_KEYS, REFERENCES, TABLES, TEXT_DATE_COLUMNS

# So many reference values at most are copied to every executor.
BROADCAST_VALUES = 1_000_000

QUALITY_COLUMNS = ["table_name", "rows", "repeated_rows", "null_refs", "orphan_refs",
                   "bad_dates"]


def _parent_keys(raw: dict[str, DataFrame], parent: str, key: str) -> DataFrame:
    return raw[parent].select(F.col(key).alias("_parent")).where(
        F.col("_parent").isNotNull()).distinct()


def table_quality(raw: dict[str, DataFrame], table: str) -> DataFrame:
    """One row of the quality report for ``table``.

    ``raw`` holds the typed exports with text dates left as text (see
    ``read_raw(parse_dates=False)``), copies included.
    """
    key = RAW_KEYS[table]
    ref = REFERENCES.get(table, (None,))[0]
    date_col = TEXT_DATE_COLUMNS.get(table)
    bad = is_bad_date(date_col) if date_col else F.lit(False)
    cols = [key] + ([ref] if ref else []) + ([date_col] if date_col else [])
    # Copies repeat the whole row, so grouping by these columns groups the copies.
    per_row = raw[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    zero = F.lit(0).cast("bigint")
    if ref is None:
        stats = per_row.agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct"),
                            F.count_if(bad).alias("bad_dates"))
        rows = F.coalesce("rows", zero)  # an empty table has no sum
        return stats.select(F.lit(table).alias("table_name"), rows.alias("rows"),
                            (rows - F.col("distinct")).alias("repeated_rows"),
                            zero.alias("null_refs"), zero.alias("orphan_refs"),
                            F.col("bad_dates").cast("bigint").alias("bad_dates"))
    _, parent, parent_key = REFERENCES[table]
    per_ref = per_row.groupBy(ref).agg(F.sum("copies").alias("rows"),
                                       F.count(F.lit(1)).alias("distinct"),
                                       F.count_if(bad).alias("bad_dates"))
    resolved = per_ref.join(_parent_keys(raw, parent, parent_key),
                            F.col(ref) == F.col("_parent"), "left")
    stats = resolved.agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct").alias("distinct"),
        F.sum(F.when(F.col(ref).isNull(), F.col("distinct"))).alias("null_refs"),
        F.sum(F.when(F.col(ref).isNotNull() & F.col("_parent").isNull(), F.col("distinct")))
        .alias("orphan_refs"),
        F.sum("bad_dates").alias("bad_dates"))
    return stats.select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce((F.col("rows") - F.col("distinct")).cast("bigint"), zero)
        .alias("repeated_rows"),
        F.coalesce(F.col("null_refs").cast("bigint"), zero).alias("null_refs"),
        F.coalesce(F.col("orphan_refs").cast("bigint"), zero).alias("orphan_refs"),
        F.coalesce(F.col("bad_dates").cast("bigint"), zero).alias("bad_dates"))


def data_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, repeated rows, null and dangling references, bad dates."""
    out = None
    for table in TABLES:
        part = table_quality(raw, table)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct child rows whose parent reference is null or matches no parent.

    Columns: table_name, row_id (the row's key), ref_id and reason
    (``'null_ref'`` or ``'orphan'``). The dangling reference values are found
    first, on one row per value. Unless there are very many, they are copied to
    the executors, so that only the rows found are shuffled to drop their copies.
    """
    out = None
    for table, (ref, parent, parent_key) in REFERENCES.items():
        rows = raw[table].select(F.col(RAW_KEYS[table]).alias("row_id"), F.col(ref).alias("ref_id"))
        refs = rows.select("ref_id").where(F.col("ref_id").isNotNull()).distinct()
        dangling = refs.join(_parent_keys(raw, parent, parent_key),
                             F.col("ref_id") == F.col("_parent"), "left_anti").checkpoint()
        if dangling.count() <= BROADCAST_VALUES:
            dangling = F.broadcast(dangling)
        orphans = rows.join(dangling, "ref_id", "left_semi").select("row_id", "ref_id")
        found = orphans.unionByName(rows.where(F.col("ref_id").isNull())).distinct()
        reason = F.when(F.col("ref_id").isNull(), "null_ref").otherwise("orphan")
        part = found.select(F.lit(table).alias("table_name"), "row_id", "ref_id",
                            reason.alias("reason"))
        out = part if out is None else out.unionByName(part)
    return out
