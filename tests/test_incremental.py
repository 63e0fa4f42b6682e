"""Merging deliveries gives the full build's master; merges are idempotent and resumable."""

from pyspark.sql import functions as F

from churnlens.operators.reference_sql import ACCOUNT_MASTER_SQL
from churnlens.plans.incremental import MasterMerger
from churnlens.schemas import TABLES
from churnlens.sources.raw import read_tables
from support import assert_same_rows, data_dir, duck_frame

DATES = {"accounts": "signup_date", "subscriptions": "start_date",
         "feature_usage": "usage_date", "support_tickets": "submitted_at",
         "churn_events": "churn_date"}


def halves(raw):
    """Two deliveries split by date (undated rows in the second), the second also
    re-delivering part of the first."""
    early = {t: df.where(F.year(DATES[t]) <= 2023) for t, df in raw.items()}
    late = {t: df.where(~(F.year(DATES[t]) <= 2023) | F.col(DATES[t]).isNull())
            .unionByName(early[t].sample(fraction=0.3, seed=2)) for t, df in raw.items()}
    return [("first", early), ("second", late)]


def test_merged_master_equals_full_build(spark, store_root):
    folder = data_dir("odd")
    raw = read_tables(spark, folder)
    merger = MasterMerger(spark, store_root)
    slices = halves(raw)
    master = merger.merge_all(slices)
    want = duck_frame(folder, ACCOUNT_MASTER_SQL)
    assert_same_rows(master, want, ["account_id"], rel=1e-9)
    # Merging the same rows again changes nothing, under whatever name.
    assert merger.merge("first", slices[0][1]) is False
    assert merger.merge("first again", slices[0][1]) is False
    assert merger.merge("third", {t: df.where(F.col(DATES[t]).isNotNull()) for t, df in raw.items()})
    assert_same_rows(merger.master(), want, ["account_id"], rel=1e-9)


def test_restart_resumes_after_a_stopped_merge(spark, store_root):
    folder = data_dir("odd")
    raw = read_tables(spark, folder)
    slices = halves(raw)
    merger = MasterMerger(spark, store_root)
    merger.merge(*slices[0])
    # A merge that stopped before its commit leaves an uncommitted run behind.
    stopped = merger.store.begin()
    stopped.write_table(raw["accounts"], "accounts")
    assert merger.merged_slices() == ["first"]
    fresh = MasterMerger(spark, store_root)
    master = fresh.merge_all(slices)
    assert fresh.merged_slices() == ["first", "second"]
    assert_same_rows(master, duck_frame(folder, ACCOUNT_MASTER_SQL), ["account_id"], rel=1e-9)


def test_new_rows_under_a_known_name_are_merged(spark, store_root):
    raw = read_tables(spark, data_dir("odd"))
    merger = MasterMerger(spark, store_root)
    merger.merge("2026", {t: df.where(F.year(DATES[t]) <= 2023) for t, df in raw.items()})
    assert merger.merge("2026", raw)
    assert_same_rows(merger.master(), duck_frame(data_dir("odd"), ACCOUNT_MASTER_SQL), ["account_id"], rel=1e-9)


def test_every_table_has_a_date_to_slice_on():
    assert set(DATES) == set(TABLES)


def test_any_split_gives_the_full_build(spark, store_root):
    from churnlens.schemas import RAW_KEYS

    folder = data_dir("odd")
    raw = read_tables(spark, folder)
    # Rows dealt into three deliveries by key hash: usage often arrives before
    # its subscription, and tickets before their account.
    slices = [(f"part-{i}", {t: df.where(F.abs(F.hash(RAW_KEYS[t])) % 3 == i)
                             for t, df in raw.items()}) for i in range(3)]
    master = MasterMerger(spark, store_root).merge_all(slices)
    assert_same_rows(master, duck_frame(folder, ACCOUNT_MASTER_SQL), ["account_id"], rel=1e-9)
