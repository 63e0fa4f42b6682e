"""Committed runs: readers see only complete runs, newest first."""

import pytest

from churnlens.sources.store import RunStore


def test_only_committed_runs_are_visible(spark, store_root):
    store = RunStore(spark, store_root)
    assert store.latest() is None
    one = store.begin()
    one.write_table(spark.range(3), "t")
    assert store.latest() is None
    with pytest.raises(FileNotFoundError):
        store.read_table("t")
    one.commit()
    assert store.read_table("t").count() == 3
    two = store.begin()
    two.write_table(spark.range(5), "t")
    assert store.read_table("t").count() == 3
    two.commit()
    assert store.read_table("t").count() == 5
    assert [r.run_id for r in store.committed_runs()] == [one.run_id, two.run_id]
