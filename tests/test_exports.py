"""CSV exports of the master keep every value."""

import datetime as dt

from churnlens.plans import exports
from churnlens.sources.master_io import read_master, write_master
from support import data_dir


def test_odd_text_survives_csv(spark, store_root):
    texts = ['a,b', 'say "hi"', "two\nlines", "cr\rhere", "crlf\r\nend", "  padded\t ", "NA", "0", "", None, "back\\slash", '"', "#no comment", "名前", "null", "\\", 'x\\"y']
    rows = [(str(i), t, dt.date(2024, 1, 31), 0.1 + i / 3, 2**53 + i, True) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "account_id string, account_name string, signup_date date, avg_mrr double, total_usage bigint, is_trial boolean")
    write_master(table, f"{store_root}/m.csv", "csv")
    # Keyed by id, as some texts are null.
    assert sorted(read_master(spark, f"{store_root}/m.csv", "csv").select(table.columns).collect()) == sorted(table.collect())
