"""Reading exports: CSV text bound by header name, dirty values, copies, round trips."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from churnlens.sources.raw import drop_copies, read_raw
from churnlens.sources.store import RunStore

# Made-up rows for the test: columns shuffled, a doubled quote, booleans as
# True/False, an integer written as 4.0, the country code NA, a bad date.
ACCOUNTS_CSV = [
    'churn_flag,seats,account_id,country,account_name,industry,signup_date,referral_source,'
    'plan_tier,is_trial',
    'True,4.0,A-1,NA,"Acme ""Quoted"" Ltd",DevTools,2024-01-05,ads,Pro,False',
    'False,,A-2,DE,"Tab\there, comma",EdTech,2023-02-30,organic,Basic,',
    'True,4.0,A-1,NA,"Acme ""Quoted"" Ltd",DevTools,2024-01-05,ads,Pro,False',
]

# Made-up churn events: feedback text with a quoted line break, a NaN refund.
CHURN_CSV = [
    'account_id,churn_event_id,churn_date,reason_code,refund_amount_usd,feedback_text,'
    'preceding_upgrade_flag,preceding_downgrade_flag,is_reactivation',
    'A-1,C-1,2025-02-29,pricing,NaN,"Too expensive.\nWe may return",False,True,False',
    'A-2,C-2,2025-03-01,support,12.5,,True,False,True',
]


def write_text(spark, path, lines):
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1) \
        .write.text(path)


def test_csv_is_bound_by_name_and_cleaned(spark, store_root):
    path = f"{store_root}/accounts_csv"
    write_text(spark, path, ACCOUNTS_CSV)
    raw = read_raw(spark, path, "accounts", fmt="csv")
    assert raw.count() == 3
    rows = {r["account_id"]: r for r in drop_copies(raw, "accounts").collect()}
    assert set(rows) == {"A-1", "A-2"}
    a1, a2 = rows["A-1"], rows["A-2"]
    assert a1["account_name"] == 'Acme "Quoted" Ltd' and a1["country"] == "NA"
    assert a1["seats"] == 4 and a1["churn_flag"] is True and a1["is_trial"] is False
    assert a1["signup_date"] == dt.date(2024, 1, 5)
    assert a2["account_name"] == "Tab\there, comma"
    assert a2["signup_date"] is None and a2["seats"] is None and a2["is_trial"] is None


def test_csv_churn_events_keep_multiline_text(spark, store_root):
    path = f"{store_root}/churn_csv"
    write_text(spark, path, CHURN_CSV)
    rows = {r["churn_event_id"]: r for r in read_raw(spark, path, "churn_events",
                                                     fmt="csv").collect()}
    assert rows["C-1"]["feedback_text"] == "Too expensive.\nWe may return"
    assert rows["C-1"]["churn_date"] is None and rows["C-1"]["refund_amount_usd"] is None
    assert rows["C-2"]["churn_date"] == dt.date(2025, 3, 1)
    assert rows["C-2"]["refund_amount_usd"] == 12.5 and rows["C-2"]["is_reactivation"] is True


def test_parquet_round_trip_through_a_committed_run(spark, store_root):
    raw = read_raw(spark, f"{__import__('support').data_dir('odd')}/churn_events.parquet",
                   "churn_events")
    store = RunStore(spark, store_root)
    run = store.begin()
    stored = run.write_table(raw, "churn_events")
    run.commit()
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, raw.collect()))
    assert stored.schema == raw.schema


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]),
                          st.integers(min_value=-3, max_value=5)), min_size=1, max_size=30))
def test_copies_count_once(spark, rows):
    # Rows equal in the key are whole-row copies, as in the exports.
    value_of = {}
    for key, value in rows:
        value_of.setdefault(key, value)
    data = [dict(churn_event_id=k, account_id=f"acct-{value_of[k]}") for k, _ in rows]
    from support import frame

    df = frame(spark, "churn_events", data)
    assert drop_copies(df, "churn_events", ["account_id"]).count() == len(value_of)


def test_master_round_trips_through_csv_and_parquet(spark, store_root):
    from pyspark.sql import functions as F

    from churnlens.plans.build import master_from_tables
    from churnlens.sources.master_io import read_master, write_master
    from support import assert_same_rows, data_dir

    master = master_from_tables(spark, data_dir("odd")).withColumn(
        "churn_risk_score", F.lit(0.25)).cache()
    want = master.toPandas()
    for fmt in ("csv", "parquet"):
        path = f"{store_root}/scored_{fmt}"
        write_master(master, path, fmt)
        back = read_master(spark, path, fmt)
        assert [(f.name, f.dataType) for f in back.schema.fields] == \
            [(f.name, f.dataType) for f in master.schema.fields]
        assert_same_rows(back, want, ["account_id"], rel=1e-15)
    master.unpersist()


def test_load_tables_types_and_drops_copies(spark):
    from churnlens.schemas import RAW_KEYS, RAW_SCHEMAS
    from churnlens.sources.raw import load_tables
    from support import data_dir

    tables = load_tables(spark, data_dir("odd"))
    for name, df in tables.items():
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == \
            [(c, t) for c, t in RAW_SCHEMAS[name]]
        assert df.count() == df.select(RAW_KEYS[name]).distinct().count()
