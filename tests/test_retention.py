"""Subscription state, retention curves, pauses, shifts and active accounts: plain SQL and cases worked by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from churnlens.ml.themes import comment_themes
from churnlens.operators import activity, retention, retention_sql, sequences, subscription_state
from churnlens.plans import jobs
from churnlens.streaming import silence
from support import assert_same_rows, data_dir, duck_frame, frame, raw_tables

DAY = dt.date
CASES = [
    (jobs.ticket_account_state, retention_sql.TICKET_ACCOUNT_STATE_SQL, 1),
    (jobs.mrr_movements, retention_sql.MRR_MOVEMENTS_SQL, 1),
    (jobs.time_to_churn_curves, retention_sql.TIME_TO_CHURN_SQL, 3),
    (jobs.usage_breaks, retention_sql.USAGE_BREAKS_SQL, 2),
    (jobs.usage_shift_month, retention_sql.USAGE_SHIFT_SQL, 1),
    (jobs.feature_sequences_before_churn, retention_sql.FEATURE_SEQUENCES_SQL, 1),
    (silence.silent_account_alerts_stream, retention_sql.SILENT_ACCOUNTS_SQL, 1),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_result_equals_plain_sql(spark, job, sql, keys, folder):
    found = job(spark, data_dir(folder))
    if "sequence" in found.columns:
        found = found.withColumn("sequence", F.array_join("sequence", " > "))
        sql = f"SELECT * REPLACE (array_to_string(sequence, ' > ') AS sequence) FROM ({sql})"
    assert_same_rows(found, duck_frame(data_dir(folder), sql), found.columns[:keys], rel=1e-9, abs_tol=1e-6)


def test_ticket_sees_what_ran_on_its_day(spark):
    subs = [("s1", DAY(2024, 1, 10), DAY(2024, 3, 5), "Basic", 2, 10.0), ("s3", DAY(2024, 2, 1), None, None, None, float("nan")),
            ("s2", DAY(2024, 2, 1), DAY(2024, 2, 2), "Pro", 5, 50.5), ("s4", DAY(2024, 3, 5), None, "Enterprise", 9, 99.0)]
    names = ("subscription_id", "start_date", "end_date", "plan_tier", "seats", "mrr_amount")
    asked = {"t1": (1, 9), "t2": (1, 10), "t3": (2, 1), "t4": (2, 29), "t5": (3, 4), "t6": (3, 5)}
    tickets = [{"ticket_id": t, "account_id": "a", "submitted_at": dt.datetime(2024, *d, 23, 59)} for t, d in asked.items()]
    tickets += [{"ticket_id": "t7", "submitted_at": dt.datetime(2024, 2, 1)}]
    raw = raw_tables(spark, support_tickets=tickets, subscriptions=[{"account_id": "a", **dict(zip(names, s))} for s in subs])
    found = subscription_state.ticket_account_state(raw["support_tickets"], raw["subscriptions"]).collect()
    assert {r.ticket_id: (r.plan_tier, r.active_subscriptions, r.seats, r.mrr) for r in found} == {
        "t1": (None, 0, 0, 0.0), "t2": ("Basic", 1, 2, 10.0), "t3": ("Pro", 3, 7, 60.5), "t4": (None, 2, 2, 10.0),
        "t5": (None, 2, 2, 10.0), "t6": ("Enterprise", 2, 9, 99.0), "t7": (None, 0, 0, 0.0)}
    none = raw_tables(spark)
    assert subscription_state.ticket_account_state(none["support_tickets"], raw["subscriptions"]).isEmpty()
    assert subscription_state.ticket_account_state(raw["support_tickets"], none["subscriptions"]).count() == 7


def test_revenue_moves_between_months(spark):
    subs = [("a", DAY(2024, 1, 31), DAY(2024, 3, 31), 10.0), ("a", DAY(2024, 2, 1), DAY(2024, 2, 29), 99.0), ("a", DAY(2024, 2, 2), DAY(2024, 3, 1), 5.0),
            ("a", DAY(2024, 5, 1), None, 7.0), (None, DAY(2024, 1, 1), None, 1.0), ("b", DAY(2024, 1, 1), None, -3.0)]
    names = ("account_id", "start_date", "end_date", "mrr_amount")
    table = frame(spark, "subscriptions", [{"subscription_id": str(i), **dict(zip(names, s))} for i, s in enumerate(subs)])
    found = [tuple(r)[1:] for r in subscription_state.mrr_movements(table, DAY(2024, 1, 1), DAY(2024, 6, 1)).orderBy("month").collect()]
    #        opening, new, returned, expansion, contraction, lost, closing
    assert found == [(0, 10, 0, 0, 0, 0, 10), (10, 0, 0, 5, 0, 0, 15), (15, 0, 0, 0, 0, 15, 0),
                     (0, 0, 0, 0, 0, 0, 0), (0, 0, 7, 0, 0, 0, 7), (7, 0, 0, 0, 0, 0, 7)]


def test_customers_that_have_not_left_count_as_at_risk(spark):
    signed = {"a": "2024-01-01", "b": "2024-01-01", "c": "2024-01-01", "d": "2024-02-30", "e": "2024-01-09", "f": "2024-01-01"}
    left = [("a", "2024-01-02"), ("a", "2024-01-03"), ("c", "2024-01-04"), ("b", "2024-06-01"), ("f", "2024-01-02"), ("f", "soon")]
    raw = raw_tables(spark, accounts=[{"account_id": a, "signup_date": d} for a, d in signed.items()],
                     churn_events=[{"churn_event_id": str(i), "account_id": a, "churn_date": d} for i, (a, d) in enumerate(left)])
    found = retention.time_to_churn_curves(raw["accounts"], raw["churn_events"], until=DAY(2024, 1, 3)).collect()
    assert [tuple(r) for r in found] == [("0", "0", 1, 3, 1, pytest.approx(2 / 3))]  # b and c still stay on 3 January
    found = retention.time_to_churn_curves(raw["accounts"], raw["churn_events"], until=DAY(2024, 1, 8)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.churned, round(r.staying, 4)) for r in found] == [(1, 3, 1, 0.6667), (3, 2, 1, 0.3333)]


def test_pauses_end_with_use_or_with_the_subscription(spark):
    used = [("s", DAY(2024, 3, 1)), ("s", DAY(2024, 4, 5)), ("s", DAY(2024, 4, 5)), ("s", DAY(2024, 5, 5)), ("x", DAY(2024, 1, 1)), (None, DAY(2024, 1, 1))]
    raw = raw_tables(spark, subscriptions=[{"subscription_id": "s", "account_id": "a", "end_date": DAY(2024, 6, 10)}],
                     feature_usage=[{"usage_id": str(i), "subscription_id": s, "usage_date": d} for i, (s, d) in enumerate(used)],
                     churn_events=[{"churn_event_id": d, "account_id": "a", "churn_date": d} for d in ("2024-02-01", "2024-05-05", "2024-06-30", "?")])
    found = retention.usage_breaks(raw["subscriptions"], raw["feature_usage"], raw["churn_events"], DAY(2026, 12, 31)).orderBy("last_use_date").collect()
    assert [tuple(r) for r in found] == [("s", DAY(2024, 3, 1), "a", DAY(2024, 4, 5), 35, 65), ("s", DAY(2024, 5, 5), "a", None, 36, 0)]


def shift(spark, uses, account="a"):
    used = [{"usage_id": str(m), "subscription_id": "s", "usage_date": DAY(2024, m, 3), "usage_count": n} for m, n in uses.items()]
    raw = raw_tables(spark, subscriptions=[{"subscription_id": "s", "account_id": account}], feature_usage=used)
    return [tuple(r)[1:] for r in retention.usage_shift_month(raw["subscriptions"], raw["feature_usage"]).collect()]


def test_shift_is_where_the_parts_vary_least(spark):
    assert shift(spark, {1: 10, 2: 10, 5: 4}) == [(DAY(2024, 3, 1), 10, pytest.approx(4 / 3), pytest.approx(1 - 32 / 3 / 100.8))]
    assert shift(spark, {1: 1, 2: 2, 3: 1}) == [(DAY(2024, 2, 1), 1, 1.5, pytest.approx(0.25))]  # the earlier of two equal splits
    assert shift(spark, {1: 3_000_000_000_001, 2: 3_000_000_000_001, 3: 3_000_000_000_000}) == [(DAY(2024, 3, 1), 3_000_000_000_001, 3_000_000_000_000, 1)]
    assert shift(spark, {1: 5, 2: 5}) == shift(spark, {1: 5}) == shift(spark, {1: None, 3: 5}, account=None) == []


def test_active_accounts_are_near_the_exact_count(spark):
    found = jobs.active_accounts(spark, data_dir("sf0.1")).toPandas()
    exact = duck_frame(data_dir("sf0.1"), retention_sql.ACTIVE_ACCOUNTS_SQL)
    found["month"], exact["month"] = found["month"].astype(str), exact["month"].astype(str).str[:10]
    both = found.merge(exact, on=["industry", "plan_tier", "month", "months"], how="outer", suffixes=("", "_exact"))
    assert len(both) == len(found) == len(exact) and not both.isna().any().any()
    assert ((both["active_accounts"] - both["active_accounts_exact"]).abs() <= 0.05 * both["active_accounts_exact"]).all()


def test_stored_activity_answers_other_spans(spark):
    jobs.active_accounts(spark, data_dir("sf0.01"))
    whole = activity.active_accounts(jobs.stored_activity(spark, data_dir("sf0.01")), DAY(2024, 6, 1), DAY(2024, 6, 1), lengths=[5], by=[])
    exact = duck_frame(data_dir("sf0.01"), """SELECT count(DISTINCT account_id) AS n FROM feature_usage JOIN subscriptions USING (subscription_id)
        JOIN accounts USING (account_id) WHERE usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-06-30'""")["n"][0]
    assert whole.count() == 1 and whole.first().active_accounts == pytest.approx(exact, rel=0.05)


def test_alerts_are_raised_and_withdrawn_while_usage_arrives(spark, store_root):
    subs = frame(spark, "subscriptions", [{"subscription_id": s, "account_id": a, "start_date": DAY(2024, 1, 1), "end_date": e} for s, a, e in [
        ("s1", "a", None), ("s2", "a", DAY(2024, 2, 1)), ("s3", "b", None), ("s4", "c", DAY(2024, 3, 1)), ("s5", "d", None)]])
    source, out = f"{store_root}/usage", f"{store_root}/alerts"

    def arrive(*used):
        rows = [{"usage_id": f"{s}{d}", "subscription_id": s, "usage_date": DAY(2024, *d)} for s, d in used]
        frame(spark, "feature_usage", rows).coalesce(1).write.mode("append").parquet(source)
        silence.run_silence_stream(spark, source, subs, out)
        changes = spark.read.parquet(f"{out}/changes").orderBy(F.desc("batch_id"), "account_id").collect()
        return {(r.account_id, r.change) for r in changes if r.batch_id == changes[0].batch_id}

    def standing():
        return {r.account_id: r.silent_days for r in silence.current_alerts(spark, out, subs).collect()}

    arrive(("s1", (1, 5)), ("s3", (1, 20)), ("s4", (1, 1)), (None, (1, 25)))
    assert standing() == {}
    assert arrive(("s3", (3, 10)), ("s1", (1, 5))) == {("a", "raised")} and standing() == {"a": 65}  # c has left, d never started
    # An event of an ended subscription arrives late and shows that the account was in use.
    assert arrive(("s2", (2, 20))) == {("a", "withdrawn")} and standing() == {}
    assert arrive(("unknown", (5, 1))) == {("a", "raised"), ("b", "raised")} and standing() == {"a": 71, "b": 52}
    silence.run_silence_stream(spark, source, subs, out)  # nothing new arrived
    assert standing() == {"a": 71, "b": 52} and len(silence._batches(spark, f"{out}/alerts")) == 4


def test_sequences_need_later_days(spark):
    used = [("s1", 1, "x"), ("s1", 2, "y"), ("s1", 2, "x"), ("s1", 3, "z"), ("s2", 5, "x"), ("s2", 5, "y"), ("s2", 6, "y"), ("s1", 9, "late")]
    raw = raw_tables(
        spark, accounts=[{"account_id": a} for a in "ab"], subscriptions=[{"subscription_id": f"s{i}", "account_id": a} for i, a in enumerate("ab", 1)],
        feature_usage=[{"usage_id": str(i), "subscription_id": s, "usage_date": DAY(2024, 1, d), "feature_name": f} for i, (s, d, f) in enumerate(used)],
        churn_events=[{"churn_event_id": "1", "account_id": "a", "churn_date": "2024-01-08"}])
    tables = [raw[t] for t in ("accounts", "subscriptions", "feature_usage", "churn_events")]
    found = sequences.sequences_before_churn(sequences.recent_features(*tables, until=DAY(2024, 1, 31))).collect()
    assert {"".join(r.sequence): (r.leavers, r.leaver_share, r.stayer_share) for r in found} == {
        "xy": (1, 1, 1), "xx": (1, 1, 0), "xz": (1, 1, 0), "yz": (1, 1, 0), "xyz": (1, 1, 0), "xxz": (1, 1, 0)}
    assert sequences.sequences_before_churn(sequences.recent_features(*tables, until=DAY(2020, 1, 1))).first().stayer_share is None


def test_comments_fall_into_themes_that_hold_together(spark):
    found = jobs.churn_feedback_themes(spark, data_dir("sf0.1"))
    events = spark.read.parquet(data_dir("sf0.1") + "/churn_events.parquet").select("churn_event_id", "feedback_text").distinct()
    rows = found.join(events, "churn_event_id").toPandas()
    assert len(rows) == events.where(F.col("feedback_text").rlike(r"\p{L}")).count() and set(rows["theme"]) <= set(range(1, 9))
    rows["words"] = [frozenset(re.findall(r"[^\W_]+", t.lower())) for t in rows["feedback_text"]]
    assert (rows.groupby("words")["theme"].nunique() == 1).all() and (rows.groupby("theme")["theme_words"].nunique() == 1).all()
    assert rows["theme"].value_counts(normalize=True).max() <= 0.5
    for (_, names), own in rows.groupby(["theme", "theme_words"]):
        assert set(names.split(" ")) <= frozenset.union(*own["words"]) and len(names.split(" ")) <= 3
    points = list(rows.groupby(["words", "theme"]).size().items())
    overlap = {True: [0, 0], False: [0, 0]}  # within a theme, between themes: sum, pairs
    for i, ((a, x), n) in enumerate(points):
        for (b, y), m in points[i:]:
            pairs = n * (n - 1) / 2 if a == b else n * m
            overlap[x == y][0] += pairs * len(a & b) / len(a | b)
            overlap[x == y][1] += pairs
    assert overlap[True][0] / overlap[True][1] >= 5 * overlap[False][0] / overlap[False][1]


def test_no_comments_give_no_themes(spark):
    table = frame(spark, "churn_events", [{"churn_event_id": "1", "feedback_text": " 123 "}, {"churn_event_id": "2"}])
    assert comment_themes(table).isEmpty()
    one = frame(spark, "churn_events", [{"churn_event_id": "1", "feedback_text": "Too SLOW"}, {"churn_event_id": "2", "feedback_text": "slow  too"}])
    assert {(r.theme, r.theme_words) for r in comment_themes(one).collect()} == {(1, "slow too")}
