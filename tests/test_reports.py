"""Dashboard reports: the SQL statements on real tables, plus hand-made edge cases."""

import pytest

from churnlens.operators import reference_sql as sql
from churnlens.operators import reports
from churnlens.plans import jobs
from support import assert_same_rows, data_dir, duck_frame

CASES = [
    ("kpis", sql.KPIS_SQL, None),
    ("kpi_grid", sql.KPI_GRID_SQL, ["industry", "plan_tier"]),
    ("status_counts", sql.STATUS_COUNTS_SQL, None),
    ("usage_by_status", sql.USAGE_BY_STATUS_SQL, None),
    ("tickets_by_status", sql.TICKETS_BY_STATUS_SQL, None),
    ("churn_by_industry", sql.CHURN_BY_INDUSTRY_SQL, None),
    ("churn_by_plan_tier", sql.CHURN_BY_PLAN_TIER_SQL, None),
    ("filter_options", sql.FILTER_OPTIONS_SQL, None),
    ("filter_accounts", sql.FILTER_ACCOUNTS_SQL, ["account_id"]),
    ("account_ratios", sql.ACCOUNT_RATIOS_SQL, ["account_id"]),
    ("subscription_rollup", sql.SUBSCRIPTION_ROLLUP_SQL, ["account_id"]),
    ("usage_by_subscription", sql.USAGE_BY_SUBSCRIPTION_SQL, ["subscription_id"]),
    ("map_usage_to_account", sql.MAP_USAGE_TO_ACCOUNT_SQL, ["subscription_id"]),
    ("usage_by_account", sql.USAGE_BY_ACCOUNT_SQL, ["account_id"]),
    ("support_rollup", sql.SUPPORT_ROLLUP_SQL, ["account_id"]),
    ("churn_label", sql.CHURN_LABEL_SQL, ["account_id"]),
    ("load_accounts", sql.LOAD_ACCOUNTS_SQL, ["account_id"]),
    ("load_subscriptions", sql.LOAD_SUBSCRIPTIONS_SQL, ["subscription_id"]),
    ("load_feature_usage", sql.LOAD_FEATURE_USAGE_SQL, ["usage_id"]),
    ("load_support_tickets", sql.LOAD_SUPPORT_TICKETS_SQL, ["ticket_id"]),
    ("load_churn_events", sql.LOAD_CHURN_EVENTS_SQL, ["churn_event_id"]),
    ("data_quality_report", sql.DATA_QUALITY_REPORT_SQL, None),
    ("feature_adoption", sql.FEATURE_ADOPTION_SQL, ["feature_name"]),
]


@pytest.mark.parametrize("name,statement,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, name, statement, key):
    folder = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, folder), duck_frame(folder, statement), key,
                     rel=1e-9)


def test_orphan_rows_match_sql(spark):
    from churnlens.operators.quality import orphan_rows
    from churnlens.sources.raw import read_tables

    folder = data_dir("odd")
    got = orphan_rows(read_tables(spark, folder))
    assert_same_rows(got, duck_frame(folder, sql.ORPHAN_ROWS_SQL), ["table_name", "row_id"])


def scored(spark, rows):
    return spark.createDataFrame(
        [(f"a{i:02d}", f"name {i}", ind, plan, s, c, 100.0, 10, 2)
         for i, (ind, plan, s, c) in enumerate(rows)],
        "account_id string, account_name string, industry string, plan_tier string, "
        "churn_risk_score double, churned int, avg_mrr double, total_usage long, "
        "total_tickets long")


def test_histogram_edges(spark):
    df = scored(spark, [("x", "Pro", s, 0) for s in (0.0, 0.05, 1.0, None, 1.5, -0.2)])
    got = {r["bin"]: r["accounts"] for r in reports.risk_histogram(df).collect()}
    assert len(got) == 20 and got[1] == 1 and got[2] == 1 and got[20] == 1
    assert sum(got.values()) == 3


def test_segment_counts_list_empty_segments(spark):
    df = scored(spark, [("x", "Pro", s, 0) for s in (0.0, 0.1, 0.2)])
    got = {r["risk_segment"]: r["accounts"] for r in reports.risk_segment_counts(df).collect()}
    assert got == {"Low Risk": 2, "Medium Risk": 0, "High Risk": 0}


def test_empty_selection_kpis(spark):
    df = scored(spark, [("DevTools", "Pro", 0.5, 1)])
    row = reports.kpis(reports.filter_accounts(df, industries=[])).first()
    assert (row["total_accounts"], row["churn_rate_pct"], row["avg_mrr"]) == (0, None, None)
    kept = reports.filter_accounts(df, industries=None, plan_tiers=["Pro"]).count()
    assert kept == 1
    assert reports.filter_accounts(df, industries=["devtools"]).count() == 0


def test_top_risk_breaks_ties_by_key(spark):
    df = scored(spark, [("x", "Pro", 0.9, 0)] * 12 + [("x", "Pro", 0.95, 1)])
    got = reports.top_risk(df, 10).collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert got[0]["account_id"] == "a12"
    assert [r["account_id"] for r in got[1:]] == [f"a{i:02d}" for i in range(9)]


def test_top_risk_by_group_is_exact(spark):
    rows = [("big", "Pro", (i * 37 % 101) / 100, 0) for i in range(400)]
    rows += [("small", "Pro", 0.5, 0)] * 3
    df = scored(spark, rows)
    got = reports.top_risk_by_group(df, "industry", k=10, salt_buckets=8).collect()
    pdf = df.toPandas()
    for group, n in (("big", 10), ("small", 3)):
        want = (pdf[pdf.industry == group]
                .sort_values(["churn_risk_score", "account_id"], ascending=[False, True])
                .head(10).account_id.tolist())
        mine = [r["account_id"] for r in sorted((r for r in got if r["industry"] == group),
                                                key=lambda r: r["rank"])]
        assert mine == want and len(mine) == n


from hypothesis import given, settings  # noqa: E402
from hypothesis import strategies as st  # noqa: E402

SCORES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 0.3, 0.6, 1.0]),
                   st.floats(min_value=-0.5, max_value=1.5, allow_nan=False))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["DevTools", "devtools", "FinTech "]),
                          SCORES, st.integers(0, 1)), min_size=0, max_size=40))
def test_report_laws(spark, rows):
    df = scored(spark, [(ind, "Pro", s, c) for ind, s, c in rows])
    valid = [s for _, s, _ in rows if s is not None and s == s]
    hist = reports.risk_histogram(df).collect()
    assert len(hist) == 20
    assert sum(r["accounts"] for r in hist) == sum(0 <= s <= 1 for s in valid)
    segments = reports.risk_segment_counts(df).collect()
    assert len(segments) == 3
    assert sum(r["accounts"] for r in segments) == sum(0 < s <= 1 for s in valid)
    kpi = reports.kpis(df).first()
    assert kpi["total_accounts"] == len(rows)
    if rows:
        assert kpi["churn_rate_pct"] == pytest.approx(100 * sum(c for *_, c in rows) / len(rows))
    top = [r["account_id"] for r in reports.top_risk(df, 5).collect()]
    ranked = sorted(((s, f"a{i:02d}") for i, (_, s, _) in enumerate(rows)
                     if s is not None and s == s), key=lambda t: (-t[0], t[1]))
    nulls = [f"a{i:02d}" for i, (_, s, _) in enumerate(rows) if s is None or s != s]
    assert top == ([k for _, k in ranked] + sorted(nulls))[:5]
