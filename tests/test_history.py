"""Reports through time against plain SQL, and the forecasts against their own past."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from churnlens.operators import history, history_sql
from churnlens.plans import jobs
from support import assert_same_rows, data_dir, duck_frame, raw_tables

CASES = [
    (jobs.upgrade_funnel_by_industry, history_sql.UPGRADE_FUNNEL_SQL, 2),
    (jobs.usage_trend_by_status, history_sql.USAGE_TREND_SQL, 3),
    (jobs.revenue_cohorts_by_referral, history_sql.REVENUE_COHORTS_SQL, 3),
    (jobs.account_snapshots, history_sql.ACCOUNT_SNAPSHOTS_SQL, 2),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_equals_plain_sql(spark, job, sql, keys):
    found = job(spark, data_dir("odd"))
    assert_same_rows(found, duck_frame(data_dir("odd"), sql), found.columns[:keys], rel=1e-9, abs_tol=1e-6)


def test_support_latency_by_seats(spark):
    seats = {"a": 1, "b": 9, "c": 10, "d": 1000, "e": None, "f": -1}
    raw = raw_tables(spark, accounts=[{"account_id": k, "seats": n, "plan_tier": "Pro"} for k, n in seats.items()],
                     support_tickets=[{"ticket_id": f"{k}{i}", "account_id": k, "first_response_time_minutes": i,
                                       "resolution_time_hours": float("nan")} for k in [*seats, "x"] for i in range(1, 11)])
    found = {r.seats_from: r for r in history.support_latency(raw["accounts"], raw["support_tickets"]).collect()}
    assert {k: r.tickets for k, r in found.items()} == {0: 20, 1: 20, 10: 10, 1000: 10}
    assert found[10].median_first_response_minutes == 5 and found[10].p95_first_response_minutes == 10
    assert found[10].median_resolution_hours is None


def test_support_workload_ignores_later_tickets(spark):
    tickets = [{"ticket_id": f"{m}-{i}", "priority": "low", "submitted_at": dt.datetime(2026, m, 3)} for m in range(1, 13) for i in range(10)]
    tickets.append({"ticket_id": "late", "priority": "high", "submitted_at": dt.datetime(2026, 12, 9)})
    found = {(r.priority, r.month.month): r for r in history.support_workload(raw_tables(spark, support_tickets=tickets)["support_tickets"]).collect()}
    assert len(found) == 12 and found["low", 10].forecast == pytest.approx(10) == found["low", 3].forecast
    assert (found["low", 12].tickets, found["low", 1].tickets, found["high", 11].tickets) == (10, None, 0)
    assert found["high", 12].forecast == 0


def test_support_workload_is_forecast_within_a_fifth(spark):
    found = jobs.support_workload_forecast(spark, data_dir("sf0.1")).where("tickets is not null")
    missed, total = found.agg(F.sum(F.abs(F.col("forecast") - F.col("tickets"))), F.sum("tickets")).first()
    assert missed <= 0.2 * total
