"""Ready-to-run jobs over a folder of raw exports.

Each job takes ``(spark, raw_dir)``, reads the five Parquet exports found
there, and returns a DataFrame. Loaders, rollups and checks read only the
tables and columns they need; reports read the stored master of the same
inputs when one is committed and otherwise build it within their own plan.
Model-backed jobs live in ``plans.training`` and ``plans.refresh``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.ml.themes import comment_themes
from churnlens.operators import master as master_ops
from churnlens.operators import activity, history, quality, reports, retention, rollups, sequences, subscription_state
from churnlens.plans.build import report_master
from churnlens.session import dataset_root
from churnlens.sources import raw
from churnlens.sources.store import RunStore, write_committed
from churnlens.schemas import TABLES


def _raw(spark: SparkSession, raw_dir: str, table: str, parse_dates: bool = True) -> DataFrame:
    return raw.read_raw(spark, raw.table_path(raw_dir, table), table, parse_dates=parse_dates)


def _clean(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    columns = master_ops.ROLLUP_INPUTS.get(table, ["account_id"])
    return raw.drop_copies(_raw(spark, raw_dir, table), table, columns)


# ---------------------------------------------------------------- loaders

def load_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw.load_accounts(spark, raw.table_path(raw_dir, "accounts"))


def load_subscriptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw.load_subscriptions(spark, raw.table_path(raw_dir, "subscriptions"))


def load_feature_usage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw.load_feature_usage(spark, raw.table_path(raw_dir, "feature_usage"))


def load_support_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw.load_support_tickets(spark, raw.table_path(raw_dir, "support_tickets"))


def load_churn_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw.load_churn_events(spark, raw.table_path(raw_dir, "churn_events"))


# ---------------------------------------------------------------- checks

def data_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables = {t: _raw(spark, raw_dir, t, parse_dates=False) for t in TABLES}
    return quality.data_quality_report(tables)


def orphan_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine dangling rows: stored as a committed run apart from the clean data."""
    tables = {t: _raw(spark, raw_dir, t) for t in TABLES}
    _, stored = write_committed(spark, f"{dataset_root(spark, raw_dir)}/quarantine",
                                {"orphan_rows": quality.orphan_rows(tables)})
    return stored["orphan_rows"]


# ---------------------------------------------------------------- rollups

def subscription_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.subscription_rollup(_clean(spark, raw_dir, "subscriptions"))


def usage_by_subscription(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.usage_by_subscription(_clean(spark, raw_dir, "feature_usage"))


def map_usage_to_account(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.map_usage_to_account(usage_by_subscription(spark, raw_dir),
                                        _clean(spark, raw_dir, "subscriptions"))


def usage_by_account(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.usage_by_account(map_usage_to_account(spark, raw_dir))


def support_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.support_rollup(_clean(spark, raw_dir, "support_tickets"))


def churn_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rollups.churn_label(_clean(spark, raw_dir, "churn_events"))


def feature_adoption(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per feature: accounts using it, uses, time spent, errors and errors per use."""
    usage = raw.drop_copies(_raw(spark, raw_dir, "feature_usage"), "feature_usage",
                            ["subscription_id", "feature_name", "usage_count",
                             "usage_duration_secs", "error_count"])
    accounts = _raw(spark, raw_dir, "accounts").select("account_id").distinct()
    return rollups.feature_adoption(usage, _clean(spark, raw_dir, "subscriptions"), accounts)


def churn_by_reason(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Churn events per month and reason; unreadable dates and missing reasons are groups of their own."""
    events = raw.drop_copies(_raw(spark, raw_dir, "churn_events"), "churn_events",
                             ["churn_date", "reason_code"])
    month = F.trunc("churn_date", "month").alias("month")
    return events.groupBy(month, "reason_code").agg(F.count(F.lit(1)).alias("churn_events"))


# ---------------------------------------------------------------- history

#: The exports cover events from the first to the last of these days.
EXPORTS_START = dt.date(2022, 1, 1)
EXPORTS_END = dt.date(2026, 12, 31)
QUARTER_ENDS = tuple(dt.date(year, month, day) for year in range(2022, 2027)
                     for month, day in ((3, 31), (6, 30), (9, 30), (12, 31)))


def _columns(spark: SparkSession, raw_dir: str, table: str, *columns: str) -> DataFrame:
    return raw.drop_copies(_raw(spark, raw_dir, table), table, list(columns))


def upgrade_funnel_by_industry(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.upgrade_funnel(
        _columns(spark, raw_dir, "accounts", "industry", "plan_tier"),
        _columns(spark, raw_dir, "subscriptions", "account_id", "is_trial", "upgrade_flag"))


def support_latency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.support_latency(
        _columns(spark, raw_dir, "accounts", "plan_tier", "seats"),
        _columns(spark, raw_dir, "support_tickets", "account_id", "first_response_time_minutes", "resolution_time_hours"))


def usage_trend_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.usage_trend(
        _columns(spark, raw_dir, "accounts"), _columns(spark, raw_dir, "subscriptions", "account_id"),
        _columns(spark, raw_dir, "feature_usage", "subscription_id", "usage_date", "usage_count"),
        _columns(spark, raw_dir, "churn_events", "account_id", "churn_date"))


def revenue_cohorts_by_referral(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.revenue_cohorts(
        _columns(spark, raw_dir, "accounts", "referral_source", "signup_date"),
        _columns(spark, raw_dir, "subscriptions", "account_id", "start_date", "end_date", "mrr_amount"), EXPORTS_END)


def account_snapshots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every customer at each quarter end, for forecasts without hindsight."""
    return history.account_snapshots({
        "accounts": _columns(spark, raw_dir, "accounts", "signup_date"),
        "subscriptions": _columns(spark, raw_dir, "subscriptions", "account_id", "start_date", "end_date", "mrr_amount"),
        "feature_usage": _columns(spark, raw_dir, "feature_usage", "subscription_id", "usage_date", "usage_count", "error_count"),
        "support_tickets": _columns(spark, raw_dir, "support_tickets", "account_id", "submitted_at"),
        "churn_events": _columns(spark, raw_dir, "churn_events", "account_id", "churn_date"),
    }, QUARTER_ENDS, EXPORTS_END)


def support_workload_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.support_workload(_columns(spark, raw_dir, "support_tickets", "priority", "submitted_at"))


def ticket_account_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each customer had when it opened a ticket."""
    return subscription_state.ticket_account_state(
        _columns(spark, raw_dir, "support_tickets", "account_id", "submitted_at", "priority"),
        _columns(spark, raw_dir, "subscriptions", "account_id", "start_date", "end_date", "plan_tier", "seats", "mrr_amount"))


def mrr_movements(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New, returned, expanded, contracted and lost revenue of every month."""
    subscriptions = _columns(spark, raw_dir, "subscriptions", "account_id", "start_date", "end_date", "mrr_amount")
    return subscription_state.mrr_movements(subscriptions, EXPORTS_START, EXPORTS_END)


def time_to_churn_curves(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How long customers stay, by first plan and referral channel."""
    return retention.time_to_churn_curves(
        _columns(spark, raw_dir, "accounts", "signup_date", "plan_tier", "referral_source"),
        _columns(spark, raw_dir, "churn_events", "account_id", "churn_date"), EXPORTS_END)


def usage_breaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Long pauses in usage, and how soon the customer left afterwards. Copies of an event are the same use."""
    return retention.usage_breaks(
        _columns(spark, raw_dir, "subscriptions", "account_id", "end_date"), _raw(spark, raw_dir, "feature_usage"),
        _raw(spark, raw_dir, "churn_events"), EXPORTS_END)


def usage_shift_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The month in which each account's usage changed most."""
    return retention.usage_shift_month(
        _columns(spark, raw_dir, "subscriptions", "account_id"),
        _columns(spark, raw_dir, "feature_usage", "subscription_id", "usage_date", "usage_count"))


def feature_sequences_before_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order in which customers used features before they left, compared with those who stay."""
    return sequences.sequences_before_churn(sequences.recent_features(
        _columns(spark, raw_dir, "accounts"), _columns(spark, raw_dir, "subscriptions", "account_id"),
        _raw(spark, raw_dir, "feature_usage"), _raw(spark, raw_dir, "churn_events"), EXPORTS_END))


def churn_feedback_themes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What leaving customers complain about, in eight themes learned from their comments."""
    return comment_themes(_columns(spark, raw_dir, "churn_events", "feedback_text"))


def active_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active accounts per segment over 1, 3 and 12 months, from monthly sketches that are stored for other questions.

    :func:`stored_activity` reads the sketches back.
    """
    summaries = activity.monthly_activity(
        _columns(spark, raw_dir, "accounts", "industry", "plan_tier"), _columns(spark, raw_dir, "subscriptions", "account_id"),
        _raw(spark, raw_dir, "feature_usage"))
    _, stored = write_committed(spark, f"{dataset_root(spark, raw_dir)}/activity", {"monthly_activity": summaries})
    return activity.active_accounts(stored["monthly_activity"], EXPORTS_START, EXPORTS_END)


def stored_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The monthly sketches of active accounts stored last."""
    return RunStore(spark, f"{dataset_root(spark, raw_dir)}/activity").read_table("monthly_activity")


# ---------------------------------------------------------------- master views

def account_ratios(spark: SparkSession, raw_dir: str) -> DataFrame:
    return master_ops.account_ratios(report_master(spark, raw_dir))


def master_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return master_ops.master_preview(report_master(spark, raw_dir))


# ---------------------------------------------------------------- reports

def kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kpis(report_master(spark, raw_dir))


def kpi_grid(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kpi_grid(report_master(spark, raw_dir))


def status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.status_counts(report_master(spark, raw_dir))


def churn_by_industry(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.churn_by_industry(report_master(spark, raw_dir))


def churn_by_plan_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.churn_by_plan_tier(report_master(spark, raw_dir))


def usage_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.usage_by_status(report_master(spark, raw_dir))


def tickets_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.tickets_by_status(report_master(spark, raw_dir))


def filter_options(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.filter_options(report_master(spark, raw_dir))


def filter_accounts(spark: SparkSession, raw_dir: str,
                    industries=("DevTools", "FinTech"),
                    plan_tiers=("Pro", "Enterprise")) -> DataFrame:
    """The dashboard slice for the default example selection."""
    selected = reports.filter_accounts(report_master(spark, raw_dir), industries,
                                       plan_tiers)
    return selected.select("account_id", "industry", "plan_tier", "churned")
