"""One dashboard request: every panel for an industry and plan-tier selection.

Each panel is a lazy DataFrame over the selection. ``panels_long`` stacks all panels into one
long table for clients that want a single result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import experiment, reports
from churnlens.plans.training import scored_master

#: What the panels read of the scored master.
PANEL_COLUMNS = ("account_id", "account_name", "industry", "plan_tier", "churned", "avg_mrr",
                 "total_usage", "total_tickets", "churn_risk_score")


def dashboard_panels(scored: DataFrame, industries: Sequence[str] | None = None,
                     plan_tiers: Sequence[str] | None = None, top_k: int = 10,
                     bins: int = 20, threshold: float = 0.6) -> dict[str, DataFrame]:
    """All panels of the dashboard over the selected accounts of a scored master."""
    selected = reports.filter_accounts(scored, industries, plan_tiers)
    cohort = reports.high_risk_cohort(selected, threshold)
    return {
        "filter_options": reports.filter_options(scored),
        "kpis": reports.kpis(selected),
        "status_counts": reports.status_counts(selected),
        "top_risk": reports.top_risk(selected, top_k),
        "risk_histogram": reports.risk_histogram(selected, bins),
        "risk_segments": reports.risk_segment_counts(selected),
        "churn_by_industry": reports.churn_by_industry(selected),
        "usage_by_status": reports.usage_by_status(selected),
        "tickets_by_status": reports.tickets_by_status(selected),
        "what_if": experiment.retention_what_if(cohort),
    }


def _long(df: DataFrame, panel: str, item: str | None, metrics: Sequence[str] = (), texts: Sequence[str] = ()) -> DataFrame:
    """One row for each row of ``df`` and metric: numbers in ``value``, texts in ``text``."""
    empty = {"double": F.lit(None).cast("double"), "string": F.lit(None).cast("string")}
    cells = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), empty["string"].alias("text")) for m in metrics]
    cells += [F.struct(F.lit(t).alias("metric"), empty["double"].alias("value"), F.col(t).alias("text")) for t in texts]
    label = F.col(item).cast("string") if item else empty["string"]
    return df.select(F.lit(panel).alias("panel"), label.alias("item"), F.inline(F.array(*cells)))


def panels_long(panels: dict[str, DataFrame]) -> DataFrame:
    """The content of every panel as (panel, item, metric, value, text) rows."""
    parts = [
        _long(panels["filter_options"], "filter_options", "dimension", texts=["value"]),
        _long(panels["kpis"], "kpis", None, ["total_accounts", "churn_rate_pct", "avg_mrr"]),
        _long(panels["status_counts"], "status_counts", "status", ["accounts"]),
        _long(panels["top_risk"], "top_risk", "account_id", ["rank", "churn_risk_score"], ["account_name", "industry", "plan_tier"]),
        _long(panels["risk_histogram"], "risk_histogram", "bin", ["lower", "upper", "accounts"]),
        _long(panels["risk_segments"], "risk_segments", "risk_segment", ["accounts"]),
        _long(panels["churn_by_industry"], "churn_by_industry", "industry", ["churn_rate"]),
        _long(panels["usage_by_status"], "usage_by_status", "status", ["avg_total_usage"]),
        _long(panels["tickets_by_status"], "tickets_by_status", "status", ["avg_total_tickets"]),
        _long(panels["what_if"], "what_if", "group",
              ["arm_size", "churn_rate", "cohort_size", "uplift", "revenue_saved"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def model_top_risk_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten accounts with the highest model score, for the account team."""
    return reports.top_risk(scored_master(spark, raw_dir), 10)


def model_risk_segment_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts per risk segment under the model's scores."""
    return reports.risk_segment_counts(scored_master(spark, raw_dir))


def model_retention_what_if(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The retention what-if on the cohort the model scores above 0.6."""
    return experiment.retention_what_if(reports.high_risk_cohort(scored_master(spark, raw_dir)))


def dashboard_request(spark: SparkSession, raw_dir: str,
                      industries: Sequence[str] | None = None,
                      plan_tiers: Sequence[str] | None = None) -> DataFrame:
    """Every panel for one selection over the model-scored master, as long rows.

    The columns that the panels use are read once and kept until all panels are computed.
    """
    scored = scored_master(spark, raw_dir).select(*PANEL_COLUMNS).persist()
    try:
        return panels_long(dashboard_panels(scored, industries, plan_tiers)).checkpoint()
    finally:
        scored.unpersist()
