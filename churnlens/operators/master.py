"""The account master: one feature row per account, with the churn label.

The master is the hand-off between the jobs: models train on it, scoring
appends to it and every dashboard panel reads it. It is one lazy plan: four
rollups keyed by ``account_id``, left-joined to the de-duplicated accounts.
All join inputs are hash-partitioned on ``account_id`` by their own
aggregations, so the joins add no shuffle; adaptive execution turns a join into
a broadcast only when a side is measured to be small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import plus_one_ratio
from churnlens.operators import rollups
from churnlens.schemas import MASTER_COLUMN_NAMES, RATIO_COLUMNS
from churnlens.sources.raw import drop_copies


# Columns each rollup reads, besides the table's key. Copies are dropped after
# this projection, so every scan reads only these columns.
ROLLUP_INPUTS = {
    "subscriptions": ["account_id", "mrr_amount", "upgrade_flag", "downgrade_flag"],
    "feature_usage": ["subscription_id", "usage_count", "usage_duration_secs", "error_count",
                      "is_beta_feature"],
    "support_tickets": ["account_id", "resolution_time_hours", "first_response_time_minutes",
                        "satisfaction_score", "escalation_flag"],
}


def rollup_inputs(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Typed raw tables (copies included) reduced to what the rollups read, once each."""
    out = {t: drop_copies(raw[t], t, cols) for t, cols in ROLLUP_INPUTS.items()}
    out["accounts"] = drop_copies(raw["accounts"], "accounts")
    # The label needs only which accounts have an event; copies cannot change that.
    out["churn_events"] = raw["churn_events"].select("account_id")
    return out


def account_rollups(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four per-account rollups the master joins, from de-duplicated tables.

    The subscriptions frame feeds both its own rollup and the usage-to-account
    mapping; both uses are the same plan, so its shuffle is computed once.
    """
    subscriptions = clean["subscriptions"]
    usage = rollups.map_usage_to_account(
        rollups.usage_by_subscription(clean["feature_usage"]), subscriptions)
    return {
        "subscriptions": rollups.subscription_rollup(subscriptions),
        "usage": rollups.usage_by_account(usage),
        "support": rollups.support_rollup(clean["support_tickets"]),
        "churn": rollups.churned_accounts(clean["churn_events"]),
    }


def fill_missing(df: DataFrame, keep_null: tuple[str, ...] = ("signup_date",)) -> DataFrame:
    """Null numbers become 0, null text ``'0'`` and null booleans false.

    Dates (``keep_null``) stay null: a missing signup day is not day zero.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        dt = field.dataType
        if field.name in keep_null:
            cols.append(c)
        elif isinstance(dt, T.StringType):
            cols.append(F.coalesce(c, F.lit("0")).alias(field.name))
        elif isinstance(dt, T.BooleanType):
            cols.append(F.coalesce(c, F.lit(False)).alias(field.name))
        elif isinstance(dt, T.NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(dt)).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def ratio_columns() -> dict[str, "F.Column"]:
    """The four derived ratios; ``+ 1`` on every denominator, 0 when it is 0."""
    return {
        "usage_per_subscription": plus_one_ratio("total_usage", "total_subscriptions"),
        "tickets_per_subscription": plus_one_ratio("total_tickets", "total_subscriptions"),
        "error_rate": plus_one_ratio("total_errors", "total_usage"),
        "mrr_per_seat": plus_one_ratio("avg_mrr", "seats"),
    }


def assemble_master(accounts: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """Left-join the rollups to the accounts, fill nulls, then derive the ratios.

    Rollup rows whose account is not in ``accounts`` drop out here.
    """
    joined = accounts
    for name in ("subscriptions", "usage", "support", "churn"):
        joined = joined.join(parts[name], "account_id", "left")
    filled = fill_missing(joined.select(*[c for c in MASTER_COLUMN_NAMES
                                          if c not in RATIO_COLUMNS]))
    return filled.withColumns(ratio_columns()).select(*MASTER_COLUMN_NAMES)


def build_master(raw: dict[str, DataFrame]) -> DataFrame:
    """The 28-column account master from the five typed raw tables.

    Copies in the raw tables are dropped here, after pruning to the columns the
    master needs; see :func:`rollup_inputs`.
    """
    clean = rollup_inputs(raw)
    return assemble_master(clean["accounts"], account_rollups(clean))


def account_ratios(master: DataFrame) -> DataFrame:
    """Per account: usage and tickets per subscription, error rate, MRR per seat."""
    return master.select("account_id", *RATIO_COLUMNS)


def master_preview(master: DataFrame, n: int = 5) -> DataFrame:
    """The master's shape next to its first ``n`` accounts by ``account_id``.

    The row count is a scalar subquery, so no row is pulled to the Spark driver and
    the first rows come from a distributed top-k.
    """
    total = master.select(F.count(F.lit(1))).scalar()
    return (master.select("account_id").orderBy("account_id").limit(n)
            .select("account_id", total.alias("master_rows"),
                    F.lit(len(master.columns)).cast("int").alias("master_columns")))
