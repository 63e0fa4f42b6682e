"""Declared schemas of the five raw exports and of the account master.

Columns are bound by name, never by position, so a reordered or widened export
still loads. Each table lists (column, Spark type) in documented order.
"""

from __future__ import annotations

RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "accounts": [
        ("account_id", "string"), ("account_name", "string"), ("industry", "string"),
        ("country", "string"), ("signup_date", "date"), ("referral_source", "string"),
        ("plan_tier", "string"), ("seats", "bigint"), ("is_trial", "boolean"),
        ("churn_flag", "boolean"),
    ],
    "subscriptions": [
        ("subscription_id", "string"), ("account_id", "string"), ("start_date", "date"),
        ("end_date", "date"), ("plan_tier", "string"), ("seats", "bigint"),
        ("mrr_amount", "double"), ("arr_amount", "double"), ("is_trial", "boolean"),
        ("upgrade_flag", "boolean"), ("downgrade_flag", "boolean"), ("churn_flag", "boolean"),
        ("billing_frequency", "string"), ("auto_renew_flag", "boolean"),
    ],
    "feature_usage": [
        ("usage_id", "string"), ("subscription_id", "string"), ("usage_date", "date"),
        ("feature_name", "string"), ("usage_count", "bigint"), ("usage_duration_secs", "bigint"),
        ("error_count", "bigint"), ("is_beta_feature", "boolean"),
    ],
    "support_tickets": [
        ("ticket_id", "string"), ("account_id", "string"), ("submitted_at", "timestamp_ntz"),
        ("closed_at", "timestamp_ntz"), ("resolution_time_hours", "double"),
        ("priority", "string"), ("first_response_time_minutes", "bigint"),
        ("satisfaction_score", "bigint"), ("escalation_flag", "boolean"),
    ],
    "churn_events": [
        ("churn_event_id", "string"), ("account_id", "string"), ("churn_date", "date"),
        ("reason_code", "string"), ("refund_amount_usd", "double"),
        ("preceding_upgrade_flag", "boolean"), ("preceding_downgrade_flag", "boolean"),
        ("is_reactivation", "boolean"), ("feedback_text", "string"),
    ],
}

# Primary key of each raw table. Rows equal in the key are re-delivered copies.
RAW_KEYS = {
    "accounts": "account_id",
    "subscriptions": "subscription_id",
    "feature_usage": "usage_id",
    "support_tickets": "ticket_id",
    "churn_events": "churn_event_id",
}

# Child table -> (reference column, parent table, parent key).
REFERENCES = {
    "subscriptions": ("account_id", "accounts", "account_id"),
    "feature_usage": ("subscription_id", "subscriptions", "subscription_id"),
    "support_tickets": ("account_id", "accounts", "account_id"),
    "churn_events": ("account_id", "accounts", "account_id"),
}

# Date columns kept as text in some exports and parsed strictly on load.
TEXT_DATE_COLUMNS = {"accounts": "signup_date", "churn_events": "churn_date"}

TABLES = tuple(RAW_SCHEMAS)

ROLLUP_COLUMNS: list[tuple[str, str]] = [
    ("total_subscriptions", "bigint"), ("avg_mrr", "double"),
    ("total_upgrades", "bigint"), ("total_downgrades", "bigint"),
    ("total_usage", "bigint"), ("total_usage_duration", "bigint"),
    ("total_errors", "bigint"), ("beta_feature_usage", "bigint"),
    ("total_tickets", "bigint"), ("avg_resolution_time", "double"),
    ("avg_first_response", "double"), ("avg_satisfaction", "double"),
    ("escalation_count", "bigint"),
    ("churned", "int"),
]

RATIO_COLUMNS = ["usage_per_subscription", "tickets_per_subscription", "error_rate",
                 "mrr_per_seat"]

# The account master: the ten account columns, the rollups, the label and the ratios.
MASTER_COLUMNS: list[tuple[str, str]] = (
    RAW_SCHEMAS["accounts"] + ROLLUP_COLUMNS + [(c, "double") for c in RATIO_COLUMNS]
)
MASTER_COLUMN_NAMES = [c for c, _ in MASTER_COLUMNS]
