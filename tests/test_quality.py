"""Quality report and orphan quarantine on a hand-made delivery."""

from churnlens.operators.quality import data_quality_report, orphan_rows
from churnlens.schemas import RAW_SCHEMAS, TABLES, TEXT_DATE_COLUMNS
from churnlens.sources.raw import bind_schema


def as_delivered(spark, **tables):
    """Raw tables from dict rows with text dates kept as text, as the checks read them."""
    out = {}
    for table in TABLES:
        types = [(c, "string" if TEXT_DATE_COLUMNS.get(table) == c else t)
                 for c, t in RAW_SCHEMAS[table]]
        rows = [tuple(r.get(c) for c, _ in types) for r in tables.get(table, [])]
        df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in types))
        out[table] = bind_schema(df, table, parse_dates=False)
    return out


def delivery(spark):
    # A made-up delivery for the test: a copy, a bad date, a case mismatch, a
    # trailing space, null and dangling references.
    return as_delivered(
        spark,
        accounts=[dict(account_id="a1", signup_date="2024-01-05"),
                  dict(account_id="a1", signup_date="2024-01-05"),
                  dict(account_id="a2", signup_date="31/12/2023"),
                  dict(account_id="a3", signup_date=None)],
        subscriptions=[dict(subscription_id="s1", account_id="a1"),
                       dict(subscription_id="s2", account_id="A1"),
                       dict(subscription_id="s3", account_id=None)],
        feature_usage=[dict(usage_id="u1", subscription_id="s1"),
                       dict(usage_id="u1", subscription_id="s1"),
                       dict(usage_id="u2", subscription_id="s9"),
                       dict(usage_id="u3", subscription_id=None)],
        support_tickets=[dict(ticket_id="t1", account_id="a2 ")],
        churn_events=[dict(churn_event_id="c1", account_id="a3", churn_date="2025-02-29"),
                      dict(churn_event_id="c2", account_id="a1", churn_date="2025-03-01")],
    )


def test_quality_counts(spark):
    got = {r["table_name"]: tuple(r)[1:] for r in data_quality_report(delivery(spark)).collect()}
    # rows, repeated_rows, null_refs, orphan_refs, bad_dates
    assert got == {
        "accounts": (4, 1, 0, 0, 1),
        "subscriptions": (3, 0, 1, 1, 0),
        "feature_usage": (4, 1, 1, 1, 0),
        "support_tickets": (1, 0, 0, 1, 0),
        "churn_events": (2, 0, 0, 0, 1),
    }


def test_orphans_are_exact_matches(spark):
    got = sorted(tuple(r) for r in orphan_rows(delivery(spark)).collect())
    assert got == [("feature_usage", "u2", "s9", "orphan"),
                   ("feature_usage", "u3", None, "null_ref"),
                   ("subscriptions", "s2", "A1", "orphan"),
                   ("subscriptions", "s3", None, "null_ref"),
                   ("support_tickets", "t1", "a2 ", "orphan")]


def test_quality_of_empty_tables_is_all_zeros(spark):
    for row in data_quality_report(as_delivered(spark)).collect():
        assert list(row)[1:] == [0] * 5
