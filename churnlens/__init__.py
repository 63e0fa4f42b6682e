"""churnlens: customer churn and retention analytics on Apache Spark.

The package turns five raw SaaS exports (accounts, subscriptions, feature usage,
support tickets and churn events) into one feature row per account, trains and
compares MLlib churn classifiers, scores every account, and answers dashboard
questions (KPIs, breakdowns, risk segments, top-risk lists, a retention what-if)
as ordinary Spark DataFrames.

Layout:
    sources/    reading raw tables with declared types, versioned table storage
    functions/  column expressions shared by the jobs (dates, hashes, ratios, labels)
    operators/  rollups, the account master, data quality, reports, what-if, metrics
    ml/         feature encoding, the train/test split and the three classifiers
    plans/      end-to-end jobs: master build, monthly refresh, dashboard, incremental merge
    streaming/  Structured Streaming versions of the rollups
"""

__version__ = "0.1.0"
