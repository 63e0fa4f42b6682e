"""Command line: run one churn job over a folder of raw exports and print the result.

    python -m churnlens build     /data/exports/2026-12
    python -m churnlens refresh   /data/exports/2026-12
    python -m churnlens quality   /data/exports/2026-12
    python -m churnlens dashboard /data/exports/2026-12 --industry DevTools --plan-tier Pro
    python -m churnlens build     /data/exports/2026-12 --csv export_
    python -m churnlens export    /data/exports/2026-12      # the master as CSV; export-scored adds the risk score

Submit it with ``spark-submit -m churnlens ...`` or run it with a local master
(``--master local[8]``). Results are stored below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from churnlens.session import build_session, dataset_root
from churnlens.sources.raw import stage_exports
from churnlens.sources.store import new_run_id

JOBS = ("build", "refresh", "quality", "orphans", "train", "score", "dashboard",
        "what-if", "feature-adoption", "export", "export-scored")


def run(job: str, spark, raw_dir: str, industries=None, plan_tiers=None):
    """The DataFrame of one job."""
    from churnlens.plans import dashboard, exports, jobs, refresh, training
    from churnlens.plans.build import build_account_master

    if job == "build":
        return build_account_master(spark, raw_dir)
    if job == "refresh":
        return refresh.monthly_churn_refresh(spark, raw_dir)
    if job == "quality":
        return jobs.data_quality_report(spark, raw_dir)
    if job == "orphans":
        return jobs.orphan_rows(spark, raw_dir)
    if job == "train":
        return training.train_churn_models(spark, raw_dir)
    if job == "score":
        return training.score_accounts(spark, raw_dir)
    if job == "dashboard":
        return dashboard.dashboard_request(spark, raw_dir, industries, plan_tiers)
    if job == "what-if":
        return dashboard.model_retention_what_if(spark, raw_dir)
    if job == "feature-adoption":
        return jobs.feature_adoption(spark, raw_dir)
    if job in ("export", "export-scored"):
        return exports.export_master_csv(spark, raw_dir, scored=job == "export-scored")
    raise ValueError(f"unknown job {job!r}; expected one of {JOBS}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("raw_dir", help="folder holding the five raw exports")
    parser.add_argument("--master", default=None, help="Spark master URL (default: as submitted)")
    parser.add_argument("--industry", action="append", dest="industries",
                        help="dashboard selection; repeat for several")
    parser.add_argument("--plan-tier", action="append", dest="plan_tiers",
                        help="dashboard selection; repeat for several")
    parser.add_argument("--csv", nargs="?", const="", metavar="PREFIX",
                        help="the exports are CSV files, named PREFIX and the table's name; they are staged as Parquet first")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    raw_dir = args.raw_dir
    if args.csv is not None:
        raw_dir = stage_exports(spark, raw_dir, f"{dataset_root(spark, raw_dir)}/staged/{new_run_id()}", args.csv)
    result = run(args.job, spark, raw_dir, args.industries, args.plan_tiers)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
