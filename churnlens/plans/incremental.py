"""Merging monthly deliveries into the stored master instead of rebuilding it.

The merge keeps small additive state next to the master instead of history:

* ``accounts``: one row per account (the ten account columns);
* ``account_sums``: per account id, subscriptions, MRR sum and count, upgrades,
  downgrades, tickets, escalations, sum/count pairs for the three ticket means,
  and churn events;
* ``subscription_sums``: per subscription id, its owning account (once the
  subscription has arrived) and the four usage totals;
* ``log``: the slices merged so far, in order, with the id of each merge and a digest of
  the slice's rows: a slice is known by its content, so new rows under an old name count.

Each delivery (a slice of all five tables) is typed, de-duplicated by key,
and stripped of rows whose key an earlier merge already counted. Those ids are
kept in append-only folders, one per merge, partitioned by the month of the
event date where the table has one (a copy repeats its date), so the check
reads only the months present in the new slice.
Sums of the remaining rows are added to the state, and the master is derived
from the state: means from sums and counts, then the same fills and ratios as
the full build. Because usage is kept per subscription, usage that arrives
before its subscription is attributed once the subscription arrives.

Every merge writes a new committed state run; the ids it accepted are only
trusted when that run commits. A stopped merge therefore leaves the previous
state in force, a restart resumes with the first slice not yet merged, and
merging a slice again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import nan_to_null
from churnlens.operators.master import assemble_master
from churnlens.schemas import RAW_KEYS
from churnlens.sources.raw import drop_copies
from churnlens.sources.store import Run, RunStore, path_exists

# Event date whose month partitions the ids of each table (None: not partitioned).
ID_DAYS = {
    "subscriptions": "start_date",
    "feature_usage": "usage_date",
    "support_tickets": "submitted_at",
    "churn_events": None,
    "accounts": None,
}

# What a merge reads of each table besides its key (None: all columns).
MERGED_COLUMNS = {
    "accounts": None,
    "subscriptions": ["account_id", "start_date", "mrr_amount", "upgrade_flag",
                      "downgrade_flag"],
    "feature_usage": ["subscription_id", "usage_date", "usage_count", "usage_duration_secs",
                      "error_count", "is_beta_feature"],
    "support_tickets": ["account_id", "submitted_at", "resolution_time_hours",
                        "first_response_time_minutes", "satisfaction_score",
                        "escalation_flag"],
    "churn_events": ["account_id"],
}

ACCOUNT_SUMS = ["total_subscriptions", "mrr_sum", "mrr_n", "total_upgrades",
                "total_downgrades", "total_tickets", "res_sum", "res_n", "frt_sum", "frt_n",
                "sat_sum", "sat_n", "escalation_count", "churn_events"]
USAGE_SUMS = ["total_usage", "total_usage_duration", "total_errors", "beta_feature_usage"]


class MasterMerger:
    """Merge raw slices into a master kept below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = RunStore(spark, f"{self.root}/state")

    # ------------------------------------------------------------ state access

    def state(self) -> Run | None:
        return self.store.latest()

    def _log(self, run: Run | None) -> list[tuple[str, str, str]]:
        """(slice, merge id, content) of every merge in ``run``'s state, oldest first."""
        if run is None:
            return []
        rows = self.spark.read.parquet(run.path("log")).orderBy("position").collect()
        return [(r["slice"], r["merge_id"], r["content"]) for r in rows]

    def merged_slices(self) -> list[str]:
        return [name for name, *_ in self._log(self.state())]

    def master(self) -> DataFrame:
        """The stored master after the last committed merge."""
        return self.store.read_table("master")

    def _ids_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/ids/{table}/merge={run_id}"

    def _seen_ids(self, table: str, merge_ids: list[str]) -> DataFrame | None:
        paths = [self._ids_path(table, m) for m in merge_ids]
        paths = [p for p in paths if path_exists(self.spark, p)]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/ids/{table}").parquet(*paths)

    # ------------------------------------------------------------ one slice

    def _new_rows(self, table: str, rows: DataFrame, merge_ids: list[str]) -> DataFrame:
        """Rows of this slice whose key no committed merge has counted."""
        key = RAW_KEYS[table]
        day = ID_DAYS[table]
        month = F.trunc(F.col(day).cast("date"), "month") if day else None
        if day:
            # Months present, from the raw slice: a tiny aggregation, no copy removal.
            months = [r[0] for r in rows.select(month.alias("_day")).distinct().collect()]
        rows = drop_copies(rows, table, MERGED_COLUMNS[table])
        if day:
            rows = rows.withColumn("_day", month)
        seen = self._seen_ids(table, merge_ids)
        if seen is None:
            return rows
        on = [key, "_day"] if day else [key]
        seen = seen.select(*on)
        if day:
            # A copy repeats its event date, so only the months in this
            # delivery can hold its copies: read just those id partitions.
            known = [m for m in months if m is not None]
            cond = F.col("_day").isin(known) if known else F.lit(False)
            if len(known) < len(months):
                cond = cond | F.col("_day").isNull()
            seen = seen.where(cond).withColumnRenamed(key, "_seen_key") \
                .withColumnRenamed("_day", "_seen_day")
            match = (F.col(key) == F.col("_seen_key")) & \
                F.col("_day").eqNullSafe(F.col("_seen_day"))
            return rows.join(seen, match, "left_anti")
        return rows.join(seen, on, "left_anti")

    def _write_ids(self, table: str, new: DataFrame, run: Run) -> None:
        """Remember the keys of the new rows under this merge."""
        day = ["_day"] if ID_DAYS[table] else []
        ids = new.select(RAW_KEYS[table], *day)
        if day:
            # About one file per month; adaptive execution splits large months.
            ids = ids.hint("rebalance", "_day")
        ids.write.mode("errorifexists").partitionBy(*day).parquet(self._ids_path(table, run.run_id))

    def _deltas(self, new: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
        """(per-account sums, per-subscription sums) of the new rows only."""
        subs, usage, tickets, churn = (new["subscriptions"], new["feature_usage"],
                                       new["support_tickets"], new["churn_events"])
        mrr = nan_to_null("mrr_amount")
        res = nan_to_null("resolution_time_hours")
        frt = F.col("first_response_time_minutes").cast("double")
        sat = F.col("satisfaction_score").cast("double")
        parts = [
            subs.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
                F.count(F.lit(1)).alias("total_subscriptions"), F.sum(mrr).alias("mrr_sum"),
                F.count(mrr).alias("mrr_n"),
                F.count_if(F.col("upgrade_flag")).alias("total_upgrades"),
                F.count_if(F.col("downgrade_flag")).alias("total_downgrades")),
            tickets.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
                F.count(F.lit(1)).alias("total_tickets"),
                F.sum(res).alias("res_sum"), F.count(res).alias("res_n"),
                F.sum(frt).alias("frt_sum"), F.count(frt).alias("frt_n"),
                F.sum(sat).alias("sat_sum"), F.count(sat).alias("sat_n"),
                F.count_if(F.col("escalation_flag")).alias("escalation_count")),
            churn.where(F.col("account_id").isNotNull()).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("churn_events")),
        ]
        account = None
        for part in parts:
            part = part.select("account_id", *[
                (F.col(c) if c in part.columns else F.lit(None)).cast("double").alias(c)
                for c in ACCOUNT_SUMS])
            account = part if account is None else account.unionByName(part)
        usage_sums = usage.where(F.col("subscription_id").isNotNull()).groupBy(
            "subscription_id").agg(
            F.lit(None).cast("string").alias("account_id"),
            F.coalesce(F.sum("usage_count"), F.lit(0)).alias("total_usage"),
            F.coalesce(F.sum("usage_duration_secs"), F.lit(0)).alias("total_usage_duration"),
            F.coalesce(F.sum("error_count"), F.lit(0)).alias("total_errors"),
            F.count_if(F.col("is_beta_feature")).alias("beta_feature_usage"))
        owners = subs.select("subscription_id", "account_id",
                             *[F.lit(0).cast("bigint").alias(c) for c in USAGE_SUMS])
        return account, usage_sums.unionByName(owners)

    @staticmethod
    def _add(old: DataFrame | None, delta: DataFrame, key: str, owner: str | None,
             columns: list[str]) -> DataFrame:
        cols = [key] + ([owner] if owner else []) + columns
        both = delta.select(*cols) if old is None else \
            old.select(*cols).unionByName(delta.select(*cols))
        # sum() of a column that is null in every row stays null (nothing seen yet).
        owner_agg = [F.max(owner).alias(owner)] if owner else []
        return both.groupBy(key).agg(*owner_agg, *[F.sum(c).alias(c) for c in columns])

    def merge(self, name: str, slice_tables: dict[str, DataFrame]) -> bool:
        """Merge one slice (typed raw tables, copies allowed). Returns False when a
        slice with the same rows is already merged."""
        previous = self.state()
        log = self._log(previous)
        content = slice_digest(slice_tables)
        if content in [c for *_, c in log]:
            return False
        merge_ids = [m for _, m, _ in log]
        new = {t: self._new_rows(t, df, merge_ids) for t, df in slice_tables.items()}
        new = {t: df.persist() for t, df in new.items()}
        try:
            run = self.store.begin()
            with ThreadPoolExecutor(len(new)) as pool:  # small jobs that need not wait for each other
                list(pool.map(lambda table: self._write_ids(table, new[table], run), new))
            account_delta, subscription_delta = self._deltas(new)

            def read(part):
                return self.spark.read.parquet(previous.path(part)) if previous else None

            accounts_new = new["accounts"]
            state = {
                "account_sums": run.write_table(self._add(
                    read("account_sums"), account_delta, "account_id", None, ACCOUNT_SUMS),
                    "account_sums"),
                "subscription_sums": run.write_table(self._add(
                    read("subscription_sums"), subscription_delta, "subscription_id",
                    "account_id", USAGE_SUMS), "subscription_sums"),
                "accounts": run.write_table(
                    accounts_new if previous is None
                    else read("accounts").unionByName(accounts_new), "accounts"),
            }
            entries = log + [(name, run.run_id, content)]
            run.write_table(self.spark.createDataFrame(
                [(i, *entry) for i, entry in enumerate(entries)],
                "position int, slice string, merge_id string, content string").coalesce(1), "log")
            run.write_table(master_from_state(state), "master")
            run.commit()
        finally:
            for df in new.values():
                df.unpersist()
        return True

    def merge_all(self, slices: Iterable[tuple[str, dict[str, DataFrame]]]) -> DataFrame:
        """Merge slices in order, skipping those already merged; return the master."""
        for name, tables in slices:
            self.merge(name, tables)
        return self.master()


def slice_digest(tables: dict[str, DataFrame]) -> str:
    """A name for the rows of a slice, whatever their order: per table, their number and the sum of their hashes."""
    parts = [df.agg(F.lit(table).alias("table"), F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("total")) for table, df in sorted(tables.items())]
    return "|".join(f"{r.table}:{r.n}:{r.total}" for r in sorted(reduce(DataFrame.unionByName, parts).collect()))


def master_from_state(state: dict[str, DataFrame]) -> DataFrame:
    """The 28-column master from the merge state, with the full build's fills and ratios."""
    def mean(total, n):
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    def count(c):
        return F.col(c).cast("bigint").alias(c)

    sums = state["account_sums"]
    subs = sums.where(F.col("total_subscriptions").isNotNull()).select(
        "account_id", count("total_subscriptions"), mean("mrr_sum", "mrr_n").alias("avg_mrr"),
        count("total_upgrades"), count("total_downgrades"))
    support = sums.where(F.col("total_tickets").isNotNull()).select(
        "account_id", count("total_tickets"),
        mean("res_sum", "res_n").alias("avg_resolution_time"),
        mean("frt_sum", "frt_n").alias("avg_first_response"),
        mean("sat_sum", "sat_n").alias("avg_satisfaction"), count("escalation_count"))
    churn = sums.where(F.col("churn_events") > 0).select(
        "account_id", F.lit(1).cast("int").alias("churned"))
    usage = (state["subscription_sums"].where(F.col("account_id").isNotNull())
             .groupBy("account_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in USAGE_SUMS]))
    return assemble_master(state["accounts"], {
        "subscriptions": subs, "usage": usage, "support": support, "churn": churn})
