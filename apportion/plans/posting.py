"""The full posting run: load what was delivered, allocate it, report it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions import month_of, to_money_sum
from apportion.model import COHORTS, LEDGER, Dataset
from apportion.operators.joins import join_dimension
from apportion.plans.ledger import allocate_all_entries
from apportion.plans.loads import LoadOutcome, load_feeds
from apportion.plans.reporting import report_pack
from apportion.sources.store import TableStore


@dataclass
class Posting:
    gains: DataFrame
    loads: list[LoadOutcome]
    reports: DataFrame


def cohort_gains(ds: Dataset, before: DataFrame, added: DataFrame) -> DataFrame:
    """Per cohort (code, program) and expense month, the allocated money without
    and with the added ledger rows, and their number. The two ledgers meet the
    entries in one join."""
    columns = ["cost_entry_id", "cohort_id", "allocated_amount"]
    rows = before.select(*columns, F.lit(0).alias("is_new")).unionByName(added.select(*columns, F.lit(1).alias("is_new")))
    months = ds.entries.select(F.col("id").alias("cost_entry_id"), month_of(F.col("incurred_on")).alias("month"))
    per_cohort = rows.join(months, "cost_entry_id").groupBy("cohort_id", "month").agg(
        F.sum(F.when(F.col("is_new") == 0, F.col("allocated_amount"))).alias("before"),
        F.sum("allocated_amount").alias("after"),
        F.sum("is_new").alias("added"),
    )
    cohorts = ds.cohorts.select(F.col("id").alias("_cohort"), "cohort_code", "program_name")
    named = join_dimension(per_cohort, cohorts, [("cohort_id", "_cohort")], small=ds.is_small(COHORTS), salt_by=["month"])
    zero = F.lit(0).cast("decimal(22,2)")
    return named.groupBy("cohort_code", "program_name", "month").agg(
        to_money_sum(F.coalesce(F.sum("before"), zero)).alias("allocated_before"),
        to_money_sum(F.coalesce(F.sum("after"), zero)).alias("allocated_after"),
        F.sum("added").alias("added_rows"),
    )


def post_feeds(
    store: TableStore,
    center_feed: DataFrame,
    cohort_feed: DataFrame,
    entry_feed: DataFrame,
    rule_feed: DataFrame,
    out_dir: str,
    run: str,
) -> Posting:
    """Load the four feeds, extend the ledger over entries of any date, and write
    the standard reports under out_dir.

    `run` names the posting (its month, say). Every table's rows are appended
    once under that name, so a run that was stopped goes on where it stopped
    when it is started again, and ends with the same result. A rejected feed or
    batch adds nothing. Returns what each cohort's months gained, the outcome of
    each load (unresolved lines and rejected batches included), and the reports'
    row counts.
    """
    loads = load_feeds(store, center_feed, cohort_feed, entry_feed, rule_feed, run)
    added = allocate_all_entries(store, run)
    ds = store.dataset()
    reports = report_pack(ds, out_dir)
    return Posting(cohort_gains(ds, store.read(LEDGER, before=run), added), loads, reports)
