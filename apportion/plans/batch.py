"""Read-only jobs over a folder of stored tables.

Each function takes a session and the folder holding <table>.parquet for the
stored tables and feeds, reads them with their declared schemas, and returns
the job's result as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from apportion.model import BUDGETS, ENTRY_FEED, RULE_FEED
from apportion.operators import allocate as A
from apportion.operators import closing as C
from apportion.operators import feeds as FD
from apportion.operators import names as N
from apportion.operators import proposals as P
from apportion.operators import reports as R
from apportion.operators import rules as RU
from apportion.operators import validate as V
from apportion.operators.ids import assign_ids, next_id_base
from apportion.plans import reporting
from apportion.sources.tables import dataset_row_counts, read_dataset, read_feed

Date = dt.date | None


def compute_shares(spark: SparkSession, root: str, start: Date = A.DEFAULT_START, end: Date = A.DEFAULT_END) -> DataFrame:
    return A.compute_shares(read_dataset(spark, root), start, end)


def allocation_conflicts(spark: SparkSession, root: str, start: Date = A.DEFAULT_START, end: Date = A.DEFAULT_END) -> DataFrame:
    return A.allocation_conflicts(read_dataset(spark, root), start, end)


def pending_allocations(spark: SparkSession, root: str, start: Date = A.DEFAULT_START, end: Date = A.DEFAULT_END) -> DataFrame:
    return A.pending_allocations(read_dataset(spark, root), start, end)


def stale_allocations(spark: SparkSession, root: str) -> DataFrame:
    return A.stale_allocations(read_dataset(spark, root))


def recalculation_preview(spark: SparkSession, root: str, start: Date = A.DEFAULT_START, end: Date = A.DEFAULT_END) -> DataFrame:
    return A.recalculation_preview(read_dataset(spark, root), start, end)


def manual_rows_at_risk(spark: SparkSession, root: str, start: Date = A.DEFAULT_START, end: Date = A.DEFAULT_END) -> DataFrame:
    return A.manual_rows_at_risk(read_dataset(spark, root), start, end)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return V.check_not_null(read_dataset(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return V.check_ranges(read_dataset(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return V.check_unique(read_dataset(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return V.check_foreign_keys(read_dataset(spark, root))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return V.integrity_report(read_dataset(spark, root))


def repeated_entries(spark: SparkSession, root: str) -> DataFrame:
    return FD.repeated_entries(read_dataset(spark, root).entries)


def overlapping_rules(spark: SparkSession, root: str) -> DataFrame:
    return RU.overlapping_rules(read_dataset(spark, root))


def effective_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    return RU.effective_rule_coverage(read_dataset(spark, root))


def rules_in_force(spark: SparkSession, root: str, as_of: Date = RU.DEFAULT_AS_OF) -> DataFrame:
    return RU.rules_in_force(read_dataset(spark, root), as_of)


def uncovered_entries(spark: SparkSession, root: str) -> DataFrame:
    return RU.uncovered_entries(read_dataset(spark, root))


def rounding_residuals(spark: SparkSession, root: str) -> DataFrame:
    return RU.rounding_residuals(read_dataset(spark, root))


def read_dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored table as read with its declared schema."""
    return dataset_row_counts(read_dataset(spark, root))


def unresolved_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return FD.unresolved_feed_rows(read_dataset(spark, root), read_feed(spark, root, ENTRY_FEED))


def rejected_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    return FD.rejected_feed_batches(read_dataset(spark, root), read_feed(spark, root, ENTRY_FEED))


def late_feed_rows(spark: SparkSession, root: str, close_days: int = 10) -> DataFrame:
    return FD.late_feed_rows(read_feed(spark, root, ENTRY_FEED), close_days)


def repeated_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    return FD.repeated_feed_batches(read_feed(spark, root, ENTRY_FEED))


def assign_entry_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids the entry feed's accepted lines would get in cost_entries."""
    ds = read_dataset(spark, root)
    lines = FD.accepted_entry_lines(ds, read_feed(spark, root, ENTRY_FEED))
    return assign_ids(lines, next_id_base(ds.entries)).select("batch_id", "line_no", "id")


def entry_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.entry_totals(read_dataset(spark, root).ledger)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return reporting.row_counts(read_dataset(spark, root))


def month_close_status(spark: SparkSession, root: str) -> DataFrame:
    return R.month_close_status(read_dataset(spark, root))


def cohort_center_monthly(spark: SparkSession, root: str) -> DataFrame:
    return R.cohort_center_monthly(read_dataset(spark, root))


def center_category_monthly(spark: SparkSession, root: str) -> DataFrame:
    return R.center_category_monthly(read_dataset(spark, root))


def ledger_method_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.ledger_method_summary(read_dataset(spark, root))


def cohort_spend_to_date(spark: SparkSession, root: str) -> DataFrame:
    return R.cohort_spend_to_date(read_dataset(spark, root))


def out_of_term_allocations(spark: SparkSession, root: str) -> DataFrame:
    return R.out_of_term_allocations(read_dataset(spark, root))


def entry_allocations(spark: SparkSession, root: str) -> DataFrame:
    return R.entry_allocations(read_dataset(spark, root))


def unallocated_entries(spark: SparkSession, root: str) -> DataFrame:
    return R.unallocated_entries(read_dataset(spark, root))


def allocation_gaps(spark: SparkSession, root: str) -> DataFrame:
    return R.allocation_gaps(read_dataset(spark, root))


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    return R.rule_coverage(read_dataset(spark, root))


def cohort_monthly(spark: SparkSession, root: str) -> DataFrame:
    return R.cohort_monthly(read_dataset(spark, root))


def center_monthly(spark: SparkSession, root: str) -> DataFrame:
    return R.center_monthly(read_dataset(spark, root))


def center_allocation_balance(spark: SparkSession, root: str) -> DataFrame:
    return R.center_allocation_balance(read_dataset(spark, root))


def cohort_category_monthly(spark: SparkSession, root: str) -> DataFrame:
    return R.cohort_category_monthly(read_dataset(spark, root))


def entry_allocation_status(spark: SparkSession, root: str) -> DataFrame:
    return R.entry_allocation_status(read_dataset(spark, root))


def center_allocation_variance(spark: SparkSession, root: str) -> DataFrame:
    return R.center_allocation_variance(read_dataset(spark, root))


def vendor_spend(spark: SparkSession, root: str) -> DataFrame:
    return R.vendor_spend(read_dataset(spark, root))


def category_variants(spark: SparkSession, root: str) -> DataFrame:
    return R.category_variants(read_dataset(spark, root))


def cohort_term_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return R.cohort_term_utilisation(read_dataset(spark, root))


def ledger_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    return A.ledger_drift_by_month(read_dataset(spark, root))


def recalculation_impact_by_cohort(spark: SparkSession, root: str, start: Date = A.DEFAULT_START, end: Date = A.DEFAULT_END) -> DataFrame:
    return A.recalculation_impact_by_cohort(read_dataset(spark, root), start, end)


def late_entry_months(spark: SparkSession, root: str) -> DataFrame:
    return A.late_entry_months(read_dataset(spark, root), A.DEFAULT_LATE_SINCE)


def center_rule_history(spark: SparkSession, root: str) -> DataFrame:
    return RU.center_rule_history(read_dataset(spark, root))


def vendor_monthly(spark: SparkSession, root: str) -> DataFrame:
    return R.vendor_monthly(read_dataset(spark, root))


def entry_share_detail(spark: SparkSession, root: str) -> DataFrame:
    return A.entry_share_detail(read_dataset(spark, root))


def cohort_budget_variance(spark: SparkSession, root: str) -> DataFrame:
    return R.cohort_budget_variance(read_dataset(spark, root), read_feed(spark, root, BUDGETS))


def center_name_suggestions(spark: SparkSession, root: str, max_distance: int = N.MAX_DISTANCE) -> DataFrame:
    feeds = [read_feed(spark, root, name) for name in (ENTRY_FEED, RULE_FEED)]
    return N.center_name_suggestions(read_dataset(spark, root).centers, *feeds, max_distance)


def exact_shares(spark: SparkSession, root: str) -> DataFrame:
    return A.exact_shares(read_dataset(spark, root))


def likely_duplicate_entries(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return FD.likely_duplicates(read_dataset(spark, root).entries, days)


def restated_months(spark: SparkSession, root: str, close_days: int = C.CLOSE_DAYS) -> DataFrame:
    return C.restated_months(read_dataset(spark, root), close_days)


def cohort_full_cost(spark: SparkSession, root: str) -> DataFrame:
    return C.cohort_full_cost(read_dataset(spark, root))


def accrual_estimate(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_ACCRUAL_MONTH) -> DataFrame:
    return C.accrual_estimate(read_dataset(spark, root), as_of)


def unusual_amounts(spark: SparkSession, root: str) -> DataFrame:
    return C.unusual_amounts(read_dataset(spark, root))


def complete_rules(spark: SparkSession, root: str) -> DataFrame:
    return P.complete_rules(read_dataset(spark, root))


def rules_from_manual_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.rules_from_manual_rows(read_dataset(spark, root))
