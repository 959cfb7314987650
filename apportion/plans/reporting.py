"""Jobs that produce several reports from one snapshot of the tables."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from apportion.model import Dataset
from apportion.operators import reports as R
from apportion.plans.ledger import apply_allocations, recalculate_allocations
from apportion.session import scratch_root
from apportion.sources.files import child_names, path_exists
from apportion.sources.store import TableStore

# The nine standard reports, in the order they are produced.
STANDARD_REPORTS: list[tuple[str, Callable[[Dataset], DataFrame]]] = [
    ("cohort_monthly", R.cohort_monthly),
    ("center_monthly", R.center_monthly),
    ("center_allocation_balance", R.center_allocation_balance),
    ("cohort_category_monthly", R.cohort_category_monthly),
    ("center_allocation_variance", R.center_allocation_variance),
    ("unallocated_entries", R.unallocated_entries),
    ("entry_allocation_status", R.entry_allocation_status),
    ("allocation_gaps", R.allocation_gaps),
    ("rule_coverage", R.rule_coverage),
]

# Reports whose row counts the audit summary lists, in order.
COUNTED_REPORTS: list[tuple[str, Callable[[Dataset], DataFrame]]] = [
    ("allocation_gaps", R.allocation_gaps),
    ("rule_coverage", R.rule_coverage),
    ("center_allocation_balance", R.center_allocation_balance),
    ("entry_allocation_status", R.entry_allocation_status),
    ("center_allocation_variance", R.center_allocation_variance),
    ("cohort_category_monthly", R.cohort_category_monthly),
]

_RUN = re.compile(r"^run-(\d{6,})$")

SMOKE_START = dt.date(2025, 8, 1)
SMOKE_END = dt.date(2025, 10, 31)


def run_together(tasks: list[Callable[[], object]], workers: int = 4) -> list[object]:
    """Run independent Spark actions from a few driver threads, so small jobs
    overlap instead of queueing one after another; results keep task order."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda task: task(), tasks))


# Reports built on the per-entry ledger totals, which report_pack computes once.
ENTRY_LEVEL_REPORTS = {
    "center_allocation_balance",
    "center_allocation_variance",
    "entry_allocation_status",
    "allocation_gaps",
}


def _run_number(name: str) -> int | None:
    match = _RUN.match(name)
    return int(match.group(1)) if match else None


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """The newest run folder under out_dir in which all nine reports
    committed; earlier runs are superseded."""
    runs = sorted((n for n in map(_run_number, child_names(spark, out_dir)) if n is not None), reverse=True)
    for number in runs:
        folder = f"{out_dir.rstrip('/')}/run-{number:06d}"
        if all(path_exists(spark, f"{folder}/{name}/_SUCCESS") for name, _ in STANDARD_REPORTS):
            return folder
    return None


def read_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One report as the newest complete run wrote it."""
    folder = current_run(spark, out_dir)
    if folder is None:
        raise FileNotFoundError(f"no complete report run under {out_dir}")
    return spark.read.parquet(f"{folder}/{name}")


def report_pack(ds: Dataset, out_dir: str, workers: int = 4) -> DataFrame:
    """Write the nine standard reports under a new run folder of out_dir
    (out_dir/run-<n>/<report>) and return report, position and rows written.
    A rerun writes the next run, which then replaces the earlier output for
    readers (read_report); nothing earlier is deleted.

    All reports are built on the same Dataset, whose DataFrames hold one
    listing of the stored files, so they all see one snapshot. The entries
    with their ledger totals, shared by four reports, are written once to
    the session's checkpoint folder and read back, so the entries and the
    ledger are scanned and shuffled for them once, not four times.
    """
    spark = ds.entries.sparkSession
    numbers = [n for n in map(_run_number, child_names(spark, out_dir)) if n is not None]
    run_folder = f"{out_dir.rstrip('/')}/run-{max(numbers + [0]) + 1:06d}"
    shared = scratch_root(spark, "report-pack-entry-level")
    R.entry_level(ds).write.parquet(shared)
    base = spark.read.parquet(shared)

    def write(name: str, build: Callable[[Dataset], DataFrame]) -> Callable[[], int]:
        def task() -> int:
            observation = Observation(name)
            report = build(ds, base) if name in ENTRY_LEVEL_REPORTS else build(ds)
            counted = report.observe(observation, F.count(F.lit(1)).alias("rows"))
            counted.write.mode("errorifexists").parquet(f"{run_folder}/{name}")
            return int(observation.get["rows"])

        return task

    counts = run_together([write(name, build) for name, build in STANDARD_REPORTS], workers)
    rows = [
        (name, position, count)
        for position, ((name, _), count) in enumerate(zip(STANDARD_REPORTS, counts), start=1)
    ]
    return spark.createDataFrame(rows, "report string, position int, row_count bigint")


def _count_rows(frame: DataFrame, relation: str) -> DataFrame:
    return frame.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(relation).alias("relation"), "row_count"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_row_counts(ds: Dataset) -> DataFrame:
    """relation, row_count for the six audit reports, as one query: the
    reports share their scans and shuffles of entries and ledger (Spark
    reuses identical exchanges within a query)."""
    return _union([_count_rows(build(ds), name) for name, build in COUNTED_REPORTS])


def row_counts(ds: Dataset) -> DataFrame:
    """Row counts of centers, cohorts, the ledger and six audit reports."""
    return _union(
        [
            _count_rows(ds.centers, "cost_centers"),
            _count_rows(ds.cohorts, "program_cohorts"),
            _count_rows(ds.ledger, "allocations"),
            report_row_counts(ds),
        ]
    )


def smoke_run(store: TableStore, start: dt.date = SMOKE_START, end: dt.date = SMOKE_END) -> DataFrame:
    """End-to-end check: count the dimensions, extend and then recalculate
    the ledger for one range (each stored), and count the audit reports on
    the result. Fails if recalculation fails."""
    spark: SparkSession = store.spark
    before = store.dataset()
    centers = before.centers.count()
    cohorts = before.cohorts.count()
    applied = apply_allocations(store, start, end)
    ledger_rows = applied.ledger.count()
    recalculated = recalculate_allocations(store, start, end)
    after = store.dataset()
    measures = [
        ("cost_centers", centers),
        ("cohorts", cohorts),
        ("inserted_allocations", applied.inserted_count),
        ("allocations", ledger_rows),
        ("deleted_count", recalculated.deleted_count),
        ("inserted_count", recalculated.inserted_count),
    ]
    names = {
        "allocation_gaps": "allocation_gap_rows",
        "rule_coverage": "rule_coverage_rows",
        "center_allocation_balance": "center_balance_rows",
        "entry_allocation_status": "entry_status_rows",
        "center_allocation_variance": "variance_rows",
        "cohort_category_monthly": "cohort_category_rows",
    }
    counts = {r.relation: r.row_count for r in report_row_counts(after).collect()}
    for report, _ in COUNTED_REPORTS:
        measures.append((names[report], counts[report]))
    rows = [(name, position, int(count)) for position, (name, count) in enumerate(measures, start=1)]
    return spark.createDataFrame(rows, "measure string, position int, row_count bigint")
