"""Invariants between jobs, on the small tables and on the copy with nulls,
repeated rows and repeated keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apportion.operators import allocate as A
from apportion.operators import reports as R
from apportion.sources.tables import empty_table, read_dataset

from .conftest import assert_same_rows, data_dir, rows_of_spark

QUIET_START, QUIET_END = dt.date(2025, 2, 1), dt.date(2026, 6, 30)


@pytest.fixture(params=["sf0.001", "odd"])
def ds(spark, request):
    return read_dataset(spark, data_dir(request.param))


def test_category_report_rolls_up_to_cohort_report(ds):
    rolled = (
        R.cohort_category_monthly(ds)
        .groupBy("cohort_code", "program_name", "month")
        .agg(F.sum("allocated_total").cast("decimal(22,2)").alias("allocated_total"))
    )
    assert_same_rows(rows_of_spark(rolled), rows_of_spark(R.cohort_monthly(ds)))


def test_balance_spend_equals_center_spend(ds):
    balance = R.center_allocation_balance(ds).select("cost_center", "month", "total_spend")
    assert_same_rows(rows_of_spark(balance), rows_of_spark(R.center_monthly(ds)))


def test_reports_total_the_ledger(ds):
    known_entries = ds.entries.select(F.col("id").alias("cost_entry_id"), "center_id")
    ledger = ds.ledger.join(known_entries, "cost_entry_id")
    by_cohort = ledger.join(ds.cohorts.select(F.col("id").alias("cohort_id")), "cohort_id")
    by_center = ledger.join(ds.centers.select(F.col("id").alias("center_id")), "center_id")

    def total(frame, column):
        return frame.agg(F.sum(column)).first()[0]

    assert total(R.cohort_monthly(ds), "allocated_total") == total(by_cohort, "allocated_amount")
    assert total(R.center_allocation_balance(ds), "allocated_total") == total(by_center, "allocated_amount")


def test_gap_and_status_reports_agree(ds):
    gaps = R.allocation_gaps(ds).select("cost_entry_id", "allocated_total", "allocation_gap", "status")
    status = R.entry_allocation_status(ds).select(
        "cost_entry_id", "allocated_total", F.col("unallocated_amount").alias("allocation_gap"), "status"
    )
    assert_same_rows(rows_of_spark(gaps), rows_of_spark(status))


def test_extending_an_empty_ledger_equals_recalculating(ds):
    assert A.allocation_conflicts(ds, QUIET_START, QUIET_END).count() == 0
    empty = ds.replace(ledger=empty_table(ds.entries.sparkSession, "allocations"))
    pending = A.pending_allocations(empty, QUIET_START, QUIET_END)
    _, inserted = A.recalculation_plan(empty, QUIET_START, QUIET_END)
    assert_same_rows(rows_of_spark(pending), rows_of_spark(inserted))


def test_recalculation_keeps_rows_outside_the_range(ds):
    kept, _ = A.recalculation_plan(ds, QUIET_START, QUIET_END)
    in_range = A.entries_in_range(ds.entries, QUIET_START, QUIET_END).select(F.col("id").alias("cost_entry_id"))
    outside = ds.ledger.join(in_range, "cost_entry_id", "left_anti")
    assert_same_rows(rows_of_spark(kept), rows_of_spark(outside))


def test_reports_register_as_sql_views(ds):
    spark = ds.entries.sparkSession
    names = R.register_views(ds)
    assert len(names) == 10 and "v_cohort_monthly" in names
    via_sql = spark.sql("SELECT * FROM v_cohort_monthly")
    assert_same_rows(rows_of_spark(via_sql), rows_of_spark(R.cohort_monthly(ds)))
