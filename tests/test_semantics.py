"""Edge cases of rounding, date bounds, overlaps, statuses and ledger changes.

Unless stated, one center, one entry dated 2025-06-15, and open-ended rules
from 2025-01-01 for different cohorts.
"""

import datetime as dt

import pytest

from apportion.operators import allocate as A
from apportion.operators import reports as R
from apportion.operators import rules as RU
from apportion.sources.store import TableStore

from .builders import D, day, one_center

START, END = dt.date(2025, 1, 1), dt.date(2025, 12, 31)


def shares(ds, start=START, end=END):
    return sorted(
        (r.cohort_id, r.allocated_amount) for r in A.compute_shares(ds, start, end).collect()
    )


def open_rules(*percents):
    return [(i, 1, i, p, "2025-01-01", None) for i, p in enumerate(percents, 1)]


def as_ledger(ds, start=START, end=END):
    rows = A.pending_allocations(ds, start, end).selectExpr(
        "cost_entry_id * 100 + cohort_id AS id", "cost_entry_id", "cohort_id",
        "allocated_amount", "method", "CAST(NULL AS TIMESTAMP) AS created_at",
    )
    return ds.replace(ledger=rows)


def gap_row(ds):
    (row,) = R.allocation_gaps(ds).collect()
    (status,) = R.entry_allocation_status(ds).collect()
    return row, status


@pytest.mark.parametrize(
    "amount, percents, expected, gap, status, percent",
    [
        ("100.01", ("50.00", "50.00"), ["50.01", "50.01"], "-0.01", "over", "100.01"),
        ("0.10", ("33.33", "33.33", "33.34"), ["0.03", "0.03", "0.03"], "0.01", "under", "90.00"),
        ("2.01", ("50.00",), ["1.01"], "1.00", "under", "50.25"),
        ("9999999999.99", ("100.00",), ["9999999999.99"], "0.00", "balanced", "100.00"),
        ("-0.01", ("50.00",), ["-0.01"], "0.00", "balanced", "100.00"),
    ],
)
def test_each_share_rounds_on_its_own(spark, amount, percents, expected, gap, status, percent):
    ds = one_center(spark, [(1, 1, "2025-06-15", "Travel", amount)], open_rules(*percents))
    assert [a for _, a in shares(ds)] == [D(e) for e in expected]
    row, full = gap_row(as_ledger(ds))
    assert (row.allocation_gap, row.status) == (D(gap), status)
    assert full.allocation_percent == D(percent)


def test_date_bounds_are_inclusive(spark):
    ds = one_center(
        spark,
        [(i, 1, d, "Travel", "10.00") for i, d in enumerate(["2025-02-28", "2025-03-01", "2025-03-31", "2025-04-01"], 1)],
        [(1, 1, 1, "100.00", "2025-03-01", "2025-03-31")],
    )
    got = sorted(r.cost_entry_id for r in A.compute_shares(ds, START, END).collect())
    assert got == [2, 3]


def test_reversed_window_never_matches_but_shows_in_coverage(spark):
    ds = one_center(spark, [(1, 1, "2025-06-15", "Travel", "10.00")], [(1, 1, 1, "100.00", "2025-07-01", "2025-06-01")])
    assert A.compute_shares(ds, START, END).count() == 0
    assert R.rule_coverage(ds).count() == 1
    assert RU.effective_rule_coverage(ds).count() == 0


def _store(spark, scratch, ds):
    store = TableStore(spark, scratch)
    for name in ("cost_centers", "program_cohorts", "cost_entries", "allocation_rules", "allocations"):
        store.replace(name, ds.table(name))
    return store


def test_zero_amount_and_zero_shares_are_unallocated_but_have_rows(spark):
    ds = one_center(
        spark,
        [(1, 1, "2025-06-15", "Travel", "0.00"), (2, 1, "2025-06-15", "Travel", "0.01")],
        [(1, 1, 1, "40.00", "2025-01-01", None)],
    )
    done = as_ledger(ds)
    gaps = {r.cost_entry_id: r for r in R.allocation_gaps(done).collect()}
    assert gaps[1].status == gaps[2].status == "unallocated"
    assert gaps[2].allocation_gap == D("0.01")
    status = {r.cost_entry_id: r for r in R.entry_allocation_status(done).collect()}
    assert status[1].allocation_percent == D("0.00")
    assert R.unallocated_entries(done).count() == 0


def test_entry_without_rules(spark):
    ds = one_center(spark, [(1, 1, "2025-06-15", "Travel", "100.00")], [])
    assert R.unallocated_entries(ds).count() == 1
    (row,) = R.entry_allocations(ds).collect()
    assert row.cohort_code is None and row.allocated_amount is None
    (variance,) = R.center_allocation_variance(ds).collect()
    assert variance.total_spend == D("100.00")
    assert [r.cost_entry_id for r in RU.uncovered_entries(ds).collect()] == [1]


def test_identical_windows_group_in_rule_coverage(spark):
    rules = [(1, 1, 1, "70.00", "2025-01-01", None), (2, 1, 2, "45.00", "2025-01-01", None)]
    ds = one_center(spark, [], rules)
    (row,) = R.rule_coverage(ds).collect()
    assert (row.total_percent, row.rule_count, row.status) == (D("115.00"), 2, "over")


def test_percent_is_rounded_once(spark):
    ds = one_center(
        spark,
        [(1, 1, "2025-06-15", "Travel", "9999999800.01")],
        [],
        ledger_rows=[(1, 1, 1, "499999.99", "manual")],
    )
    (row,) = R.entry_allocation_status(ds).collect()
    assert row.allocation_percent == D("0.00")


def test_cohort_dates_play_no_part(spark):
    ds = one_center(spark, [(1, 1, "2024-06-15", "Travel", "10.00")], [(1, 1, 1, "100.00", "2024-01-01", None)])
    assert A.compute_shares(ds, dt.date(2024, 1, 1), END).count() == 1
    done = as_ledger(ds, dt.date(2024, 1, 1), END)
    assert R.out_of_term_allocations(done).count() == 1


def test_month_is_a_date(spark):
    ds = one_center(spark, [(1, 1, "2025-06-15", "Travel", "10.00")], open_rules("100.00"))
    (row,) = R.cohort_monthly(as_ledger(ds)).collect()
    assert row.month == day("2025-06-01")
