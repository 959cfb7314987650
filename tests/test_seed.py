"""The three-center seed: expected shares and report rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from apportion.operators import allocate as A
from apportion.operators import reports as R

from .builders import D, seed

START, END = dt.date(2024, 3, 1), dt.date(2024, 4, 30)

EXPECTED_SHARES = {
    (11, 1): "187.50", (11, 2): "62.50",
    (12, 1): "74.70", (12, 2): "24.90",
    (13, 2): "240.10", (13, 3): "240.10",
    (14, 1): "200.02", (14, 3): "800.08",
    (15, 1): "2.47", (15, 3): "9.88",
}


@pytest.fixture(params=[1_000_000, 1], ids=["broadcast", "salted"])
def ds(spark, request):
    return seed(spark, broadcast_max_rows=request.param)


def test_pending_shares_match_the_seed(ds):
    rows = A.pending_allocations(ds, START, END).collect()
    got = {(r.cost_entry_id, r.cohort_id): r.allocated_amount for r in rows}
    assert got == {k: D(v) for k, v in EXPECTED_SHARES.items()}
    assert sum(got.values()) == D("1842.25")
    assert {r.method for r in rows} == {"rule"}


def _applied(ds):
    """The seed with its pending shares as the ledger."""
    ledger = A.pending_allocations(ds, START, END).selectExpr(
        "cost_entry_id * 10 + cohort_id AS id",
        "cost_entry_id",
        "cohort_id",
        "allocated_amount",
        "method",
        "CAST(NULL AS TIMESTAMP) AS created_at",
    )
    return ds.replace(ledger=ledger)


def test_reports_on_the_allocated_seed(ds):
    assert R.unallocated_entries(ds).count() == 5
    done = _applied(ds)
    assert R.unallocated_entries(done).count() == 0
    assert R.entry_allocations(done).count() == 10
    assert R.cohort_category_monthly(done).count() == 10
    gaps = R.allocation_gaps(done).collect()
    assert len(gaps) == 5 and {g.status for g in gaps} == {"balanced"}
    assert {g.allocation_gap for g in gaps} == {Decimal("0.00")}
    status = R.entry_allocation_status(done).collect()
    assert {s.allocation_percent for s in status} == {Decimal("100.00")}
    coverage = R.rule_coverage(done).collect()
    assert len(coverage) == 3
    assert {(c.rule_count, c.status) for c in coverage} == {(2, "balanced")}


def test_cohort_monthly_rows_in_order(ds):
    rows = [tuple(r) for r in R.cohort_monthly(_applied(ds)).collect()]
    assert [(r[0], r[2].isoformat(), r[3]) for r in rows] == [
        ("ELM", "2024-04-01", D("24.90")),
        ("FIR", "2024-04-01", D("809.96")),
        ("OAK", "2024-04-01", D("277.19")),
        ("ELM", "2024-03-01", D("302.60")),
        ("FIR", "2024-03-01", D("240.10")),
        ("OAK", "2024-03-01", D("187.50")),
    ]


def test_center_reports_in_order(ds):
    done = _applied(ds)
    expected = [
        ("Garden", "2024-04-01", "99.60", "199.20"),
        ("Workshop", "2024-04-01", "1012.45", "2024.90"),
        ("Garden", "2024-03-01", "250.00", "500.00"),
        ("Laundry", "2024-03-01", "480.20", "960.40"),
    ]
    monthly = R.center_monthly(done).collect()
    assert [(r.cost_center, r.month.isoformat(), r.total_spend) for r in monthly] == [
        (c, m, D(s)) for c, m, s, _ in expected
    ]
    balance = R.center_allocation_balance(done).collect()
    assert [(r.cost_center, r.allocated_total, r.allocation_gap) for r in balance] == [
        (c, D(s), D("0.00")) for c, _, s, _ in expected
    ]
    variance = R.center_allocation_variance(done).collect()
    assert [(r.cost_center, r.total_spend, r.variance_amount) for r in variance] == [
        (c, D(v), D(s)) for c, _, s, v in expected
    ]
