"""Budgets against allocations, and the removal of double loads, worked out by hand
on rows that the tests make up."""

import datetime as dt

from apportion.model import SCHEMAS
from apportion.operators import feeds as FD
from apportion.operators import reports as R
from apportion.plans.repairs import remove_repeated_entries
from apportion.sources.store import TableStore

from .builders import D, one_center


def test_budget_variance_counts_every_line_of_the_month(spark):
    ds = one_center(
        spark,
        [(1, 1, "2025-06-15", "Travel", "70.00"), (2, 1, "2025-07-01", "Travel", "5.00")],
        [],
        ledger_rows=[(1, 1, 1, "70.00", "rule"), (2, 2, 2, "5.00", "rule")],
    )
    day = dt.date
    lines = [(1, 1, day(2025, 6, 1), D("50.00")), (2, 1, day(2025, 6, 20), D("-10.00")), (3, 1, day(2025, 6, 2), None), (4, 99, day(2025, 6, 1), D("1.00")), (5, 3, day(2025, 5, 1), D("8.00"))]
    budgets = spark.createDataFrame([(*x, None, None) for x in lines], SCHEMAS["cohort_budgets"])
    found = {(r.cohort_code, r.month.isoformat()): tuple(r)[3:] for r in R.cohort_budget_variance(ds, budgets).collect()}
    assert found == {
        ("C1", "2025-06-01"): (3, D("40.00"), D("70.00"), D("-30.00")),
        ("C2", "2025-07-01"): (0, D("0.00"), D("5.00"), D("-5.00")),
        ("C3", "2025-05-01"): (1, D("8.00"), D("0.00"), D("8.00")),
    }


def test_repeated_entries_go_with_their_ledger_rows(spark, scratch):
    same = (1, "2025-06-15", "Travel", "70.00")
    ds = one_center(
        spark,
        [(3, *same), (5, *same), (9, *same), (4, 1, "2025-06-15", "Travel", "71.00")],
        [],
        ledger_rows=[(1, 3, 1, "70.00", "rule"), (2, 5, 1, "30.00", "manual"), (3, 5, 2, "40.00", "rule"), (4, 77, 1, "1.00", "rule")],
    )
    store = TableStore(spark, scratch)
    store.replace("cost_entries", ds.entries)
    store.replace("allocations", ds.ledger)
    removed = sorted(tuple(r) for r in remove_repeated_entries(store).collect())
    assert removed == [(5, 3, D("70.00"), 2, D("70.00")), (9, 3, D("70.00"), 0, D("0.00"))]
    assert sorted(r.id for r in store.read("cost_entries").collect()) == [3, 4]
    assert sorted(r.id for r in store.read("allocations").collect()) == [1, 4]
    assert sorted(r.id for r in store.read("removed_entries").collect()) == [5, 9]
    assert store.read("removed_allocations").count() == 2
    assert FD.repeated_entries(store.read("cost_entries")).count() == 0
    assert remove_repeated_entries(store).count() == 0
