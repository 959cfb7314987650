"""Proposed rules and month-end reviews, against comparisons row by row on rows
that the tests make up."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from apportion.operators import closing as C
from apportion.operators import proposals as P
from apportion.operators import rules as RU
from apportion.operators.sql import reference_sql
from apportion.plans import batch
from apportion.plans.repairs import propose_complete_rules
from apportion.sources.store import TableStore

from .builders import D, one_center
from .conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from .test_rule_trimming import day, random_rules

CENT = Decimal("0.01")


def share(amount, percent):
    return (amount * percent / 100).quantize(CENT, ROUND_HALF_UP)


@pytest.mark.parametrize("seed", range(3))
def test_complete_rules_balance_every_day_and_stay_as_they_are(spark, scratch, seed):
    draw = random.Random(seed)
    entries = [(n, draw.choice([1, 2, 3]), str(day(draw.randrange(-20, 90))), "Travel", "10.00") for n in range(60)]
    ds = one_center(spark, entries, random_rules(draw, 25))
    store = TableStore(spark, scratch)
    for name in ("cost_entries", "allocation_rules"):
        store.replace(name, ds.table(name))
    proposed = propose_complete_rules(store)
    assert proposed.count() == proposed.select("id").distinct().count() > 0
    assert store.read("allocation_rules").count() == 25
    complete = ds.replace(rules=proposed)
    assert {r.status for r in RU.effective_rule_coverage(complete).collect()} == {"balanced"}
    assert {r.center_id for r in RU.uncovered_entries(complete).collect()} == {3}
    columns = ["center_id", "cohort_id", "percent", "effective_start", "effective_end"]
    assert_same_rows(rows_of_spark(P.complete_rules(complete)), rows_of_spark(proposed.select(*columns)))


def expected_manual_rules(entries, ledger):
    """The rules found by trying every percent on every row."""
    by_id = {e[0]: e for e in entries}
    days = {}
    for _, entry, cohort, amount, method in ledger:
        if method != "rule" and entry in by_id:
            _, center, on, _, total = by_id[entry]
            days.setdefault((center, cohort), {}).setdefault(on, []).append((entry, D(total), D(amount)))
    found = []
    for (center, cohort), rows_of in days.items():
        run = None
        for on in sorted(rows_of):
            fits = {p for p in range(1, 10001) if all(share(total, p * CENT) == amount for _, total, amount in rows_of[on])}
            if run and fits & run["fits"]:
                run["fits"] &= fits
            else:
                run = {"fits": fits, "start": on, "rows": 0, "entries": set()} if fits else None
                found += [(center, cohort, run)] if run else []
            if run:
                run["end"], run["rows"] = on, run["rows"] + len(rows_of[on])
                run["entries"] |= {entry for entry, _, _ in rows_of[on]}
    return {
        (c, k, r["start"], r["end"], r["rows"], sum(e[1] == c and r["start"] <= e[2] <= r["end"] and e[0] not in r["entries"] for e in entries)): r["fits"]
        for c, k, r in found
    }


@pytest.mark.parametrize("seed", range(3))
def test_rules_from_manual_rows_equal_trying_every_percent(spark, seed):
    draw = random.Random(seed)
    amounts = ["0.00", "0.07", "-12.35", "99.99", "1000.00", "310.50", "8.20"]
    entries = [(n, draw.choice([1, 2]), str(day(draw.randrange(25))), "Travel", draw.choice(amounts)) for n in range(70)]
    ledger = []
    for i in range(90):
        entry = draw.choice(entries)
        percent = draw.choice([D("50"), D("50"), D("33.33"), D("100"), D("12.5")])
        amount = share(D(entry[4]), percent) + draw.choice([0, 0, 0, 0, 0, CENT])
        ledger.append((i, draw.choice([entry[0]] * 9 + [999]), draw.choice([1, 2]), str(amount), draw.choice(["manual", "Manual ", "rule"])))
    expected = expected_manual_rules(entries, ledger)
    found = P.rules_from_manual_rows(one_center(spark, entries, [], ledger)).collect()
    rules = {(r.center_id, r.cohort_id, str(r.effective_start), str(r.effective_end), r.manual_rows, r.other_entries): int(r.percent * 100) for r in found}
    assert len(found) == len(rules) and rules.keys() == expected.keys()
    for key, percent in rules.items():
        fits = expected[key]
        assert percent in fits and (percent % 100 == 0 or not any(p % 100 == 0 for p in fits))


def test_no_manual_rows_give_no_rules(spark):
    ds = one_center(spark, [(1, 1, "2025-01-01", "Travel", "5.00")], [], [(1, 1, 1, "5.00", "rule")])
    assert P.rules_from_manual_rows(ds).count() == 0
    assert P.complete_rules(ds).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accrual_estimate_matches_reference_sql(spark, folder):
    root = data_dir(folder)
    found = batch.accrual_estimate(spark, root).select(
        "cost_center", "month", "recorded_total", F.round("growth", 9), F.round("expected_total", 4)
    )
    expected = {row[:3]: row[3:] for row in rows_of_duck(duck(root), reference_sql("accrual_estimate"))}
    actual = {row[:3]: row[3:] for row in rows_of_spark(found)}
    assert actual.keys() == expected.keys()
    assert all(actual[key] == pytest.approx(expected[key], rel=1e-8, abs=2e-4) for key in expected)
    assert folder == "odd" or any(growth > 1 for growth, _ in actual.values())


def test_accrual_grows_by_what_older_months_gained(spark):
    """January doubled and February grew by half from the first month to the next."""
    rows = [(1, "2025-01-10", "100.00", 1), (2, "2025-01-11", "100.00", 2), (3, "2025-02-10", "100.00", 2), (4, "2025-02-11", "50.00", 3), (5, "2025-03-05", "40.00", 3)]
    ds = one_center(spark, [(i, 1, on, "Travel", amount) for i, on, amount, _ in rows], [])
    recorded = spark.createDataFrame([(i, dt.datetime(2025, month, 20)) for i, _, _, month in rows], "id long, created_at timestamp")
    ds = ds.replace(entries=ds.entries.drop("created_at").join(recorded, "id"))
    found = {str(r.month): (r.recorded_total, r.growth, r.expected_total) for r in C.accrual_estimate(ds, dt.date(2025, 3, 1)).collect()}
    assert found == {
        "2025-01-01": (D("200.00"), 1.0, 200.0),
        "2025-02-01": (D("150.00"), 1.0, 150.0),
        "2025-03-01": (D("40.00"), 1.75, 70.0),
    }


def test_full_cost_adds_up_to_spend_or_leaves_a_rest(spark):
    entries = [(1, 1, "2025-01-10", "Travel", "100.00"), (2, 1, "2025-02-10", "Travel", "9.00"), (3, 1, "2025-03-10", "Travel", "7.00")]
    ledger = [(1, 1, 1, "20.00", "rule"), (2, 1, 2, "20.00", "rule"), (3, 1, 3, "20.00", "manual"), (4, 2, 1, "-5.00", "manual")]
    found = {(r.cohort_code, str(r.month)): (r.direct_total, r.full_total) for r in C.cohort_full_cost(one_center(spark, entries, [], ledger)).collect()}
    assert found == {
        ("C1", "2025-01-01"): (D("20.00"), D("33.34")),
        ("C2", "2025-01-01"): (D("20.00"), D("33.33")),
        ("C3", "2025-01-01"): (D("20.00"), D("33.33")),
        ("C1", "2025-02-01"): (D("-5.00"), D("-5.00")),
        (None, "2025-02-01"): (D("0.00"), D("14.00")),
        (None, "2025-03-01"): (D("0.00"), D("7.00")),
    }


def test_a_mistyped_amount_is_unusual_at_any_scale(spark):
    """Quartiles 20 and 40: amounts above 160 stand out, 160 itself doesn't."""
    amounts = ["10", "20", "30", "40", "160"], ["10", "20", "20", "30", "40", "40", "40", "160.01"]
    for factor in (1, 1000, 10_000_000):
        rows = [(i, 1, "2025-01-01", " Travel " if i % 2 else "travel", str(D(a) * factor)) for i, a in enumerate(amounts[1])]
        rows += [(100 + i, 1, "2025-01-01", None, str(D(a) * factor)) for i, a in enumerate(amounts[0])]
        rows += [(200, 1, "2025-01-01", "travel", "0.00"), (201, 1, "2025-01-01", "travel", "-5.00")]
        found = [(r.cost_entry_id, r.category_key, r.q1 / factor, r.q3 / factor) for r in C.unusual_amounts(one_center(spark, rows, [])).collect()]
        assert found == [(7, "travel", 20, 40)]
