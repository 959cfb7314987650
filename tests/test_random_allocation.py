"""Pending shares and entry statuses on random small tables against a
brute-force allocation in plain Python."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from apportion.operators import allocate as A
from apportion.operators import reports as R

from .builders import cohorts, dataset, entries, ledger, rules
from .builders import centers as center_frame

DAY0 = dt.date(2025, 1, 1)
CENT = Decimal("0.01")

entry_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 60), st.integers(-500, 200000)), min_size=1, max_size=12
)
rule_rows = st.lists(
    st.tuples(
        st.integers(1, 3), st.integers(1, 3), st.integers(0, 10050), st.integers(0, 50),
        st.one_of(st.none(), st.integers(-5, 40)),
    ),
    min_size=0,
    max_size=8,
)
ledger_rows = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 3), st.integers(0, 5000)), max_size=6)


def _brute_force(entry_list, rule_list, stored_pairs):
    best = {}
    for eid, center, day, amount in entry_list:
        for rid, rcenter, cohort, percent, start, end in rule_list:
            if rcenter != center or not (start <= day and (end is None or day <= end)):
                continue
            share = (amount * percent / 100).quantize(CENT, rounding=ROUND_HALF_UP)
            key = (eid, cohort)
            if key not in best or (start, rid) > best[key][0]:
                best[key] = ((start, rid), share)
    return {k: v[1] for k, v in best.items() if k not in stored_pairs}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(entry_rows, rule_rows, ledger_rows)
def test_pending_and_status_equal_brute_force(spark, raw_entries, raw_rules, raw_ledger):
    entry_list = [
        (i, c, DAY0 + dt.timedelta(days=d), Decimal(cents) / 100) for i, (c, d, cents) in enumerate(raw_entries, 1)
    ]
    rule_list = [
        (i, c, k, Decimal(p) / 100, DAY0 + dt.timedelta(days=s), None if n is None else DAY0 + dt.timedelta(days=s + n))
        for i, (c, k, p, s, n) in enumerate(raw_rules, 1)
    ]
    ledger_list = [(i, e, k, Decimal(cents) / 100, "rule") for i, (e, k, cents) in enumerate(raw_ledger, 1)]
    ds = dataset(
        spark,
        center_frame(spark, "A", "B", "C"),
        cohorts(spark, [(k, f"K{k}", "P", "2025-01-01", None) for k in (1, 2, 3)]),
        entries(spark, [(i, c, d.isoformat(), "Travel", str(a)) for i, c, d, a in entry_list]),
        rules(spark, [(i, c, k, str(p), s.isoformat(), e.isoformat() if e else None) for i, c, k, p, s, e in rule_list]),
        ledger(spark, [(i, e, k, str(a), m) for i, e, k, a, m in ledger_list]),
    )
    stored = {(e, k) for _, e, k, _, _ in ledger_list}
    expected = _brute_force(entry_list, rule_list, stored)
    got = {
        (r.cost_entry_id, r.cohort_id): r.allocated_amount
        for r in A.pending_allocations(ds, DAY0, DAY0 + dt.timedelta(days=400)).collect()
    }
    assert got == expected

    totals = {}
    for _, e, _, amount, _ in ledger_list:
        totals[e] = totals.get(e, Decimal("0")) + amount
    for row in R.allocation_gaps(ds).collect():
        total = totals.get(row.cost_entry_id, Decimal("0"))
        amount = row.amount_usd
        status = "unallocated" if total == 0 else "under" if total < amount else "over" if total > amount else "balanced"
        assert (row.allocated_total, row.status) == (total, status)
