"""Plan shape, sweep properties against brute force, and store atomicity."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from apportion.operators import allocate as A
from apportion.operators import reports as R
from apportion.operators import rules as RU
from apportion.plans import batch
from apportion.plans.cli import run
from apportion.plans.reporting import STANDARD_REPORTS, current_run, read_report, report_pack
from apportion.sources.store import TableStore
from apportion.sources.tables import read_dataset

from .builders import one_center
from .conftest import assert_same_rows, data_dir, rows_of_spark


def plan_text(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_range_join_is_a_broadcast_hash_join_with_pushed_date_filter(spark):
    frame = batch.compute_shares(spark, data_dir("sf0.01"), dt.date(2025, 1, 1), dt.date(2025, 3, 31))
    text = plan_text(frame)
    assert "BroadcastHashJoin" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "PushedFilters: [IsNotNull(incurred_on), GreaterThanOrEqual(incurred_on,2025-01-01)" in text


@pytest.mark.parametrize("name", ["cohort_monthly", "allocation_gaps", "entry_allocations", "stale_allocations", "overlapping_rules"])
def test_no_python_and_pruned_scans(spark, name):
    text = plan_text(getattr(batch, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "description" not in text.split("ReadSchema")[-1] or name == "allocation_gaps"


def _rules(draw_rows):
    return [
        (i, 1, cohort, "10.00", (dt.date(2025, 1, 1) + dt.timedelta(days=s)).isoformat(),
         None if length is None else (dt.date(2025, 1, 1) + dt.timedelta(days=s + length)).isoformat())
        for i, (cohort, s, length) in enumerate(draw_rows, 1)
    ]


rule_rows = st.lists(
    st.tuples(st.integers(1, 2), st.integers(0, 40), st.one_of(st.none(), st.integers(-3, 25))),
    min_size=1,
    max_size=9,
)


def _covers(rule, d):
    start = dt.date.fromisoformat(rule[4])
    end = None if rule[5] is None else dt.date.fromisoformat(rule[5])
    return start <= d and (end is None or d <= end)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rule_rows)
def test_overlapping_rules_equal_brute_force(spark, rows):
    rules = _rules(rows)
    ds = one_center(spark, [], rules)
    got = sorted((r.rule_id, r.other_rule_id) for r in RU.overlapping_rules(ds).collect())
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=k) for k in range(0, 80)]
    expected = sorted(
        (a[0], b[0])
        for a in rules
        for b in rules
        if a[0] < b[0] and a[2] == b[2] and any(_covers(a, d) and _covers(b, d) for d in days)
    )
    assert got == expected


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rule_rows)
def test_effective_coverage_equals_day_by_day(spark, rows):
    rules = _rules(rows)
    ds = one_center(spark, [], rules)
    intervals = RU.effective_rule_coverage(ds).collect()
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=k) for k in range(0, 80)]
    for d in days:
        active = [r for r in rules if _covers(r, d)]
        hits = [i for i in intervals if i.valid_from <= d and (i.valid_to is None or d <= i.valid_to)]
        if not active:
            assert hits == []
        else:
            assert len(hits) == 1
            assert hits[0].rule_count == len(active)
            assert hits[0].total_percent == Decimal("10.00") * len(active)


def test_failed_replace_leaves_the_old_version_current(spark, scratch):
    store = TableStore(spark, scratch)
    ds = one_center(spark, [(1, 1, "2025-06-15", "Travel", "1.00")], [], ledger_rows=[(1, 1, 1, "1.00", "rule")])
    store.replace("allocations", ds.ledger)
    before = store.current_path("allocations")
    failing = ds.ledger.selectExpr(
        "id", "cost_entry_id", "cohort_id",
        "CAST(CAST(allocated_amount AS STRING) || 'x' AS DECIMAL(12,2)) AS allocated_amount",
        "method", "created_at",
    )
    with pytest.raises(Exception):
        store.replace("allocations", failing)
    assert store.current_path("allocations") == before
    assert store.read("allocations").count() == 1


def test_absent_ledger_reads_empty(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("allocations").count() == 0
    assert R.entry_totals(store.read("allocations")).count() == 0
    assert A.pending_allocations(store.dataset()).count() == 0


def test_report_pack_reads_back_each_report(spark, scratch):
    ds = read_dataset(spark, data_dir("sf0.001"))
    counts = {r.report: (r.position, r.row_count) for r in report_pack(ds, scratch).collect()}
    assert [name for name, _ in STANDARD_REPORTS] == sorted(counts, key=lambda n: counts[n][0])
    for name, build in STANDARD_REPORTS:
        written = read_report(spark, scratch, name)
        direct = build(ds)
        assert written.schema.simpleString() == direct.schema.simpleString()
        assert written.count() == counts[name][1]
        assert_same_rows(rows_of_spark(written), rows_of_spark(direct))
    first_run = current_run(spark, scratch)
    again = {r.report: r.row_count for r in report_pack(ds, scratch).collect()}
    assert again == {name: count for name, (_, count) in counts.items()}
    assert current_run(spark, scratch) != first_run


def test_command_line_runs_the_ledger_jobs(spark, scratch):
    base = data_dir("sf0.001")
    store = f"{scratch}/store"
    applied = run(spark, ["apply", "--store", store, "--base", base, "--start", "2025-08-01", "--end", "2025-10-31"])
    again = run(spark, ["apply", "--store", store, "--base", base, "--start", "2025-08-01", "--end", "2025-10-31"])
    assert applied["inserted_count"] >= 0 and again["inserted_count"] == 0
    rebuilt = run(spark, ["recalculate", "--store", store, "--base", base, "--start", "2025-08-01", "--end", "2025-10-31"])
    assert rebuilt["deleted_count"] >= applied["inserted_count"]
    checks = run(spark, ["check", "--store", store, "--base", base])
    assert checks["violations"]
    pack = run(spark, ["report-pack", "--store", store, "--base", base, "--out", f"{scratch}/reports"])
    assert len(pack["reports"]) == 9


def test_appends_to_a_base_table_write_only_new_rows(spark, scratch):
    base = f"{scratch}/base"
    rows = read_dataset(spark, data_dir("sf0.001")).ledger
    rows.write.partitionBy("method").parquet(f"{base}/allocations.parquet")
    store = TableStore(spark, f"{scratch}/store", base=base)
    assert store.read("allocations").count() == rows.count()
    store.append("allocations", rows.limit(3))
    part = f"{scratch}/store/allocations/v000000/p000001"
    assert spark.read.parquet(part).count() == 3
    assert store.read("allocations").count() == rows.count() + 3


def test_uncommitted_appends_are_not_read(spark, scratch):
    store = TableStore(spark, scratch)
    rows = read_dataset(spark, data_dir("sf0.001")).ledger
    store.replace("allocations", rows)
    # A write whose job died before it committed leaves files without _SUCCESS.
    left = f"{scratch}/allocations/v000001/p000002"
    rows.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    assert store.read("allocations").count() == rows.count()
    store.append("allocations", rows.limit(2))
    assert store.read("allocations").count() == rows.count() + 2


def test_dataset_reads_other_formats(spark, scratch):
    source = read_dataset(spark, data_dir("sf0.001"))
    for name in ("cost_centers", "program_cohorts", "cost_entries", "allocation_rules", "allocations"):
        source.table(name).write.json(f"{scratch}/{name}.json")
    copy = read_dataset(spark, scratch, fmt="json")
    for name in ("cost_centers", "program_cohorts", "cost_entries", "allocation_rules", "allocations"):
        assert copy.table(name).schema == source.table(name).schema
    assert_same_rows(rows_of_spark(R.allocation_gaps(copy)), rows_of_spark(R.allocation_gaps(source)))
