"""Streams stopped and restarted on the same checkpoint end where the batch
jobs end, counting nothing twice."""

import os

from pyspark.sql import functions as F

from apportion.operators import allocate as A
from apportion.operators import reports as R
from apportion.sources.tables import read_dataset
from apportion.streaming import aggregates as AG
from apportion.streaming import allocate as AL

from .conftest import assert_same_rows, data_dir, rows_of_spark


def _deliver_in_two_rounds(frame, folder, key):
    """Write half of the rows, by key, as the first delivery."""
    first = frame.where(F.pmod(F.xxhash64(key), F.lit(2)) == 0)
    second = frame.where(F.pmod(F.xxhash64(key), F.lit(2)) == 1)
    first.repartition(3, key).write.mode("append").parquet(folder)
    return second


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_allocation_and_running_reports_restart(spark, scratch):
    root = data_dir("sf0.001")
    ds = read_dataset(spark, root)
    entries_dir = os.path.join(scratch, "entries")
    ledger_dir = os.path.join(scratch, "ledger")
    rest_entries = _deliver_in_two_rounds(ds.entries, entries_dir, "id")
    rest_ledger = _deliver_in_two_rounds(ds.ledger, ledger_dir, "id")

    def start_all():
        def entries():
            return AL.read_entry_stream(spark, entries_dir, 1)

        ledger = AG.read_ledger_stream(spark, ledger_dir, 1)
        return [
            AL.start_stream_allocation(ds, entries(), f"{scratch}/shares", f"{scratch}/cp-shares"),
            AG.start_center_monthly(ds, entries(), f"{scratch}/centers", f"{scratch}/cp-centers"),
            AG.start_cohort_monthly(ds, ledger, f"{scratch}/cohorts", f"{scratch}/cp-cohorts"),
            AG.start_allocation_gaps(
                ds, entries(), AG.read_ledger_stream(spark, ledger_dir, 1), f"{scratch}/gaps", f"{scratch}/cp-gaps"
            ),
        ]

    for query in start_all():
        _run(query)
    rest_entries.repartition(2).write.mode("append").parquet(entries_dir)
    rest_ledger.repartition(2).write.mode("append").parquet(ledger_dir)
    for query in start_all():
        _run(query)

    expected_shares = A.best_share_per_pair(A.rule_matches(ds, ds.entries), ranked=False)
    assert_same_rows(rows_of_spark(AL.streamed_shares(spark, f"{scratch}/shares")), rows_of_spark(expected_shares))
    assert_same_rows(rows_of_spark(AG.current_center_monthly(spark, f"{scratch}/centers")), rows_of_spark(R.center_monthly(ds)))
    assert_same_rows(rows_of_spark(AG.current_cohort_monthly(spark, f"{scratch}/cohorts")), rows_of_spark(R.cohort_monthly(ds)))
    assert_same_rows(rows_of_spark(AG.current_allocation_gaps(spark, f"{scratch}/gaps")), rows_of_spark(R.allocation_gaps(ds)))
