"""Jobs over several tables, stopped after every single write and run again."""

import itertools
import os

import pytest

from apportion.operators import allocate as A
from apportion.plans import repairs
from apportion.sources.store import TableStore
from apportion.sources.tables import read_feed

from .builders import D, one_center
from .conftest import data_dir

FEEDS = ("center_feed", "cohort_feed", "entry_feed", "rule_feed")


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store whose job stops right after a number of writes."""

    left = None

    def _count(self):
        if self.left is not None:
            self.left -= 1
            if self.left == 0:
                raise Stopped

    def append(self, *args):
        super().append(*args)
        self._count()

    def replace(self, *args):
        result = super().replace(*args)
        self._count()
        return result


def stopped_after_each_write(spark, scratch, base, job):
    """Run job on a new store per number of writes, stopping there and running
    it again; yields the store and the second run's result."""
    for writes in itertools.count(1):
        store = StoppingStore(spark, os.path.join(scratch, f"store-{writes}"), base=base)
        store.left = writes
        try:
            job(store)
            return
        except Stopped:
            store.left = None
            yield store, job(store)


def write_tables(ds, folder):
    for name in ("cost_centers", "program_cohorts", "cost_entries", "allocation_rules", "allocations"):
        ds.table(name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_removal_of_double_loads_resumes(spark, scratch):
    same = (1, "2025-06-15", "Travel", "70.00")
    base = write_tables(
        one_center(
            spark,
            [(3, *same), (5, *same), (9, *same), (4, 1, "2025-06-15", "Travel", "71.00")],
            [],
            ledger_rows=[(1, 3, 1, "70.00", "rule"), (2, 5, 1, "30.00", "manual"), (3, 5, 2, "40.00", "rule"), (4, 77, 1, "1.00", "rule")],
        ),
        os.path.join(scratch, "base"),
    )

    def job(store):
        return sorted(map(tuple, repairs.remove_repeated_entries(store).collect()))

    report = [(5, 3, D("70.00"), 2, D("70.00")), (9, 3, D("70.00"), 0, D("0.00"))]
    runs = list(stopped_after_each_write(spark, scratch, base, job))
    assert len(runs) == 4
    for store, found in runs:
        # The last write ends the job, so a further run finds nothing to remove.
        assert found == (report if store is not runs[-1][0] else [])
        assert sorted(r.id for r in store.read("removed_entries").collect()) == [5, 9]
        assert sorted(r.id for r in store.read("removed_allocations").collect()) == [2, 3]
        assert sorted(r.id for r in store.read("cost_entries").collect()) == [3, 4]
        assert sorted(r.id for r in store.read("allocations").collect()) == [1, 4]


@pytest.fixture(scope="module")
def small_feeds(spark):
    root = data_dir("sf0.001")
    feeds = [read_feed(spark, root, name) for name in FEEDS]
    # The first of the delivered batches, some of them rejected.
    feeds[2] = feeds[2].where("batch_id % 20 = 1").coalesce(1).persist()
    return root, feeds
