"""Id assignment laws, loader semantics and planted constraint violations."""

import datetime as dt

from pyspark.sql import functions as F

from apportion.model import SCHEMAS
from apportion.operators.ids import assign_ids
from apportion.sources.store import TableStore

from .builders import D, T0, day, ledger


def test_ids_are_dense_distinct_and_repeatable(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (None, None), (None, None), (3, "c")]
    frame = spark.createDataFrame(rows, "k bigint, v string")
    first = assign_ids(frame, 100, buckets=3)
    ids = sorted(r.id for r in first.collect())
    assert ids == list(range(101, 108))
    again = sorted((r.k or -1, r.v or "", r.id) for r in assign_ids(frame, 100, buckets=3).collect())
    assert again == sorted((r.k or -1, r.v or "", r.id) for r in first.collect())
    assert sorted((r.k or -1, r.v or "") for r in first.collect()) == sorted((k or -1, v or "") for k, v in rows)


def test_a_hot_group_is_cut_into_chunks(spark):
    frame = spark.range(2500).select(F.lit(7).cast("bigint").alias("k"))
    out = assign_ids(frame.unionByName(spark.createDataFrame([(8,)], "k bigint")), 0, chunk_rows=1000)
    ids = [r.id for r in out.collect()]
    assert sorted(ids) == list(range(1, 2502))


def test_ids_do_not_depend_on_shuffle_partitions(spark):
    frame = spark.range(500).select((F.col("id") % 90).alias("k"))
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("8", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted((r.k, r.id) for r in assign_ids(frame, 0).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def _store(spark, scratch, ds):
    store = TableStore(spark, scratch)
    for name in ("cost_centers", "program_cohorts", "cost_entries", "allocation_rules", "allocations"):
        store.replace(name, ds.table(name))
    return store


def _entry_feed(spark, rows):
    return spark.createDataFrame(
        [
            (b, n, name, day(d) if d else None, "V", "Travel", D(a) if a is not None else None, None, T0)
            for b, n, name, d, a in rows
        ],
        SCHEMAS["entry_feed"],
    )
