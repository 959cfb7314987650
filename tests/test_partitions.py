"""Large tables are grouped in more partitions, so that a task's memory stays bounded."""

import re

import pytest
from pyspark.sql import functions as F

from apportion.operators import allocate, joins
from apportion.sources.tables import read_dataset
from apportion.streaming.allocate import read_entry_stream, start_stream_allocation, streamed_shares
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


def hash_partitions(frame, capsys) -> list[int]:
    """The partition counts of the hash exchanges in a frame's plan."""
    capsys.readouterr()
    frame.explain()
    return [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\)", capsys.readouterr().out)]


def test_adaptive_execution_keeps_the_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "PARTITION_ROWS", 100)
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        groups = joins.dealt_by(spark.range(2000), 2000, "id").groupBy("id").count()
        assert groups.select(F.spark_partition_id()).distinct().count() == 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", setting)


def test_arriving_entries_are_dealt_by_their_number(spark, monkeypatch, scratch):
    ds = read_dataset(spark, data_dir("sf0.001"))
    ds.entries.coalesce(1).write.parquet(f"{scratch}/entries")
    monkeypatch.setattr(joins, "PARTITION_ROWS", 100)
    start_stream_allocation(
        ds, read_entry_stream(spark, f"{scratch}/entries"), f"{scratch}/shares", f"{scratch}/progress"
    ).awaitTermination()
    shares = streamed_shares(spark, f"{scratch}/shares")
    assert len(shares.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    expected = allocate.best_share_per_pair(allocate.rule_matches(ds, ds.entries))
    assert_same_rows(rows_of_spark(shares), rows_of_spark(expected))
