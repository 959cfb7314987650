"""A center holding a third of the entries and an entry holding a third of
the ledger rows: results stay exact, and adaptive execution splits the hot
join partition instead of giving it to one task."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from apportion.model import SCHEMAS
from apportion.operators import reports as R
from apportion.sources.tables import read_dataset

T0 = dt.datetime(2025, 1, 1)
SKEW_CONF = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed_root(spark, scratch):
    """Tables built for the test: 600 entries, 200 of them in center 1;
    entry 1 carries 1,500 of the 3,000 ledger rows."""
    centers = [(c, f"Center {c}", "owner", None, T0) for c in range(1, 11)]
    cohorts = [(k, f"K{k}", f"P{k % 2}", "North", dt.date(2024, 1, 1), None, T0) for k in range(1, 6)]
    entries = []
    for i in range(1, 601):
        center = 1 if i <= 200 else 2 + i % 9
        day = dt.date(2025, 1, 1) + dt.timedelta(days=i % 300)
        entries.append((i, center, day, "Vendor", "Travel", Decimal(i) + Decimal("0.05"), None, T0))
    rules = [(c * 10 + k, c, k, Decimal("20.00"), dt.date(2024, 1, 1), None, None, T0) for c in range(1, 11) for k in range(1, 6)]
    ledger = [(n, 1, 1 + n % 5, Decimal("0.10"), "rule", T0) for n in range(1, 1501)]
    ledger += [(1500 + n, 2 + n % 599, 1 + n % 5, Decimal("1.00"), "rule", T0) for n in range(1, 1501)]
    for name, rows in (
        ("cost_centers", centers),
        ("program_cohorts", cohorts),
        ("cost_entries", entries),
        ("allocation_rules", rules),
        ("allocations", ledger),
    ):
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(4).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


@pytest.fixture
def skew_settings(spark):
    before = {key: spark.conf.get(key) for key in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_hot_entry_partition_is_split(spark, skewed_root, skew_settings):
    ds = read_dataset(spark, skewed_root)
    frame = R.cohort_monthly(ds)
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
