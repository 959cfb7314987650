import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from apportion.session import build_session

TABLES = (
    "cost_centers",
    "program_cohorts",
    "cost_entries",
    "allocation_rules",
    "allocations",
    "entry_feed",
    "center_feed",
    "cohort_feed",
    "rule_feed",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="apportion-tests-")
    conf = {"spark.driver.memory": "8g"}
    session = build_session("local[8]", "apportion-tests", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd-checkpoints"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="apportion-run-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(frame):
    return [tuple(_norm(v) for v in row) for row in frame.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, ordered=False):
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).items())[:5]
    extra = list((a - e).items())[:5]
    assert a == e, f"{len(actual)} vs {len(expected)} rows; missing {missing}; extra {extra}"
