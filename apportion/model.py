"""Table schemas, declared constraints, and the Dataset of stored tables."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

CENTERS = "cost_centers"
COHORTS = "program_cohorts"
ENTRIES = "cost_entries"
RULES = "allocation_rules"
LEDGER = "allocations"
STORED_TABLES = (CENTERS, COHORTS, ENTRIES, RULES, LEDGER)

CENTER_FEED = "center_feed"
COHORT_FEED = "cohort_feed"
BUDGETS = "cohort_budgets"
ENTRY_FEED = "entry_feed"
RULE_FEED = "rule_feed"
FEEDS = (CENTER_FEED, COHORT_FEED, ENTRY_FEED, RULE_FEED)

MONEY = T.DecimalType(12, 2)
PERCENT = T.DecimalType(5, 2)
MONEY_SUM = T.DecimalType(22, 2)
PERCENT_SUM = T.DecimalType(15, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    CENTERS: _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("owner", T.StringType()),
        ("notes", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    COHORTS: _schema(
        ("id", T.LongType()),
        ("cohort_code", T.StringType()),
        ("program_name", T.StringType()),
        ("region", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("created_at", T.TimestampType()),
    ),
    ENTRIES: _schema(
        ("id", T.LongType()),
        ("center_id", T.LongType()),
        ("incurred_on", T.DateType()),
        ("vendor", T.StringType()),
        ("category", T.StringType()),
        ("amount_usd", MONEY),
        ("description", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    RULES: _schema(
        ("id", T.LongType()),
        ("center_id", T.LongType()),
        ("cohort_id", T.LongType()),
        ("percent", PERCENT),
        ("effective_start", T.DateType()),
        ("effective_end", T.DateType()),
        ("rationale", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    LEDGER: _schema(
        ("id", T.LongType()),
        ("cost_entry_id", T.LongType()),
        ("cohort_id", T.LongType()),
        ("allocated_amount", MONEY),
        ("method", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    CENTER_FEED: _schema(
        ("name", T.StringType()),
        ("owner", T.StringType()),
        ("notes", T.StringType()),
    ),
    COHORT_FEED: _schema(
        ("cohort_code", T.StringType()),
        ("program_name", T.StringType()),
        ("region", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ),
    BUDGETS: _schema(
        ("id", T.LongType()),
        ("cohort_id", T.LongType()),
        ("month", T.DateType()),
        ("budget_usd", MONEY),
        ("note", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    ENTRY_FEED: _schema(
        ("batch_id", T.LongType()),
        ("line_no", T.IntegerType()),
        ("center_name", T.StringType()),
        ("incurred_on", T.DateType()),
        ("vendor", T.StringType()),
        ("category", T.StringType()),
        ("amount_usd", MONEY),
        ("description", T.StringType()),
        ("received_at", T.TimestampType()),
    ),
    RULE_FEED: _schema(
        ("center_name", T.StringType()),
        ("cohort_code", T.StringType()),
        ("percent", PERCENT),
        ("effective_start", T.DateType()),
        ("effective_end", T.DateType()),
        ("rationale", T.StringType()),
    ),
}

# Columns declared NOT NULL, per stored table.
REQUIRED: dict[str, tuple[str, ...]] = {
    CENTERS: ("id", "name", "owner", "created_at"),
    COHORTS: ("id", "cohort_code", "program_name", "region", "start_date", "created_at"),
    ENTRIES: ("id", "center_id", "incurred_on", "vendor", "category", "amount_usd", "created_at"),
    RULES: ("id", "center_id", "cohort_id", "percent", "effective_start", "created_at"),
    LEDGER: ("id", "cost_entry_id", "cohort_id", "allocated_amount", "method", "created_at"),
}

# Primary and unique keys, per stored table: (constraint name, key columns).
UNIQUE_KEYS: dict[str, tuple[tuple[str, tuple[str, ...]], ...]] = {
    CENTERS: (("pk:id", ("id",)), ("unique:name", ("name",))),
    COHORTS: (("pk:id", ("id",)), ("unique:cohort_code", ("cohort_code",))),
    ENTRIES: (("pk:id", ("id",)),),
    RULES: (
        ("pk:id", ("id",)),
        (
            "unique:center_id,cohort_id,effective_start",
            ("center_id", "cohort_id", "effective_start"),
        ),
    ),
    LEDGER: (
        ("pk:id", ("id",)),
        ("unique:cost_entry_id,cohort_id", ("cost_entry_id", "cohort_id")),
    ),
}

# Foreign keys: (child table, child column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    (ENTRIES, "center_id", CENTERS),
    (RULES, "center_id", CENTERS),
    (RULES, "cohort_id", COHORTS),
    (LEDGER, "cohort_id", COHORTS),
    (LEDGER, "cost_entry_id", ENTRIES),
)

# Largest dimension, in rows, that a job will broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000

# Size checks already made, keyed by (files scanned, plan, row bound). Spark
# never rewrites a Parquet file in place, so the file list and the plan over
# it identify the rows; an append adds files and so gets a new key.
_SIZE_CHECKS: dict[tuple[tuple[str, ...], int, int], bool] = {}
# Row counts already made, keyed by (files scanned, plan).
_ROW_COUNTS: dict[tuple[tuple[str, ...], int], int] = {}


def _identity(frame: DataFrame) -> tuple[tuple[str, ...], int]:
    """The files that a frame scans and its plan; no files if they are unknown."""
    try:
        return tuple(sorted(frame.inputFiles())), frame.semanticHash()
    except Exception:
        return (), 0


@dataclass(frozen=True)
class Dataset:
    """The five stored tables as DataFrames, read once so every job built on
    the same Dataset sees the same snapshot of files."""

    centers: DataFrame
    cohorts: DataFrame
    entries: DataFrame
    rules: DataFrame
    ledger: DataFrame
    broadcast_max_rows: int = BROADCAST_MAX_ROWS
    _small: dict = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str) -> DataFrame:
        return {
            CENTERS: self.centers,
            COHORTS: self.cohorts,
            ENTRIES: self.entries,
            RULES: self.rules,
            LEDGER: self.ledger,
        }[name]

    def replace(self, **tables: DataFrame) -> "Dataset":
        return dataclasses.replace(self, _small={}, **tables)

    def is_small(self, name: str) -> bool:
        """True when a dimension table has at most broadcast_max_rows rows.

        Any projection, filter or grouping of the table is then bounded too, so
        joins may broadcast it. Checked with a capped count, once per set of
        files scanned.
        """
        if name not in self._small:
            frame = self.table(name)
            limit = self.broadcast_max_rows
            files, plan = _identity(frame)
            key = (files, plan, limit)
            if files and key in _SIZE_CHECKS:
                self._small[name] = _SIZE_CHECKS[key]
            else:
                self._small[name] = frame.limit(limit + 1).count() <= limit
                if files:
                    _SIZE_CHECKS[key] = self._small[name]
        return self._small[name]

    def row_count(self, name: str) -> int:
        """The number of rows of a table, counted once per set of files
        scanned; for stored files Spark reads their footers only."""
        frame = self.table(name)
        key = _identity(frame)
        if key[0] and key in _ROW_COUNTS:
            return _ROW_COUNTS[key]
        rows = frame.count()
        if key[0]:
            _ROW_COUNTS[key] = rows
        return rows
