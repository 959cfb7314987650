"""Small Datasets built from Python rows for the unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from apportion.model import SCHEMAS, Dataset

T0 = dt.datetime(2025, 1, 1, 0, 0)


def D(text: str) -> Decimal:
    return Decimal(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def centers(spark, *names):
    """Centers 1..n named as given."""
    return frame(spark, "cost_centers", [(i, n, "owner", None, T0) for i, n in enumerate(names, 1)])


def cohorts(spark, rows):
    """rows: (id, code, program, start, end)."""
    return frame(
        spark,
        "program_cohorts",
        [(i, code, prog, "North", day(s), day(e) if e else None, T0) for i, code, prog, s, e in rows],
    )


def entries(spark, rows):
    """rows: (id, center_id, incurred_on, category, amount)."""
    return frame(
        spark,
        "cost_entries",
        [(i, c, day(d), "Vendor", cat, D(a), None, T0) for i, c, d, cat, a in rows],
    )


def rules(spark, rows):
    """rows: (id, center_id, cohort_id, percent, start, end)."""
    return frame(
        spark,
        "allocation_rules",
        [(i, c, k, D(p), day(s), day(e) if e else None, None, T0) for i, c, k, p, s, e in rows],
    )


def ledger(spark, rows=()):
    """rows: (id, cost_entry_id, cohort_id, amount, method)."""
    return frame(spark, "allocations", [(i, e, k, D(a), m, T0) for i, e, k, a, m in rows])


def dataset(spark, centers_df, cohorts_df, entries_df, rules_df, ledger_df=None, broadcast_max_rows=1_000_000):
    return Dataset(
        centers=centers_df,
        cohorts=cohorts_df,
        entries=entries_df,
        rules=rules_df,
        ledger=ledger_df if ledger_df is not None else ledger(spark),
        broadcast_max_rows=broadcast_max_rows,
    )


def seed(spark, broadcast_max_rows=1_000_000):
    """Three centers, three cohorts, five entries and six rules; every entry
    splits exactly between two cohorts. All rows are made up for the tests."""
    return dataset(
        spark,
        centers(spark, "Garden", "Laundry", "Workshop"),
        cohorts(
            spark,
            [
                (1, "OAK", "Orchard", "2024-01-01", None),
                (2, "ELM", "Hedges", "2024-02-01", "2024-12-31"),
                (3, "FIR", "Woods", "2024-03-01", None),
            ],
        ),
        entries(
            spark,
            [
                (11, 1, "2024-03-04", "Tools", "250.00"),
                (12, 1, "2024-04-11", "Seeds", "99.60"),
                (13, 2, "2024-03-19", "Soap", "480.20"),
                (14, 3, "2024-04-02", "Timber", "1000.10"),
                (15, 3, "2024-04-30", "Nails", "12.35"),
            ],
        ),
        rules(
            spark,
            [
                (1, 1, 1, "75.00", "2024-03-01", None),
                (2, 1, 2, "25.00", "2024-03-01", None),
                (3, 2, 2, "50.00", "2024-01-01", "2024-06-30"),
                (4, 2, 3, "50.00", "2024-01-01", "2024-06-30"),
                (5, 3, 1, "20.00", "2024-04-01", None),
                (6, 3, 3, "80.00", "2024-04-01", None),
            ],
        ),
        broadcast_max_rows=broadcast_max_rows,
    )


def one_center(spark, entry_rows, rule_rows, ledger_rows=(), cohort_count=3):
    """One center, cohorts 1..cohort_count open from 2025-01-01."""
    return dataset(
        spark,
        centers(spark, "Solo"),
        cohorts(spark, [(i, f"C{i}", "P", "2025-01-01", None) for i in range(1, cohort_count + 1)]),
        entries(spark, entry_rows),
        rules(spark, rule_rows),
        ledger(spark, ledger_rows),
    )
