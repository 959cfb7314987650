"""Command line for scheduling the jobs, e.g. with spark-submit:

    spark-submit apportion/plans/cli.py apply --store /data/store --start 2025-08-01 --end 2025-10-31
    spark-submit apportion/plans/cli.py recalculate --store /data/store --start 2025-08-01 --end 2025-10-31
    spark-submit apportion/plans/cli.py report-pack --store /data/store --out /data/reports/2025-10
    spark-submit apportion/plans/cli.py load-feeds --store /data/store --feeds /data/incoming
    spark-submit apportion/plans/cli.py check --store /data/store

Each command prints one JSON line with its counts. A store may start from a
folder of plain tables (--base), which it reads until it writes a table.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from apportion.model import CENTER_FEED, COHORT_FEED, ENTRY_FEED, RULE_FEED
from apportion.operators.validate import integrity_report
from apportion.plans import ledger, loads, reporting
from apportion.session import build_session
from apportion.sources.store import TableStore
from apportion.sources.tables import read_feed


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="apportion", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--store", required=True, help="folder of the versioned tables")
        p.add_argument("--base", help="folder of plain tables the store starts from")
        return p

    for name, help_text in (
        ("apply", "extend the ledger with missing rule shares for a date range"),
        ("recalculate", "rebuild the ledger rows of a date range, all or nothing"),
    ):
        p = command(name, help_text)
        p.add_argument("--start", type=_date, required=True)
        p.add_argument("--end", type=_date, required=True)
    p = command("late", "add the missing shares of entries recorded after a time")
    p.add_argument("--since", type=dt.datetime.fromisoformat, default=ledger.DEFAULT_LATE_SINCE)
    p = command("report-pack", "write the nine standard reports")
    p.add_argument("--out", required=True)
    p = command("load-feeds", "load center, cohort, entry and rule feeds in order")
    p.add_argument("--feeds", required=True, help="folder holding <feed>.parquet")
    command("check", "count constraint breaches per table and constraint")
    return parser


def run(spark: SparkSession, argv: list[str]) -> dict:
    """Run one command and return its summary."""
    args = _parser().parse_args(argv)
    store = TableStore(spark, args.store, base=args.base)
    if args.command == "apply":
        change = ledger.apply_allocations(store, args.start, args.end)
        return {"command": "apply", "inserted_count": change.inserted_count}
    if args.command == "recalculate":
        change = ledger.recalculate_allocations(store, args.start, args.end)
        return {
            "command": "recalculate",
            "deleted_count": change.deleted_count,
            "inserted_count": change.inserted_count,
        }
    if args.command == "late":
        since = args.since if args.since.tzinfo else args.since.replace(tzinfo=dt.timezone.utc)
        change = ledger.allocate_late_entries(store, since)
        return {"command": "late", "inserted_count": change.inserted_count}
    if args.command == "report-pack":
        rows = reporting.report_pack(store.dataset(), args.out).collect()
        return {"command": "report-pack", "reports": {r.report: r.row_count for r in rows}}
    if args.command == "load-feeds":
        outcomes = loads.load_feeds(
            store,
            read_feed(spark, args.feeds, CENTER_FEED),
            read_feed(spark, args.feeds, COHORT_FEED),
            read_feed(spark, args.feeds, ENTRY_FEED),
            read_feed(spark, args.feeds, RULE_FEED),
        )
        return {"command": "load-feeds", "rows_added": {o.table: o.rows_added for o in outcomes}}
    rows = integrity_report(store.dataset()).collect()
    return {
        "command": "check",
        "violations": {f"{r.table_name}/{r.constraint_name}": r.violations for r in rows},
    }


def main(argv: list[str] | None = None) -> None:
    spark = build_session()
    print(json.dumps(run(spark, sys.argv[1:] if argv is None else argv), default=str))


if __name__ == "__main__":
    main()
