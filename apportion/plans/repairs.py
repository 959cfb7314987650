"""Jobs that repair the stored tables: double loads, overlapping rules, and rows
that break a declared constraint.

Each can be stopped at any point and run again. Tables are replaced as whole
versions, and rows set aside are appended under a name that stands for the
tables as the job found them, so a rerun finds what it has already set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions import to_money_sum
from apportion.model import ENTRIES, LEDGER, RULES, SCHEMAS, STORED_TABLES
from apportion.operators.feeds import repeated_copies
from apportion.operators.ids import assign_ids
from apportion.operators.proposals import complete_rules
from apportion.operators.quarantine import faulty_rows
from apportion.operators.rules import trim_overlapping_rules
from apportion.session import staged
from apportion.sources.store import TableStore

REMOVED_ENTRIES = "removed_entries"
REMOVED_ALLOCATIONS = "removed_allocations"
PROPOSED_RULES = "proposed_rules"


def _broadcast_if_small(ids: DataFrame, store: TableStore) -> DataFrame:
    """A stored table of ids, broadcast if its rows, counted, are few enough."""
    limit = store.broadcast_max_rows
    return F.broadcast(ids) if ids.limit(limit + 1).count() <= limit else ids


def remove_repeated_entries(store: TableStore) -> DataFrame:
    """Undo double loads: keep the first copy of each repeated entry and remove
    the others with their ledger rows.

    Removed rows are kept aside in the store's removed_entries (with kept_id,
    the copy that stays) and removed_allocations. Returns one row per removed
    entry: removed_id, kept_id, amount_usd, ledger_rows and ledger_amount. The
    entries are replaced last: until then they name the run, and a rerun takes
    its report from the rows already set aside.
    """
    run = store.state(ENTRIES)
    entries, ledger = store.read(ENTRIES), store.read(LEDGER)
    if not store.appended(REMOVED_ENTRIES, run):
        copies = repeated_copies(entries).select(F.col("removed_id").alias("id"), "kept_id")
        store.append(REMOVED_ENTRIES, entries.join(copies, "id"), run)
    removed = store.written(REMOVED_ENTRIES, run)
    ids = _broadcast_if_small(removed.select("id"), store)
    of_removed = ids.select(F.col("id").alias("cost_entry_id"))
    if not store.appended(REMOVED_ALLOCATIONS, run):
        store.append(REMOVED_ALLOCATIONS, ledger.join(of_removed, "cost_entry_id", "left_semi"), run)
    if not removed.isEmpty():
        store.replace(LEDGER, ledger.join(of_removed, "cost_entry_id", "left_anti"))
        store.replace(ENTRIES, entries.join(ids, "id", "left_anti"))
    totals = store.written(REMOVED_ALLOCATIONS, run).groupBy(F.col("cost_entry_id").alias("id")).agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum("allocated_amount").alias("ledger_amount")
    )
    return removed.join(totals, "id", "left").select(
        F.col("id").alias("removed_id"),
        "kept_id",
        "amount_usd",
        F.coalesce("ledger_rows", F.lit(0).cast("bigint")).alias("ledger_rows"),
        to_money_sum(F.coalesce("ledger_amount", F.lit(0).cast("decimal(22,2)"))).alias("ledger_amount"),
    )


def store_trimmed_rules(store: TableStore) -> DataFrame:
    """Replace the stored rules by the windows on which they count
    (trim_overlapping_rules), so that any date range can be recalculated.

    A rule's first window keeps its id; further ones get new ids. Rationale and
    created_at stay. Returns the windows with the rule_id each came from.
    """
    ds = store.dataset()
    trimmed = staged(trim_overlapping_rules(ds), "trimmed-rules")
    first = trimmed.groupBy("rule_id").agg(F.min("effective_start").alias("effective_start"))
    kept = trimmed.join(first, ["rule_id", "effective_start"]).withColumn("id", F.col("rule_id"))
    further = trimmed.join(first, ["rule_id", "effective_start"], "left_anti")
    numbered = assign_ids(further.select(*trimmed.columns), store.last_id(RULES), distinct_rows=True)
    notes = ds.rules.select(F.col("id").alias("rule_id"), "rationale", "created_at")
    windows = kept.select("id", *trimmed.columns).unionByName(numbered).join(notes, "rule_id")
    store.replace(RULES, windows.select(*[f.name for f in SCHEMAS[RULES].fields]))
    return trimmed


def propose_complete_rules(store: TableStore) -> DataFrame:
    """Store rules that allocate every expense in full (complete_rules) as a
    table of their own, proposed_rules, and return it.

    It has the columns of the rules, which stay as they are. Its ids follow the
    largest one of the rules, so both can be told apart in one table.
    """
    proposed = staged(complete_rules(store.dataset()), "complete-rules")
    rows = assign_ids(proposed, store.last_id(RULES), distinct_rows=True)
    rows = rows.withColumn("rationale", F.lit("complete split")).withColumn("created_at", F.current_timestamp())
    store.replace(PROPOSED_RULES, rows.select(*[f.name for f in SCHEMAS[RULES].fields]))
    return store.read(PROPOSED_RULES)


def enforce_constraints(store: TableStore, clean: TableStore) -> DataFrame:
    """Split the stored tables into clean ones, written to the store `clean`,
    and a quarantine of the rows that break a constraint.

    Tables are taken parents first, and references are checked against the
    clean parents, so a row that refers to a quarantined one follows it. The
    quarantined rows go to `clean` too, with all columns and the reason, as
    quarantined_<table>. The tables of `store` stay as they are. Returns
    table_name, row_id and reason of every quarantined row.
    """
    ds, parts = store.dataset(), []
    parents: dict[str, DataFrame] = {}
    for table in STORED_TABLES:
        rows = ds.table(table)
        faults = staged(faulty_rows(ds, table, parents), f"faults-{table}")
        marked = _broadcast_if_small(faults, store)
        # A null id is a fault of its own row and can't be looked up by id.
        nameless = rows.where(F.col("id").isNull()).withColumn("reason", F.lit("not_null"))
        clean.replace(f"quarantined_{table}", rows.join(marked, "id").select(*rows.columns, "reason").unionByName(nameless))
        clean.replace(table, rows.where(F.col("id").isNotNull()).join(marked, "id", "left_anti"))
        parents[table] = clean.read(table)
        parts.append(clean.read(f"quarantined_{table}").select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), "reason"))
    return reduce(DataFrame.unionByName, parts)
