"""Splitting entries into cohort shares by dated percentage rules.

The core is a range join: every entry meets every rule of its center whose
window covers the entry's date. Rules are a dimension, so the join broadcasts
them (size checked) and entries stream through without a shuffle; a center
holding a large part of all entries costs nothing extra. All other jobs here
aggregate or anti-join that result on the (entry, cohort) pair.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import in_force, month_of, share_amount, utc_date
from apportion.functions.money import CENT
from apportion.model import CENTERS, ENTRIES, LEDGER, MONEY, RULES, Dataset
from apportion.operators.joins import dealt_by, join_dimension

DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_END = dt.date(2026, 6, 30)
# When the ledger was last extended; entries recorded later are late.
DEFAULT_LATE_SINCE = dt.datetime(2026, 1, 20, 6, 0, tzinfo=dt.timezone.utc)

RULE_METHOD = "rule"


def _date(value: dt.date | None):
    return F.lit(value).cast("date")


def entries_in_range(entries: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Entries with start <= incurred_on <= end. A null bound or a reversed
    range selects nothing. The filter is on the bare column, so it reaches the
    Parquet scan."""
    return entries.where(F.col("incurred_on").between(_date(start), _date(end)))


def rules_touching(rules: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rules whose window can cover some day of [start, end]; others cannot
    match an entry of the range, so they are dropped before the join."""
    return rules.where(
        (F.col("effective_start") <= _date(end))
        & (F.col("effective_end").isNull() | (F.col("effective_end") >= _date(start)))
    )


def rule_matches(
    ds: Dataset,
    entries: DataFrame,
    rules: DataFrame | None = None,
    entry_columns: tuple[str, ...] = (),
    keep_unmatched: bool = False,
) -> DataFrame:
    """Every (entry, rule) pair where the rule's center is the entry's and the
    rule is in force on incurred_on, with the rounded share.

    Columns: cost_entry_id, rule_id, cohort_id, percent, effective_start,
    precedence, allocated_amount, plus amount_usd and any entry_columns
    requested. keep_unmatched adds one row with null rule columns for each
    entry no rule covers.
    """
    rules = ds.rules if rules is None else rules
    small = ds.is_small(RULES)
    left = entries.select(
        F.col("id").alias("cost_entry_id"),
        "center_id",
        "incurred_on",
        "amount_usd",
        *[c for c in entry_columns if c not in ("center_id", "incurred_on", "amount_usd")],
    )
    right = rules.where(
        F.col("effective_end").isNull() | (F.col("effective_end") >= F.col("effective_start"))
    ).select(
        F.col("id").alias("rule_id"),
        F.col("center_id").alias("rule_center_id"),
        "cohort_id",
        "percent",
        "effective_start",
        "effective_end",
    )
    if small:
        # Rank of the rule by (effective_start, id) among all rules: the order
        # in which one rule beats another for the same pair. A bounded table,
        # so one ordered window over it is cheap, and a single long lets the
        # winner be picked by a hash aggregate.
        right = right.withColumn(
            "precedence", F.row_number().over(Window.orderBy("effective_start", "rule_id")).cast("bigint")
        )
    else:
        right = right.withColumn("precedence", F.lit(None).cast("bigint"))
    joined = join_dimension(
        left,
        right,
        [("center_id", "rule_center_id")],
        "left" if keep_unmatched else "inner",
        condition=in_force(F.col("incurred_on"), F.col("effective_start"), F.col("effective_end")),
        small=small,
        salt_by=["cost_entry_id"],
    )
    return joined.withColumn(
        "allocated_amount", share_amount(F.col("amount_usd"), F.col("percent"))
    ).drop("rule_center_id", "effective_end")


def range_matches(ds: Dataset, start: dt.date | None, end: dt.date | None, entry_columns=()) -> DataFrame:
    """rule_matches for the entries dated in [start, end]."""
    return rule_matches(
        ds,
        entries_in_range(ds.entries, start, end),
        rules_touching(ds.rules, start, end),
        entry_columns,
    )


def compute_shares(ds: Dataset, start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END) -> DataFrame:
    """One row per (entry dated in range, rule in force on its date).

    Repeated entry loads and overlapping rules each give their own rows; rules
    count as stored (no percent, cohort or overlap filtering).
    """
    return range_matches(ds, start, end).select(
        "cost_entry_id",
        "rule_id",
        "cohort_id",
        "effective_start",
        "allocated_amount",
        F.lit(RULE_METHOD).alias("method"),
    )


def allocation_conflicts(ds: Dataset, start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END) -> DataFrame:
    """(entry, cohort) pairs in range matched by more than one rule; any such
    pair makes recalculation fail, since the ledger holds one row per pair."""
    return (
        range_matches(ds, start, end)
        .groupBy("cost_entry_id", "cohort_id")
        .agg(F.count(F.lit(1)).alias("rule_count"))
        .where(F.col("rule_count") > 1)
    )


def best_share_per_pair(matches: DataFrame, ranked: bool = True) -> DataFrame:
    """One share per (entry, cohort): the rule with the latest effective_start
    wins, then the highest rule id.

    With ranked rules (rule_matches over a bounded rules table) the winner is
    the highest precedence, a long, so a hash aggregate picks it; otherwise
    the (effective_start, rule_id) pair is compared directly.
    """
    grouped = matches.groupBy("cost_entry_id", "cohort_id")
    if ranked:
        best = grouped.agg(F.max_by("allocated_amount", "precedence").alias("allocated_amount"))
    else:
        best = grouped.agg(
            F.max(F.struct("effective_start", "rule_id", "allocated_amount")).alias("_best")
        ).select("cost_entry_id", "cohort_id", F.col("_best.allocated_amount").alias("allocated_amount"))
    return best.select("cost_entry_id", "cohort_id", "allocated_amount", F.lit(RULE_METHOD).alias("method"))


def stored_pairs(ledger: DataFrame) -> DataFrame:
    """Distinct (cost_entry_id, cohort_id) of the ledger; the distinct is
    combined map-side, so a repeated pair never reaches one task in bulk."""
    return ledger.select("cost_entry_id", "cohort_id").distinct()


def missing_shares(ds: Dataset, matches: DataFrame) -> DataFrame:
    """Best share per pair, for pairs that have no ledger row at all."""
    return best_share_per_pair(matches, ds.is_small(RULES)).join(
        stored_pairs(ds.ledger), ["cost_entry_id", "cohort_id"], "left_anti"
    )


def pending_allocations(ds: Dataset, start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END) -> DataFrame:
    """The shares that extending the ledger over [start, end] would add: one
    per (entry, cohort) pair missing from the ledger. Stored rows, stale or
    hand-made, are never replaced."""
    return missing_shares(ds, range_matches(ds, start, end))


def late_entry_shares(ds: Dataset, since: dt.datetime) -> DataFrame:
    """Missing shares of entries recorded (created_at) after `since`,
    whatever their expense date."""
    late = ds.entries.where(F.col("created_at") > F.lit(since).cast("timestamp"))
    return missing_shares(ds, rule_matches(ds, late))


def recalculation_plan(ds: Dataset, start: dt.date | None, end: dt.date | None) -> tuple[DataFrame, DataFrame]:
    """(kept, inserted) ledger rows for recalculating [start, end].

    Every other ledger row, being one of an entry dated in range, is deleted,
    whatever its method; compute_shares' rows for the range replace them. The
    ids are joined as they are, so adaptive execution can split an entry with
    very many rows.
    """
    ids = entries_in_range(ds.entries, start, end).select(F.col("id").alias("cost_entry_id"))
    kept = ds.ledger.join(ids, "cost_entry_id", "left_anti")
    inserted = compute_shares(ds, start, end).select(
        "cost_entry_id", "cohort_id", "allocated_amount", "method"
    )
    return kept, inserted


def current_shares_by_entry(ds: Dataset) -> DataFrame:
    """Every entry with today's best share per cohort, as a map cohort_id ->
    allocated_amount (empty when no rule covers it).

    Entries are hash-partitioned by id once; the broadcast range join, the
    per-pair winner and the per-entry map all keep that partitioning, so the
    result joins to anything keyed by cost_entry_id with one more shuffle on
    the other side only. Their partitions follow the larger of the entries and
    the ledger. A map holds at most one value per cohort.
    """
    entries = dealt_by(ds.entries, max(ds.row_count(ENTRIES), ds.row_count(LEDGER)), "id")
    matches = rule_matches(ds, entries, keep_unmatched=True)
    best = best_share_per_pair(matches, ds.is_small(RULES))
    return (
        best.groupBy("cost_entry_id")
        .agg(
            F.map_from_entries(
                F.collect_list(
                    F.when(F.col("cohort_id").isNotNull(), F.struct("cohort_id", "allocated_amount"))
                )
            ).alias("current_shares")
        )
    )


def stale_allocations(ds: Dataset) -> DataFrame:
    """Stored rule shares that today's rules no longer give.

    Only rows whose method is exactly 'rule' and whose entry exists. The
    current amount is the best share of the pair with no date limit; a row is
    stale when that is null or differs from the stored amount. The ledger is
    shuffled once, to meet the per-entry map of current shares.
    """
    rule_rows = ds.ledger.where(F.col("method") == RULE_METHOD).select(
        F.col("id").alias("ledger_id"), "cost_entry_id", "cohort_id", "allocated_amount"
    )
    current = current_shares_by_entry(ds)
    return (
        rule_rows.join(current, "cost_entry_id", "inner")
        .withColumn("current_amount", F.try_element_at(F.col("current_shares"), F.col("cohort_id")))
        .where(
            F.col("current_amount").isNull()
            | (F.col("current_amount") != F.col("allocated_amount"))
        )
        .select("ledger_id", "cost_entry_id", "cohort_id", "allocated_amount", "current_amount")
    )


def exact_shares(ds: Dataset) -> DataFrame:
    """Every rule share of every entry, beside one that loses no cents.

    Each rule first gets its part of the amount (without the sign) rounded
    down. The cents missing to the rounded total of all parts go one each to
    the rules that lost the largest fraction, ties to the smallest rule id. All
    steps are integer arithmetic on cents and hundredths of a percent.
    """
    cents = F.abs(F.col("amount_usd") * 100).cast("bigint")
    matches = rule_matches(ds, ds.entries).withColumn("_raw", cents * (F.col("percent") * 100).cast("bigint"))
    of_entry = Window.partitionBy("cost_entry_id")
    parts = matches.select(
        "*",
        F.expr("_raw div 10000").alias("_cents"),
        F.row_number().over(of_entry.orderBy((F.col("_raw") % 10000).desc(), "rule_id")).alias("_place"),
        F.sum("_raw").over(of_entry).alias("_total"),
        F.sum(F.expr("_raw div 10000")).over(of_entry).alias("_given"),
    )
    missing = F.expr("(_total + 5000) div 10000 - _given")
    share = F.col("_cents") + F.when(F.col("_place") <= missing, 1).otherwise(0)
    signed = F.when(F.col("amount_usd") < 0, -share).otherwise(share)
    return parts.select(
        "cost_entry_id",
        "rule_id",
        "cohort_id",
        "allocated_amount",
        (signed.cast("decimal(14,0)") * F.lit(CENT)).cast(MONEY).alias("exact_amount"),
    )


def refreshed_ledger(ds: Dataset) -> tuple[DataFrame, DataFrame]:
    """(kept, added) ledger rows that bring the ledger up to date with today's
    rules.

    Hand-made rows (any method but 'rule') and rows of unknown entries stay.
    Every other pair of an entry and a cohort that a rule names has one row
    with today's best share: the stored one of that amount with the smallest
    id, or else an added one.
    """
    pair = ["cost_entry_id", "cohort_id"]
    by_rule = F.col("method").eqNullSafe(RULE_METHOD)
    hand_made, rule_rows = ds.ledger.where(~by_rule), ds.ledger.where(by_rule)
    entries = ds.entries.select(F.col("id").alias("cost_entry_id"))
    current = best_share_per_pair(rule_matches(ds, ds.entries), ds.is_small(RULES))
    wanted = current.join(stored_pairs(hand_made), pair, "left_anti")
    stored = rule_rows.groupBy(*pair, "allocated_amount").agg(
        F.min("id").alias("id"), F.min_by("created_at", "id").alias("created_at")
    )
    both = wanted.join(stored, [*pair, "allocated_amount"], "left")
    columns = ds.ledger.columns
    kept = [hand_made, rule_rows.join(entries, "cost_entry_id", "left_anti"), both.where(F.col("id").isNotNull())]
    return reduce(DataFrame.unionByName, [rows.select(*columns) for rows in kept]), both.where(F.col("id").isNull())


def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs of an entry and a cohort whose rows differ between two ledgers.

    Rows count as often as they occur, whatever their id and created_at. Both
    ledgers are stacked and equal rows counted, so neither is joined.
    """
    columns = ["cost_entry_id", "cohort_id", "allocated_amount", "method"]
    rows = before.select(*columns, F.lit(1).alias("was"), F.lit(0).alias("is")).unionByName(
        after.select(*columns, F.lit(0).alias("was"), F.lit(1).alias("is"))
    )
    counted = rows.groupBy(*columns).agg(F.sum("was").alias("was"), F.sum("is").alias("is"))
    zero = F.lit(0).cast("bigint")
    pairs = counted.groupBy("cost_entry_id", "cohort_id").agg(
        F.sum(F.greatest(F.col("was") - F.col("is"), zero)).alias("removed_rows"),
        F.sum(F.greatest(F.col("is") - F.col("was"), zero)).alias("added_rows"),
        *[
            F.coalesce(F.sum(F.col("allocated_amount") * F.col(side)), zero).cast("decimal(22,2)").alias(name)
            for side, name in (("was", "amount_before"), ("is", "amount_after"))
        ],
        F.sum("was").alias("was"),
        F.sum("is").alias("is"),
    )
    change = F.when(F.col("was") == 0, "added").when(F.col("is") == 0, "removed").otherwise("changed")
    return pairs.where((F.col("removed_rows") > 0) | (F.col("added_rows") > 0)).select(
        "cost_entry_id", "cohort_id", change.alias("change"), "removed_rows", "added_rows", "amount_before", "amount_after"
    )


def manual_rows_at_risk(ds: Dataset, start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END) -> DataFrame:
    """Ledger rows not written by rules that recalculating [start, end] would
    delete."""
    hand_made = ds.ledger.where(~F.col("method").eqNullSafe(RULE_METHOD))
    in_range = entries_in_range(ds.entries, start, end).select(
        F.col("id").alias("cost_entry_id"), "incurred_on"
    )
    return hand_made.join(in_range, "cost_entry_id", "inner").select(
        F.col("id").alias("ledger_id"),
        "cost_entry_id",
        "cohort_id",
        "incurred_on",
        "allocated_amount",
        "method",
    )


def recalculation_preview(ds: Dataset, start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END) -> DataFrame:
    """Per center name and month of [start, end]: the ledger total now, the
    total after recalculating, their difference, and blocking conflicts.
    Nothing is written.

    The range's entries are hash-partitioned by id once; naming the center,
    the range join, the per-pair and the per-entry totals keep that
    partitioning, so only the ledger is shuffled to meet them. Both get as
    many partitions as the larger table needs.
    """
    rows = max(ds.row_count(ENTRIES), ds.row_count(LEDGER))
    in_range = dealt_by(
        entries_in_range(ds.entries, start, end).select("id", "center_id", "incurred_on", "amount_usd"), rows, "id"
    )
    centers = ds.centers.select(F.col("id").alias("_center_key"), F.col("name").alias("cost_center"))
    named = join_dimension(
        in_range, centers, [("center_id", "_center_key")], "inner",
        small=ds.is_small(CENTERS), salt_by=["id"],
    ).drop("_center_key")
    matches = rule_matches(
        ds, named, rules_touching(ds.rules, start, end), entry_columns=("cost_center",), keep_unmatched=True
    )
    per_pair = matches.groupBy("cost_entry_id", "cost_center", "incurred_on", "cohort_id").agg(
        F.sum("allocated_amount").alias("pair_total"), F.count("rule_id").alias("pair_rules")
    )
    per_entry = per_pair.groupBy("cost_entry_id", "cost_center", "incurred_on").agg(
        F.sum("pair_total").alias("fresh_total"),
        F.count_if(F.col("pair_rules") > 1).alias("conflicts"),
    )
    ledger = dealt_by(ds.ledger.select("cost_entry_id", "allocated_amount"), rows, "cost_entry_id")
    stored = ledger.groupBy("cost_entry_id").agg(F.sum("allocated_amount").alias("stored_total"))
    zero = F.lit(0).cast("decimal(22,2)")
    grouped = (
        per_entry.join(stored, "cost_entry_id", "left")
        .groupBy("cost_center", month_of(F.col("incurred_on")).alias("month"))
        .agg(
            F.coalesce(F.sum("stored_total"), zero).alias("ledger_total"),
            F.coalesce(F.sum("fresh_total"), zero).alias("recalculated_total"),
            F.coalesce(F.sum("conflicts"), F.lit(0)).cast("bigint").alias("conflict_pairs"),
        )
    )
    return grouped.select(
        "cost_center",
        "month",
        F.col("ledger_total").cast("decimal(22,2)").alias("ledger_total"),
        F.col("recalculated_total").cast("decimal(22,2)").alias("recalculated_total"),
        (F.col("recalculated_total") - F.col("ledger_total")).cast("decimal(22,2)").alias("delta"),
        "conflict_pairs",
    )


def ledger_drift_by_month(ds: Dataset) -> DataFrame:
    """Per entry month, the stale rule rows of the ledger: how many, their
    stored total, today's total for the same pairs (0 where no rule matches
    now), and the drift between the two. Sizes a recalculation before it is
    run."""
    stale = stale_allocations(ds)
    months = ds.entries.select(F.col("id").alias("cost_entry_id"), month_of(F.col("incurred_on")).alias("month"))
    zero = F.lit(0).cast("decimal(22,2)")
    grouped = stale.join(months, "cost_entry_id", "inner").groupBy("month").agg(
        F.count(F.lit(1)).alias("stale_rows"),
        F.sum("allocated_amount").alias("stored_total"),
        F.coalesce(F.sum("current_amount"), zero).alias("current_total"),
    )
    return grouped.select(
        "month",
        "stale_rows",
        F.col("stored_total").cast("decimal(22,2)").alias("stored_total"),
        F.col("current_total").cast("decimal(22,2)").alias("current_total"),
        (F.col("current_total") - F.col("stored_total")).cast("decimal(22,2)").alias("drift"),
    )


def recalculation_impact_by_cohort(
    ds: Dataset, start: dt.date | None = DEFAULT_START, end: dt.date | None = DEFAULT_END
) -> DataFrame:
    """Per cohort and month of [start, end]: the money the ledger holds now for
    entries dated in range and the money recalculation would give, the
    cohort-side view of recalculation_preview. Nothing is written."""
    in_range = entries_in_range(ds.entries, start, end).select(
        F.col("id").alias("cost_entry_id"), month_of(F.col("incurred_on")).alias("month")
    )
    stored = (
        ds.ledger.select("cost_entry_id", "cohort_id", F.col("allocated_amount").alias("ledger_amount"))
        .join(in_range, "cost_entry_id", "inner")
        .groupBy("cohort_id", "month")
        .agg(F.sum("ledger_amount").alias("ledger_total"))
    )
    fresh = (
        range_matches(ds, start, end, entry_columns=("incurred_on",))
        .groupBy("cohort_id", month_of(F.col("incurred_on")).alias("month"))
        .agg(F.sum("allocated_amount").alias("recalculated_total"))
    )
    zero = F.lit(0).cast("decimal(22,2)")
    both = stored.join(fresh, ["cohort_id", "month"], "full")
    return both.select(
        "cohort_id",
        "month",
        F.coalesce(F.col("ledger_total"), zero).cast("decimal(22,2)").alias("ledger_total"),
        F.coalesce(F.col("recalculated_total"), zero).cast("decimal(22,2)").alias("recalculated_total"),
        (F.coalesce(F.col("recalculated_total"), zero) - F.coalesce(F.col("ledger_total"), zero))
        .cast("decimal(22,2)")
        .alias("delta"),
    )


def late_entry_months(ds: Dataset, since: dt.datetime) -> DataFrame:
    """Per expense month, the entries recorded after `since` (the last ledger
    run), their money, and the UTC dates of the first and last of them: the
    months that late entries reopen."""
    late = ds.entries.where(F.col("created_at") > F.lit(since).cast("timestamp"))
    return late.groupBy(month_of(F.col("incurred_on")).alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("amount_usd").cast("decimal(22,2)").alias("amount_total"),
        utc_date(F.min("created_at")).alias("first_recorded_on"),
        utc_date(F.max("created_at")).alias("last_recorded_on"),
    )


def entry_share_detail(ds: Dataset) -> DataFrame:
    """Per (entry, cohort) pair that today's rules give or the ledger holds:
    the current best share (null when no rule gives one) beside the stored
    total and row count (null and 0 when the ledger has none). The row-level
    view behind stale_allocations and pending_allocations."""
    current = best_share_per_pair(rule_matches(ds, ds.entries), ds.is_small(RULES)).select(
        "cost_entry_id", "cohort_id", F.col("allocated_amount").alias("current_amount")
    )
    stored = ds.ledger.groupBy("cost_entry_id", "cohort_id").agg(
        F.sum("allocated_amount").cast("decimal(22,2)").alias("stored_total"),
        F.count(F.lit(1)).alias("stored_rows"),
    )
    return current.join(stored, ["cost_entry_id", "cohort_id"], "full").select(
        "cost_entry_id",
        "cohort_id",
        "current_amount",
        "stored_total",
        F.coalesce(F.col("stored_rows"), F.lit(0).cast("bigint")).alias("stored_rows"),
    )
