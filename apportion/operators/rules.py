"""Analyses of the rule windows themselves: overlaps, coverage over time,
rules in force on a date, entries no rule reaches, and rounding residue."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import coverage_status, in_force
from apportion.model import CENTERS, PERCENT_SUM, RULES, Dataset
from apportion.operators.allocate import rule_matches
from apportion.operators.joins import join_dimension

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def _valid_windows(rules: DataFrame) -> DataFrame:
    """Rules whose window covers at least one day."""
    return rules.where(
        F.col("effective_end").isNull() | (F.col("effective_end") >= F.col("effective_start"))
    )


def overlapping_rules(ds: Dataset) -> DataFrame:
    """Pairs of rules of one center and cohort whose windows share a day.

    A sweep, not a self-join: rules of a (center, cohort) are numbered by
    start; a rule overlaps exactly the later-numbered rules that start on or
    before its end, which form a contiguous run of numbers. Only overlapping
    pairs are ever produced.
    """
    group = ["center_id", "cohort_id"]
    rules = _valid_windows(ds.rules).select(
        F.col("id").alias("rule_id"), *group, "effective_start", "effective_end"
    )
    numbered = rules.withColumn(
        "ordinal", F.row_number().over(Window.partitionBy(*group).orderBy("effective_start", "rule_id"))
    ).withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy(*group)))

    # For a rule with an end, count the starts on or before that end: a start
    # event sorts before a query event on the same day.
    starts = numbered.select(
        *group, F.col("effective_start").alias("day"), F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("rule_id")
    )
    queries = numbered.where(F.col("effective_end").isNotNull()).select(
        *group, F.col("effective_end").alias("day"), F.lit(1).alias("kind"), "rule_id"
    )
    sweep = Window.partitionBy(*group).orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    reach = (
        starts.unionByName(queries)
        .withColumn("started", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(sweep))
        .where(F.col("kind") == 1)
        .select("rule_id", F.col("started").alias("reach"))
    )
    spans = numbered.join(reach, "rule_id", "left").withColumn(
        "reach", F.coalesce(F.col("reach"), F.col("group_size"))
    )
    partners = spans.where(F.col("reach") > F.col("ordinal")).select(
        *group,
        F.col("rule_id").alias("a_id"),
        F.col("effective_start").alias("a_start"),
        F.col("effective_end").alias("a_end"),
        F.explode(F.sequence(F.col("ordinal") + 1, F.col("reach"))).alias("ordinal"),
    )
    other = numbered.select(
        *group,
        "ordinal",
        F.col("rule_id").alias("b_id"),
        F.col("effective_start").alias("b_start"),
        F.col("effective_end").alias("b_end"),
    )
    pairs = partners.join(other, [*group, "ordinal"], "inner")
    return pairs.select(
        *group,
        F.least("a_id", "b_id").alias("rule_id"),
        F.greatest("a_id", "b_id").alias("other_rule_id"),
        F.greatest("a_start", "b_start").alias("overlap_start"),
        F.least("a_end", "b_end").alias("overlap_end"),
    )


def trim_overlapping_rules(ds: Dataset) -> DataFrame:
    """The rules cut down to the days on which they count, so that a center has
    at most one rule per cohort and day.

    Of the rules in force for a center and cohort, the one with the latest
    effective_start counts, then the one with the highest id. One row per rule
    and unbroken run of such days; a rule that never counts gives none.

    The winner can only change on a cut: the day a window starts, or the day
    after it ends. A window first gives way to the next rule if that one ends
    no earlier. This leaves few windows over any cut, even where each new rule
    of a center was added without closing the ones before it.
    """
    group = ["center_id", "cohort_id"]
    following = Window.partitionBy(*group).orderBy("effective_start", "id")
    next_start, next_end = F.lead("effective_start").over(following), F.lead("effective_end").over(following)
    replaced = next_start.isNotNull() & (next_end.isNull() | (next_end >= F.col("effective_end")))
    windows = _valid_windows(ds.rules.select("id", *group, "percent", "effective_start", "effective_end"))
    windows = windows.select(
        *group,
        F.struct("effective_start", "id", "percent").alias("rule"),
        F.col("effective_start").alias("first_day"),
        F.when(replaced, F.least(F.date_sub(next_start, 1), "effective_end")).otherwise(F.col("effective_end")).alias("last_day"),
    ).where(F.col("last_day").isNull() | (F.col("last_day") >= F.col("first_day")))

    cut = F.explode(F.array_compact(F.array("first_day", F.date_add("last_day", 1))))
    cuts = windows.select(*[F.col(c).alias(f"_{c}") for c in group], cut.alias("day")).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    covers = in_force(F.col("day"), F.col("first_day"), F.col("last_day"))
    winners = cuts.join(windows, same & covers, "left").groupBy(*[F.col(f"_{c}").alias(c) for c in group], "day")
    by_day = Window.partitionBy(*group).orderBy("day")
    changes = winners.agg(F.max("rule").alias("rule")).withColumn("before", F.lag("rule").over(by_day))
    runs = changes.where(~F.col("rule").eqNullSafe(F.col("before"))).withColumn("until", F.lead("day").over(by_day))
    return runs.where(F.col("rule").isNotNull()).select(
        F.col("rule.id").alias("rule_id"),
        *group,
        "rule.percent",
        F.col("day").alias("effective_start"),
        F.date_sub("until", 1).alias("effective_end"),
    )


def effective_rule_coverage(ds: Dataset) -> DataFrame:
    """Per center, the maximal date intervals over which the set of rules in
    force does not change, with rule count, percent total and status.

    A sweep over window edges: a rule adds itself on its start and removes
    itself the day after its end. Between consecutive edge days the set is
    constant, and every edge day changes it.
    """
    rules = _valid_windows(ds.rules)
    opens = rules.select(
        "center_id",
        F.col("effective_start").alias("day"),
        F.lit(1).cast("bigint").alias("delta_rules"),
        F.col("percent").alias("delta_percent"),
    )
    closes = rules.where(F.col("effective_end").isNotNull()).select(
        "center_id",
        F.date_add(F.col("effective_end"), 1).alias("day"),
        F.lit(-1).cast("bigint").alias("delta_rules"),
        (-F.col("percent")).alias("delta_percent"),
    )
    edges = (
        opens.unionByName(closes)
        .groupBy("center_id", "day")
        .agg(F.sum("delta_rules").alias("delta_rules"), F.sum("delta_percent").alias("delta_percent"))
    )
    running = Window.partitionBy("center_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    following = Window.partitionBy("center_id").orderBy("day")
    intervals = edges.select(
        "center_id",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(following), 1).alias("valid_to"),
        F.sum("delta_rules").over(running).alias("rule_count"),
        F.sum("delta_percent").over(running).cast(PERCENT_SUM).alias("total_percent"),
    )
    return intervals.where(F.col("rule_count") > 0).withColumn(
        "status", coverage_status(F.col("total_percent"))
    )


def rules_in_force(ds: Dataset, as_of: dt.date | None = DEFAULT_AS_OF) -> DataFrame:
    """Per center, the rules in force on as_of: count, percent total, their
    distinct cohorts, and whether the percents total 100."""
    day = F.lit(as_of).cast("date")
    active = ds.rules.where(in_force(day, F.col("effective_start"), F.col("effective_end")))
    per_center = active.groupBy("center_id").agg(
        F.count(F.lit(1)).alias("rule_count"),
        F.sum("percent").cast(PERCENT_SUM).alias("total_percent"),
        F.array_sort(F.collect_set("cohort_id")).alias("cohorts"),
    )
    centers = ds.centers.select(F.col("id").alias("_center_key"), F.col("name").alias("cost_center"))
    named = join_dimension(
        per_center, centers, [("center_id", "_center_key")], "left", small=ds.is_small(CENTERS)
    )
    return named.select(
        "center_id",
        "cost_center",
        "rule_count",
        "total_percent",
        "cohorts",
        coverage_status(F.col("total_percent")).alias("status"),
    )


def uncovered_entries(ds: Dataset) -> DataFrame:
    """Entries no rule of their center covers on their date (unknown centers
    included), and whether the ledger holds any row for them anyway."""
    entries = ds.entries.select(
        F.col("id").alias("cost_entry_id"), "center_id", "incurred_on", "amount_usd"
    )
    rules = _valid_windows(ds.rules).select(
        F.col("center_id").alias("rule_center_id"), "effective_start", "effective_end"
    )
    uncovered = join_dimension(
        entries,
        rules,
        [("center_id", "rule_center_id")],
        "left_anti",
        condition=in_force(F.col("incurred_on"), F.col("effective_start"), F.col("effective_end")),
        small=ds.is_small(RULES),
        salt_by=["cost_entry_id"],
    )
    has_rows = ds.ledger.select("cost_entry_id").distinct().withColumn("has_ledger_rows", F.lit(True))
    return uncovered.join(has_rows, "cost_entry_id", "left").select(
        "cost_entry_id",
        "center_id",
        "incurred_on",
        "amount_usd",
        F.coalesce(F.col("has_ledger_rows"), F.lit(False)).alias("has_ledger_rows"),
    )


def rounding_residuals(ds: Dataset) -> DataFrame:
    """Entries whose matching rules total exactly 100 percent but whose
    separately rounded shares do not add up to the amount."""
    matches = rule_matches(ds, ds.entries)
    per_entry = matches.groupBy("cost_entry_id", "amount_usd").agg(
        F.sum("percent").alias("percent_total"),
        F.sum("allocated_amount").alias("shares_total"),
    )
    return per_entry.where(
        (F.col("percent_total") == 100) & (F.col("shares_total") != F.col("amount_usd"))
    ).select(
        "cost_entry_id",
        "amount_usd",
        F.col("shares_total").cast("decimal(22,2)").alias("shares_total"),
        (F.col("amount_usd") - F.col("shares_total")).cast("decimal(22,2)").alias("residual"),
    )


def center_rule_history(ds: Dataset) -> DataFrame:
    """Per center, each change of its rule set over time: the interval from
    effective_rule_coverage with the percent total and rule count of the
    interval before it (null for the first, or after a gap with no rules).

    The window runs over one center's intervals, a number bounded by the
    center's rule edges."""
    intervals = effective_rule_coverage(ds)
    ordered = Window.partitionBy("center_id").orderBy("valid_from")
    previous_to = F.lag("valid_to").over(ordered)
    adjacent = previous_to.isNotNull() & (F.date_add(previous_to, 1) == F.col("valid_from"))
    return intervals.select(
        "center_id",
        "valid_from",
        "valid_to",
        "rule_count",
        "total_percent",
        F.when(adjacent, F.lag("rule_count").over(ordered)).alias("previous_rule_count"),
        F.when(adjacent, F.lag("total_percent").over(ordered)).alias("previous_total_percent"),
    )
