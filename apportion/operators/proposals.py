"""Rules proposed from what the tables hold: a complete split for every day of
a center, and rules that would have given the ledger's hand-made rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import in_force
from apportion.functions.money import CENT
from apportion.model import PERCENT, Dataset
from apportion.operators.allocate import RULE_METHOD
from apportion.operators.rules import trim_overlapping_rules


def _percent(hundredths: Column) -> Column:
    return (hundredths.cast("decimal(5,0)") * F.lit(CENT)).cast(PERCENT)


def complete_rules(ds: Dataset) -> DataFrame:
    """Rules that allocate every expense of a center in full.

    Overlaps are trimmed first (trim_overlapping_rules); rules of 0 percent
    don't count. A day without rules takes the split of the last day that had
    one, and days before the first rule take the first split. Each split is
    scaled to total 100.00: parts are rounded down to hundredths, and those left
    over go to the largest remainders. Centers without usable rules have no rows.
    """
    rules = trim_overlapping_rules(ds).where(F.col("percent") > 0).select(
        "center_id",
        "cohort_id",
        (F.col("percent") * 100).cast("bigint").alias("share"),
        F.col("effective_start").alias("first_day"),
        F.col("effective_end").alias("last_day"),
    )
    # The split can only change the day a rule starts or the day after it ends.
    # Where no rule is left after such a day, the split before it goes on.
    cut = F.explode(F.array_compact(F.array("first_day", F.date_add("last_day", 1))))
    cuts = rules.select(F.col("center_id").alias("_center"), cut.alias("day")).distinct()
    covers = in_force(F.col("day"), F.col("first_day"), F.col("last_day"))
    splits = cuts.join(rules, (F.col("_center") == F.col("center_id")) & covers)

    split = Window.partitionBy("center_id", "day")
    parts = splits.select("center_id", "cohort_id", "day", (F.col("share") * 10000).alias("raw"), F.sum("share").over(split).alias("total"))
    parts = parts.select("*", F.expr("raw div total").alias("part"), (F.col("raw") % F.col("total")).alias("lost"))
    place = F.row_number().over(split.orderBy(F.desc("lost"), "cohort_id"))
    scaled = parts.select(
        "*", F.when(place <= 10000 - F.sum("part").over(split), F.col("part") + 1).otherwise(F.col("part")).alias("scaled")
    ).withColumn("number", F.dense_rank().over(Window.partitionBy("center_id").orderBy("day")))
    next_split = Window.partitionBy("center_id").orderBy("number").rangeBetween(1, 1)
    scaled = scaled.withColumn("until", F.min("day").over(next_split)).where(F.col("scaled") > 0)

    # Neighbouring splits that give a cohort the same percent are one rule.
    of_cohort = Window.partitionBy("center_id", "cohort_id").orderBy("number")
    goes_on = (F.lag("number").over(of_cohort) == F.col("number") - 1) & (F.lag("scaled").over(of_cohort) == F.col("scaled"))
    marked = scaled.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("starts").over(of_cohort)).groupBy("center_id", "cohort_id", "scaled", "run").agg(
        F.min("number").alias("number"), F.min("day").alias("day"), F.max_by("until", "number").alias("until")
    )
    first_expense = ds.entries.groupBy("center_id").agg(F.min("incurred_on").alias("first_expense"))
    return runs.join(first_expense, "center_id", "left").select(
        "center_id",
        "cohort_id",
        _percent(F.col("scaled")).alias("percent"),
        F.when(F.col("number") == 1, F.least("day", "first_expense")).otherwise(F.col("day")).alias("effective_start"),
        F.date_sub("until", 1).alias("effective_end"),
    )


def _fitting_percents(amount: Column, share: Column) -> tuple[Column, Column]:
    """The smallest and largest percent, in hundredths from 1 to 10000, whose
    rounded share of amount is share (both in cents). None fits where the
    smallest exceeds the largest.

    A share s of a (without signs) is a * p / 10000 rounded half up, so p fits
    if 5000 * (2s - 1) <= a * p < 5000 * (2s + 1).
    """
    size = F.abs(amount)
    part = F.when(amount < 0, -share).otherwise(share)

    def first_reaching(bound: Column) -> Column:
        return F.call_function("div", bound + size - 1, size)

    possible = (size > 0) & (part >= 0)
    anything = (size == 0) & (part == 0)
    smallest = F.when(possible, F.greatest(first_reaching((part * 2 - 1) * 5000), F.lit(1))).otherwise(1)
    largest = F.when(possible, F.least(first_reaching((part * 2 + 1) * 5000) - 1, F.lit(10000))).when(anything, 10000).otherwise(0)
    return smallest.cast("bigint"), largest.cast("bigint")


# A run of days that one percent fits. low and high bound the percents that fit all
# its rows; before and upto count the center's entries before its first day and up to its last.
_RUN = "struct<first:date,last:date,low:bigint,high:bigint,rows:bigint,entries:bigint,before:bigint,upto:bigint>"


def _add_day(state: Column, day: Column) -> Column:
    """The runs so far and the one still open, after one more day."""
    run, closed = state["run"], state["closed"]
    low, high = F.greatest(run["low"], day["low"]), F.least(run["high"], day["high"])
    joins = run.isNotNull() & (low <= high)
    longer = F.struct(
        run["first"].alias("first"),
        day["last"].alias("last"),
        low.alias("low"),
        high.alias("high"),
        (run["rows"] + day["rows"]).alias("rows"),
        (run["entries"] + day["entries"]).alias("entries"),
        run["before"].alias("before"),
        day["upto"].alias("upto"),
    )
    return F.struct(
        F.when(joins | run.isNull(), closed).otherwise(F.array_append(closed, run)).alias("closed"),
        F.when(joins, longer).when(day["low"] <= day["high"], day).alias("run"),
    )


def rules_from_manual_rows(ds: Dataset) -> DataFrame:
    """Dated percentage rules that would have given the ledger's hand-made rows.

    The days on which a center's expenses were charged to a cohort by hand are
    taken in order, and joined into one rule as long as one percent gives all
    their rows. A day whose own rows no single percent gives ends the rule before
    it. other_entries counts the center's entries in the rule's time that were
    not charged to the cohort by hand, and so would be newly.

    Rows are totalled per day first, so what one task goes through in order is
    bounded by the calendar.
    """
    entries = ds.entries.select("id", "center_id", "incurred_on", (F.col("amount_usd") * 100).cast("bigint").alias("amount"))
    by_hand = ds.ledger.where(~F.col("method").eqNullSafe(RULE_METHOD)).select(
        F.col("cost_entry_id").alias("id"), "cohort_id", (F.col("allocated_amount") * 100).cast("bigint").alias("share")
    )
    low, high = _fitting_percents(F.col("amount"), F.col("share"))
    per_entry = by_hand.join(entries, "id").groupBy("id", "center_id", "cohort_id", "incurred_on").agg(
        F.max(low).alias("low"), F.min(high).alias("high"), F.count(F.lit(1)).alias("rows")
    )
    days = per_entry.groupBy("center_id", "cohort_id", "incurred_on").agg(
        F.max("low").alias("low"), F.min("high").alias("high"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("entries")
    )
    so_far = Window.partitionBy("center_id").orderBy("incurred_on")
    center_days = ds.entries.groupBy("center_id", "incurred_on").agg(F.count(F.lit(1)).alias("count")).select(
        "center_id",
        "incurred_on",
        (F.sum("count").over(so_far) - F.col("count")).alias("before"),
        F.sum("count").over(so_far).alias("upto"),
    )
    day = F.struct(F.col("incurred_on").alias("first"), F.col("incurred_on").alias("last"), "low", "high", "rows", "entries", "before", "upto")
    in_order = days.join(center_days, ["center_id", "incurred_on"]).groupBy("center_id", "cohort_id").agg(
        F.array_sort(F.collect_list(day)).alias("days")
    )
    nothing = F.struct(F.array().cast(f"array<{_RUN}>").alias("closed"), F.lit(None).cast(_RUN).alias("run"))
    runs = F.aggregate("days", nothing, _add_day, lambda s: F.array_compact(F.array_append(s["closed"], s["run"])))
    whole = F.expr("(run.low + 99) div 100 * 100")
    return in_order.select("center_id", "cohort_id", F.explode(runs).alias("run")).select(
        "center_id",
        "cohort_id",
        F.col("run.first").alias("effective_start"),
        F.col("run.last").alias("effective_end"),
        _percent(F.when(whole <= F.col("run.high"), whole).otherwise(F.col("run.low"))).alias("percent"),
        F.col("run.rows").alias("manual_rows"),
        (F.col("run.upto") - F.col("run.before") - F.col("run.entries")).alias("other_entries"),
    )
