"""Month-end review: what a month will still cost, what it cost each cohort in
full, how far it has moved since it closed, and amounts that look mistyped.

The large tables are reduced to totals per month (or per amount) first; the
windows below run over those totals, whose number follows the calendar and the
dimensions, not the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import month_of, to_money_sum, utc_date
from apportion.functions.money import CENT
from apportion.model import COHORTS, MONEY, Dataset
from apportion.operators.joins import join_dimension
from apportion.operators.reports import cohort_monthly, named_entries

DEFAULT_ACCRUAL_MONTH = dt.date(2026, 6, 1)
CLOSE_DAYS = 10

# Amounts in cents are split at this bit to find a quantile in two counting steps.
LOW_BITS = 20


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def restated_months(ds: Dataset, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Per cohort and expense month, the money allocated when the month was
    reported and now.

    A month closes close_days days after its last day. Ledger rows written on a
    later UTC date changed a month that was already reported.
    """
    entries = ds.entries.select(F.col("id").alias("cost_entry_id"), "incurred_on")
    rows = ds.ledger.select("cost_entry_id", "cohort_id", "allocated_amount", "created_at").join(entries, "cost_entry_id")
    late = utc_date(F.col("created_at")) > F.date_add(F.last_day("incurred_on"), close_days)
    per_cohort = rows.withColumn("late", late).groupBy("cohort_id", month_of(F.col("incurred_on")).alias("month")).agg(
        F.sum(F.when(~F.col("late"), F.col("allocated_amount"))).alias("reported"),
        F.sum("allocated_amount").alias("current"),
        F.count_if("late").alias("late_rows"),
        F.max(F.when(F.col("late"), F.col("created_at"))).alias("last_change"),
    )
    names = ds.cohorts.select(F.col("id").alias("_cohort_key"), "cohort_code", "program_name")
    named = join_dimension(
        per_cohort, names, [("cohort_id", "_cohort_key")], small=ds.is_small(COHORTS), salt_by=["month"]
    )
    return named.groupBy("cohort_code", "program_name", "month").agg(
        to_money_sum(F.coalesce(F.sum("reported"), F.lit(0))).alias("reported_total"),
        to_money_sum(F.sum("current")).alias("current_total"),
        F.sum("late_rows").alias("late_rows"),
        F.max("last_change").alias("last_change"),
    )


def cohort_full_cost(ds: Dataset) -> DataFrame:
    """cohort_monthly with each cohort's part of all spend of the month, what
    the ledger charges to no cohort included.

    Spend is split in proportion to the allocated money. Parts are rounded down
    to cents, and the cents left over go to the rows that lost most, so they add
    up to the spend. Where nothing positive was allocated there is no proportion:
    cohorts keep what they have, and a row without a cohort holds the rest.

    Totals of a month may reach 10^17 dollars; a larger one raises an error.
    """
    spend = ds.entries.groupBy(month_of(F.col("incurred_on")).alias("month")).agg(F.sum("amount_usd").alias("spend"))
    direct = cohort_monthly(ds).withColumnRenamed("allocated_total", "direct_total")
    month = Window.partitionBy("month")
    rows = spend.join(direct, "month", "left").select(
        "*",
        (F.col("spend") * 100).cast("decimal(19,0)").alias("_spend"),
        (F.col("direct_total") * 100).cast("decimal(19,0)").alias("_direct"),
        F.coalesce(F.sum("direct_total").over(month), F.lit(0)).alias("_allocated"),
    )
    # Null where the month has no proportion to split by; so are all steps from here on.
    rows = rows.withColumn("_whole", F.when(F.col("_allocated") > 0, (F.col("_allocated") * 100).cast("decimal(19,0)")))
    rows = rows.withColumn("_lost", F.pmod(F.col("_spend") * F.col("_direct"), F.col("_whole")))
    rows = rows.withColumn("_part", F.expr("(_spend * _direct - _lost) div _whole"))
    largest_loss = month.orderBy(F.desc("_lost"), "cohort_code", "program_name")
    rows = rows.select(
        "*",
        F.row_number().over(largest_loss).alias("_place"),
        (F.col("_spend") - F.sum("_part").over(month)).alias("_missing"),
    )
    part = (F.col("_part") + F.when(F.col("_place") <= F.col("_missing"), 1).otherwise(0)).cast("decimal(20,0)") * F.lit(CENT)
    own = F.struct(
        "cohort_code",
        "program_name",
        to_money_sum(F.col("direct_total")).alias("direct_total"),
        to_money_sum(F.coalesce(part, F.col("direct_total"))).alias("full_total"),
    )
    rest = F.struct(
        F.lit(None).cast("string").alias("cohort_code"),
        F.lit(None).cast("string").alias("program_name"),
        to_money_sum(F.lit(0)).alias("direct_total"),
        to_money_sum(F.col("spend") - F.col("_allocated")).alias("full_total"),
    )
    result = F.array_compact(
        F.array(
            F.when(F.col("direct_total").isNotNull(), own),
            F.when(F.col("_whole").isNull() & (F.col("_place") == 1), rest),
        )
    )
    return rows.select("month", F.explode(result).alias("row")).select(
        "row.cohort_code", "row.program_name", "month", "row.direct_total", "row.full_total"
    )


def accrual_estimate(ds: Dataset, as_of: dt.date = DEFAULT_ACCRUAL_MONTH) -> DataFrame:
    """Per center name and month up to as_of's, the spend recorded by the end of
    that month and the spend to expect once late expenses have come in.

    Earlier months show how spend grows with age (months from the expense to its
    recording): the growth from one age to the next is the median over the months
    old enough to tell. A month is expected to go through all the growth that is
    still ahead of it.
    """
    following = (as_of.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    cutoff = dt.datetime(following.year, following.month, 1, tzinfo=dt.timezone.utc)
    recorded_by_then = (F.col("incurred_on") < F.lit(following)) & (F.col("created_at") < F.lit(cutoff).cast("timestamp"))
    entries = named_entries(ds.replace(entries=ds.entries.where(recorded_by_then)), "incurred_on", "created_at", "amount_usd")
    age = F.greatest(_month_number(utc_date(F.col("created_at"))) - _month_number(F.col("incurred_on")), F.lit(0))
    recorded = entries.groupBy("cost_center", month_of(F.col("incurred_on")).alias("month"), age.alias("age")).agg(
        F.sum("amount_usd").alias("amount")
    )
    distance = F.lit(as_of.year * 12 + as_of.month) - _month_number(F.col("month"))

    # One row per month and age, ages at which nothing was recorded included.
    by_age = Window.partitionBy("month").orderBy("age")
    steps = recorded.groupBy("month", "age").agg(F.sum("amount").alias("amount")).select(
        "month",
        "age",
        F.sum("amount").over(by_age).alias("total"),
        F.when(F.lag("age").over(by_age).isNull(), 0).otherwise(F.col("age")).alias("first"),
        F.coalesce(F.lead("age").over(by_age) - 1, distance).alias("last"),
    )
    totals = steps.select("month", F.col("age").alias("reached"), "total", F.explode(F.sequence("first", "last")).alias("age"))
    totals = totals.select("month", "age", F.when(F.col("age") >= F.col("reached"), F.col("total")).otherwise(0).cast("double").alias("total"))
    growth = F.when(F.col("total") > 0, F.lead("total").over(by_age) / F.col("total"))
    factors = totals.withColumn("growth", growth).groupBy("age").agg(F.coalesce(F.median("growth"), F.lit(1.0)).alias("factor"))
    ahead = factors.select("age", F.product("factor").over(Window.orderBy(F.desc("age"))).alias("growth"))

    months = recorded.groupBy("cost_center", "month").agg(to_money_sum(F.sum("amount")).alias("recorded_total"))
    return months.withColumn("age", distance).join(ahead, "age", "left").select(
        "cost_center",
        "month",
        "recorded_total",
        "growth",
        (F.col("recorded_total").cast("double") * F.col("growth")).alias("expected_total"),
    )


def _quartiles(amounts: DataFrame) -> DataFrame:
    """Exact q1 and q3 of the cents per category_key: the smallest amounts that a
    quarter and three quarters of the rows do not exceed.

    Amounts are counted first by their high bits, then, only where a quartile
    lies, by their low bits. So no task sorts more than 2^LOW_BITS counts of one
    category, however many rows it has.
    """
    counts = amounts.groupBy("category_key", "cents").agg(F.count(F.lit(1)).alias("rows"))
    high = F.shiftright("cents", LOW_BITS)
    key = Window.partitionBy("category_key")
    upwards = key.orderBy("high").rowsBetween(Window.unboundedPreceding, 0)
    bins = counts.groupBy("category_key", high.alias("high")).agg(F.sum("rows").alias("rows")).select(
        "category_key",
        "high",
        (F.sum("rows").over(upwards) - F.col("rows")).alias("below"),
        F.sum("rows").over(upwards).alias("upto"),
        F.sum("rows").over(key).alias("all"),
    )
    # The row at which a quartile lies, counted from 1: ceil(all * quarter / 4).
    wanted = bins.withColumn("quarter", F.explode(F.array(F.lit(1), F.lit(3)))).withColumn(
        "rank", F.expr("(all * quarter + 3) div 4")
    )
    wanted = wanted.where((F.col("rank") > F.col("below")) & (F.col("rank") <= F.col("upto"))).select(
        F.col("category_key").alias("_key"), F.col("high").alias("_high"), "below", "quarter", "rank"
    )
    inside = counts.join(wanted, F.col("category_key").eqNullSafe(F.col("_key")) & (high == F.col("_high")))
    running = Window.partitionBy("category_key", "quarter").orderBy("cents").rowsBetween(Window.unboundedPreceding, 0)
    reached = inside.withColumn("upto", F.col("below") + F.sum("rows").over(running)).where(F.col("upto") >= F.col("rank"))
    return reached.groupBy("category_key").agg(
        F.min(F.when(F.col("quarter") == 1, F.col("cents"))).alias("q1"),
        F.min(F.when(F.col("quarter") == 3, F.col("cents"))).alias("q3"),
    )


def unusual_amounts(ds: Dataset) -> DataFrame:
    """Entries far above what is usual for their category, such as mistyped
    amounts.

    An amount is unusual if it lies further above its category's upper quartile
    than twice the quartiles lie apart, all taken as ratios. Spellings of a
    category that differ in case or spaces count as one; entries without a
    category are one group. Zero and negative amounts are left out.
    """
    key = F.trim(F.regexp_replace(F.lower("category"), " +", " "))
    entries = ds.entries.where(F.col("amount_usd") > 0).select(
        F.col("id").alias("cost_entry_id"), key.alias("category_key"), "amount_usd", (F.col("amount_usd") * 100).cast("bigint").alias("cents")
    )
    quartiles = _quartiles(entries).withColumnRenamed("category_key", "_category")
    amount, q1, q3 = (F.col(c).cast("decimal(12,0)") for c in ("cents", "q1", "q3"))
    return (
        entries.join(quartiles, F.col("category_key").eqNullSafe(F.col("_category")))
        .where(amount * q1 * q1 > q3 * q3 * q3)
        .select("cost_entry_id", "category_key", "amount_usd", *[(c * F.lit(CENT)).cast(MONEY).alias(n) for c, n in ((q1, "q1"), (q3, "q3"))])
    )
