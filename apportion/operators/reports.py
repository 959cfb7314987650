"""Audit reports over the ledger, entries and dimensions.

Plans follow two rules so they hold when one entry, center or cohort carries
a large part of the rows:

* Dimensions (centers, cohorts) are joined by broadcast once their size is
  checked, so the fact side is never shuffled on a center or cohort key.
* Per-entry reports aggregate the ledger per entry before it meets the
  entries. Partial aggregation combines rows map-side, so no entry brings
  more than one row per task to the join, and the aggregate is already
  partitioned the way the join needs it. Per-cohort reports join ledger rows
  to entries in one inner join (adaptive execution splits a hot entry's
  partition) and then aggregate by cohort and month, combining map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import (
    allocation_percent,
    coverage_status,
    entry_status,
    folded_text,
    month_of,
    to_money_sum,
)
from apportion.model import CENTERS, COHORTS, PERCENT_SUM, Dataset
from apportion.operators.joins import join_dimension


def _zero():
    return F.lit(0).cast("decimal(22,2)")


def entry_totals(ledger: DataFrame) -> DataFrame:
    """Per cost_entry_id in the ledger: allocated_total and row_count, every
    method and repeated pair included (ids matching no entry too)."""
    return ledger.groupBy("cost_entry_id").agg(
        F.sum("allocated_amount").alias("allocated_total"),
        F.count(F.lit(1)).alias("row_count"),
    )


def named_entries(ds: Dataset, *columns: str) -> DataFrame:
    """Entries of known centers, with cost_entry_id and cost_center (the
    center's name) beside the requested entry columns."""
    entries = ds.entries.select(
        F.col("id").alias("cost_entry_id"), "center_id", *[c for c in columns if c != "center_id"]
    )
    centers = ds.centers.select(F.col("id").alias("_center_key"), F.col("name").alias("cost_center"))
    joined = join_dimension(
        entries,
        centers,
        [("center_id", "_center_key")],
        "inner",
        small=ds.is_small(CENTERS),
        salt_by=["cost_entry_id"],
    )
    return joined.drop("_center_key")


def _cohort_names(ds: Dataset) -> DataFrame:
    return ds.cohorts.select(
        F.col("id").alias("_cohort_key"), "cohort_code", "program_name", "start_date", "end_date"
    )


def _with_cohorts(ds: Dataset, frame: DataFrame, how: str = "inner", salt_by=None) -> DataFrame:
    joined = join_dimension(
        frame,
        _cohort_names(ds),
        [("cohort_id", "_cohort_key")],
        how,
        small=ds.is_small(COHORTS),
        salt_by=salt_by,
    )
    return joined.drop("_cohort_key")


def _per_entry_cohort(ds: Dataset) -> DataFrame:
    """Ledger rows joined to their entry's center, date and category; rows of
    unknown entries drop out.

    One shuffle of each side on the entry id. The join is inner, so adaptive
    execution can split the partition of an entry with very many rows; the
    callers then aggregate by cohort and month, combining map-side."""
    rows = ds.ledger.select(
        "cost_entry_id",
        "cohort_id",
        F.col("allocated_amount").alias("pair_total"),
        F.lit(1).cast("bigint").alias("pair_rows"),
    )
    entries = ds.entries.select(
        F.col("id").alias("cost_entry_id"), "center_id", "incurred_on", "category"
    )
    return rows.join(entries, "cost_entry_id", "inner").withColumn(
        "month", month_of(F.col("incurred_on"))
    )


def entry_level(ds: Dataset) -> DataFrame:
    """Entries of known centers with their ledger totals (0 when none) and
    row counts: the shared input of allocation_gaps, entry_allocation_status,
    center_allocation_balance and center_allocation_variance, which all
    accept it precomputed."""
    totals = entry_totals(ds.ledger)
    return (
        named_entries(ds, "incurred_on", "vendor", "category", "amount_usd")
        .join(totals, "cost_entry_id", "left")
        .withColumn("allocated_total", F.coalesce(F.col("allocated_total"), _zero()))
    )


def entry_allocations(ds: Dataset) -> DataFrame:
    """One row per (entry, ledger row); entries without rows appear once with
    null cohort and share columns. Unordered.

    Built as an inner join plus an anti-join rather than an outer join, so a
    hot cost_entry_id on the ledger side stays splittable by adaptive skew
    handling. Both branches start from the same projection of the entries,
    whose shuffle Spark then runs once for both; centers and cohorts are
    looked up once, on the union.
    """
    # The null tests are implied by the joins below; stating them once, and
    # joining on the bare id, keeps both branches' plans of the entries
    # identical, so their shuffle is shared.
    entries = ds.entries.where(F.col("id").isNotNull() & F.col("center_id").isNotNull()).select(
        "id", "center_id", "incurred_on", "vendor", "category", "amount_usd"
    )
    rows = ds.ledger.select(
        F.col("cost_entry_id").alias("_ledger_entry"), "cohort_id", "allocated_amount", "method"
    )
    matched = entries.join(rows, F.col("id") == F.col("_ledger_entry"), "inner").drop("_ledger_entry")
    stored = ds.ledger.select(F.col("cost_entry_id").alias("_ledger_entry")).distinct()
    without = entries.join(stored, F.col("id") == F.col("_ledger_entry"), "left_anti").select(
        "*",
        F.lit(None).cast("bigint").alias("cohort_id"),
        F.lit(None).cast("decimal(12,2)").alias("allocated_amount"),
        F.lit(None).cast("string").alias("method"),
    )
    both = matched.unionByName(without).withColumnRenamed("id", "cost_entry_id")
    centers = ds.centers.select(F.col("id").alias("_center_key"), F.col("name").alias("cost_center"))
    named = join_dimension(
        both, centers, [("center_id", "_center_key")], "inner", small=ds.is_small(CENTERS), salt_by=["cost_entry_id"]
    )
    coded = _with_cohorts(ds, named, "left", salt_by=["cost_entry_id"])
    return coded.select(
        "cost_entry_id",
        "incurred_on",
        "vendor",
        "category",
        "amount_usd",
        "cost_center",
        "cohort_code",
        "program_name",
        "allocated_amount",
        "method",
    )


def unallocated_entries(ds: Dataset) -> DataFrame:
    """Entries of known centers with no ledger row at all. Unordered."""
    return (
        named_entries(ds, "incurred_on", "vendor", "category", "amount_usd", "description")
        .join(ds.ledger.select("cost_entry_id").distinct(), "cost_entry_id", "left_anti")
        .select(
            "cost_entry_id",
            "incurred_on",
            "vendor",
            "category",
            "amount_usd",
            "cost_center",
            "description",
        )
    )


def allocation_gaps(ds: Dataset, base: DataFrame | None = None) -> DataFrame:
    """Per entry: allocated_total, allocation_gap = amount - total, and the
    status 'unallocated' (total 0), 'under', 'over' or 'balanced'."""
    base = entry_level(ds) if base is None else base
    return base.select(
        "cost_entry_id",
        "incurred_on",
        "vendor",
        "category",
        "amount_usd",
        "cost_center",
        to_money_sum(F.col("allocated_total")).alias("allocated_total"),
        to_money_sum(F.col("amount_usd") - F.col("allocated_total")).alias("allocation_gap"),
        entry_status(F.col("allocated_total"), F.col("amount_usd")).alias("status"),
    )


def entry_allocation_status(ds: Dataset, base: DataFrame | None = None) -> DataFrame:
    """allocation_gaps plus the exact percent of the amount allocated."""
    base = entry_level(ds) if base is None else base
    return base.select(
        "cost_entry_id",
        "incurred_on",
        "cost_center",
        "vendor",
        "category",
        "amount_usd",
        to_money_sum(F.col("allocated_total")).alias("allocated_total"),
        allocation_percent(F.col("allocated_total"), F.col("amount_usd")).alias("allocation_percent"),
        to_money_sum(F.col("amount_usd") - F.col("allocated_total")).alias("unallocated_amount"),
        entry_status(F.col("allocated_total"), F.col("amount_usd")).alias("status"),
    )


def rule_coverage(ds: Dataset) -> DataFrame:
    """Per center name and exact rule window: percent total, rule count and
    status. Windows group by identity, not overlap."""
    rules = ds.rules.select("id", "center_id", "percent", "effective_start", "effective_end")
    centers = ds.centers.select(F.col("id").alias("_center_key"), F.col("name").alias("cost_center"))
    joined = join_dimension(
        rules, centers, [("center_id", "_center_key")], "inner", small=ds.is_small(CENTERS), salt_by=["id"]
    )
    return (
        joined.groupBy("cost_center", "effective_start", "effective_end")
        .agg(
            F.sum("percent").cast(PERCENT_SUM).alias("total_percent"),
            F.count(F.lit(1)).alias("rule_count"),
        )
        .withColumn("status", coverage_status(F.col("total_percent")))
        .orderBy(
            F.col("effective_start").desc(),
            F.col("cost_center").asc(),
            F.col("effective_end").asc_nulls_last(),
        )
    )


def _cohort_grouped(ds: Dataset, extra: tuple[str, ...]) -> DataFrame:
    per_pair = _per_entry_cohort(ds)
    keys = ["cohort_id", "month", *extra]
    small = per_pair.groupBy(*keys).agg(F.sum("pair_total").alias("allocated_total"))
    return _with_cohorts(ds, small, "inner", salt_by=["month"])


def cohort_monthly(ds: Dataset) -> DataFrame:
    """Money allocated per cohort (code, program) and expense month."""
    return (
        _cohort_grouped(ds, ())
        .groupBy("cohort_code", "program_name", "month")
        .agg(to_money_sum(F.sum("allocated_total")).alias("allocated_total"))
        .orderBy(F.col("month").desc(), F.col("cohort_code").asc())
    )


def cohort_budget_variance(ds: Dataset, budgets: DataFrame) -> DataFrame:
    """Budget, money allocated and what is left per cohort and month.

    A budget row counts for the calendar month of its date; rows of unknown
    cohorts are left out and null amounts count as 0. Negative variances are
    overspent.
    """
    keys = ["cohort_code", "program_name", "month"]
    cohorts = ds.cohorts.select(F.col("id").alias("cohort_id"), "cohort_code", "program_name")
    monthly = budgets.groupBy("cohort_id", month_of(F.col("month")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("budget_usd").alias("budget")
    )
    planned = monthly.join(cohorts, "cohort_id").groupBy(*keys).agg(
        F.sum("rows").alias("budget_rows"), F.sum("budget").alias("budget")
    )
    both = planned.join(cohort_monthly(ds), keys, "full")
    zero = F.lit(0).cast("decimal(22,2)")
    budget = to_money_sum(F.coalesce("budget", zero))
    allocated = to_money_sum(F.coalesce("allocated_total", zero))
    return both.select(
        *keys,
        F.coalesce("budget_rows", F.lit(0).cast("bigint")).alias("budget_rows"),
        budget.alias("budget_total"),
        allocated.alias("allocated_total"),
        to_money_sum(budget - allocated).alias("variance_amount"),
    )


def cohort_category_monthly(ds: Dataset) -> DataFrame:
    """cohort_monthly split by expense category as stored."""
    return (
        _cohort_grouped(ds, ("category",))
        .groupBy("cohort_code", "program_name", "category", "month")
        .agg(to_money_sum(F.sum("allocated_total")).alias("allocated_total"))
        .select("cohort_code", "program_name", "category", "month", "allocated_total")
        .orderBy(F.col("month").desc(), F.col("cohort_code").asc(), F.col("category").asc_nulls_first())
    )


def cohort_center_monthly(ds: Dataset) -> DataFrame:
    """Money and ledger rows per cohort code, center name and month."""
    per_pair = _per_entry_cohort(ds)
    small = per_pair.groupBy("cohort_id", "center_id", "month").agg(
        F.sum("pair_total").alias("allocated_total"),
        F.sum("pair_rows").alias("ledger_rows"),
    )
    centers = ds.centers.select(F.col("id").alias("_center_key"), F.col("name").alias("cost_center"))
    small = join_dimension(
        small, centers, [("center_id", "_center_key")], "inner", small=ds.is_small(CENTERS), salt_by=["month"]
    )
    small = _with_cohorts(ds, small, "inner", salt_by=["month"])
    return small.groupBy("cohort_code", "cost_center", "month").agg(
        to_money_sum(F.sum("allocated_total")).alias("allocated_total"),
        F.sum("ledger_rows").cast("bigint").alias("ledger_rows"),
    )


def center_monthly(ds: Dataset) -> DataFrame:
    """Spend per center name and month, from the entries alone."""
    return (
        named_entries(ds, "incurred_on", "amount_usd")
        .groupBy("cost_center", month_of(F.col("incurred_on")).alias("month"))
        .agg(to_money_sum(F.sum("amount_usd")).alias("total_spend"))
        .orderBy(F.col("month").desc(), F.col("cost_center").asc())
    )


def center_category_monthly(ds: Dataset) -> DataFrame:
    """Spend and entry rows per center name, category and month."""
    return (
        named_entries(ds, "incurred_on", "category", "amount_usd")
        .groupBy("cost_center", "category", month_of(F.col("incurred_on")).alias("month"))
        .agg(
            to_money_sum(F.sum("amount_usd")).alias("total_spend"),
            F.count(F.lit(1)).alias("entries"),
        )
    )


def center_allocation_balance(ds: Dataset, base: DataFrame | None = None) -> DataFrame:
    """Per center name and month: spend (each entry once), allocated money
    (each entry's ledger total) and their difference."""
    base = entry_level(ds) if base is None else base
    grouped = base.groupBy("cost_center", month_of(F.col("incurred_on")).alias("month")).agg(
        F.sum("amount_usd").alias("total_spend"),
        F.sum("allocated_total").alias("allocated_total"),
    )
    return grouped.select(
        "cost_center",
        "month",
        to_money_sum(F.col("total_spend")).alias("total_spend"),
        to_money_sum(F.col("allocated_total")).alias("allocated_total"),
        to_money_sum(F.col("total_spend") - F.col("allocated_total")).alias("allocation_gap"),
    ).orderBy(F.col("month").desc(), F.col("cost_center").asc())


def center_allocation_variance(ds: Dataset, base: DataFrame | None = None) -> DataFrame:
    """Like center_allocation_balance, but an entry's amount counts once per
    ledger row (once when it has none). This overstates spend; the report
    keeps that behaviour on purpose, as a known defect of its definition."""
    base = (entry_level(ds) if base is None else base).withColumn(
        "row_count", F.coalesce(F.col("row_count"), F.lit(1).cast("bigint"))
    )
    grouped = base.groupBy("cost_center", month_of(F.col("incurred_on")).alias("month")).agg(
        F.sum(F.col("amount_usd") * F.col("row_count")).alias("total_spend"),
        F.sum("allocated_total").alias("allocated_total"),
    )
    return grouped.select(
        "cost_center",
        "month",
        to_money_sum(F.col("total_spend")).alias("total_spend"),
        to_money_sum(F.col("allocated_total")).alias("allocated_total"),
        to_money_sum(F.col("total_spend") - F.col("allocated_total")).alias("variance_amount"),
    ).orderBy(F.col("month").desc(), F.col("cost_center").asc())


def month_close_status(ds: Dataset) -> DataFrame:
    """Per expense month and status: entries, amount, allocated and gap."""
    gaps = allocation_gaps(ds)
    return gaps.groupBy(month_of(F.col("incurred_on")).alias("month"), "status").agg(
        F.count(F.lit(1)).alias("entries"),
        to_money_sum(F.sum("amount_usd")).alias("amount_total"),
        to_money_sum(F.sum("allocated_total")).alias("allocated_total"),
        to_money_sum(F.sum("allocation_gap")).alias("gap_total"),
    )


def ledger_method_summary(ds: Dataset) -> DataFrame:
    """Ledger rows, money and distinct entries per method (as stored) and
    entry month (null for rows of unknown entries)."""
    per_entry = ds.ledger.groupBy("method", "cost_entry_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("allocated_amount").alias("amount"),
    )
    months = ds.entries.select(
        F.col("id").alias("cost_entry_id"), month_of(F.col("incurred_on")).alias("month")
    )
    return (
        per_entry.join(months, "cost_entry_id", "left")
        .groupBy("method", "month")
        .agg(
            F.sum("rows").cast("bigint").alias("ledger_rows"),
            to_money_sum(F.sum("amount")).alias("allocated_total"),
            F.count(F.lit(1)).alias("entries"),
        )
    )


def cohort_spend_to_date(ds: Dataset) -> DataFrame:
    """cohort_monthly with the running total per cohort up to each month."""
    monthly = cohort_monthly(ds)
    window = (
        Window.partitionBy("cohort_code", "program_name")
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "cohort_code",
        "program_name",
        "month",
        "allocated_total",
        F.sum("allocated_total").over(window).cast("decimal(32,2)").alias("cumulative_total"),
    )


def out_of_term_allocations(ds: Dataset) -> DataFrame:
    """Ledger rows charging a cohort for an expense dated outside the
    cohort's start and end dates (allocation never looks at them)."""
    rows = ds.ledger.select(
        F.col("id").alias("ledger_id"), "cost_entry_id", "cohort_id", "allocated_amount"
    )
    entries = ds.entries.select(F.col("id").alias("cost_entry_id"), "incurred_on")
    joined = _with_cohorts(ds, rows.join(entries, "cost_entry_id", "inner"), "inner", salt_by=["ledger_id"])
    return joined.where(
        (F.col("incurred_on") < F.col("start_date"))
        | (F.col("end_date").isNotNull() & (F.col("incurred_on") > F.col("end_date")))
    ).select(
        "ledger_id",
        "cost_entry_id",
        "cohort_id",
        "cohort_code",
        "incurred_on",
        "start_date",
        "end_date",
        "allocated_amount",
    )


def register_views(ds: Dataset, prefix: str = "v_") -> list[str]:
    """Register the ten ledger reports as temporary views named v_<report>."""
    reports = {
        "entry_allocations": entry_allocations,
        "unallocated_entries": unallocated_entries,
        "allocation_gaps": allocation_gaps,
        "rule_coverage": rule_coverage,
        "cohort_monthly": cohort_monthly,
        "center_monthly": center_monthly,
        "center_allocation_balance": center_allocation_balance,
        "cohort_category_monthly": cohort_category_monthly,
        "entry_allocation_status": entry_allocation_status,
        "center_allocation_variance": center_allocation_variance,
    }
    names = []
    for name, build in reports.items():
        build(ds).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def vendor_spend(ds: Dataset) -> DataFrame:
    """Spend per vendor once spellings that differ only in case or blanks
    are taken together, with how many spellings were seen. Entries of
    unknown centers count too; a null vendor is its own group."""
    entries = ds.entries.select(folded_text("vendor").alias("vendor_key"), "vendor", "amount_usd")
    spellings = entries.groupBy("vendor_key", "vendor").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_usd").alias("spend")
    )
    return spellings.groupBy("vendor_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.min("vendor").alias("first_spelling"),
        F.sum("rows").cast("bigint").alias("entries"),
        to_money_sum(F.sum("spend")).alias("total_spend"),
    )


def category_variants(ds: Dataset) -> DataFrame:
    """Category spellings that share a folded key with another spelling, so
    they can be mapped before reporting. canonical is the key's most used
    spelling (ties: the smallest)."""
    spellings = (
        ds.entries.where(F.col("category").isNotNull())
        .groupBy(folded_text("category").alias("category_key"), "category")
        .agg(F.count(F.lit(1)).alias("entries"), to_money_sum(F.sum("amount_usd")).alias("total_spend"))
    )
    # One row per spelling: a bounded table, grouped by folded key.
    per_key = Window.partitionBy("category_key")
    ranked = Window.partitionBy("category_key").orderBy(F.col("entries").desc(), F.col("category").asc())
    return (
        spellings.withColumn("spellings", F.count(F.lit(1)).over(per_key))
        .withColumn("canonical", F.first("category").over(ranked.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("spellings") > 1)
        .select("category_key", "category", "entries", "total_spend", "canonical")
    )


def cohort_term_utilisation(ds: Dataset) -> DataFrame:
    """Per cohort, ledger money and rows charged for expenses dated inside
    and outside the cohort's start and end dates."""
    rows = ds.ledger.select("cost_entry_id", "cohort_id", "allocated_amount")
    entries = ds.entries.select(F.col("id").alias("cost_entry_id"), "incurred_on")
    dated = rows.join(entries, "cost_entry_id", "inner")
    coded = _with_cohorts(ds, dated, "inner", salt_by=["cost_entry_id"])
    inside = (F.col("incurred_on") >= F.col("start_date")) & (
        F.col("end_date").isNull() | (F.col("incurred_on") <= F.col("end_date"))
    )
    zero = _zero()
    return coded.groupBy("cohort_id", "cohort_code").agg(
        to_money_sum(F.coalesce(F.sum(F.when(inside, F.col("allocated_amount"))), zero)).alias("in_term_total"),
        to_money_sum(F.coalesce(F.sum(F.when(~inside, F.col("allocated_amount"))), zero)).alias("out_of_term_total"),
        F.count_if(inside).alias("in_term_rows"),
        F.count_if(~inside).alias("out_of_term_rows"),
    )


def vendor_monthly(ds: Dataset) -> DataFrame:
    """Spend and entry rows per folded vendor key and expense month, to
    follow suppliers over time whatever their spelling."""
    return (
        ds.entries.select(
            folded_text("vendor").alias("vendor_key"), month_of(F.col("incurred_on")).alias("month"), "amount_usd"
        )
        .groupBy("vendor_key", "month")
        .agg(F.count(F.lit(1)).alias("entries"), to_money_sum(F.sum("amount_usd")).alias("total_spend"))
    )
