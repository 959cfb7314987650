"""Resolving and auditing delivered feeds before they are loaded.

Feeds name centers and cohorts by text. Names match exactly (case and spaces
matter); a name held by several rows resolves to the smallest id. The name
lookup is a dimension-sized table and is broadcast once its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions import folded_text, month_of, utc_date
from apportion.model import CENTERS, COHORTS, Dataset
from apportion.operators.joins import join_dimension

ENTRY_LINE_COLUMNS = (
    "batch_id",
    "line_no",
    "center_id",
    "incurred_on",
    "vendor",
    "category",
    "amount_usd",
    "description",
)
CHECKED_COLUMNS = ("incurred_on", "vendor", "category", "amount_usd")


def center_lookup(centers: DataFrame) -> DataFrame:
    """name -> smallest center id."""
    return centers.groupBy(F.col("name").alias("_center_name")).agg(F.min("id").alias("center_id"))


def cohort_lookup(cohorts: DataFrame) -> DataFrame:
    """cohort_code -> smallest cohort id."""
    return cohorts.groupBy(F.col("cohort_code").alias("_cohort_code")).agg(F.min("id").alias("cohort_id"))


def resolve_center_names(feed: DataFrame, centers: DataFrame, small: bool, salt_by: list[str]) -> DataFrame:
    """feed with center_id from the exact name match; null when unresolved."""
    resolved = join_dimension(
        feed,
        center_lookup(centers),
        [("center_name", "_center_name")],
        "left",
        small=small,
        salt_by=salt_by,
    )
    return resolved.drop("_center_name")


def resolved_entry_lines(ds: Dataset, feed: DataFrame) -> DataFrame:
    """Entry feed lines with center_id and the per-line checks:
    is_bad (resolved, and a checked column is null or the amount negative),
    has_null and is_negative."""
    lines = resolve_center_names(feed, ds.centers, ds.is_small(CENTERS), ["batch_id", "line_no"])
    any_null = F.lit(False)
    for column in CHECKED_COLUMNS:
        any_null = any_null | F.col(column).isNull()
    negative = F.coalesce(F.col("amount_usd") < 0, F.lit(False))
    resolved = F.col("center_id").isNotNull()
    return lines.select(
        "*",
        (resolved & any_null).alias("has_null"),
        (resolved & negative).alias("is_negative"),
        (resolved & (any_null | negative)).alias("is_bad"),
    )


def rejected_feed_batches(ds: Dataset, feed: DataFrame) -> DataFrame:
    """Batches with at least one bad resolved line, with line counts."""
    return rejected_batches_of(resolved_entry_lines(ds, feed))


def rejected_batches_of(lines: DataFrame) -> DataFrame:
    """rejected_feed_batches over lines already resolved."""
    per_batch = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_bad")).alias("bad_lines"),
        F.count_if(F.col("has_null")).alias("null_lines"),
        F.count_if(F.col("is_negative")).alias("negative_lines"),
    )
    return per_batch.where(F.col("bad_lines") > 0)


def accepted_entry_lines(ds: Dataset, feed: DataFrame) -> DataFrame:
    """Resolved lines of batches without a bad line: what a load appends.
    Repeated lines and batches delivered twice are all kept."""
    return accepted_lines_of(resolved_entry_lines(ds, feed))


def accepted_lines_of(lines: DataFrame) -> DataFrame:
    """accepted_entry_lines over lines already resolved."""
    bad_batches = lines.where(F.col("is_bad")).select("batch_id").distinct()
    return (
        lines.where(F.col("center_id").isNotNull())
        .join(bad_batches, "batch_id", "left_anti")
        .select(*ENTRY_LINE_COLUMNS)
    )


def unresolved_feed_rows(ds: Dataset, feed: DataFrame) -> DataFrame:
    """Lines whose center name is null or matches no center exactly."""
    return unresolved_lines_of(resolve_center_names(feed, ds.centers, ds.is_small(CENTERS), ["batch_id", "line_no"]))


def unresolved_lines_of(lines: DataFrame) -> DataFrame:
    """unresolved_feed_rows over lines already resolved."""
    return lines.where(F.col("center_id").isNull()).select(
        "batch_id",
        "line_no",
        "center_name",
        "incurred_on",
        "amount_usd",
        F.when(F.col("center_name").isNull(), F.lit("null_name")).otherwise(F.lit("unknown_name")).alias("reason"),
    )


def late_feed_rows(feed: DataFrame, close_days: int = 10) -> DataFrame:
    """Lines received (UTC date) more than close_days after the last day of
    their expense month; days_late counts the days beyond that."""
    days_late = F.datediff(utc_date(F.col("received_at")), F.last_day(F.col("incurred_on"))) - F.lit(close_days)
    return (
        feed.select(
            "batch_id",
            "line_no",
            "center_name",
            "incurred_on",
            month_of(F.col("incurred_on")).alias("month"),
            "received_at",
            days_late.cast("int").alias("days_late"),
        )
        .where(F.col("days_late") >= 1)
    )


def repeated_feed_batches(feed: DataFrame) -> DataFrame:
    """Batches in which some line number occurs more than once."""
    per_line = feed.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_batch = per_line.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.max("copies").cast("bigint").alias("deliveries"),
    )
    return per_batch.where(F.col("lines") > F.col("distinct_lines")).select(
        "batch_id",
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("extra_rows"),
        "deliveries",
    )


def repeated_entries(entries: DataFrame) -> DataFrame:
    """Groups of entries equal in everything but id and created_at (null
    equals null, text exact): the same expense loaded more than once.

    Two passes. The first counts rows per 64-bit hash of the values, which
    shuffles 16 bytes a row; hashes seen twice or more mark the candidates.
    The second keeps only candidate rows (a semi-join on the hash) and
    groups them by hash and values, so ids are collected only for groups
    that may repeat, and a hash collision is sorted out by the values.
    """
    key = ["center_id", "incurred_on", "vendor", "category", "amount_usd", "description"]
    hashed = entries.select("id", *key, F.xxhash64(*key).alias("_key_hash"))
    candidates = (
        hashed.groupBy("_key_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= 2).select("_key_hash")
    )
    members = hashed.join(candidates, "_key_hash", "left_semi")
    groups = members.groupBy("_key_hash", *key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_id", "copies", "ids", "center_id", "incurred_on", "amount_usd"
    )


def repeated_copies(entries: DataFrame) -> DataFrame:
    """Every copy of an entry but the first: removed_id, kept_id (the smallest
    id of the group) and amount_usd."""
    key = ["center_id", "incurred_on", "vendor", "category", "amount_usd", "description"]
    hashed = entries.select("id", *key, F.xxhash64(*key).alias("_key_hash"))
    repeated = hashed.groupBy("_key_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_key_hash")
    members = hashed.join(repeated, "_key_hash", "left_semi")
    groups = members.groupBy("_key_hash", *key).agg(F.min("id").alias("kept_id"))
    first = groups.select("kept_id", *[F.col(c).alias(f"of_{c}") for c in ("_key_hash", *key)])
    same = F.col("_key_hash") == F.col("of__key_hash")
    for column in key:
        same = same & F.col(column).eqNullSafe(F.col(f"of_{column}"))
    found = members.join(first, same).where(F.col("id") != F.col("kept_id"))
    return found.select(F.col("id").alias("removed_id"), "kept_id", "amount_usd")


def likely_duplicates(entries: DataFrame, days: int = 7) -> DataFrame:
    """Entries probably booked twice: equal amount and vendor (but for case and
    blanks) as the entry before it, at most `days` days earlier.

    Later exact copies are left out, as are entries without a vendor or money.
    Entries of one vendor and amount are compared within stretches of time at
    least that long; only the last of a stretch meets the first of the next. So
    a vendor with very many equal payments is spread over tasks.
    """
    copies = repeated_copies(entries).select(F.col("removed_id").alias("id"))
    payments = entries.where(F.col("vendor").isNotNull() & (F.col("amount_usd") != 0)).join(copies, "id", "left_anti")
    stretch = F.floor(F.unix_date("incurred_on") / max(days, 30)).alias("stretch")
    group = ["payee", "amount_usd"]
    dated = payments.select(folded_text("vendor").alias("payee"), "amount_usd", "incurred_on", "id", "center_id", stretch)
    row = F.struct("incurred_on", "id", "center_id")
    lasts = dated.groupBy(*group, (F.col("stretch") + 1).alias("stretch")).agg(F.max(row).alias("last"))
    in_stretch = Window.partitionBy(*group, "stretch").orderBy("incurred_on", "id")
    ordered = dated.withColumn("before", F.lag(row).over(in_stretch)).join(lasts, [*group, "stretch"], "left")
    apart = F.datediff("incurred_on", F.col("earlier.incurred_on"))
    return ordered.withColumn("earlier", F.coalesce("before", "last")).where(apart <= days).select(
        F.col("id").alias("entry_id"),
        F.col("earlier.id").alias("earlier_id"),
        apart.alias("days_apart"),
        "amount_usd",
        F.col("center_id").eqNullSafe(F.col("earlier.center_id")).alias("same_center"),
    )


def new_centers(centers: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed centers whose name is new, one per name: the smallest owner, then
    notes (nulls lowest). Rows with a null name are kept, so the caller can
    reject the feed."""
    fresh = feed.join(centers.select(F.col("name")).distinct(), "name", "left_anti")
    return fresh.groupBy("name").agg(F.min(F.struct("owner", "notes")).alias("_kept")).select(
        "name", "_kept.owner", "_kept.notes"
    )


def center_feed_problems(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("name").isNull() | F.col("owner").isNull())


def new_cohorts(cohorts: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed cohorts whose code is new, one per code: the smallest by
    program_name, region, start_date, end_date (nulls lowest)."""
    fresh = feed.join(cohorts.select("cohort_code").distinct(), "cohort_code", "left_anti")
    return fresh.groupBy("cohort_code").agg(
        F.min(F.struct("program_name", "region", "start_date", "end_date")).alias("_kept")
    ).select("cohort_code", "_kept.program_name", "_kept.region", "_kept.start_date", "_kept.end_date")


def cohort_feed_problems(kept: DataFrame) -> DataFrame:
    return kept.where(
        F.col("cohort_code").isNull()
        | F.col("program_name").isNull()
        | F.col("region").isNull()
        | F.col("start_date").isNull()
    )


def resolved_rule_rows(ds: Dataset, feed: DataFrame) -> DataFrame:
    """Rule feed rows with center_id and cohort_id (null when unresolved)."""
    with_center = resolve_center_names(feed, ds.centers, ds.is_small(CENTERS), ["cohort_code", "effective_start"])
    with_cohort = join_dimension(
        with_center,
        cohort_lookup(ds.cohorts),
        [("cohort_code", "_cohort_code")],
        "left",
        small=ds.is_small(COHORTS),
        salt_by=["center_name", "effective_start"],
    )
    return with_cohort.drop("_cohort_code")


def unresolved_rule_rows(ds: Dataset, feed: DataFrame) -> DataFrame:
    return resolved_rule_rows(ds, feed).where(
        F.col("center_id").isNull() | F.col("cohort_id").isNull()
    )


def _known_rule_rows(ds: Dataset, feed: DataFrame) -> DataFrame:
    return resolved_rule_rows(ds, feed).where(F.col("center_id").isNotNull() & F.col("cohort_id").isNotNull())


def new_rules(ds: Dataset, feed: DataFrame) -> DataFrame:
    """Resolved feed rules whose (center_id, cohort_id, effective_start) is
    new, one per key: the smallest by percent, effective_end, rationale."""
    key = ["center_id", "cohort_id", "effective_start"]
    kept = _known_rule_rows(ds, feed).groupBy(*key).agg(
        F.min(F.struct("percent", "effective_end", "rationale")).alias("_kept")
    ).select(*key, "_kept.percent", "_kept.effective_end", "_kept.rationale")
    return kept.join(ds.rules.select(*key).distinct(), key, "left_anti").select(
        "center_id", "cohort_id", "percent", "effective_start", "effective_end", "rationale"
    )


def rule_feed_problems(ds: Dataset, feed: DataFrame) -> DataFrame:
    """Resolved rows whose percent no rule may have."""
    return _known_rule_rows(ds, feed).where(~((F.col("percent") > 0) & (F.col("percent") <= 100)))
