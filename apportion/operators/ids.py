"""Ids for rows about to be appended to a table.

New ids continue after the table's largest id and are dense. The assignment
is a pure function of the rows' values and the table, so a rerun or a
retried task gives the same ids, and no step puts many rows in one task:

1. Identical rows (repeated feed lines, say) are combined map-side into one
   row with a copy count, so a hot group costs one row from here on.
2. Distinct rows are spread over hash buckets by their values. A running sum
   of copies within each bucket, plus the bucket's offset from a tiny table
   of bucket totals, gives every distinct row a first id.
3. Rows are expanded back to one per copy; a group with very many copies is
   first cut into chunks that are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 1_000_000
# Fixed, so that the ids don't depend on the session's settings.
BUCKETS = 2048


def next_id_base(existing: DataFrame, column: str = "id") -> int:
    """Largest id in the table (0 for an empty table); one scalar."""
    row = existing.agg(F.max(column).alias("m")).collect()[0]
    return int(row["m"]) if row["m"] is not None else 0


def assign_ids(
    rows: DataFrame,
    base: int,
    id_column: str = "id",
    buckets: int = BUCKETS,
    chunk_rows: int = CHUNK_ROWS,
    distinct_rows: bool = False,
) -> DataFrame:
    """rows with a new column of ids base+1, base+2, ..., one per row.

    distinct_rows=True tells that no two rows are equal (shares keyed by
    entry and cohort, say), which saves combining copies first.
    """
    columns = rows.columns
    if distinct_rows:
        distinct = rows.withColumn("_copies", F.lit(1).cast("bigint"))
    else:
        distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct = distinct.withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets))
    )
    within = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, 0)
    distinct = distinct.withColumn(
        "_before", F.sum("_copies").over(within) - F.col("_copies")
    )
    totals = distinct.groupBy("_bucket").agg(F.sum("_copies").alias("_bucket_rows"))
    # At most `buckets` rows: a single ordered window over them is cheap.
    offsets = totals.select(
        "_bucket",
        (
            F.sum("_bucket_rows").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_bucket_rows")
        ).alias("_bucket_offset"),
    )
    placed = distinct.join(F.broadcast(offsets), "_bucket").select(
        *columns,
        "_copies",
        (F.lit(base + 1).cast("bigint") + F.col("_bucket_offset") + F.col("_before")).alias("_first"),
    )

    if distinct_rows:
        return placed.select(*columns, F.col("_first").alias(id_column))
    few = (
        placed.where(F.col("_copies") <= chunk_rows)
        .select(*columns, "_first", F.explode(_upto(F.col("_copies"))).alias("_k"))
        .select(*columns, (F.col("_first") + F.col("_k")).alias(id_column))
    )
    many = (
        placed.where(F.col("_copies") > chunk_rows)
        .select(
            *columns,
            "_first",
            "_copies",
            F.explode(_upto(F.floor((F.col("_copies") - 1) / chunk_rows).cast("bigint") + 1)).alias("_chunk"),
        )
        .select(
            *columns,
            (F.col("_first") + F.col("_chunk") * chunk_rows).alias("_chunk_first"),
            F.least(F.lit(chunk_rows).cast("bigint"), F.col("_copies") - F.col("_chunk") * chunk_rows).alias("_chunk_len"),
        )
        .repartition("_chunk_first")
        .select(*columns, "_chunk_first", F.explode(_upto(F.col("_chunk_len"))).alias("_k"))
        .select(*columns, (F.col("_chunk_first") + F.col("_k")).alias(id_column))
    )
    return few.unionByName(many)


def _upto(count):
    """The array 0, 1, ..., count - 1 (as bigints)."""
    return F.sequence(F.lit(0).cast("bigint"), count.cast("bigint") - 1)
