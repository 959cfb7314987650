"""Splitting a corpus into shards of nearly equal bytes by histogram sort.

Rows are ordered by a 64-bit key. The boundaries between shards are found
without sorting: every round counts the exact bytes that lie below a set of
candidate boundaries, over all partitions, and narrows each boundary down to
the gap between two candidates, until the bytes below it are within tolerance
of their target. Only then do the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apportion.llm.corpus import read_table, stored, text_column

# Candidate boundaries that a round tries for each open boundary.
PROBES = 63
# Low bits of a text key that tell copies of one text apart.
COPY_BITS = 20
# Rows that one task numbers within a shard.
ROWS_PER_SLICE = 500_000


def text_key(text: Column, *identity: Column) -> Column:
    """A sort key that puts equal texts in a row, in an order that depends on
    `identity`, so a boundary can still cut a very large group of copies."""
    low = (1 << COPY_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(*identity).bitwiseAND(F.lit(low)))


def _sizes_between(rows: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact total size of the rows in each gap between the sorted probes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            gap = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            np.add.at(total, gap, batch.column(1).to_numpy())
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gap": found, "size": total[found]})

    counted = rows.select("key", "size").mapInArrow(count, "gap long, size long")
    sums = counted.groupBy("gap").agg(F.sum("size").alias("size")).collect()
    out = np.zeros(len(probes) + 1, np.int64)
    for row in sums:
        out[row.gap] = row.size
    return out


def find_splitters(rows: DataFrame, shards: int, tolerance: float = 0.002) -> list[int]:
    """The shards - 1 keys at which shards begin, from rows of (key, size).

    The size below each splitter is within tolerance * (mean shard size) of an
    equal share, or as near as one key's rows allow. The driver sees one sum
    per candidate: (shards - 1) * (PROBES + 1) numbers a round at most.
    """
    low, high = [-(1 << 63)] * (shards - 1), [(1 << 63) - 1] * (shards - 1)
    found: list[int | None] = [None] * (shards - 1)
    total = None
    while None in found:
        tried: set[int] = set()
        for i, known in enumerate(found):
            if known is None:
                tried.update(low[i] + (high[i] - low[i]) * j // (PROBES + 1) for j in range(1, PROBES + 1))
        probes = np.array(sorted(tried), np.int64)
        below = np.cumsum(_sizes_between(rows, probes))
        total = int(below[-1])
        for i, known in enumerate(found):
            if known is not None:
                continue
            target = total * (i + 1) / shards
            at = int(np.searchsorted(below[:-1], target))
            near = min((j for j in (at - 1, at) if 0 <= j < len(probes)), key=lambda j: abs(below[j] - target))
            if abs(below[near] - target) <= tolerance * total / shards:
                found[i] = int(probes[near])
                continue
            low[i] = max(low[i], int(probes[at - 1]) if at else low[i])
            high[i] = min(high[i], int(probes[at]) if at < len(probes) else high[i])
            if high[i] - low[i] <= 1:
                found[i] = int(probes[near])
    return sorted(x for x in found if x is not None)


def shard_rows(
    df: DataFrame, key: Column, size: Column, shards: int, tolerance: float = 0.002, then: Column | None = None
) -> DataFrame:
    """df with `shard` (0 to shards - 1) and `slot` (0, 1, ... in each shard).

    Shards are ranges of the bigint `key` with nearly equal sums of `size`.
    Slots follow the key, then `then`, which makes them repeatable where keys are
    equal. Null keys or sizes are errors of the caller. Columns of df named shard
    or slot are replaced, all others stay. An empty table stays empty.
    """
    thin = stored(df.select(key.alias("key"), size.cast("long").alias("size")), "shard-keys")
    splitters = find_splitters(thin, shards, tolerance) if shards > 1 else []
    slices = max(16, thin.count() // (shards * ROWS_PER_SLICE) + 1)
    names = [c for c in df.columns if c.lower() not in ("shard", "slot")]

    def placed(rows: DataFrame) -> DataFrame:
        below = F.filter(F.array(*[F.lit(x) for x in splitters]), lambda x: x <= F.col("key"))
        part = F.pmod(F.xxhash64("key"), F.lit(slices)).cast("int")
        return rows.withColumns({"shard": F.size(below) if splitters else F.lit(0), "slice": part})

    # One row per slice: where its numbers start within the shard.
    counts = placed(thin).groupBy("shard", "slice").count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "slice").orderBy("key", "then")
    # The row's own columns are kept together, so their names can't clash with these.
    whole = df.select(F.struct(*names).alias("row"), key.alias("key"), (key if then is None else then).alias("then"))
    numbered = placed(whole).withColumn("place", F.row_number().over(order) - 1)
    return numbered.join(F.broadcast(starts), ["shard", "slice"]).select(
        "row.*", "shard", (F.col("start") + F.col("place")).alias("slot")
    )


def byte_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Place all documents of a corpus folder into shards of near equal bytes.

    A document's size is its text's UTF-8 bytes plus 8 (its id); null texts
    have none. Copies of a text share a shard unless a boundary has to cut
    their group to keep the sizes even.
    """
    docs = read_table(spark, sf_dir, "documents")
    text = text_column()
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        text_key(text, F.col("doc_id")).alias("key"),
    )
    placed = shard_rows(rows, F.col("key"), F.col("size"), shards, then=F.col("doc_id"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
