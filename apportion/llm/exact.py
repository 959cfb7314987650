"""Exact deduplication of texts by counting quotient filters.

Each partition counts the 64-bit fingerprints of its texts in a quotient
filter: the high bits of a fingerprint (the quotient) name a run, and the run
holds the sorted remainders with their counts. Filters of different partitions
merge without loss by merging runs, so a group of copies costs one entry per
partition, however large it is. Fingerprints counted once are settled: their
texts have no copy. Only texts whose fingerprint was counted more than once
are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.corpus import broadcast_if_small, read_table, stored, text_column

# Fingerprints that one quotient's run holds on average once all are merged.
RUN_LENGTH = 50_000
# Distinct fingerprints that a task keeps before it emits a filter.
HELD = 2_000_000

_RUNS = "quotient int, remainders binary, counts binary"


def _filter_runs(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """The runs of a filter over sorted distinct fingerprints."""
    quotients = (fingerprints >> np.uint64(64 - bits)).astype(np.int32)
    remainders = fingerprints & np.uint64((1 << (64 - bits)) - 1)
    starts = np.flatnonzero(np.diff(quotients, prepend=-1))
    ends = np.append(starts[1:], len(quotients))
    return pa.RecordBatch.from_pydict(
        {
            "quotient": pa.array(quotients[starts]),
            "remainders": pa.array([remainders[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        }
    )


def _merged(fingerprints: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, where = np.unique(np.concatenate(fingerprints), return_inverse=True)
    total = np.zeros(len(values), np.int64)
    np.add.at(total, where, np.concatenate(counts))
    return values, total


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of a bigint column `fingerprint` that occur more than once,
    with their counts. `rows` (about the number of rows) sizes the filter."""
    bits = min(30, max(9, (rows // RUN_LENGTH).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.uint64), np.empty(0, np.int64))
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            held = _merged([held[0], new], [held[1], np.ones(len(new), np.int64)])
            if len(held[0]) > HELD:
                yield _filter_runs(*held, bits)
                held = (np.empty(0, np.uint64), np.empty(0, np.int64))
        if len(held[0]):
            yield _filter_runs(*held, bits)

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        values, counts = _merged(
            [np.frombuffer(x, np.uint64) for x in runs["remainders"]],
            [np.frombuffer(x, np.int64) for x in runs["counts"]],
        )
        values, counts = values[counts > 1], counts[counts > 1]
        whole = values | np.uint64(int(runs["quotient"].iloc[0]) << (64 - bits))
        return pd.DataFrame({"fingerprint": whole.view(np.int64), "copies": counts})

    runs = fingerprints.select("fingerprint").mapInArrow(count, _RUNS)
    return runs.groupBy("quotient").applyInPandas(merge, "fingerprint long, copies long")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Every group of byte-equal texts with at least two rows: text_sha256,
    keep_id (the largest doc_id, null only if all are) and group_size.

    Null texts equal empty ones. An empty table gives no groups.
    """
    texts = docs.select("doc_id", text_column().alias("text"))
    texts = texts.withColumn("fingerprint", F.xxhash64("text"))
    repeated = stored(repeated_fingerprints(texts, docs.count()), "repeated-fingerprints")
    candidates = texts.join(broadcast_if_small(repeated.select("fingerprint")), "fingerprint", "left_semi")
    groups = candidates.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.filter("group_size > 1")
    return groups.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays. Texts are compared
    as they are, byte by byte; null texts equal empty ones. Rows that repeat a
    doc_id and its text count in group_size and share the decision. Other
    columns are ignored, and an empty table gives an empty result.
    """
    groups = broadcast_if_small(stored(copy_groups(docs), "copy-groups"))
    each = docs.select("doc_id", F.sha2(text_column(), 256).alias("text_sha256"))
    found = each.join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark the copies among all documents of a corpus folder."""
    return mark_copies(read_table(spark, sf_dir, "documents"))
