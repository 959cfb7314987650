"""Reading corpus tables, storing intermediate tables, and batch helpers
shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.session import scratch_root

# Largest row count of a table of a few numbers per row that may be broadcast.
BROADCAST_ROWS = 500_000

# Bytes of text that one vectorised step works on.
SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written to the shared scratch folder and read back.

    The table is computed once, however often it is used, and a lost executor
    loses nothing of it.
    """
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, lists: str | None = None) -> DataFrame:
    """df marked for broadcasting if its rows, counted, are at most max_rows.

    Larger tables come back as they are and are joined by a shuffle. df should
    be a stored table, so that counting it is cheap. Where `lists` names an
    array column, each of its elements counts as a row.
    """
    if lists:
        rows = df.agg(F.count("*") + F.coalesce(F.sum(F.size(lists)), F.lit(0))).first()[0]
    else:
        rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """docs without the rows whose doc_id is in ids (a stored table)."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def text_column(name: str = "text") -> F.Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about `size` bytes of text, so that
    vectorised steps need bounded memory whatever the batch size."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one
    more entry than texts). Null texts are empty."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]
