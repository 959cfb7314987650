"""Token counts of documents in flat token files that have no index.

A flat file is nothing but little-endian ids, each document closed by an
end-of-document id. Blocks of a file are searched for that id independently;
a running total over the blocks' few figures then tells, for every block, how
many documents ended before it and where the last one did, which joins the
documents that cross block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apportion.llm.corpus import stored

BLOCK_BYTES = 16 << 20


def _blocks(spark: SparkSession, paths: list[str], block_bytes: int) -> DataFrame:
    """One row per block: path, block, from and to (in bytes)."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = FileSystem.from_uri(path)
                yield pa.RecordBatch.from_pydict({"path": [path], "size": [files.get_file_info(name).size]})

    listed = spark.createDataFrame([(x,) for x in paths], "path string").mapInArrow(sizes, "path string, size long")
    cut = F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L) div {block_bytes})")).alias("block")
    blocks = listed.select("path", "size", cut).filter("size > 0")
    start = F.col("block") * block_bytes
    return blocks.select("path", "block", start.alias("from"), F.least("size", start + block_bytes).alias("to"))


def count_tokens(
    spark: SparkSession, paths: list[str], end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Per document in the files: path, document (0, 1, ... in its file), start
    (ids before it in the file), n_tokens (with its end id) and ended.

    Ids after a file's last end id are one more document with ended = false.
    Empty files hold no document. id_bytes is 2 or 4.
    """
    kind = np.dtype(f"<u{id_bytes}")
    block_bytes -= block_bytes % id_bytes

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, name = FileSystem.from_uri(row["path"])
                with files.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(row["to"] - row["from"], row["from"]), kind)
                ends = np.flatnonzero(ids == end_id) + 1 + row["from"] // id_bytes
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": [row["path"]],
                        "block": [row["block"]],
                        "ends": pa.array([ends], pa.list_(pa.int64())),
                        "documents": [len(ends)],
                        "last": pa.array([ends[-1] if len(ends) else None], pa.int64()),
                        "until": [row["to"] // id_bytes],
                    }
                )

    blocks = _blocks(spark, paths, block_bytes).repartition("path", "block")
    found = stored(blocks.mapInArrow(search, "path string, block long, ends array<long>, documents long, last long, until long"), "separators")
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "path",
        "block",
        F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("first"),
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("open"),
        F.lead("block").over(order).isNull().alias("final"),
    )

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.array(row["ends"], np.int64)
                last = ends[-1] if len(ends) else row["open"]
                unended = row["final"] and row["until"] > last
                if unended:
                    ends = np.append(ends, row["until"])
                starts = np.concatenate([[row["open"]], ends])[:-1]
                ended = np.ones(len(ends), bool)
                ended[len(ends) - unended :] = False
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": pa.array([row["path"]] * len(ends), pa.string()),
                        "document": row["first"] + np.arange(len(ends)),
                        "start": starts.astype(np.int64),
                        "n_tokens": (ends - starts).astype(np.int64),
                        "ended": ended,
                    }
                )

    joined = found.select("path", "block", "ends", "until").join(carried, ["path", "block"])
    return joined.mapInArrow(stitch, "path string, document long, start long, n_tokens long, ended boolean")
