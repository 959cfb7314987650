"""Read the stored tables and the loader feeds with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.model import BROADCAST_MAX_ROWS, LEDGER, SCHEMAS, STORED_TABLES, Dataset
from apportion.sources.files import path_exists


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """<root>/<table>.<format>, the layout of a folder of plain tables."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema; nothing is inferred."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_dataset(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> Dataset:
    """The five stored tables under root, each at <root>/<table>.<fmt>.

    A ledger that has not been written yet reads as an empty table of the
    declared type. Rows are not filtered, deduplicated or repaired.
    """
    frames = {}
    for name in STORED_TABLES:
        path = table_path(root, name, fmt)
        if name == LEDGER and not path_exists(spark, path):
            frames[name] = empty_table(spark, name)
        else:
            frames[name] = read_table(spark, path, name, fmt)
    return Dataset(
        centers=frames["cost_centers"],
        cohorts=frames["program_cohorts"],
        entries=frames["cost_entries"],
        rules=frames["allocation_rules"],
        ledger=frames["allocations"],
        broadcast_max_rows=broadcast_max_rows,
    )


def read_feed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A loader feed (center_feed, cohort_feed, entry_feed or rule_feed)."""
    return read_table(spark, table_path(root, name, fmt), name, fmt)


def dataset_row_counts(ds: Dataset) -> DataFrame:
    """One row per stored table: table_name and its row count as read."""
    parts = [
        ds.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STORED_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
