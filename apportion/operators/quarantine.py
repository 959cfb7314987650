"""Finding the rows that a table has to give up to keep its constraints."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.model import CENTERS, COHORTS, FOREIGN_KEYS, REQUIRED, UNIQUE_KEYS, Dataset
from apportion.operators.joins import join_dimension
from apportion.operators.validate import RANGE_CHECKS
from apportion.session import staged


def faulty_rows(ds: Dataset, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """id and reason of the table's rows that break a constraint, each with the
    first that applies: 'not_null', 'range', 'foreign_key' (no such row in the
    clean parents) and 'unique' (a row with a smaller id and none of the other
    faults has the same key). Ids are taken as unique; rows without one are
    left out.

    Only ids, keys and references are shuffled. Keys are counted first, so
    rows are compared only where a key repeats, and a key that very many rows
    share is combined before the shuffle.
    """
    key = next((columns for name, columns in UNIQUE_KEYS[table] if not name.startswith("pk:")), ())
    references = [(column, parent) for child, column, parent in FOREIGN_KEYS if child == table]
    missing = reduce(or_, [F.col(c).isNull() for c in REQUIRED[table]])
    outside = [~holds(F.col(column)) for checked, _, column, holds in RANGE_CHECKS if checked == table]
    reason = F.when(missing, "not_null").when(reduce(or_, outside, F.lit(False)), "range")
    needed = dict.fromkeys(["id", *key, *[column for column, _ in references]])
    rows = ds.table(table).where(F.col("id").isNotNull()).select(*needed, reason.alias("reason"))
    for column, parent in references:
        ids = parents[parent].select(F.col("id").alias("_known"))
        if parent in (CENTERS, COHORTS):
            rows = join_dimension(rows, ids, [(column, "_known")], "left", small=ds.is_small(parent), salt_by=["id"])
        else:
            rows = rows.join(ids, F.col(column) == F.col("_known"), "left")
        unknown = F.when(F.col("_known").isNull(), "foreign_key")
        rows = rows.withColumn("reason", F.coalesce("reason", unknown)).drop("_known")
    if not key:
        return rows.where(F.col("reason").isNotNull()).select("id", "reason")
    rows = staged(rows, f"marked-{table}")
    sound = rows.where(F.col("reason").isNull())
    repeated = sound.groupBy(*key).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    later = sound.join(repeated, list(key)).where(F.col("id") > F.col("_first"))
    return rows.where(F.col("reason").isNotNull()).select("id", "reason").unionByName(
        later.select("id", F.lit("unique").alias("reason"))
    )
