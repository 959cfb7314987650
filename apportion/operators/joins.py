"""Joining a large fact table to a small dimension.

When the dimension's size is proven small (Dataset.is_small), it is broadcast
and the fact table is never shuffled for the join. Otherwise both sides are
shuffled, and the fact side is salted so that one hot key (a cost center with
a third of all entries, say) is spread over `salts` tasks; the dimension rows
are replicated once per salt value.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32
# Rows that one task groups or joins at once, on average.
PARTITION_ROWS = 500_000


def dealt_by(frame: DataFrame, rows: int, *keys: str) -> DataFrame:
    """frame, of at most `rows` rows, hash-partitioned by its key columns.

    A large table gets partitions in proportion to its rows, so what a task
    holds in memory to group or join its part does not grow with the table.
    Their number is given, whatever the session's setting, because adaptive
    execution merges partitions whose number is not. Grouping by the keys (and
    further columns) needs no other shuffle.
    """
    partitions = -(-rows // PARTITION_ROWS)
    if partitions <= 1:
        return frame.repartition(*keys)
    return frame.repartition(max(partitions, frame.sparkSession.sparkContext.defaultParallelism), *keys)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    keys: list[tuple[str, str]],
    how: str = "inner",
    condition: Column | None = None,
    small: bool = True,
    salt_by: list[str] | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join fact to dim on fact[k_fact] == dim[k_dim] for each key pair.

    Column names must be distinct across the two sides; `condition` may refer
    to columns of both. `salt_by` names fact columns that vary within a key
    (an id, say); they seed the salt when the dimension is not small.
    """
    equalities = [F.col(f) == F.col(d) for f, d in keys]
    if small:
        predicate = reduce(and_, equalities + ([condition] if condition is not None else []))
        return fact.join(F.broadcast(dim), predicate, how)
    salt_cols = salt_by or [f for f, _ in keys]
    salted_fact = fact.withColumn(
        "_fact_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salts))
    )
    salted_dim = dim.withColumn("_dim_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    equalities.append(F.col("_fact_salt") == F.col("_dim_salt").cast("long"))
    predicate = reduce(and_, equalities + ([condition] if condition is not None else []))
    joined = salted_fact.join(salted_dim, predicate, how)
    return joined.drop("_fact_salt", "_dim_salt")
