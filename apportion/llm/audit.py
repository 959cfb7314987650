"""What each filter of a filter chain removes, for every order of the filters.

A document leaves at the first filter it fails. Which that is depends only on
the set of filters it fails, so documents are first counted by that set. The
sets form a mask matrix (0 where a filter fails, infinity elsewhere); the
inverses of all orders form a position matrix. Their min-plus product is the
step at which each set's documents leave under each order, and the counts are
scattered to these steps.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.corpus import broadcast_if_small, read_table, stored, text_column

BLANKS = r"[\x20\x09-\x0D]+"
# Bits of a document's set of failed filters, in this order.
FILTERS = "ABCDE"

AUDIT_COLUMNS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(words: Column, text: Column) -> dict[str, Column]:
    """The filters that look at one text only: too few words, too few different
    words, too many capitals, and characters of markup."""
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.length(text) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source and failed filters: part, failed (bit i for
    the filter FILTERS[i]), documents, good and toxic (labelled so).

    Filter E fails every document but the first (smallest doc_id) of those with
    equal texts. The first ones are found by one aggregation over the texts'
    digests, and all others by subtracting them, so that no document has to be
    joined with its copies.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_column().alias("text"))
    words = texts.withColumn("words", F.array_remove(F.split("text", BLANKS), ""))
    fails = text_failures(F.col("words"), F.col("text"))
    mask = sum((F.when(fails[name], 1 << FILTERS.index(name)).otherwise(0) for name in fails), F.lit(0))
    marked = words.select("doc_id", "part", mask.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"),
    )
    known = broadcast_if_small(stored(known, "known-labels"))
    kinds = ["part", "failed", "good", "toxic"]
    rows = stored(marked.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "failed-filters")
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *kinds)).alias("first"))
    originals = first.select("first.*").groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    everything = rows.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    copy = 1 << FILTERS.index("E")
    copies = everything.unionByName(originals.withColumn("n", -F.col("n"))).withColumn("failed", F.col("failed") + copy)
    return originals.unionByName(copies).groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def removal_steps(failed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The min-plus product of masks (sets by filters, true where one fails)
    and positions (filters by orders): the position of the first failed filter,
    or the number of filters where none fails."""
    count = positions.shape[0]
    steps = np.full((len(failed), positions.shape[1]), count)
    for i in range(count):
        np.minimum(steps, np.where(failed[:, i, None], positions[i], count), out=steps)
    return steps


def audit_part(filters: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function from the counts of one part to its rows of the audit."""
    count = len(filters)
    orders = np.array(list(permutations(range(count))))
    positions = np.argsort(orders, axis=1).T
    order, step = np.indices(orders.shape)

    def audit(counts: pd.DataFrame) -> pd.DataFrame:
        failed = (counts["failed"].to_numpy()[:, None] >> np.arange(count) & 1).astype(bool)
        steps = removal_steps(failed, positions)
        weights = {name: counts[name].to_numpy(np.int64) for name in ("documents", "good", "toxic")}

        def lost(weight: np.ndarray) -> np.ndarray:
            at = np.zeros((len(orders), count + 1), np.int64)
            np.add.at(at, (np.arange(len(orders)), steps), weight[:, None])
            return at[:, :count]

        removed = lost(weights["documents"])
        fails = weights["documents"] @ failed
        alone = weights["documents"] @ (failed & (failed.sum(axis=1) == 1)[:, None])
        shapley = np.zeros(count, np.int64)
        np.add.at(shapley, orders, removed)
        return pd.DataFrame(
            {
                "part": counts["part"].iloc[0],
                "filter_order": np.repeat(["".join(filters[i] for i in row) for row in orders], count),
                "step": step.ravel() + 1,
                "kept": (weights["documents"].sum() - removed.cumsum(axis=1)).ravel(),
                "removed": removed.ravel(),
                "redundant": (fails[orders] - removed).ravel(),
                "unique_fails": alone[orders].ravel(),
                "good_lost": lost(weights["good"]).ravel(),
                "toxic_lost": lost(weights["toxic"]).ravel(),
                "shapley": shapley[orders].ravel(),
            }
        )

    return audit


def removal_audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters (one letter each) and step.

    counts has part, failed (a bit per filter), documents, good and toxic, with
    one row per set of failed filters: a part brings at most 2 ** len(filters)
    rows into its task, however many documents it has. Per step: kept (documents left after
    it), removed, redundant (failing the step's filter but gone before),
    unique_fails (failing no other filter), good_lost and toxic_lost (of those
    removed), and shapley, what the filter removes summed over all orders.
    """
    return counts.groupBy("part").applyInPandas(audit_part(filters), AUDIT_COLUMNS)


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of five filters over all documents of a corpus folder, per source.

    Null texts are empty and null sources form the part ''. Of rows that repeat
    a doc_id and its text, one counts as the first and the others as copies; a
    null doc_id comes after all others. Missing or null labels are neither good
    nor toxic. An empty table gives no rows; other columns are ignored.
    """
    return removal_audit(failure_counts(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))
