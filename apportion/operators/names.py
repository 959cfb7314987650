"""Suggesting stored names for names in feeds that match none.

Two names are compared after folding case and blanks, by edit distance. Pairs
are found by keys, not by comparing all names: the stored name is cut into one
piece more than the edits allowed, so at least one piece survives them, and
its text must stand in the feed's name no further from its place than there
are edits. Only names that share such a piece are compared, however many there
are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion.functions import folded_text, to_money_sum

MAX_DISTANCE = 2


def _range(first: Column, last: Column) -> Column:
    """first..last, empty where last is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def piece_keys(text: Column, edits: int) -> Column:
    """One key (length of the name, number and text of the piece) for each of the
    edits + 1 pieces of a stored name. Piece i starts at i * length / pieces."""
    length = F.length(text)

    def key(i: int) -> Column:
        start, end = F.floor(length * i / (edits + 1)).cast("int"), F.floor(length * (i + 1) / (edits + 1)).cast("int")
        return F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substr(text, start + 1, end - start).alias("text"))

    return F.array(*[key(i) for i in range(edits + 1)])


def window_keys(text: Column, edits: int) -> Column:
    """The keys of all stored names within `edits` of a feed's name: for each
    length and piece, the text at every place that the edits could move it to."""
    lengths = F.filter(_range(F.length(text) - edits, F.length(text) + edits), lambda n: n >= 0)

    def of_length(n: Column) -> Column:
        def of_piece(i: int) -> Column:
            start, end = F.floor(n * i / (edits + 1)).cast("int"), F.floor(n * (i + 1) / (edits + 1)).cast("int")
            size = end - start
            places = _range(F.greatest(start - edits, F.lit(0)), F.least(start + edits, F.length(text) - size))
            return F.transform(
                places,
                lambda at: F.struct(n.alias("length"), F.lit(i).alias("piece"), F.substr(text, at + 1, size).alias("text")),
            )

        return F.concat(*[of_piece(i) for i in range(edits + 1)])

    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def closest_names(wanted: DataFrame, known: DataFrame, edits: int = MAX_DISTANCE) -> DataFrame:
    """For each distinct name in wanted, the names in known with the smallest
    edit distance, all tied ones, if that is at most `edits`: name,
    suggested_name and distance. Names without one are left out."""
    asked = wanted.select("name", folded_text("name").alias("folded")).distinct()
    stored = known.select(F.col("name").alias("suggested_name"), folded_text("name").alias("known")).distinct()
    keyed = stored.select("suggested_name", "known", F.explode(piece_keys(F.col("known"), edits)).alias("key"))
    looked = asked.select("name", "folded", F.explode(window_keys(F.col("folded"), edits)).alias("key"))
    pairs = looked.join(keyed, "key").select("name", "folded", "suggested_name", "known").distinct()
    near = pairs.select("name", "suggested_name", F.levenshtein("folded", "known", edits).alias("distance")).where(
        F.col("distance") >= 0
    )
    best = near.groupBy(F.col("name").alias("_name")).agg(F.min("distance").alias("_least"))
    return near.join(best, (F.col("name") == F.col("_name")) & (F.col("distance") == F.col("_least"))).select(
        "name", "suggested_name", "distance"
    )


def center_name_suggestions(
    centers: DataFrame, entry_feed: DataFrame, rule_feed: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per center name of the feeds that matches no center exactly, and
    closest existing name; both null where none is within max_distance. With
    the lines of each feed that hold the name, and the money of the entry lines."""
    none = F.lit(0).cast("bigint")
    entry_lines = entry_feed.groupBy(F.col("center_name").alias("name")).agg(
        F.count(F.lit(1)).alias("entry_lines"), none.alias("rule_lines"), F.sum("amount_usd").alias("amount")
    )
    rule_lines = rule_feed.groupBy(F.col("center_name").alias("name")).agg(
        none.alias("entry_lines"), F.count(F.lit(1)).alias("rule_lines"), F.lit(None).cast("decimal(22,2)").alias("amount")
    )
    both = entry_lines.unionByName(rule_lines).where(F.col("name").isNotNull())
    unknown = both.join(centers.select("name").distinct(), "name", "left_anti").groupBy("name").agg(
        F.sum("entry_lines").alias("entry_lines"),
        F.sum("rule_lines").alias("rule_lines"),
        to_money_sum(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(22,2)"))).alias("amount_total"),
    )
    found = closest_names(unknown, centers.where(F.col("name").isNotNull()), max_distance)
    return unknown.join(found, "name", "left").select(
        F.col("name").alias("center_name"), "suggested_name", "distance", "entry_lines", "rule_lines", "amount_total"
    )
