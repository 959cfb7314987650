"""Near-duplicate classes of documents by DartMinHash and banded joining.

A document is a weighted set: its runs of five words, each weighted by how
often it occurs. Every unit of weight is a region at which hashed darts are
thrown, at times that only the region's hash decides. A dart hits one of the
signature's coordinates, and each coordinate keeps its earliest dart, so two
documents agree in a coordinate with a probability equal to their weighted
Jaccard similarity. Darts are thrown only until all coordinates are hit, so a
signature costs one step per word plus a constant.

Documents that agree in a whole band of coordinates are candidates. Within a
band's bucket all documents are first compared with one hub, the member that
collides most often overall, which joins most of a group. What is left are
edited copies too far from the hub, in a number that grows with the group, and
comparing all pairs of them would take a time that grows with its square. An
exact bound rules out nearly all of these pairs: two documents have in common
at most the units that they are counted to share among the rare ones (held by
few documents) and the common units of either. Edits leave units that no other
copy has, so most copies can't reach the threshold with any. Pairs are links if
their exact similarity reaches the threshold, and documents connected by links
form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.components import components
from apportion.llm.corpus import broadcast_if_small, read_table, stored, text_column, text_slices
from apportion.llm.words import mix, shingles, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares a band with probability 1 - (1 - 0.8**5)**20 = 0.9996.
BANDS = 20
BAND_ROWS = 5
# A unit is rare if at most so many documents hold it. Decides how the pairs are
# found, not which ones.
RARE = 8

_STEP = np.uint64(0x9E3779B97F4A7C15)


def weight_units(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash per unit of weight (the second occurrence of a word run has
    another hash than the first), and the index of each text's first one."""
    runs, begin = shingles(split_words(texts), size)
    text = np.repeat(np.arange(len(begin) - 1, dtype=np.uint64), np.diff(begin))
    order = np.argsort(mix(runs ^ mix(text + _STEP)))
    sorted_runs, sorted_text = runs[order], text[order]
    place = np.arange(len(order))
    new = np.ones(len(order), bool)
    new[1:] = (sorted_runs[1:] != sorted_runs[:-1]) | (sorted_text[1:] != sorted_text[:-1])
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(runs + occurrence * _STEP), begin


def dart_signatures(units: np.ndarray, begin: np.ndarray, length: int) -> np.ndarray:
    """The earliest dart per coordinate, one row per text; infinite in texts
    without words."""
    weights = np.diff(begin)
    signatures = np.full((len(weights), length), np.inf)
    until = length * (np.log(length) + 3) / np.maximum(weights, 1)
    open_texts = np.flatnonzero(weights)
    while len(open_texts):
        wanted = np.zeros(len(weights), bool)
        wanted[open_texts] = True
        text = np.repeat(np.arange(len(weights)), np.where(wanted, weights, 0))
        state = units[np.repeat(wanted, weights)]
        time = np.zeros(len(state))
        while len(state):
            state = mix(state + _STEP)
            time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            flying = time < until[text]
            state, time, text = state[flying], time[flying], text[flying]
            at = text * length + (mix(state ^ _STEP) % np.uint64(length)).astype(np.int64)
            np.minimum.at(signatures.reshape(-1), at, time)
        open_texts = open_texts[np.isinf(signatures[open_texts]).any(axis=1)]
        until[open_texts] *= 2
    return signatures


def _sums(units: np.ndarray, begin: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(units)])
    return (total[begin[1:]] - total[begin[:-1]]).view(np.int64)


def sign_documents(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per document: doc_id, two numbers that name its content (equal for texts
    with the same word runs) and one key per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in text_slices(batches):
            units, begin = weight_units(batch.column("text"), size)
            bits = dart_signatures(units, begin, bands * rows).view(np.uint64)
            keys = mix((bits.reshape(-1, bands, rows) * powers).sum(axis=2) + np.arange(bands, dtype=np.uint64) * _STEP)
            ends = np.arange(0, keys.size + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(_sums(units, begin)),
                    pa.array(_sums(mix(units), begin)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                ],
                ["doc_id", "content", "content2", "bands"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    return texts.mapInArrow(sign, "doc_id long, content long, content2 long, bands array<long>")


def bucket_members(contents: DataFrame) -> DataFrame:
    """The members of each bucket of two or more, from one row per content (rep,
    bands): bucket, rep, and degree, the size of all buckets that rep is in."""
    each = contents.filter("rep is not null").select("rep", F.explode("bands").alias("bucket"))
    shared = each.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    members = stored(each.join(shared, "bucket"), "bucket-members")
    return members.join(members.groupBy("rep").agg(F.sum("members").alias("degree")), "rep").select("bucket", "rep", "degree")


def hub_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of each bucket's hub, the member of the highest
    degree, and its other members."""
    order = F.struct(F.col("degree").alias("degree"), (-F.col("rep")).alias("rep"))
    hubs = members.groupBy("bucket").agg((-F.max(order).getField("rep")).alias("hub"))
    met = members.join(hubs, "bucket").filter("rep != hub")
    return met.select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b")).distinct()


def open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """bucket, rep and class of the members of buckets that hold more than one
    class. An id without a label is its own class."""
    known = broadcast_if_small(labels.select(F.col("id").alias("rep"), "label"))
    named = members.join(known, "rep", "left").select("bucket", "rep", F.coalesce("label", "rep").alias("class"))
    apart = named.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    return named.join(apart.filter("least != most").select("bucket"), "bucket")


def unit_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The units of weight of the documents whose doc_id is a rep in ids (a
    stored table): rep, class, units."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            units, begin = weight_units(batch.column("text"), size)
            sets = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(units.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("rep"), batch.column("class"), sets], ["rep", "class", "units"])

    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), text_column().alias("text"))
    texts = texts.join(broadcast_if_small(ids), "rep").select("rep", "class", "text")
    return texts.mapInArrow(split, "rep long, class long, units array<long>")


def rare_holders(sets: DataFrame, rare: int) -> tuple[DataFrame, DataFrame]:
    """The holders of units that 2 to `rare` documents hold (unit, rep, class),
    and for each document the size of its set and of its common units (held by
    more than `rare` documents): rep, size, common."""
    each = sets.select("rep", "class", F.explode("units").alias("unit"))
    held = each.groupBy("unit").agg(F.count("*").alias("holders"), F.min("rep").alias("rep"))
    held = stored(held.filter(F.col("holders") <= rare), "rare-units")
    few = stored(each.join(broadcast_if_small(held.filter("holders > 1").select("unit")), "unit"), "rare-unit-holders")
    own = few.select("rep").unionByName(held.filter("holders = 1").select("rep"))
    counted = sets.select("rep", F.size("units").alias("size")).join(own.groupBy("rep").agg(F.count("*").alias("own")), "rep", "left")
    return few, counted.select("rep", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))


def reaches(overlap: Column, sizes: Column, least: float) -> Column:
    """Whether two sets with that overlap and that sum of sizes can be similar."""
    return overlap * (1 + least) >= sizes * least - 1e-6


def pairs_by_rare_units(few: DataFrame, sizes: DataFrame, least: float) -> DataFrame:
    """Pairs (a < b) of different classes that share a rare unit and may be
    similar, from the tables of rare_holders."""
    other = few.select("unit", F.col("rep").alias("b"), F.col("class").alias("class_b"))
    met = few.join(other, "unit").filter("rep < b and class != class_b")
    shared = met.groupBy(F.col("rep").alias("a"), "b").agg(F.count("*").alias("shared"))
    for side in ("a", "b"):
        named = sizes.select(F.col("rep").alias(side), F.col("size").alias(f"size_{side}"), F.col("common").alias(f"common_{side}"))
        shared = shared.join(named, side)
    overlap = F.col("shared") + F.least("common_a", "common_b")
    return shared.filter(reaches(overlap, F.col("size_a") + F.col("size_b"), least)).select("a", "b")


def pairs_by_common_units(members: DataFrame, sizes: DataFrame, least: float) -> DataFrame:
    """Pairs (a < b) of different classes in one bucket that may be similar by
    their common units alone. Of each bucket, the members outside its largest
    class look for partners."""
    sized = members.join(sizes, "rep")
    shortest = sized.groupBy("bucket").agg(F.min("size").alias("shortest"))
    able = reaches(F.col("common"), F.col("size") + F.greatest("shortest", F.col("size") * least), least)
    able = stored(sized.join(shortest, "bucket").filter(able).drop("shortest"), "members-in-reach")
    classes = able.groupBy("bucket", "class").agg(F.count("*").alias("members"))
    largest = classes.groupBy("bucket").agg(F.max(F.struct("members", "class")).getField("class").alias("largest"))
    seeking = able.join(largest, "bucket").filter("class != largest")
    seeking = seeking.select("bucket", *[F.col(name).alias(f"{name}_b") for name in ("rep", "class", "size", "common")])
    overlap, whole = F.least("common", "common_b"), F.col("size") + F.col("size_b")
    met = able.join(seeking, (able.bucket == seeking.bucket) & (F.col("class") != F.col("class_b")) & reaches(overlap, whole, least))
    return met.select(F.least("rep", "rep_b").alias("a"), F.greatest("rep", "rep_b").alias("b"))


def link_members(docs: DataFrame, members: DataFrame, size: int, least: float) -> DataFrame:
    """The classes (id, label) in which all similar members of a bucket are
    connected."""
    near_hubs = stored(similar_pairs(docs, stored(hub_pairs(members), "hub-pairs"), size, least), "similar-to-hubs")
    labels = components(near_hubs)
    apart = stored(open_members(members, labels), "open-buckets")
    if apart.isEmpty():
        return labels
    sets = stored(unit_sets(docs, stored(apart.select("rep", "class").distinct(), "open-ids"), size), "unit-sets")
    few, sizes = rare_holders(sets, RARE)
    sizes = broadcast_if_small(stored(sizes, "unit-counts"))
    pairs = pairs_by_rare_units(few, sizes, least).union(pairs_by_common_units(apart, sizes, least)).distinct()
    further = stored(similar_pairs(docs, stored(pairs, "further-pairs"), size, least), "further-similar")
    return labels if further.isEmpty() else components(near_hubs.union(further))


def similar_pairs(docs: DataFrame, pairs: DataFrame, size: int, least: float) -> DataFrame:
    """The pairs (a stored table) whose texts have at least that weighted
    Jaccard similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(text_slices(batches, "text_a"), "text_b"):
            sides = [weight_units(batch.column(name), size) for name in ("text_a", "text_b")]
            pair = np.concatenate([np.repeat(np.arange(batch.num_rows), np.diff(begin)) for _, begin in sides])
            keys = mix(np.concatenate([units for units, _ in sides]) ^ mix(pair.astype(np.uint64) + _STEP))
            order = np.argsort(keys)
            both = order[1:][keys[order[1:]] == keys[order[:-1]]]
            common = np.bincount(pair[both], minlength=batch.num_rows)
            whole = np.bincount(pair, minlength=batch.num_rows) - common
            kept = pa.array(common >= least * whole)
            yield batch.select(["a", "b"]).filter(kept)

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    texts = docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    texts = texts.join(broadcast_if_small(ids), "doc_id", "left_semi")
    first = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    second = first.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return second.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicate_classes(
    docs: DataFrame, size: int = SHINGLE_WORDS, least: float = SIMILARITY, bands: int = BANDS, rows: int = BAND_ROWS
) -> DataFrame:
    """One row per document: doc_id, class_id, kept.

    class_id is the smallest doc_id among the documents connected by
    similarities of at least `least`; kept marks that document. Texts with
    fewer than `size` words are one run of all their words; texts without any
    word, null ones included, are alike. Rows with a null doc_id take the
    class of equal content. Other columns are ignored; an empty table gives an
    empty result.
    """
    signed = stored(sign_documents(docs, size, bands, rows), "signatures")
    grouped = signed.groupBy("content", "content2")
    contents = stored(grouped.agg(F.min("doc_id").alias("rep"), F.min_by("bands", "doc_id").alias("bands")), "contents")
    labels = link_members(docs, stored(bucket_members(contents), "buckets"), size, least)
    classes = contents.join(labels.withColumnRenamed("id", "rep"), "rep", "left")
    classes = classes.select("content", "content2", F.coalesce("label", "rep").alias("class_id"))
    found = signed.select("doc_id", "content", "content2").join(classes, ["content", "content2"])
    return found.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents of a corpus folder."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
