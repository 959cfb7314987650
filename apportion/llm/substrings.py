"""Removing long strings that a corpus holds more than once.

A byte goes if a string of LENGTH bytes covers it that also starts anywhere
else. The strings are suffixes cut at LENGTH bytes, one per byte of text, far
too many to sort. So suffixes are first sorted in groups:

1. Every suffix has an anchor, the place among its bytes whose hash is least.
   Equal suffixes have equal anchors at equal distance, and neighbouring
   suffixes mostly share one; those that do form a group.
2. All bytes that a group's suffixes cover are its hull, and bytes that all of
   them share are its core. Groups are range-partitioned by hashes of core and
   hull with sampled splitters, sorted within each partition and compared with
   their neighbours, across partition boundaries too.
3. A hull that occurs again settles its group: all its suffixes repeat. A core
   that does not occur again settles it too: none does. The rest, where a
   repeat begins or ends, is cut into smaller groups and sorted again, down to
   single suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.corpus import broadcast_if_small, read_table, stored, text_bytes, text_column, text_slices
from apportion.llm.words import mix

LENGTH = 400
# Bytes whose hash picks the anchors.
ANCHOR = 16
# Suffixes in a group after each cut.
WIDTHS = (32, 4, 1)

# Bytes of text worked on together; each takes about a hundred bytes of memory.
SLICE = 1 << 19

# Elements that the lists of a broadcast table may have, about 50 MB.
LIST_ELEMENTS = 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_GROUP = "core long, hull long, doc long, start int, count int, anchor int"
_COMPARED = _GROUP + ", same boolean, near boolean, edge int, part int"


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number."""
    return np.ndarray((len(data) + 1,), "<u8", data.tobytes() + bytes(8), strides=(1,))


def _hashes(eights: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the strings of `length` bytes (a multiple of 8) at the positions."""
    total = np.full(len(at), length, np.uint64)
    for k in range(0, length, 8):
        total = mix(total * _STEP + eights[at + k])
    return total


def _hulls(eights: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all bytes that the suffixes first to last cover. The first and
    the last one together hold them all, as a group has fewer than `length`."""
    return mix(_hashes(eights, first, length) * _STEP + mix(_hashes(eights, last, length) + (last - first).astype(np.uint64)))


def anchored_groups(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First suffix, last suffix and anchor of each group in texts that stand in
    a row; suffixes shorter than `length` are left out."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3
    eights, count = _eights(data), len(data) - ANCHOR + 1
    value = mix(eights[:count] * _STEP ^ eights[8 : count + 8] * np.uint64(0xD6E8FEB86659FD93))
    value = value >> np.uint64(32) << np.uint64(32) | np.arange(count, dtype=np.uint64)
    span, width = 1, length - ANCHOR + 1
    while span * 2 <= width:  # the least value of the next `span` places
        value = np.minimum(value[:-span], value[span:])
        span *= 2
    if width > span:
        value = np.minimum(value[: span - width], value[width - span :])
    anchor = (value & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.flatnonzero(np.diff(offsets) >= length)
    steps = np.zeros(len(anchor) + 1, np.int8)
    np.add.at(steps, offsets[whole], 1)
    np.add.at(steps, offsets[whole + 1] - length + 1, -1)
    inside = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    new = np.ones(len(anchor) + 1, bool)
    new[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    first, last = np.flatnonzero(new[:-1] & inside), np.flatnonzero(new[1:] & inside)
    return first, last, anchor[first]


def _batch(core: np.ndarray, hull: np.ndarray, *rest: np.ndarray) -> pa.RecordBatch:
    small = [pa.array(x.astype(np.int32)) for x in rest[1:]]
    columns = [pa.array(core.view(np.int64)), pa.array(hull.view(np.int64)), pa.array(rest[0]), *small]
    return pa.RecordBatch.from_arrays(columns, ["core", "hull", "doc", "start", "count", "anchor"])


def with_lists(texts: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """The texts whose doc is in a stored table, with its columns. If the lists
    in `column` are too long to broadcast, just these texts are shuffled."""
    lists = broadcast_if_small(table, LIST_ELEMENTS, column)
    return texts.join(broadcast_if_small(table.select("doc")), "doc", "left_semi").join(lists, "doc")


def _first_groups(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE):
            data, offsets = text_bytes(batch.column("text"))
            first, last, anchor = anchored_groups(data, offsets, length)
            text, eights = np.searchsorted(offsets, first, "right") - 1, _eights(data)
            core = _hashes(eights, anchor, ANCHOR)
            doc, begin = batch.column("doc").to_numpy()[text], offsets[text]
            yield _batch(core, _hulls(eights, first, last, length), doc, first - begin, last - first + 1, anchor - begin)

    return texts.mapInArrow(cut, _GROUP)


def _smaller_groups(texts: DataFrame, groups: DataFrame, width: int, length: int) -> DataFrame:
    """The groups cut where their distance from the anchor is a multiple of width."""
    core_length = (length - width) // 8 * 8 if width > 1 else length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE):
            data, offsets = text_bytes(batch.column("text"))
            groups = batch.column("groups")
            text = np.repeat(np.arange(batch.num_rows), groups.value_lengths().to_numpy())
            start, count, anchor = (x.to_numpy().astype(np.int64) + offsets[text] for x in groups.flatten().flatten())
            count -= offsets[text]
            block = (start - anchor) // width
            blocks = (start + count - 1 - anchor) // width - block + 1
            step = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            text, anchor, end = (np.repeat(x, blocks) for x in (text, anchor, start + count))
            at = (np.repeat(block, blocks) + step) * width + anchor
            first = np.maximum(at, np.repeat(start, blocks))
            last = np.minimum(at + width, end) - 1
            eights = _eights(data)
            core = _hashes(eights, at + width if width > 1 else at, core_length)
            hull = _hulls(eights, first, last, length) if width > 1 else core
            doc, begin = batch.column("doc").to_numpy()[text], offsets[text]
            yield _batch(mix(core + (at - anchor).astype(np.uint64)), hull, doc, first - begin, last - first + 1, anchor - begin)

    each = groups.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "anchor")).alias("groups"))
    each = stored(each, "open-groups")
    # Copies of a row have the same text, so one of them stands for all.
    return with_lists(texts, each, "groups").select("doc", "text", "groups").mapInArrow(cut, _GROUP)


def compare_neighbours(groups: DataFrame) -> DataFrame:
    """Sort groups by core and hull, and keep those with an equal neighbour:
    `same` if the hull occurs again, `near` if the core occurs with another hull."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: pa.RecordBatch | None = None
        before = np.zeros(2, bool)  # whether the held row equals the one before it: hull, core only
        begun = False

        def marked(rows: pa.RecordBatch, same: np.ndarray, near: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
            kept = pa.array(same | near | (edge > 0))
            added = [pa.array(same), pa.array(near), pa.array(edge), pa.array(np.full(len(same), part, np.int32))]
            return pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, "same", "near", "edge", "part"]).filter(kept)

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            core, hull = rows.column("core").to_numpy(), rows.column("hull").to_numpy()
            equal = core[1:] == core[:-1]
            same = equal & (hull[1:] == hull[:-1])
            near = equal & ~same
            count = len(equal)
            edge = np.zeros(count, np.int32)
            if count:
                if not begun:
                    edge[0] = 1
                begun = True
                up = [np.concatenate([[b], x[:-1]]) for b, x in zip(before, (same, near))]
                yield marked(rows.slice(0, count), same | up[0], near | up[1], edge)
                before = np.array([same[-1], near[-1]])
            held = rows.slice(count)
        if held is not None:
            yield marked(held, before[:1], before[1:], np.array([2 if begun else 3], np.int32))

    order = ["core", "hull", "doc", "start"]
    ranged = groups.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranged.mapInArrow(compare, _COMPARED), "compared-groups")
    # The first and the last row of each partition have neighbours elsewhere.
    edges = [row.asDict() for row in found.filter("edge > 0").orderBy("part", "edge").collect()]
    for one, other in zip(edges, edges[1:]):
        if one["part"] != other["part"] and one["core"] == other["core"]:
            mark = "same" if one["hull"] == other["hull"] else "near"
            one[mark] = other[mark] = True
    edges = [x for x in edges if x["same"] or x["near"]]
    return found.filter("edge = 0").union(groups.sparkSession.createDataFrame(edges, found.schema))


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of bytes that repeated strings cover: doc and arrays `starts` and
    `ends`, from rows of (doc, text) where equal docs have equal texts."""
    groups, covered = _first_groups(texts, length), None
    for width in (*WIDTHS, None):
        compared = compare_neighbours(groups)
        same = compared.filter("same").select("doc", "start", "count")
        covered = same if covered is None else covered.union(same)
        if width:
            groups = _smaller_groups(texts, compared.filter("near"), width, length)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for spans in batch.column("spans"):
                start, count = (x.to_numpy() for x in spans.values.flatten())
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate((start + count - 1 + length)[order])
                new = np.ones(len(start), bool)
                new[1:] = start[1:] > end[:-1]
                starts.append(start[new])
                ends.append(end[np.append(new[1:], True)])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(starts, kind), pa.array(ends, kind)], ["doc", "starts", "ends"])

    each = covered.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    return each.mapInArrow(merge, "doc long, starts array<int>, ends array<int>")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (removed runs),
    kept_sha256 and kept, the remaining bytes in a row.

    A byte is removed if a string of `length` bytes (a multiple of 8) covers it
    that also starts anywhere else in the corpus, in the same document too.
    All strings are judged on the texts as they came, so nothing of a text
    that occurs twice stays. Null texts are empty. `kept` may cut a character.
    """
    text = text_column()
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", text).alias("doc"), text.alias("text"))
    runs = stored(repeated_runs(texts.select("doc", "text"), length), "repeated-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE):
            rows = []
            every = zip(*(batch.column(x).to_pylist() for x in ("text", "starts", "ends")))
            for text, starts, ends in every:
                data = text.encode()
                bounds = [0, *(x for pair in zip(starts or [], ends or []) for x in pair), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                rows.append((len(data), len(data) - len(kept), len(starts or []), hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    held = broadcast_if_small(runs.select("doc"))
    whole = texts.join(held, "doc", "left_anti").selectExpr("doc_id", "text", "null as starts", "null as ends")
    found = with_lists(texts, runs, "starts").select("doc_id", "text", "starts", "ends").union(whole)
    return found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated strings from all documents of a corpus folder and report
    what is left of each."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")
