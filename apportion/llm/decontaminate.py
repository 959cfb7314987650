"""Finding benchmark items inside documents, edited copies included.

Every run of three words of a benchmark item is a seed. Seeds found in a
document name the places where an item may stand, and a Smith-Waterman alignment
of the item's words with the words around each place scores how much of the item
is really there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.corpus import read_table, text_column, text_slices
from apportion.llm.words import Words, shingles, split_words

SEED_WORDS = 3
# Share of the best possible alignment score from which an item counts as found.
LEAST_SCORE = 0.6
# Benchmark items that are searched for in one pass over the corpus.
ITEMS_PER_PASS = 20_000

_MATCH, _OTHER = 2, -1
# Cells of one alignment row that are worked on together.
_CELLS = 1 << 18


class _Items:
    """The items of one pass: their words and word runs."""

    def __init__(self, items: pa.Table) -> None:
        self.ids = items.column("item_id").to_numpy()
        texts = items.column("text").combine_chunks()
        self.words = split_words(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
        self.lengths = np.diff(self.words.first)
        runs, begin = shingles(self.words, SEED_WORDS)
        item = np.repeat(np.arange(len(self.ids)), np.diff(begin))
        place = np.arange(len(runs)) - begin[item]
        real = self.lengths[item] >= SEED_WORDS
        self.runs, self.item, self.place = runs[real], item[real], place[real]


def _lookup(runs: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs holds one of the sorted distinct values wanted, and which."""
    if not len(wanted):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    maybe = np.zeros(1 << 22, bool)
    maybe[wanted >> np.uint64(42)] = True
    at = np.flatnonzero(maybe[runs >> np.uint64(42)])
    which = np.minimum(np.searchsorted(wanted, runs[at]), len(wanted) - 1)
    same = wanted[which] == runs[at]
    return at[same], which[same]


def align(item: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of rows of item words against rows of window
    words, with one point less per skipped word. Zero words match nothing."""
    column = np.arange(window.shape[1], dtype=np.int32)
    row = np.zeros(window.shape, np.int32)
    best = np.zeros(len(window), np.int32)
    for k in range(item.shape[1]):
        word = item[:, k : k + 1]
        step = np.where((window == word) & (word != 0), np.int32(_MATCH), np.int32(_OTHER))
        step[:, 1:] += row[:, :-1]
        row = np.maximum(np.maximum(step, row - 1), 0)
        row = np.maximum.accumulate(row + column, axis=1) - column
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _gather(words: np.ndarray, start: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """Rows words[start:end], filled up with zeros to the width."""
    at = start[:, None] + np.arange(width)
    inside = at < end[:, None]
    return np.where(inside, words[np.where(inside, at, 0)], np.uint64(0))


def _spread(length: np.ndarray) -> np.ndarray:
    """How far apart seeds may place an item of that length and share one alignment."""
    return length // 8 + 1


def _scores(words: Words, text: np.ndarray, at: np.ndarray, items: _Items, item: np.ndarray, place: np.ndarray, least: float) -> np.ndarray:
    """The alignment score of each hit, as a share of the best possible one.

    The words around a hit reach as far as a score of `least` permits foreign
    words between those of the item."""
    length = items.lengths[item]
    slack = np.ceil(_MATCH * (1 - least) * length).astype(np.int64) + _spread(length)
    start = np.maximum(at - place - slack, words.first[text])
    end = np.minimum(at - place + length + slack, words.first[text + 1])
    scores = np.zeros(len(item))
    order = np.argsort(length, kind="stable")
    done = 0
    while done < len(order):
        fits = max(1, _CELLS // int((length + 2 * slack)[order[done]]))
        part = order[done : done + fits]
        part = part[length[part] <= 2 * length[part[0]]]
        begin = items.words.first[item[part]]
        rows = _gather(items.words.hashes, begin, begin + length[part], int(length[part].max()))
        window = _gather(words.hashes, start[part], end[part], int((end - start)[part].max()))
        scores[part] = align(rows, window) / (_MATCH * length[part])
        done += len(part)
    return scores


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id,
    score (1 for a whole unedited copy).

    Items are searched for in passes of bounded size, each against every
    document. Items with fewer than three words and null texts match nothing;
    repeated rows give repeated pairs. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("item_id is not null and text is not null").distinct()
    passes = items.count() // ITEMS_PER_PASS + 1
    items = items.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    found = None
    for k in range(passes):
        part = _find(texts, _Items(items.filter(F.col("pass") == k).drop("pass").toArrow()), least)
        found = part if found is None else found.union(part)
    return found


def _find(texts: DataFrame, items: _Items, least: float) -> DataFrame:
    seeds = np.argsort(items.runs, kind="stable")
    wanted, first = np.unique(items.runs[seeds], return_index=True)
    bounds = np.append(first, len(seeds))
    shared = texts.sparkSession.sparkContext.broadcast((items, seeds, wanted, bounds))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, seeds, wanted, bounds = shared.value
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            runs, begin = shingles(words, SEED_WORDS)
            hit, which = _lookup(runs, wanted)
            text = np.searchsorted(begin, hit, "right") - 1
            at = words.first[text] + hit - begin[text]
            # A run may be the seed of several items.
            times = bounds[which + 1] - bounds[which]
            offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            seed = seeds[np.repeat(bounds[which], times) + offset]
            text, at = np.repeat(text, times), np.repeat(at, times)
            item, place = items.item[seed], items.place[seed]
            # Seeds that place an item at about the same words need one alignment.
            near = (at - place) // _spread(items.lengths[item])
            one = np.unique(np.stack([text, item, near]), axis=1, return_index=True)[1] if len(text) else text
            text, at, item, place = text[one], at[one], item[one], place[one]
            scores = _scores(words, text, at, items, item, place, least)
            order = np.lexsort((-scores, item, text))
            order = order[scores[order] >= least]
            best = np.ones(len(order), bool)
            best[1:] = (text[order[1:]] != text[order[:-1]]) | (item[order[1:]] != item[order[:-1]])
            order = order[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text[order])), pa.array(items.ids[item[order]]), pa.array(scores[order])],
                ["doc_id", "item_id", "score"],
            )

    return texts.mapInArrow(search, "doc_id long, item_id long, score double")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items held by any document of a corpus folder."""
    return find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
