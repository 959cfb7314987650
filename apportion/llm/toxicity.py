"""Toxicity scores from two Kneser-Ney models of words.

One model is trained on toxic texts, the other on ordinary ones. Each spells a
word byte by byte and ends with the whole word, so inflected and compound forms
of an insult share the counts of their common beginning, while words that only
begin alike are told apart. Where a class has seen too little, its model
backs off to the counts both classes share, and the two agree there. A text's
score compares the length-normalised log-likelihoods of the models, over the
whole text and over its most toxic passage, so one insult in a long text
still counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.corpus import broadcast_if_small, read_table, text_column, text_slices
from apportion.llm.words import Words, mix, split_words

# Bytes of a word that the models spell before they take the rest of it at once.
SPELLED = 7
# Words of a passage.
PASSAGE = 8
# Labelled texts, at most about so many, that fit the three weights of the score.
CALIBRATION_TEXTS = 20_000
TOXIC_FROM = 0.3
# Score from which a corpus is better off without a document.
REJECTED_FROM = 0.5

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Spelling(NamedTuple):
    """Counts of word beginnings and whole words. times and types have one row
    each for toxic and ordinary texts: how often each occurs, and how many
    different ones follow it."""

    keys: np.ndarray  # in ascending order
    times: np.ndarray
    types: np.ndarray
    discounts: np.ndarray  # for what was seen once, twice and more often


class Scorer(NamedTuple):
    spelling: Spelling
    weights: np.ndarray


def _keys(start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    return mix(start + np.asarray(size, np.uint64) * _STEP)


def count_words(labelled: DataFrame) -> Spelling:
    """Train the models on all rows of (text, toxic). A text counts once for
    each different word it holds, so one text can't make a word look toxic.

    The counts grow with the vocabulary of the labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            once = np.unique(mix(words.hashes ^ mix(text.astype(np.uint64) + _STEP)), return_index=True)[1]
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[text[once]] == 1
            found, at, which = np.unique(words.hashes[once], return_index=True, return_inverse=True)
            both = [np.bincount(which[toxic == x], minlength=len(found)) for x in (True, False)]
            columns = [found.view(np.int64), words.heads[once][at].view(np.int64), *both]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "head", "toxic", "ordinary"])

    words = labelled.select("text", "toxic").mapInArrow(count, "word long, head long, toxic long, ordinary long")
    words = words.groupBy("word", "head").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, before = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            size = batch.column(2).to_numpy().astype(np.uint64)
            counts = [batch.column(i).to_numpy() for i in (3, 4)]
            none = np.zeros(len(start), np.int64)
            # The whole count below no beginning at all is the number of words.
            top = np.where(size == 1, 1, 0)
            columns = [
                np.concatenate([_keys(start, size), _keys(before, size - np.uint64(1))]).view(np.int64),
                *(np.concatenate([x, x * top]) for x in counts),
                *(np.concatenate([none, (x > 0).astype(np.int64)]) for x in counts),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "t", "o", "t_types", "o_types"])

    # Beginnings of every size that a word has, then the word itself if it is longer.
    whole = SPELLED + 1
    sizes = F.explode(F.sequence(F.lit(1), F.lit(whole))).alias("size")
    steps = words.select("*", sizes).filter("size = 1 or shiftrightunsigned(head, 8 * (8 - size)) % 256 != 0")
    start = F.when(F.col("size") == whole, F.col("word")).otherwise(F.expr("shiftrightunsigned(head, 8 * (8 - size))"))
    before = F.when(F.col("size") == 1, F.lit(0).cast("long")).otherwise(F.expr("shiftrightunsigned(head, 8 * (9 - size))"))
    starts = steps.groupBy(start.alias("start"), before.alias("before"), "size")
    starts = starts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    linked = starts.mapInArrow(link, "key long, t long, o long, t_types long, o_types long").groupBy("key")
    table = linked.agg(*[F.sum(x).alias(x) for x in ("t", "o", "t_types", "o_types")]).toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    # One more column of zeros stands for everything that was never seen.
    counts = np.zeros((4, len(keys) + 1), np.float32)
    for row, name in zip(counts, ("t", "o", "t_types", "o_types")):
        row[:-1] = table.column(name).to_numpy()[order]
    # Discounts by the usual estimate from how many occur 1 to 4 times.
    seen = np.bincount(np.minimum(counts[:2].sum(axis=0), 5).astype(int), minlength=6) + 1.0
    rate = seen[1] / (seen[1] + 2 * seen[2])
    discounts = np.clip([k - (k + 1) * rate * seen[k + 1] / seen[k] for k in (1, 2, 3)], 0.1, [0.95, 1.9, 2.8])
    return Spelling(keys[order], counts[:2], counts[2:], discounts.astype(np.float32))


def word_ratios(words: Words, model: Spelling) -> np.ndarray:
    """Log-likelihood of each word in the toxic model, less that in the ordinary
    one."""
    found, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    heads = words.heads[first]
    total = np.zeros(len(found), np.float32)
    discount = np.concatenate([[0], model.discounts]).astype(np.float32)

    def places(start: np.ndarray, size: int) -> np.ndarray:
        keys = _keys(start, size)
        at = np.searchsorted(model.keys, keys)
        known = at < len(model.keys)
        known[known] = model.keys[at[known]] == keys[known]
        return np.where(known, at, len(model.keys))

    before = places(np.zeros(len(found), np.uint64), 0)
    for size in range(1, SPELLED + 2):
        beginning = heads >> np.uint64(8 * (8 - size))
        going = np.ones(len(found), bool) if size == 1 else beginning & np.uint64(255) != 0
        at = places(beginning if size <= SPELLED else found, size)
        if size > SPELLED:
            # Of a word seen in one text or none, only the beginning tells anything.
            going &= model.times[:, at].sum(axis=0) > 1

        def chance(times: np.ndarray, types: np.ndarray, backoff: np.ndarray | float) -> np.ndarray:
            n, context, kinds = times[at], times[before], types[before]
            taken = discount[np.minimum(n, 3).astype(int)]
            given = np.minimum(discount[3] * kinds, context) + 0.5
            return (n - taken + given * backoff) / (context + 0.5)

        shared = chance(model.times.sum(axis=0), model.types.max(axis=0), 1 / 256)
        toxic, ordinary = (chance(model.times[i], model.types[i], shared) for i in (0, 1))
        total += np.where(going, np.log(toxic / ordinary), 0)
        before = at
    return total[which]


def text_features(words: Words, model: Spelling) -> np.ndarray:
    """Per text: 1, the mean log ratio of its most toxic passage, the mean over
    the whole text, and the log of its length. Texts without words have zeros."""
    ratios = np.concatenate([word_ratios(words, model), np.zeros(PASSAGE, np.float32)])
    first, counts = words.first, np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    # Passages that reach past the end of a text end there.
    sums = np.concatenate([[0.0], np.cumsum(ratios, dtype=np.float64)])
    start = np.arange(len(text))
    passage = (sums[np.minimum(start + PASSAGE, first[text + 1])] - sums[start]) / PASSAGE
    most = np.zeros(len(counts))
    np.maximum.at(most, text, passage)
    mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(counts, 1)
    return np.stack([np.ones(len(counts)), most, mean, np.log1p(counts)], axis=1)


def _features(texts: DataFrame, model: Spelling) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features = text_features(split_words(batch.column("text")), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, features.T)], ["toxic", "a", "b", "c", "d"])

    return texts.select("toxic", "text").mapInArrow(measure, "toxic int, a double, b double, c double, d double")


def _fit(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a slight pull to zero."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - chance) - 0.01 * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.01 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def train(docs: DataFrame, labels: DataFrame) -> Scorer:
    """Train on labelled documents: labels has doc_id and toxic (0 or 1).

    A quarter of the labelled texts, but at most about CALIBRATION_TEXTS, weigh
    the models' verdicts; all others feed the two models. Null labels are left
    out; without any label, or any document, every text scores 0.5.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = labels.dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", text_column().alias("text")).join(broadcast_if_small(known), "doc_id")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    weighing = int(min(0.25, CALIBRATION_TEXTS / max(1, known.count())) * (1 << 20))
    model = count_words(texts.filter(draw >= weighing))
    rows = _features(texts.filter(draw < weighing), model).toArrow()
    features = np.stack([rows.column(x).to_numpy() for x in "abcd"], axis=1)
    return Scorer(model, _fit(features, rows.column("toxic").to_numpy()))


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features = text_features(split_words(batch.column("text")), shared.value.spelling)
            chance = 1 / (1 + np.exp(-np.clip(features @ shared.value.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    return texts.mapInArrow(measure, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is set aside for judging the scores: a quarter, by a
    checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def score_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents after training on the labels that are not held out:
    doc_id, held_out, score, predicted."""
    scores = score(docs, train(docs, labels.filter(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents of a corpus folder."""
    return score_corpus(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
