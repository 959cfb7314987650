"""Packing documents into training sequences with related neighbours.

Related documents come to the same shard from anywhere in the corpus: a
document's place is decided by a few of its token ids, drawn so that documents
draw the same id with a chance that grows with the BM25 weight they share. Each
shard is a range of these places and builds a BM25 index, whose document
frequencies are those of the whole corpus. A sequence starts with a seed
document; the index ranks the unused documents of the shard by how well they
match the seed, and they fill the rest of the window. The document that no
longer fits is cut, and its remainder seeds the next sequence, so only a
shard's last sequence needs padding. Windows that one long document fills on its own never leave the task
that encoded it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.corpus import read_table, stored, text_column, text_slices
from apportion.llm.tokens import encoder, tokenizer_file
from apportion.llm.words import mix

WINDOW = 4096
END_ID = 2
# Documents of one shard, on average.
SHARD_DOCUMENTS = 1000
_K1, _B = 1.2, 0.75
# Documents per shard whose places tell where shards begin.
SAMPLED = 50
# Bits of a place that each drawn token id takes; the rest tells copies apart.
_DRAWN_BITS = (20, 16, 12)
# Ids held by more than this share of a shard have a full row of weights in its
# index, which is faster to add up than single entries.
_FULL_ROW = 0.125

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Frequencies(NamedTuple):
    """What BM25 weights take from the whole corpus."""

    documents: int
    mean_length: float
    holding: np.ndarray  # how many documents hold each token id


def occurrences(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token id of each document once, by id: id, document, times."""
    count = len(documents)
    pairs = np.concatenate(documents).astype(np.int64) * count + np.repeat(np.arange(count), [len(x) for x in documents])
    pairs.sort()
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return *np.divmod(pairs[first], count), np.diff(first, append=len(pairs))


def weigh(documents: list[np.ndarray], corpus: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token id of each document once, by id: id, document, BM25 weight."""
    term, document, times = occurrences(documents)
    holding = corpus.holding[term]
    rarity = np.log1p((corpus.documents - holding + 0.5) / (holding + 0.5))
    norm = _K1 * (1 - _B + _B * np.array([len(x) for x in documents]) / corpus.mean_length)
    return term, document, rarity * times * (_K1 + 1) / (times + norm[document])


def places(documents: list[np.ndarray], identity: np.ndarray, corpus: Frequencies) -> np.ndarray:
    """A number per document that is near those of related documents. Equal
    documents differ in the last bits, by identity."""
    term, document, weight = weigh(documents, corpus)
    drawn = mix(term.astype(np.uint64) + np.uint64(1))
    # The id whose time comes first is drawn; heavy ids tend to be early.
    time = -np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
    drawn = mix(drawn)
    place = np.zeros(len(documents), np.uint64)
    for bits in _DRAWN_BITS:
        earliest = np.full(len(documents), np.inf)
        np.minimum.at(earliest, document, time)
        won = np.flatnonzero((time == earliest[document]) & np.isfinite(time))
        code = np.zeros(len(documents), np.uint64)
        code[document[won]] = drawn[won] >> np.uint64(64 - bits)
        place = (place << np.uint64(bits)) | code
        time[won] = np.inf
    rest = 64 - sum(_DRAWN_BITS)
    return (place << np.uint64(rest)) | (mix(identity.astype(np.uint64)) >> np.uint64(64 - rest))


class LexicalIndex:
    """A BM25 index of documents given as arrays of token ids."""

    def __init__(self, documents: list[np.ndarray], corpus: Frequencies) -> None:
        count = len(documents)
        term, self.document, self.weight = weigh(documents, corpus)
        new = np.diff(term, prepend=-1) > 0
        self.first = np.append(np.flatnonzero(new), len(term))
        where, found = np.cumsum(new) - 1, np.diff(self.first)
        full = found > _FULL_ROW * count
        self.row = np.where(full, np.cumsum(full) - 1, -1)
        self.rows = np.zeros((int(full.sum()), count))
        common = full[where]
        self.rows[self.row[where[common]], self.document[common]] = self.weight[common]
        order = np.argsort(self.document.astype(np.uint32), kind="stable")
        self.terms = np.split(where[order], np.cumsum(np.bincount(self.document, minlength=count))[:-1])
        self.size = count

    def scores(self, document: int) -> np.ndarray:
        """How well each document matches the words of the given one."""
        terms = self.terms[document]
        row = self.row[terms]
        single = terms[row < 0]
        start, end = self.first[single], self.first[single + 1]
        size = end - start
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        return np.bincount(self.document[at], self.weight[at], self.size) + self.rows[row[row >= 0]].sum(axis=0)


def fill_windows(documents: list[np.ndarray], corpus: Frequencies, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, from, to, sequence, offset) that hold every id of the
    documents once. All sequences but the last are full."""
    index = LexicalIndex(documents, corpus)
    lengths = np.array([len(x) for x in documents])
    unused = np.ones(len(documents), bool)
    sequence, seed, done = 0, 0, 0
    while True:
        unused[seed] = False
        room = window - (lengths[seed] - done)
        yield seed, done, int(lengths[seed]), sequence, 0
        left = np.flatnonzero(unused)
        if not len(left):
            return
        ranked = left[np.argsort(-index.scores(seed)[left], kind="stable")]
        seed, done = int(ranked[0]), 0
        for k in ranked.tolist():
            if lengths[k] <= room:
                yield k, 0, int(lengths[k]), sequence, int(window - room)
                unused[k] = False
                room -= lengths[k]
                if not room:
                    break
        left = ranked[unused[ranked]]
        if not len(left):
            return
        seed = int(left[0])
        if room:  # longer than the room, as all that are left
            yield seed, 0, int(room), sequence, int(window - room)
            done = int(room)
        sequence += 1


def count_frequencies(encoded: DataFrame, dtype: str, ids: int) -> Frequencies:
    """Frequencies over all rows of (rest), the bytes of token ids below `ids`.
    Rows without ids don't count as documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(ids, np.int64), 0, 0
        for batch in text_slices(batches, "rest"):
            rests = [np.frombuffer(x, dtype) for x in batch.column("rest").to_pylist()]
            holding += np.bincount(occurrences(rests)[0], minlength=ids)
            documents += sum(len(x) > 0 for x in rests)
            length += sum(map(len, rests))
        held = np.flatnonzero(holding)
        # Two more rows have the number of documents and of their ids.
        yield pa.RecordBatch.from_pydict({"id": np.append(held, [-1, -2]), "times": np.append(holding[held], [documents, length])})

    counted = encoded.select("rest").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))
    times = {row.id: row.times for row in counted.collect()}  # one row per token id at most
    documents, length = times.pop(-1, 0), times.pop(-2, 0)
    holding = np.zeros(ids, np.int64)
    holding[list(times)] = list(times.values())
    return Frequencies(documents, length / max(1, documents), holding)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, window: int = WINDOW) -> DataFrame:
    """Pack all documents into sequences of at most `window` ids.

    tokenizer is the content of a tokenizer file; every document's ids end with
    end_id. Returns one row per piece: doc_id, start (the document's ids before
    it), length, ids_crc32, doc_tokens, sequence_id and offset (its place in
    the sequence). Null texts are empty documents of one id. Repeated rows are
    packed as often as they occur; an empty table gives no pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer)
        end = np.array([end_id], codec.dtype).tobytes()
        for batch in text_slices(batches):
            encoded = [np.frombuffer(x + end, codec.dtype) for x in codec.encode(batch.column("text").to_pylist())]
            whole = [len(x) // window * window for x in encoded]
            sums = [[zlib.crc32(x[k : k + window].astype("<u4")) for k in range(0, n, window)] for x, n in zip(encoded, whole)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in encoded], pa.int64()),
                    pa.array(sums, pa.list_(pa.int64())),
                    pa.array([x[n:].tobytes() for x, n in zip(encoded, whole)], pa.binary()),
                ],
                ["doc_id", "doc_tokens", "whole", "rest"],
            )

    def placed(batch: pa.RecordBatch) -> np.ndarray:
        rests = [np.frombuffer(x, dtype) for x in batch.column("rest").to_pylist()]
        return places(rests, batch.column("doc_id").fill_null(-1).to_numpy(), corpus.value)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "rest"):
            yield pa.RecordBatch.from_arrays([pa.array(placed(batch).view(np.int64))], ["place"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "rest"):
            yield batch.append_column("shard", pa.array(np.searchsorted(begins.value, placed(batch), "right")))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "doc_tokens"], ignore_index=True)
        rests = shard["rest"][shard["rest"].str.len() > 0]
        rows = []
        sequence = 0
        if len(rests):
            ids = [np.frombuffer(x, dtype) for x in rests]
            for k, start, end, sequence, offset in fill_windows(ids, corpus.value, window):
                row = rests.index[k]
                rows.append((row, len(shard["whole"][row]) * window + start, end - start, zlib.crc32(ids[k][start:end].astype("<u4")), sequence, offset))
            sequence += 1
        for row, sums in enumerate(shard["whole"]):
            for k, checksum in enumerate(sums):
                rows.append((row, k * window, window, checksum, sequence, 0))
                sequence += 1
        out = pd.DataFrame(rows, columns=["row", "start", "length", "ids_crc32", "sequence_id", "offset"])
        out["sequence_id"] += int(shard["shard"][0]) << 32
        return shard[["doc_id", "doc_tokens"]].iloc[out["row"]].reset_index(drop=True).join(out)[
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        ]

    texts = docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    kind = "doc_id long, doc_tokens long, whole array<long>, rest binary"
    encoded = stored(texts.mapInArrow(encode, kind), "encoded-documents")
    ids = max(encoder(tokenizer).vocabulary, end_id + 1)
    dtype = encoder(tokenizer).dtype.str
    context = docs.sparkSession.sparkContext
    corpus = context.broadcast(count_frequencies(encoded, dtype, ids))
    shards = encoded.count() // SHARD_DOCUMENTS + 1
    some = encoded.filter(F.pmod(F.xxhash64("doc_id", "rest"), F.lit(max(1, SHARD_DOCUMENTS // SAMPLED))) == 0)
    sampled = np.sort(some.select("doc_id", "rest").mapInArrow(sample, "place long").toArrow().column(0).to_numpy().view(np.uint64))
    begins = context.broadcast(sampled[np.arange(1, shards) * len(sampled) // shards] if len(sampled) else sampled)
    return encoded.mapInArrow(deal, f"{kind}, shard long").groupBy("shard").applyInPandas(pack, PIECES)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents of a corpus folder."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
