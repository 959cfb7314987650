"""Token ids of a corpus in bit-packed binary files.

Every id takes the fewest bits that hold the vocabulary. A file is, all
little-endian:

    "PACKEDID", bits, documents, ids, blocks     8 bytes, then four uint64
    document ids                                 int64 each
    ids up to each document's end                uint64 each
    offset of each block from the file's start   uint64 each
    blocks of BLOCK ids                          BLOCK * bits / 8 bytes each

Blocks unpack with a few numpy steps, and any document can be read without
the rest of its file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.corpus import read_table, stored, text_column, text_slices
from apportion.llm.tokens import encoder, tokenizer_file
from apportion.session import scratch_root

MAGIC = b"PACKEDID"
# Ids per block, a multiple of 64, so that each block fills whole 64-bit words.
BLOCK = 4096
# Ids after which a task begins a new file.
FILE_IDS = 16_000_000
END_ID = 0
_NULL_ID = -(1 << 63)


def _lanes(bits: int) -> Iterator[tuple[int, int, int]]:
    """For each of 64 ids in a row: its word, its shift there, and the bits
    that spill into the next word."""
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        yield word, shift, max(0, shift + bits - 64)


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """Ids in 64-bit words; the number of ids is a multiple of 64."""
    rows = ids.astype(np.uint64).reshape(-1, 64)
    words = np.zeros((len(rows), bits), "<u8")
    for lane, (word, shift, spilled) in enumerate(_lanes(bits)):
        words[:, word] |= rows[:, lane] << np.uint64(shift)
        if spilled:
            words[:, word + 1] |= rows[:, lane] >> np.uint64(bits - spilled)
    return words.reshape(-1)


def unpack(words: np.ndarray, bits: int) -> np.ndarray:
    """The ids of pack() as uint32."""
    rows = words.reshape(-1, bits)
    ids = np.empty((len(rows), 64), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for lane, (word, shift, spilled) in enumerate(_lanes(bits)):
        value = rows[:, word] >> np.uint64(shift)
        if spilled:
            value = value | rows[:, word + 1] << np.uint64(bits - spilled)
        ids[:, lane] = value & mask
    return ids.reshape(-1)


def write_file(path: str, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, bits: int) -> None:
    """Write one file; ids are those of all documents in a row."""
    blocks = -(-len(ids) // BLOCK)
    head = 8 + 4 * 8 + 16 * len(doc_ids) + 8 * blocks
    files, name = FileSystem.from_uri(path)
    with files.open_output_stream(name) as out:
        out.write(MAGIC + np.array([bits, len(doc_ids), len(ids), blocks], "<u8").tobytes())
        out.write(doc_ids.astype("<i8").tobytes())
        out.write(np.cumsum(lengths).astype("<u8").tobytes())
        out.write((head + np.arange(blocks, dtype=np.uint64) * np.uint64(BLOCK * bits // 8)).astype("<u8").tobytes())
        for start in range(0, len(ids), 256 * BLOCK):
            part = ids[start : start + 256 * BLOCK]
            out.write(pack(np.pad(part, (0, -len(part) % BLOCK)), bits).tobytes())


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str) -> None:
        files, name = FileSystem.from_uri(path)
        self._file = files.open_input_file(name)
        head = self._file.read_at(40, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{path} is not a packed token file")
        self.bits, documents, self.size, blocks = np.frombuffer(head, "<u8", offset=8).tolist()
        index = self._file.read_at(16 * documents + 8 * blocks, 40)
        self.doc_ids = np.frombuffer(index, "<i8", documents)
        self.ends = np.frombuffer(index, "<u8", documents, 8 * documents).astype(np.int64)
        self._blocks = np.frombuffer(index, "<u8", blocks, 16 * documents)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids start to end of the file, as uint32."""
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (end - 1) // BLOCK
        data = self._file.read_at((last - first + 1) * BLOCK * self.bits // 8, int(self._blocks[first]))
        return unpack(np.frombuffer(data, "<u8"), self.bits)[start - first * BLOCK : end - first * BLOCK]

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document."""
        return self.ids(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


class Written(NamedTuple):
    """A written file, and the ids in all files before it."""

    path: str
    start: int


def write_documents(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> list[Written]:
    """Encode all texts and write them to files in folder, in ascending doc_id
    order; every document ends with end_id.

    tokenizer is the content of a tokenizer file. Null texts are empty and
    null doc_ids come first. A retried task writes files of other names, and
    only the listed files count. An empty table gives no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer)
        bits = max(1, (codec.vocabulary - 1).bit_length())
        end = np.array([end_id], codec.dtype).tobytes()
        doc_ids: list[np.ndarray] = []
        encoded: list[bytes] = []
        held = files = 0

        def flush() -> pa.RecordBatch:
            nonlocal held, files
            part = TaskContext.get().partitionId()
            path = f"{folder}/ids-{part:06d}-{files:06d}-{uuid.uuid4().hex}.bin"
            lengths = np.array([len(x) for x in encoded]) // codec.dtype.itemsize
            ids = np.frombuffer(b"".join(encoded), codec.dtype)
            write_file(path, np.concatenate(doc_ids), lengths, ids, bits)
            row = pa.RecordBatch.from_pydict({"part": [part], "file": [files], "path": [path], "ids": [len(ids)]})
            files, held = files + 1, 0
            doc_ids.clear()
            encoded.clear()
            return row

        for batch in text_slices(batches):
            doc_ids.append(batch.column("doc_id").fill_null(_NULL_ID).to_numpy())
            encoded.extend(x + end for x in codec.encode(batch.column("text").to_pylist()))
            held += sum(map(len, encoded[-batch.num_rows :])) // codec.dtype.itemsize
            if held >= FILE_IDS:
                yield flush()
        if encoded:
            yield flush()

    spark = docs.sparkSession
    files, name = FileSystem.from_uri(folder)
    files.create_dir(name)
    texts = docs.select(F.col("doc_id").cast("long"), text_column().alias("text"))
    texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = stored(texts.mapInArrow(write, "part long, file long, path string, ids long"), "token-files")
    found, start = [], 0
    for row in written.orderBy("part", "file").collect():  # one row per file
        found.append(Written(row.path, start))
        start += row.ids
    return found


def read_documents(spark: SparkSession, files: list[Written]) -> DataFrame:
    """Per document in the files: doc_id, start (ids before it), n_tokens and
    ids_crc32, the checksum of its ids as unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(path)
                starts = np.concatenate([[0], file.ends[:-1]])
                for first in range(0, len(starts), 1000):
                    begin, ends = starts[first : first + 1000], file.ends[first : first + 1000]
                    ids = memoryview(file.ids(int(begin[0]), int(ends[-1])).astype("<u4"))
                    cuts = zip((begin - begin[0]).tolist(), (ends - begin[0]).tolist())
                    doc_ids = file.doc_ids[first : first + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids, mask=doc_ids == _NULL_ID),
                            pa.array(begin + before),
                            pa.array(ends - begin),
                            pa.array([zlib.crc32(ids[a:b]) for a, b in cuts], pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    listed = spark.createDataFrame(files, "path string, start long").repartition(max(1, len(files)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents of a corpus folder as packed ids and read them back."""
    docs = read_table(spark, sf_dir, "documents")
    files = write_documents(docs, scratch_root(spark, "packed-ids"), tokenizer_file("byte_bpe_50k.json"))
    return read_documents(spark, files)
