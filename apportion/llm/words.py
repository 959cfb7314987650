"""Vectorised word and shingle hashes of Arrow text columns.

A word is a run of ASCII letters, digits and non-ASCII characters, in lower
case. All hashes are 64-bit and depend on the bytes alone, so they agree
between processes and machines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from apportion.llm.corpus import text_bytes

_IS_WORD = np.zeros(256, np.uint8)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
# Keeps the first n bytes of eight, little-endian.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of several texts in a row."""

    hashes: np.ndarray
    heads: np.ndarray  # the first eight bytes of each word, the first one highest
    first: np.ndarray  # index of each text's first word; one more entry than texts


def split_words(texts: pa.Array) -> Words:
    """Hash every word of the texts; null texts have none."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    end = pa.scalar("\n", pa.large_string())
    data, offsets = text_bytes(pc.binary_join_element_wise(lower, pa.scalar("", pa.large_string()), end))
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=np.uint8(0)))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    eight = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    chunk = eight[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]
    heads = chunk.astype("<u8").byteswap()
    hashes = mix(chunk + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    rest, done = np.flatnonzero(lengths > 8), 8
    while len(rest):
        chunk = eight[starts[rest] + done] & _FIRST_BYTES[np.minimum(lengths[rest] - done, 8)]
        hashes[rest] = mix(hashes[rest] * np.uint64(0x9E3779B97F4A7C15) + chunk)
        done += 8
        rest = rest[lengths[rest] > done]
    return Words(hashes, heads, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a text, and the index of each
    text's first run. A shorter text with words has one run: all its words."""
    h, first = words.hashes, words.first
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    where = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    left = np.repeat(np.minimum(counts, size), runs)
    out = np.zeros(len(where), np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(left > k, padded[where + k], np.uint64(k))
    return mix(out), begin
