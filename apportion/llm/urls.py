"""Allowing or blocking pages by glob rules on their URLs.

All rules form one automaton. A rule's pattern takes a run of bits in a row of
64-bit words, one per prefix of the pattern, and a bit is set while that prefix
matches what has been read. Reading a byte moves every bit on at once: shifted
by one and masked with the bits that this byte may enter (Shift-And), joined
with the bits that may stay because a wildcard follows. NumPy runs the automaton
over all URLs of a batch, byte by byte.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.corpus import read_table, text_bytes, text_slices

# Stands between host and path. No UTF-8 text holds this byte, so a wildcard of
# the host can't run into the path.
BOUNDARY = 0xFF

# Language sections of the crawled top-level domains.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


class Automaton(NamedTuple):
    start: np.ndarray  # the bits set before the first byte, one row of words
    enter: np.ndarray  # per byte, the bits it may set from the bit before
    stay: np.ndarray  # per byte, the bits it leaves set
    final: np.ndarray  # per rule, the number of its last bit


def compile_rules(rules: list[str]) -> Automaton:
    """The automaton of rules `<host><path>`, such as `example.org/en/`.

    A rule fits its host and all subdomains, and every path that begins with
    its path. `*` stands for any characters and `?` for one, in host or path.
    """
    many, one = ord("*"), ord("?")
    patterns = []
    for rule in rules:
        host, slash, path = rule.partition("/")
        patterns.append(b"*." + host.encode() + bytes([BOUNDARY]) + (slash + path).encode() + b"*")
    bits = sum(len(p) - p.count(b"*") + 1 for p in patterns)
    start = np.zeros(bits, bool)
    enter, stay = np.zeros((256, bits), bool), np.zeros((256, bits), bool)
    final, at = [], -1
    for pattern in patterns:
        at += 1
        start[at] = True
        for byte in pattern:
            if byte == many:
                stay[:BOUNDARY, at] = True
                continue
            at += 1
            if byte == one:
                # Any first byte of a character, then the rest of that character.
                enter[[*range(0x80), *range(0xC0, BOUNDARY)], at] = True
                stay[0x80:0xC0, at] = True
            else:
                enter[byte, at] = True
        final.append(at)

    def words(rows: np.ndarray) -> np.ndarray:
        padded = np.pad(rows, [(0, 0)] * (rows.ndim - 1) + [(0, -bits % 64)])
        return np.packbits(padded, axis=-1, bitorder="little").view("<u8")

    return Automaton(words(start), words(enter), words(stay), np.array(final, np.int64))


def matched_rules(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which rules fit each text (texts by rules). The texts are the bytes of
    data between offsets.

    A text is read until its end or until only last bits are set. Those never
    go out again, so the rest of a long URL can't change the outcome.
    """
    lengths = np.diff(offsets)
    state = np.tile(automaton.start, (len(lengths), 1))
    word, bit = automaton.final // 64, (automaton.final % 64).astype(np.uint64)
    last = np.zeros_like(automaton.start)
    np.bitwise_or.at(last, word, np.uint64(1) << bit)
    reading, position = np.flatnonzero(lengths), 0
    while len(reading):
        now = state[reading]
        moved = now << np.uint64(1)
        moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
        byte = data[offsets[reading] + position]
        now = (moved & automaton.enter[byte]) | (now & automaton.stay[byte])
        state[reading] = now
        position += 1
        reading = reading[(lengths[reading] > position) & (now & ~last).any(axis=1)]
    return (state[:, word] >> bit & np.uint64(1)).astype(bool)


def url_parts(pages: DataFrame) -> DataFrame:
    """page_id, host (ASCII letters in lower case) and path of every page. Both
    are empty where the URL is null or holds no `://`."""
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.substr(url, F.locate("://", url) + F.lit(3))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return pages.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, otherwise: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    rules are pairs of a verdict and `<host><path>` (compile_rules). The longest
    fitting rule decides, of equally long ones the first; where none fits, rule
    is null and the verdict is `otherwise`. Pages with equal URLs are judged
    alike, repeated rows stay, URLs of any length are read whole, and other
    columns are ignored.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule[1]))
    automaton = compile_rules([rule for _, rule in ranked])
    names = pa.array([*(rule for _, rule in ranked), None], pa.string())
    verdicts = pa.array([*(verdict for verdict, _ in ranked), otherwise], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(text_slices(batches, "host"), "path"):
            canonical, offsets = canonical_bytes(batch.column("host"), batch.column("path"))
            fits = matched_rules(automaton, canonical, offsets)
            chosen = pa.array(np.where(fits.any(axis=1), fits.argmax(axis=1) if fits.size else 0, len(ranked)))
            columns = [*batch.columns, names.take(chosen), verdicts.take(chosen)]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    parts = url_parts(pages)
    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def canonical_bytes(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """`.`, the host, the boundary and the path of each URL, in a row, and where
    each one starts."""
    host, host_at = text_bytes(hosts)
    path, path_at = text_bytes(paths)
    extra = 2 * np.arange(len(host_at))
    offsets = host_at + path_at + extra
    whole = np.full(offsets[-1], BOUNDARY, np.uint8)
    whole[offsets[:-1]] = ord(".")
    shift = (offsets[:-1] + 1 - host_at[:-1]).repeat(np.diff(host_at))
    whole[np.arange(len(host)) + shift] = host
    shift = (offsets[1:] - path_at[1:]).repeat(np.diff(path_at))
    whole[np.arange(len(path)) + shift] = path
    return whole, offsets


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages of a corpus folder with the verdict of the URL rules."""
    return judge_urls(read_table(spark, sf_dir, "pages"))
