"""Token ids of whole texts by a tokenizer file, with a cache of words.

Most of a text's words occurred before, so texts are cut into parts (a word
with the space before it, a comma, a full stop, a line end) and each distinct
part is encoded once per Python process. The cuts lie only where the splitting
rules of byte-level and word-end BPE tokenizers begin a new piece whatever
stands around, so the ids are those of the whole text. Texts with other
spacing or punctuation are cut at fewer places or encoded whole.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache
from pathlib import Path

import numpy as np

# Cached parts per process: about 200 bytes each.
CACHED_PARTS = 750_000
_SEPARATOR = " \x01"
_IN_A_ROW = 50
_OTHER_SPACE = re.compile(r"[^\S \n]")
_MARK_AFTER_MARK = re.compile(r"[,.](?<![^\W_].)")


def _parts(text: str) -> list[str] | None:
    """The text in parts that can be encoded one by one; None if it has none."""
    if "\x00" in text or "\x01" in text or "  " in text or "\n " in text or _OTHER_SPACE.search(text):
        return None
    text = text.replace(" ", "\x00 ")
    if "\n\n" not in text and "\n\x00" not in text and "\x00 \n" not in text and not _MARK_AFTER_MARK.search(text):
        text = text.replace(",", "\x00,").replace(".", "\x00.").replace("\n", "\x00\n\x00")
    return text.split("\x00")


def _gaps(ids: list[bytes | None]) -> Iterator[int]:
    """Where ids has None, without a Python step for the rest."""
    at = -1
    with suppress(ValueError):
        while True:
            at = ids.index(None, at + 1)
            yield at


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in folder (default: TOKENIZER_DIR).

    Tasks get the content, so only the driver needs the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts to little-endian unsigned 16- or 32-bit ids."""

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._known: dict[str, bytes] = {"": b""}
        keeps_spaces = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self._separator = _SEPARATOR if keeps_spaces else _SEPARATOR + " "
        self._separator_ids = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _fresh(self, parts: list[str]) -> dict[str, bytes]:
        """Encode parts, many in a row, with a separator after each."""
        # Right after a separator, 's and the like would not be one piece.
        alone = [x for x in parts if x.startswith("'")]
        if alone:
            rest = [x for x in parts if not x.startswith("'")]
            return dict(zip(alone, self._whole(alone))) | self._fresh(rest)
        if not parts:
            return {}
        rows = [self._separator.join([*parts[k : k + _IN_A_ROW], ""]) for k in range(0, len(parts), _IN_A_ROW)]
        found = self.tokenizer.encode_batch_fast(rows, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, self.dtype) for x in found])
        ends = np.flatnonzero(ids == self._separator_ids[-1]) + 1
        data, width, tail = ids.tobytes(), self.dtype.itemsize, len(self._separator_ids)
        starts = [0, *ends[:-1].tolist()]
        return {x: data[a * width : (b - tail) * width] for x, a, b in zip(parts, starts, ends.tolist(), strict=True)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of self.dtype."""
        # Millions of short-lived list items would set off useless collections.
        collecting = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            if collecting:
                gc.enable()

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [_parts(x) for x in texts]
        whole = iter(self._whole([x for x, parts in zip(texts, split) if parts is None]))
        known = self._known
        found = [None if parts is None else list(map(known.get, parts)) for parts in split]
        gaps = [(ids, k, parts[k]) for parts, ids in zip(split, found) if parts for k in _gaps(ids)]
        new = self._fresh(list({part for _, _, part in gaps}))
        for ids, k, part in gaps:
            ids[k] = new[part]
        if len(known) + len(new) <= CACHED_PARTS:
            known.update(new)
        return [next(whole) if ids is None else b"".join(ids) for ids in found]


@lru_cache(maxsize=2)
def encoder(content: str) -> Encoder:
    """One encoder per process and tokenizer, so its cache lasts over tasks."""
    return Encoder(content)
