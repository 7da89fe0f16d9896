"""Byte-level BPE ids of whole texts, as little-endian unsigned 32-bit integers.

The vocabulary file of the `tokenizers` library is read once by the driver and broadcast;
its size is that of the file. Between a character other than white space and a space the
split pattern always ends a token, so ids of space-separated units can be cached: most of
a text is then a dictionary lookup.
"""

from __future__ import annotations

import json
import re

import numpy as np

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Units whose ids a worker remembers before it starts afresh.
CACHED_UNITS = 100_000

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_loaded: dict[str, "ByteBPE"] = {}


def _byte_of_char() -> dict[str, int]:
    """The printable stand-ins that vocabulary files write for bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBPE:
    """Encoder for one vocabulary. Strings of its added tokens in a text become these tokens."""

    def __init__(self, vocabulary: str) -> None:
        import tiktoken

        file, byte = json.loads(vocabulary), _byte_of_char()
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in file["added_tokens"]}
        self.split = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})").split
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in file["model"]["vocab"].items() if token not in self.added}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.units: dict[str, bytes] = {}

    @classmethod
    def load(cls, vocabulary: str) -> "ByteBPE":
        """One encoder per Python process, kept between tasks."""
        if vocabulary not in _loaded:
            _loaded.clear()
            _loaded[vocabulary] = cls(vocabulary)
        return _loaded[vocabulary]

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        parts = self.split(text) if any(token in text for token in self.added) else [text]
        return b"".join(self.added.get(part) or self._plain(part) for part in parts)

    def _plain(self, text: str) -> bytes:
        if _SPACE_AFTER_SPACE.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        units = self.units
        if len(units) > CACHED_UNITS:
            units.clear()
        parts = [self._ids(first)]
        for unit in rest:
            ids = units.get(unit)
            if ids is None:
                ids = units[unit] = self._ids(" " + unit)
            parts.append(ids)
        return b"".join(parts)
