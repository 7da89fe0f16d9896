"""Bags of word shingles, for many texts at once.

Texts come as Arrow arrays. All words of a chunk are hashed together from their bytes, so
no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Documents and bytes (more only for one long text) that are worked on at once.
CHUNK_DOCS, CHUNK_BYTES = 4000, 2 << 20
#: Bits of a shingle's hash; the rest of a 64-bit integer holds the text's number in its chunk.
HASH_BITS = 52
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), _BASE, dtype=np.uint64)]))


def whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after the other, and where each begins and the last ends; null is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    return body[ends[0] : ends[-1]], ends - ends[0]


def chunks(texts: pa.Array, most: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive runs of `texts`, of `most` bytes (by default CHUNK_BYTES)."""
    most = most or CHUNK_BYTES
    body, ends = whole(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + most, side="right")) - 1
        last = min(max(last, first + 1), first + CHUNK_DOCS, len(texts))
        yield first, body[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _word_hashes(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the number of the text it stands in."""
    inside = ~_SPACE[body]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(body)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not starts.size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(body)))
    at = np.arange(starts[0], len(body)) - np.repeat(starts, lengths)
    values = np.where(inside[starts[0] :], _BYTE[body[starts[0] :]], np.uint64(0)) * _powers(int(lengths.max()))[at]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(offsets, starts, side="right") - 1


def shingle_bags(body: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text and how often it has them.

    A shingle is `words` words in a row; a text of fewer words has one, all its words. Keys
    are ascending and hold the text's number above the lowest HASH_BITS bits.
    """
    hashes, text = _word_hashes(body, offsets)
    if not hashes.size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    shingles = np.zeros_like(hashes)
    whole = np.ones(len(hashes), dtype=bool)
    for k in range(words):
        there = np.zeros(len(hashes), dtype=bool)
        there[: len(hashes) - k] = text[k:] == text[: len(text) - k] if k else True
        following = np.zeros_like(hashes)
        following[: len(hashes) - k] = hashes[k:]
        shingles = mix(shingles + np.where(there, following, np.uint64(k + 1)))
        whole &= there
    first = np.ones(len(text), dtype=bool)
    first[1:] = text[1:] != text[:-1]
    keep = whole | first
    keys = (text[keep].astype(np.uint64) << np.uint64(HASH_BITS)) | (shingles[keep] >> np.uint64(64 - HASH_BITS))
    return np.unique(keys, return_counts=True)
