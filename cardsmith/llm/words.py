"""The words of a batch of texts as flat numpy arrays.

A batch is worked on in shards of a few megabytes of text, so that the arrays
stay small however long the texts are together. Only a single text longer than
a shard makes a larger one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHARD_BYTES = 2 << 20
_ODD = 0x9E3779B97F4A7C15

# A-Z to a-z; all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of the texts of one shard, in order."""

    start: np.ndarray  # byte offset of each word in the shard
    end: np.ndarray
    text: np.ndarray  # number of its text in the shard
    first: np.ndarray  # for each text, the number of its first word; then the total
    key: np.ndarray  # 64-bit hash of each word
    data: np.ndarray  # the shard's bytes, letters A-Z lower-cased
    at: np.ndarray  # byte offset of each text; then the total


# Tables made when first needed. Kept in a plain dictionary, as cached functions
# can't travel with a task.
_made: dict[str, tuple[np.ndarray, ...]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64; ``size`` at least."""
    if len(_made.get("powers", [()])[0]) < size:
        out = []
        for base in (_ODD, pow(_ODD, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        _made["powers"] = tuple(out)
    return _made["powers"]


_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """The 64-bit numbers with all their bits mixed into each other."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def span_keys(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds, by prefix sums."""
    size = 1 << max(12, int(len(values) + 1).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start])


# Kinds of characters beyond ASCII: letters, marks between words, and characters of
# scripts without spaces, of which two or about four make a word.
LETTER, BETWEEN, HALF_WORD, QUARTER_WORD = range(4)
_HALF = [(0x3005, 0x3007), (0x3041, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
_QUARTER = [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF)]


def _kinds() -> np.ndarray:
    """Kind of each character."""
    if "kinds" in _made:
        return _made["kinds"][0]
    kinds = np.zeros(0x110000, np.uint8)
    for ranges, kind in ((_HALF, HALF_WORD), (_QUARTER, QUARTER_WORD)):
        for a, b in ranges:
            kinds[a : b + 1] = kind
    kinds[[c for c in range(0x80, 0x20000) if unicodedata.category(chr(c))[0] in "PZ"]] = BETWEEN
    _made["kinds"] = (kinds,)
    return kinds


def beyond_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and kind of each character beyond ASCII that is no letter
    of a script with spaces."""
    at = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    code = data[at].astype(np.int64) & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        code[more] = code[more] << 6 | data[at[more] + k] & 0x3F
    kind = _kinds()[code] if len(at) else np.zeros(0, np.uint8)
    told = kind != LETTER
    return at[told], (at + size)[told], kind[told]


def split_words(data: np.ndarray, at: np.ndarray, is_word: np.ndarray, special: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> Words:
    """Words (runs of bytes marked in ``is_word``) of the texts that begin at
    ``at`` in ``data``; no word spans two texts. With ``special``, the result of
    ``beyond_ascii``, words end at marks beyond ASCII too, and each character of a
    script without spaces is a word."""
    data = LOWER[data]
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    if special is not None:
        first, end, kind = special
        for k in range(4):
            inside[(first + k)[(kind == BETWEEN) & (first + k < end)]] = False
        edge[first] = edge[end] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    first = np.searchsorted(start, at)
    text = np.repeat(np.arange(len(at) - 1), np.diff(first))
    return Words(start, end, text, first, span_keys(_BYTE_VALUES[data], start, end), data, at)


def shards(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last text, bytes and text offsets of each shard; nulls are empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SHARD_BYTES, side="right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], (offsets[i : j + 1] - offsets[i]).astype(np.int64)
        i = j
