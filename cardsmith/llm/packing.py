"""Packing of tokenized documents into sequences of fixed length.

Best-two-fit: a sequence is filled greedily with the longest piece that fits.
When nothing fits any more, its smallest piece is swapped for the two unpacked
pieces that fill the wider gap best. Only documents longer than a sequence are
cut.

The token ids never leave the task that makes them; what is packed are rows of
ids, lengths and checksums. They are packed in groups of about ``GROUP`` pieces,
each of which can leave one sequence unfilled.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsmith.llm.shared import written

LENGTH = 4096
# Id that ends every document.
END = 1
# Pieces that are packed together, about.
GROUP = 50_000
# Words whose ids a task keeps at hand.
KEPT_WORDS = 1_000_000
# Signs that can follow a word; the tokenizer always parts them from its letters.
SIGNS = ",.;:!?*#$%&()|-/"
# The last Latin letter that counts for that. Of those before it, one ends in a mark
# when it is lower-cased, and marks go with signs.
LAST_LATIN, MARKED = "\u024f", "\u0130"

PIECE = "piece int, start long, length long, ids_crc32 long"


class _WordIds(dict):
    """Token ids of each word met so far, as little-endian 32-bit numbers. Words
    are told apart by white space, which this kind of tokenizer drops and never
    joins across."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def learn(self, words: set[str]) -> None:
        if len(self) + len(words) > KEPT_WORDS:
            self.clear()
        new = words.difference(self)
        # Most new words are known ones with a sign behind or in capitals.
        alike = {}
        for w in new:
            if "<|" not in w:
                bare = w.rstrip(SIGNS)
                if not bare or not bare[-1].isalpha() or bare[-1] > LAST_LATIN or bare[-1] == MARKED:
                    bare = w
                plain = bare.lower() if bare.isascii() else bare
                if plain != w:
                    alike[w] = plain, w[len(bare) :]
        self.encode([w for w in new.difference(alike).union(*alike.values()) if w not in self])
        for w, (plain, signs) in alike.items():
            self[w] = self[plain] + self[signs]

    def encode(self, new: list[str]) -> None:
        # Encoded some dozen at a time; each id belongs to the word it begins in.
        parts = [new[i : i + 64] for i in range(0, len(new), 64)]
        for words, found in zip(parts, self.tokenizer.encode_batch([" ".join(p) for p in parts], add_special_tokens=False)):
            begins = list(accumulate((len(w) + 1 for w in words), initial=0))
            ids = np.array(found.ids, "<u4").tobytes()
            places = [a for a, _ in found.offsets]
            cuts = [4 * bisect_left(places, b) for b in begins]
            for w, a, b in zip(words, cuts, cuts[1:]):
                self[w] = ids[a:b]


def _pieces(ids: bytes, length: int) -> list[tuple[int, int, int, int]]:
    step = 4 * length
    return [(k, at // 4, len(part) // 4, zlib.crc32(part)) for k, at in enumerate(range(0, len(ids), step)) for part in (ids[at : at + step],)]


def tokenized(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, end: int = END) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` for each piece of each document."""
    tail = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        known = _WordIds(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [(t or "").replace("\n", " ").split(" ") for t in part.column(1).to_pylist()]
                known.learn(set().union(*texts))
                rows, source = [], []
                for i, words in enumerate(texts):
                    own = _pieces(b"".join(map(known.__getitem__, words)) + tail, length)
                    rows += own
                    source += [i] * len(own)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(source)), *columns], ["id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, {PIECE}")


class _Left:
    """How many unpacked pieces there are of each length."""

    def __init__(self, lengths: np.ndarray, limit: int):
        self.count = np.bincount(lengths, minlength=limit + 1)
        self.has = bytearray((self.count > 0).astype(np.uint8).tobytes())

    def take(self, size: int) -> None:
        self.count[size] -= 1
        self.has[size] = int(self.count[size] > 0)

    def give(self, size: int) -> None:
        self.count[size] += 1
        self.has[size] = 1

    def longest(self, limit: int) -> int:
        """Longest piece of at most ``limit`` tokens; 0 when there is none."""
        return max(0, self.has.rfind(1, 1, limit + 1)) if limit > 0 else 0

    def best_two(self, limit: int) -> tuple[int, int]:
        """The two pieces with the most tokens together, at most ``limit``."""
        has = np.frombuffer(self.has, np.uint8)[: limit + 1]
        size = np.flatnonzero(has)
        longest = np.maximum.accumulate(np.where(has, np.arange(len(has)), 0))
        size = size[size < limit]
        other = longest[limit - size]
        # A length with one piece can't be taken twice.
        twice = (other == size) & (self.count[size] < 2)
        other[twice] = longest[size[twice] - 1]
        size, other = size[other > 0], other[other > 0]
        if not len(size):
            return 0, 0
        k = int(np.argmax(size + other))
        return int(size[k]), int(other[k])


def best_two_fit(lengths: np.ndarray, limit: int = LENGTH) -> list[list[int]]:
    """Lengths of the pieces in each sequence."""
    left, todo, out = _Left(lengths, limit), len(lengths), []
    while todo:
        packed, gap = [], limit
        while size := left.longest(gap):
            left.take(size)
            packed.append(size)
            gap -= size
        if gap:
            small = packed[-1]
            a, b = left.best_two(gap + small)
            if a + b > small:
                left.give(small)
                left.take(a)
                left.take(b)
                packed[-1:] = [a, b]
        todo -= len(packed)
        out.append(packed)
    return out


def pack(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, end: int = END, group: int = GROUP) -> DataFrame:
    """One row per piece: the document's id, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (place in the sequence).

    ``tokenizer`` is the path of a ``tokenizers`` file that all executors can
    read. Null and empty texts are one piece that holds the end id alone. Repeated
    rows are packed like any other.
    """
    pieces = written(tokenized(documents, tokenizer, id_col, text_col, length, end), "pieces")
    groups = max(1, round(pieces.count() / group))
    names = ["id", "piece", "start", "length", "ids_crc32"]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by([("length", "ascending"), ("ids_crc32", "ascending"), ("id", "ascending"), ("start", "ascending")])
        sizes = table["length"].to_numpy()
        sequences = best_two_fit(sizes, length)
        flat = np.array([s for packed in sequences for s in packed])
        count = np.array([len(packed) for packed in sequences])
        sequence = np.repeat(np.arange(len(count)), count)
        before = np.cumsum(flat) - flat
        offset = before - np.repeat(before[np.cumsum(count) - count], count)
        # Both sides in order of length: any piece of that length fits.
        order = np.argsort(flat, kind="stable")
        first = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(first + sequence[order])).append_column("offset", pa.array(offset[order]))
        yield from table.combine_chunks().to_batches(max_chunksize=10_000)

    dealt = pieces.select(names).repartition(groups, F.xxhash64("id", "piece", "ids_crc32"))
    packed = dealt.mapInArrow(fill, f"id {pieces.schema['id'].dataType.simpleString()}, {PIECE}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
