"""Removal of passages that earlier documents already have.

Each line is a unit. Long lines are cut into shorter units at places that depend
only on the words around them, so a passage has the same units wherever it
stands in a line. A run of one word or short phrase is a unit. Units are compared without case, punctuation and spacing, by a
64-bit digest. The document with the smallest id keeps a repeated unit, at its
first place there; the others lose it.

Single units repeat by chance. A stretch is removed only when its repeated units
have ``LEAST_RUN`` words together, or fill a line of ``LEAST_LINE`` words. In scripts
without spaces each character is compared like a word, and counts as part of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsmith.llm.shared import written
from cardsmith.llm.words import HALF_WORD, QUARTER_WORD, beyond_ascii, mixed, shards, span_keys, split_words

LEAST_RUN = 16
LEAST_LINE = 8
# Words on each side that decide whether a long line is cut at a word.
CONTEXT = 4

# ASCII letters and digits, and all letters beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _cut_at_runs(cut: np.ndarray, pair: np.ndarray, line: np.ndarray) -> None:
    """Marks in ``cut`` the last word before each run of a word or short phrase that is
    said over and over, and the last word of the run, but none between them.
    ``pair``: hash of each two neighbours."""
    n, tied = len(line), np.zeros(len(pair), bool)
    for k in range(1, CONTEXT + 1):
        again = (pair[:-k] == pair[k:]) & (line[: n - 1 - k] == line[k + 1 :])
        tied[:-k] |= again
        tied[k:] |= again
    edge = np.flatnonzero(np.diff(np.concatenate([[False], tied, [False]]).astype(np.int8))).reshape(-1, 2)
    edge = edge[edge[:, 1] - edge[:, 0] >= 2 * CONTEXT]
    within = np.zeros(n + 1, np.int8)
    within[edge[:, 0]] += 1
    within[edge[:, 1]] -= 1
    cut &= np.cumsum(within[:n]) == 0
    cut[edge[:, 1]] = True
    cut[edge[edge[:, 0] > 0, 0] - 1] = True


def _units(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first byte, end byte, number of words, digest and line of each unit."""
    special = first, _, kind = beyond_ascii(data)
    w = split_words(data, at, IS_WORD, special)
    n = len(w.start)
    count = np.ones(n)
    for part, share in ((HALF_WORD, 0.5), (QUARTER_WORD, 0.25)):
        count[np.searchsorted(w.start, first[kind == part])] = share
    count = np.concatenate([[0], np.cumsum(count)])
    line = np.searchsorted(np.flatnonzero(data == 10), w.start) + w.text
    pair = mixed(w.key[:-1] + np.uint64(3) * w.key[1:]) if n else w.key
    cut = np.zeros(n, bool)
    c = CONTEXT
    if n > 2 * c + 1:
        here = pair[c : n - c - 1]
        low = (line[: n - 2 * c - 1] == line[2 * c + 1 :])
        for k in range(1, c + 1):
            low &= (here < pair[c + k : n - c - 1 + k]) & (here <= pair[c - k : n - c - 1 - k])
        cut[c : n - c - 1] = low
        _cut_at_runs(cut, pair, line)
    last = cut | np.append(line[1:] != line[:-1], True)[:n]
    end = np.flatnonzero(last) + 1
    start = np.concatenate([[0], end[:-1]]).astype(np.int64) if len(end) else end
    return w.text[start], w.start[start], w.end[end - 1], count[end] - count[start], span_keys(w.key, start, end).view(np.int64), line[start]


def _first_in_text(text: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Marks the first unit of each digest in each text."""
    order = np.lexsort((np.arange(len(text)), digest, text))
    same = np.append(False, (text[order][1:] == text[order][:-1]) & (digest[order][1:] == digest[order][:-1]))[: len(text)]
    first = np.ones(len(text), bool)
    first[order[same]] = False
    return first


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, digest`` for each different unit of each text."""
    for batch in batches:
        ids = batch.column(0)
        for i, _, data, at in shards(batch.column(1)):
            text, *_, digest, _ = _units(data, at)
            first = _first_in_text(text, digest)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(i + text[first])), pa.array(digest[first])], ["id", "digest"])


def cut_text(data: np.ndarray, known: np.ndarray) -> tuple[str, list[dict]]:
    """The text without repeated stretches, and their places in characters.
    ``known``: the digests that earlier texts have."""
    text, start, end, words, digest, line = _units(data, np.array([0, len(data)]))
    repeated = np.isin(digest, known) | ~_first_in_text(text, digest)
    edge = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
    spans = []
    for a, b in edge.reshape(-1, 2).tolist():
        if words[a:b].sum() < LEAST_RUN:
            # Too short as a stretch: only the whole lines in it may go.
            lines = [np.flatnonzero(line == x) for x in np.unique(line[a:b])]
            spans += [(x[0], x[-1] + 1) for x in lines if x[0] >= a and x[-1] < b and words[x].sum() >= LEAST_LINE]
        else:
            spans.append((a, b))
    raw, kept, removed, at, chars = data.tobytes(), [], [], 0, 0
    for a, b in spans:
        # Punctuation between a removed unit and the next word goes with it.
        x, y = int(start[a]), int(start[b]) if b < len(start) and line[b] == line[b - 1] else int(end[b - 1])
        if b == len(start) or line[b] != line[b - 1]:
            stop = raw.find(b"\n", y)
            y = len(raw) if stop < 0 else stop + 1
        before = raw[at:x].decode("utf-8", "replace")
        gone = raw[x:y].decode("utf-8", "replace")
        removed.append({"start": chars + len(before), "end": chars + len(before) + len(gone)})
        chars, at = removed[-1]["end"], y
        kept.append(before)
    kept.append(raw[at:].decode("utf-8", "replace"))
    return "".join(kept), removed


def _cut(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row`` (all columns of the document) and ``cut`` (text, removed)."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    kind = rows.schema["id"].dataType.simpleString()
    units = written(rows.select("id", "text").mapInArrow(digests, f"id {kind}, digest long"), "text_units")
    first = units.groupBy("digest").agg(F.min("id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    later = units.join(first, "digest").where("keeper is not null and not (id <=> keeper)")
    known = later.groupBy(F.col("id").alias("known_id")).agg(F.collect_list("digest").alias("known"))

    @F.arrow_udf("text string, removed array<struct<start: int, end: int>>")
    def cut(texts: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, known):
            if text.as_py() is None:
                out.append({"text": None, "removed": []})
            else:
                data = np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)
                kept, removed = cut_text(data, own.values.to_numpy() if own.is_valid else np.zeros(0, np.int64))
                out.append({"text": kept, "removed": removed})
        return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    joined = rows.join(known, F.col("id").eqNullSafe(F.col("known_id")), "left")
    return joined.select("row", cut("text", "known").alias("cut"))


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the ``text`` that stays and ``removed``, the
    ``start`` and ``end`` of each removed stretch in characters of the original.

    A null text stays null. Rows with equal ids count as one document, so they
    keep what they share. A document whose id is null comes after all others.
    """
    return _cut(documents, id_col, text_col).select(F.col("row")[id_col].alias(id_col), "cut.text", "cut.removed")


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, their text without repeats."""
    return _cut(documents, id_col, text_col).select(F.col("row").withField(text_col, F.col("cut.text")).alias("row")).select("row.*")
