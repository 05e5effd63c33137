"""Benchmark passages in training documents, by suffix arrays of the documents.

The documents stay where they are. Each task builds suffix arrays over the words
of its own shards and searches every suffix of the benchmark items in them, word
by word, by binary search. What is found is grown to the longest verbatim match.

Before sorting, suffixes whose first words are in no item are left out: no
search can end at them.

The benchmark is sent to the tasks in blocks of bounded size, one pass over the
documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsmith.llm.words import mixed, shards, split_words

WINDOW = 10
# Characters of benchmark text in a block, about.
BLOCK_CHARS = 16_000_000

# ASCII letters and digits, and all bytes beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

FOUND = "n_words long, n_hit long, matches array<struct<item: string, start: int, words: int>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())])))])
_BITS = 20


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class Tests:
    """The suffixes of some benchmark items."""

    ids: list[str | None]
    key: np.ndarray  # words of all items, one after the other
    start: np.ndarray  # first word of each suffix that is searched
    depth: np.ndarray  # words that must match
    item: np.ndarray
    begins: list[np.ndarray]  # which first words, and first pairs, an item has


def tests_of(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Tests:
    """Every window of each item; an item with fewer words is one window."""
    parts = [(i, j, split_words(data, at, IS_WORD)) for i, j, data, at in shards(pa.array([t for _, t in items], pa.large_string()))]
    key = np.concatenate([w.key for *_, w in parts] or [np.zeros(0, np.uint64)])
    size = np.concatenate([np.diff(w.first) for *_, w in parts] or [np.zeros(0, int)])
    first = np.concatenate([[0], np.cumsum(size)])[:-1]
    count = np.where(size >= window, size - window + 1, np.minimum(size, 1))
    item = np.repeat(np.arange(len(size)), count)
    start = np.repeat(first - np.concatenate([[0], np.cumsum(count)])[:-1], count) + np.arange(count.sum())
    depth = np.minimum(size, window)[item]
    begins = [np.zeros(1 << _BITS, bool), np.zeros(1 << _BITS, bool)]
    begins[0][_slots(key[start])] = True
    if (depth == 1).any():
        begins[1][:] = True
    else:
        begins[1][_slots(mixed(key[start] + np.uint64(3) * key[start + 1]))] = True
    return Tests([i for i, _ in items], key, start, depth, item, begins)


def suffix_array(key: np.ndarray, stop: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes that begin at ``at``, sorted by their first ``depth`` words,
    and those words. A suffix ends at ``stop``; 0 stands for no word."""
    padded = np.append(key, np.zeros(depth, np.uint64))
    words = [np.where(at + k < stop, padded[at + k], np.uint64(0)) for k in range(depth)]
    order = np.lexsort(words[::-1])
    return at[order], [w[order] for w in words]


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, above: bool) -> np.ndarray:
    """First place in each sorted range whose word isn't below ``value`` (or is above it)."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        mid = (low + high) // 2
        word = column[np.minimum(mid, len(column) - 1)]
        right = open_ & ((word <= value) if above else (word < value))
        low = np.where(right, mid + 1, low)
        high = np.where(open_ & ~right, mid, high)
    return low


def search(tests: Tests, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Test suffixes found to their full depth, with their range of the array."""
    live = np.arange(len(tests.start))
    low, high = np.zeros(len(live), int), np.full(len(live), len(words[0]))
    done = []
    for k, column in enumerate(words):
        value = tests.key[tests.start[live] + k]
        low, high = _bound(column, low, high, value, False), _bound(column, low, high, value, True)
        found = low < high
        full = found & (tests.depth[live] == k + 1)
        done.append((live[full], low[full], high[full]))
        on = found & ~full
        live, low, high = live[on], low[on], high[on]
    return tuple(np.concatenate(x) for x in zip(*done))


def _longest(text: np.ndarray, item: np.ndarray, place: np.ndarray, origin: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows that continue each other in text and item, as one match."""
    order = np.lexsort((place, place - origin, item, text))
    text, item, place, origin, depth = (x[order] for x in (text, item, place, origin, depth))
    goes_on = (text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (place[1:] == place[:-1] + 1) & (origin[1:] == origin[:-1] + 1)
    first = np.flatnonzero(np.append(True, ~goes_on))
    last = np.append(first[1:], len(text)) - 1
    return text[first], item[first], place[first], place[last] + depth[last] - place[first]


def _find(texts: pa.Array, tests: Tests) -> Iterator[dict]:
    depth = int(tests.depth.max(initial=0))
    for i, j, data, at in shards(texts):
        w = split_words(data, at, IS_WORD)
        out = [{"n_words": int(n), "n_hit": 0, "matches": []} for n in np.diff(w.first)]
        if depth and len(w.key):
            pair = mixed(w.key + np.uint64(3) * np.append(w.key[1:], np.uint64(0)))
            begin = np.flatnonzero(tests.begins[0][_slots(w.key)] & tests.begins[1][_slots(pair)])
            if len(begin):
                array, words = suffix_array(w.key, w.first[1:][w.text[begin]], begin, depth)
                test, low, high = search(tests, words)
                n = high - low
                place = array[np.repeat(low - np.concatenate([[0], np.cumsum(n)])[:-1], n) + np.arange(n.sum())]
                test = np.repeat(test, n)
                if len(place):
                    text, item, start, length = _longest(w.text[place], tests.item[test], place, tests.start[test], tests.depth[test])
                    step = np.bincount(start, minlength=len(w.key) + 1) - np.bincount(start + length, minlength=len(w.key) + 1)
                    hits = np.concatenate([[0], np.cumsum(np.cumsum(step)[:-1] > 0)])
                    for t in np.unique(text).tolist():
                        out[t]["n_hit"] = int(hits[w.first[t + 1]] - hits[w.first[t]])
                    for t, m, s, k in zip(text.tolist(), item.tolist(), (start - w.first[text]).tolist(), length.tolist()):
                        out[t]["matches"].append({"item": tests.ids[m], "start": s, "words": k})
        yield from out


def _matches(text: Column, tests: Tests, documents: DataFrame) -> Column:
    # A block of bounded size. Its fields are sent, not the object, whose class only
    # executors with this package would know.
    shared = documents.sparkSession.sparkContext.broadcast(vars(tests))

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array(_find(texts, Tests(**shared.value)), FOUND_ARROW)

    return found(text)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_chars: int) -> Iterator[Tests]:
    items, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).where(F.col(item_col).isNotNull()).toLocalIterator():
        items.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= block_chars:
            yield tests_of(items, window)
            items, size = [], 0
    yield tests_of(items, window)


def _union_length(matches: Column) -> Column:
    """Words covered by matches that may overlap."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["words"]).alias("b"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    step = lambda s, m: F.struct(F.greatest(s["end"], m["b"]).alias("end"), (s["n"] + F.greatest(F.lit(0), m["b"] - F.greatest(s["end"], m["a"]))).alias("n"))
    return F.aggregate(ordered, zero, step, lambda s: s["n"])


def find_matches(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: its id, ``text_hash``, ``n_words``, ``n_hit`` (words
    inside a match) and ``matches``: for each, the benchmark item, the first word
    and the number of words of the longest verbatim match.

    A match has ``window`` words at least, or all words of a shorter item. Null
    and empty texts have no words. Items without an id or without words match
    nothing; repeated items are each reported.
    """
    key = [F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash")]
    passes = [
        documents.select(*key, _matches(F.col(text_col), tests, documents).alias("found")).select("id", "text_hash", "found.*")
        for tests in _blocks(benchmark, item_col, item_text_col, window, block_chars)
    ]
    if len(passes) == 1:
        return passes[0].withColumnRenamed("id", id_col)
    found = reduce(DataFrame.unionByName, [p.where("n_hit > 0") for p in passes])
    found = found.groupBy(F.col("id").alias("i"), F.col("text_hash").alias("h")).agg(F.array_distinct(F.flatten(F.collect_list("matches"))).alias("all"))
    every = passes[0].join(found, F.col("id").eqNullSafe(F.col("i")) & (F.col("text_hash") == F.col("h")), "left")
    matches = F.coalesce("all", "matches")
    return every.select(F.col("id").alias(id_col), "text_hash", "n_words", _union_length(matches).alias("n_hit"), matches.alias("matches"))


def decontaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, with all their columns, that share no match with the benchmark."""
    hit = find_matches(documents, benchmark, id_col, text_col, **options).where("n_hit > 0")
    hit = hit.select(F.col(id_col).alias("hit_id"), F.col("text_hash").alias("hit_hash"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("hash"))
    return rows.join(hit, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("hash") == F.col("hit_hash")), "left_anti").select("row.*")
