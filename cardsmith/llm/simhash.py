"""Near duplicates by SimHash and vantage-point trees.

A text's fingerprint has 64 bits; bit i is set when it is set in over half of
the hashes of the text's word shingles. Texts whose fingerprints differ in few
bits are near copies.

Distinct fingerprints are dealt into shards by a vantage-point tree: a node
holds a point and a radius, and sends each fingerprint inwards or outwards by
its Hamming distance to the point. By the triangle inequality two fingerprints
``max_bits`` apart have distances to the point that differ by ``max_bits`` at
most, so the outer ones next to the boundary also go inwards, and every close
pair meets in a shard. Each shard is searched exactly, by a tree of its own, and
returns a star per group of linked fingerprints, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsmith.llm.shared import written
from cardsmith.llm.words import shards, split_words
from cardsmith.operators.components import connected

SHINGLE = 3
MAX_BITS = 2
SEED = 42

# Fingerprints in a shard, about; fingerprints that the top of the tree is fitted on, at most.
SHARD = 20_000
FITTED_ON = 40_000
# Fingerprints that are compared with each other directly.
LEAF = 256

# ASCII white space ends a word; every other byte belongs to one.
IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def fingerprints_of(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """Fingerprint of each text as a signed 64-bit number; 0 without words."""
    out = []
    for i, j, data, at in shards(texts):
        w = split_words(data, at, IS_WORD)
        n = np.diff(w.first)
        # The words with single spaces between them, so that a shingle is one slice.
        length = w.end - w.start
        new = np.concatenate([[0], np.cumsum(length + 1)])
        where = np.repeat(w.start - new[:-1], length + 1) + np.arange(new[-1])
        joined = np.where(np.arange(new[-1]) == np.repeat(new[1:] - 1, length + 1), 32, w.data[np.minimum(where, max(len(data) - 1, 0))]) if len(w.start) else where
        line = memoryview(joined.astype(np.uint8).tobytes())
        count = np.where(n >= shingle, n - shingle + 1, np.minimum(n, 1))
        first = np.concatenate([[0], np.cumsum(count)])
        head = np.repeat(w.first[:-1] - first[:-1], count) + np.arange(first[-1])
        tail = head + np.repeat(np.minimum(n, shingle), count)
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(new[head].tolist(), (new[tail] - 1).tolist())), np.uint64, len(head))
        values = np.zeros(j - i, np.uint64)
        has = np.flatnonzero(count)
        for bit in range(64):
            ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int64), first[:-1][has]) if len(has) else np.zeros(0, int)
            values[has] |= (2 * ones > count[has]).astype(np.uint64) << np.uint64(bit)
        out.append(values)
    return np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint column; a text without words, or a null, has 0."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints_of(texts, shingle), pa.int64())

    return prints(text)


def hamming(values: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ point).astype(np.int16)


def _radius(distance: np.ndarray, max_bits: int) -> int | None:
    """Radius that splits most evenly, counting the fingerprints that both sides
    get; None when no radius leaves either side smaller."""
    size = np.concatenate([np.cumsum(np.bincount(distance, minlength=66)), np.full(max_bits, len(distance))])
    inner, outer = size[max_bits : max_bits + 65], len(distance) - size[:65]
    cost = inner.astype(float) ** 2 + outer.astype(float) ** 2
    cost[(inner == len(distance)) | (outer == 0) | (inner == 0)] = np.inf
    best = int(np.argmin(cost))
    return best if np.isfinite(cost[best]) else None


def plant(sample: np.ndarray, leaf: int, max_bits: int) -> list:
    """Top of the tree: nested ``[point, radius, inner, outer]``, and shard
    numbers at the leaves."""
    rng, shard = np.random.default_rng(5), iter(range(1 << 40))

    def grow(rows: np.ndarray) -> list | int:
        if len(rows) > leaf:
            point = rows[rng.integers(len(rows))]
            distance = hamming(rows, point)
            radius = _radius(distance, max_bits)
            if radius is not None:
                return [int(point), radius, grow(rows[distance <= radius + max_bits]), grow(rows[distance > radius])]
        return next(shard)

    return [grow(sample)]


def _deal(rows: np.ndarray, tree: list | int, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shard numbers with the positions of the rows that they get."""
    todo = [(tree, np.arange(len(rows)))]
    while todo:
        node, at = todo.pop()
        if isinstance(node, int):
            yield node, at
        elif len(at):
            distance = hamming(rows[at], np.uint64(node[0]))
            todo += [(node[2], at[distance <= node[1] + max_bits]), (node[3], at[distance > node[1]])]


def linked(prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each of the distinct fingerprints, the position of the first one in
    its group of linked ones. Exact: a vantage-point tree down to leaves whose
    pairs are all compared."""
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    rng, todo = np.random.default_rng(3), [np.arange(len(prints))]
    while todo:
        at = todo.pop()
        rows = prints[at]
        if len(at) > LEAF:
            for point in rows[rng.integers(len(rows), size=4)]:
                distance = hamming(rows, point)
                if (radius := _radius(distance, max_bits)) is not None:
                    break
            if radius is not None:
                todo += [at[distance <= radius + max_bits], at[distance > radius]]
                continue
        for k in range(0, len(at), LEAF):
            close = np.bitwise_count(rows[k : k + LEAF, None] ^ rows[None, k:]) <= max_bits
            a, b = np.nonzero(close)
            for i, j in zip(at[k + a[a < b]].tolist(), at[k + b[a < b]].tolist()):
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
    return np.array([find(i) for i in range(len(prints))], dtype=np.int64)


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS, shard: int = SHARD) -> DataFrame:
    """``id, fingerprint, component`` for every document: its id, its 64-bit
    fingerprint and the smallest id that links of at most ``max_bits`` differing
    bits lead to, itself included.

    Whole texts count. Null and empty texts have fingerprint 0 and are linked
    like any other. Repeated rows are repeated in the result. A document whose id
    is null has the component of its group, or null when no id is in it.
    """
    spark = documents.sparkSession
    prints = written(documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    # Exact copies fall together here, before anything is compared.
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct_fingerprints")
    total = distinct.count()
    part = min(1.0, 1.2 * FITTED_ON / max(total, 1))
    sample = distinct.sample(part, 1).orderBy(F.xxhash64("fingerprint")).limit(FITTED_ON).select("fingerprint").toPandas()["fingerprint"]
    sample = np.sort(sample.to_numpy(np.int64).view(np.uint64))
    tree = spark.sparkContext.broadcast(plant(sample, max(16, int(shard * len(sample) / max(total, 1))), max_bits)[0])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("fingerprint")).view(np.uint64)
            for number, at in _deal(rows, tree.value, max_bits):
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), number)), pa.array(rows[at].view(np.int64))], ["shard", "fingerprint"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(rows["fingerprint"].to_numpy(np.int64))
        root = own[linked(own.view(np.uint64), max_bits)]
        return pd.DataFrame({"u": own[root != own], "v": root[root != own]})

    links = distinct.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long").groupBy("shard").applyInPandas(search, "u long, v long")
    groups = connected(links)
    names = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = written(names, "fingerprint_groups")
    least = names.groupBy("root").agg(F.min("first").alias("component"))
    component = names.join(least, "root").select("fingerprint", "component")
    return prints.join(component, "fingerprint").select("id", "fingerprint", "component")
