"""Connected components of a distributed edge list.

Each round points every node at the smallest node it knows of, in two joins
(first its larger neighbours, then its smaller ones). Nothing but the number of
open edges reaches the driver, and each round is a written checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return tuple(row)


def _pointed(edges: DataFrame, larger: bool) -> DataFrame:
    """Neighbours of each node (the larger ones, or the smaller ones) pointed at
    the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if larger:
        found = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        found = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return found.where(F.col("u") != F.col("v")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges (``u, v``) but the roots
    themselves; the root is the smallest node of its component."""
    edges = (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while state[0]:
        edges = _pointed(_pointed(edges, larger=True), larger=False).checkpoint()
        now = _state(edges)
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
