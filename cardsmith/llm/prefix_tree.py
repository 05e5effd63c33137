"""The tree of how conversations begin, with totals of what hangs under each node.

A node stands for the turns that some conversations begin with. It is known by the
smallest id among these conversations and its number of turns. Totals over subtrees
are needed where one chat can be thousands of turns deep, so they are not handed up
level by level: each round splits every large part of the tree at a node that leaves
no piece with more than half of its turns, and adds the total below that node to all
nodes on the path from it to the top of the part. After a few rounds all parts are
small enough for a task to sum them on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardsmith.llm.shared import written

# Turns that are put in order together. Longer conversations are split.
CHUNK = 64
# Logged turns in a part of the tree that one task sums.
PART_TURNS = 4096
FIRST = -(2**62)


def numbered(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv, turn, role, text``) with their ``place`` in the conversation,
    from 1, and its ``n_turns``. Turns without a number come first; those with equal
    numbers are ordered by role and text. Repeated rows are turns of their own."""
    rows = turns.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(FIRST)))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    rows = rows.withColumn("place", F.row_number().over(W.partitionBy("conv", "chunk").orderBy(*order)))
    whole = W.partitionBy("conv")
    before = F.sum("n").over(whole.orderBy("chunk").rowsBetween(W.unboundedPreceding, -1))
    sizes = rows.groupBy("conv", "chunk").agg(F.count("*").alias("n"))
    sizes = sizes.select("conv", "chunk", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("n_turns"))
    return rows.join(sizes, ["conv", "chunk"]).select(*turns.columns, (F.col("place") + F.col("before")).alias("place"), "n_turns")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv, depth, h0, h1`` for each beginning of each conversation, the hashes
    ``b0, b1`` of the one before, the ``size`` of its last text and ``n_turns``."""
    hashed = numbered(turns).select(
        "conv", F.col("place").alias("depth"), "n_turns", F.length("text").alias("size"), F.floor(F.col("place") / CHUNK).alias("chunk"),
        *(F.xxhash64(F.lit(k), "place", "role", "text").alias(f"t{k}") for k in (0, 1)),
    )
    # The hash of a beginning is the exclusive or of its turns' hashes, 128 bits in all.
    before = W.partitionBy("conv").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    upto = W.partitionBy("conv", "chunk").orderBy("depth").rowsBetween(W.unboundedPreceding, 0)
    chunks = hashed.groupBy("conv", "chunk").agg(*(F.bit_xor(f"t{k}").alias(f"t{k}") for k in (0, 1)))
    chunks = chunks.select("conv", "chunk", *(F.coalesce(F.bit_xor(f"t{k}").over(before), F.lit(0)).alias(f"c{k}") for k in (0, 1)))
    rolling = hashed.select("*", *(F.bit_xor(f"t{k}").over(upto).alias(f"r{k}") for k in (0, 1))).join(chunks, ["conv", "chunk"])
    here = [F.col(f"r{k}").bitwiseXOR(F.col(f"c{k}")) for k in (0, 1)]
    rows = rolling.select("conv", "depth", "n_turns", "size", *(h.alias(f"h{k}") for k, h in enumerate(here)), *(h.bitwiseXOR(F.col(f"t{k}")).alias(f"b{k}") for k, h in enumerate(here)))
    lengths = turns.groupBy("conv").agg(F.count("*").alias("n_turns"))
    zeros = (F.lit(0).cast("long").alias(c) for c in ("h0", "h1", "b0", "b1"))
    tops = conversations.join(lengths, "conv", "left").select("conv", F.lit(0).cast("long").alias("depth"), F.coalesce("n_turns", F.lit(0)).alias("n_turns"), F.lit(0).alias("size"), *zeros)
    return rows.unionByName(tops)


def _split(parts: DataFrame, paths: DataFrame, totals: list[str], most: int) -> DataFrame | None:
    """One round: ``parts`` with every part of more than ``most`` turns split at its
    centroid. Null when there is none."""
    top = ["top_conv", "top_depth"]
    large = parts.where((F.col("conv") == F.col("top_conv")) & (F.col("depth") == F.col("top_depth")) & (F.col("weight") > most))
    large = written(large.select(*top, F.col("weight").alias("whole")), "tree_parts")
    if large.isEmpty():
        return None
    # Nodes with at least half of the turns are one path; the last is the centroid.
    heavy = parts.join(large, top).where("2 * weight >= whole")
    centers = written(heavy.groupBy(*top).agg(F.max_by(F.struct("conv", "depth", "weight"), "depth").alias("c")), "tree_centers")
    # Conversations that go on below the centroid, with the child they go through.
    below = paths.join(centers, (F.col("parent") == F.col("c.conv")) & (F.col("depth") == F.col("c.depth") + 1))
    below = below.select(F.col("member").alias("conv"), *top, F.col("conv").alias("child"), F.col("depth").alias("child_depth"))
    at_center = (F.col("conv") == F.col("c.conv")) & (F.col("depth") == F.col("c.depth"))
    is_below = F.col("depth") >= F.col("child_depth")
    marked = parts.join(centers, top, "left").join(below, ["conv", *top], "left")
    marked = marked.withColumn("under", F.coalesce(is_below | at_center, F.lit(False)))
    sums = marked.where("under").groupBy(*top).agg(*(F.sum(t).alias(f"add_{t}") for t in totals))
    # From the centroid up to the top of its part.
    path = paths.join(centers.join(sums, top), (F.col("member") == F.col("c.conv")) & F.col("depth").between(F.col("top_depth"), F.col("c.depth")))
    path = path.select("conv", "depth", F.col("c.weight").alias("less"), *(f"add_{t}" for t in totals))
    moved = marked.select(
        "conv", "depth", "parent", *totals, *(f"sum_{t}" for t in totals), "weight",
        # The centroid is done and belongs to no part.
        F.when(at_center, None).when(is_below, F.col("child")).otherwise(F.col("top_conv")).alias("top_conv"),
        F.when(at_center, None).when(is_below, F.col("child_depth")).otherwise(F.col("top_depth")).alias("top_depth"),
    ).join(path, ["conv", "depth"], "left")
    return written(moved.select(
        "conv", "depth", "parent", *top, *totals,
        *((F.col(f"sum_{t}") + F.coalesce(f"add_{t}", F.lit(0))).alias(f"sum_{t}") for t in totals),
        (F.col("weight") - F.coalesce("less", F.lit(0))).alias("weight"),
    ), "tree_split")


def _summed_parts(rows: pa.Table, totals: list[str]) -> pa.RecordBatch:
    """Whole parts with the sum over each subtree; a part's nodes are together, parents
    before children."""
    names = ["conv", "depth", "parent", "top_conv", "top_depth"]
    conv, depth, parent, top_conv, top_depth = (rows[c].to_pylist() for c in names)
    at = {key: i for i, key in enumerate(zip(conv, depth))}
    up = [-1 if (c, d) == (t, e) else at[p, d - 1] for c, d, p, t, e in zip(conv, depth, parent, top_conv, top_depth)]
    sums = []
    for t in totals:
        value = rows[t].to_pylist()
        for i in range(len(up) - 1, -1, -1):
            if up[i] >= 0:
                value[up[i]] += value[i]
        sums.append(pa.array(np.array(value, np.int64) + rows[f"sum_{t}"].to_numpy()))
    return pa.RecordBatch.from_arrays([rows["conv"].combine_chunks(), rows["depth"].combine_chunks(), *sums], ["conv", "depth", *totals])


def subtree_totals(nodes: DataFrame, paths: DataFrame, totals: list[str], part_turns: int = PART_TURNS) -> DataFrame:
    """``conv, depth`` of each node and the sums of its ``totals`` over its subtree.

    ``nodes`` has ``conv, depth, parent`` (the parent's ``conv``), ``weight`` (rows of
    ``paths`` in its subtree) and the whole numbers to sum; ``paths`` has a row for
    each node (``conv, depth, parent``) that each conversation (``member``) is in.
    """
    top = nodes.where("depth = 0").select("conv").first()
    whole = [F.lit(v).cast("long").alias(c) for c, v in (("top_conv", top and top.conv), ("top_depth", 0))]
    sums = (F.lit(0).cast("long").alias(f"sum_{t}") for t in totals)
    parts = written(nodes.select("conv", "depth", "parent", *whole, *(F.col(t).cast("long").alias(t) for t in totals), *sums, "weight"), "tree")
    while (split := _split(parts, paths, totals, part_turns)) is not None:
        parts = split

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last part of a batch can go on in the next one.
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            part = list(zip(rows["top_conv"].to_pylist(), rows["top_depth"].to_pylist()))
            end = part.index(part[-1]) if part else 0
            rest = rows.slice(end)
            if end:
                yield _summed_parts(rows.slice(0, end), totals)
        if rest is not None and len(rest):
            yield _summed_parts(rest, totals)

    dealt = parts.where("top_conv IS NOT NULL").repartition("top_conv", "top_depth").sortWithinPartitions("top_conv", "top_depth", "depth")
    small = dealt.mapInArrow(add_up, "conv long, depth long, " + ", ".join(f"{t} long" for t in totals))
    return small.unionByName(parts.where("top_conv IS NULL").select("conv", "depth", *(F.col(f"sum_{t}").alias(t) for t in totals)))


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", part_turns: int = PART_TURNS
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    A node has ``conv_id`` (the smallest id of the conversations that begin with its
    turns), ``depth``, ``parent_conv_id`` (null at the top), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree) and
    ``saved_tokens``: the characters that a store would save which keeps each turn of
    its subtree once. An end has a conversation's ``member_id`` and its node's
    ``conv_id`` and ``depth``.

    Ids are whole numbers; rows without one are left out. ``conversations`` names all
    ids, if some have no turns: these end at the top. Null roles and texts are empty.
    Turns without a number come first, those with equal numbers are ordered by role
    and text, and repeated rows are turns of their own. No turns make no nodes.
    """
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")))
    begun = written(_prefixes(rows, ids.distinct()), "prefixes")
    here, before = ["depth", "h0", "h1"], ["depth", "b0", "b1"]
    nodes = begun.groupBy(*here).agg(
        F.min("conv").alias("node"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"), F.max("b0").alias("b0"), F.max("b1").alias("b1"),
    )
    nodes = written(nodes, "tree_nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h0").alias("b0"), F.col("h1").alias("b1"), F.col("node").alias("parent"))
    nodes = nodes.where("depth > 0").join(parents, before).unionByName(nodes.where("depth = 0").withColumn("parent", F.lit(None).cast("long")))
    nodes = written(nodes, "tree_edges")
    paths = written(begun.join(nodes.select(*here, "node", "parent"), here).select(F.col("conv").alias("member"), F.col("node").alias("conv"), "depth", "parent", (F.col("depth") == F.col("n_turns")).alias("ends")), "paths")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["node", "depth"], "left").select(
        F.col("node").alias("conv"), "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "weight",
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    totals = subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"], part_turns)
    tree = nodes.drop("n_leaves", "saved_tokens", "weight").join(totals, ["conv", "depth"])
    tree = tree.select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    return tree, paths.where("ends").select(F.col("member").alias("member_id"), F.col("conv").alias("conv_id"), "depth")
