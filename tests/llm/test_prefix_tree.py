"""The tree of conversation openings against one that is built in memory."""

import collections
import random

import pytest

from cardsmith.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string, parent string"


def in_memory(conversations):
    """Nodes and ends, from the turns of each conversation."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    node = {k: min(m) for k, m in members.items()}
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    nodes = {(node[k], len(k), node[k[:-1]] if k else None, len(m), children[k], leaves[k], saved[k]) for k, m in members.items()}
    return nodes, {(c, node[tuple(t)], len(t)) for c, t in conversations.items()}


@pytest.mark.parametrize("part_turns", [1, 40, 4096])
def test_tree(spark, part_turns):
    rng = random.Random(part_turns)
    # Made-up chats: many copies, a long one, one that has no turns.
    chats = {c: [(rng.choice("ua"), rng.choice(["hi", "what?", "a long answer"])) for _ in range(rng.randint(1, 6))] for c in range(150)}
    chats |= {c: [("u", "hi")] * 3 for c in range(150, 220)} | {220: [("u", "hi")] * 150, 221: []}
    rows = [(c, i, r, t, "x", "y") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    tree, ends = prefix_tree(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"), part_turns=part_turns)
    nodes, stops = in_memory(chats)
    got = tree.collect()
    assert len(got) == len(nodes) and {tuple(r) for r in got} == nodes
    assert {tuple(r) for r in ends.collect()} == stops


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "u", "a"), (1, 0, "u", "a"), (2, 0, "", ""), (2, 5, "u", "a"), (None, 1, "u", "lost")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], TURNS)
    nodes, stops = in_memory({1: [("", ""), ("u", "a"), ("u", "a")], 2: [("", ""), ("u", "a")]})
    tree, ends = prefix_tree(turns)
    assert {tuple(r) for r in tree.collect()} == nodes and {tuple(r) for r in ends.collect()} == stops
    assert prefix_tree(turns.limit(0))[0].count() == 0
