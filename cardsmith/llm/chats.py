"""Training texts from logged conversations.

Chat logs often hold a conversation many times, saved anew after every turn.
Every turn has a hash of all turns up to it. A conversation whose last hash is
found inside a longer one is a snapshot of that one and is left out; of equal
conversations the one with the smallest id stays. What remains is rendered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Turns that are put in order together. Longer conversations are split.
CHUNK = 64
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(2**62)).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def maximal(turns: DataFrame) -> DataFrame:
    """``conv`` of each conversation that no other one continues or repeats."""
    # The hash of a run of turns is the exclusive or of its turns' hashes, 128 bits in all.
    hashed = turns.select("conv", "turn", *(F.xxhash64(F.lit(k), "turn", "role", "text").alias(f"h{k}") for k in (0, 1))).distinct()
    both = [F.bit_xor(f"h{k}").alias(f"h{k}") for k in (0, 1)]
    steps = hashed.groupBy("conv", "turn").agg(*both).withColumn("chunk", F.floor(F.col("turn") / CHUNK))
    chunks = steps.groupBy("conv", "chunk").agg(*both)
    before = W.partitionBy("conv").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    chunks = chunks.select("conv", "chunk", *(F.coalesce(F.bit_xor(f"h{k}").over(before), F.lit(0)).alias(f"b{k}") for k in (0, 1)))
    upto = W.partitionBy("conv", "chunk").orderBy("turn").rowsBetween(W.unboundedPreceding, 0)
    rolling = steps.select("conv", "chunk", "turn", *(F.bit_xor(f"h{k}").over(upto).alias(f"h{k}") for k in (0, 1)))
    rolling = rolling.join(chunks, ["conv", "chunk"]).select("conv", "turn", *(F.col(f"h{k}").bitwiseXOR(F.col(f"b{k}")).alias(f"h{k}") for k in (0, 1)))
    whole = steps.groupBy("conv").agg(F.max("turn").alias("last"), *both)
    inside = rolling.join(whole.select("conv", "last"), "conv").where("turn < last").select("h0", "h1").distinct()
    return whole.groupBy("h0", "h1").agg(F.min("conv").alias("conv")).join(inside, ["h0", "h1"], "left_anti").select("conv")


def _plain(text: Column) -> Column:
    """The text with a space in any marker it holds, which would end its turn."""
    return reduce(lambda t, m: F.replace(t, F.lit(m), F.lit(m.replace("<|", "< |"))), (OPEN, CLOSE), text)


def format_chats(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation that stays: its id, ``n_turns`` and ``text``, its
    turns in order between turn markers.

    Rows without a conversation id are left out. Repeated rows count once. Turns
    with equal numbers are ordered by role and text, and turns without a number
    come last. Null roles and texts are empty.
    """
    turns = _turns(conversations, conv_col, turn_col, role_col, text_col)
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    kept = turns.join(maximal(turns), "conv", "left_semi").groupBy("conv").agg(ordered.alias("turns"))
    line = lambda t: F.concat(F.lit(OPEN), _plain(t["role"]), F.lit("\n"), _plain(t["text"]), F.lit(CLOSE))
    return kept.select(F.col("conv").alias(conv_col), F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", line), "\n").alias("text"))
