"""Order-dependent operators over a whole table without a single-partition
window.

A window with no ``partitionBy`` sends every row to one task. These helpers
split the order key into fixed-width buckets instead: the window runs inside
each bucket (one task per bucket, bounded by the bucket width), and a second
window over one summary row per bucket carries the value across bucket
boundaries. The bucket table is tiny next to the input (one row per
non-empty bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 20


def _bucket(col: str, bits: int):
    return F.shiftright(F.col(col), bits)


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over rows with a smaller ``order_col``
    (NULL for the first row). ``order_col`` is a non-negative integer, unique."""
    b = df.withColumn("_b", _bucket(order_col, bits))
    w_in = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max(value_col).over(w_in))
    per = b.groupBy("_b").agg(F.max(value_col).alias("_bmax"))
    w_b = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per.withColumn("_carry", F.max("_bmax").over(w_b)).select("_b", "_carry")
    # One row per bucket; adaptive execution broadcasts it when it is small.
    out_df = b.join(carry, "_b", "left")
    return out_df.withColumn(
        out,
        F.when(F.col("_in").isNull(), F.col("_carry"))
        .when(F.col("_carry").isNull(), F.col("_in"))
        .otherwise(F.greatest("_in", "_carry")),
    ).drop("_b", "_in", "_carry")


def successor(df: DataFrame, col: str, out: str, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``out`` = the next greater value of ``col`` (distinct values), NULL
    for the greatest."""
    b = df.select(col).distinct().withColumn("_b", _bucket(col, bits))
    w_in = Window.partitionBy("_b").orderBy(col)
    b = b.withColumn("_next_in", F.lead(col).over(w_in))
    per = b.groupBy("_b").agg(F.min(col).alias("_bmin"))
    w_b = Window.orderBy("_b")
    nxt = per.withColumn("_next_b", F.lead("_bmin").over(w_b)).select("_b", "_next_b")
    return (
        b.join(nxt, "_b", "left")
        .withColumn(out, F.coalesce("_next_in", "_next_b"))
        .drop("_b", "_next_in", "_next_b")
    )
