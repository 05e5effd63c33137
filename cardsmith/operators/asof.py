"""As-of join and ordered neighbours, without one task per hot key.

``latest_before`` gives each probe row the anchor row of the same key with the
greatest (fetched_at, page_id) not after the probe. A plain window per key
sends all rows of a key to one task, and one key (a crawl, a much-refetched
url) may hold a large share of all rows. Rows are therefore bucketed by
(key, hour of fetched_at): the window runs inside each bucket, and the last
anchor of earlier hours comes from a summary table with one row per
(key, hour).

``previous_value`` gives each row the value of the row before it in
(fetched_at, page_id) order within its key, with the same bucketing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000


def _hour(ts: str = "fetched_at") -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS))


def latest_before(
    probes: DataFrame,
    anchors: DataFrame,
    value_cols: list[str],
    probe_key: str = "crawl_id",
    anchor_key: str = "crawl_id",
    strict_page_order: bool = True,
) -> DataFrame:
    """Add ``anchor_page_id`` and ``value_cols`` of the matching anchor.

    probes:  page_id, fetched_at, <probe_key>, other columns (kept)
    anchors: page_id, fetched_at, <anchor_key>, value_cols
    strict_page_order: anchors must be <= the probe in (fetched_at, page_id);
    otherwise every anchor with fetched_at <= the probe's qualifies.
    Probes are unique by page_id.
    """
    a = anchors.select(
        F.col(anchor_key).alias("_k"), "fetched_at", "page_id", _hour().alias("_h"),
        F.lit(0).alias("_probe"),
        F.struct(F.col("page_id").alias("anchor_page_id"), *value_cols).alias("_anchor"),
    )
    p = probes.select(
        F.col(probe_key).alias("_k"), "fetched_at", "page_id", _hour().alias("_h"),
        F.lit(1).alias("_probe"),
        F.lit(None).cast(a.schema["_anchor"].dataType).alias("_anchor"),
    )
    order = ["fetched_at", "page_id", "_probe"] if strict_page_order else ["fetched_at", "_probe", "page_id"]
    w = Window.partitionBy("_k", "_h").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    u = a.unionByName(p).withColumn("_in", F.last("_anchor", ignorenulls=True).over(w))
    last_in_hour = a.groupBy("_k", "_h").agg(
        F.max_by("_anchor", F.struct("fetched_at", "page_id")).alias("_hl")
    )
    # Per probe hour: the last anchor of any earlier hour of the key.
    wb = Window.partitionBy("_k").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    hour_carry = (
        p.select("_k", "_h").distinct()
        .join(last_in_hour, ["_k", "_h"], "full")
        .withColumn("_before", F.last("_hl", ignorenulls=True).over(wb))
        .select("_k", "_h", "_before")
    )
    got = (
        u.filter(F.col("_probe") == 1)
        .join(hour_carry, ["_k", "_h"], "left")
        .select("page_id", F.coalesce("_in", "_before").alias("_last"))
        .dropDuplicates(["page_id"])
    )
    out = probes.join(got, "page_id", "left")
    return out.select(
        *probes.columns, *[F.col("_last")[c].alias(c) for c in ["anchor_page_id", *value_cols]]
    )


def previous_value(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Add ``out`` = struct(found BOOLEAN, v) of the previous row of the same
    key in (fetched_at, page_id) order; found is false for the first row.
    Rows are unique by page_id."""
    b = df.withColumn("_h", _hour())
    w_in = Window.partitionBy(key, "_h").orderBy("fetched_at", "page_id")
    b = b.withColumn("_rn", F.row_number().over(w_in)).withColumn("_lag", F.lag(value).over(w_in))
    per = b.groupBy(key, "_h").agg(F.max_by(value, F.struct("fetched_at", "page_id")).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_h")
    per = per.withColumn("_prev_bucket", F.lag(F.struct(F.lit(True).alias("found"), F.col("_last").alias("v"))).over(wb))
    b = b.join(per.select(key, "_h", "_prev_bucket"), [key, "_h"], "left")
    prev = F.when(
        F.col("_rn") > 1, F.struct(F.lit(True).alias("found"), F.col("_lag").alias("v"))
    ).otherwise(
        F.coalesce(
            F.col("_prev_bucket"),
            F.struct(F.lit(False).alias("found"), F.lit(None).cast(df.schema[value].dataType).alias("v")),
        )
    )
    return b.withColumn(out, prev).drop("_h", "_rn", "_lag", "_prev_bucket")


def rank_and_next(df: DataFrame, key: str, value: str, rank_out: str, next_out: str) -> DataFrame:
    """Add ``rank_out`` = 1-based position of the row within its key in
    (fetched_at, page_id) order and ``next_out`` = ``value`` of the next row
    of the key (NULL for the last). Rows are unique by (key, page_id).

    Positions are counted inside (key, hour) buckets and offset by the row
    counts of the key's earlier hours (one summary row per bucket), so a key
    with a third of all rows is still spread over many tasks.
    """
    b = df.withColumn("_h", _hour())
    w_in = Window.partitionBy(key, "_h").orderBy("fetched_at", "page_id")
    b = b.withColumn("_rn", F.row_number().over(w_in)).withColumn("_lead", F.lead(value).over(w_in))
    per = b.groupBy(key, "_h").agg(
        F.count("*").alias("_n"),
        F.min_by(value, F.struct("fetched_at", "page_id")).alias("_first"),
    )
    wb = Window.partitionBy(key).orderBy("_h")
    per = per.withColumn(
        "_before", F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_next_first", F.lead("_first").over(wb))
    b = b.join(per.select(key, "_h", "_n", "_before", "_next_first"), [key, "_h"], "left")
    return (
        b.withColumn(rank_out, (F.col("_before") + F.col("_rn")).cast("int"))
        .withColumn(next_out, F.when(F.col("_rn") < F.col("_n"), F.col("_lead")).otherwise(F.col("_next_first")))
        .drop("_h", "_rn", "_lead", "_n", "_before", "_next_first")
    )
