"""Reachability over the link graph: breadth-first search as a loop of joins.

Each round joins the frontier to the edge table on (crawl_id, url) and removes
urls already reached with an anti join, so every url is expanded once, at its
smallest depth, and cycles end. The edge table is hash-partitioned on the join
key and checkpointed once, so a round shuffles only the (small) frontier; the
reached set is checkpointed every round to keep the plan short and to survive a
lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsmith.config import checkpoint_root


def reachable(
    seeds: DataFrame,
    edges: DataFrame,
    fetched: DataFrame,
    max_depth: int | None = None,
) -> DataFrame:
    """Smallest hop count from the seeds to every reachable url, per crawl.

    seeds:   crawl_id, url          (depth 0)
    edges:   crawl_id, src, dst     (src a fetched url of the crawl)
    fetched: crawl_id, url          (urls fetched in the crawl)
    Returns crawl_id, url, depth, fetched.
    """
    spark = seeds.sparkSession
    checkpoint_root(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = (
        edges.select("crawl_id", F.col("src").alias("url"), "dst")
        .distinct()
        .repartition(n_parts, "crawl_id", "url")
        .checkpoint(eager=True)
    )
    reached = seeds.select("crawl_id", "url").distinct().withColumn("depth", F.lit(0))
    reached = reached.checkpoint(eager=True)
    frontier = reached
    depth = 0
    while max_depth is None or depth < max_depth:
        nxt = (
            frontier.select("crawl_id", "url")
            .join(e, ["crawl_id", "url"])
            .select("crawl_id", F.col("dst").alias("url"))
            .distinct()
            .join(reached.select("crawl_id", "url"), ["crawl_id", "url"], "left_anti")
            .withColumn("depth", F.lit(depth + 1))
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
        depth += 1
    f = fetched.select("crawl_id", "url").distinct().withColumn("fetched", F.lit(True))
    return reached.join(f, ["crawl_id", "url"], "left").select(
        "crawl_id",
        "url",
        F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
    )
