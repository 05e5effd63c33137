"""Further cards for every stored deck, learned from what other decks play.

Decks and cards get short vectors by matrix factorisation of who plays what; a card
is suggested where its vector fits the deck's. A deck's format is learned like one
more card, so that decks with few common cards still lean on it. One card of each
deck is hidden while learning: how often it comes back tells how good the
suggestions are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsmith.config import materialize
from cardsmith.plans.upsert import deck_store

MIN_CARDS = 10
SUGGESTED = 10
# Length of the vectors, their penalty and how much more a played card counts than
# one that isn't.
RANK, PENALTY, WEIGHT = 8, 1.0, 1.0
# Names are numbered in so many buckets, each by itself: numbers must fit an int.
BUCKETS = 1 << 10
FORMAT_MARK = "format:\n"


def _numbers(names: DataFrame, name: str, number: str) -> DataFrame:
    """A different int for each of some distinct names."""
    bucket = F.pmod(F.xxhash64(name), F.lit(BUCKETS))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(name))
    return names.withColumn("bucket", bucket).select(name, (F.col("bucket") + (place - 1) * BUCKETS).cast("int").alias(number))


def hidden_and_visible(decks: DataFrame, min_cards: int = MIN_CARDS) -> DataFrame:
    """``key, deck_format, hidden, visible`` of decks with at least ``min_cards``
    different mainboard names. The hidden one is that with the least MD5 digest of
    key and name."""
    names = F.array_distinct(F.filter(F.transform("mainboard", lambda c: c["name"]), lambda n: n.isNotNull()))
    rows = decks.select("key", "deck_format", names.alias("names")).where(F.size("names") >= min_cards)
    hidden = F.array_min(F.transform("names", lambda n: F.struct(F.md5(F.concat("key", n).cast("binary")).alias("digest"), n.alias("name"))))["name"]
    rows = rows.withColumn("hidden", hidden)
    return rows.select("key", "deck_format", "hidden", F.array_remove("names", F.col("hidden")).alias("visible"))


def suggest(split: DataFrame, n: int = SUGGESTED, seed: int = 1) -> DataFrame:
    """``key, rank, card, score``: the ``n`` best further cards of each deck of
    ``hidden_and_visible``, or all there are."""
    from pyspark.ml.recommendation import ALS

    ids = materialize(_numbers(split.select("key"), "key", "deck"))
    rows = split.join(ids, "key")
    own = F.when(F.col("deck_format") != "", F.array(F.concat(F.lit(FORMAT_MARK), "deck_format")))
    played = rows.select("deck", F.explode(F.concat("visible", F.coalesce(own, F.array().cast("array<string>")))).alias("card"))
    cards = materialize(_numbers(played.select("card").distinct(), "card", "item"))
    played = materialize(played.join(cards, "card").select("deck", "item", F.lit(1.0).alias("plays")))
    longest = split.agg(F.max(F.size("visible"))).first()[0]
    if longest is None:
        return split.select("key", F.lit(0).alias("rank"), F.col("hidden").alias("card"), F.lit(0.0).alias("score"))
    formats = cards.where(F.startswith("card", F.lit(FORMAT_MARK))).count()
    model = ALS(userCol="deck", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=RANK, regParam=PENALTY, alpha=WEIGHT, maxIter=10, seed=seed).fit(played)
    # Enough that n are left without the deck's own cards and the formats.
    best = model.recommendForAllUsers(n + longest + formats).select("deck", F.explode("recommendations").alias("r"))
    best = best.select("deck", "r.item", F.round("r.rating", 5).cast("double").alias("score")).join(played.select("deck", "item"), ["deck", "item"], "left_anti")
    best = best.join(cards.where(~F.startswith("card", F.lit(FORMAT_MARK))), "item").join(ids, "deck")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(F.col("score").desc(), "card")))
    return ranked.where(F.col("rank") <= n).select("key", "rank", "card", "score")


def hit_rates(split: DataFrame, suggested: DataFrame, n: int = SUGGESTED) -> DataFrame:
    """One row: the share of decks whose hidden card is suggested (``share``), and the
    share when each deck is given the ``n`` cards that most decks of its format play
    and it doesn't (``popular_share``)."""
    hits = suggested.join(split.select("key", F.col("hidden").alias("card")), ["key", "card"]).select("key", F.lit(1).alias("hit"))
    by_format = split.select(F.coalesce("deck_format", F.lit("")).alias("f"), F.explode("visible").alias("card")).groupBy("f", "card").agg(F.count("*").alias("n"))
    longest = split.agg(F.max(F.size("visible"))).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("f").orderBy(F.col("n").desc(), "card"))
    top = by_format.withColumn("place", place).where(F.col("place") <= n + longest).groupBy("f").agg(F.array_sort(F.collect_list(F.struct("place", "card"))).alias("top"))
    popular = F.slice(F.filter("top", lambda t: ~F.array_contains("visible", t["card"])), 1, n)
    decks = split.withColumn("f", F.coalesce("deck_format", F.lit(""))).join(top, "f", "left").join(hits, "key", "left")
    return decks.agg(
        F.avg(F.coalesce("hit", F.lit(0))).alias("share"),
        F.avg(F.exists(popular, lambda t: t["card"] == F.col("hidden")).cast("int")).alias("popular_share"),
    )


def deck_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Ten further cards for every stored deck."""
    return suggest(materialize(hidden_and_visible(deck_store(spark, base))))
