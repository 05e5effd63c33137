"""Records that mean one thing under several names: spellings of card names,
and tournaments that were stored once for each name they were announced by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsmith.functions.names import folded_name
from cardsmith.operators.components import connected
from cardsmith.plans import monitor, upsert


def name_spellings(decks: DataFrame) -> DataFrame:
    """Card names of a deck store that have other spellings: ``name``,
    ``group_name`` (the smallest of its spellings), the ``sources`` that use it
    and ``n_decks``. Missing and blank names are left out."""
    names = lambda zone: F.coalesce(F.transform(zone, lambda c: c["name"]), F.array().cast("array<string>"))
    cards = F.array_distinct(F.concat(*(names(z) for z in upsert.CARD_COLUMNS)))
    used = decks.select("source", F.explode(cards).alias("name")).where(F.col("name").rlike(r"(?U)\S"))
    spelt = used.groupBy("name").agg(F.sort_array(F.collect_set("source")).alias("sources"), F.count("*").alias("n_decks"))
    spelt = spelt.withColumn("folded", folded_name(F.col("name")))
    groups = spelt.groupBy("folded").agg(F.min("name").alias("group_name"), F.count("*").alias("n")).where("n > 1")
    return spelt.join(groups, "folded").select("name", "group_name", "sources", "n_decks")


def card_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Spellings of stored card names that differ only in case, accents,
    apostrophes or white space: they show where site layouts drift apart."""
    return name_spellings(upsert.deck_store(spark, base, recovered=True))


def decks_per_event(spark: SparkSession, base: str) -> DataFrame:
    """Stored decks that name each stored tournament, and the spread of their
    dates. Events with few decks are often split over several names."""
    decks = upsert.deck_store(spark, base, recovered=True).groupBy(F.col("tournament_name").alias("name")).agg(
        F.count("*").alias("n"), F.min("tournament_date").alias("first_date"), F.max("tournament_date").alias("last_date")
    )
    events = monitor.gated_tournaments(spark, base, resolve=False, recovered=True).select("key", "name")
    return events.join(decks, "name", "left").select(
        "key", "name", F.coalesce("n", F.lit(0)).alias("n_decks"), "first_date", "last_date",
        F.date_diff("last_date", "first_date").alias("span_days"),
    )


def one_event(tournaments: DataFrame) -> DataFrame:
    """Tournaments (key, name, url) with the event they belong to: those with
    equal urls or with spellings of one name are one event, over any number of
    steps. ``event_key`` is the smallest key of the event."""
    t = tournaments.select("key", "name", "url", folded_name(F.col("name")).alias("folded")).checkpoint()

    def links(by: str) -> DataFrame:
        least = t.where(F.col(by).isNotNull()).groupBy(by).agg(F.min("key").alias("v"))
        return t.join(least, by).select(F.col("key").alias("u"), "v")

    roots = connected(links("url").unionByName(links("folded"))).withColumnRenamed("node", "key")
    found = t.join(roots, "key", "left").select("key", "name", F.coalesce("root", "key").alias("event_key"))
    sizes = found.groupBy("event_key").agg(F.count("*").alias("n_names"))
    return found.join(sizes, "event_key").select("key", "name", "event_key", "n_names")


def same_events(spark: SparkSession, base: str) -> DataFrame:
    """Stored tournaments that are one event under several names."""
    return one_event(monitor.gated_tournaments(spark, base, resolve=True, recovered=True))
