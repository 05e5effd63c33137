"""Results of events: who played, with which deck, and how well.

The sites list the same event under different names and the same player with
different decks or spellings. Here a player counts once per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsmith.functions.keys import tournament_key
from cardsmith.plans.analytics import with_player
from cardsmith.plans.upsert import deck_store
from cardsmith.plans.variants import same_events

# The place that layouts store when a page doesn't tell it.
UNKNOWN_PLACE = 99999


def players_of_events(decks: DataFrame, events: DataFrame) -> DataFrame:
    """One row per event, date and player of a deck store: best place, the deck that
    reached it (the latest fetched if there are several), number of decks and sources.

    ``events`` gives tournament names (``name``) their ``event_key``; other names are
    events of their own. Names recur, so each date is an event of its own. Decks
    without a tournament name, date or player are left out.
    """
    rows = with_player(decks.where(F.col("tournament_name").isNotNull() & F.col("tournament_date").isNotNull()))
    rows = rows.join(events.select(F.col("name").alias("tournament_name"), "event_key"), "tournament_name", "left")
    place = F.when(F.col("place") != UNKNOWN_PLACE, F.col("place"))
    best = F.struct(
        place.isNull().alias("unplaced"), place.alias("place"),
        (-F.unix_micros("fetched_at")).alias("age"), (-F.col("page_id")).alias("page"), "key",
    )
    found = rows.groupBy(
        F.coalesce("event_key", tournament_key("tournament_name")).alias("event_key"), "tournament_date", "player"
    ).agg(F.min(best).alias("best"), F.count("*").alias("n_decks"), F.sort_array(F.collect_set("source")).alias("sources"))
    return found.select(
        "event_key", "tournament_date", "player", F.col("best.place").alias("place"), F.col("best.key").alias("deck_key"), "n_decks", "sources"
    )


def event_results(spark: SparkSession, base: str) -> DataFrame:
    """Players of every event with their best place and deck, over all sites."""
    return players_of_events(deck_store(spark, base, recovered=True), same_events(spark, base))
