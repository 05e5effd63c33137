"""Loading stored decks into an external database that numbers its decks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsmith.config import run_folder
from cardsmith.plans.analytics import long_form
from cardsmith.plans.upsert import deck_store
from cardsmith.sources import tables as T

# New decks are numbered in so many groups at once; a group takes every GROUPS-th id.
GROUPS = 1 << 10


def numbered_new_decks(decks: DataFrame, known: DataFrame) -> DataFrame:
    """Decks whose url isn't in ``known`` (``deck_id, url``), each with a ``deck_id``
    above all known ones. The same tables give the same ids, so a load that failed can
    be run again. Ids have gaps."""
    new = decks.join(known.select("url").where(F.col("url").isNotNull()).distinct(), "url", "left_anti")
    last = known.agg(F.coalesce(F.max("deck_id"), F.lit(0)).alias("last_id"))  # one row
    group = F.pmod(F.xxhash64("key"), F.lit(GROUPS))
    place = F.row_number().over(Window.partitionBy("id_group").orderBy("key"))
    numbered = new.withColumn("id_group", group).withColumn("place", place).crossJoin(F.broadcast(last))
    return numbered.withColumn("deck_id", F.col("last_id") + 1 + F.col("id_group") + (F.col("place") - 1) * GROUPS).drop("id_group", "place", "last_id")


def load_new_decks(decks: DataFrame, known: DataFrame, out: str) -> DataFrame:
    """Write the decks that the database lacks to ``out/decks``, and their cards by deck
    id, zone and position to ``out/deck_cards``. Returns the decks written."""
    spark = decks.sparkSession
    numbered_new_decks(decks, known).write.mode("overwrite").parquet(f"{out}/decks")
    loaded = spark.read.parquet(f"{out}/decks")
    long_form(loaded, "deck_id").drop("key").write.mode("overwrite").parquet(f"{out}/deck_cards")
    return loaded


def load_decks(spark: SparkSession, base: str) -> DataFrame:
    """Stored decks that the external database lacks, under their new ids."""
    loaded = load_new_decks(deck_store(spark, base), T.read_known_decks(spark, base), run_folder(spark, "deck_load"))
    return loaded.select("deck_id", "key", "url")
