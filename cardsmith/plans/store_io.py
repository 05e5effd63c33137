"""Writing the side outputs of a job run: tournament store, rejects table.

Each run writes into its own folder; a job re-run writes a new folder, so a
path being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsmith.config import materialize
from cardsmith.plans import records as R


def write_side_outputs(decks: DataFrame, tours: DataFrame, out: str) -> DataFrame:
    """Write the gated tournament store (last write per name key) and the deck
    rejects of one run under ``out``. Returns the deck candidates, read once."""
    decks = materialize(decks)
    tstore = R.latest_per_key(R.tournament_gate(tours), "key", R.tournament_order())
    tstore.write.mode("overwrite").parquet(f"{out}/tournaments")
    R.deck_rejects(decks).distinct().write.mode("overwrite").parquet(f"{out}/rejects")
    return decks
