"""The deck store and the tournament store: every site layout run over a batch
of fetched pages, merged last-write-wins.

A batch writes four logs under the store folder, each partitioned by
``batch_id`` and written in overwrite mode for that partition, so re-running a
batch replaces its own rows and nothing else (idempotent):

* ``deck_log``       deck candidates of all layouts (vault decks not yet
                     attached to a tournament, store decks with their id)
* ``tournament_log`` tournament candidates
* ``anchor_log``     vault search pages (the tournaments vault decks attach to)
* ``store_ids``      store deck ids fetched in the batch and whether they
                     showed the not-found page
* ``txt_log``        text decklists not yet attached to a tournament
* ``page_tour_log``  deck-group page tournaments (what text decklists attach to)

The store is a view over the logs: the store progress mark is computed over
all store ids seen, store decks count only inside the mark's run, vault decks
attach to the latest search page of their crawl among all anchors seen, text
decklists attach to the latest fetch of their referring page among all
batches, the
gates apply, and per key the candidate with the greatest (fetched_at,
page_id, page_part) wins (an equal one already stored stays). Because the
view only depends on the union of the logs, one batch over the whole table
and any stream of smaller batches give the same store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardsmith.config import run_folder
from cardsmith.plans import coverage, league, store, vault
from cardsmith.plans import records as R
from cardsmith.plans.calendar import calendar_candidates
from cardsmith.plans.pages import resolve_redirects
from cardsmith.sources import tables as T

# Where counted records come from.
COUNTED_SOURCES = (*T.PAGE_SOURCES, "calendar")
LOGS = ("deck_log", "tournament_log", "anchor_log", "store_ids", "txt_log", "page_tour_log")


def batch_parts(pages: DataFrame, crawls: DataFrame) -> dict[str, DataFrame]:
    """Run every layout over one batch of pages; returns the four log frames."""
    l_decks, l_tours, _ = league.league_parts(pages)
    search = vault.search_tournaments(pages, crawls)
    v_rows = vault.vault_deck_rows(pages)
    s_decks, s_tours = store.store_decks(pages)
    i_tours = coverage.index_candidates(pages)
    g_decks, g_tours, page_tours = coverage.group_parts(pages)
    v_decks = R.deck_candidates(v_rows)
    decks = l_decks.unionByName(v_decks).unionByName(s_decks).unionByName(g_decks)
    tours = (
        l_tours.unionByName(vault.search_tournament_rows(search))
        .unionByName(s_tours)
        .unionByName(i_tours)
        .unionByName(g_tours)
    )
    sp = pages.filter(F.col("source") == store.SOURCE)
    ids = store.fetched_ids(sp).withColumn("sentinel", F.lit(False))
    sent = store.sentinel_rows(sp).select("deck_id").filter(F.col("deck_id").isNotNull()).withColumn(
        "sentinel", F.lit(True)
    )
    return {
        "deck_log": decks,
        "tournament_log": tours,
        "anchor_log": search.select(*vault.ANCHOR_COLUMNS),
        "store_ids": ids.unionByName(sent).distinct(),
        "txt_log": coverage.txt_rows(pages, crawls),
        "page_tour_log": page_tours.select(*coverage.PAGE_TOUR_COLUMNS),
    }


def write_batch(store_dir: str, batch_id: int, pages: DataFrame, crawls: DataFrame) -> None:
    """Append (or, on a re-run, replace) one batch in the store logs."""
    for name, df in batch_parts(pages, crawls).items():
        df.write.mode("overwrite").parquet(f"{store_dir}/{name}/batch_id={int(batch_id)}")


def _log(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    df = spark.read.option("basePath", f"{store_dir}/{name}").parquet(f"{store_dir}/{name}/batch_id=*")
    # micro-batch ids are longs; partition discovery reads small ones as int
    return df.withColumn("batch_id", F.col("batch_id").cast("long"))


@dataclass
class StoreView:
    """The store as of all batches written so far."""

    decks: DataFrame  # deck store: one row per key
    tournaments: DataFrame  # tournament store: one row per name key
    deck_candidates: DataFrame  # every deck candidate with status and reason
    tournament_candidates: DataFrame  # every tournament candidate, urls resolved
    mark: DataFrame  # one row: source, old_mark, new_mark, n_sentinel


def read_view(spark: SparkSession, store_dir: str, progress: DataFrame, redirects: DataFrame,
              calendar: DataFrame | None = None, batch_id: int | None = None) -> StoreView:
    """The store over all batches, or with ``batch_id`` only what that batch adds:
    its own records, looked up in the pages of all batches, and the store decks
    of any batch that lie between the mark in ``progress`` and the new one."""
    log = _log(spark, store_dir, "deck_log")
    tours = _log(spark, store_dir, "tournament_log")
    anchors = _log(spark, store_dir, "anchor_log").dropDuplicates(["page_id"])
    ids = _log(spark, store_dir, "store_ids")
    mark = store.advance_ids(
        ids.filter(~F.col("sentinel")), ids.filter(F.col("sentinel")), store.store_mark(progress)
    )
    own = F.lit(True) if batch_id is None else F.col("batch_id") == batch_id
    # Decks of other batches only tell which rows are repeated, so their cards stay behind.
    moved = own | (F.col("source") == store.SOURCE)
    decks = log if batch_id is None else log.withColumns({c: F.when(moved, F.col(c)) for c in CARD_COLUMNS})
    # Repeated input rows, in one batch or across batches, count once; the
    # earliest batch that wrote a row keeps it.
    decks = R.first_per_key(decks, ["source", "page_id", "page_part", "url"], [F.col("batch_id")])
    tours = R.first_per_key(
        tours.withColumn("_lk", F.coalesce(F.col("page_id"), F.lit(-1))),
        ["source", "_lk", "name", "url", "line_no"],
        [F.col("batch_id")],
    ).drop("_lk")

    # store decks: only ids inside the run after the mark
    bm = F.broadcast(mark.select("old_mark", "new_mark"))  # one row
    s_id = store.deck_id_of(F.col("url"))
    in_run = lambda df: df.filter(F.col("source") == store.SOURCE).join(
        bm, (s_id > F.col("old_mark")) & (s_id <= F.col("new_mark"))
    ).drop("old_mark", "new_mark")
    store_rows = in_run(decks)
    # Read from the log itself: page ids need none of the decks' other columns.
    store_pages = in_run(log.select("source", "url", "page_id")).select("page_id").distinct()
    # vault decks: attach to the latest search page among all anchors
    v_rows = decks.filter((F.col("source") == vault.SOURCE) & own)
    batch_of = v_rows.select("page_id", "batch_id")
    v_att = vault.attach_tournaments(v_rows.drop("tournament_name", "tournament_url", "tournament_date", "key", "batch_id"), anchors)
    v_att = v_att.join(batch_of, "page_id")
    # text decklists: attach to the latest referring page among all batches
    txt = R.first_per_key(_log(spark, store_dir, "txt_log"), ["page_id"], [F.col("batch_id")]).filter(own)
    page_tours = _log(spark, store_dir, "page_tour_log").dropDuplicates(["page_id"])
    t_att = coverage.attach_referer_tournament(txt.drop("batch_id"), page_tours).join(
        txt.select("page_id", "batch_id"), "page_id"
    )
    others = decks.filter(~F.col("source").isin(store.SOURCE, vault.SOURCE) & own)
    cols = others.columns
    all_decks = (
        others.unionByName(store_rows.select(*cols))
        .unionByName(v_att.select(*cols))
        .unionByName(t_att.select(*cols))
    )
    status = R.deck_status(all_decks)

    deck_store = decks_of(status)

    # tournaments: store ones only for decks in the run; redirects; gate
    t_store = tours.filter(F.col("source") == store.SOURCE).join(store_pages, "page_id", "left_semi")
    t_other = tours.filter((F.col("source") != store.SOURCE) & own)
    t_all = t_other.unionByName(t_store)
    if calendar is not None:
        t_all = t_all.unionByName(calendar_candidates(calendar).withColumn("batch_id", F.lit(0).cast("long")))
    urls = t_all.select("url").filter(F.col("url").isNotNull()).distinct()
    resolved = resolve_redirects(urls, redirects)
    t_all = t_all.join(resolved, "url", "left").withColumn("url", F.coalesce("resolved", "url")).drop("resolved")
    return StoreView(deck_store, tournaments_of(t_all), status, t_all, mark)


DECK_STORE_COLUMNS = [
    "key", "source", "url", "page_part", "name", "author", "place", "deck_format",
    "tournament_name", "tournament_url", "tournament_date", "page_id", "fetched_at", "batch_id",
]
CARD_COLUMNS = ["mainboard", "sideboard", "commandzone"]


def run_whole_table(spark: SparkSession, base: str, batch_id: int = 0, recovered: bool = False) -> tuple[str, StoreView]:
    """Run every layout over the whole page table (with the ``recovered`` pages,
    if asked) as one batch into a new store folder; write the store, rejects,
    counts and the advanced mark."""
    store_dir = run_folder(spark, "store")
    pages = T.read_all_pages(spark, base) if recovered else T.read_pages(spark, base)
    write_batch(store_dir, batch_id, pages, T.read_crawls(spark, base))
    view = read_view(spark, store_dir, T.read_progress(spark, base), T.read_redirects(spark, base))
    publish(view, store_dir)
    return store_dir, view


def decks_of(candidates: DataFrame) -> DataFrame:
    """The deck store from candidates with their status: stored ones, the
    greatest (fetched_at, page_id, page_part) per key, earlier batch on ties."""
    stored = candidates.filter(F.col("status") == "stored").drop("status", "reason", "faults")
    return R.latest_per_key(stored, "key", R.deck_order() + [-F.col("batch_id")])


def tournaments_of(candidates: DataFrame) -> DataFrame:
    """The tournament store from candidates: those with a name and a date, the latest
    per name key."""
    return R.latest_per_key(R.tournament_gate(candidates), "key", R.tournament_order() + [-F.col("batch_id")])


def _counted(candidates: DataFrame, stored: Column, seen: Observation) -> DataFrame:
    """The candidates; whatever is done with them counts them and the stored ones per
    source in ``seen``."""
    return candidates.observe(seen, *(
        F.count_if((F.col("source") == source) & kind).alias(f"{source}/{outcome}")
        for source in COUNTED_SOURCES for outcome, kind in (("candidate", F.lit(True)), ("stored", F.coalesce(stored, F.lit(False))))
    ))


def publish(view: StoreView, store_dir: str) -> None:
    """Write the current store tables next to the logs (a new version per call).

    The candidates are written first, and the stores and rejects are read from
    these tables instead of each deriving the candidates from the logs again.
    Records are counted as they are written, in the last stage of that write:
    earlier stages may run twice when an executor is lost, and would count twice."""
    spark = view.decks.sparkSession
    seen = {"deck": Observation(), "tournament": Observation()}

    def written(name: str, candidates: DataFrame) -> DataFrame:
        candidates.write.mode("overwrite").parquet(f"{store_dir}/{name}")
        return spark.read.parquet(f"{store_dir}/{name}")

    decks = written("deck_candidates", _counted(view.deck_candidates, F.col("status") == "stored", seen["deck"]))
    tours = written("tournament_candidates", _counted(view.tournament_candidates, R.passes_tournament_gate(), seen["tournament"]))
    decks_of(decks).write.mode("overwrite").parquet(f"{store_dir}/decks")
    tournaments_of(tours).write.mode("overwrite").parquet(f"{store_dir}/tournaments")
    R.rejected(decks).write.mode("overwrite").parquet(f"{store_dir}/rejects")
    store.write_mark(view.mark, f"{store_dir}/progress")
    rows = [row for kind, counts in seen.items() for row in record_count_rows(kind, counts.get)]
    spark.createDataFrame(rows, "source string, record_type string, outcome string, n long").write.mode("overwrite").parquet(f"{store_dir}/counts")


def record_count_rows(kind: str, counts: dict[str, int]) -> list[tuple[str, str, str, int]]:
    """Source, record type, outcome and number for each source that had candidates."""
    rows = []
    for source in COUNTED_SOURCES:
        every, stored = counts[f"{source}/candidate"], counts[f"{source}/stored"]
        if every:
            rows += [(source, kind, outcome, n) for outcome, n in (("candidate", every), ("stored", stored), ("rejected", every - stored))]
    return rows


def merge_later_pages(spark: SparkSession, store_dir: str, batch_id: int, pages: DataFrame, crawls: DataFrame,
                      redirects: DataFrame) -> str:
    """Merge pages that came later into the stores published under ``store_dir``.

    Returns the folder of the merged stores, with the batch's rejects and the
    advanced mark. What an earlier run published is read and never changed, so
    running a batch again gives the same stores. Decks that an earlier run
    rejected are not tried again.
    """
    write_batch(store_dir, batch_id, pages, crawls)
    new = read_view(spark, store_dir, spark.read.parquet(f"{store_dir}/progress"), redirects, batch_id=batch_id)
    out = f"{store_dir}/after_batch_{int(batch_id)}"
    new.deck_candidates.write.mode("overwrite").parquet(f"{out}/deck_candidates")
    candidates = spark.read.parquet(f"{out}/deck_candidates")
    for name, added, order in (
        ("decks", decks_of(candidates), R.deck_order()),
        ("tournaments", new.tournaments, R.tournament_order()),
    ):
        both = spark.read.parquet(f"{store_dir}/{name}").unionByName(added)
        R.latest_per_key(both, "key", [*order, -F.col("batch_id")]).write.mode("overwrite").parquet(f"{out}/{name}")
    R.rejected(candidates).write.mode("overwrite").parquet(f"{out}/rejects")
    store.write_mark(new.mark, f"{out}/progress")
    return out


def store_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Merge the recovered pages into the stores of the fetched ones, and tell
    which stored decks they added or replaced."""
    before, _ = run_whole_table(spark, base)
    after = merge_later_pages(
        spark, before, 1, T.read_table(spark, base, "recovered_pages"), T.read_crawls(spark, base), T.read_redirects(spark, base)
    )
    old = spark.read.parquet(f"{before}/decks").select("key", F.col("page_id").alias("previous_page_id"))
    return spark.read.parquet(f"{after}/decks").join(old, "key", "left").select(
        "key", "source", "page_id", "fetched_at", "previous_page_id",
        F.when(F.col("previous_page_id").isNull(), "added")
        .when(F.col("previous_page_id") != F.col("page_id"), "replaced")
        .otherwise("kept").alias("outcome"),
    )


_STORES: dict[tuple, str] = {}


def _store_key(spark: SparkSession, base: str, recovered: bool) -> tuple:
    tables = ["fetched_pages", "recovered_pages"] if recovered else ["fetched_pages"]
    return spark.sparkContext.applicationId, base, *(T.table_version(spark, base, name) for name in tables)


def deck_store_folder(spark: SparkSession, base: str, recovered: bool = False) -> str:
    """Folder of the published store for this page table, built on first use
    in the session and again when the table's files have changed (the analytics
    read the store, as a team reads its table)."""
    key = _store_key(spark, base, recovered)
    if key not in _STORES:
        _STORES[key], _ = run_whole_table(spark, base, recovered=recovered)
    return _STORES[key]


def deck_store(spark: SparkSession, base: str, recovered: bool = False) -> DataFrame:
    """The deck store (with card lists) built from the whole page table."""
    return spark.read.parquet(f"{deck_store_folder(spark, base, recovered)}/decks")


def all_sources_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Every layout over the page table as one batch, merged into the deck
    store; returns the store rows."""
    store_dir, _ = run_whole_table(spark, base)
    _STORES[_store_key(spark, base, False)] = store_dir
    return spark.read.parquet(f"{store_dir}/decks").select(*DECK_STORE_COLUMNS)


def record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per layout and outcome of one run over the whole table."""
    return spark.read.parquet(f"{deck_store_folder(spark, base)}/counts")
