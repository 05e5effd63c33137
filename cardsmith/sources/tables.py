"""Readers for the page table and its side tables.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Readers only
declare the scan; Catalyst prunes the columns a job uses and pushes its filters
(``source = 'store'`` and the like) into the Parquet reader.

``fetched_pages`` may hold exact repeated rows (same ``page_id``). The readers
never de-duplicate the page table itself: that would shuffle every html body.
Jobs extract their small rows first and de-duplicate those by ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_SOURCES = ("league", "store", "coverage", "vault")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_pages(spark: SparkSession, base: str, source: str | None = None) -> DataFrame:
    """The fetched page table, optionally restricted to one site layout."""
    df = read_table(spark, base, "fetched_pages")
    if source is not None:
        df = df.filter(F.col("source") == source)
    return df


def read_all_pages(spark: SparkSession, base: str) -> DataFrame:
    """The fetched pages and those recovered later, as one page table."""
    return read_pages(spark, base).unionByName(read_table(spark, base, "recovered_pages"))


def table_version(spark: SparkSession, base: str, name: str) -> int:
    """A number that changes when the files of a table do. Reads no columns."""
    files = read_table(spark, base, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0


def read_crawls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "crawl_runs")


def read_link_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "link_rules")


def read_site_domains(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "site_domains")


def read_known_decks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "known_decks")


def read_redirects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "redirects")


def read_progress(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "progress_marks")


def read_calendar(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "event_calendar")
