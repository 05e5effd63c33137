"""Shared fixtures: one local Spark session for the whole test run, the folder
of the Parquet table sets, and a helper that builds a small page table."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cardsmith.config import local_session

PAGE_COLUMNS = "page_id long, source string, url string, referer string, crawl_id string, fetched_at timestamp, html string"
T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


@pytest.fixture(scope="session")
def spark():
    return local_session("cardsmith-tests", cores=8, partitions=8)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


def page_rows(*pages):
    """Rows of the page table from (source, url, html[, referer, crawl_id,
    seconds after T0]) tuples; page_id follows the argument order."""
    out = []
    for i, p in enumerate(pages, start=1):
        source, url, html = p[:3]
        referer = p[3] if len(p) > 3 else None
        crawl = p[4] if len(p) > 4 else "c1"
        secs = p[5] if len(p) > 5 else i
        out.append((i, source, url, referer, crawl, T0 + dt.timedelta(seconds=secs), html))
    return out


@pytest.fixture
def make_pages(spark):
    def build(*pages):
        return spark.createDataFrame(page_rows(*pages), PAGE_COLUMNS)

    return build
