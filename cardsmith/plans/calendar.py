"""The events spreadsheet export: one row per CSV line, cells by position.

The first line is the heading row. Every cell has its Unicode dashes turned
into '-'; the city loses '*' marks and surrounding blanks; the format cell is
classified by its keyword list; the dates cell is parsed as a date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsmith.functions.dates import add_date_range
from cardsmith.functions.formats import calendar_format
from cardsmith.functions.text import plain_dashes, ustrip
from cardsmith.plans import records as R
from cardsmith.sources import tables as T

CELLS = ["c0", "c1", "c2", "c3", "c4", "c5", "c6"]


def body_lines(calendar: DataFrame) -> DataFrame:
    """All lines but the heading (the smallest line_no)."""
    head = calendar.agg(F.min("line_no").alias("_head"))
    # One value: broadcasting it is bounded.
    return calendar.join(F.broadcast(head), F.col("line_no") > F.col("_head")).drop("_head")


def calendar_rows(calendar: DataFrame) -> DataFrame:
    """line_no, event, city, tournament_format, start_date, end_date."""
    b = body_lines(calendar)
    b = b.select("line_no", *[plain_dashes(F.col(c)).alias(c) for c in CELLS])
    b = add_date_range(b, F.col("c6"))
    return b.select(
        "line_no",
        F.col("c1").alias("event"),
        ustrip(F.regexp_replace("c3", r"\*", "")).alias("city"),
        calendar_format(F.col("c5")).alias("tournament_format"),
        "start_date",
        "end_date",
    )


def calendar_tournaments(spark: SparkSession, base: str) -> DataFrame:
    """Tournaments of the events spreadsheet, one per line."""
    return calendar_rows(T.read_calendar(spark, base))


def date_range_parse(spark: SparkSession, base: str) -> DataFrame:
    """Start and end date of every dates cell of the spreadsheet."""
    b = add_date_range(body_lines(T.read_calendar(spark, base)), F.col("c6"))
    return b.select("line_no", F.col("c6").alias("dates_text"), "start_date", "end_date")


def calendar_candidates(calendar: DataFrame) -> DataFrame:
    """Tournament candidates of the spreadsheet (no fetch; ordered by line)."""
    r = calendar_rows(calendar)
    return R.tournament_candidates(
        r.select(
            F.lit("calendar").alias("source"),
            "line_no",
            F.col("event").alias("name"),
            "tournament_format",
            "start_date",
            "end_date",
        )
    )


# Reference SQL (DuckDB, tables as views under their names) stating what
# the jobs above return; the tests compare each job with it. The shared part
# cleans the dashes and reads the dates cell with the same one-pattern rule.

CALENDAR_DATES_SQL = """
WITH b AS (SELECT * FROM event_calendar WHERE line_no > (SELECT min(line_no) FROM event_calendar)),
c AS (
  SELECT line_no, c6 AS raw6,
         translate(c1, '‐‑‒–—―−', '-------') AS c1,
         translate(c3, '‐‑‒–—―−', '-------') AS c3,
         translate(c5, '‐‑‒–—―−', '-------') AS c5,
         trim(translate(c6, '‐‑‒–—―−', '-------')) AS t
  FROM b),
g AS (
  SELECT *,
    regexp_extract(t, '^([A-Za-z]+)\\s+([0-9]{1,2})(?:\\s*,\\s*([0-9]{4}))?(?:\\s*-\\s*(?:([A-Za-z]+)\\s+)?([0-9]{1,2})(?:\\s*,\\s*([0-9]{4}))?)?$',
                   ['m1', 'd1', 'y1', 'm2', 'd2', 'y2']) AS x
  FROM c),
h AS (
  SELECT *, x.m1 AS m1, x.d1 AS d1, x.y1 AS y1, x.m2 AS m2, x.d2 AS d2, x.y2 AS y2 FROM g),
s AS (
  SELECT *,
    (y1 <> '' AND m2 = '' AND d2 = '' AND y2 = '')
    OR (y1 = '' AND m2 = '' AND d2 <> '' AND y2 <> '')
    OR (y1 = '' AND m2 <> '' AND d2 <> '' AND y2 <> '')
    OR (y1 <> '' AND m2 <> '' AND d2 <> '' AND y2 <> '') AS shape_ok
  FROM h),
mo AS (
  SELECT *,
    list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(m1)) AS mn1,
    list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(CASE WHEN m2 <> '' THEN m2 ELSE m1 END)) AS mn2
  FROM s),
dt AS (
  SELECT *,
    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(CASE WHEN y1 <> '' THEN y1 ELSE y2 END AS INTEGER), mn1, TRY_CAST(d1 AS INTEGER)) AS DATE) AS sd,
    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(CASE WHEN y2 <> '' THEN y2 ELSE y1 END AS INTEGER), mn2, TRY_CAST(CASE WHEN d2 <> '' THEN d2 ELSE d1 END AS INTEGER)) AS DATE) AS ed
  FROM mo WHERE TRUE),
r AS (
  SELECT *, (m1 <> '' AND shape_ok AND mn1 IS NOT NULL AND mn2 IS NOT NULL AND sd IS NOT NULL AND ed IS NOT NULL AND ed >= sd) AS ok FROM dt)
"""

CALENDAR_TOURNAMENTS_SQL = CALENDAR_DATES_SQL + """
SELECT line_no, c1 AS event, trim(replace(c3, '*', '')) AS city,
       CASE WHEN contains(c5, 'Modern') THEN 'Modern' WHEN contains(c5, 'Standard') THEN 'Standard'
            WHEN contains(c5, 'Commander') THEN 'Commander' WHEN contains(c5, 'Legacy') THEN 'Legacy'
            WHEN contains(c5, 'Tiny Leaders') THEN 'Tiny Leaders' ELSE 'Not Supported' END AS tournament_format,
       CASE WHEN ok THEN sd END AS start_date, CASE WHEN ok THEN ed END AS end_date
FROM r
"""

DATE_RANGE_PARSE_SQL = CALENDAR_DATES_SQL + """
SELECT line_no, raw6 AS dates_text, CASE WHEN ok THEN sd END AS start_date, CASE WHEN ok THEN ed END AS end_date FROM r
"""
