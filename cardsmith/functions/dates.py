"""Date parsing as Column expressions: long-form dates ('July 1, 2018'),
month-first short dates, free-text date ranges. Unparsable text gives NULL,
never an error (``try_to_date`` under ANSI mode)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsmith.functions.text import plain_dashes

# English month names, in calendar order.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

def month_number(word: Column) -> Column:
    """1..12 for an English month name in any case, else NULL."""
    names = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(names, F.lower(word))


def ymd(year: Column, month: Column, day: Column) -> Column:
    """A DATE from parts; NULL when any part is missing or the date is invalid."""
    return F.try_to_date(
        F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string")),
        "y-M-d",
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


# A month word, white space, 1-2 digit day, ',', white space, 4-digit year.
LONG_DATE = r"([A-Za-z]+)\s+([0-9]{1,2}),\s+([0-9]{4})(?![0-9])"


def parse_long_date(text: Column) -> Column:
    """The first 'Month d, yyyy' in the text as a DATE (NULL if absent or not
    a real date, such as a non-month word or February 30)."""
    m = F.regexp_extract(text, LONG_DATE, 1)
    d = F.regexp_extract(text, LONG_DATE, 2)
    y = F.regexp_extract(text, LONG_DATE, 3)
    return F.when(m != "", ymd(y, month_number(m), d))


def parse_mdy(text: Column) -> Column:
    """Month-first 'm/d/yyyy', else 'm/d/yy' read as 20yy; NULL otherwise."""
    t = F.trim(text)
    full = F.regexp_extract(t, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 0)
    short = F.regexp_extract(t, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$", 0)
    return F.coalesce(
        F.when(
            full != "",
            ymd(
                F.regexp_extract(t, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3),
                F.regexp_extract(t, r"^([0-9]{1,2})/", 1),
                F.regexp_extract(t, r"^[0-9]{1,2}/([0-9]{1,2})/", 1),
            ),
        ),
        F.when(
            short != "",
            ymd(
                F.concat(F.lit("20"), F.regexp_extract(t, r"/([0-9]{2})$", 1)),
                F.regexp_extract(t, r"^([0-9]{1,2})/", 1),
                F.regexp_extract(t, r"^[0-9]{1,2}/([0-9]{1,2})/", 1),
            ),
        ),
    )


# Accepted date-range shapes (after dash cleaning, any case, white space
# allowed around '-'):
#   'Month d, yyyy'                 single day
#   'Month d-e, yyyy'               days of one month
#   'Month d-Month e, yyyy'         across months, one year
#   'Month d, yyyy-Month e, yyyy'   across years
# One pattern covers all four; the shape is told by which groups matched.
DATE_RANGE = (
    r"^([A-Za-z]+)\s+([0-9]{1,2})(?:\s*,\s*([0-9]{4}))?"
    r"(?:\s*-\s*(?:([A-Za-z]+)\s+)?([0-9]{1,2})(?:\s*,\s*([0-9]{4}))?)?$"
)


def _range_ends(m1: Column, d1: Column, y1: Column, m2: Column, d2: Column, y2: Column) -> tuple[Column, Column]:
    """Both dates of a range from its pattern groups; null when these have no accepted
    shape or are no real date."""
    single = (y1 != "") & (m2 == "") & (d2 == "") & (y2 == "")
    days = (y1 == "") & (m2 == "") & (d2 != "") & (y2 != "")
    months = (y1 == "") & (m2 != "") & (d2 != "") & (y2 != "")
    years = (y1 != "") & (m2 != "") & (d2 != "") & (y2 != "")
    shape_ok = (m1 != "") & (single | days | months | years)
    start = ymd(F.when(y1 != "", y1).otherwise(y2), month_number(m1), d1)
    end = ymd(
        F.when(y2 != "", y2).otherwise(y1),
        month_number(F.when(m2 != "", m2).otherwise(m1)),
        F.when(d2 != "", d2).otherwise(d1),
    )
    return F.when(shape_ok, start), F.when(shape_ok, end)


def _in_order(start: Column, end: Column, names: tuple[str, str] = ("start_date", "end_date")) -> Column:
    """struct of both dates; both null unless both are there and in order."""
    return F.struct(F.when(end >= start, start).alias(names[0]), F.when(end >= start, end).alias(names[1]))


def parse_date_range(text: Column) -> Column:
    """struct<start_date DATE, end_date DATE> of a free-text date range.

    Both are NULL for text of no accepted shape, for invalid calendar dates and
    for ranges that end before they start. On large inputs prefer
    ``add_date_range``, which evaluates the pattern once per row.
    """
    t = F.trim(plain_dashes(text))
    g = [F.regexp_extract(t, DATE_RANGE, i) for i in range(7)]
    return _in_order(*_range_ends(*g[1:]))


def add_date_range(df: DataFrame, text: Column, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """``df`` with ``start`` and ``end`` parsed from ``text`` as in
    ``parse_date_range``, for large inputs.

    The cleaned text, the pattern groups and the dates are projected as columns
    first, so each is computed once per row. The two dates then come out of
    an ``inline`` of a one-element array: a filter on them (such as a year
    bound) stays above that step instead of being pushed down with a copy of
    the whole parse in it, which keeps the generated code small.
    """
    tmp = ["_dr_t"] + [f"_dr_{i}" for i in range(1, 7)]
    df = df.withColumn("_dr_t", F.trim(plain_dashes(text)))
    df = df.select("*", *[F.regexp_extract("_dr_t", DATE_RANGE, i).alias(f"_dr_{i}") for i in range(1, 7)])
    keep = [c for c in df.columns if c not in tmp]
    first, last = _range_ends(*[F.col(f"_dr_{i}") for i in range(1, 7)])
    df = df.select(*keep, first.alias("_dr_start"), last.alias("_dr_end"))
    return df.select(*keep, F.inline(F.array(_in_order(F.col("_dr_start"), F.col("_dr_end"), (start, end)))))


def iso(d: Column | str) -> Column:
    """DATE as 'yyyy-MM-dd' text (export only)."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy-MM-dd")
