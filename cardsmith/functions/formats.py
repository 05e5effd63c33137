"""Game-format classification by keyword lists: the first list entry found in
the text wins, whatever its position in the text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# League page titles: keyword found in the lower-cased title -> format.
LEAGUE_FORMATS = (
    ("modern", "Modern"),
    ("standard", "Standard"),
    ("commander", "Commander"),
    ("edh", "Commander"),
    ("tiny", "TinyLeaders"),
    ("pauper", "Pauper"),
    ("legacy", "Legacy"),
)
# Coverage index lines: case-sensitive keywords, each its own format.
INDEX_FORMATS = ("Modern", "Standard", "Commander", "Tiny Leaders")
# Events spreadsheet format cells: case-sensitive keywords.
CALENDAR_FORMATS = ("Modern", "Standard", "Commander", "Legacy", "Tiny Leaders")
# Coverage deck-group article paragraphs, in priority order.
ARTICLE_FORMATS = ("Modern", "Standard", "Legacy")

NOT_SUPPORTED = "Not Supported"


def classify(text: Column, rules, default: str | None, lower: bool = False) -> Column:
    """First rule whose keyword the text contains -> its format, else default.

    ``rules`` is a sequence of keywords (format = keyword) or of
    (keyword, format) pairs. NULL text gives the default.
    """
    t = F.lower(text) if lower else text
    out = None
    for r in rules:
        kw, fmt = (r, r) if isinstance(r, str) else r
        cond = F.coalesce(t.contains(kw), F.lit(False))
        out = F.when(cond, F.lit(fmt)) if out is None else out.when(cond, F.lit(fmt))
    return out.otherwise(F.lit(default))


def league_format(title: Column) -> Column:
    return classify(title, LEAGUE_FORMATS, "", lower=True)


def index_format(text: Column) -> Column:
    return classify(text, INDEX_FORMATS, NOT_SUPPORTED)


def calendar_format(text: Column) -> Column:
    return classify(text, CALENDAR_FORMATS, NOT_SUPPORTED)


def article_format(text: Column) -> Column:
    """Modern > Standard > Legacy inside one paragraph; NULL when none."""
    return classify(text, ARTICLE_FORMATS, None)
