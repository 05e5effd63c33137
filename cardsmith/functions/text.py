"""Text helpers as Column -> Column functions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode dash characters that text cleaning turns into '-':
# U+2010 hyphen, U+2011 non-breaking hyphen, U+2012 figure dash, U+2013 en dash,
# U+2014 em dash, U+2015 horizontal bar, U+2212 minus sign.
UNICODE_DASHES = "‐‑‒–—―−"

# Java regex white space is ASCII unless (?U) is set; page text uses NBSP and
# other Unicode spaces, so every strip uses the Unicode class.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (like Python str.strip)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def strip_tags(c: Column | str) -> Column:
    """Remove every ``<...>`` tag."""
    return F.regexp_replace(_col(c), r"<[^>]+>", "")


def plain_dashes(c: Column | str) -> Column:
    """Turn each Unicode dash character into '-'."""
    return F.translate(_col(c), UNICODE_DASHES, "-" * len(UNICODE_DASHES))


def nonempty(c: Column | str) -> Column:
    """NULL for '' so that coalesce can fall through to the next choice."""
    col = _col(c)
    return F.when(col != "", col)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
