"""Stable record keys.

A record key is the first 16 characters of the upper-case hexadecimal MD5 digest
of the UTF-8 bytes of a text. Decks are keyed by ``url || page_part`` (page_part
as decimal text, '' when NULL); tournaments by their name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_key(text: Column) -> Column:
    return F.substring(F.upper(F.md5(text)), 1, 16)


def deck_key(url: Column | str = "url", page_part: Column | str = "page_part") -> Column:
    url = F.col(url) if isinstance(url, str) else url
    part = F.col(page_part) if isinstance(page_part, str) else page_part
    return md5_key(F.concat(url, F.coalesce(part.cast("string"), F.lit(""))))


def tournament_key(name: Column | str = "name") -> Column:
    name = F.col(name) if isinstance(name, str) else name
    return md5_key(name)
