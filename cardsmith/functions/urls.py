"""Url helpers as Column expressions: relative-url resolution, host, query
parameters. All run JVM-side; none raises on a malformed url."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_fragment(url: Column | str) -> Column:
    return F.regexp_replace(_c(url), r"(?s)#.*$", "")


def drop_query(url: Column | str) -> Column:
    return F.regexp_replace(_c(url), r"(?s)[?#].*$", "")


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 as a fold over the '/'-separated segments."""
    segs = F.split(path, "/", -1)
    # Segments after the leading '' (path starts with '/').
    body = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    kept = F.aggregate(
        body,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    trailing = F.when((F.size(segs) > 1) & last.isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.lit("/"), F.array_join(kept, "/"), trailing)


def resolve_url(href: Column | str, base: Column | str) -> Column:
    """Resolve ``href`` against the absolute url ``base`` (RFC 3986 rules).

    Handles absolute urls, network-path ('//host'), absolute-path ('/x'),
    query-only ('?q'), fragment-only ('#f') and relative-path references,
    removing '.' and '..' segments.
    """
    h = _c(href)
    b = _c(base)
    b_nofrag = drop_fragment(b)
    scheme = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.\-]*:)", 1)
    authority = F.regexp_extract(b, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/?#]*)", 1)
    base_path = F.regexp_extract(b, r"^[A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?#]*)?([^?#]*)", 1)
    h_path = F.regexp_extract(h, r"^([^?#]*)", 1)
    h_rest = F.regexp_extract(h, r"^[^?#]*(.*)$", 1)
    # merged path for relative references
    base_dir = F.when(
        (authority != "") & (base_path == ""), F.lit("/")
    ).otherwise(F.regexp_replace(base_path, r"[^/]*$", ""))
    merged = _remove_dot_segments(F.concat(base_dir, h_path))
    absolute_path = _remove_dot_segments(h_path)
    return (
        F.when(h.rlike(_SCHEME), h)
        .when(h.startswith("//"), F.concat(scheme, h))
        .when(h.startswith("/"), F.concat(scheme, authority, absolute_path, h_rest))
        .when(h.startswith("?"), F.concat(scheme, authority, base_path, h))
        .when(h.startswith("#"), F.concat(b_nofrag, h))
        .when(h == "", b)
        .otherwise(F.concat(scheme, authority, merged, h_rest))
    )


def url_host(url: Column | str) -> Column:
    """Lower-cased host of an absolute url; NULL when there is none."""
    host = F.regexp_extract(
        _c(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1
    )
    return F.when(host != "", F.lower(host))


def query_param(url: Column | str, name: str) -> Column:
    """First value of query parameter ``name`` (exact name), '+' read as space and
    percent escapes decoded as UTF-8. NULL when absent or an escape is malformed."""
    u = _c(url)
    query = F.regexp_extract(u, r"^[^?#]*\?([^#]*)", 1)
    pairs = F.split(query, "&", -1)
    matches = F.filter(pairs, lambda p: (p == F.lit(name)) | p.startswith(F.lit(name + "=")))
    first = F.get(matches, 0)
    raw = F.when(first == F.lit(name), F.lit("")).otherwise(
        F.substring(first, len(name) + 2, 1 << 30)
    )
    return F.when(first.isNotNull(), F.try_url_decode(raw))


def path_id(url: Column | str, marker: str) -> Column:
    """Integer directly after ``marker`` in the url, NULL when absent or too big."""
    digits = F.regexp_extract(_c(url), marker + r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))
