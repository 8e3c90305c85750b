"""Column expressions for the mirror: HTTP dates, URLs and paths, listing links, HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Www, DD Mon YYYY HH:MM:SS ZONE' with ZONE GMT or UTC (both mean UTC); the weekday is not checked.
_HTTP_DATE = r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) (?:GMT|UTC)$"

#: Folder that holds the mirrored files of one dataset code.
MIRROR_BASE = "/mirror/series/"
#: Catalog schema that receives one raw table per mirrored data file.
RAW_SCHEMA = "raw"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def http_date_millis(col: Column | str) -> Column:
    """``Last-Modified`` text to epoch milliseconds; null for null or any other form.

    The zone is parsed from the text, so the result does not depend on the session or machine zone.
    """
    body = F.regexp_extract(_c(col), _HTTP_DATE, 1)
    ts = F.try_to_timestamp(F.concat(body, F.lit(" +0000")), F.lit("dd MMM yyyy HH:mm:ss Z"))
    return F.when(body != "", F.unix_millis(ts))


def folder_url(url: Column | str) -> Column:
    """The URL up to and including its last ``/``."""
    return F.regexp_extract(_c(url), r"^(.*/)", 1)


def file_name(url: Column | str) -> Column:
    """The part of a URL or path after its last ``/``."""
    return F.regexp_extract(_c(url), r"([^/]*)$", 1)


def folder_code(folder: Column | str) -> Column:
    """The last path segment of a folder URL or path ending in ``/`` (the dataset code)."""
    return F.regexp_extract(_c(folder), r"([^/]*)/$", 1)


def mirror_folder(code: Column | str) -> Column:
    return F.concat(F.lit(MIRROR_BASE), _c(code), F.lit("/"))


def table_name(name: Column | str) -> Column:
    """Raw table for a mirrored file: schema ``raw`` plus the name, in which dots, hyphens and all else that a table name
    cannot hold turn into ``_``."""
    return F.concat(F.lit(RAW_SCHEMA + "."), F.regexp_replace(_c(name), "[^A-Za-z0-9_]", "_"))


def safe_name(name: Column | str) -> Column:
    """False for names that could escape their folder: empty, ``.``, ``..`` or containing a separator."""
    n = _c(name)
    return ~((n == "") | n.contains("/") | n.contains("\\") | n.isin(".", ".."))


def link_pattern(prefix: Column | str) -> Column:
    """Regex for listing links whose anchor text starts with ``prefix`` (any case).

    A link is ``<a``, any characters but ``>``, a double-quoted ``href`` directly followed by ``>``, then
    the anchor text (no ``<``) and ``</a>``. Group 1 is the anchor text as written.
    """
    return F.concat(F.lit('(?i)<a[^>]*href="[^"]*">(\\Q'), _c(prefix), F.lit('\\E[^<]*)</a>'))


def listed_names(html: Column | str, prefix: Column | str) -> Column:
    """Array of linked file names on a listing page, parent, sub-folder and absolute links removed."""
    names = F.regexp_extract_all(_c(html), link_pattern(prefix), 1)
    return F.filter(names, lambda n: ~n.contains("://") & ~n.endswith("/") & (n != ""))


def html_escape(col: Column | str) -> Column:
    """Escape ``& < > " '`` for HTML text and attributes (``&`` first)."""
    c = _c(col)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def latin1_text(body: Column | str) -> Column:
    """Decode bytes as ISO-8859-1: every byte maps to the code point of equal value, so it never fails."""
    return F.decode(_c(body), "ISO-8859-1")
