"""Cleaning of padded text: values, header names and free-text titles.

Published series files pad headers and values with spaces. ``trim`` in Spark removes only U+0020, which
is exactly the padding the files carry: tabs and other white space inside a value are kept, and a blank
value becomes ``''`` rather than null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java-regex white space: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim every top-level string column (or just ``columns``) in one projection; others pass through."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select([trim_spaces(c).alias(c) if c in targets else F.col(f"`{c}`") for c in df.columns])


def tidy_text(col: Column | str) -> Column:
    """Strip outer white space and collapse each inner run of white space to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, f"^{_WS}+|{_WS}+$", ""), f"{_WS}+", " ")


def clean_header_name(name: str) -> str:
    """Header rule: strip outer white space, then turn each space and hyphen into ``_``; case is kept."""
    return re.sub(r"[ -]", "_", name.strip(" \t\n\x0b\f\r"))


def clean_header_col(col: Column | str) -> Column:
    """Column form of :func:`clean_header_name`, for header names held as data."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, f"^{_WS}+|{_WS}+$", ""), "[ -]", "_")


def strip_headers(df: DataFrame) -> DataFrame:
    """Remove outer white space from column names."""
    return df.toDF(*[c.strip(" \t\n\x0b\f\r") for c in df.columns])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_header_name` to every column name; raise when two names collide."""
    names = [clean_header_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, clean in zip(df.columns, names):
        if clean in seen:
            raise ValueError(f"header names {seen[clean]!r} and {raw!r} both clean to {clean!r}")
        seen[clean] = raw
    return df.toDF(*names)
