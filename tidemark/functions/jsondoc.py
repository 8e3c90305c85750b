"""JSON envelopes of the population API: strict validation and record extraction.

Validation runs in an Arrow-batched pandas UDF because it needs a strict parser: a body is valid only
when it is exactly one JSON object with white space around it. Spark's own JSON readers accept trailing
text after a complete value, and ``try_parse_json`` rejects duplicate keys, which the API may send.
Record extraction stays on the JVM with ``from_json``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: JSON white space (RFC 8259): space, tab, line feed, carriage return.
_JSON_WS = " \t\n\r"

#: Fields of one population record as sent by the API, and the column each becomes.
RECORD_FIELDS = [
    ("Geo ID", "geo_id"),
    ("Geography", "geography"),
    ("ID Year", "id_year"),
    ("Year", "Year"),
    ("Population", "Population"),
    ("Geo Slug", "geo_slug"),
]

# Every record field is read as text so that numbers and quoted numbers both survive; casts follow.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField(name, T.StringType()) for name, _ in RECORD_FIELDS])))
])

CHECK_SCHEMA = T.StructType([T.StructField("valid", T.BooleanType()), T.StructField("reason", T.StringType())])


def _reject_constant(token: str):
    raise ValueError(f"not JSON: {token}")


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def classify_body(body: str | None) -> tuple[bool, str | None]:
    """(valid, reason) for one body; reason is empty, not_object, trailing_data or malformed."""
    if body is None or body.strip(_JSON_WS) == "":
        return False, "empty"
    text = body.strip(_JSON_WS)
    try:
        value, end = _DECODER.raw_decode(text)
    except (ValueError, RecursionError):  # nesting beyond what a parser follows is no usable document
        return False, "malformed"
    if end != len(text):
        return False, "trailing_data" if isinstance(value, dict) else "malformed"
    if not isinstance(value, dict):
        return False, "not_object"
    return True, None


@F.pandas_udf(CHECK_SCHEMA)
def _check_bodies(bodies: pd.Series) -> pd.DataFrame:
    checked = [classify_body(b) for b in bodies]
    return pd.DataFrame({"valid": [c[0] for c in checked], "reason": [c[1] for c in checked]})


def json_object_check(body: Column | str) -> Column:
    """Struct ``(valid, reason)`` telling whether each body is exactly one JSON object."""
    from tidemark.session import ensure_importable
    ensure_importable()
    return _check_bodies(F.col(body) if isinstance(body, str) else body)


def envelope_records(body: Column | str) -> Column:
    """The ``data`` array of an envelope as an array of string-typed record structs (null if absent)."""
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(c, ENVELOPE_SCHEMA).getField("data")


def typed_record_columns(record: str = "r") -> list[Column]:
    """Columns of one record struct: ids and text as strings, years and population cast to bigint.

    A number or a quoted integer becomes a bigint; anything else becomes null.
    """
    cols = []
    for raw, name in RECORD_FIELDS:
        c = F.col(record).getField(raw)
        if name in ("id_year", "Year", "Population"):
            c = c.try_cast("bigint")
        cols.append(c.alias(name))
    return cols
