"""Operators over saved population API responses: validity, drill-downs, newest snapshots, records.

A snapshot is one saved response. It is *valid* when its HTTP status is 200 and its body is exactly one
JSON object. Records are the elements of the body's ``data`` array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.jsondoc import envelope_records, json_object_check, typed_record_columns

#: Endpoint marker of the nation-level drill-down.
NATION_DRILLDOWN = "drilldowns=Year%2CNation"


def drilldown(endpoint: str = "endpoint"):
    """The drill-down word after ``drilldowns=Year%2C`` in the endpoint, lower-cased."""
    return F.lower(F.regexp_extract(F.col(endpoint), r"drilldowns=Year%2C([A-Za-z]+)", 1))


def with_body_check(snapshots: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason`` columns from the strict one-object check of ``body``."""
    return (snapshots.withColumn("_check", json_object_check("body"))
                     .withColumn("valid", F.col("_check.valid"))
                     .withColumn("reason", F.col("_check.reason")).drop("_check"))


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with status 200 whose body is exactly one JSON object."""
    ok = snapshots.filter(F.col("http_status") == 200)
    return with_body_check(ok).filter("valid").drop("valid", "reason")


def newest_snapshot(snapshots: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The newest snapshot (latest ``fetched_at``, ties: larger ``snapshot_id``) overall or per ``by``.

    An aggregate with a partial step: each partition keeps one candidate per group before the shuffle.
    With no ``by`` it returns exactly one row, whose columns are null when there is no snapshot.
    """
    by = by or []
    pick = F.max_by(F.struct("snapshot_id", "endpoint", "fetched_at", "body"),
                    F.struct("fetched_at", "snapshot_id")).alias("s")
    return snapshots.groupBy(*by).agg(pick).select(*by, "s.*")


def records(snapshots: DataFrame, keep: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """One row per element of each body's ``data`` array, with typed record columns.

    An absent, null or empty array gives no rows; repeated records give repeated rows.
    """
    exploded = snapshots.select(*keep, F.explode(envelope_records("body")).alias("r"))
    return exploded.select(*keep, *typed_record_columns("r"))


def nation_lookup(snapshots: DataFrame) -> DataFrame:
    """Records ``(Year, Population)`` of the newest valid nation snapshot: the annual population lookup."""
    nation = valid_snapshots(snapshots.filter(F.col("endpoint").contains(NATION_DRILLDOWN)))
    return records(newest_snapshot(nation), keep=()).select("Year", "Population")


def pair_population(recs: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` + (geo_id, Year): the largest non-null population among the records."""
    return (recs.filter(F.col("Population").isNotNull())
                .groupBy(*by, "geo_id", "Year").agg(F.max("Population").alias("population")))
