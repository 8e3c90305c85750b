"""Shared copies: whole tables, described by column, replaced by the next run, and kept where a table can't be read."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest

from tidemark.plans import sharing
from tidemark.session import scratch_dir
from tidemark.sinks.tables import write_table

ROWS = [(1, " padded ", 1.5, dt.datetime(2024, 1, 1)), (1, " padded ", 1.5, dt.datetime(2024, 1, 1)), (None, "", None, None)]


@pytest.fixture
def loaded(spark):
    """A folder for copies, and two namespaces of which one has an empty table."""
    root = scratch_dir(spark, "test-share")
    write_table(spark.createDataFrame(ROWS, "`a b` int, text string, `x.y` double, at timestamp"), "share_raw.rows", path=f"{root}/rows")
    write_table(spark.createDataFrame([], "n bigint"), "share_reports.none", path=f"{root}/none")
    yield root
    for table in ("share_raw.rows", "share_raw.more", "share_reports.none"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def share(spark, root):
    return sorted(map(tuple, sharing.share_tables(spark, ["share_raw", "share_reports"], f"{root}/shared").collect()))


def test_copies_and_descriptions(spark, loaded):
    first = share(spark, loaded)
    assert first == [("share_raw.rows", "a b", 1, "int", 3, 1), ("share_raw.rows", "at", 4, "timestamp", 3, 1),
                     ("share_raw.rows", "text", 2, "string", 3, 0), ("share_raw.rows", "x.y", 3, "double", 3, 1),
                     ("share_reports.none", "n", 1, "bigint", 0, 0)]
    copy = sharing.read_shared(spark, f"{loaded}/shared", "share_raw.rows")
    assert copy.schema == spark.table("share_raw.rows").schema
    assert sorted(map(str, copy.collect())) == sorted(map(str, spark.table("share_raw.rows").collect()))
    assert share(spark, loaded) == first
    write_table(spark.range(2).toDF("id"), "share_raw.more", path=f"{loaded}/more")
    spark.sql("DROP TABLE share_reports.none")
    assert share(spark, loaded) == [("share_raw.more", "id", 1, "bigint", 2, 0), *first[:4]]
    with pytest.raises(ValueError, match="share_reports.none"):
        sharing.read_shared(spark, f"{loaded}/shared", "share_reports.none")


def test_a_broken_table_keeps_its_earlier_copy(spark, loaded):
    share(spark, loaded)
    write_table(spark.range(2).toDF("id"), "share_raw.more", path=f"{loaded}/more")
    for file in pathlib.Path(f"{loaded}/rows".removeprefix("file:")).glob("*.parquet"):
        file.write_bytes(b"made up for the test: not a Parquet file")
    spark.catalog.refreshTable("share_raw.rows")
    with pytest.raises(RuntimeError, match="share_raw.rows"):
        share(spark, loaded)
    shared = {r.table_name: r.n_rows for r in sharing.shared_columns(spark, f"{loaded}/shared").collect()}
    assert shared == {"share_raw.rows": 3, "share_raw.more": 2, "share_reports.none": 0}
    assert sharing.read_shared(spark, f"{loaded}/shared", "share_raw.rows").count() == 3
