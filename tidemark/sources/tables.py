"""Access to the raw tables, stored as one Parquet dataset per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The raw tables of the mirror-and-report system.
OBSERVATIONS = "observations"
SERIES_META = "series_meta"
CODE_LISTS = "code_lists"
LISTING_PAGES = "listing_pages"
FILE_FETCHES = "file_fetches"
MIRROR_MANIFEST = "mirror_manifest"
API_SNAPSHOTS = "api_snapshots"
SOURCE_FILES = "source_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))
