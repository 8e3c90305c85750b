"""Writers: Parquet folders, catalog tables and CSV exports. Every write replaces its target."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import many_paths


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create a catalog namespace (database) if it is missing."""
    if not namespace:
        raise ValueError("a namespace name is required")
    try:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    except Exception as exc:
        # another writer created it between the existence check and the create
        if "ALREADY_EXISTS" not in str(exc):
            raise


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, fmt: str = "parquet", path: str | None = None) -> None:
    """Create the table's namespace and an empty table of ``schema``, unless the table exists: then nothing changes.

    ``path`` is where a new table keeps its rows. Without a namespace, a table name or columns nothing is created.
    """
    namespace, _, table = name.rpartition(".")
    if not namespace or not table:
        raise ValueError(f"table name {name!r} must be a namespace and a name, joined by a dot")
    if not schema.fields:
        raise ValueError(f"table {name} needs at least one column")
    ensure_namespace(spark, namespace)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, schema=schema, source=fmt)


def namespace_location(spark: SparkSession, namespace: str) -> str:
    """Folder that holds the managed tables of a namespace."""
    rows = spark.sql(f"DESCRIBE NAMESPACE EXTENDED `{namespace}`").collect()
    return next(r[1] for r in rows if r[0].lower() == "location").rstrip("/")


def write_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> None:
    """Replace the catalog table ``name`` (``namespace.table``) with the rows of ``df``.

    The namespace is created when missing. With ``path`` the table is external at that location.
    Without it the table is managed; when an unregistered folder already occupies the managed
    location (left by an earlier, dropped table), that folder is left untouched and the table is
    written to a fresh location next to it, so the write succeeds and none of the old rows show.
    """
    spark = df.sparkSession
    namespace = name.rsplit(".", 1)[0] if "." in name else "default"
    ensure_namespace(spark, namespace)
    writer = df.write.mode("overwrite").format(fmt)
    if path:
        writer.option("path", path).saveAsTable(name)
        return
    try:
        writer.saveAsTable(name)
    except Exception as exc:
        if "LOCATION_ALREADY_EXISTS" not in str(exc):
            raise
        table = name.rsplit(".", 1)[-1]
        fresh = f"{namespace_location(spark, namespace)}/{table}-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").format(fmt).option("path", fresh).saveAsTable(name)


def read_tables(spark: SparkSession, namespace: str, tables: list[str], columns: dict[str, str]) -> DataFrame:
    """Rows of many Parquet tables of a namespace as one DataFrame of ``columns`` (name and type).

    Tables of equal schema are read in one scan, so that small tables share tasks. A value that is not of its column's
    type is null. Tables without any row may have no folder and are left out.
    """
    wanted = {t.lower() for t in tables}
    shapes = defaultdict(list)
    for row in spark.sql(f"SHOW TABLE EXTENDED IN `{namespace}` LIKE '*'").collect():
        if row["tableName"].lower() in wanted:
            about, schema = row["information"].split("\nSchema: ", 1)
            shapes[schema].append(re.search(r"^Location: (.*)$", about, re.M)[1])
    out = spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in columns.items()))
    for folders in shapes.values():
        with many_paths(spark):
            found = spark.read.option("recursiveFileLookup", True).parquet(*folders)
        out = out.unionByName(found.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in columns.items()]))
    return out


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header row and no index column, replacing ``path``.

    Strings are written as they are (no trimming of white space), nulls as empty fields, and
    timestamps in ISO-8601 with offset so they read back to the same instant.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with the report's own column types.

    A bare empty field is null and a quoted empty field (``""``) is the empty string, mirroring how
    :func:`write_csv` wrote them. The null marker below never occurs in text, so only bare empty
    fields become null.
    """
    return (spark.read.schema(schema)
                 .option("header", True)
                 .option("ignoreLeadingWhiteSpace", False)
                 .option("ignoreTrailingWhiteSpace", False)
                 .option("nullValue", "\u0000")
                 .option("emptyValue", "")
                 .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
                 .csv(path))
