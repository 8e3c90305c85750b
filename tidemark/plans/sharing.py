"""A complete copy of loaded tables and reports for readers outside, with a description of every column.

The folder needs no catalog: ``<folder>/<namespace>.<table>/`` holds the copies of a table and ``<folder>/columns/`` the
descriptions, which also say which copy is the current one. They are written last. So readers see the earlier copies
until a run has ended, and never a mixture of a table and another copy's description. Earlier copies stay as history.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.versioned import VersionedTable

DESCRIPTION = "table_name string, column_name string, position int, column_type string, n_rows bigint, n_nulls bigint, version int"


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _copy_table(spark: SparkSession, namespace: str, table: str, folder: str) -> list[tuple]:
    """Copy one table as it is, and describe the columns of the copy."""
    name = f"{namespace}.{table}"
    rows, copies = spark.table(f"{_quoted(namespace)}.{_quoted(table)}"), VersionedTable(spark, f"{folder}/{name}")
    version = copies.commit(rows)
    held = copies.read_before(version + 1).agg(F.count("*"), *[F.count(F.col(_quoted(c))) for c in rows.columns]).first()
    return [(name, column.name, k, column.dataType.simpleString(), held[0], held[0] - held[k], version)
            for k, column in enumerate(rows.schema, 1)]


def share_tables(spark: SparkSession, namespaces: Sequence[str], folder: str, at_once: int = 4) -> DataFrame:
    """Copy every table of ``namespaces`` to ``folder``, ``at_once`` of them side by side; see :func:`shared_columns`.

    Columns, types and rows stay as they are. Tables that are gone from the namespaces are no longer described. If a table
    can't be copied, its earlier copy stays the current one, the others are shared, and an error then names it.
    """
    found = [(space, row.tableName) for space in namespaces
             for row in spark.sql(f"SHOW TABLES IN {_quoted(space)}").collect() if not row.isTemporary]
    described, failed = [], {}
    with ThreadPoolExecutor(at_once) as pool:
        copying = {f"{space}.{table}": pool.submit(_copy_table, spark, space, table, folder) for space, table in found}
    for name, job in copying.items():
        if job.exception():
            failed[name] = job.exception()
        else:
            described += job.result()
    columns = VersionedTable(spark, f"{folder}/columns")
    now, earlier = spark.createDataFrame(described, DESCRIPTION), columns.read()
    if failed and earlier is not None:
        now = now.unionByName(earlier.where(F.col("table_name").isin(*failed)))
    columns.commit(now.coalesce(1))
    if failed:
        reasons = "; ".join(f"{name}: {str(error).splitlines()[0]}" for name, error in sorted(failed.items()))
        raise RuntimeError(f"tables not shared: {reasons}") from next(iter(failed.values()))
    return shared_columns(spark, folder)


def shared_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shared table and column: table_name, column_name, position (from 1), column_type, n_rows and n_nulls."""
    return VersionedTable(spark, f"{folder}/columns").read().drop("version")


def read_shared(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The current copy of ``table`` ('namespace.table') in ``folder``."""
    current = VersionedTable(spark, f"{folder}/columns").read().where(F.col("table_name") == table).select("version").first()
    if current is None:
        raise ValueError(f"{folder} holds no table {table}")
    return VersionedTable(spark, f"{folder}/{table}").read_before(current.version + 1)
