"""Readers for the mirrored source files: tab-separated series files and JSON envelopes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.clean import clean_header_name, normalize_headers
from tidemark.session import ensure_importable

# A field that holds only white space counts as empty.
_BLANK = r"^[ \t]*$"
_INTEGER = r"^[ \t]*[+-]?[0-9]+[ \t]*$"
#: Digits with at most one point and an exponent; unlike a cast, no trailing type letter as in codes like ``1D``.
_NUMBER = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"


def quoted(name: str) -> str:
    """A column name as it stands in SQL, whatever marks it holds."""
    return "`" + name.replace("`", "``") + "`"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def content_stats(columns: list[str]) -> list[Column]:
    """Aggregates that :func:`content_types` needs: the number of rows, and what the values of each string column look like."""
    stats = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        v = F.col(quoted(c))
        nonblank = v.isNotNull() & ~v.rlike(_BLANK)
        whole = F.when(nonblank & v.rlike(_INTEGER), _strip(v))
        stats += [F.count(F.when(nonblank, 1)).alias(f"n{i}"),
                  F.count(whole).alias(f"i{i}"),
                  F.count(whole.try_cast("int")).alias(f"s{i}"),
                  F.count(whole.try_cast("bigint")).alias(f"b{i}"),
                  F.count(F.when(nonblank & v.rlike(_NUMBER), 1)).alias(f"d{i}")]
    return stats


def content_types(stats: Row, columns: list[str]) -> list[str]:
    """Type of each column by its contents.

    A column whose every non-blank value is an integer is ``int`` (``bigint`` when a value does not fit, a string when
    one does not fit that either), one whose every non-blank value is a number is ``double``, any other a string.
    """
    def kind(i: int) -> str:
        n = stats[f"n{i}"]
        if n == 0:
            return "string"
        if stats[f"i{i}"] == n:
            return "int" if stats[f"s{i}"] == n else "bigint" if stats[f"b{i}"] == n else "string"
        return "double" if stats[f"d{i}"] == n else "string"
    return [kind(i) for i in range(len(columns))]


def typed_columns(columns: list[str], types: list[str]) -> list[Column]:
    """String columns cast to ``types``; blank numbers become null, and strings stay exactly as read."""
    out = []
    for c, kind in zip(columns, types):
        v = F.col(quoted(c))
        out.append((v if kind == "string" else F.when(v.rlike(_BLANK), None).otherwise(_strip(v)).try_cast(kind)).alias(c))
    return out


def infer_column_types(df: DataFrame) -> DataFrame:
    """Type string columns by their contents (:func:`content_types`) in one distributed pass."""
    stats = df.agg(*content_stats(df.columns)).first()
    return df.select(typed_columns(df.columns, content_types(stats, df.columns)))


def _delimited_reader(spark: SparkSession, sep: str, encoding: str) -> DataFrameReader:
    return (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
                 .option("quote", "")
                 .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                 .option("mode", "PERMISSIVE"))


def read_delimited(spark: SparkSession, path: str | list[str], sep: str = "\t",
                   schema: T.StructType | None = None, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read tab-separated text with a header row, typing columns by content unless ``schema`` is given.

    Lines are split on ``sep`` only: quotes have no special meaning. Values keep their padding (no
    white-space trimming), an empty field is null, and a short last line yields nulls for its missing
    fields. Large files are split across tasks. Passing ``schema`` skips the typing pass.
    """
    reader = _delimited_reader(spark, sep, encoding)
    return reader.schema(schema).csv(path) if schema is not None else infer_column_types(reader.csv(path))


def read_clean_delimited(spark: SparkSession, path: str | list[str], **options) -> DataFrame:
    """:func:`read_delimited` with header names cleaned; raises when two names clean to the same."""
    return normalize_headers(read_delimited(spark, path, **options))


# --- many files at once --------------------------------------------------------------------------------------

def _first_of_each_file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lines in batches:
        yield lines.drop_duplicates("file")


def _exists(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def read_headers(spark: SparkSession, paths: list[str], sep: str = "\t", encoding: str = "ISO-8859-1") -> dict[str, list[str]]:
    """Header fields of every file, by the file's path as scans report it; one job for all files.

    Files that are missing or hold no line have no entry.
    """
    ensure_importable()
    try:
        text = spark.read.text(paths)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        paths = [p for p in paths if _exists(spark, p)]
        if not paths:
            return {}
        text = spark.read.text(paths)
    lines = (text.where("_metadata.file_block_start = 0 and trim(value) <> ''")
                 .select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
                         F.decode(F.col("value").cast("binary"), encoding).alias("line")))
    # a file's first block is read in order by one task, so each batch needs to keep one line a file
    first = lines.mapInPandas(_first_of_each_file, lines.schema).groupBy("file").agg(F.min_by("line", "at").alias("line"))
    return {r["file"]: r["line"].split(sep) for r in first.collect()}


def clean_names(header: list[str]) -> list[str]:
    """Column names of a header: cleaned, and by position where a field is blank. Raises when two are equal, in any case."""
    names = [clean_header_name(h) or f"_c{i}" for i, h in enumerate(header)]
    folded = [n.lower() for n in names]
    equal = sorted({n for n in names if folded.count(n.lower()) > 1})
    if equal:
        raise ValueError(f"equal column names in the header: {', '.join(equal)}")
    return names


def read_strings(spark: SparkSession, paths: list[str], names: list[str], sep: str = "\t", encoding: str = "ISO-8859-1") -> DataFrame:
    """Rows of files that share a header, every column a string named as in ``names``."""
    return _delimited_reader(spark, sep, encoding).schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(paths)


def read_by_name(spark: SparkSession, paths: str | list[str], sep: str = "\t", encoding: str = "ISO-8859-1") -> DataFrame:
    """Rows of many files whose headers may differ, every column a string, matched by header name.

    Header names lose outer white space; a column that a file lacks is null in its rows. Files of equal header are read
    together, so the number of scans follows the number of different headers. Raises when a header names a column twice.
    """
    shapes = defaultdict(list)
    for file, header in read_headers(spark, [paths] if isinstance(paths, str) else paths, sep, encoding).items():
        names = tuple(h.strip() or f"_c{i}" for i, h in enumerate(header))
        if len({n.lower() for n in names}) < len(names):
            raise ValueError(f"equal column names in the header of {file}")
        shapes[names].append(unquote(file))
    if not shapes:
        raise ValueError("no file holds a header")
    parts = [read_strings(spark, shapes[names], list(names), sep, encoding) for names in sorted(shapes)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def whole_number(c: Column) -> Column:
    """Text as an ``int``; null where it is no whole number."""
    return F.when(c.rlike(_INTEGER), _strip(c)).try_cast("int")


def decimal_number(c: Column) -> Column:
    """Text as a ``double``; null where it is no decimal number."""
    return F.when(c.rlike(_NUMBER), _strip(c)).try_cast("double")


def read_json_document(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read files that each hold one (possibly multi-line) JSON document, one row per file."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
