"""Downloaded files by content: which of them are tables, and all versions of all data files as one table of series rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clean import clean_header_col
from tidemark.functions.web import file_name, http_date_millis, latin1_text
from tidemark.session import scratch_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.files import decimal_number, whole_number
from tidemark.sources.tables import FILE_FETCHES, SOURCE_FILES, read_table

#: Part of the file name that marks files of series rows.
DATA_MARK = ".data."
TEXTS = ["series_id", "period", "footnote_codes"]
ROW = ["series_id", "year", "period", "value", "footnote_codes", "source_file", "file_modified"]


def _lines(body: Column | str) -> Column:
    """Lines of a Latin-1 body, ended by a line feed with or without a carriage return before it. What follows the last
    line feed is the last element, empty in a complete file."""
    return F.split(F.replace(F.coalesce(latin1_text(body), F.lit("")), F.lit("\r\n"), F.lit("\n")), "\n", -1)


# --- tables or free text ---------------------------------------------------------------------------------------

def detect_data_files(files: DataFrame) -> DataFrame:
    """Tell for each file (url, body) whether it is a tab-separated table, and its columns and rows below the header.

    A table has a tab in every line that isn't empty. A last line that no line feed ends may lack it, as in a download
    cut short, unless it is the only one.
    """
    tabbed = lambda line: line.contains("\t")
    parted = files.select("url", _lines("body").alias("parts"))
    told = parted.select("url", F.filter("parts", lambda line: line != "").alias("lines"), (F.element_at("parts", -1) != "").alias("cut"))
    ended = F.when(F.col("cut") & (F.size("lines") > 1), F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines"))
    told = told.withColumn("is_table", (F.size("lines") > 0) & F.forall(ended, tabbed))
    return told.select("url", "is_table", F.when(F.col("is_table"), F.size(F.split(F.get("lines", F.lit(0)), "\t", -1))).alias("n_columns"),
                       F.when(F.col("is_table"), F.size("lines") - 1).cast("bigint").alias("n_rows"))


# --- one table of all data files -------------------------------------------------------------------------------

def _versions(fetches: DataFrame) -> DataFrame:
    """The newest download of each version (url and time of change) of every data file, without its body."""
    got = fetches.where((F.col("method") == "GET") & (F.col("http_status") == 200) & F.col("body").isNotNull()
                        & file_name("url").contains(DATA_MARK))
    modified = F.coalesce(F.timestamp_millis(http_date_millis("last_modified")), "fetched_at")
    light = got.select("url", modified.alias("file_modified"), F.struct("fetched_at", "fetch_id").alias("fetch"))
    newest = light.groupBy("url", "file_modified").agg(F.max("fetch").alias("fetch"))
    return newest.select(F.concat_ws(" ", F.unix_micros("file_modified"), "url").alias("version"), "file_modified", "fetch")


def _parsed(bodies: DataFrame) -> DataFrame:
    """Every line below the header of the files (version, url, file_modified, fetch, body), and line 0 for each file itself.

    ``problem`` tells why a line or a whole file is set aside.
    """
    named = bodies.withColumn("lines", _lines("body")).withColumn("header", F.transform(F.split(F.col("lines")[0], "\t", -1), clean_header_col))
    twice = F.size("header") > F.size(F.array_distinct("header"))
    # what follows the last line feed is a line only if it holds something
    count = F.size("lines") - F.when(F.element_at("lines", -1) == "", 1).otherwise(0)
    places = {c: F.array_position("header", c).cast("int") for c in [*TEXTS, "year", "value"]}
    kept = named.select("version", "fetch", "file_modified", file_name("url").alias("source_file"), twice.alias("twice"),
                        F.struct(*[p.alias(c) for c, p in places.items()]).alias("at"), F.posexplode(F.slice("lines", 1, F.greatest(count, F.lit(1)))).alias("line", "text"))
    fields = F.split("text", "\t", -1)
    field = lambda c: F.when(F.col("line") > 0, F.nullif(F.get(fields, F.col(f"at.{c}") - 1), F.lit("")))
    rows = kept.select("version", "fetch", "line", "text", "twice", "source_file", "file_modified", *[field(c).alias(c) for c in TEXTS],
                       whole_number(field("year")).alias("year"), decimal_number(field("value")).alias("value"))
    blank = lambda c: ~F.coalesce(F.col(c).rlike(r"\S"), F.lit(False))
    problem = (F.when(F.col("twice"), "the header names a column twice").when(F.col("line") == 0, None).when(blank("series_id"), "no series_id")
               .when(F.col("year").isNull(), "no year").when(blank("period"), "no period"))
    return rows.select("version", "fetch", "line", *ROW, "text", problem.alias("problem"))


def _replace_versions(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """``new`` in place of all rows of the same file versions."""
    return new if old is None else old.join(new.select("version").distinct(), "version", "left_anti").unionByName(new)


def load_observations(fetches: DataFrame, root: str) -> DataFrame:
    """Add the data files among ``fetches`` to the tables under ``root``, and return the table of series rows.

    ``root/observations`` holds the rows, ``root/set_aside`` the lines and files that can't be used, with the reason. Both
    have a line 0 for every file version. Only versions that are new, or downloaded again since, are parsed, and only the
    parts of the tables that they fall into are written. The rows come first: a run that dies in between loads the same
    versions again, in place of what it left. So batches may come in any order and run more than once.
    """
    spark = fetches.sparkSession
    rows, aside = VersionedTable(spark, f"{root}/observations"), VersionedTable(spark, f"{root}/set_aside")
    versions, loaded = _versions(fetches), aside.read()
    if loaded is not None:
        known = loaded.where("line = 0").select("version", F.col("fetch").alias("known"))
        versions = versions.join(known, "version", "left").where("known is null or fetch > known").drop("known")
    ids = versions.select("version", "file_modified", "fetch", F.col("fetch.fetch_id").alias("fetch_id"))
    parsed_path = scratch_dir(spark, "parsed-files")
    _parsed(fetches.select("fetch_id", "url", "body").join(ids, "fetch_id")).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    if loaded is None or not parsed.isEmpty():
        usable = (F.col("line") == 0) | F.col("problem").isNull()
        for table, part in ((rows, parsed.where(usable).drop("text", "problem")),
                            (aside, parsed.where((F.col("line") == 0) | ~usable).select("version", "fetch", "line", "source_file", "file_modified", "text", "problem"))):
            table.merge_as(part, ["version"], _replace_versions, max(table.versions(), default=0) + 1)
    return rows.read().where("line > 0").select(*ROW)


def detect_data_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_data_files(read_table(spark, tables_dir, SOURCE_FILES))


def load_observations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All data files ever downloaded, loaded into new tables in the shared scratch folder."""
    return load_observations(read_table(spark, tables_dir, FILE_FETCHES), scratch_dir(spark, "load_observations"))
