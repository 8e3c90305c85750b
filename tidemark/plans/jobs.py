"""Jobs with side effects: the mirror (write, delete, list, sync), table loads, population snapshots,
report tables and exports, and merging new releases into the current-values table.

Side effects run inside Spark tasks (see :mod:`tidemark.operators.files`). Because an action re-runs a
lazy plan, every job writes its status rows once to storage and returns them read back; callers can
act on the result as often as they like without repeating a write or delete.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.web import MIRROR_BASE, file_name, folder_code, folder_url, safe_name
from tidemark.operators import files as io
from tidemark.operators import population as pop
from tidemark.operators.series import current_values, merge_current
from tidemark.plans import mirror as M
from tidemark.plans import reports as R
from tidemark.session import ensure_importable, many_paths, scratch_dir
from tidemark.sinks.tables import ensure_namespace, namespace_location, read_csv, write_csv, write_parquet, write_table
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.files import clean_names, content_stats, content_types, quoted, read_headers, read_strings, typed_columns
from tidemark.sources.tables import API_SNAPSHOTS, FILE_FETCHES, OBSERVATIONS, read_table


def persist_status(df: DataFrame, path: str) -> DataFrame:
    """Write status rows once and return them read back, so later actions do not redo side effects."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def _join_path(root: str, path: Column) -> Column:
    return F.concat(F.lit(root.rstrip("/")), path)


# --- mirror files -------------------------------------------------------------------------------------

def latest_bodies(fetches: DataFrame) -> DataFrame:
    """Per URL, the body of its latest successful GET that has one (ties: larger fetch id)."""
    ok = fetches.filter((F.col("method") == "GET") & (F.col("http_status") == 200) & F.col("body").isNotNull())
    pick = F.max_by(F.struct("fetch_id", "body"), F.struct("fetched_at", "fetch_id")).alias("f")
    return ok.groupBy("url").agg(pick).select("url", "f.fetch_id", "f.body")


def write_mirror_files(fetches: DataFrame, mirror_root: str) -> DataFrame:
    """Store each URL's latest fetched body at ``<root>/mirror/series/<code>/<name>``, atomically.

    Names that could escape their folder are not written and get status ``rejected``. One row per URL:
    the mirror path, bytes written and status, reported by the task that wrote the file. Lazy; persist
    the result before acting on it twice.
    """
    name = file_name("url")
    items = latest_bodies(fetches).select(
        "url", F.concat(F.lit(MIRROR_BASE), folder_code(folder_url("url")), F.lit("/"), name).alias("mirror_path"),
        "body", safe_name(name).alias("safe"))
    items = items.withColumn("path", F.when(F.col("safe"), _join_path(mirror_root, F.col("mirror_path"))))
    done = io.write_files(items, keep=("url", "mirror_path"))
    return done.select("url", F.col("mirror_path").alias("path"), "bytes_written", "status")


def write_mirror_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "write_mirror_files")
    status = write_mirror_files(read_table(spark, tables_dir, FILE_FETCHES), root)
    return persist_status(status, f"{root}/_status")


def delete_stale_files(pages: DataFrame, manifest: DataFrame, mirror_root: str) -> DataFrame:
    """Delete every stale mirror file under ``mirror_root``; one status row per stale path.

    Status is ``deleted``, ``missing`` (already gone) or ``failed`` with the error; ``index.html``
    and folders without current source names are never touched.
    """
    stale = M.stale_files(pages, manifest).select("path", _join_path(mirror_root, F.col("path")).alias("_full"))
    done = io.delete_files(stale.select(F.col("_full").alias("path"))).withColumnRenamed("path", "_full")
    return stale.join(done, "_full").select("path", "status", "error")


def list_mirror_folder(folders: DataFrame, mirror_root: str) -> DataFrame:
    """Every file in the given mirror folders (hidden-looking and empty files included)."""
    full = folders.select(F.col("folder").alias("_logical"), _join_path(mirror_root, F.col("folder")).alias("folder"))
    listed = io.list_files(full.select("folder"))
    return (listed.join(full, "folder")
                  .select(F.col("_logical").alias("folder"), "name", "modified_ms", "size_bytes"))


# --- tables from files -----------------------------------------------------------------------------------

def ingest_delimited(spark: SparkSession, path: str, table: str, table_root: str | None = None) -> DataFrame:
    """Load one tab-separated file (header row) into ``table`` with clean column names and inferred types.

    Values are kept as read. Colliding header names raise before anything is written. Returns the
    table as read back.
    """
    (_, _, _, error), = load_tables(spark, [(path, path, table)], table_root)
    if error:
        raise ValueError(error)
    return spark.table(table)


def _store_path(path: str) -> str:
    """A path without its scheme and host, which scans report and callers may leave out."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)", "", path)


def load_tables(spark: SparkSession, files: list[tuple[str, str, str]], table_root: str | None = None,
                parallelism: int = 8) -> list[tuple[str, str, int | None, str | None]]:
    """Load each ``(file_name, path, table)`` as its own table; returns (name, table, rows, error).

    The number of Spark jobs depends on how many columns and column types the files have, not on how many files or
    headers there are: one job reads all headers, one per number of columns types the files by their contents, and one per
    row of types writes the files, each to its own folder and under its own column names. Tables are external, in a new
    folder under ``table_root`` (by default the namespace's location), and replace tables of the same names once all rows
    are written. File names and one row of counts a file pass through the driver.
    """
    namespaces = sorted({table.rsplit(".", 1)[0] for _, _, table in files if "." in table})
    for namespace in namespaces:
        ensure_namespace(spark, namespace)
    if not files:
        return []
    root = (table_root or namespace_location(spark, files[0][2].rsplit(".", 1)[0])).rstrip("/") + f"/load-{uuid.uuid4().hex[:12]}"
    number = F.xxhash64("_metadata.file_path")
    names, widths, errors, shapes = {}, defaultdict(list), {}, {}
    shared = {}  # equal headers are one object, so that what the writing tasks get stays small
    with many_paths(spark):
        headers = read_headers(spark, sorted({path for _, path, _ in files}))
    for found, header in headers.items():
        path = _store_path(unquote(found))
        try:
            cleaned = clean_names(header)
            names[path] = shared.setdefault(tuple(cleaned), cleaned)
            widths[len(header)].append(path)
        except ValueError as exc:
            errors[path] = f"{type(exc).__name__}: {exc}"
    given = {_store_path(path): path for _, path, _ in files}
    numbered = lambda width: [f"c{i}" for i in range(width)]

    def measure(width: int) -> None:
        columns = numbered(width)
        rows = read_strings(spark, [given[p] for p in widths[width]], columns)
        stats = rows.groupBy(F.col("_metadata.file_path").alias("__file"), number.alias("__number")).agg(*content_stats(columns))
        shapes.update({p: (("string",) * width, 0, 0) for p in widths[width]})  # files without rows
        shapes.update({_store_path(unquote(r["__file"])): (tuple(content_types(r, columns)), r["__number"], r["rows"])
                       for r in stats.collect()})

    def write(types: tuple[str, ...]) -> None:
        columns = numbered(len(types))
        rows = read_strings(spark, [given[p] for p in filled[types]], columns)
        io.write_tables(rows.select(number.alias("__number"), *typed_columns(columns, list(types))), root,
                        {shapes[p][1]: names[p] for p in filled[types]})

    def attempt(step: Callable, groups: dict) -> None:
        def one(group):
            try:
                step(group)
            except Exception as exc:
                errors.update({p: f"{type(exc).__name__}: {str(exc).splitlines()[0]}" for p in groups[group]})
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(one, groups))

    filled = defaultdict(list)
    with many_paths(spark):
        attempt(measure, widths)
        for path, (types, _, rows) in shapes.items():
            if rows:
                filled[types].append(path)
        attempt(write, filled)

    def outcome(file: tuple[str, str, str]) -> tuple[str, str, int | None, str | None]:
        name, path, table = file
        path = _store_path(path)
        error = errors.get(path) or (None if path in shapes else "missing or empty file")
        return (name, table, None, f"{name}; {error}") if error else (name, table, shapes[path][2], None)

    results = [outcome(file) for file in files]
    loaded = {table: _store_path(path) for (_, path, table), (*_, error) in zip(files, results) if not error}
    _register_tables(spark, [(table, names[p], shapes[p][0], f"{root}/{shapes[p][1]}") for table, p in loaded.items()], parallelism)
    return results


#: Tables that one script adds to the catalog.
TABLES_PER_SCRIPT = 200


def _register_tables(spark: SparkSession, tables: list[tuple[str, list[str], tuple[str, ...], str]], parallelism: int) -> None:
    """Add each ``(table, column names, types, folder)`` to the catalog, in place of an earlier table of that name.

    Tables of equal columns follow each other in scripts. The first one in a script spells the columns out, and the others
    are made like it, which takes Spark a fraction of the time.
    """
    unique = {table.lower(): (table, *about) for table, *about in tables}  # of files for one table, the last one stays
    taken = {f"{namespace}.{r.tableName}".lower() for namespace in {t.rsplit(".", 1)[0] for t in unique if "." in t}
             for r in spark.sql(f"SHOW TABLES IN `{namespace}`").collect()}
    ordered = sorted(unique.values(), key=lambda t: (t[1], t[2]))

    def register(start: int) -> None:
        statements, like = [], {}
        for table, names, types, folder in ordered[start:start + TABLES_PER_SCRIPT]:
            if "." not in table or table.lower() in taken:
                statements.append(f"DROP TABLE IF EXISTS {table}")
            columns = ", ".join(f"{quoted(c)} {kind}" for c, kind in zip(names, types))
            made = f"LIKE {like[columns]}" if columns in like else f"({columns}) USING parquet"
            statements.append(f"CREATE TABLE {table} {made} LOCATION '{folder}'")
            like.setdefault(columns, table)
        spark.sql("BEGIN\n" + ";\n".join(statements) + ";\nEND")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(register, range(0, len(ordered), TABLES_PER_SCRIPT)))


def table_of(file_name: str) -> str:
    """Table name of a file: dots, hyphens and all else that a table name cannot hold become underscores."""
    return re.sub(r"\W", "_", file_name, flags=re.ASCII)


def loadable(code: Column, name: Column) -> Column:
    """Whether a mirrored file is loaded as a table: every file except the dataset's ``<code>.txt``."""
    return name != F.concat(code, F.lit(".txt"))


def load_mirror_tables(spark: SparkSession, files: DataFrame, namespace: str = "raw",
                       table_root: str | None = None) -> DataFrame:
    """Load mirrored files ``(code, name, path)`` into ``<namespace>.<name with . as _>``, skipping
    each dataset's ``<code>.txt`` description. One row per loaded file with its data-row count."""
    picked = files.filter(loadable(F.col("code"), F.col("name")))
    items = [(r["name"], r["path"], f"{namespace}.{table_of(r['name'])}")
             for r in picked.select("name", "path").distinct().collect()]
    ensure_namespace(spark, namespace)
    results = load_tables(spark, items, table_root)
    errors = [e for *_, e in results if e]
    if errors:
        raise RuntimeError("Failed to load tables: " + ", ".join(sorted(errors)))
    schema = "file_name string, table_name string, row_count bigint"
    return spark.createDataFrame([(n, t, c) for n, t, c, _ in results], schema)


# --- population snapshots ----------------------------------------------------------------------------------

_SNAPSHOT_STATUS = "snapshot_id long, status string, reason string, record_count int"


def _store_snapshots(batches):
    """Write each valid body to its own file and emit one status row per snapshot."""
    import pandas as pd
    for pdf in batches:
        out = []
        for sid, path, body, reason, n in zip(pdf["snapshot_id"], pdf["path"], pdf["body"], pdf["reason"],
                                              pdf["record_count"]):
            if reason is None:
                _, status, err = io.write_atomically(path, body.encode("utf-8"))
                if status != "written":
                    reason = "write_failed"
            out.append((sid, "stored" if reason is None else "rejected", reason,
                        None if reason is not None or pd.isna(n) else int(n)))
        yield pd.DataFrame(out, columns=["snapshot_id", "status", "reason", "record_count"])


def snapshot_population(snapshots: DataFrame, folder: str) -> DataFrame:
    """Store every valid API response as ``<folder>/<snapshot_id>.json``; reject the rest with a reason.

    Reasons, first that applies: ``http_status`` (not 200), ``empty``, ``invalid_json`` (not exactly one
    JSON object). Each snapshot has its own file, so no snapshot overwrites another's. Validation runs
    once per body, and the same task writes the file and reports its status.
    """
    checked = pop.with_body_check(snapshots.select("snapshot_id", "http_status", "body"))
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_status")
               .when(F.col("reason") == "empty", "empty")
               .when(~F.col("valid"), "invalid_json"))
    records = pop.envelope_records("body")
    rows = checked.select(
        "snapshot_id", F.concat(F.lit(folder.rstrip("/") + "/"), F.col("snapshot_id").cast("string"),
                                F.lit(".json")).alias("path"),
        "body", reason.alias("reason"),
        F.when(reason.isNull() & records.isNotNull(), F.size(records)).cast("int").alias("record_count"))
    ensure_importable()
    return rows.mapInPandas(_store_snapshots, _SNAPSHOT_STATUS)


def snapshot_population_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "snapshot_population")
    status = snapshot_population(read_table(spark, tables_dir, API_SNAPSHOTS), f"{root}/population")
    return persist_status(status, f"{root}/_status")


# --- report tables and exports ---------------------------------------------------------------------------

def build_reports(obs: DataFrame, snapshots: DataFrame) -> dict[str, DataFrame]:
    """The three published reports over the given series rows and API responses."""
    lookup = pop.nation_lookup(snapshots)
    return {"best_year": R.best_year(obs), "population_stats": R.population_stats(lookup),
            "series_with_population": R.series_with_population(obs, lookup)}


def write_report_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` (creating its namespace) and return the table read back."""
    write_table(df, name, path=path)
    return df.sparkSession.table(name)


def write_report_table_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "write_report_table")
    return write_report_table(R.best_year(read_table(spark, tables_dir, OBSERVATIONS)), "reports.best_year",
                              path=f"{root}/reports/best_year")


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], namespace: str = "reports",
                  table_root: str | None = None) -> DataFrame:
    """Write each report as a table of ``namespace``, replacing earlier ones; one row per report with its row count,
    counted on the written table."""
    ensure_namespace(spark, namespace)
    counts = []
    for name, df in reports.items():
        table = f"{namespace}.{name}"
        write_table(df, table, path=f"{table_root.rstrip('/')}/{name}" if table_root else None)
        counts.append((name, spark.table(table).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def run_reports(spark: SparkSession, obs: DataFrame, snapshots: DataFrame, namespace: str = "reports",
                table_root: str | None = None) -> DataFrame:
    """Write the three reports over the given series rows and API responses; see :func:`write_reports`."""
    return write_reports(spark, build_reports(obs, snapshots), namespace, table_root)


def run_reports_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "run_reports")
    return run_reports(spark, read_table(spark, tables_dir, OBSERVATIONS), read_table(spark, tables_dir, API_SNAPSHOTS),
                       table_root=f"{root}/reports")


def export_reports_csv(obs: DataFrame, snapshots: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write the three reports as CSV folders ``<folder>/<report>/`` (header row, no index column)
    and return each read back with the report's own column types."""
    spark = obs.sparkSession
    out = {}
    for name, df in build_reports(obs, snapshots).items():
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(df, path)
        out[name] = read_csv(spark, path, df.schema)
    return out


def export_reports_csv_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "export_reports_csv")
    back = export_reports_csv(read_table(spark, tables_dir, OBSERVATIONS), read_table(spark, tables_dir, API_SNAPSHOTS),
                              f"{root}/csv")
    return back["series_with_population"]


# --- current values table ------------------------------------------------------------------------------------

CURRENT_EXTRA = ("footnote_codes", "source_file")


def upsert_observations(current: VersionedTable, batch: DataFrame) -> DataFrame:
    """Merge newly released rows into the current-values table and commit its next version.

    Per key the newest release wins, exactly as :func:`tidemark.plans.series.latest_observations`
    chooses, so applying a batch twice changes nothing and a late row from an older release never
    replaces a newer one. Returns one row per key of the merged table with its action:
    ``inserted``, ``updated`` (value, release time or footnotes changed) or ``unchanged``.

    Only the parts of the table that the batch's keys fall into are read and written. Each row keeps the action of its last
    merge beside it, so the report is read back from the table: the merge runs once even if the report is used many times.
    """
    keys = ["series_id", "year", "period"]
    version = max(current.versions(), default=0) + 1
    changed = ~(F.col("o.value").eqNullSafe(F.col("m.value")) & F.col("o.file_modified").eqNullSafe(F.col("m.file_modified"))
                & F.trim(F.col("o.footnote_codes")).eqNullSafe(F.trim(F.col("m.footnote_codes"))))
    action = F.when(F.col("o").isNull(), "inserted").when(changed, "updated").otherwise("unchanged")

    def merge(before: DataFrame | None, rows: DataFrame) -> DataFrame:
        return merge_current(before, rows).select(*keys, "m.value", "m.footnote_codes", "m.source_file", "m.file_modified",
                                                  action.alias("action"), F.lit(version).alias("merged_in"))

    incoming = current_values(batch, extra=CURRENT_EXTRA).persist()
    try:
        current.merge_as(incoming, keys, merge, version)
    finally:
        incoming.unpersist()
    return current.read().select(*keys, "value", "file_modified", F.when(F.col("merged_in") == version, F.col("action")).otherwise("unchanged").alias("action"))


def read_current(current: VersionedTable) -> DataFrame:
    """The current-values table in its published shape (footnotes trimmed)."""
    return current.read().select("series_id", "year", "period", "value", F.trim("footnote_codes").alias("footnote_codes"),
                                 F.trim("source_file").alias("source_file"), "file_modified")


# --- live requests shaped like the recorded tables -----------------------------------------------------

def fetch_listings(urls: DataFrame, fetch: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """GET each folder ``url`` and return rows shaped like ``listing_pages`` (page id, url, time, status, html).

    Listing pages are decoded as UTF-8; a failed request keeps its status (null on timeouts) and a null page.
    """
    got = (fetch or io.fetch_urls)(urls.select("url").distinct())
    return got.select(F.xxhash64("url", F.current_timestamp()).alias("page_id"), "url",
                      F.current_timestamp().alias("fetched_at"), "http_status",
                      F.when(F.col("body").isNotNull(), F.decode("body", "UTF-8")).alias("html"))


def fetch_headers(urls: DataFrame, user_agent: str = io.DEFAULT_USER_AGENT) -> DataFrame:
    """HEAD each source file ``url`` and return rows shaped like ``file_fetches`` (no bodies).

    Only headers travel, so planning a sync reads no file content; bodies are fetched later, and only
    for the files the plan copies.
    """
    got = io.fetch_urls(urls.select("url").distinct(), user_agent=user_agent, method="HEAD")
    return got.select(F.xxhash64("url", F.current_timestamp()).alias("fetch_id"), "url", F.lit("HEAD").alias("method"),
                      F.current_timestamp().alias("fetched_at"), "http_status", "last_modified",
                      F.lit(None).cast("long").alias("content_length"), F.lit(None).cast("binary").alias("body"),
                      "error")


# --- mirror sync -------------------------------------------------------------------------------------------

class SyncFailed(RuntimeError):
    """Raised once after every file of a sync finished when any copy, load or delete failed.

    ``report`` holds the per-file outcomes (already materialised).
    """

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


LEDGER_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("source_ms", T.LongType()), T.StructField("stage", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("cycle", T.LongType())])

#: Requests a source server gets at a time, unless the caller brings a fetch function of its own.
REQUESTS = 5


def read_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """Record of completed copies and loads, kept across runs (and stops) under ``state_dir``.

    Entries belong to a cycle: the runs up to and with the next one that succeeds.
    """
    path = f"{state_dir.rstrip('/')}/ledger"
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def open_cycle(ledger: DataFrame) -> int:
    """The cycle that no run has completed yet; only its entries say what need not be repeated."""
    last = ledger.filter(F.col("stage") == "completed").agg(F.max("cycle")).first()[0]
    return 0 if last is None else last + 1


def _record(df: DataFrame, state_dir: str, stage: str, run_id: str, cycle: int) -> None:
    rows = df.select("folder", "name", "source_ms", F.lit(stage).alias("stage"), F.lit(run_id).alias("run_id"),
                     F.lit(cycle).cast("long").alias("cycle"))
    rows.write.mode("append").parquet(f"{state_dir.rstrip('/')}/ledger")


def default_fetch(items: DataFrame) -> DataFrame:
    """Fetch the ``url`` of each item over HTTP(S) or any ``urllib`` scheme, ``REQUESTS`` at a time.

    Returns the items with their ``body`` and ``error``, as a fetch function of one's own must: for callers that change
    the URLs or the bodies on the way.
    """
    keep = tuple(c for c in items.columns if c != "url")
    got = io.fetch_urls(items, parallelism=REQUESTS, keep=keep)
    err = F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("body").isNull(), F.lit("no body"))
    return got.select("url", *keep, "body", err.alias("error"))


def _done(ledger: DataFrame, stage: str) -> DataFrame:
    return (ledger.filter((F.col("stage") == stage) & (F.coalesce("cycle", F.lit(0)) == open_cycle(ledger)))
                  .select(F.col("folder").alias("_f"), F.col("name").alias("_n"), F.col("source_ms").alias("_s"))
                  .distinct())


def _with_ledger(plan: DataFrame, done: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of plan rows with ledger entries of the same file and source time.

    The source time may be unknown (null); an unknown time matches an unknown time, so an undated
    file recorded as copied is not copied again.
    """
    cond = ((plan["folder"] == done["_f"]) & (plan["name"] == done["_n"])
            & plan["source_ms"].eqNullSafe(done["_s"]))
    return plan.join(done, cond, how)


def copy_files(plan: DataFrame, mirror_root: str, state_dir: str, run_id: str,
               fetch: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Copy every add/update file of ``plan`` not yet copied, ``REQUESTS`` at a time; record each success.

    Files go in parts from the request to the mirror (:func:`tidemark.operators.files.copy_urls`). A ``fetch`` function
    of the caller's gets the files as rows with a ``url`` instead, and returns them with ``body`` and ``error``. Returns (folder, name, source_ms, copy_error) for the files attempted.
    """
    spark = plan.sparkSession
    ledger = read_ledger(spark, state_dir)
    todo = _with_ledger(plan.filter(F.col("action").isin("add", "update")), _done(ledger, "copied"), "left_anti")
    todo = todo.select("folder", "name", "source_ms", F.concat("folder_url", "name").alias("url"),
                       _join_path(mirror_root, F.concat("folder", "name")).alias("path"))
    keep = ("folder", "name", "source_ms")
    written = (io.write_files(fetch(todo), keep=keep) if fetch else
               io.copy_urls(todo.withColumn("known_ms", F.lit(None).cast("bigint")), parallelism=REQUESTS, keep=keep))
    status = written.select("folder", "name", "source_ms", F.when(F.col("status") != "written", F.col("error")).alias("err"))
    persisted = persist_status(status, f"{state_dir.rstrip('/')}/runs/{run_id}/copies")
    attempted = persisted.withColumn("copy_error", F.when(F.col("err").isNotNull(), F.concat(
        F.col("name"), F.lit("; "), F.col("err")))).drop("err")
    _record(attempted.filter(F.col("copy_error").isNull()), state_dir, "copied", run_id, open_cycle(ledger))
    return attempted


def load_copied(plan: DataFrame, mirror_root: str, state_dir: str, run_id: str, namespace: str = "raw",
                table_root: str | None = None) -> DataFrame:
    """Load every copied, loadable add/update file of ``plan`` not yet loaded; record each success."""
    spark = plan.sparkSession
    ledger = read_ledger(spark, state_dir)
    todo = plan.filter(F.col("action").isin("add", "update") & loadable(F.col("code"), F.col("name")))
    todo = _with_ledger(_with_ledger(todo, _done(ledger, "copied"), "left_semi"), _done(ledger, "loaded"), "left_anti")
    items = todo.select("folder", "name", "source_ms").collect()
    ensure_namespace(spark, namespace)
    results = load_tables(spark, [(r["name"], f"{mirror_root.rstrip('/')}{r['folder']}{r['name']}",
                                   f"{namespace}.{table_of(r['name'])}") for r in items], table_root)
    rows = [(r["folder"], r["name"], r["source_ms"], err) for r, (_, _, _, err) in zip(items, results)]
    status = spark.createDataFrame(rows, "folder string, name string, source_ms bigint, load_error string")
    status = persist_status(status, f"{state_dir.rstrip('/')}/runs/{run_id}/loads")
    _record(status.filter(F.col("load_error").isNull()), state_dir, "loaded", run_id, open_cycle(ledger))
    return status


def rebuild_indexes(spark: SparkSession, folders: DataFrame, mirror_root: str) -> DataFrame:
    """Write ``index.html`` in each mirror folder from its current files, sorted and escaped."""
    listing = list_mirror_folder(folders, mirror_root).select(
        F.concat("folder", "name").alias("path"), "folder", "name", "modified_ms", "size_bytes")
    pages = M.build_index(listing.unionByName(folders.select(
        F.concat("folder", F.lit(M.INDEX_NAME)).alias("path"), "folder", F.lit(M.INDEX_NAME).alias("name"),
        F.lit(0).cast("long").alias("modified_ms"), F.lit(0).cast("long").alias("size_bytes"))))
    items = pages.select(_join_path(mirror_root, F.concat("folder", F.lit(M.INDEX_NAME))).alias("path"),
                         F.encode("html", "UTF-8").alias("body"))
    return io.write_files(items)


def sync_mirror(spark: SparkSession, pages: DataFrame, fetches: DataFrame, manifest: DataFrame, mirror_root: str,
                state_dir: str, namespace: str = "raw", table_root: str | None = None,
                fetch: Callable[[DataFrame], DataFrame] | None = None, allow_empty_source: bool = False, force: bool = False) -> DataFrame:
    """Make each mirror folder match its source listing; returns one row per planned (folder, name).

    Order: plan (materialised), copy new and changed files, load each copied file as a table (except
    ``<code>.txt``), then - only if every copy and load succeeded - delete stale files, and finally
    rebuild each folder's index. Copies and loads already recorded in the ledger under ``state_dir``
    (from an earlier run that stopped or failed) are not repeated; a run that succeeds closes them, and later
    runs copy whatever their plan says. ``force`` copies unchanged files too. When anything failed, every file still
    finishes, deletes are skipped, and :class:`SyncFailed` is raised once with all messages joined.
    """
    run_id = uuid.uuid4().hex
    state = state_dir.rstrip("/")
    plan = M.sync_plan(pages, fetches, manifest)
    if force:
        plan = plan.withColumn("action", F.when(F.col("action") == "skip", "update").otherwise(F.col("action")))
    plan = persist_status(plan, f"{state}/runs/{run_id}/plan")
    if not allow_empty_source and plan.filter(F.col("action") != "delete").limit(1).count() == 0:
        raise ValueError("the source listing is empty; refusing to sync (pass allow_empty_source=True)")
    copies = copy_files(plan, mirror_root, state, run_id, fetch)
    loads = load_copied(plan, mirror_root, state, run_id, namespace, table_root)
    failures = [r[0] for r in copies.filter(F.col("copy_error").isNotNull()).select("copy_error").collect()]
    failures += [r[0] for r in loads.filter(F.col("load_error").isNotNull()).select("load_error").collect()]
    deletes = plan.filter(F.col("action") == "delete").select(
        "folder", "name", _join_path(mirror_root, F.concat("folder", "name")).alias("path"))
    if failures:
        deleted = deletes.select("folder", "name", F.lit("skipped: earlier failures").alias("delete_error"))
    else:
        done = persist_status(io.delete_files(deletes.select("path")), f"{state}/runs/{run_id}/deletes")
        deleted = deletes.join(done, "path").select(
            "folder", "name", F.when(F.col("status") == "failed", F.concat("name", F.lit("; "), "error")).alias("delete_error"))
        failures += [r[0] for r in deleted.filter(F.col("delete_error").isNotNull()).select("delete_error").collect()]
    folders = plan.select("folder").distinct()
    indexes = persist_status(rebuild_indexes(spark, folders, mirror_root), f"{state}/runs/{run_id}/indexes")
    failures += [f"{r['path']}; {r['error']}" for r in indexes.filter("status <> 'written'").select("path", "error").collect()]
    outcome = F.coalesce("copy_error", "load_error", "delete_error", F.lit("ok"))
    report = (plan.join(copies.select("folder", "name", "copy_error", F.lit(True).alias("written_now")),
                        ["folder", "name"], "left")
                  .join(loads.select("folder", "name", "load_error"), ["folder", "name"], "left")
                  .join(deleted, ["folder", "name"], "left")
                  .select("folder", "name", "action", outcome.alias("outcome"),
                          (F.coalesce("written_now", F.lit(False)) & F.col("copy_error").isNull()).alias("written")))
    report = persist_status(report, f"{state}/runs/{run_id}/report")
    if failures:
        raise SyncFailed("Failed to import files: " + ", ".join(sorted(failures)), report)
    _record(spark.createDataFrame([(None, None, None)], "folder string, name string, source_ms bigint"), state, "completed",
            run_id, open_cycle(read_ledger(spark, state)))
    return report


def sync_writes(spark: SparkSession, state_dir: str) -> DataFrame:
    """How many times each file was written across all runs recorded under ``state_dir``."""
    return (read_ledger(spark, state_dir).filter(F.col("stage") == "copied")
            .groupBy("folder", "name").agg(F.count("*").cast("int").alias("n_writes")))


# --- scheduled refresh -------------------------------------------------------------------------------------

def run_in_order(spark: SparkSession, steps: list[tuple[str, Callable[[], object]]]) -> DataFrame:
    """Run named steps in order; a failed step makes every later step ``not_run``."""
    out, failed = [], False
    for name, step in steps:
        if failed:
            out.append((name, "not_run"))
            continue
        try:
            step()
            out.append((name, "succeeded"))
        except Exception:
            logging.getLogger(__name__).exception("step %s failed", name)
            failed = True
            out.append((name, "failed"))
    return spark.createDataFrame(out, "step string, status string")


# --- the same results in SQL over the raw tables -------------------------------------------------------------

WRITE_REPORT_TABLE_SQL = R.BEST_YEAR_SQL
EXPORT_REPORTS_CSV_SQL = R.SERIES_WITH_POPULATION_SQL

RUN_REPORTS_SQL = f"""
SELECT 'best_year' AS report, count(*) AS row_count FROM ({R.BEST_YEAR_SQL}) b
UNION ALL SELECT 'population_stats', 1
UNION ALL SELECT 'series_with_population', count(*) FROM ({R.SERIES_WITH_POPULATION_SQL}) s
"""
