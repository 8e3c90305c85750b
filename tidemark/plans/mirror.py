"""Listings, fetch results and the mirror: what the source offers, what the mirror holds, and the plan
that reconciles them.

Listing pages are parsed with regular expressions on the executors (one row per page); the sync plan is
a full outer join of source and target names, so no set of names is ever gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clean import clean_header_col
from tidemark.functions.web import (MIRROR_BASE, file_name, folder_code, folder_url, html_escape,
                                    http_date_millis, latin1_text, listed_names, mirror_folder, safe_name,
                                    table_name)
from tidemark.sources.tables import FILE_FETCHES, LISTING_PAGES, MIRROR_MANIFEST, read_table

INDEX_NAME = "index.html"


# --- listings -----------------------------------------------------------------------------------------

def page_names(pages: DataFrame) -> DataFrame:
    """Per successful listing page: its folder URL, time and the array of distinct linked names."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    return ok.select("page_id", "url", "fetched_at",
                     F.array_distinct(listed_names("html", folder_code("url"))).alias("names"))


def extract_links(pages: DataFrame) -> DataFrame:
    """Distinct (page, file name) pairs linked from successful listing pages."""
    return page_names(pages).select("page_id", F.explode("names").alias("name"))


def latest_listing(pages: DataFrame) -> DataFrame:
    """The latest successful listing of each folder URL (latest fetch, ties: larger page id)."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    pick = F.max_by(F.struct("page_id", "html"), F.struct("fetched_at", "page_id")).alias("p")
    return ok.groupBy("url").agg(pick).select("url", "p.page_id", "p.html")


def source_file_names(pages: DataFrame) -> DataFrame:
    """Current source file names per folder, from each folder's latest successful listing."""
    latest = latest_listing(pages)
    names = latest.select(F.col("url").alias("folder_url"),
                          F.explode(F.array_distinct(listed_names("html", folder_code("url")))).alias("name"))
    return names


def route_data_files(pages: DataFrame) -> DataFrame:
    """Per current source file: load it as a table, or only mirror it (the dataset's ``<code>.txt``)."""
    src = source_file_names(pages)
    load = F.col("name") != F.concat(folder_code("folder_url"), F.lit(".txt"))
    return src.select("folder_url", "name", load.alias("load"),
                      F.when(load, table_name("name")).alias("table_name"))


def listing_file_history(pages: DataFrame) -> DataFrame:
    """When each name was first and last listed per folder URL, and in how many successful listings."""
    rows = page_names(pages).select("url", "fetched_at", F.explode("names").alias("name"))
    return rows.groupBy("url", "name").agg(F.min("fetched_at").alias("first_seen"),
                                           F.max("fetched_at").alias("last_seen"),
                                           F.count("*").alias("n_pages"))


def listing_changes(pages: DataFrame) -> DataFrame:
    """Names added to or removed from each folder between consecutive successful listings with names.

    Each page finds its predecessor through a window over light (url, time, id) rows; the two name
    arrays meet in an equi-join on page id and are compared per row.
    """
    named = page_names(pages).filter(F.size("names") > 0)
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    links = named.select("page_id", F.lag("page_id").over(order).alias("prev_id"))
    prev = named.select(F.col("page_id").alias("prev_id"), F.col("names").alias("prev_names"))
    j = named.join(links, "page_id").join(prev, "prev_id")
    added = j.select("url", "page_id", F.explode(F.array_except("names", "prev_names")).alias("name"),
                     F.lit("added").alias("change"))
    removed = j.select("url", "page_id", F.explode(F.array_except("prev_names", "names")).alias("name"),
                       F.lit("removed").alias("change"))
    return added.unionByName(removed)


# --- fetch results ----------------------------------------------------------------------------------------

def parse_http_date(fetches: DataFrame) -> DataFrame:
    """Epoch milliseconds of every fetch's ``Last-Modified`` text (null when absent or malformed)."""
    return fetches.select("fetch_id", http_date_millis("last_modified").alias("modified_ms"))


def decode_bodies(fetches: DataFrame) -> DataFrame:
    """Fetched bodies decoded from Latin-1, with their line counts."""
    text = latin1_text("body")
    feeds = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    tail = F.when((F.length(text) > 0) & ~text.endswith("\n"), 1).otherwise(0)
    return (fetches.filter(F.col("body").isNotNull())
                   .select("fetch_id", text.alias("text"), (feeds + tail).cast("int").alias("n_lines")))


def resolve_paths(fetches: DataFrame) -> DataFrame:
    """Folder, file name, mirror path, table name and name safety for every distinct fetched URL."""
    urls = fetches.select("url").distinct()
    name = file_name("url")
    code = folder_code(folder_url("url"))
    return urls.select("url", folder_url("url").alias("folder_url"), name.alias("name"),
                       F.concat(F.lit(MIRROR_BASE), code, F.lit("/"), name).alias("mirror_path"),
                       table_name(name).alias("table_name"), safe_name(name).alias("safe"))


def latest_success(fetches: DataFrame, method: str | None = None) -> DataFrame:
    """Per URL, its latest fetch with status 200 (latest ``fetched_at``, ties: larger ``fetch_id``)."""
    ok = fetches.filter(F.col("http_status") == 200)
    if method:
        ok = ok.filter(F.col("method") == method)
    pick = F.max_by(F.struct("fetch_id", "fetched_at", "last_modified"),
                    F.struct("fetched_at", "fetch_id")).alias("f")
    return ok.groupBy("url").agg(pick).select("url", "f.*")


def source_freshness(fetches: DataFrame) -> DataFrame:
    """Per source file: newest known modification time and its age when last fetched successfully."""
    ok = F.col("http_status") == 200
    pick = F.max_by(F.struct("fetched_at", "last_modified"),
                    F.when(ok, F.struct("fetched_at", "fetch_id"))).alias("f")
    per = fetches.groupBy("url").agg(pick, F.count("*").alias("n_fetches")).filter(F.col("f").isNotNull())
    ms = http_date_millis("f.last_modified")
    return per.select("url", F.col("f.fetched_at").alias("fetched_at"), ms.alias("modified_ms"),
                      ((F.unix_millis("f.fetched_at") - ms) / 3600000.0).alias("age_hours"), "n_fetches")


def summarize_errors(fetches: DataFrame) -> DataFrame:
    """Per folder: requests, failures, and one report line joining every failure, sorted."""
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    text = F.concat(file_name("url"), F.lit("; "), F.coalesce(F.col("error"), F.lit("no status")))
    per = fetches.groupBy(folder_url("url").alias("folder_url")).agg(
        F.count("*").alias("n_requests"), F.count(F.when(failed, 1)).alias("n_failed"),
        F.array_sort(F.collect_list(F.when(failed, text))).alias("texts"))
    message = F.when(F.col("n_failed") > 0,
                     F.concat(F.lit("Failed to import files: "), F.array_join("texts", ", ")))
    return per.select("folder_url", "n_requests", "n_failed", message.alias("message"))


def clean_headers(fetches: DataFrame) -> DataFrame:
    """Header names of every successfully fetched file, raw and cleaned, with collision flags."""
    ok = fetches.filter((F.col("method") == "GET") & (F.col("http_status") == 200) & F.col("body").isNotNull())
    first = F.substring_index(latin1_text("body"), "\n", 1)
    cols = ok.select("fetch_id", F.posexplode(F.split(first, "\t")).alias("pos", "raw_name"))
    named = cols.select("fetch_id", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                        clean_header_col("raw_name").alias("clean_name"))
    dup = F.count("*").over(Window.partitionBy("fetch_id", "clean_name")) > 1
    return named.select("fetch_id", "position", "raw_name", "clean_name", dup.alias("collision"))


# --- the mirror -------------------------------------------------------------------------------------------

def source_times(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Current source names per dataset code with the parsed time of their latest successful fetch."""
    src = source_file_names(pages).select(folder_code("folder_url").alias("code"), "folder_url", "name")
    latest = latest_success(fetches).select(F.col("url").alias("_url"),
                                           http_date_millis("last_modified").alias("source_ms"))
    j = src.join(latest, F.concat(src["folder_url"], src["name"]) == latest["_url"], "left")
    return j.select("code", "folder_url", "name", "source_ms")


def sync_plan(pages: DataFrame, fetches: DataFrame, manifest: DataFrame) -> DataFrame:
    """The full sync plan: :func:`plan_sync` plus the source folder URL and the mirror folder."""
    src = source_times(pages, fetches)
    codes = src.select("code").distinct()
    tgt = (manifest.filter(F.col("name") != INDEX_NAME)
                   .select(folder_code("folder").alias("code"), "folder", "name", F.col("modified_ms").alias("target_ms"))
                   .join(codes, "code", "left_semi")
                   .filter(F.col("folder") == mirror_folder("code")).drop("folder"))
    j = src.withColumn("_src", F.lit(True)).join(tgt.withColumn("_tgt", F.lit(True)), ["code", "name"], "full")
    action = (F.when(F.col("_tgt").isNull(), "add")
               .when(F.col("_src").isNull(), "delete")
               .when(F.col("source_ms").isNull() | (F.col("source_ms") > F.col("target_ms")), "update")
               .otherwise("skip"))
    return j.select("code", "folder_url", mirror_folder("code").alias("folder"), "name", "source_ms", "target_ms",
                    action.alias("action"))


def plan_sync(pages: DataFrame, fetches: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per (code, name) in source or mirror: add, update, skip or delete.

    Only folders whose code has current source names are planned, so an empty or failed listing never
    deletes anything; ``index.html`` in the mirror is never planned.
    """
    return sync_plan(pages, fetches, manifest).select("code", "name", "source_ms", "target_ms", "action")


def mirror_drift(manifest: DataFrame, scan: DataFrame) -> DataFrame:
    """Files that something other than the sync changed, added or removed, by size and modification time.

    ``manifest`` records the files as the sync left them, ``scan`` those found later; paths match exactly.
    """
    recorded = manifest.select("path", F.col("modified_ms").alias("recorded_ms"), F.col("size_bytes").alias("recorded_bytes"), F.lit(True).alias("_rec"))
    found = scan.select("path", F.col("modified_ms").alias("found_ms"), F.col("size_bytes").alias("found_bytes"), F.lit(True).alias("_found"))
    same = F.col("recorded_ms").eqNullSafe(F.col("found_ms")) & F.col("recorded_bytes").eqNullSafe(F.col("found_bytes"))
    drift = F.when(F.col("_rec").isNull(), "unrecorded").when(F.col("_found").isNull(), "missing").when(~same, "changed")
    return (recorded.join(found, "path", "full").withColumn("drift", drift).filter(F.col("drift").isNotNull())
                    .select("path", "drift", "recorded_ms", "found_ms", "recorded_bytes", "found_bytes"))


def mirror_drift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mirror_drift(read_table(spark, tables_dir, "mirror_manifest"), read_table(spark, tables_dir, "mirror_scan"))


MIRROR_DRIFT_SQL = """
SELECT path, CASE WHEN m.path IS NULL THEN 'unrecorded' WHEN s.path IS NULL THEN 'missing' ELSE 'changed' END AS drift,
       m.modified_ms AS recorded_ms, s.modified_ms AS found_ms, m.size_bytes AS recorded_bytes, s.size_bytes AS found_bytes
FROM mirror_manifest m FULL JOIN mirror_scan s USING (path)
WHERE m.path IS NULL OR s.path IS NULL OR m.modified_ms IS DISTINCT FROM s.modified_ms OR m.size_bytes IS DISTINCT FROM s.size_bytes
"""


def stale_files(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Mirror files whose names no longer appear at the source; never ``index.html``.

    Folders without current source names are left out, so an empty listing never deletes.
    """
    src = source_file_names(pages).select(folder_code("folder_url").alias("code"), "name")
    codes = src.select("code").distinct()
    tgt = (manifest.filter(F.col("name") != INDEX_NAME)
                   .select("path", folder_code("folder").alias("code"), "folder", "name")
                   .join(codes, "code", "left_semi")
                   .filter(F.col("folder") == mirror_folder("code")))
    return tgt.join(src, ["code", "name"], "left_anti").select("path", "code", "name")


def build_index(manifest: DataFrame) -> DataFrame:
    """One HTML index per mirror folder: its files as escaped links, sorted, without the index itself."""
    files = manifest.filter(F.col("name") != INDEX_NAME)
    names = files.groupBy("folder").agg(F.array_sort(F.collect_set("name")).alias("names"))
    items = F.transform("names", lambda n: F.concat(F.lit("<li><a href='"), html_escape(n), F.lit("'>"),
                                                    html_escape(n), F.lit("</a></li>")))
    html = F.concat(F.lit("<html><body><ul>"), F.array_join(items, ""), F.lit("</ul></body></html>"))
    listed = names.select("folder", html.alias("html"), F.size("names").cast("int").alias("n_files"))
    folders = manifest.select("folder").distinct()
    empty = F.lit("<html><body><ul></ul></body></html>")
    return (folders.join(listed, "folder", "left")
                   .select("folder", F.coalesce("html", empty).alias("html"),
                           F.coalesce("n_files", F.lit(0)).alias("n_files")))


def mirror_inventory(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per mirror folder: files, bytes, empty files, whether it has an index, and stale files."""
    is_index = F.col("name") == INDEX_NAME
    per = manifest.groupBy("folder").agg(
        F.count(F.when(~is_index, 1)).alias("n_files"),
        F.coalesce(F.sum(F.when(~is_index, F.col("size_bytes"))), F.lit(0)).alias("total_bytes"),
        F.count(F.when(~is_index & (F.col("size_bytes") == 0), 1)).alias("n_empty"),
        F.max(is_index).alias("has_index"))
    stale = (stale_files(pages, manifest).join(manifest.select("path", "folder"), "path")
                                         .groupBy("folder").agg(F.count("*").alias("n_stale")))
    return (per.join(stale, "folder", "left")
               .select("folder", "n_files", "total_bytes", "n_empty", "has_index",
                       F.coalesce("n_stale", F.lit(0)).alias("n_stale")))


# --- table-level entry points -----------------------------------------------------------------------------

def _pages(spark, d):
    return read_table(spark, d, LISTING_PAGES)


def _fetches(spark, d):
    return read_table(spark, d, FILE_FETCHES)


def _manifest(spark, d):
    return read_table(spark, d, MIRROR_MANIFEST)


def extract_links_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_links(_pages(spark, tables_dir))


def source_file_names_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_file_names(_pages(spark, tables_dir))


def route_data_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_data_files(_pages(spark, tables_dir))


def listing_file_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_file_history(_pages(spark, tables_dir))


def listing_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_changes(_pages(spark, tables_dir))


def parse_http_date_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_http_date(_fetches(spark, tables_dir))


def decode_bodies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_bodies(_fetches(spark, tables_dir))


def resolve_paths_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_paths(_fetches(spark, tables_dir))


def source_freshness_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_freshness(_fetches(spark, tables_dir))


def summarize_errors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_errors(_fetches(spark, tables_dir))


def clean_headers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_headers(_fetches(spark, tables_dir))


def plan_sync_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_sync(_pages(spark, tables_dir), _fetches(spark, tables_dir), _manifest(spark, tables_dir))


def stale_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_files(_pages(spark, tables_dir), _manifest(spark, tables_dir))


def build_index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_index(_manifest(spark, tables_dir))


def mirror_inventory_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mirror_inventory(_pages(spark, tables_dir), _manifest(spark, tables_dir))


# --- the same results in SQL over the raw tables -------------------------------------------------------------

_CODE_OF = "regexp_extract({}, '([^/]*)/$', 1)"

_PAGE_NAMES_SQL = f"""
SELECT page_id, url, fetched_at, list_distinct(list_filter(
         regexp_extract_all(html, '(?i)<a[^>]*href="[^"]*">(\\Q' || {_CODE_OF.format('url')} || '\\E[^<]*)</a>', 1),
         lambda n: NOT contains(n, '://') AND NOT ends_with(n, '/') AND n <> '')) AS names
FROM listing_pages WHERE http_status = 200 AND html IS NOT NULL
"""

EXTRACT_LINKS_SQL = f"SELECT DISTINCT page_id, unnest(names) AS name FROM ({_PAGE_NAMES_SQL}) p"

SOURCE_FILE_NAMES_SQL = f"""
WITH p AS ({_PAGE_NAMES_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM p)
SELECT DISTINCT url AS folder_url, unnest(names) AS name FROM l WHERE rn = 1
"""

ROUTE_DATA_FILES_SQL = f"""
WITH s AS ({SOURCE_FILE_NAMES_SQL})
SELECT folder_url, name, name <> {_CODE_OF.format('folder_url')} || '.txt' AS load,
       CASE WHEN name <> {_CODE_OF.format('folder_url')} || '.txt' THEN 'raw.' || replace(name, '.', '_') END AS table_name
FROM s
"""

LISTING_FILE_HISTORY_SQL = f"""
WITH n AS (SELECT url, fetched_at, unnest(names) AS name FROM ({_PAGE_NAMES_SQL}) p)
SELECT url, name, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_pages FROM n GROUP BY 1, 2
"""

LISTING_CHANGES_SQL = f"""
WITH p AS (SELECT * FROM ({_PAGE_NAMES_SQL}) x WHERE len(names) > 0),
l AS (SELECT *, lag(names) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev FROM p)
SELECT url, page_id, unnest(list_filter(names, lambda n: NOT list_contains(prev, n))) AS name, 'added' AS change
FROM l WHERE prev IS NOT NULL
UNION ALL
SELECT url, page_id, unnest(list_filter(prev, lambda n: NOT list_contains(names, n))) AS name, 'removed' AS change
FROM l WHERE prev IS NOT NULL
"""

_MS_SQL = """CASE WHEN regexp_matches({0}, '^[A-Za-z]{{3}}, [0-9]{{2}} [A-Za-z]{{3}} [0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (GMT|UTC)$')
     THEN epoch_ms(try_strptime(substr({0}, 6, 20), '%d %b %Y %H:%M:%S')) END"""

PARSE_HTTP_DATE_SQL = f"SELECT fetch_id, {_MS_SQL.format('last_modified')} AS modified_ms FROM file_fetches"

RESOLVE_PATHS_SQL = f"""
WITH u AS (SELECT DISTINCT url, regexp_extract(url, '^(.*/)', 1) AS folder_url, regexp_extract(url, '([^/]*)$', 1) AS name
           FROM file_fetches)
SELECT url, folder_url, name, '/mirror/series/' || {_CODE_OF.format('folder_url')} || '/' || name AS mirror_path,
       'raw.' || replace(name, '.', '_') AS table_name,
       NOT (name = '' OR contains(name, '/') OR contains(name, '\\') OR name IN ('.', '..')) AS safe
FROM u
"""

_LATEST_OK_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
               FROM file_fetches WHERE http_status = 200) x WHERE rn = 1
"""

SOURCE_FRESHNESS_SQL = f"""
WITH l AS ({_LATEST_OK_SQL}), n AS (SELECT url, count(*) AS n_fetches FROM file_fetches GROUP BY 1)
SELECT l.url, l.fetched_at, {_MS_SQL.format('l.last_modified')} AS modified_ms,
       (epoch_ms(l.fetched_at) - {_MS_SQL.format('l.last_modified')}) / 3600000.0 AS age_hours, n.n_fetches
FROM l JOIN n ON n.url = l.url
"""

SUMMARIZE_ERRORS_SQL = """
WITH f AS (SELECT regexp_extract(url, '^(.*/)', 1) AS folder_url,
                  http_status IS NULL OR http_status <> 200 AS failed,
                  regexp_extract(url, '([^/]*)$', 1) || '; ' || coalesce(error, 'no status') AS text
           FROM file_fetches),
g AS (SELECT folder_url, count(*) AS n_requests, count(*) FILTER (WHERE failed) AS n_failed,
             list_sort(list(text) FILTER (WHERE failed)) AS texts FROM f GROUP BY 1)
SELECT folder_url, n_requests, n_failed,
       CASE WHEN n_failed > 0 THEN 'Failed to import files: ' || array_to_string(texts, ', ') END AS message
FROM g
"""

_TARGET_SQL = f"""
SELECT path, {_CODE_OF.format('folder')} AS code, name, modified_ms AS target_ms FROM mirror_manifest
WHERE name <> 'index.html' AND folder = '/mirror/series/' || {_CODE_OF.format('folder')} || '/'
  AND {_CODE_OF.format('folder')} IN (SELECT {_CODE_OF.format('folder_url')} FROM ({SOURCE_FILE_NAMES_SQL}) s)
"""

PLAN_SYNC_SQL = f"""
WITH src AS (SELECT {_CODE_OF.format('folder_url')} AS code, folder_url, name FROM ({SOURCE_FILE_NAMES_SQL}) x),
l AS ({_LATEST_OK_SQL}),
s AS (SELECT src.code, src.name, {_MS_SQL.format('l.last_modified')} AS source_ms
      FROM src LEFT JOIN l ON l.url = src.folder_url || src.name),
t AS ({_TARGET_SQL})
SELECT coalesce(s.code, t.code) AS code, coalesce(s.name, t.name) AS name, s.source_ms, t.target_ms,
       CASE WHEN t.name IS NULL THEN 'add' WHEN s.name IS NULL THEN 'delete'
            WHEN s.source_ms IS NULL OR s.source_ms > t.target_ms THEN 'update' ELSE 'skip' END AS action
FROM s FULL JOIN t ON s.code = t.code AND s.name = t.name
"""

STALE_FILES_SQL = f"""
WITH src AS (SELECT {_CODE_OF.format('folder_url')} AS code, name FROM ({SOURCE_FILE_NAMES_SQL}) x)
SELECT t.path, t.code, t.name FROM ({_TARGET_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.code = t.code AND src.name = t.name)
"""

_ESCAPED = "replace(replace(replace(replace(replace(name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '''', '&#x27;')"

BUILD_INDEX_SQL = f"""
WITH n AS (SELECT DISTINCT folder, name FROM mirror_manifest WHERE name <> 'index.html'),
f AS (SELECT DISTINCT folder FROM mirror_manifest),
h AS (SELECT folder, string_agg('<li><a href=''' || {_ESCAPED} || '''>' || {_ESCAPED} || '</a></li>', '' ORDER BY name) AS items,
             CAST(count(*) AS INT) AS n_files FROM n GROUP BY 1)
SELECT f.folder, '<html><body><ul>' || coalesce(h.items, '') || '</ul></body></html>' AS html, coalesce(h.n_files, 0) AS n_files
FROM f LEFT JOIN h ON h.folder = f.folder
"""

MIRROR_INVENTORY_SQL = f"""
WITH st AS (SELECT m.folder, count(*) AS n_stale FROM ({STALE_FILES_SQL}) s JOIN mirror_manifest m ON m.path = s.path GROUP BY 1)
SELECT m.folder, count(*) FILTER (WHERE name <> 'index.html') AS n_files,
       coalesce(sum(size_bytes) FILTER (WHERE name <> 'index.html'), 0) AS total_bytes,
       count(*) FILTER (WHERE name <> 'index.html' AND size_bytes = 0) AS n_empty,
       bool_or(name = 'index.html') AS has_index, coalesce(any_value(st.n_stale), 0) AS n_stale
FROM mirror_manifest m LEFT JOIN st ON st.folder = m.folder GROUP BY m.folder
"""
