"""Jobs that start from URLs alone: bring a mirror in line with its source folders, and refresh saved API responses.

Requests run in Spark tasks, a few at a time. Every file finishes whatever happens to the others; what failed is raised
once, at the end.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.jsondoc import classify_body
from tidemark.functions.web import folder_code, listed_names, mirror_folder, safe_name
from tidemark.operators import files as io
from tidemark.plans import jobs as J
from tidemark.plans.mirror import INDEX_NAME
from tidemark.session import ensure_importable


# --- the mirror ----------------------------------------------------------------------------------------------------

def fetch_names(urls: DataFrame, user_agent: str = io.DEFAULT_USER_AGENT, opener: Callable = urlopen) -> DataFrame:
    """Request the listing of every folder ``url``: its mirror folder, the linked file names, and the error if it failed."""
    got = io.fetch_urls(urls.select("url").distinct(), user_agent=user_agent, parallelism=J.REQUESTS, opener=opener)
    return got.select("url", mirror_folder(folder_code("url")).alias("folder"),
                      F.array_distinct(listed_names(F.col("body").cast("string"), folder_code("url"))).alias("names"), "error")


def _pending_loads(spark: SparkSession, state_dir: str) -> DataFrame:
    """Copied files that no run has loaded since."""
    ledger = J.read_ledger(spark, state_dir)
    file = ["folder", "name", "run_id"]
    return ledger.where("stage = 'copied'").join(ledger.where("stage = 'loaded'"), file, "left_anti").select(*file)


def _remember(files: DataFrame, stage: str, state_dir: str) -> None:
    files.select("folder", "name", F.lit(None).cast("bigint").alias("source_ms"), F.lit(stage).alias("stage"), "run_id",
                 F.lit(0).cast("bigint").alias("cycle")).write.mode("append").parquet(f"{state_dir}/ledger")


def mirror_from_urls(spark: SparkSession, urls: DataFrame, mirror_root: str, state_dir: str, namespace: str = "raw",
                     table_root: str | None = None, force: bool = False, user_agent: str = io.DEFAULT_USER_AGENT,
                     opener: Callable = urlopen) -> DataFrame:
    """Make the mirror hold what the source folders at ``urls`` list now; one row per file with its outcome.

    Each folder is listed, and each listed file requested once: its body is read only if the mirror has no copy that is
    equally new or newer, or with ``force``. Copied files are loaded as tables, except ``<code>.txt``; one that could not
    be loaded is tried again by the next run. Each folder decides for itself: once all its copies succeeded it loses its
    unlisted files, while a folder with a failure, or one that lists nothing, keeps them. Then each folder's index is
    rebuilt. Outcomes are ``copied``, ``current``, ``deleted`` or the error. If there was any, :class:`jobs.SyncFailed`
    is raised at the end, with all errors and the report.
    """
    run_id, state = uuid.uuid4().hex, state_dir.rstrip("/")
    at = lambda step: f"{state}/runs/{run_id}/{step}"
    full = F.concat(F.lit(mirror_root.rstrip("/")), "folder", "name")
    pages = J.persist_status(fetch_names(urls, user_agent, opener), at("pages"))
    held = J.persist_status(J.list_mirror_folder(pages.select("folder").distinct(), mirror_root), at("held"))

    listed = pages.select("url", "folder", F.explode("names").alias("name")).groupBy("folder", "name").agg(F.min("url").alias("url"))
    known = F.lit(None).cast("bigint") if force else F.col("modified_ms")
    wanted = listed.join(held, ["folder", "name"], "left").select(
        "folder", "name", F.concat("url", "name").alias("url"), full.alias("path"), known.alias("known_ms"))
    copied = io.copy_urls(wanted.where(safe_name("name")), user_agent, parallelism=J.REQUESTS, keep=("folder", "name"), opener=opener)
    refused = wanted.where(~safe_name("name")).select("folder", "name", F.lit("failed").alias("status"), F.lit("unsafe name").alias("error"))
    copies = J.persist_status(copied.select("folder", "name", "status", "error").unionByName(refused), at("copies"))

    _remember(copies.where("status = 'written'").withColumn("run_id", F.lit(run_id)), "copied", state)
    pending = J.persist_status(_pending_loads(spark, state), at("pending"))
    code = folder_code("folder")
    files = pending.where(J.loadable(code, F.col("name"))).select("folder", "name", full.alias("path")).distinct().collect()
    tables = J.load_tables(spark, [(f.name, f.path, f"{namespace}.{J.table_of(f.name)}") for f in files], table_root)
    loads = spark.createDataFrame([(f.folder, f.name, error) for f, (*_, error) in zip(files, tables)], "folder string, name string, load_error string")
    _remember(pending.join(loads.where("load_error is not null"), ["folder", "name"], "left_anti"), "loaded", state)

    failed = copies.where("status = 'failed'").select("folder").union(pages.where("error is not null").select("folder"))
    complete = copies.select("folder").distinct().join(failed, "folder", "left_anti")
    stale = (held.where(F.col("name") != INDEX_NAME).join(complete, "folder", "left_semi").join(copies, ["folder", "name"], "left_anti")
             .select("folder", "name", full.alias("path")))
    stale = J.persist_status(stale, at("stale"))
    gone = J.persist_status(io.delete_files(stale), at("deletes"))
    indexes = J.persist_status(J.rebuild_indexes(spark, copies.select("folder").distinct(), mirror_root), at("indexes"))

    outcome = F.coalesce("error", "load_error", F.when(F.col("status") == "written", "copied").otherwise(F.col("status")))
    report = (copies.join(loads, ["folder", "name"], "left").select("folder", "name", outcome.alias("outcome"), F.coalesce("error", "load_error").alias("error"))
              .unionByName(stale.join(gone, "path").select("folder", "name", F.coalesce("error", F.lit("deleted")).alias("outcome"), "error"))
              .unionByName(pages.where("error is not null").select("folder", F.lit(None).cast("string").alias("name"), F.col("error").alias("outcome"), "error"))
              .unionByName(indexes.where("status <> 'written'").select(F.col("path").alias("folder"), F.lit(INDEX_NAME).alias("name"), F.col("error").alias("outcome"), "error")))
    report = J.persist_status(report, at("report"))
    errors = [f"{r.folder}{r.name or ''}; {r.error}" for r in report.where("error is not null").orderBy("folder", "name").collect()]
    if errors:
        raise J.SyncFailed("Failed to mirror: " + ", ".join(errors), report.drop("error"))
    return report.drop("error")


# --- API responses -----------------------------------------------------------------------------------------------------

def response_path(folder: str, url: Column | str = "url") -> Column:
    """The file that holds the current response of an endpoint: its address in plain characters, and a digest of it."""
    url = F.col(url) if isinstance(url, str) else url
    plain = F.regexp_replace(F.regexp_replace(url, "^[a-z]+://", ""), "[^A-Za-z0-9.=-]+", "_")
    return F.concat(F.lit(folder.rstrip("/") + "/"), F.right(plain, F.lit(80)), F.lit("-"), F.left(F.sha1(url.cast("binary")), F.lit(12)), F.lit(".json"))


def _record_count(path: str) -> int | None:
    """Elements of the ``data`` array in a saved response; None if it has none or there is no file."""
    saved = io.read_file(path)
    data = None if saved is None else json.loads(saved).get("data")
    return len(data) if isinstance(data, list) else None


def fetch_population(urls: DataFrame, folder: str, user_agent: str = io.DEFAULT_USER_AGENT, timeout: float = 60.0,
                     opener: Callable = urlopen) -> DataFrame:
    """Request every endpoint ``url`` and keep its response as the endpoint's current file in ``folder``.

    One row per URL: status ``stored``, ``rejected`` (the response is not exactly one JSON object) or ``failed``, the error,
    and record_count, the length of the ``data`` array in the file as it is afterwards. A response replaces the file whole,
    all fields included, or not at all. Lazy: persist the result once.
    """
    def one(url: str, path: str) -> tuple[str, str | None]:
        _, _, body, error = io.fetch_one(url, user_agent, timeout, "GET", opener)
        if error is not None:
            return "failed", error
        try:
            valid, reason = classify_body(body.decode("utf-8"))
        except UnicodeDecodeError as exc:
            valid, reason = False, str(exc)
        if not valid:
            return "rejected", reason
        _, status, error = io.write_atomically(path, body)
        return ("stored" if status == "written" else "failed"), error

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(url, *one(url, path), _record_count(path)) for url, path in zip(pdf["url"], pdf["path"])]
            yield pd.DataFrame(rows, columns=["url", "status", "error", "record_count"]).astype({"record_count": "Int32"})

    ensure_importable()
    endpoints = urls.select("url").distinct().repartition(J.REQUESTS)
    return endpoints.select("url", response_path(folder).alias("path")).mapInPandas(run, "url string, status string, error string, record_count int")
