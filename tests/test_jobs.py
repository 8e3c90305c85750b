"""Jobs with side effects: mirror files, snapshots, report tables, CSV exports, upserts and the sync."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidemark.plans import jobs as J
from tidemark.plans import reports as R
from tidemark.sinks.tables import read_tables

OBS_SCHEMA = ("series_id string, year int, period string, value double, footnote_codes string, "
              "source_file string, file_modified timestamp")
FETCH_SCHEMA = ("fetch_id long, url string, method string, fetched_at timestamp, http_status int, "
                "last_modified string, content_length long, body binary, error string")
PAGE_SCHEMA = "page_id long, url string, fetched_at timestamp, http_status int, html string"
MANIFEST_SCHEMA = "path string, folder string, name string, modified_ms long, size_bytes long"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-")


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_write_mirror_files_round_trip(spark, sf01):
    root = fresh()
    fetches = spark.read.parquet(f"{sf01}/file_fetches.parquet")
    status = J.write_mirror_files_from_tables(spark, sf01)
    rows = status.collect()
    latest = {r["url"]: bytes(r["body"]) for r in J.latest_bodies(fetches).collect()}
    assert {r["url"] for r in rows} == set(latest)
    # read the files back from where the job put them
    for r in J.write_mirror_files(fetches, root).collect():
        assert r["status"] == "written"
        with open(root + r["path"], "rb") as fh:
            assert fh.read() == latest[r["url"]]
        assert r["bytes_written"] == len(latest[r["url"]])


def test_write_rejects_unsafe_names(spark):
    root = fresh()
    rows = [(1, "https://h/pub/qd/..", "GET", dt.datetime(2024, 1, 1), 200, None, 3, b"abc", None),
            (2, "https://h/pub/qd/", "GET", dt.datetime(2024, 1, 1), 200, None, 3, b"abc", None),
            (3, "https://h/pub/qd/ok", "GET", dt.datetime(2024, 1, 1), 200, None, 3, b"abc", None),
            (4, "https://h/pub/qd/ok", "GET", dt.datetime(2024, 1, 2), 200, None, 3, b"new", None)]
    got = {r["url"]: (r["status"], r["bytes_written"]) for r in J.write_mirror_files(spark.createDataFrame(rows, FETCH_SCHEMA), root).collect()}
    assert got == {"https://h/pub/qd/..": ("rejected", 0), "https://h/pub/qd/": ("rejected", 0),
                   "https://h/pub/qd/ok": ("written", 3)}
    assert open(f"{root}/mirror/series/qd/ok", "rb").read() == b"new"
    assert sorted(os.listdir(f"{root}/mirror/series/qd")) == ["ok"]


def test_snapshot_population(spark, sf01):
    root = fresh()
    snaps = spark.read.parquet(f"{sf01}/api_snapshots.parquet")
    got = J.snapshot_population(snaps, root).collect()
    check = {r["snapshot_id"]: r for r in R.validate_json(snaps).collect()}
    status = {r["snapshot_id"]: r["http_status"] for r in snaps.collect()}
    for r in got:
        if r["status"] == "stored":
            body = open(f"{root}/{r['snapshot_id']}.json").read()
            assert len(json.loads(body)["data"]) == r["record_count"]
        else:
            assert r["reason"] in ("http_status", "empty", "invalid_json")
            assert r["reason"] != "http_status" or status[r["snapshot_id"]] != 200
            assert r["reason"] == "http_status" or not check[r["snapshot_id"]]["valid"]
    assert len(got) == snaps.count()


def test_report_table_replaces_and_survives_leftover_dir(spark, sf01):
    best = R.best_year_from_tables(spark, sf01)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")
    spark.sql("DROP TABLE IF EXISTS reports_t.best_year")
    os.makedirs(f"{warehouse}/reports_t.db/best_year", exist_ok=True)
    with open(f"{warehouse}/reports_t.db/best_year/part-old.parquet", "wb") as fh:
        fh.write(b"made up leftover bytes for the test")
    for _ in range(2):
        back = J.write_report_table(best, "reports_t.best_year")
    assert back.schema == best.schema
    assert bag(back) == bag(best)


def test_run_reports_counts(spark, sf01):
    root = fresh()
    obs = spark.read.parquet(f"{sf01}/observations.parquet")
    snaps = spark.read.parquet(f"{sf01}/api_snapshots.parquet")
    got = {r["report"]: r["row_count"] for r in J.run_reports(spark, obs, snaps, "reports_r", root).collect()}
    assert got == {"best_year": R.best_year(obs).count(), "population_stats": 1,
                   "series_with_population": R.series_with_population_from_tables(spark, sf01).count()}


def test_csv_export_round_trip(spark, odd):
    root = fresh()
    obs = spark.read.parquet(f"{odd}/observations.parquet")
    snaps = spark.read.parquet(f"{odd}/api_snapshots.parquet")
    back = J.export_reports_csv(obs, snaps, root)
    for name, df in J.build_reports(obs, snaps).items():
        assert bag(back[name]) == bag(df), name
        header = open([os.path.join(f"{root}/{name}", f) for f in os.listdir(f"{root}/{name}")
                       if f.endswith(".csv")][0]).readline().strip()
        assert header == ",".join(df.columns)


def test_ingest_delimited_cleans_headers_and_keeps_values(spark):
    root = fresh()
    with open(f"{root}/f.tsv", "wb") as fh:
        fh.write((" series id \tyear\t value\tfoot-note\tbig\nA  \t2001\t  1.5\t\t 3000000000\nB\t2002\t2\tP\t1\n"
                  "D \t 2003\t    \t \t-2\nC\t20").encode("latin-1"))
    back = J.ingest_delimited(spark, f"{root}/f.tsv", "raw_t.f_tsv", f"{root}/table")
    assert back.columns == ["series_id", "year", "value", "foot_note", "big"]
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "int", "double", "string", "bigint"]
    assert [tuple(r) for r in back.orderBy("series_id").collect()] == [
        ("A  ", 2001, 1.5, None, 3000000000), ("B", 2002, 2.0, "P", 1), ("C", 20, None, None, None),
        ("D ", 2003, None, " ", -2)]
    with open(f"{root}/bad.tsv", "w") as fh:
        fh.write("a-b\ta b\n1\t2\n")
    with pytest.raises(ValueError):
        J.ingest_delimited(spark, f"{root}/bad.tsv", "raw_t.bad", f"{root}/bad_table")


def _sync_inputs(spark, src_root):
    # Made-up listing, fetch results and mirror state for the test.
    names = {"qd.data.0.Current": b"series_id\tyear\tvalue\nA\t2001\t1.5\n", "qd.txt": b"free text notes\n",
             "qd.series": b"series_id\ttitle\nA\tcaf\xe9\n", "qd.nobody": None}
    html = "".join(f'<a href="/pub/qd/{n}">{n}</a>' for n in names)
    pages = spark.createDataFrame([(1, "https://h/pub/qd/", dt.datetime(2024, 1, 1), 200, html)], PAGE_SCHEMA)
    os.makedirs(f"{src_root}/qd", exist_ok=True)
    rows = []
    for i, (n, body) in enumerate(names.items()):
        if body is not None:
            open(f"{src_root}/qd/{n}", "wb").write(body)
        rows.append((i, f"https://h/pub/qd/{n}", "HEAD", dt.datetime(2024, 1, 1), 200, "Tue, 05 Mar 2024 13:30:00 GMT", 1, None, None))
    fetches = spark.createDataFrame(rows, FETCH_SCHEMA)
    manifest = spark.createDataFrame([("/mirror/series/qd/qd.old", "/mirror/series/qd/", "qd.old", 1, 1)], MANIFEST_SCHEMA)
    return pages, fetches, manifest


def _local_fetch(src_root):
    def fetch(items):
        return J.default_fetch(items.withColumn("url", F.regexp_replace("url", "^https://h/pub/", f"file://{src_root}/")))
    return fetch


def test_sync_mirror_end_to_end(spark):
    src, mirror, state = fresh(), fresh(), fresh()
    pages, fetches, manifest = _sync_inputs(spark, src)
    os.makedirs(f"{mirror}/mirror/series/qd")
    open(f"{mirror}/mirror/series/qd/qd.old", "wb").write(b"old")
    with pytest.raises(J.SyncFailed) as failed:
        J.sync_mirror(spark, pages, fetches, manifest, mirror, state, namespace="raw_s",
                      table_root=f"{state}/tables", fetch=_local_fetch(src))
    report = {r["name"]: (r["action"], r["outcome"]) for r in failed.value.report.collect()}
    assert report["qd.data.0.Current"] == ("add", "ok") and report["qd.txt"] == ("add", "ok")
    assert report["qd.nobody"][1].startswith("qd.nobody; ")
    assert report["qd.old"] == ("delete", "skipped: earlier failures")
    assert "qd.nobody" in str(failed.value)
    assert os.path.exists(f"{mirror}/mirror/series/qd/qd.old")
    assert spark.table("raw_s.qd_series").collect()[0]["title"] == "café"
    assert not spark.catalog.tableExists("raw_s.qd_txt")
    # once the missing file is served, a rerun copies only it, then deletes and indexes
    open(f"{src}/qd/qd.nobody", "wb").write(b"a\tb\n1\t2\n")
    final = J.sync_mirror(spark, pages, fetches, manifest, mirror, state, namespace="raw_s",
                          table_root=f"{state}/tables", fetch=_local_fetch(src))
    assert {r["name"]: r["outcome"] for r in final.collect()} == {n: "ok" for n in report}
    writes = {r["name"]: r["n_writes"] for r in J.sync_writes(spark, state).collect()}
    assert writes == {"qd.data.0.Current": 1, "qd.txt": 1, "qd.series": 1, "qd.nobody": 1}
    assert sorted(os.listdir(f"{mirror}/mirror/series/qd")) == [
        "index.html", "qd.data.0.Current", "qd.nobody", "qd.series", "qd.txt"]
    index = open(f"{mirror}/mirror/series/qd/index.html").read()
    assert index.startswith("<html><body><ul><li><a href='qd.data.0.Current'>") and "index.html" not in index


def test_sync_refuses_empty_listing(spark):
    src, mirror, state = fresh(), fresh(), fresh()
    _, fetches, manifest = _sync_inputs(spark, src)
    pages = spark.createDataFrame([(1, "https://h/pub/qd/", dt.datetime(2024, 1, 1), 200, "<p>nothing</p>")], PAGE_SCHEMA)
    with pytest.raises(ValueError):
        J.sync_mirror(spark, pages, fetches, manifest, mirror, state, fetch=_local_fetch(src))


def test_run_in_order_stops_after_failure(spark):
    def boom():
        raise RuntimeError("x")
    got = [tuple(r) for r in J.run_in_order(spark, [("a", lambda: 1), ("b", boom), ("c", lambda: 1)]).collect()]
    assert got == [("a", "succeeded"), ("b", "failed"), ("c", "not_run")]


def test_ensure_table_creates_once_and_rejects_bad_names(spark):
    from pyspark.sql import types as T

    from tidemark.sinks.tables import ensure_table
    schema = T.StructType([T.StructField("a", T.IntegerType())])
    ensure_table(spark, "ensure_t.items", schema)
    ensure_table(spark, "ensure_t.items", schema)
    assert spark.table("ensure_t.items").schema == schema
    for name, columns in (("no_namespace", schema), ("ensure_none.", schema), (".items", schema), ("ensure_none.items", T.StructType([]))):
        with pytest.raises(ValueError):
            ensure_table(spark, name, columns)
    assert not spark.catalog.databaseExists("ensure_none")


def test_an_existing_table_keeps_its_rows(spark, tmp_path):
    from tidemark.sinks.tables import ensure_table
    rows = spark.createDataFrame([(1, " x"), (1, " x"), (None, "")], "a int, b string")
    ensure_table(spark, "ensure_kept.items", rows.schema, path=str(tmp_path / "items"))
    assert spark.table("ensure_kept.items").isEmpty()
    rows.write.insertInto("ensure_kept.items")
    ensure_table(spark, "ensure_kept.items", rows.schema)
    assert sorted(map(str, spark.table("ensure_kept.items").collect())) == sorted(map(str, rows.collect()))


def test_live_listing_and_headers_feed_the_plan(spark):
    from tidemark.plans import mirror as M
    src = fresh()
    os.makedirs(f"{src}/qd")
    # Made-up source folder: an index page and two files.
    for name, body in (("qd.a", b"x\ty\n1\t2\n"), ("qd.b", b"free text\n")):
        open(f"{src}/qd/{name}", "wb").write(body)
        os.utime(f"{src}/qd/{name}", (1_700_000_000, 1_700_000_000))
    open(f"{src}/qd/index.html", "w").write('<a href="qd.a">qd.a</a><a href="qd.b">qd.b</a><a href="/">[Up]</a>')
    folder = f"file://{src}/qd/"
    pages = J.fetch_listings(spark.createDataFrame([(folder + "index.html",)], "url string"))
    page = pages.collect()[0]
    assert page["http_status"] == 200 and "qd.a" in page["html"]
    # the listing's folder URL is the page URL's folder
    pages = pages.withColumn("url", F.lit(folder))
    names = [r["name"] for r in M.source_file_names(pages).collect()]
    assert sorted(names) == ["qd.a", "qd.b"]
    heads = J.fetch_headers(spark.createDataFrame([(folder + n,) for n in names], "url string"))
    manifest = spark.createDataFrame([("/mirror/series/qd/qd.a", "/mirror/series/qd/", "qd.a", 1_700_000_000_000, 1)],
                                     MANIFEST_SCHEMA)
    plan = {r["name"]: (r["source_ms"], r["action"]) for r in M.plan_sync(pages, heads, manifest).collect()}
    assert plan == {"qd.a": (1_700_000_000_000, "skip"), "qd.b": (1_700_000_000_000, "add")}


def test_resumed_sync_does_not_copy_undated_files_twice(spark):
    from tidemark.plans import mirror as M
    src, mirror, state = fresh(), fresh(), fresh()
    pages, fetches, manifest = _sync_inputs(spark, src)
    open(f"{src}/qd/qd.nobody", "wb").write(b"a\tb\n1\t2\n")
    # the header of one file is missing, so its source time is unknown and the plan says update
    fetches = fetches.withColumn("last_modified", F.when(F.col("url").endswith("qd.series"), None)
                                 .otherwise(F.col("last_modified")))
    manifest = manifest.unionByName(spark.createDataFrame(
        [("/mirror/series/qd/qd.series", "/mirror/series/qd/", "qd.series", 1, 1)], MANIFEST_SCHEMA))
    plan = M.sync_plan(pages, fetches, manifest)
    first = plan.filter(F.col("name").isin("qd.series", "qd.txt"))
    J.copy_files(first, mirror, state, "first", _local_fetch(src))
    J.load_copied(first, mirror, state, "first", "raw_u", f"{state}/tables")
    J.sync_mirror(spark, pages, fetches, manifest, mirror, state, namespace="raw_u",
                  table_root=f"{state}/tables", fetch=_local_fetch(src))
    writes = {r["name"]: r["n_writes"] for r in J.sync_writes(spark, state).collect()}
    assert writes == {"qd.data.0.Current": 1, "qd.txt": 1, "qd.series": 1, "qd.nobody": 1}


def test_later_syncs_copy_what_their_plan_says(spark):
    src, mirror, state = fresh(), fresh(), fresh()
    pages, fetches, manifest = _sync_inputs(spark, src)
    open(f"{src}/qd/qd.nobody", "wb").write(b"a\tb\n1\t2\n")
    undated = fetches.withColumn("last_modified", F.lit(None).cast("string"))
    sync = lambda **how: J.sync_mirror(spark, pages, undated, manifest, mirror, state, namespace="raw_v",
                                       table_root=f"{state}/tables", fetch=_local_fetch(src), **how)
    sync()
    # an undated file changed at the source, and a copied one vanished from the mirror
    open(f"{src}/qd/qd.txt", "wb").write(b"changed")
    os.rename(f"{mirror}/mirror/series/qd/qd.series", f"{mirror}/elsewhere")
    assert {r["outcome"] for r in sync().collect()} == {"ok"}
    assert open(f"{mirror}/mirror/series/qd/qd.txt", "rb").read() == b"changed"
    assert os.path.exists(f"{mirror}/mirror/series/qd/qd.series")
    present = spark.createDataFrame([("/mirror/series/qd/qd.txt", "/mirror/series/qd/", "qd.txt", 4_000_000_000_000, 1)], MANIFEST_SCHEMA)
    forced = J.sync_mirror(spark, pages, fetches, present, mirror, state, namespace="raw_v", table_root=f"{state}/tables",
                           fetch=_local_fetch(src), force=True)
    assert {r["name"]: r["action"] for r in forced.collect()}["qd.txt"] == "update"


def test_bodies_stay_in_the_task_that_fetched_them(spark):
    items = spark.createDataFrame([("file:///nowhere", "/a", "f", "n", 1)], "url string, path string, folder string, name string, source_ms bigint")
    plan = J.default_fetch(items)._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("MapInPandas")]
    assert "Exchange" not in above and "Join" not in above


def test_typing_leaves_codes_and_wide_numbers_alone(spark):
    folder = fresh()
    with open(f"{folder}/odd-name.data", "w") as file:
        file.write("code\twide\tvalue\n1D\t123456789012345678901\t1.5\n2F\t1\t-2e3\n")
    (name, table, rows, error), = J.load_tables(spark, [("odd-name.data", f"{folder}/odd-name.data", f"raw_w.{J.table_of('odd-name.data')}")], f"{folder}/t")
    assert (rows, error) == (2, None)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("1D", "123456789012345678901", 1.5), ("2F", "1", -2000.0)]
    with open(f"{folder}/equal.data", "w") as file:
        file.write("value\tvalue\n1\t2\n")
    assert "equal column names" in J.load_tables(spark, [("equal.data", f"{folder}/equal.data", "raw_w.equal_data")], f"{folder}/t")[0][3]


def test_many_files_load_in_a_few_jobs(spark):
    folder = fresh()
    files = []
    for i in range(12):
        path = f"{folder}/part {i}%.data"
        with open(path, "w") as file:
            file.write("id\tvalue\n" + "".join(f"{i}\t{k}.5\n" for k in range(i)))
        files.append((f"part{i}", path, f"raw_m.part{i}"))
    with open(f"{folder}/empty", "w"):
        pass
    files += [("empty", f"{folder}/empty", "raw_m.empty"), ("gone", f"{folder}/gone", "raw_m.gone")]
    before = _jobs_so_far(spark)
    got = J.load_tables(spark, files, f"{folder}/tables", parallelism=1)
    assert _jobs_so_far(spark) - before <= 10
    assert [(n, rows) for n, _, rows, _ in got] == [(f"part{i}", i) for i in range(12)] + [("empty", None), ("gone", None)]
    assert all("missing or empty" in error for *_, error in got[12:])
    for i in range(12):
        assert sorted(tuple(r) for r in spark.table(f"raw_m.part{i}").collect()) == [(i, k + 0.5) for k in range(i)]
    together = read_tables(spark, "raw_m", [f"part{i}" for i in range(1, 12)], {"id": "int", "value": "double"})
    assert sorted(tuple(r) for r in together.collect()) == [(i, k + 0.5) for i in range(12) for k in range(i)]
    assert J.load_tables(spark, files[3:4], f"{folder}/tables")[0][2] == 3  # replaces the table
    assert spark.table("raw_m.part3").count() == 3


def test_many_paths_are_listed_by_few_tasks(spark, tmp_path):
    files = []
    for i in range(80):
        (tmp_path / f"f{i}").write_text(f"id\tvalue\n{i}\t1.5\n")
        files.append((f"f{i}", f"{tmp_path}/f{i}", f"raw_p.f{i}"))
    spark.sparkContext.setJobGroup("many paths", "load and read back")
    try:
        assert [rows for *_, rows, _ in J.load_tables(spark, files, f"{tmp_path}/tables")] == [1] * 80
        together = read_tables(spark, "raw_p", [f"f{i}" for i in range(80)], {"id": "int", "value": "double"})
        assert sorted(r.id for r in together.collect()) == list(range(80))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("many paths") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < 80


def _jobs_so_far(spark) -> int:
    """Number that Spark gave to its latest job, plus one."""
    spark.range(1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) + 1


def test_deep_nesting_is_malformed():
    from tidemark.functions.jsondoc import classify_body
    assert classify_body('{"a":' + "[" * 200_000) == (False, "malformed")


def test_files_with_headers_of_their_own_share_jobs(spark):
    folder, files = fresh(), []
    for i in range(12):
        with open(f"{folder}/notes{i}", "w") as file:
            file.write(f"key {i}\tnote {i}\n" + "".join(f"{k}\tline {k} of {i}\n" for k in range(i)))
        files.append((f"notes{i}", f"{folder}/notes{i}", f"raw_h.notes{i}"))
    before = _jobs_so_far(spark)
    got = J.load_tables(spark, files, f"{folder}/tables", parallelism=1)
    assert _jobs_so_far(spark) - before <= 10
    assert [(n, rows, error) for n, _, rows, error in got] == [(f"notes{i}", i, None) for i in range(12)]
    for i in range(12):
        table = spark.table(f"raw_h.notes{i}")
        assert table.columns == [f"key_{i}", f"note_{i}"]
        assert sorted(tuple(r) for r in table.collect()) == sorted((k, f"line {k} of {i}") for k in range(i))


def test_files_load_into_the_tables_that_routing_names(spark, tmp_path):
    from tidemark.plans import mirror as M
    names = ["aa.data.0.Current", "aa-old.series", "aa.caf\u00e9 1"]
    html = "".join(f'<a href="x">{n}</a>' for n in names)
    page = spark.createDataFrame([(1, "https://h/pub/aa/", dt.datetime(2024, 1, 1), 200, html)], "page_id int, url string, fetched_at timestamp, http_status int, html string")
    routed = {r["name"]: r["table_name"] for r in M.route_data_files(page).collect()}
    for n in names:
        (tmp_path / n).write_bytes(b"a\tb\n1\t2\n")
    files = spark.createDataFrame([("aa", n, str(tmp_path / n)) for n in names], "code string, name string, path string")
    loaded = {r["file_name"]: r["table_name"] for r in J.load_mirror_tables(spark, files, table_root=str(tmp_path / "tables")).collect()}
    assert loaded == routed and all(spark.table(t).count() == 1 for t in routed.values())


def test_tables_enter_the_catalog_in_a_few_statements(spark, tmp_path, monkeypatch):
    files = []
    for i in range(40):
        header, value = ("id\tvalue", "1.5") if i % 2 else ("code\ttext", "a; b")
        (tmp_path / f"f{i}").write_text(f"{header}\n{i}\t{value}\n")
        files.append((f"f{i}", f"{tmp_path}/f{i}", f"raw_c.f{i}"))
    plain, statements = type(spark).sql, []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **kw: statements.append(text) or plain(self, text, *args, **kw))
    for _ in range(2):  # the second load replaces the tables
        assert [(rows, error) for *_, rows, error in J.load_tables(spark, files, f"{tmp_path}/tables")] == [(1, None)] * 40
    assert len(statements) <= 10
    for i in (0, 1, 38, 39):
        table = spark.table(f"raw_c.f{i}")
        assert table.dtypes == ([("id", "int"), ("value", "double")] if i % 2 else [("code", "int"), ("text", "string")])
        assert [tuple(r) for r in table.collect()] == [(i, 1.5 if i % 2 else "a; b")]


def test_the_last_file_of_a_table_stays(spark, tmp_path):
    for name, text in (("a", "id\tvalue\n1\t2\n"), ("b", "code\n7\n")):
        (tmp_path / name).write_text(text)
    J.load_tables(spark, [(n, f"{tmp_path}/{n}", "raw_c.one") for n in "ab"], f"{tmp_path}/tables")
    assert [r.asDict() for r in spark.table("raw_c.one").collect()] == [{"code": 7}]
