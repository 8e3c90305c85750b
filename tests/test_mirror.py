"""Listing, fetch-result and mirror-planning reports: SQL checks, brute-force checks and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.functions.clean import clean_header_name
from tidemark.plans import mirror as M

SQL_CHECKED = ["extract_links", "source_file_names", "route_data_files", "listing_file_history", "listing_changes",
               "parse_http_date", "resolve_paths", "source_freshness", "summarize_errors", "plan_sync",
               "stale_files", "build_index", "mirror_inventory"]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, sf01, odd, matches_sql, name, sf):
    tables = sf01 if sf == "sf0.01" else odd
    df = getattr(M, f"{name}_from_tables")(spark, tables)
    matches_sql(df, getattr(M, f"{name.upper()}_SQL"), tables)


PAGE = ('<a href="/p/qd.a">qd.a</a><A HREF="/p/qd.b">qd.b</A><a href="/z">QD.UP</a><a href="/x">qd.a</a>'
        '<a href="/s/">qd.sub/</a><a href="/u">qd://x</a><a href="/p/">[Up]</a><a href=\'/q\'>qd.single</a>'
        '<a href="/c" class="k">qd.attr</a><a href="/e">qd</a>')


def test_link_rules(spark):
    pages = spark.createDataFrame(
        [(1, "https://h/pub/qd/", dt.datetime(2024, 1, 1), 200, PAGE), (2, "https://h/pub/qd/", dt.datetime(2024, 1, 2), 403, PAGE),
         (3, "https://h/pub/qd/", dt.datetime(2024, 1, 3), 503, None)],
        "page_id long, url string, fetched_at timestamp, http_status int, html string")
    got = sorted(r["name"] for r in M.extract_links(pages).collect())
    assert got == ["QD.UP", "qd", "qd.a", "qd.b"]
    latest = sorted(r["name"] for r in M.source_file_names(pages).collect())
    assert latest == got


def test_plan_actions(spark):
    # Made-up listing, fetch results and mirror contents for the test.
    names = ["qd.new", "qd.changed", "qd.same", "qd.older", "qd.undated", "qd.txt"]
    html = "".join(f'<a href="/p/{n}">{n}</a>' for n in names)
    pages = spark.createDataFrame([(1, "https://h/pub/qd/", dt.datetime(2024, 1, 1), 200, html),
                                   (2, "https://h/pub/xe/", dt.datetime(2024, 1, 1), 200, "<p>empty</p>")],
                                  "page_id long, url string, fetched_at timestamp, http_status int, html string")
    hdr = {"qd.new": "Thu, 01 Jan 1970 00:00:02 GMT", "qd.changed": "Thu, 01 Jan 1970 00:00:02 GMT",
           "qd.same": "Thu, 01 Jan 1970 00:00:01 GMT", "qd.older": "Thu, 01 Jan 1970 00:00:01 GMT",
           "qd.undated": None, "qd.txt": "Thu, 01 Jan 1970 00:00:02 UTC"}
    fetches = spark.createDataFrame(
        [(i, f"https://h/pub/qd/{n}", "HEAD", dt.datetime(2024, 1, 1), 200, h, None, None, None)
         for i, (n, h) in enumerate(hdr.items())],
        "fetch_id long, url string, method string, fetched_at timestamp, http_status int, last_modified string, "
        "content_length long, body binary, error string")
    manifest = spark.createDataFrame(
        [(f"/mirror/series/qd/{n}", "/mirror/series/qd/", n, ms, 1) for n, ms in
         [("qd.changed", 1000), ("qd.same", 1000), ("qd.older", 2000), ("qd.undated", 1000), ("qd.gone", 1000),
          ("index.html", 1000)]] + [("/mirror/series/xe/xe.a", "/mirror/series/xe/", "xe.a", 1, 1)],
        "path string, folder string, name string, modified_ms long, size_bytes long")
    got = {r["name"]: r["action"] for r in M.plan_sync(pages, fetches, manifest).collect()}
    assert got == {"qd.new": "add", "qd.changed": "update", "qd.same": "skip", "qd.older": "skip",
                   "qd.undated": "update", "qd.gone": "delete", "qd.txt": "add"}
    stale = [r["path"] for r in M.stale_files(pages, manifest).collect()]
    assert stale == ["/mirror/series/qd/qd.gone"]
    route = {r["name"]: (r["load"], r["table_name"]) for r in M.route_data_files(pages).collect()}
    assert route["qd.txt"] == (False, None) and route["qd.new"] == (True, "raw.qd_new")


def test_index_escaping(spark):
    manifest = spark.createDataFrame(
        [("/m/a/b&<'\">", "/m/a/", "b&<'\">", 1, 1), ("/m/a/a", "/m/a/", "a", 1, 1), ("/m/a/index.html", "/m/a/", "index.html", 1, 1),
         ("/m/b/index.html", "/m/b/", "index.html", 1, 1)],
        "path string, folder string, name string, modified_ms long, size_bytes long")
    got = {r["folder"]: (r["html"], r["n_files"]) for r in M.build_index(manifest).collect()}
    assert got["/m/a/"] == ("<html><body><ul><li><a href='a'>a</a></li>"
                            "<li><a href='b&amp;&lt;&#x27;&quot;&gt;'>b&amp;&lt;&#x27;&quot;&gt;</a></li></ul></body></html>", 2)
    assert got["/m/b/"] == ("<html><body><ul></ul></body></html>", 0)


def test_decode_and_headers_brute_force(spark, sf01):
    fetches = spark.read.parquet(f"{sf01}/file_fetches.parquet")
    rows = fetches.select("fetch_id", "method", "http_status", "body").collect()
    want_text = {r["fetch_id"]: bytes(r["body"]).decode("latin-1") for r in rows if r["body"] is not None}
    got = {r["fetch_id"]: (r["text"], r["n_lines"]) for r in M.decode_bodies(fetches).collect()}
    assert got.keys() == want_text.keys()
    for k, t in want_text.items():
        n = t.count("\n") + (1 if t and not t.endswith("\n") else 0)
        assert got[k] == (t, n)
    heads = {}
    for r in rows:
        if r["method"] == "GET" and r["http_status"] == 200 and r["body"] is not None:
            first = bytes(r["body"]).decode("latin-1").split("\n", 1)[0]
            cleaned = [clean_header_name(h) for h in first.split("\t")]
            for i, (raw, c) in enumerate(zip(first.split("\t"), cleaned), start=1):
                heads[(r["fetch_id"], i)] = (raw, c, cleaned.count(c) > 1)
    got_h = {(r["fetch_id"], r["position"]): (r["raw_name"], r["clean_name"], r["collision"])
             for r in M.clean_headers(fetches).collect()}
    assert got_h == heads


def test_header_cleaning_rules():
    assert clean_header_name(" unit-code name ") == "unit_code_name"
    assert clean_header_name(clean_header_name(" a-b c ")) == clean_header_name(" a-b c ")


def test_mirror_drift(spark, sf001, matches_sql):
    matches_sql(M.mirror_drift_from_tables(spark, sf001), M.MIRROR_DRIFT_SQL, sf001)
    kind = "path string, modified_ms bigint, size_bytes bigint"
    recorded = spark.createDataFrame([("/a", 1, 1), ("/b", 5, 1), ("/B", 1, 0), ("/c", 1, 1)], kind)
    found = spark.createDataFrame([("/a", 1, 1), ("/b", 4, 1), ("/c", 1, 2), ("/d", 1, 1)], kind)
    assert {r["path"]: r["drift"] for r in M.mirror_drift(recorded, found).collect()} == {
        "/b": "changed", "/B": "missing", "/c": "changed", "/d": "unrecorded"}
    assert M.mirror_drift(recorded, recorded).count() == 0
