"""Property tests: Spark results equal brute-force Python computations on generated rows, do not depend
on partitioning or row order, and cleaning steps are idempotent."""

from __future__ import annotations

import calendar
import datetime as dt
import email.utils
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.clean import clean_header_name, trim_strings
from tidemark.functions.web import http_date_millis
from tidemark.operators.series import current_values, top_year, yearly_sums
from tidemark.plans import reports as R

OBS_SCHEMA = ("series_id string, year int, period string, value double, footnote_codes string, "
              "source_file string, file_modified timestamp")
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.sampled_from(["A", "A ", " A", "B", "b", "B  "])
values = st.one_of(st.none(), st.integers(-5000, 5000).map(lambda n: n / 1000.0))
times = st.sampled_from([dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1)])
obs_rows = st.lists(st.tuples(ids, st.integers(2000, 2003), st.sampled_from(["Q01", "Q02", "Q05", "Q01 ", "q02"]),
                              values, st.just(None), st.just("f"), times), min_size=1, max_size=40)


def brute_best(rows):
    sums = defaultdict(lambda: None)
    for sid, year, _, value, *_ in rows:
        key = (sid.strip(" "), year)
        if value is not None:
            sums[key] = (sums[key] or Decimal(0)) + Decimal(str(value))
        else:
            sums.setdefault(key, None)
    best = {}
    for (sid, year), total in sums.items():
        cur = best.get(sid)
        rank = (total is not None, total if total is not None else Decimal(0), -year)
        if cur is None or rank > cur[0]:
            best[sid] = (rank, year, None if total is None else float(total))
    return {sid: (year, total) for sid, (_, year, total) in best.items()}


@SETTINGS
@given(rows=obs_rows, parts=st.integers(1, 4))
def test_best_year_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, OBS_SCHEMA).repartition(parts)
    want = brute_best(rows)
    for method in ("aggregate", "window"):
        got = {r["series_id"]: (r["year"], r["yearly_sum"]) for r in R.best_year(df, method=method).collect()}
        assert got == want, method


def brute_current(rows):
    best = {}
    for sid, year, period, value, fn, src, fm in rows:
        key = (sid.strip(" "), year, period.strip(" "))
        rank = (fm, value is not None, value if value is not None else 0.0)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, value, fm)
    return {k: (v[1], v[2]) for k, v in best.items()}


@SETTINGS
@given(rows=obs_rows, parts=st.integers(1, 4))
def test_current_values_match_brute_force_in_any_order(spark, rows, parts):
    df = spark.createDataFrame(list(reversed(rows)) + rows, OBS_SCHEMA).repartition(parts)
    got = {(r["series_id"], r["year"], r["period"]): (r["value"], r["file_modified"])
           for r in current_values(df).collect()}
    assert got == brute_current(rows)


@SETTINGS
@given(rows=obs_rows)
def test_trim_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    once = trim_strings(df)
    assert sorted(map(tuple, trim_strings(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


@given(st.text(alphabet=" -\tab_AB1", max_size=12))
def test_header_cleaning_is_idempotent(name):
    assert clean_header_name(clean_header_name(name)) == clean_header_name(name)


@SETTINGS
@given(stamps=st.lists(st.integers(0, 2**33), min_size=1, max_size=10), zone=st.sampled_from(["GMT", "UTC"]))
def test_http_dates_match_python(spark, stamps, zone):
    texts = [email.utils.formatdate(s, usegmt=True)[:-3] + zone for s in stamps]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(http_date_millis("t")).collect()]
    want = [calendar.timegm(email.utils.parsedate(t)) * 1000 for t in texts]
    assert got == want


@SETTINGS
@given(rows=obs_rows)
def test_yearly_sums_do_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    one = sorted(map(tuple, yearly_sums(df.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, yearly_sums(df.repartition(5, F.rand(1))).collect()), key=repr)
    assert one == many
    assert sorted(map(tuple, top_year(yearly_sums(df)).collect()), key=repr) == sorted(
        map(tuple, top_year(yearly_sums(df), method="window").collect()), key=repr)


names = st.sampled_from(["qd.a", "qd.b", "qd.c", "qd.txt", "index.html", "QD.A"])
times_ms = st.one_of(st.none(), st.sampled_from([1000, 2000, 3000]))


@SETTINGS
@given(source=st.dictionaries(names, times_ms, max_size=5), target=st.dictionaries(names, st.sampled_from([1000, 2000, 3000]), max_size=5))
def test_sync_plan_matches_set_logic(spark, source, target):
    from tidemark.plans import mirror as M
    # Made-up listing, header times and mirror contents for the test.
    html = "".join(f'<a href="/pub/qd/{n}">{n}</a>' for n in source)
    pages = spark.createDataFrame([(1, "https://h/pub/qd/", dt.datetime(2024, 1, 1), 200, html)],
                                  "page_id long, url string, fetched_at timestamp, http_status int, html string")
    fetches = spark.createDataFrame(
        [(i, f"https://h/pub/qd/{n}", "HEAD", dt.datetime(2024, 1, 1), 200,
          None if ms is None else email.utils.formatdate(ms / 1000, usegmt=True), None, None, None)
         for i, (n, ms) in enumerate(source.items())],
        "fetch_id long, url string, method string, fetched_at timestamp, http_status int, last_modified string, "
        "content_length long, body binary, error string")
    manifest = spark.createDataFrame([(f"/mirror/series/qd/{n}", "/mirror/series/qd/", n, ms, 1) for n, ms in target.items()],
                                     "path string, folder string, name string, modified_ms long, size_bytes long")
    want = {}
    # names are listed only when the anchor text starts with the folder code, in any case
    listed = {n: ms for n, ms in source.items() if n.lower().startswith("qd")}
    if listed:
        for n, ms in listed.items():
            if n not in target:
                want[n] = "add"
            else:
                want[n] = "update" if ms is None or ms > target[n] else "skip"
        for n in target:
            if n not in listed and n != "index.html":
                want[n] = "delete"
    got = {r["name"]: r["action"] for r in M.plan_sync(pages, fetches, manifest).collect()}
    assert got == want


anchor_texts = st.sampled_from(["qd.a", "QD.B", "qd", "qd.sub/", "qd://x", "[Up]", "xqd.c", "qd.a"])
anchors = st.tuples(st.sampled_from(["a", "A"]), st.sampled_from(["href", "HREF"]), st.sampled_from(['"', "'"]),
                    st.booleans(), anchor_texts)


@SETTINGS
@given(parts=st.lists(anchors, max_size=8))
def test_link_extraction_matches_python_regex(spark, parts):
    import re

    from tidemark.plans import mirror as M
    # Made-up listing page for the test.
    html = "".join(f'<{t} {h}={q}/p/{x}{q}{" class=k" if extra else ""}>{x}</{t}>' for t, h, q, extra, x in parts)
    pages = spark.createDataFrame([(1, "https://h/pub/qd/", dt.datetime(2024, 1, 1), 200, html)],
                                  "page_id long, url string, fetched_at timestamp, http_status int, html string")
    found = re.findall(r'(?i)<a[^>]*href="[^"]*">(qd[^<]*)</a>', html)
    want = {n for n in found if "://" not in n and not n.endswith("/") and n != ""}
    got = {r["name"] for r in M.extract_links(pages).collect()}
    assert got == want
