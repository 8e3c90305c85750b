"""Tables told from free text, and data files loaded in batches: the same rows in any order, once."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import loading as L
from tidemark.session import scratch_dir

FETCHES = "fetch_id bigint, url string, method string, fetched_at timestamp, http_status int, last_modified string, body binary"


@pytest.mark.parametrize("body, told", [
    (b"a\tb\r\n1\t2\n\n3\t4\n", (True, 2, 2)), (b"\na\tb\tc\n1", (True, 3, 1)), (b"a\tb", (True, 2, 0)), (b"a\tb\n1\n2\t3\n", (False, None, None)),
    (b"alone", (False, None, None)), (b"", (False, None, None)), (None, (False, None, None)), (b"\r\n\n", (False, None, None)),
    (b"a\tb\n\r", (True, 2, 1)), (b"a\t\xe9\n\r\r\n", (False, None, None))])
def test_tables_have_tabs_in_every_line(spark, body, told):
    files = spark.createDataFrame([("u", body)], "url string, body binary")
    assert tuple(L.detect_data_files(files).first())[1:] == told


def test_batches_in_any_order_give_the_same_table(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    march = "Tue, 05 Mar 2024 13:30:00 GMT"
    head = b" series_id \tyear\tperiod\tvalue\tfootnote-codes\r\n"
    first = [(1, "http://x/q.data.0", "GET", day(1), 200, march, head + b"old\t2020\tQ01\t1\t\n"),
             (2, "http://x/q.data.0", "GET", day(2), 200, None, head + b"s \t2020\tQ01\t 1.5 \tp\r\ns \t2020\tQ01\t 1.5 \tp\n\n \t2020\tQ01\t1\t\ns\t20x\tQ01\t1\t\ns\t2021\tQ02\t-"),
             (3, "http://x/q.txt", "GET", day(2), 200, march, head), (4, "http://x/r.data.1", "GET", day(2), 404, march, None)]
    second = [(5, "http://x/q.data.0", "GET", day(3), 200, march, b"year\tseries_id\tperiod\n2020\tnew\tQ01\n"),
              (6, "http://x/twice.data.1", "GET", day(3), 200, march, b"year\tseries_id\tperiod\tyear\n2020\tnew\tQ01\t1\n"),
              (7, "http://x/none.data.1", "GET", day(3), 200, march, b"")]
    frames = [spark.createDataFrame(rows, FETCHES) for rows in (first, second)]
    results = []
    for order in ([0, 1], [1, 0, 1], [0, 0, 1]):
        root = scratch_dir(spark, "test-load")
        for k in order:
            loaded = L.load_observations(frames[k], root)
        aside = L.VersionedTable(spark, f"{root}/set_aside").read().where("problem is not null")
        results.append((sorted(map(str, loaded.collect())), sorted((r.source_file, r.line, r.problem) for r in aside.collect())))
    assert results[0] == results[1] == results[2]
    rows = sorted((r.series_id, r.year, r.period, r.value, r.footnote_codes, r.source_file) for r in loaded.collect() if r.value)
    assert rows == [("s ", 2020, "Q01", 1.5, "p", "q.data.0")] * 2
    assert {(r.series_id, r.value) for r in loaded.where("value is null").collect()} == {("s", None), ("new", None)}
    assert [(f, n) for f, n, _ in results[0][1]] == [("q.data.0", 3), ("q.data.0", 4), ("q.data.0", 5), ("twice.data.1", 0), ("twice.data.1", 1)]
    assert {r.file_modified for r in loaded.where("series_id = 'new'").collect()} == {dt.datetime(2024, 3, 5, 13, 30)}
