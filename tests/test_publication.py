"""Adjusted, rebased and published series: SQL over the same tables, and the rules each result promises."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import publication as P

OBS = "series_id string, year int, period string, value double, footnote_codes string, source_file string, file_modified timestamp"
META = "series_id string, seasonal string, duration_code string, measure_code string"
EARLY, LATE = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)

REPORTS = [(P.seasonally_adjust_from_tables, P.SEASONALLY_ADJUST_SQL), (P.rebase_series_from_tables, P.REBASE_SERIES_SQL),
           (P.revision_size_by_measure_from_tables, P.REVISION_SIZE_BY_MEASURE_SQL), (P.publish_observations, P.PUBLISHED_OBSERVATIONS_SQL)]


@pytest.mark.parametrize("tables", ["sf01", "odd"])
@pytest.mark.parametrize("report, sql", REPORTS, ids=["adjusted", "rebased", "revisions", "published"])
def test_reports_match_sql(spark, request, matches_sql, report, sql, tables):
    folder = request.getfixturevalue(tables)
    matches_sql(report(spark, folder), sql, folder)


def quarters(series, value, years=range(2015, 2020), modified=EARLY):
    return [(series, y, f"Q0{q}", float(value(y, q)), None, "f", modified) for y in years for q in range(1, 5)]


def test_a_regular_pattern_is_removed_and_constants_stay(spark):
    pattern = {1: 3.0, 2: -1.0, 3: -4.0, 4: 2.0}
    rows = (quarters("flat ", lambda y, q: 7) + quarters("wave", lambda y, q: 50 + pattern[q]) + quarters("more", lambda y, q: 150 + pattern[q])
            + quarters("short", lambda y, q: q, range(2015, 2016)) + quarters("done", lambda y, q: q))
    meta = spark.createDataFrame([(s, "S" if s == "done" else "U", "1", "m") for s in ("flat", " wave", "more", "short", "done")], META)
    got = P.seasonally_adjust(spark.createDataFrame(rows, OBS), meta).collect()
    assert {r.series_id for r in got} == {"flat", "wave", "more"} and len(got) == 60
    for r in got:
        assert r.adjusted == pytest.approx({"flat": 7, "wave": 50, "more": 150}[r.series_id])


def test_the_reference_year_averages_a_hundred(spark):
    rows = (quarters("a", lambda y, q: y - 2000 + q) + quarters("b", lambda y, q: 3 * (y - 2000 + q)) + quarters("gap", lambda y, q: 1, [2016, 2018])
            + quarters("zero", lambda y, q: {1: 0.1, 2: 0.2, 3: -0.3, 4: 0.0}[q]))
    meta = spark.createDataFrame([(s, "U", "1", "m") for s in ("a", "b", "gap", "zero")], META)
    got = {(r.series_id, r.year, r.period): r.rebased for r in P.rebase_series(spark.createDataFrame(rows, OBS), meta).collect()}
    assert {k[0] for k in got} == {"a", "b"}
    assert sum(got["a", 2017, f"Q0{q}"] for q in range(1, 5)) == pytest.approx(400)
    assert all(v == pytest.approx(got["b", y, p]) for (s, y, p), v in got.items() if s == "a")


def test_revisions_run_from_the_first_to_the_newest_release(spark):
    rows = quarters("a", lambda y, q: 1, [2015]) + quarters("a ", lambda y, q: 1 + (q == 1), [2015], LATE) + quarters("lone", lambda y, q: 1, [2015])
    rows += rows[:3] + quarters("new", lambda y, q: 5, [2015]) + quarters("new", lambda y, q: 3, [2015], LATE)
    meta = spark.createDataFrame([("a", "U", "1", "m2"), (" a", "U", "1", "m1")], META)
    got = {r.measure_code: tuple(r)[1:] for r in P.revision_size_by_measure(spark.createDataFrame(rows, OBS), meta).collect()}
    assert got == {"m1": (4, 1, 0.25, 0.25), None: (4, 4, -2.0, 2.0)}
