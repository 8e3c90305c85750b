"""Best-year, population statistics and joined-series reports: SQL checks and hand-built edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import population as pop
from tidemark.plans import reports as R

OBS_SCHEMA = ("series_id string, year int, period string, value double, footnote_codes string, "
              "source_file string, file_modified timestamp")
T0 = dt.datetime(2024, 1, 1)


def obs(spark, rows):
    full = [(s, y, p, v, None, "x.data.0.Current", T0) for s, y, p, v in rows]
    return spark.createDataFrame(full, OBS_SCHEMA)


@pytest.mark.parametrize("name", ["yearly_sum", "best_year", "best_year_quarters", "best_year_ties"])
def test_yearly_reports_match_sql(spark, sf01, matches_sql, name):
    df = getattr(R, f"{name}_from_tables")(spark, sf01)
    matches_sql(df, getattr(R, f"{name.upper()}_SQL"), sf01)


@pytest.mark.parametrize("name", ["population_stats", "series_with_population",
                                  "series_with_population_any_year", "enrich_with_population"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_population_reports_match_sql(spark, sf01, odd, matches_sql, name, sf):
    tables = sf01 if sf == "sf0.01" else odd
    df = getattr(R, f"{name}_from_tables")(spark, tables)
    matches_sql(df, getattr(R, f"{name.upper()}_SQL"), tables)


def test_worked_example(spark):
    rows = [("PRS30006011", 1995, "Q01", 1.0), ("PRS30006011", 1995, "Q02", 2.0),
            ("PRS30006011", 1996, "Q01", 3.0), ("PRS30006011", 1996, "Q02", 4.0),
            ("PRS30006012", 2000, "Q01", 0.0), ("PRS30006012", 2000, "Q02", 8.0),
            ("PRS30006012", 2001, "Q01", 2.0), ("PRS30006012", 2001, "Q02", 3.0)]
    got = sorted(R.best_year(obs(spark, rows)).collect())
    assert [tuple(r) for r in got] == [("PRS30006011", 1996, 7.0), ("PRS30006012", 2000, 8.0)]


@pytest.mark.parametrize("rows, expected", [
    ([("A", 2001, "Q01", 2.0), ("A", 2001, "Q02", 3.0), ("A", 2002, "Q01", 5.0)], (2001, 5.0)),
    ([("A", 2001, "Q01", 0.3), ("A", 2002, "Q01", 0.1), ("A", 2002, "Q02", 0.2)], (2001, 0.3)),
    ([("A", 2001, "Q01", 4.0), ("A", 2002, "Q01", 3.0), ("A", 2002, "Q05", 3.0)], (2002, 6.0)),
    ([("A", 2001, "Q01", -4.0), ("A", 2002, "Q01", -1.0)], (2002, -1.0)),
    ([("A", 2001, "Q01", None), ("A", 2002, "Q01", -3.0)], (2002, -3.0)),
    ([("A", 2002, "Q01", None), ("A", 2001, "Q01", None)], (2001, None)),
    ([("A  ", 2001, "Q01", 1.0), ("A", 2001, "Q01", 2.0)], (2001, 3.0)),
])
def test_best_year_edges(spark, rows, expected):
    got = R.best_year(obs(spark, rows)).collect()
    assert len(got) == 1 and got[0]["series_id"] == "A"
    assert (got[0]["year"], got[0]["yearly_sum"]) == expected


def test_quarters_only_and_case(spark):
    rows = [("A", 2001, "Q01", 4.0), ("A", 2002, "Q01 ", 3.0), ("A", 2002, "Q05", 3.0),
            ("A", 2003, "q02", 9.0), ("a", 2001, "Q02", 1.0), ("B", 2001, "Q05", 1.0)]
    got = {r["series_id"]: (r["year"], r["yearly_sum"]) for r in R.best_year_quarters(obs(spark, rows)).collect()}
    assert got == {"A": (2001, 4.0), "a": (2001, 1.0)}


def test_ties_listed(spark):
    rows = [("A", 2001, "Q01", 2.0), ("A", 2001, "Q02", 3.0), ("A", 2002, "Q01", 5.0),
            ("A", 2003, "Q01", 1.0), ("B", 2001, "Q01", 1.0), ("B", 2002, "Q01", 2.0)]
    got = sorted(tuple(r) for r in R.best_year_ties(obs(spark, rows)).collect())
    assert got == [("A", 2001, 5.0, 2), ("A", 2002, 5.0, 2)]


def envelope(records, **extra):
    # Made-up population records for the test.
    return json.dumps({"annotations": {"x": 1}, "data": records, **extra}, indent=2)


def snapshots(spark, rows):
    return spark.createDataFrame(
        [(i, "https://api/x?drilldowns=Year%2CNation&m=1", dt.datetime(2024, 1, i), 200, "application/json", b)
         for i, b in rows],
        "snapshot_id long, endpoint string, fetched_at timestamp, http_status int, content_type string, body string")


def test_population_stats_golden(spark):
    pops = [(2013, 316128839), (2014, 318857056), (2015, 321418821), (2016, 323127515),
            (2017, 325719178), (2018, 327167439), (2012, 1), (2019, 2)]
    recs = [{"Year": y, "Population": p, "Geo ID": "01", "Nation Name": "n"} for y, p in pops]
    recs[2]["Year"] = "2015"
    snaps = snapshots(spark, [(1, envelope(recs)), (2, envelope(recs) + " // trailing")])
    row = R.population_stats(pop.nation_lookup(snaps)).collect()[0]
    assert row["mean_population"] == pytest.approx(322069808.0, rel=1e-12)
    assert row["std_population"] == pytest.approx(4158441.040908092, rel=1e-12)


def test_population_stats_small_inputs(spark):
    one = snapshots(spark, [(1, envelope([{"Year": 2014, "Population": 5}]))])
    r1 = R.population_stats(pop.nation_lookup(one)).collect()
    assert len(r1) == 1 and r1[0]["mean_population"] == 5.0 and r1[0]["std_population"] is None
    none = snapshots(spark, [(1, "<html>error</html>"), (2, "")])
    r0 = R.population_stats(pop.nation_lookup(none)).collect()
    assert len(r0) == 1 and r0[0]["mean_population"] is None and r0[0]["std_population"] is None


def test_join_duplicates_and_range(spark):
    recs = [{"Year": 2014, "Population": 10}, {"Year": 2014, "Population": 10}, {"Year": 2020, "Population": 7}]
    lookup = pop.nation_lookup(snapshots(spark, [(1, envelope(recs))]))
    rows = [(" S1 ", 2014, "Q01", 1.0), ("S1", 2020, "Q01", 2.0), ("S1", 2021, "Q01 ", 3.0), ("S1", 2014, "Q02", 4.0)]
    got = R.series_with_population(obs(spark, rows), lookup, "S1", "Q01").collect()
    assert sorted((r["year"], r["Population"]) for r in got) == [(2014, 10), (2014, 10), (2020, None), (2021, None)]
    anyyear = R.series_with_population(obs(spark, rows), lookup, "S1", "Q01", lookup_years=None).collect()
    assert sorted((r["year"], r["Population"]) for r in anyyear) == [(2014, 10), (2014, 10), (2020, 7), (2021, None)]
    assert all(r["series_id"] == "S1" and r["period"] == "Q01" for r in got)


def test_validate_json_reasons(spark):
    bodies = [(1, '{"a": 1}'), (2, '  {"a": 1, "a": 2}\n'), (3, '{"a": 1} // c'), (4, '{"a": '),
              (5, ""), (6, None), (7, "[1, 2]"), (8, "<html></html>"), (9, '{"a": NaN}'), (10, "   ")]
    df = spark.createDataFrame(bodies, "snapshot_id long, body string")
    got = {r["snapshot_id"]: (r["valid"], r["reason"]) for r in R.validate_json(df).collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (False, "trailing_data"), 4: (False, "malformed"),
                   5: (False, "empty"), 6: (False, "empty"), 7: (False, "not_object"),
                   8: (False, "malformed"), 9: (False, "malformed"), 10: (False, "empty")}


def test_flatten_population(spark):
    recs = [{"Geo ID": "01", "Geography": "Ünïon", "ID Year": "2014", "Year": 2014, "Population": None,
             "Geo Slug": "u", "extra": [1]}, {"Geo ID": "01", "Year": "x"}]
    snaps = snapshots(spark, [(1, envelope(recs)), (2, envelope([])), (3, '{"page": 1}'), (4, "{bad")])
    got = R.flatten_population(snaps).collect()
    assert [tuple(r) for r in got] == [(1, "01", "Ünïon", 2014, 2014, None, "u"),
                                       (1, "01", None, None, None, None, None)]


def test_reports_from_files_match_tables(spark, sf01, tmp_path):
    from collections import Counter

    from tidemark.plans import jobs as J
    # mirror one data file's body and store the API responses, then report from the files
    fetches = spark.read.parquet(f"{sf01}/file_fetches.parquet")
    body = (J.latest_bodies(fetches).filter(F.col("url").endswith("qd/qd.data.0.Current")).collect()[0]["body"])
    (tmp_path / "qd.data.0.Current").write_bytes(bytes(body))
    snaps = spark.read.parquet(f"{sf01}/api_snapshots.parquet")
    stored = J.snapshot_population(snaps, str(tmp_path / "population")).collect()
    newest = max((r for r in snaps.collect() if "Nation" in r["endpoint"] and
                  any(s["snapshot_id"] == r["snapshot_id"] and s["status"] == "stored" for s in stored)),
                 key=lambda r: (r["fetched_at"], r["snapshot_id"]))
    got = R.reports_from_files(spark, str(tmp_path / "qd.data.0.Current"),
                               str(tmp_path / "population" / f"{newest['snapshot_id']}.json"))
    stats_tables = R.population_stats_from_tables(spark, sf01).collect()[0]
    stats_files = got["population_stats"].collect()[0]
    assert stats_files["mean_population"] == pytest.approx(stats_tables["mean_population"], rel=1e-12)
    assert stats_files["std_population"] == pytest.approx(stats_tables["std_population"], rel=1e-12)
    rows = R.series_rows_from_files(spark, str(tmp_path / "qd.data.0.Current"))
    assert rows.columns == ["series_id", "year", "period", "value", "footnote_codes"]
    assert got["best_year"].count() == rows.select("series_id").distinct().count()
    joined = got["series_with_population"].collect()
    assert Counter((r["year"], r["Population"] is not None) for r in joined) == Counter(
        (r["year"], 2013 <= r["year"] <= 2018) for r in rows.filter("series_id = 'QDS4100031001' AND period = 'Q01'").collect())


def test_flatten_population_matches_python_json(spark, odd):
    from collections import Counter

    from tidemark.functions.jsondoc import classify_body
    snaps = spark.read.parquet(f"{odd}/api_snapshots.parquet")

    def as_int(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and v.strip().lstrip("+-").isdigit():
            return int(v.strip())
        return None

    want = Counter()
    for r in snaps.collect():
        if r["http_status"] != 200 or not classify_body(r["body"])[0]:
            continue
        data = json.loads(r["body"]).get("data") or []
        for rec in data:
            text = lambda k: None if rec.get(k) is None else (rec[k] if isinstance(rec[k], str) else json.dumps(rec[k]))
            want[(r["snapshot_id"], text("Geo ID"), text("Geography"), as_int(rec.get("ID Year")),
                  as_int(rec.get("Year")), as_int(rec.get("Population")), text("Geo Slug"))] += 1
    got = Counter(tuple(r) for r in R.flatten_population(snaps).collect())
    assert got == want
