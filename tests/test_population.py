"""Population snapshot reports: SQL checks on the given tables and hand-built snapshot histories."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidemark.plans import population as P

SQL_CHECKED = ["population_stats_by_geography", "population_growth", "population_revisions",
               "latest_population", "snapshot_changes"]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, sf01, odd, matches_sql, name, sf):
    tables = sf01 if sf == "sf0.01" else odd
    df = getattr(P, f"{name}_from_tables")(spark, tables)
    matches_sql(df, getattr(P, f"{name.upper()}_SQL"), tables, rel=1e-9)


def body(records, indent=2):
    # Made-up population records for the test.
    return json.dumps({"page": {}, "data": records}, indent=indent)


def snaps(spark, rows):
    ep = "https://api/x?drilldowns=Year%2C{}&m=1"
    return spark.createDataFrame(
        [(i, ep.format(dd), dt.datetime(2024, 1, day), status, "application/json", b) for i, dd, day, status, b in rows],
        "snapshot_id long, endpoint string, fetched_at timestamp, http_status int, content_type string, body string")


def rec(geo, year, popn, name="G"):
    return {"Geo ID": geo, "Geography": name, "Year": year, "Population": popn}


def test_snapshot_changes_ignore_order_and_format(spark):
    a = [rec("1", 2014, 10), rec("1", 2015, 11)]
    rows = [(1, "Nation", 1, 200, body(a)), (2, "Nation", 2, 200, body(list(reversed(a)), indent=None)),
            (3, "Nation", 3, 503, body([])), (4, "Nation", 4, 200, body([rec("1", "2014", 10), rec("1", 2015, 12)])),
            (5, "Nation", 5, 200, body([rec("1", 2014, 10), rec("1", 2015, 12)]) + "junk"),
            (6, "State", 1, 200, body(a)), (7, "Nation", 6, 200, body([rec("1", 2014, 10), rec("1", 2015, 12)]))]
    got = {r["snapshot_id"]: (r["changed"], r["n_records"]) for r in P.snapshot_changes(snaps(spark, rows)).collect()}
    assert got == {1: (True, 2), 2: (False, 2), 4: (True, 2), 6: (True, 2), 7: (False, 2)}


def test_revisions_skip_missing_values(spark):
    rows = [(1, "Nation", 1, 200, body([rec("1", 2014, 10)])), (2, "Nation", 2, 200, body([rec("1", 2014, None)])),
            (3, "Nation", 3, 200, body([rec("1", 2014, 12), rec("1", 2014, 11)])),
            (4, "Nation", 4, 200, body([rec("1", 2014, 12)]))]
    got = [tuple(r) for r in P.population_revisions(snaps(spark, rows)).collect()]
    assert [(g[1], g[2], g[3], g[4], g[5]) for g in got] == [("1", 2014, 3, 10, 12)]


def test_latest_population_newest_wins(spark):
    rows = [(1, "Nation", 1, 200, body([rec("1", 2014, 10, "Old")])),
            (2, "State", 3, 200, body([rec("1", 2014, None), rec("2", 2014, 5)])),
            (3, "Nation", 2, 200, body([rec("1", 2014, 12, "New"), rec("1", 2014, 11, "Newer")]))]
    got = {(r["geo_id"], r["year"]): (r["population"], r["geography"], r["snapshot_id"])
           for r in P.latest_population(snaps(spark, rows)).collect()}
    assert got == {("1", 2014): (12, "New", 3), ("2", 2014): (5, "G", 2)}
