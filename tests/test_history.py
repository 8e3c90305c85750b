"""Value histories against SQL and the current values of any day; forecasts against values held back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.series import QUARTERS, current_values
from tidemark.plans import history as H
from tidemark.sources.tables import OBSERVATIONS, read_table

OBS = "series_id string, year int, period string, value double, footnote_codes string, source_file string, file_modified timestamp"


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_history_matches_sql(spark, request, matches_sql, tables):
    folder = request.getfixturevalue(tables)
    matches_sql(H.observation_history_from_tables(spark, folder), H.OBSERVATION_HISTORY_SQL, folder)


def test_a_value_that_returns_starts_a_new_span(spark):
    at = lambda n: dt.datetime(2024, 1, n)
    rows = [(" a", 2020, "Q01", v, None, "f", at(n)) for n, v in [(1, 1.0), (2, 1.0), (3, None), (4, None), (5, 1.0), (5, None), (2, 0.5)]]
    got = [(r.value, r.valid_from, r.valid_to) for r in H.observation_history(spark.createDataFrame(rows, OBS)).orderBy("valid_from").collect()]
    assert got == [(1.0, at(1), at(3)), (None, at(3), at(5)), (1.0, at(5), None)]


def test_forecasts_beat_last_years_values(spark, sf01):
    obs = read_table(spark, sf01, OBSERVATIONS)
    for year in (2025, 2026):
        made = {(r.series_id, r.period): r for r in H.forecast_quarters(obs, year).collect()}
        now, before = ({(r.series_id, r.period): r.value for r in current_values(obs, QUARTERS).where((F.col("year") == y) & F.col("value").isNotNull()).collect()}
                       for y in (year, year - 1))
        both = now.keys() & before.keys()
        assert sum(abs(made[k].forecast - now[k]) for k in both) <= 0.9 * sum(abs(before[k] - now[k]) for k in both)
        assert 0.7 <= sum(made[k].low <= now[k] <= made[k].high for k in both) / len(both) <= 0.95


def test_short_series_have_forecasts_and_later_values_play_no_part(spark):
    rows = [("one", 2020, "Q02", 5.0, None, "f", dt.datetime(2021, 1, 1)), ("late", 2026, "Q01", 5.0, None, "f", dt.datetime(2026, 5, 1)),
            ("one", 2026, "Q02", 900.0, None, "f", dt.datetime(2026, 5, 1)), ("null", 2020, "Q02", None, None, "f", dt.datetime(2021, 1, 1))]
    got = H.forecast_quarters(spark.createDataFrame(rows, OBS)).collect()
    assert sorted((r.series_id, r.year, r.period, r.low, r.forecast, r.high) for r in got) == [("one", 2026, q, 5.0, 5.0, 5.0) for q in QUARTERS]
