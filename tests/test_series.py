"""Current-value analytics, revisions, catalog views and monitoring: SQL checks and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import series as S

SQL_CHECKED = ["latest_observations", "year_over_year_change", "rolling_four_quarter_mean", "top_series_by_growth",
               "series_trend", "value_outliers", "sector_yearly_summary", "annual_vs_quarterly_check",
               "best_year_by_measure", "dedupe_observations", "observation_revisions", "release_summary",
               "orphan_series", "series_coverage", "decode_series_catalog", "best_year_labeled",
               "footnote_counts", "trim_strings", "quarantine_observations", "best_year_current", "series_gaps"]

OBS_SCHEMA = ("series_id string, year int, period string, value double, footnote_codes string, "
              "source_file string, file_modified timestamp")


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_sql(spark, sf01, odd, matches_sql, name, sf):
    tables = sf01 if sf == "sf0.01" else odd
    df = getattr(S, f"{name}_from_tables")(spark, tables)
    matches_sql(df, getattr(S, f"{name.upper()}_SQL"), tables, rel=1e-6)


def test_current_value_rules(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [("A ", 2001, "Q01", 1.0, None, "f", t1), ("A", 2001, "Q01 ", 5.0, None, "f", t2),
            ("A", 2001, "Q01", None, "P", "g", t2), ("A", 2001, "Q01", 4.0, " R", "h", t2),
            ("B", 2001, "Q02", None, None, "f", t2), ("B", 2001, "Q02", 9.0, None, "f", t1)]
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    got = {(r["series_id"], r["period"]): (r["value"], r["file_modified"])
           for r in S.latest_observations(df).collect()}
    assert got == {("A", "Q01"): (5.0, t2), ("B", "Q02"): (None, t2)}
    # arrival order and repeats do not change the result
    shuffled = df.union(df).orderBy(F.rand(7))
    assert sorted(S.latest_observations(shuffled).collect()) == sorted(S.latest_observations(df).collect())


def test_rolling_mean_needs_four_consecutive_quarters(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("A", 2000, "Q03", 1.0), ("A", 2000, "Q04", 2.0), ("A", 2001, "Q01", 3.0), ("A", 2001, "Q02", 4.0),
            ("A", 2001, "Q04", 6.0), ("A", 2002, "Q01", 7.0), ("A", 2002, "Q02", 8.0), ("A", 2002, "Q03", 9.0)]
    df = spark.createDataFrame([(s, y, p, v, None, "f", t) for s, y, p, v in rows], OBS_SCHEMA)
    got = {(r["year"], r["period"]): r["mean_4q"] for r in S.rolling_four_quarter_mean(df).collect()}
    assert got[(2001, "Q02")] == 2.5 and got[(2002, "Q03")] == 7.5
    assert got[(2001, "Q04")] is None and got[(2002, "Q02")] is None and got[(2000, "Q03")] is None


def test_revisions_null_and_equal(spark):
    ts = [dt.datetime(2024, m, 1) for m in (1, 2, 3, 4, 5)]
    rows = [("A", 2001, "Q01", 1.0, ts[0]), ("A", 2001, "Q01", 1.0, ts[1]), ("A", 2001, "Q01", None, ts[2]),
            ("A", 2001, "Q01", 2.0, ts[3]), ("A", 2001, "Q01", None, ts[3]), ("A", 2001, "Q01", 2.0, ts[4])]
    df = spark.createDataFrame([(s, y, p, v, None, "f", t) for s, y, p, v, t in rows], OBS_SCHEMA)
    got = sorted((r["file_modified"], r["old_value"], r["new_value"]) for r in S.observation_revisions(df).collect())
    assert got == [(ts[2], 1.0, None), (ts[3], None, 2.0)]


def test_release_summary_late_rows_across_partitions(spark):
    t = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]
    rows = [("A", 2001, "Q01", 1.0, None, "f", t[1]), ("A", 2001, "Q02", None, None, "f", t[2]),
            ("B", 2001, "Q01", 1.0, None, "f", t[0]), ("B", 2001, "Q02", 1.0, None, "f", t[2]),
            ("C", 2001, "Q01", 1.0, None, "g", t[1])]
    df = spark.createDataFrame(rows, OBS_SCHEMA).repartition(1).coalesce(1)
    for parts in (1, 3):
        data = spark.createDataFrame(df.collect(), OBS_SCHEMA)
        data = data.coalesce(1) if parts == 1 else spark.createDataFrame(data.rdd.repartition(1).glom()
                                                                          .flatMap(lambda x: x), OBS_SCHEMA)
        got = {(r["source_file"], r["file_modified"]): r["n_late"] for r in S.release_summary(data).collect()}
        assert got[("f", t[0])] == 1 and got[("g", t[1])] == 1 and got[("f", t[2])] == 0


def test_quarantine_reasons(spark):
    t = dt.datetime(2024, 1, 1)
    meta = spark.createDataFrame([(" A ",)], "series_id string")
    codes = spark.createDataFrame([("period", "Q01"), ("period", "Q05")], "list_name string, code string")
    rows = [("A", 2001, "Q01 ", 1.0), ("A", 2001, "q01", None), ("A", 2001, "Q05", None), ("B", 2001, "Q01", 2.0)]
    df = spark.createDataFrame([(s, y, p, v, None, "f", t) for s, y, p, v in rows], OBS_SCHEMA)
    got = sorted((r["period"], r["series_id"], r["reason"] or "") for r in S.quarantine_observations(df, meta, codes).collect())
    assert got == [("Q01", "A", ""), ("Q01", "B", "unknown_series"), ("Q05", "A", "null_value"), ("q01", "A", "bad_period")]


def test_approximations_close_to_exact(spark, sf01):
    approx = {r[0]: r[1] for r in S.approx_distinct_series_from_tables(spark, sf01).collect()}
    obs = spark.read.parquet(f"{sf01}/observations.parquet")
    exact = {r[0]: r[1] for r in obs.groupBy(F.trim("source_file")).agg(F.countDistinct(F.trim("series_id"))).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    quart = S.approx_value_quantiles_from_tables(spark, sf01).collect()
    vals = obs.select(F.substring_index(F.trim("source_file"), ".", 1).alias("d"), "value").where("value IS NOT NULL")
    pdf = vals.toPandas()
    for r in quart:
        v = pdf[pdf.d == r["dataset"]].value
        n = len(v)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            rank = (v <= r[name]).sum()
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_best_year_current_ignores_superseded_and_repeats(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [("A", 2001, "Q01", 5.0, None, "f", t1), ("A", 2001, "Q01", 1.0, None, "f", t2),
            ("A", 2002, "Q01", 3.0, None, "f", t1), ("A", 2002, "Q01", 3.0, None, "f", t1),
            ("A", 2002, "Q05", 100.0, None, "f", t1)]
    got = [tuple(r) for r in S.best_year_current(spark.createDataFrame(rows, OBS_SCHEMA)).collect()]
    assert got == [("A", 2002, 3.0)]


def test_release_summary_follows_file_order_across_split_blocks(spark):
    import glob
    import random
    import tempfile

    import pyarrow.parquet as pq

    rnd = random.Random(3)
    times = [dt.datetime(2024, m, 1) for m in range(1, 7)]
    rows = [(f"S{rnd.randrange(5)}", 2001, "Q01", None if rnd.random() < 0.1 else 1.0, None,
             f"f{rnd.randrange(2)}", times[min(5, max(0, i // 700 + rnd.randrange(-1, 2)))]) for i in range(4000)]
    path = tempfile.mkdtemp(prefix="run-") + "/obs"
    spark.createDataFrame(rows, OBS_SCHEMA).coalesce(1).repartition(3).write.option(
        "parquet.block.size", 4096).parquet(path)
    files = sorted(glob.glob(f"{path}/*.parquet"))
    ordered = [r for f in files for r in pq.read_table(f).to_pylist()]
    want, newest = {}, None
    for r in ordered:
        key = (r["source_file"], r["file_modified"].replace(tzinfo=None))
        n = want.setdefault(key, [0, set(), 0, 0])
        n[0] += 1
        n[1].add(r["series_id"])
        n[2] += r["value"] is None
        n[3] += newest is not None and newest > key[1]
        newest = key[1] if newest is None or key[1] > newest else newest
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r["source_file"], r["file_modified"]): (r["n_rows"], r["n_series"], r["n_null_values"], r["n_late"])
               for r in S.release_summary(spark.read.parquet(path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in want.items()}


def test_series_gaps_counts_missing_quarters(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("A", 2000, "Q04", 1.0), ("A", 2001, "Q01", 1.0), ("A", 2001, "Q03", None), ("A", 2002, "Q02", 1.0),
            ("B", 2001, "Q02", 1.0), ("A", 1999, "Q05", 1.0)]
    df = spark.createDataFrame([(s, y, p, v, None, "f", t) for s, y, p, v in rows], OBS_SCHEMA)
    got = {r["series_id"]: tuple(r)[1:] for r in S.series_gaps(df).collect()}
    assert got == {"A": (2000, 4, 2002, 2, 7, 3, 4), "B": (2001, 2, 2001, 2, 1, 1, 0)}


def test_repeated_rows_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_PER_TASK", 10)
    rows = [("A", 2000 + i % 20, "Q01", None, None, "f", None) for i in range(35)]
    obs = spark.createDataFrame(rows, "series_id string, year int, period string, value double, footnote_codes string, source_file string, file_modified timestamp")
    found = S.dedupe_observations(obs)
    assert found.rdd.getNumPartitions() == 4
    assert {r.year - 2000: r.n_copies for r in found.collect()} == {i: 2 if i < 15 else 1 for i in range(20)}
