"""Analytics over the series rows: current values and the reports built on them, data-quality views
and catalog decoding.

Most reports start from *current values*: one row per (series_id, year, period), taken from the newest
release (see :func:`tidemark.operators.series.current_values`). That aggregation has a partial step, so
the heaviest series is reduced on every input partition before any shuffle; windows that follow are
partitioned by series and see at most one row per year and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clean import tidy_text, trim_spaces, trim_strings
from tidemark.operators.series import (ANNUAL, PERIODS, QUARTERS, current_values, exact_sum, top_year,
                                       with_clean_keys, yearly_sums)
from tidemark.sources.tables import CODE_LISTS, OBSERVATIONS, SERIES_META, read_table

OBS_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "source_file", "file_modified"]

CURRENT_VALUES_SQL = """
WITH o AS (SELECT trim(series_id) AS series_id, year, trim(period) AS period, value, file_modified
           FROM observations),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, year, period
              ORDER BY file_modified DESC, (value IS NOT NULL) DESC, value DESC) AS rn FROM o)
SELECT series_id, year, period, value, file_modified FROM r WHERE rn = 1
"""


def _catalog(meta: DataFrame, *cols: str) -> DataFrame:
    """Catalog rows keyed by trimmed series_id."""
    return meta.select(trim_spaces("series_id").alias("series_id"), *cols)


# --- current values ----------------------------------------------------------------------------------------

def latest_observations(obs: DataFrame) -> DataFrame:
    """The current row of every series, year and period, with footnotes and file of the chosen row."""
    cur = current_values(obs, extra=("footnote_codes", "source_file"))
    return cur.select("series_id", "year", "period", "value", trim_spaces("footnote_codes").alias("footnote_codes"),
                      trim_spaces("source_file").alias("source_file"), "file_modified")


def latest_observations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current table, write it to the shared scratch area and return it as read back."""
    from tidemark.session import scratch_dir
    from tidemark.sinks.tables import write_parquet
    path = scratch_dir(spark, "latest_observations")
    write_parquet(latest_observations(read_table(spark, tables_dir, OBSERVATIONS)), path)
    return spark.read.parquet(path)


LATEST_OBSERVATIONS_SQL = """
WITH o AS (SELECT trim(series_id) AS series_id, year, trim(period) AS period, value, footnote_codes AS raw_footnote,
                  trim(footnote_codes) AS footnote_codes, source_file AS raw_source, trim(source_file) AS source_file,
                  file_modified FROM observations),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, year, period
              ORDER BY file_modified DESC, (value IS NOT NULL) DESC, value DESC,
                       raw_footnote DESC NULLS LAST, raw_source DESC NULLS LAST) AS rn FROM o)
SELECT series_id, year, period, value, footnote_codes, source_file, file_modified FROM r WHERE rn = 1
"""


def year_over_year_change(obs: DataFrame) -> DataFrame:
    """Change of each current value from the same period one year earlier (both non-null)."""
    cur = current_values(obs, PERIODS).filter(F.col("value").isNotNull())
    w = Window.partitionBy("series_id", "period").orderBy("year")
    prev = cur.select("series_id", "year", "period", "value",
                      F.lag("year").over(w).alias("prev_year"), F.lag("value").over(w).alias("previous"))
    change = F.col("value") - F.col("previous")
    return (prev.filter(F.col("prev_year") == F.col("year") - 1)
                .select("series_id", "year", "period", "value", "previous", change.alias("change"),
                        F.when(F.col("previous") != 0, 100 * change / F.col("previous")).alias("pct_change")))


YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL}), v AS (SELECT * FROM c WHERE value IS NOT NULL AND period IN ('Q01','Q02','Q03','Q04','Q05'))
SELECT a.series_id, a.year, a.period, a.value, b.value AS previous, a.value - b.value AS change,
       CASE WHEN b.value <> 0 THEN 100 * (a.value - b.value) / b.value END AS pct_change
FROM v a JOIN v b ON a.series_id = b.series_id AND a.period = b.period AND a.year - 1 = b.year
"""


def rolling_four_quarter_mean(obs: DataFrame) -> DataFrame:
    """Mean of each quarter and the three calendar quarters before it, when all four have values."""
    cur = current_values(obs, QUARTERS).filter(F.col("value").isNotNull())
    q = cur.withColumn("qidx", F.col("year") * 4 + F.substring("period", 3, 1).cast("int"))
    w = Window.partitionBy("series_id").orderBy("qidx").rangeBetween(-3, 0)
    return q.select("series_id", "year", "period", "value",
                    F.when(F.count("value").over(w) == 4, F.avg("value").over(w)).alias("mean_4q"))


ROLLING_FOUR_QUARTER_MEAN_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL}),
q AS (SELECT *, year * 4 + CAST(substr(period, 3, 1) AS INT) AS qidx FROM c
      WHERE value IS NOT NULL AND period IN ('Q01','Q02','Q03','Q04'))
SELECT series_id, year, period, value,
       CASE WHEN count(value) OVER w = 4 THEN avg(value) OVER w END AS mean_4q
FROM q WINDOW w AS (PARTITION BY series_id ORDER BY qidx RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def top_series_by_growth(obs: DataFrame, meta: DataFrame, first: int = 2015, last: int = 2024,
                         top: int = 5) -> DataFrame:
    """Per measure, the ``top`` series whose annual value grew most from ``first`` to ``last``."""
    cur = current_values(obs, [ANNUAL]).filter(F.col("year").isin(first, last) & F.col("value").isNotNull())
    pair = cur.groupBy("series_id").agg(
        F.max(F.when(F.col("year") == first, F.col("value"))).alias("v0"),
        F.max(F.when(F.col("year") == last, F.col("value"))).alias("v1"))
    growth = (pair.filter(F.col("v0").isNotNull() & F.col("v1").isNotNull() & (F.col("v0") > 0))
                  .select("series_id", ((F.col("v1") - F.col("v0")) / F.col("v0")).alias("growth")))
    labeled = growth.join(_catalog(meta, "measure_code"), "series_id")
    w = Window.partitionBy("measure_code").orderBy(F.col("growth").desc(), F.col("series_id"))
    ranked = labeled.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("measure_code", "rank", "series_id", "growth")


TOP_SERIES_BY_GROWTH_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL}),
p AS (SELECT series_id, max(CASE WHEN year = 2015 THEN value END) AS v0, max(CASE WHEN year = 2024 THEN value END) AS v1
      FROM c WHERE period = 'Q05' AND value IS NOT NULL AND year IN (2015, 2024) GROUP BY 1),
g AS (SELECT p.series_id, (v1 - v0) / v0 AS growth, m.measure_code FROM p
      JOIN series_meta m ON trim(m.series_id) = p.series_id WHERE v0 > 0 AND v1 IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY measure_code ORDER BY growth DESC, series_id) AS INT) AS rank FROM g)
SELECT measure_code, rank, series_id, growth FROM r WHERE rank <= 5
"""


def series_trend(obs: DataFrame) -> DataFrame:
    """Least-squares line through each series' annual current values (two or more years)."""
    pts = current_values(obs, [ANNUAL]).filter(F.col("value").isNotNull())
    x, y = F.col("year").cast("double"), F.col("value")
    agg = pts.groupBy("series_id").agg(
        F.count("*").alias("n_points"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("r2"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    return (agg.filter(F.col("n_points") >= 2)
               .select("series_id", "n_points", "slope", "intercept",
                       F.when(F.col("lo") != F.col("hi"), F.col("r2")).alias("r2")))


SERIES_TREND_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL}), p AS (SELECT * FROM c WHERE period = 'Q05' AND value IS NOT NULL)
SELECT series_id, count(*) AS n_points, regr_slope(value, year) AS slope, regr_intercept(value, year) AS intercept,
       CASE WHEN min(value) <> max(value) THEN regr_r2(value, year) END AS r2
FROM p GROUP BY series_id HAVING count(*) >= 2
"""


def value_outliers(obs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Current values more than ``threshold`` sample standard deviations from their series' mean."""
    cur = current_values(obs, PERIODS).filter(F.col("value").isNotNull())
    w = Window.partitionBy("series_id")
    stats = cur.select("series_id", "year", "period", "value", F.avg("value").over(w).alias("mu"),
                       F.stddev_samp("value").over(w).alias("sd"))
    return (stats.filter(F.col("sd").isNotNull() & (F.col("sd") != 0)
                         & (F.abs(F.col("value") - F.col("mu")) > threshold * F.col("sd")))
                 .select("series_id", "year", "period", "value", ((F.col("value") - F.col("mu")) / F.col("sd")).alias("z")))


VALUE_OUTLIERS_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL}),
s AS (SELECT *, avg(value) OVER (PARTITION BY series_id) AS mu, stddev_samp(value) OVER (PARTITION BY series_id) AS sd
      FROM c WHERE value IS NOT NULL AND period IN ('Q01','Q02','Q03','Q04','Q05'))
SELECT series_id, year, period, value, (value - mu) / sd AS z FROM s
WHERE sd IS NOT NULL AND sd <> 0 AND abs(value - mu) > 3 * sd
"""


def sector_yearly_summary(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """Per sector, measure and year: reporting series and the mean, min and max of current values."""
    cur = current_values(obs, PERIODS).filter(F.col("value").isNotNull())
    joined = cur.join(_catalog(meta, "sector_code", "measure_code"), "series_id")
    return joined.groupBy("sector_code", "measure_code", "year").agg(
        F.countDistinct("series_id").alias("n_series"), F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


SECTOR_YEARLY_SUMMARY_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL})
SELECT m.sector_code, m.measure_code, c.year, count(DISTINCT c.series_id) AS n_series, count(c.value) AS n_values,
       avg(c.value) AS mean_value, min(c.value) AS min_value, max(c.value) AS max_value
FROM c JOIN series_meta m ON trim(m.series_id) = c.series_id
WHERE c.value IS NOT NULL AND c.period IN ('Q01','Q02','Q03','Q04','Q05')
GROUP BY 1, 2, 3
"""


def annual_vs_quarterly_check(obs: DataFrame) -> DataFrame:
    """Each annual value next to the mean of its four quarters, where all five current values exist."""
    cur = current_values(obs, PERIODS).filter(F.col("value").isNotNull())
    is_q = F.col("period").isin(QUARTERS)
    agg = cur.groupBy("series_id", "year").agg(
        F.count(F.when(is_q, 1)).alias("n_q"), F.avg(F.when(is_q, F.col("value"))).alias("quarterly_mean"),
        F.max(F.when(F.col("period") == ANNUAL, F.col("value"))).alias("annual"))
    return (agg.filter((F.col("n_q") == 4) & F.col("annual").isNotNull())
               .select("series_id", "year", "quarterly_mean", "annual",
                       F.abs(F.col("quarterly_mean") - F.col("annual")).alias("abs_diff")))


ANNUAL_VS_QUARTERLY_CHECK_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL}),
a AS (SELECT series_id, year,
             count(*) FILTER (WHERE period IN ('Q01','Q02','Q03','Q04')) AS n_q,
             avg(value) FILTER (WHERE period IN ('Q01','Q02','Q03','Q04')) AS quarterly_mean,
             max(value) FILTER (WHERE period = 'Q05') AS annual
      FROM c WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT series_id, year, quarterly_mean, annual, abs(quarterly_mean - annual) AS abs_diff
FROM a WHERE n_q = 4 AND annual IS NOT NULL
"""


def best_year_by_measure(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """How many series have each year as their best year, per measure (null when uncatalogued)."""
    best = top_year(yearly_sums(obs))
    labeled = best.join(_catalog(meta, "measure_code"), "series_id", "left")
    return labeled.groupBy("measure_code", "year").agg(F.count("*").alias("n_series"))


BEST_YEAR_BY_MEASURE_SQL = """
WITH y AS (SELECT trim(series_id) AS series_id, year, sum(CAST(value AS DECIMAL(18,3))) AS s FROM observations GROUP BY 1, 2),
b AS (SELECT series_id, year FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY s DESC NULLS LAST, year) AS rn FROM y) t WHERE rn = 1)
SELECT m.measure_code, b.year, count(*) AS n_series
FROM b LEFT JOIN series_meta m ON trim(m.series_id) = b.series_id GROUP BY 1, 2
"""


def best_year_current(obs: DataFrame) -> DataFrame:
    """Best year per series over current quarterly values (Q01-Q04, newest release per quarter).

    Unlike the published best-year report, which sums every stored row, repeated rows and values
    superseded by later releases do not count, and the annual value is not added to its quarters.
    """
    cur = current_values(obs, QUARTERS)
    return top_year(cur.groupBy("series_id", "year").agg(exact_sum("value").alias("yearly_sum")))


BEST_YEAR_CURRENT_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL}),
y AS (SELECT series_id, year, CAST(sum(CAST(value AS DECIMAL(18,3))) AS DOUBLE) AS yearly_sum
      FROM c WHERE period IN ('Q01','Q02','Q03','Q04') GROUP BY 1, 2)
SELECT series_id, year, yearly_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY yearly_sum DESC NULLS LAST, year) AS rn FROM y) r
WHERE rn = 1
"""


def series_gaps(obs: DataFrame) -> DataFrame:
    """Quarters missing inside each series' span of current quarterly values.

    Per trimmed series: the first and last quarter (as year*4 + quarter) with a non-null current value,
    how many quarters that span holds, how many have a value, and the difference. One aggregation with
    a partial step after the current-value reduction; no window or calendar table is needed.
    """
    cur = current_values(obs, QUARTERS).filter(F.col("value").isNotNull())
    q = cur.select("series_id", (F.col("year") * 4 + F.substring("period", 3, 1).cast("int") - 1).alias("qidx"))
    per = q.groupBy("series_id").agg(F.min("qidx").alias("lo"), F.max("qidx").alias("hi"),
                                      F.count("*").alias("n_present"))
    span = F.col("hi") - F.col("lo") + 1
    return per.select("series_id", F.floor(F.col("lo") / 4).cast("int").alias("first_year"),
                      (F.col("lo") % 4 + 1).cast("int").alias("first_quarter"),
                      F.floor(F.col("hi") / 4).cast("int").alias("last_year"),
                      (F.col("hi") % 4 + 1).cast("int").alias("last_quarter"),
                      span.alias("n_expected"), "n_present", (span - F.col("n_present")).alias("n_missing"))


SERIES_GAPS_SQL = f"""
WITH c AS ({CURRENT_VALUES_SQL}),
q AS (SELECT series_id, year * 4 + CAST(substr(period, 3, 1) AS INT) - 1 AS qidx FROM c
      WHERE value IS NOT NULL AND period IN ('Q01','Q02','Q03','Q04')),
p AS (SELECT series_id, min(qidx) AS lo, max(qidx) AS hi, count(*) AS n_present FROM q GROUP BY 1)
SELECT series_id, CAST(floor(lo / 4) AS INT) AS first_year, CAST(lo % 4 + 1 AS INT) AS first_quarter,
       CAST(floor(hi / 4) AS INT) AS last_year, CAST(hi % 4 + 1 AS INT) AS last_quarter,
       hi - lo + 1 AS n_expected, n_present, hi - lo + 1 - n_present AS n_missing
FROM p
"""


# --- releases and revisions --------------------------------------------------------------------------------

#: Rows that one task compares when repeated rows are counted.
ROWS_PER_TASK = 1_000_000


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """One row per distinct stored row (all seven columns, nulls equal), with its number of copies.

    Few rows repeat, so a task holds nearly all rows that it reads. They are dealt out first, in as many parts as keep
    each task's share at about ``ROWS_PER_TASK``, however large the table or its files are.
    """
    dealt = obs.select(*OBS_COLUMNS).repartition(obs.count() // ROWS_PER_TASK + 1, *OBS_COLUMNS)
    return dealt.groupBy(*OBS_COLUMNS).agg(F.count("*").alias("n_copies"))


DEDUPE_OBSERVATIONS_SQL = """
SELECT series_id, year, period, value, footnote_codes, source_file, file_modified, count(*) AS n_copies
FROM observations GROUP BY ALL
"""


def observation_revisions(obs: DataFrame) -> DataFrame:
    """Every release that changed the value of a series, year and period from the release before it."""
    # The release value: max skips nulls, so a non-null value wins and the largest is taken.
    rel = (with_clean_keys(obs)
           .groupBy("series_id", "year", "period", "file_modified")
           .agg(F.max("value").alias("new_value")))
    w = Window.partitionBy("series_id", "year", "period").orderBy("file_modified")
    lagged = rel.select("*", F.lag("new_value").over(w).alias("old_value"),
                        F.lag("file_modified").over(w).alias("prev_release"))
    return (lagged.filter(F.col("prev_release").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))
                  .select("series_id", "year", "period", "file_modified", "old_value", "new_value"))


OBSERVATION_REVISIONS_SQL = """
WITH r AS (SELECT trim(series_id) AS series_id, year, trim(period) AS period, file_modified,
                  arg_max(value, struct_pack(h := value IS NOT NULL, v := value)) AS new_value
           FROM observations GROUP BY 1, 2, 3, 4),
l AS (SELECT *, lag(new_value) OVER w AS old_value, lag(file_modified) OVER w AS prev FROM r
      WINDOW w AS (PARTITION BY series_id, year, period ORDER BY file_modified))
SELECT series_id, year, period, file_modified, old_value, new_value FROM l
WHERE prev IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""


def _table_order(obs: DataFrame) -> DataFrame:
    """Tag rows with their position in table order: (file, block of the file, row within the file).

    File scans expose this through Spark's ``_metadata`` columns, independent of how splits are packed
    into tasks. A DataFrame that is not a file scan keeps its partition order instead.
    """
    try:
        return obs.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.file_block_start").alias("_block"),
                          F.col("_metadata.row_index").alias("_row"))
    except Exception:
        return obs.select("*", F.lit("").alias("_file"), F.spark_partition_id().cast("long").alias("_block"),
                          F.monotonically_increasing_id().alias("_row"))


_LATE_SCHEMA = ("_file string, _block long, source_file string, _fm long, series_id string, n_rows long, "
                "n_null long, n_late long")


def _late_within_blocks(batches):
    """Per (block, source file, release, series): rows, null values and rows that come after a newer
    release in the same block. Rows of a block arrive in order and contiguously, so a running maximum per run
    of equal block keys, carried across batches, decides lateness; numpy does the work per run and
    each batch leaves the task already aggregated."""
    import numpy as np
    import pandas as pd
    last_key, running = None, None
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        fm = pdf["_fm"].to_numpy(dtype="int64")
        files, blocks = pdf["_file"].to_numpy(), pdf["_block"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1])])
        late = np.zeros(n, dtype=bool)
        for s, e in zip(starts, list(starts[1:]) + [n]):
            key = (files[s], blocks[s])
            if key != last_key:
                last_key, running = key, None
            seen = np.maximum.accumulate(fm[s:e])
            before = np.empty(e - s, dtype="int64")
            before[0] = running if running is not None else np.iinfo("int64").min
            before[1:] = seen[:-1]
            if running is not None:
                np.maximum(before, running, out=before)
            late[s:e] = before > fm[s:e]
            running = int(seen[-1]) if running is None else max(running, int(seen[-1]))
        part = pd.DataFrame({"_file": files, "_block": blocks, "source_file": pdf["source_file"].to_numpy(),
                             "_fm": fm, "series_id": pdf["series_id"].to_numpy(),
                             "n_null": pdf["is_null"].to_numpy(dtype=bool), "n_late": late})
        keys = ["_file", "_block", "source_file", "_fm", "series_id"]
        agg = part.groupby(keys, sort=False, dropna=False).agg(
            n_rows=("n_late", "size"), n_null=("n_null", "sum"), n_late=("n_late", "sum")).reset_index()
        yield agg[keys + ["n_rows", "n_null", "n_late"]]


def release_summary(obs: DataFrame) -> DataFrame:
    """Per source file and release: rows, series, null values, and rows that arrived late.

    A row is late when some row before it in table order has a newer ``file_modified``. Table order
    is (file, row within file). Each scan block computes its own running maximum in order, inside the
    scan stage, and leaves it already aggregated per (block, source file, release), so no row is
    shuffled for it; each block's carry-in (the newest release time of all earlier blocks) comes from
    a window over one small row per block, applied to those aggregates.
    """
    from tidemark.session import ensure_importable
    base = _table_order(obs).select(
        "_file", "_block", "_row", trim_spaces("source_file").alias("source_file"),
        F.unix_micros("file_modified").alias("_fm"), trim_spaces("series_id").alias("series_id"),
        F.col("value").isNull().alias("is_null"))
    ensure_importable()
    # Both aggregations below are satisfied by this one partitioning of the reduced rows, so Spark
    # reuses the exchange and the in-order pass over the table runs once.
    partial = base.mapInPandas(_late_within_blocks, _LATE_SCHEMA).repartition("source_file", "_fm")
    per_block = partial.groupBy("_file", "_block", "source_file", "_fm").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null"), F.sum("n_late").alias("n_late_in_block"))
    blocks = per_block.groupBy("_file", "_block").agg(F.max("_fm").alias("block_max"))
    carried = blocks.select("_file", "_block", F.max("block_max").over(
        Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    late = F.when(F.col("_fm") < F.col("carried"), F.col("n_rows")).otherwise(F.col("n_late_in_block"))
    counts = (per_block.join(carried, ["_file", "_block"])
                       .groupBy("source_file", F.timestamp_micros("_fm").alias("file_modified"))
                       .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_null").alias("n_null_values"),
                            F.sum(late).alias("n_late")))
    series = (partial.groupBy("source_file", F.timestamp_micros("_fm").alias("file_modified"))
                     .agg(F.countDistinct("series_id").alias("n_series")))
    return counts.join(series, ["source_file", "file_modified"]).select(
        "source_file", "file_modified", "n_rows", "n_series", "n_null_values", "n_late")


RELEASE_SUMMARY_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rid FROM observations),
m AS (SELECT *, max(file_modified) OVER (ORDER BY rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM t)
SELECT trim(source_file) AS source_file, file_modified, count(*) AS n_rows, count(DISTINCT trim(series_id)) AS n_series,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       count(*) FILTER (WHERE file_modified < before) AS n_late
FROM m GROUP BY 1, 2
"""


# --- catalog ---------------------------------------------------------------------------------------------

def orphan_series(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """Series with data rows but no catalog entry, with their row count and year span."""
    per = (obs.groupBy(trim_spaces("series_id").alias("series_id"))
              .agg(F.count("*").alias("n_rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    return per.join(_catalog(meta), "series_id", "left_anti")


ORPHAN_SERIES_SQL = """
SELECT trim(series_id) AS series_id, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year
FROM observations WHERE trim(series_id) NOT IN (SELECT trim(series_id) FROM series_meta) GROUP BY 1
"""


def series_coverage(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """Years covered by data next to the years the catalog declares for each series."""
    per = (obs.groupBy(trim_spaces("series_id").alias("series_id"))
              .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                   F.countDistinct("year").alias("n_years"), F.count("*").alias("n_rows")))
    cat = _catalog(meta, "begin_year", "end_year").withColumn("known", F.lit(True))
    j = per.join(cat, "series_id", "left")
    in_range = F.when(F.col("known").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce((F.col("first_year") >= F.col("begin_year"))
                   & (F.col("end_year").isNull() | (F.col("last_year") <= F.col("end_year"))), F.lit(False)))
    return j.select("series_id", "first_year", "last_year", "n_years", "n_rows", "begin_year", "end_year",
                    in_range.alias("in_range"))


SERIES_COVERAGE_SQL = """
WITH p AS (SELECT trim(series_id) AS series_id, min(year) AS first_year, max(year) AS last_year,
                  count(DISTINCT year) AS n_years, count(*) AS n_rows FROM observations GROUP BY 1)
SELECT p.*, m.begin_year, m.end_year,
       CASE WHEN m.series_id IS NULL THEN NULL
            ELSE coalesce(p.first_year >= m.begin_year AND (m.end_year IS NULL OR p.last_year <= m.end_year), false) END AS in_range
FROM p LEFT JOIN series_meta m ON trim(m.series_id) = p.series_id
"""


def _labels(codes: DataFrame, list_name: str, alias: str) -> DataFrame:
    return codes.filter(F.col("list_name") == list_name).select(F.col("code").alias(f"_{alias}"),
                                                                 F.col("code_text").alias(alias))


def decode_series_catalog(meta: DataFrame, codes: DataFrame) -> DataFrame:
    """The catalog with codes replaced by their labels and titles tidied.

    The lookup lists are tiny; the planner broadcasts each of the four label joins by size.
    """
    out = meta.select(trim_spaces("series_id").alias("series_id"), "dataset", "sector_code", "measure_code",
                      "duration_code", "seasonal", tidy_text("series_title").alias("title"))
    for list_name, code_col, alias in (("sector", "sector_code", "sector_text"),
                                       ("measure", "measure_code", "measure_text"),
                                       ("duration", "duration_code", "duration_text"),
                                       ("seasonal", "seasonal", "seasonal_text")):
        lab = _labels(codes, list_name, alias)
        out = out.join(lab, out[code_col] == lab[f"_{alias}"], "left").drop(f"_{alias}")
    return out.select("series_id", "dataset", "sector_text", "measure_text", "duration_text", "seasonal_text", "title")


DECODE_SERIES_CATALOG_SQL = """
SELECT trim(m.series_id) AS series_id, m.dataset, s.code_text AS sector_text, me.code_text AS measure_text,
       d.code_text AS duration_text, se.code_text AS seasonal_text,
       regexp_replace(regexp_replace(m.series_title, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
                      '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS title
FROM series_meta m
LEFT JOIN (SELECT * FROM code_lists WHERE list_name = 'sector') s ON s.code = m.sector_code
LEFT JOIN (SELECT * FROM code_lists WHERE list_name = 'measure') me ON me.code = m.measure_code
LEFT JOIN (SELECT * FROM code_lists WHERE list_name = 'duration') d ON d.code = m.duration_code
LEFT JOIN (SELECT * FROM code_lists WHERE list_name = 'seasonal') se ON se.code = m.seasonal
"""


def best_year_labeled(obs: DataFrame, meta: DataFrame, codes: DataFrame) -> DataFrame:
    """The best-year report with catalog title, sector and measure labels, for publication."""
    best = top_year(yearly_sums(obs))
    labels = decode_series_catalog(meta, codes).select("series_id", "title", "sector_text", "measure_text")
    return best.join(labels, "series_id", "left").select(
        "series_id", "year", "yearly_sum", "title", "sector_text", "measure_text")


BEST_YEAR_LABELED_SQL = f"""
WITH y AS (SELECT trim(series_id) AS series_id, year, CAST(sum(CAST(value AS DECIMAL(18,3))) AS DOUBLE) AS yearly_sum
           FROM observations GROUP BY 1, 2),
b AS (SELECT series_id, year, yearly_sum FROM
      (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY yearly_sum DESC NULLS LAST, year) AS rn FROM y) t WHERE rn = 1),
c AS ({DECODE_SERIES_CATALOG_SQL})
SELECT b.series_id, b.year, b.yearly_sum, c.title, c.sector_text, c.measure_text
FROM b LEFT JOIN c ON c.series_id = b.series_id
"""


def footnote_counts(obs: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows carrying each footnote code (rows without one count under null), with the code's label."""
    parts = F.array_distinct(F.filter(F.transform(F.split("footnote_codes", ","), lambda p: F.trim(p)),
                                      lambda p: p != ""))
    per_row = obs.select(F.explode_outer(parts).alias("code"))
    counts = per_row.groupBy("code").agg(F.count("*").alias("n_rows"))
    labels = codes.filter(F.col("list_name") == "footnote").select(F.col("code").alias("_code"),
                                                                    F.col("code_text").alias("label"))
    return counts.join(labels, counts["code"] == labels["_code"], "left").select("code", "label", "n_rows")


FOOTNOTE_COUNTS_SQL = """
WITH p AS (SELECT list_distinct(list_filter(list_transform(string_split(footnote_codes, ','), lambda x: trim(x)), lambda x: x <> '')) AS codes
           FROM observations),
e AS (SELECT unnest(CASE WHEN codes IS NULL OR len(codes) = 0 THEN [NULL] ELSE codes END) AS code FROM p)
SELECT e.code, c.code_text AS label, count(*) AS n_rows FROM e
LEFT JOIN (SELECT * FROM code_lists WHERE list_name = 'footnote') c ON c.code = e.code GROUP BY 1, 2
"""


def trim_strings_report(obs: DataFrame) -> DataFrame:
    """Every series row with its string columns trimmed of spaces; other columns untouched."""
    return trim_strings(obs.select(*OBS_COLUMNS))


TRIM_STRINGS_SQL = """
SELECT trim(series_id, ' ') AS series_id, year, trim(period, ' ') AS period, value,
       trim(footnote_codes, ' ') AS footnote_codes, trim(source_file, ' ') AS source_file, file_modified
FROM observations
"""


# --- monitoring --------------------------------------------------------------------------------------

def approx_distinct_series(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct series per data file (relative standard deviation ``rsd``)."""
    return (obs.groupBy(trim_spaces("source_file").alias("source_file"))
               .agg(F.approx_count_distinct(trim_spaces("series_id"), rsd).cast("double").alias("n_series_approx")))


def approx_value_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the non-null values of each dataset (rank error at most n/accuracy)."""
    dataset = F.substring_index(trim_spaces("source_file"), ".", 1).alias("dataset")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (obs.groupBy(dataset).agg(q.alias("q"))
               .select("dataset", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


# --- validation -------------------------------------------------------------------------------------------

def quarantine_observations(obs: DataFrame, meta: DataFrame, codes: DataFrame) -> DataFrame:
    """Every trimmed series row with the first reason it fails validation, or null when clean.

    Reasons in order: ``bad_period`` (not a code of the period list), ``null_value``, ``unknown_series``.
    """
    rows = trim_strings(obs.select(*OBS_COLUMNS))
    periods = codes.filter(F.col("list_name") == "period").select(F.col("code").alias("_period"),
                                                                  F.lit(True).alias("_good_period"))
    known = _catalog(meta).distinct().select(F.col("series_id").alias("_sid"), F.lit(True).alias("_known"))
    j = (rows.join(periods, rows["period"] == periods["_period"], "left")
             .join(known, rows["series_id"] == known["_sid"], "left"))
    reason = (F.when(F.col("_good_period").isNull(), "bad_period")
               .when(F.col("value").isNull(), "null_value")
               .when(F.col("_known").isNull(), "unknown_series"))
    return j.select(*OBS_COLUMNS, reason.alias("reason"))


QUARANTINE_OBSERVATIONS_SQL = """
WITH o AS (SELECT trim(series_id) AS series_id, year, trim(period) AS period, value,
                  trim(footnote_codes) AS footnote_codes, trim(source_file) AS source_file, file_modified FROM observations)
SELECT o.*, CASE WHEN o.period NOT IN (SELECT code FROM code_lists WHERE list_name = 'period') THEN 'bad_period'
                 WHEN o.value IS NULL THEN 'null_value'
                 WHEN o.series_id NOT IN (SELECT trim(series_id) FROM series_meta) THEN 'unknown_series' END AS reason
FROM o
"""


def write_quarantine(checked: DataFrame, root: str) -> tuple[str, str]:
    """Write clean rows and quarantined rows (with reason) as two tables in one pass.

    Rows are routed by a partitioned write, so the data is read and validated once and every row is
    written once; the clean table is ``<root>/table=clean`` and the quarantine ``<root>/table=quarantine``.
    Returns the two folders.
    """
    routed = checked.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    routed.write.mode("overwrite").partitionBy("table").parquet(root)
    return f"{root}/table=clean", f"{root}/table=quarantine"


# --- table-level entry points ---------------------------------------------------------------------------

def _obs(spark, d):
    return read_table(spark, d, OBSERVATIONS)


def _meta(spark, d):
    return read_table(spark, d, SERIES_META)


def _codes(spark, d):
    return read_table(spark, d, CODE_LISTS)


def year_over_year_change_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_over_year_change(_obs(spark, tables_dir))


def rolling_four_quarter_mean_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_four_quarter_mean(_obs(spark, tables_dir))


def top_series_by_growth_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_series_by_growth(_obs(spark, tables_dir), _meta(spark, tables_dir))


def series_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_trend(_obs(spark, tables_dir))


def value_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_outliers(_obs(spark, tables_dir))


def sector_yearly_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sector_yearly_summary(_obs(spark, tables_dir), _meta(spark, tables_dir))


def annual_vs_quarterly_check_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_vs_quarterly_check(_obs(spark, tables_dir))


def best_year_by_measure_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_year_by_measure(_obs(spark, tables_dir), _meta(spark, tables_dir))


def best_year_current_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_year_current(_obs(spark, tables_dir))


def series_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_gaps(_obs(spark, tables_dir))


def dedupe_observations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_observations(_obs(spark, tables_dir))


def observation_revisions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_revisions(_obs(spark, tables_dir))


def release_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_summary(_obs(spark, tables_dir))


def orphan_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_series(_obs(spark, tables_dir), _meta(spark, tables_dir))


def series_coverage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_coverage(_obs(spark, tables_dir), _meta(spark, tables_dir))


def decode_series_catalog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_series_catalog(_meta(spark, tables_dir), _codes(spark, tables_dir))


def best_year_labeled_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_year_labeled(_obs(spark, tables_dir), _meta(spark, tables_dir), _codes(spark, tables_dir))


def footnote_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return footnote_counts(_obs(spark, tables_dir), _codes(spark, tables_dir))


def trim_strings_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim_strings_report(_obs(spark, tables_dir))


def approx_distinct_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_series(_obs(spark, tables_dir))


def approx_value_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_value_quantiles(_obs(spark, tables_dir))


def quarantine_observations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, write the clean and quarantine tables to scratch, and return both read back."""
    from tidemark.session import scratch_dir
    root = scratch_dir(spark, "quarantine_observations")
    checked = quarantine_observations(_obs(spark, tables_dir), _meta(spark, tables_dir), _codes(spark, tables_dir))
    clean_path, quarantine_path = write_quarantine(checked, root)
    cols = OBS_COLUMNS + ["reason"]
    parts = []
    for path in (clean_path, quarantine_path):
        try:
            parts.append(spark.read.schema(checked.schema).parquet(path).select(cols))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    if not parts:
        return spark.createDataFrame([], checked.select(cols).schema)
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]
