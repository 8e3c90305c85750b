"""Series made comparable and ready to publish: seasonal adjustment, rebasing, revision sizes and the labelled table.

All start from current values, which every input partition reduces first, and window or aggregate them by series. The
``*_SQL`` constants state the same results over the raw tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clean import trim_spaces
from tidemark.operators import population as pop
from tidemark.operators.series import KEY, PERIODS, QUARTERS, current_values, with_clean_keys
from tidemark.plans.reports import NATION_RECORDS_SQL
from tidemark.plans.series import CURRENT_VALUES_SQL, decode_series_catalog
from tidemark.session import scratch_dir
from tidemark.sinks.tables import write_table
from tidemark.sources.tables import API_SNAPSHOTS, CODE_LISTS, OBSERVATIONS, SERIES_META, read_table

#: The year in which rebased series average 100, and the duration code of series that hold levels or indexes.
REFERENCE_YEAR = 2017
LEVELS = "1"


def _values(obs: DataFrame, meta: DataFrame, periods: list[str], listed: F.Column) -> DataFrame:
    """Current non-null values of the series that have a catalog row with ``listed``."""
    chosen = meta.where(listed).select(trim_spaces("series_id").alias("series_id"))
    return current_values(obs, periods).where("value is not null").select(*KEY, "value").join(chosen, "series_id", "left_semi")


# --- seasonal adjustment ---------------------------------------------------------------------------------------

def seasonally_adjust(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """Quarterly values of unadjusted series without their regular seasonal pattern.

    A quarter's trend is the centred mean over a year: two quarters to each side, the outer ones at half weight. How far
    a series' values lie from the trend on average, quarter by quarter, is its pattern, shifted to sum to zero. Series
    without a trend in each of the four quarters have no pattern and are left out.
    """
    quarters = _values(obs, meta, QUARTERS, F.col("seasonal") == "U").withColumn(
        "at", F.col("year") * 4 + F.substring("period", 3, 1).cast("int"))
    around = Window.partitionBy("series_id").orderBy("at").rangeBetween(-2, 2)
    ends = (F.first("value").over(around) + F.last("value").over(around)) / 2
    off = quarters.withColumn("off", F.when(F.count("value").over(around) == 5,
                                            F.col("value") - (F.sum("value").over(around) - ends) / 4))
    series = Window.partitionBy("series_id")
    raw = {q: F.avg(F.when(F.col("period") == q, F.col("off"))).over(series) for q in QUARTERS}
    known = off.withColumns({f"off_{q}": mean for q, mean in raw.items()}).dropna(subset=[f"off_{q}" for q in QUARTERS])
    own = F.coalesce(*[F.when(F.col("period") == q, F.col(f"off_{q}")) for q in QUARTERS])
    mean = sum((F.col(f"off_{q}") for q in QUARTERS), F.lit(0.0)) / 4
    return known.select(*KEY, "value", (F.col("value") - (own - mean)).alias("adjusted"))


SEASONALLY_ADJUST_SQL = f"""
WITH v AS (SELECT series_id, year, period, value, year * 4 + CAST(substr(period, 3, 1) AS INT) AS at FROM ({CURRENT_VALUES_SQL}) c
           WHERE value IS NOT NULL AND period IN ('Q01', 'Q02', 'Q03', 'Q04')
             AND series_id IN (SELECT trim(series_id) FROM series_meta WHERE seasonal = 'U')),
t AS (SELECT v.series_id, v.period, v.value - (a.value / 2 + b.value + v.value + c.value + d.value / 2) / 4 AS off FROM v
      JOIN v a ON a.series_id = v.series_id AND a.at = v.at - 2 JOIN v b ON b.series_id = v.series_id AND b.at = v.at - 1
      JOIN v c ON c.series_id = v.series_id AND c.at = v.at + 1 JOIN v d ON d.series_id = v.series_id AND d.at = v.at + 2),
r AS (SELECT series_id, period, avg(off) AS raw FROM t GROUP BY 1, 2),
f AS (SELECT series_id, period, raw - avg(raw) OVER s AS factor, count(*) OVER s AS n FROM r WINDOW s AS (PARTITION BY series_id))
SELECT v.series_id, v.year, v.period, v.value, v.value - f.factor AS adjusted
FROM v JOIN f ON f.series_id = v.series_id AND f.period = v.period WHERE f.n = 4
"""


# --- a common base ---------------------------------------------------------------------------------------------

def rebase_series(obs: DataFrame, meta: DataFrame, year: int = REFERENCE_YEAR) -> DataFrame:
    """Index and level series, scaled so that the four quarters of ``year`` average 100 in each of them.

    Series that lack one of these quarters are left out, and so are those whose quarters don't sum to more than zero;
    that is tested in exact decimals, where values that cancel out leave no rounding error behind.
    """
    values = _values(obs, meta, PERIODS, F.col("duration_code") == LEVELS)
    series = Window.partitionBy("series_id")
    base = F.when((F.col("year") == year) & F.col("period").isin(QUARTERS), F.col("value").cast("decimal(28,10)"))
    total = values.withColumn("n", F.count(base).over(series)).withColumn("total", F.sum(base).over(series))
    return total.where("n = 4 and total > 0").select(
        *KEY, "value", (400 * F.col("value") / F.col("total").cast("double")).alias("rebased"))


REBASE_SERIES_SQL = f"""
WITH v AS (SELECT series_id, year, period, value FROM ({CURRENT_VALUES_SQL}) c
           WHERE value IS NOT NULL AND period IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05')
             AND series_id IN (SELECT trim(series_id) FROM series_meta WHERE duration_code = '1')),
b AS (SELECT series_id, sum(CAST(value AS DECIMAL(28, 10))) AS total FROM v WHERE year = {REFERENCE_YEAR} AND period <> 'Q05'
      GROUP BY 1 HAVING count(*) = 4)
SELECT v.series_id, year, period, value, 100 * value / (CAST(total AS DOUBLE) / 4) AS rebased
FROM v JOIN b ON b.series_id = v.series_id WHERE total > 0
"""


# --- revisions ---------------------------------------------------------------------------------------------------

def revision_size_by_measure(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """Per measure, how far the newest release moved values from the first one published.

    Counts every series, year and period with two releases or more; series without a catalog row share a null measure.
    """
    rows = with_clean_keys(obs).where(F.col("period").isin(PERIODS) & F.col("value").isNotNull())
    # dealt by key once, so that both aggregations run there
    releases = rows.select(*KEY, "file_modified", "value").repartition(*KEY).groupBy(*KEY, "file_modified").agg(F.max("value").alias("value"))
    revised = releases.groupBy(*KEY).agg((F.max_by("value", "file_modified") - F.min_by("value", "file_modified")).alias("revision"),
                                         F.count("*").alias("n")).where("n >= 2")
    series = revised.groupBy("series_id").agg(F.count("*").alias("n"), F.count_if(F.col("revision") != 0).alias("changed"),
                                              F.sum("revision").alias("total"), F.sum(F.abs("revision")).alias("size"))
    measures = meta.groupBy(trim_spaces("series_id").alias("series_id")).agg(F.min_by("measure_code", meta["series_id"]).alias("measure_code"))
    return series.join(measures, "series_id", "left").groupBy("measure_code").agg(
        F.sum("n").alias("n_values"), F.sum("changed").alias("n_revised"),
        (F.sum("total") / F.sum("n")).alias("mean_revision"), (F.sum("size") / F.sum("n")).alias("mean_abs_revision"))


REVISION_SIZE_BY_MEASURE_SQL = """
WITH r AS (SELECT trim(series_id) AS series_id, year, trim(period) AS period, file_modified, max(value) AS value FROM observations
           WHERE value IS NOT NULL AND trim(period) IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05') GROUP BY ALL),
k AS (SELECT series_id, arg_max(value, file_modified) - arg_min(value, file_modified) AS revision
      FROM r GROUP BY series_id, year, period HAVING count(*) >= 2),
m AS (SELECT trim(series_id) AS series_id, arg_min(measure_code, series_meta.series_id) AS measure_code FROM series_meta GROUP BY 1)
SELECT measure_code, count(*) AS n_values, count(*) FILTER (WHERE revision <> 0) AS n_revised,
       avg(revision) AS mean_revision, avg(abs(revision)) AS mean_abs_revision
FROM k LEFT JOIN m ON m.series_id = k.series_id GROUP BY 1
"""


# --- the published table -------------------------------------------------------------------------------------------

def published_observations(obs: DataFrame, meta: DataFrame, codes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every current value of a listed period, with its labels, its series' title and the population of its year.

    No lookup adds or removes rows: of codes listed twice the smallest id counts, of catalog rows whose trimmed ids are
    equal the stored id that sorts first, and of a year's populations the largest.
    """
    codes = codes.groupBy("list_name", "code").agg(F.min_by("code_text", "code_id").alias("code_text"))
    first = F.min_by(F.struct(*[meta[c] for c in meta.columns]), meta["series_id"]).alias("row")
    catalog = decode_series_catalog(meta.groupBy(trim_spaces("series_id").alias("trimmed")).agg(first).select("row.*"), codes)
    periods = codes.where("list_name = 'period'").select(F.col("code").alias("period"), F.col("code_text").alias("period_text"))
    population = pop.nation_lookup(snapshots).groupBy(F.col("Year").alias("year")).agg(F.max("Population").alias("Population"))
    return (current_values(obs).where("value is not null").join(periods, "period")
            .join(catalog, "series_id", "left").join(population, "year", "left")
            .select(*KEY, "value", "period_text", "title", "sector_text", "measure_text", "seasonal_text", "Population"))


PUBLISHED_OBSERVATIONS_SQL = f"""
WITH l AS (SELECT list_name, code, arg_min(code_text, code_id) AS code_text FROM code_lists GROUP BY 1, 2),
m AS (SELECT * FROM series_meta QUALIFY row_number() OVER (PARTITION BY trim(series_id) ORDER BY series_id) = 1),
p AS (SELECT Year AS year, max(Population) AS Population FROM ({NATION_RECORDS_SQL}) n GROUP BY 1)
SELECT c.series_id, c.year, c.period, c.value, q.code_text AS period_text,
       regexp_replace(regexp_replace(m.series_title, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
                      '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS title,
       s.code_text AS sector_text, e.code_text AS measure_text, a.code_text AS seasonal_text, p.Population
FROM ({CURRENT_VALUES_SQL}) c
JOIN l q ON q.list_name = 'period' AND q.code = c.period
LEFT JOIN m ON trim(m.series_id) = c.series_id
LEFT JOIN l s ON s.list_name = 'sector' AND s.code = m.sector_code
LEFT JOIN l e ON e.list_name = 'measure' AND e.code = m.measure_code
LEFT JOIN l a ON a.list_name = 'seasonal' AND a.code = m.seasonal
LEFT JOIN p ON p.year = c.year
WHERE c.value IS NOT NULL
"""


# --- over the raw tables ---------------------------------------------------------------------------------------------

def seasonally_adjust_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonally_adjust(read_table(spark, tables_dir, OBSERVATIONS), read_table(spark, tables_dir, SERIES_META))


def rebase_series_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebase_series(read_table(spark, tables_dir, OBSERVATIONS), read_table(spark, tables_dir, SERIES_META))


def revision_size_by_measure_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_size_by_measure(read_table(spark, tables_dir, OBSERVATIONS), read_table(spark, tables_dir, SERIES_META))


def publish_observations(spark: SparkSession, tables_dir: str, table: str = "reports.observations") -> DataFrame:
    """Replace the published table with the current values, and return it as read back."""
    tables = [read_table(spark, tables_dir, name) for name in (OBSERVATIONS, SERIES_META, CODE_LISTS, API_SNAPSHOTS)]
    write_table(published_observations(*tables), table, path=scratch_dir(spark, "publish_observations"))
    return spark.table(table)
