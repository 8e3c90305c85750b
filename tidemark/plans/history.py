"""Series over time: every published value with the span in which it was current, and forecasts of the coming year.

Both reduce the rows by key first and then window what is left by key or series. The SQL states the same history over the
raw table, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.series import KEY, QUARTERS, current_values, with_clean_keys
from tidemark.sources.tables import OBSERVATIONS, read_table

FORECAST_YEAR = 2026
#: Share of the actual values that a forecast's range should hold.
CERTAINTY = 0.8
#: A series needs so many past forecasts to have a range of its own; others take the one of all series.
LEAST_ERRORS = 12


# --- what was known when ---------------------------------------------------------------------------------------

def observation_history(obs: DataFrame) -> DataFrame:
    """One row per key and span of successive releases with the same value.

    ``valid_from`` is the first release of the span, ``valid_to`` the one that replaced it; null while the value is still
    current. So the values known at a time T are those with valid_from <= T and valid_to after T or null. Of a release's
    rows the largest value counts, a null only where there is no other.
    """
    releases = with_clean_keys(obs).groupBy(*KEY, "file_modified").agg(F.max("value").alias("value"))
    in_time = Window.partitionBy(*KEY).orderBy("file_modified")
    changed = (F.row_number().over(in_time) == 1) | ~F.col("value").eqNullSafe(F.lag("value").over(in_time))
    spans = releases.withColumn("changed", changed).where("changed")
    return spans.select(*KEY, "value", F.col("file_modified").alias("valid_from"), F.lead("file_modified").over(in_time).alias("valid_to"))


OBSERVATION_HISTORY_SQL = """
WITH r AS (SELECT trim(series_id) AS series_id, year, trim(period) AS period, file_modified, max(value) AS value
           FROM observations GROUP BY ALL),
c AS (SELECT *, row_number() OVER w AS n, lag(value) OVER w AS before FROM r
      WINDOW w AS (PARTITION BY series_id, year, period ORDER BY file_modified))
SELECT series_id, year, period, value, file_modified AS valid_from,
       lead(file_modified) OVER (PARTITION BY series_id, year, period ORDER BY file_modified) AS valid_to
FROM c WHERE n = 1 OR value IS DISTINCT FROM before
"""


# --- forecasts -------------------------------------------------------------------------------------------------

def forecast_quarters(obs: DataFrame, year: int = FORECAST_YEAR, certainty: float = CERTAINTY) -> DataFrame:
    """Expected value of each quarter of ``year`` for every series with earlier quarterly values, and its likely range.

    Three forecasts compete in each series: the mean of its last year, the same quarter's last value, and the mean of that
    quarter's last three. Each is made for all past years too, from the years before them. The one that missed by least
    on average is used, and the spread of its misses gives the range that holds ``certainty`` of the values. Values of
    ``year`` and later play no part.
    """
    known = current_values(obs, QUARTERS).where((F.col("year") < year) & (F.abs("value") < float("inf")))
    years = known.groupBy("series_id", "year").agg(F.avg("value").alias("level"), *[
        F.max(F.when(F.col("period") == q, F.col("value"))).alias(q) for q in QUARTERS])
    asked = years.select("series_id").distinct().withColumn("year", F.lit(year))
    series = Window.partitionBy("series_id").orderBy("year")
    before, lately = series.rowsBetween(Window.unboundedPreceding, -1), series.rowsBetween(-3, -1)
    level = F.lag("level").over(series)
    quarter = lambda q: F.struct(F.lit(q).alias("period"), F.col(q).alias("actual"), F.array(
        level, F.coalesce(F.last(q, ignorenulls=True).over(before), level), F.coalesce(F.avg(q).over(lately), level)).alias("ways"))
    made = (years.unionByName(asked, allowMissingColumns=True).select("series_id", "year", F.array(*map(quarter, QUARTERS)).alias("quarters"))
            .select("series_id", "year", F.inline("quarters")).select("series_id", "year", "period", "actual", F.posexplode("ways").alias("way", "forecast")))

    ends = [(1 - certainty) / 2, (1 + certainty) / 2]
    misses = made.where("actual is not null and forecast is not null").withColumn("miss", F.col("actual") - F.col("forecast"))
    tried = misses.groupBy("series_id", "way").agg(F.avg(F.abs("miss")).alias("off"), F.count("*").alias("n"), F.percentile("miss", F.array(*map(F.lit, ends))).alias("own"))
    best = tried.groupBy("series_id").agg(F.min_by(F.struct("way", "n", "own"), F.struct("off", "way")).alias("best")).select("series_id", "best.*")
    # one row for all series: misses as shares of the forecast
    shares = misses.where("way = 0 and forecast <> 0").agg(F.percentile_approx(F.col("miss") / F.abs("forecast"), ends, 10000)).first()[0] or [0.0, 0.0]
    chosen = (made.where(F.col("year") == year).join(best.withColumnRenamed("way", "best_way"), "series_id", "left")
              .where(F.col("way") == F.coalesce("best_way", F.lit(0))))
    usual = F.array(*[F.abs("forecast") * F.lit(float(s)) for s in shares])
    spread = F.when(F.col("n") >= LEAST_ERRORS, F.col("own")).otherwise(usual)
    return chosen.select("series_id", "year", "period", "forecast", (F.col("forecast") + F.least(spread[0], F.lit(0.0))).alias("low"),
                         (F.col("forecast") + F.greatest(spread[1], F.lit(0.0))).alias("high"))


def observation_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_history(read_table(spark, tables_dir, OBSERVATIONS))


def forecast_quarters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_quarters(read_table(spark, tables_dir, OBSERVATIONS))
