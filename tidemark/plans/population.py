"""Reports over the saved population API responses.

Every report reads only *valid* snapshots (status 200, body exactly one JSON object). Records are
exploded from the body on the executors; no response passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.jsondoc import envelope_records
from tidemark.operators import population as pop
from tidemark.sources.tables import API_SNAPSHOTS, read_table

STATS_YEARS = (2013, 2018)

_VALID_SQL = """
SELECT *, lower(regexp_extract(endpoint, 'drilldowns=Year%2C([A-Za-z]+)', 1)) AS drilldown FROM api_snapshots
WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

_RECORDS_SQL = f"""
WITH v AS ({_VALID_SQL}),
r AS (SELECT snapshot_id, endpoint, fetched_at, drilldown,
             unnest(from_json(json_extract(body, '$.data'),
               '[{{"Geo ID": "VARCHAR", "Geography": "VARCHAR", "Year": "VARCHAR", "Population": "VARCHAR"}}]')) AS rec
      FROM v)
SELECT snapshot_id, endpoint, fetched_at, drilldown, rec."Geo ID" AS geo_id, rec.Geography AS geography,
       TRY_CAST(rec.Year AS BIGINT) AS Year, TRY_CAST(rec.Population AS BIGINT) AS Population FROM r
"""

_NEWEST_PER_DRILLDOWN_SQL = f"""
WITH v AS ({_VALID_SQL}),
n AS (SELECT snapshot_id FROM (SELECT *, row_number() OVER (PARTITION BY drilldown ORDER BY fetched_at DESC, snapshot_id DESC) AS rn FROM v) t WHERE rn = 1)
SELECT * FROM ({_RECORDS_SQL}) r WHERE snapshot_id IN (SELECT snapshot_id FROM n)
"""


def _records_with_context(snapshots: DataFrame) -> DataFrame:
    valid = pop.valid_snapshots(snapshots).withColumn("drilldown", pop.drilldown())
    return pop.records(valid, keep=("snapshot_id", "endpoint", "fetched_at", "drilldown"))


def _newest_per_drilldown(snapshots: DataFrame) -> DataFrame:
    valid = pop.valid_snapshots(snapshots).withColumn("drilldown", pop.drilldown())
    newest = pop.newest_snapshot(valid, by=["drilldown"])
    return pop.records(newest, keep=("drilldown", "snapshot_id"))


def population_stats_by_geography(snapshots: DataFrame, years: tuple[int, int] = STATS_YEARS) -> DataFrame:
    """Mean and sample deviation of population per geography of the newest snapshot of each drill-down."""
    recs = _newest_per_drilldown(snapshots).filter(F.col("Year").between(*years))
    return recs.groupBy("drilldown", "geo_id").agg(
        F.avg("Population").alias("mean_population"), F.stddev_samp("Population").alias("std_population"),
        F.count("Population").alias("n_values"))


POPULATION_STATS_BY_GEOGRAPHY_SQL = f"""
SELECT drilldown, geo_id, avg(Population) AS mean_population, stddev_samp(Population) AS std_population,
       count(Population) AS n_values
FROM ({_NEWEST_PER_DRILLDOWN_SQL}) r WHERE Year BETWEEN 2013 AND 2018 GROUP BY 1, 2
"""


def population_growth(snapshots: DataFrame) -> DataFrame:
    """Year-on-year population change per geography, from the newest snapshot of each drill-down."""
    pairs = pop.pair_population(_newest_per_drilldown(snapshots), by=["drilldown"])
    w = Window.partitionBy("drilldown", "geo_id").orderBy("Year")
    lagged = pairs.select("drilldown", "geo_id", F.col("Year").alias("year"), "population",
                          F.lag("Year").over(w).alias("prev_year"), F.lag("population").over(w).alias("previous"))
    change = F.col("population") - F.col("previous")
    return (lagged.filter(F.col("prev_year") == F.col("year") - 1)
                  .select("drilldown", "geo_id", "year", "population", "previous", change.alias("change"),
                          F.when(F.col("previous") != 0, 100 * change / F.col("previous")).alias("pct_change")))


POPULATION_GROWTH_SQL = f"""
WITH p AS (SELECT drilldown, geo_id, Year AS year, max(Population) AS population
           FROM ({_NEWEST_PER_DRILLDOWN_SQL}) r WHERE Population IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.drilldown, a.geo_id, a.year, a.population, b.population AS previous, a.population - b.population AS change,
       CASE WHEN b.population <> 0 THEN 100.0 * (a.population - b.population) / b.population END AS pct_change
FROM p a JOIN p b ON a.drilldown = b.drilldown AND a.geo_id = b.geo_id AND a.year - 1 = b.year
"""


def population_revisions(snapshots: DataFrame) -> DataFrame:
    """Each later snapshot of an endpoint that reports a different population for a geography and year.

    The comparison is with the closest earlier snapshot that has a population for the same pair;
    windows are partitioned by (endpoint, geography, year), so each holds one value per snapshot.
    """
    recs = _records_with_context(snapshots)
    pairs = pop.pair_population(recs, by=["endpoint", "snapshot_id", "fetched_at"])
    w = Window.partitionBy("endpoint", "geo_id", "Year").orderBy("fetched_at", "snapshot_id")
    lagged = pairs.withColumn("old_population", F.lag("population").over(w))
    return (lagged.filter(F.col("old_population").isNotNull() & (F.col("old_population") != F.col("population")))
                  .select("endpoint", "geo_id", F.col("Year").alias("year"), "snapshot_id", "old_population",
                          F.col("population").alias("new_population")))


POPULATION_REVISIONS_SQL = f"""
WITH p AS (SELECT endpoint, snapshot_id, fetched_at, geo_id, Year, max(Population) AS population
           FROM ({_RECORDS_SQL}) r WHERE Population IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(population) OVER (PARTITION BY endpoint, geo_id, Year ORDER BY fetched_at, snapshot_id) AS old_population FROM p)
SELECT endpoint, geo_id, Year AS year, snapshot_id, old_population, population AS new_population FROM l
WHERE old_population IS NOT NULL AND old_population <> population
"""


def latest_population(snapshots: DataFrame) -> DataFrame:
    """Merged lookup: the newest known population of every geography and year across valid snapshots."""
    recs = _records_with_context(snapshots).filter(F.col("Population").isNotNull())
    pick = F.max(F.struct("fetched_at", "snapshot_id", "Population", "geography")).alias("p")
    return (recs.groupBy("geo_id", F.col("Year").alias("year")).agg(pick)
                .select("geo_id", "year", F.col("p.Population").alias("population"),
                        F.col("p.geography").alias("geography"), F.col("p.snapshot_id").alias("snapshot_id")))


LATEST_POPULATION_SQL = f"""
WITH r AS ({_RECORDS_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY geo_id, Year ORDER BY fetched_at DESC, snapshot_id DESC,
                                   Population DESC, geography DESC) AS rn
      FROM r WHERE Population IS NOT NULL)
SELECT geo_id, Year AS year, Population AS population, geography, snapshot_id FROM k WHERE rn = 1
"""


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Per valid snapshot: whether its records differ from the previous valid snapshot of its endpoint.

    Content is the sorted array of typed records (geo id, geography, year, population), built per row
    from the body, so record order and formatting do not matter and no group is collected. Each
    snapshot finds its predecessor through a window over light (endpoint, time, id) rows, and the two
    contents meet in an equi-join on snapshot id.
    """
    valid = pop.valid_snapshots(snapshots)
    content = F.array_sort(F.transform(envelope_records("body"), lambda r: F.struct(
        r.getField("Geo ID").alias("geo_id"), r.getField("Geography").alias("geography"),
        r.getField("Year").try_cast("bigint").alias("year"),
        r.getField("Population").try_cast("bigint").alias("population"))))
    contents = valid.select("snapshot_id", "endpoint", "fetched_at", content.alias("content"))
    order = Window.partitionBy("endpoint").orderBy("fetched_at", "snapshot_id")
    links = valid.select("snapshot_id", F.lag("snapshot_id").over(order).alias("prev_id"))
    prev = contents.select(F.col("snapshot_id").alias("prev_id"), F.col("content").alias("prev_content"))
    joined = contents.join(links, "snapshot_id").join(prev, "prev_id", "left")
    changed = F.col("prev_id").isNull() | ~F.coalesce(F.col("content"), F.array()).eqNullSafe(
        F.coalesce(F.col("prev_content"), F.array()))
    return joined.select("snapshot_id", "endpoint", changed.alias("changed"),
                         F.coalesce(F.size("content"), F.lit(0)).cast("int").alias("n_records"))


def _snapshots(spark, d):
    return read_table(spark, d, API_SNAPSHOTS)


def population_stats_by_geography_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_stats_by_geography(_snapshots(spark, tables_dir))


def population_growth_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_growth(_snapshots(spark, tables_dir))


def population_revisions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_revisions(_snapshots(spark, tables_dir))


def latest_population_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the merged lookup, replace the lookup table in the shared scratch area, return it read back."""
    from tidemark.session import scratch_dir
    from tidemark.sinks.tables import write_parquet
    path = scratch_dir(spark, "latest_population")
    write_parquet(latest_population(_snapshots(spark, tables_dir)), path)
    return spark.read.parquet(path)


def snapshot_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_changes(_snapshots(spark, tables_dir))


SNAPSHOT_CHANGES_SQL = f"""
WITH v AS ({_VALID_SQL}),
c AS (SELECT snapshot_id, endpoint, fetched_at,
             list_sort(list_transform(from_json(json_extract(body, '$.data'),
               '[{{"Geo ID": "VARCHAR", "Geography": "VARCHAR", "Year": "VARCHAR", "Population": "VARCHAR"}}]'),
               lambda r: {{'g': r."Geo ID", 'n': r.Geography, 'y': TRY_CAST(r.Year AS BIGINT),
                           'p': TRY_CAST(r.Population AS BIGINT)}})) AS content FROM v),
l AS (SELECT *, lag(content) OVER w AS prev, row_number() OVER w AS rn FROM c
      WINDOW w AS (PARTITION BY endpoint ORDER BY fetched_at, snapshot_id))
SELECT snapshot_id, endpoint, rn = 1 OR coalesce(content, []) IS DISTINCT FROM coalesce(prev, []) AS changed,
       CAST(coalesce(len(content), 0) AS INT) AS n_records
FROM l
"""
