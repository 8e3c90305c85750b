"""The three published reports and their close variants.

- best year of every series (largest exact yearly sum, earliest year on ties)
- population mean and sample standard deviation over a range of years
- one series and period enriched with the population of its year

Each report is a DataFrame function; ``*_from_tables`` reads the raw tables from a folder. The
``*_SQL`` constants state the same results in plain SQL over the raw tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clean import trim_strings
from tidemark.operators import population as pop
from tidemark.operators.series import QUARTERS, top_year, yearly_sums
from tidemark.sources.tables import API_SNAPSHOTS, OBSERVATIONS, read_table

#: Defaults of the joined report: the headline series and period, and the lookup's year range.
TARGET_SERIES = "QDS4100031001"
TARGET_PERIOD = "Q01"
LOOKUP_YEARS = (2013, 2018)
STATS_YEARS = (2013, 2018)

OBS_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "source_file", "file_modified"]


# --- yearly sums and best years -------------------------------------------------------------------

def yearly_sum(obs: DataFrame) -> DataFrame:
    """Exact sum of value per trimmed series and year, over every row of every period."""
    return yearly_sums(obs)


def best_year(obs: DataFrame, periods: list[str] | None = None, method: str = "aggregate") -> DataFrame:
    """Per series, the year of the largest exact yearly sum (earliest on ties) and that sum.

    ``method`` chooses how the top year is picked (see :func:`tidemark.operators.series.top_year`).
    """
    return top_year(yearly_sums(obs, periods), method=method)


def best_year_quarters(obs: DataFrame) -> DataFrame:
    """Best year counting only the quarterly periods Q01 to Q04."""
    return best_year(obs, QUARTERS)


def best_year_ties(obs: DataFrame) -> DataFrame:
    """Series whose largest yearly sum is reached in two or more years, one row per tied year.

    Both windows run over the reduced yearly sums (one row per series and year) and share one
    partitioning by series, so the plan has a single exchange after the aggregation.
    """
    per_series = Window.partitionBy("series_id")
    yearly = yearly_sums(obs).filter(F.col("yearly_sum").isNotNull())
    tied = (yearly.withColumn("top", F.max("yearly_sum").over(per_series))
                  .filter(F.col("yearly_sum") == F.col("top"))
                  .withColumn("tie_count", F.count("*").over(per_series).cast("int")))
    return tied.filter(F.col("tie_count") >= 2).select("series_id", "year", "yearly_sum", "tie_count")


def yearly_sum_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_sum(read_table(spark, tables_dir, OBSERVATIONS))


def best_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_year(read_table(spark, tables_dir, OBSERVATIONS))


def best_year_quarters_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_year_quarters(read_table(spark, tables_dir, OBSERVATIONS))


def best_year_ties_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_year_ties(read_table(spark, tables_dir, OBSERVATIONS))


YEARLY_SUM_SQL = """
SELECT trim(series_id) AS series_id, year,
       CAST(sum(CAST(value AS DECIMAL(18,3))) AS DOUBLE) AS yearly_sum
FROM observations GROUP BY 1, 2
"""

BEST_YEAR_SQL = f"""
SELECT series_id, year, yearly_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id
                               ORDER BY yearly_sum DESC NULLS LAST, year) AS rn
  FROM ({YEARLY_SUM_SQL}) y) r
WHERE rn = 1
"""

BEST_YEAR_QUARTERS_SQL = """
SELECT series_id, year, yearly_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id
                               ORDER BY yearly_sum DESC NULLS LAST, year) AS rn
  FROM (SELECT trim(series_id) AS series_id, year,
               CAST(sum(CAST(value AS DECIMAL(18,3))) AS DOUBLE) AS yearly_sum
        FROM observations WHERE trim(period) IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY 1, 2) y) r
WHERE rn = 1
"""

BEST_YEAR_TIES_SQL = f"""
WITH y AS ({YEARLY_SUM_SQL}),
t AS (SELECT y.*, max(yearly_sum) OVER (PARTITION BY series_id) AS top FROM y WHERE yearly_sum IS NOT NULL),
w AS (SELECT series_id, year, yearly_sum, CAST(count(*) OVER (PARTITION BY series_id) AS INT) AS tie_count
      FROM t WHERE yearly_sum = top)
SELECT * FROM w WHERE tie_count >= 2
"""


# --- population statistics --------------------------------------------------------------------------

def population_stats(lookup: DataFrame, years: tuple[int, int] = STATS_YEARS) -> DataFrame:
    """Mean and sample standard deviation of Population over ``years`` (inclusive); always one row."""
    lo, hi = years
    return (lookup.filter(F.col("Year").between(lo, hi))
                  .agg(F.avg("Population").alias("mean_population"),
                       F.stddev_samp("Population").alias("std_population")))


def population_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_stats(pop.nation_lookup(read_table(spark, tables_dir, API_SNAPSHOTS)))


# The newest nation snapshot whose body is one JSON object, and its records with typed years.
NATION_RECORDS_SQL = """
WITH v AS (
  SELECT * FROM api_snapshots
  WHERE http_status = 200 AND contains(endpoint, 'drilldowns=Year%2CNation')
    AND json_valid(body) AND json_type(body) = 'OBJECT'),
n AS (SELECT body FROM v ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1),
r AS (SELECT unnest(from_json(json_extract(body, '$.data'),
                              '[{"Year": "VARCHAR", "Population": "VARCHAR"}]')) AS rec FROM n)
SELECT TRY_CAST(rec.Year AS BIGINT) AS Year, TRY_CAST(rec.Population AS BIGINT) AS Population FROM r
"""

POPULATION_STATS_SQL = f"""
WITH lk AS ({NATION_RECORDS_SQL})
SELECT avg(Population) AS mean_population, stddev_samp(Population) AS std_population
FROM lk WHERE Year BETWEEN 2013 AND 2018
"""


# --- series joined to population ----------------------------------------------------------------------

def with_population(obs: DataFrame, lookup: DataFrame,
                    lookup_years: tuple[int, int] | None = LOOKUP_YEARS) -> DataFrame:
    """Left-join trimmed observation rows to the population of their year.

    Unmatched years get a null Population; a year with k records gives k rows. ``lookup_years`` limits
    the lookup to a year range; ``None`` lets any year of the lookup match. The lookup comes from one
    API response, so it is small; the planner broadcasts it once its size is known to be under the
    broadcast threshold and falls back to a shuffled join otherwise.
    """
    if lookup_years is not None:
        lookup = lookup.filter(F.col("Year").between(*lookup_years))
    rows = trim_strings(obs.select(*OBS_COLUMNS))
    return (rows.join(lookup, rows["year"] == lookup["Year"], "left")
                .select(*[rows[c] for c in OBS_COLUMNS], lookup["Population"]))


def series_rows(obs: DataFrame, series_id: str = TARGET_SERIES, period: str = TARGET_PERIOD) -> DataFrame:
    """Every row of one series and period, strings trimmed."""
    # A trimmed value equal to the target contains it, so the raw containment test is a safe,
    # pushable pre-filter that drops most rows before the trims run.
    pre = obs.filter(F.col("series_id").contains(series_id) & F.col("period").contains(period))
    return trim_strings(pre.select(*OBS_COLUMNS)).filter((F.col("series_id") == series_id) & (F.col("period") == period))


def series_with_population(obs: DataFrame, lookup: DataFrame, series_id: str = TARGET_SERIES,
                           period: str = TARGET_PERIOD,
                           lookup_years: tuple[int, int] | None = LOOKUP_YEARS) -> DataFrame:
    """Every row of one series and period (after trimming), with the population of its year."""
    return with_population(series_rows(obs, series_id, period), lookup, lookup_years)


def series_with_population_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup = pop.nation_lookup(read_table(spark, tables_dir, API_SNAPSHOTS))
    return series_with_population(read_table(spark, tables_dir, OBSERVATIONS), lookup)


def series_with_population_any_year_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup = pop.nation_lookup(read_table(spark, tables_dir, API_SNAPSHOTS))
    return series_with_population(read_table(spark, tables_dir, OBSERVATIONS), lookup, lookup_years=None)


def enrich_with_population_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookup = pop.nation_lookup(read_table(spark, tables_dir, API_SNAPSHOTS))
    return with_population(read_table(spark, tables_dir, OBSERVATIONS), lookup, lookup_years=None)


_TRIMMED_OBS_SQL = """
SELECT trim(series_id) AS series_id, year, trim(period) AS period, value,
       trim(footnote_codes) AS footnote_codes, trim(source_file) AS source_file, file_modified
FROM observations
"""

SERIES_WITH_POPULATION_SQL = f"""
WITH lk AS ({NATION_RECORDS_SQL}),
o AS (SELECT * FROM ({_TRIMMED_OBS_SQL}) t WHERE series_id = 'QDS4100031001' AND period = 'Q01')
SELECT o.*, lk.Population FROM o
LEFT JOIN (SELECT * FROM lk WHERE Year BETWEEN 2013 AND 2018) lk ON o.year = lk.Year
"""

SERIES_WITH_POPULATION_ANY_YEAR_SQL = f"""
WITH lk AS ({NATION_RECORDS_SQL}),
o AS (SELECT * FROM ({_TRIMMED_OBS_SQL}) t WHERE series_id = 'QDS4100031001' AND period = 'Q01')
SELECT o.*, lk.Population FROM o LEFT JOIN lk ON o.year = lk.Year
"""

ENRICH_WITH_POPULATION_SQL = f"""
WITH lk AS ({NATION_RECORDS_SQL}), o AS ({_TRIMMED_OBS_SQL})
SELECT o.*, lk.Population FROM o LEFT JOIN lk ON o.year = lk.Year
"""


# --- flattening and validating responses ----------------------------------------------------------------

def flatten_population(snapshots: DataFrame) -> DataFrame:
    """One row per record of every valid response, record fields as typed columns."""
    recs = pop.records(pop.valid_snapshots(snapshots))
    return recs.select("snapshot_id", "geo_id", "geography", "id_year", "Year", "Population", "geo_slug")


def validate_json(snapshots: DataFrame) -> DataFrame:
    """Per response: whether its body is exactly one JSON object, and if not, why."""
    return pop.with_body_check(snapshots.select("snapshot_id", "body")).select("snapshot_id", "valid", "reason")


def flatten_population_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_population(read_table(spark, tables_dir, API_SNAPSHOTS))


def validate_json_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_json(read_table(spark, tables_dir, API_SNAPSHOTS))


# --- the reports from saved files ------------------------------------------------------------------------

def population_lookup_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(Year, Population)`` records of saved API responses (one JSON document per file).

    Each file is one envelope; its ``data`` array is exploded on the executors.
    """
    from tidemark.functions.jsondoc import ENVELOPE_SCHEMA, typed_record_columns
    from tidemark.sources.files import read_json_document
    docs = read_json_document(spark, paths, schema=ENVELOPE_SCHEMA)
    return docs.select(F.explode("data").alias("r")).select(*typed_record_columns("r")).select("Year", "Population")


def series_rows_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Series rows of mirrored tab-separated data files, read together and matched by column name.

    Text loses outer spaces, and blank fields are null. A year that is no whole number and a value that is no decimal
    number are null too. Rows without a series or year are left out; repeated rows stay.
    """
    from tidemark.sources.files import decimal_number, read_by_name, whole_number
    rows = read_by_name(spark, paths)
    kinds = {"year": whole_number, "value": decimal_number}
    text = lambda c: F.nullif(F.trim(c), F.lit(""))
    return (rows.select(*[kinds.get(c, text)(F.col(f"`{c}`")).alias(c) for c in rows.columns])
                .where("series_id is not null and year is not null"))


def reports_from_files(spark: SparkSession, series_paths: str | list[str], population_paths: str | list[str],
                       series_id: str = TARGET_SERIES, period: str = TARGET_PERIOD) -> dict[str, DataFrame]:
    """The three published reports computed straight from mirrored series files and saved responses.

    Sums are exact to ten decimals, so neither the order of files nor that of their lines matters.
    """
    rows = series_rows_from_files(spark, series_paths)
    lookup = population_lookup_from_files(spark, population_paths)
    sums = rows.groupBy("series_id", "year").agg(F.sum(F.col("value").try_cast("decimal(28,10)")).cast("double").alias("yearly_sum"))
    joined = rows.filter((F.col("series_id") == series_id) & (F.col("period") == period))
    joined = (joined.join(lookup.filter(F.col("Year").between(*LOOKUP_YEARS)), joined["year"] == lookup["Year"], "left")
                    .select(*[joined[f"`{c}`"] for c in rows.columns], lookup["Population"]))
    return {"best_year": top_year(sums), "population_stats": population_stats(lookup),
            "series_with_population": joined}
