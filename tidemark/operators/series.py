"""Core operators over series rows: cleaning keys, current values, exact yearly sums and per-group argmax.

All of them are aggregations with a partial (map-side) step, so a hot series is reduced on every
input partition before the shuffle and no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.clean import trim_spaces

#: Valid period codes: four quarters and the annual value.
QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
PERIODS = QUARTERS + ["Q05"]
ANNUAL = "Q05"

#: Values carry at most this many decimals; sums are exact integers in units of 10**-SCALE.
VALUE_SCALE = 3

KEY = ["series_id", "year", "period"]


def with_clean_keys(obs: DataFrame) -> DataFrame:
    """Trim the padded key columns ``series_id`` and ``period``."""
    return (obs.withColumn("series_id", trim_spaces("series_id"))
               .withColumn("period", trim_spaces("period")))


def scaled_value(value: Column | str = "value", scale: int = VALUE_SCALE) -> Column:
    """The value as an exact integer count of 10**-scale units (null stays null)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.round(v * (10 ** scale)).cast("bigint")


def exact_sum(value: Column | str = "value", scale: int = VALUE_SCALE) -> Column:
    """Exact decimal sum of a value column, returned as double; null when every value is null.

    Summing integers makes the result independent of row order and partitioning; the single final
    division is correctly rounded, so it equals the exact decimal sum converted to double.
    """
    return (F.sum(scaled_value(value, scale)) / F.lit(10.0 ** scale)).cast("double")


def current_values(obs: DataFrame, periods: list[str] | None = None,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """The current row of every (series_id, year, period): the newest release wins.

    Keys are trimmed first. Among rows of the newest ``file_modified`` a non-null value is preferred, then
    the largest value; ``extra`` columns come from the chosen row. ``periods`` restricts the period codes.
    The choice does not depend on arrival order or repeated rows.

    Without ``extra`` columns this is two hash aggregations with primitive buffers: the largest value of
    each release (``max`` skips nulls, so a non-null value wins), then the value of the newest release.
    Few rows share a release, so the rows are dealt by their key once and both aggregations run there; a hot
    series is spread over its years and periods. With ``extra`` columns the row is chosen by a max over an
    ordered struct, which reduces rows on every input partition before the shuffle.
    """
    df = with_clean_keys(obs)
    if periods is not None:
        df = df.filter(F.col("period").isin(periods))
    if not extra:
        dealt = df.select(*KEY, "file_modified", "value").repartition(*KEY)
        release = dealt.groupBy(*KEY, "file_modified").agg(F.max("value").alias("value"))
        return release.groupBy(*KEY).agg(F.max_by("value", "file_modified").alias("value"),
                                          F.max("file_modified").alias("file_modified"))
    best = F.max(F.struct(
        F.col("file_modified"), F.col("value").isNotNull().alias("has_value"), F.col("value"),
        *[F.col(c) for c in extra])).alias("best")
    return (df.groupBy(*KEY).agg(best)
              .select(*KEY, "best.value", "best.file_modified", *[f"best.{c}" for c in extra]))


def yearly_sums(obs: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Exact sum of ``value`` per (trimmed series_id, year) over every row; ``periods`` filters trimmed codes."""
    df = obs.withColumn("series_id", trim_spaces("series_id"))
    if periods is not None:
        df = df.filter(trim_spaces("period").isin(periods))
    return df.groupBy("series_id", "year").agg(exact_sum("value").alias("yearly_sum"))


def top_year(yearly: DataFrame, keys: list[str] | None = None, value: str = "yearly_sum",
             year: str = "year", method: str = "aggregate") -> DataFrame:
    """Per group, the year with the largest value; ties go to the earliest year.

    A null value ranks below any number, so a group whose values are all null gets its earliest year
    and a null value. ``method="aggregate"`` takes a max over an ordered struct (partial aggregation on
    each partition before the shuffle); ``method="window"`` numbers the years of each group and keeps
    the first, which Spark plans with a group limit on both sides of the shuffle. Both give the same rows.
    """
    keys = keys or ["series_id"]
    if method == "window":
        order = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last(), F.col(year).asc())
        return (yearly.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") == 1)
                      .select(*keys, F.col(year).cast("int").alias(year), value))
    if method != "aggregate":
        raise ValueError(f"unknown method {method!r}")
    pick = F.max(F.struct(F.col(value).isNotNull().alias("has_value"), F.col(value).alias("v"),
                          (-F.col(year)).alias("neg_year"))).alias("pick")
    return (yearly.groupBy(*keys).agg(pick)
                  .select(*keys, (-F.col("pick.neg_year")).cast("int").alias(year),
                          F.col("pick.v").alias(value)))


def current_struct(df: DataFrame) -> Column:
    """The ordered struct that decides the current row: release time, has-value, value, then the
    footnotes and file as final tie-breakers."""
    return F.struct(F.col("file_modified"), F.col("value").isNotNull().alias("has_value"), F.col("value"),
                    F.col("footnote_codes"), F.col("source_file"))


def merge_current(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Merge two current-value tables (key, value, file_modified, footnote_codes, source_file).

    Returns the keys with ``o`` (the old row's struct, null for new keys) and ``m`` (the merged
    winner). The same ordering as :func:`current_values` decides, so merging is associative and
    idempotent: replaying a batch, or receiving an older release late, never changes a newer winner.
    """
    n = new.select(*KEY, current_struct(new).alias("n"))
    if old is None:
        return n.select(*KEY, F.lit(None).cast(n.schema["n"].dataType).alias("o"), F.col("n").alias("m"))
    o = old.select(*KEY, current_struct(old).alias("o"))
    j = o.join(n, KEY, "full")
    winner = (F.when(F.col("n").isNull(), F.col("o")).when(F.col("o").isNull(), F.col("n"))
               .otherwise(F.greatest(F.col("o"), F.col("n"))))
    return j.select(*KEY, "o", winner.alias("m"))


def unpack_current(merged: DataFrame, *keep: str) -> DataFrame:
    """The merged winners as a current-values table, with the columns ``keep``."""
    return merged.select(*keep, *KEY, "m.value", "m.footnote_codes", "m.source_file", "m.file_modified")
