"""Physical plans keep the properties the reports rely on at scale: pruned scans, pushed filters,
hash aggregation with a partial step, and no shuffle ahead of the in-order late-row pass."""

from __future__ import annotations

import re

from tidemark.operators.series import current_values
from tidemark.plans import reports as R
from tidemark.plans import series as S


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", text)


def test_best_year_reads_three_columns_and_hash_aggregates_sums(spark, sf01):
    text = plan(R.best_year_from_tables(spark, sf01))
    assert read_schemas(text) == ["struct<series_id:string,year:int,value:double>"]
    assert "partial_sum" in text and "HashAggregate" in text


def test_joined_series_pushes_containment_filter(spark, sf01):
    text = plan(R.series_with_population_from_tables(spark, sf01))
    assert "StringContains(series_id,QDS4100031001)" in text


def test_current_values_use_hash_aggregation(spark, sf01):
    obs = spark.read.parquet(f"{sf01}/observations.parquet")
    text = plan(current_values(obs))
    assert "SortAggregate" not in text
    assert "partial_max" in text and "partial_max_by" in text
    assert len(re.findall(r"\bExchange ", text)) == 1  # one shuffle serves both aggregations


def test_late_row_pass_runs_in_the_scan_stage(spark, sf01):
    obs = spark.read.parquet(f"{sf01}/observations.parquet")
    text = plan(S.release_summary(obs))
    # everything below the Python pass is the scan and its projections: no exchange, no sort
    below = text[text.index("MapInPandas"):]
    first_exchange = below.find("Exchange")
    scan = below.find("FileScan")
    assert scan != -1 and (first_exchange == -1 or scan < first_exchange)
    assert "Sort [" not in below[:scan]


def test_top_k_per_group_limits_before_the_shuffle(spark, sf01):
    text = plan(S.top_series_by_growth_from_tables(spark, sf01))
    assert text.count("WindowGroupLimit") == 2
    obs = spark.read.parquet(f"{sf01}/observations.parquet")
    assert plan(R.best_year(obs, method="window")).count("WindowGroupLimit") == 2
