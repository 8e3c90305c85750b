"""The command line runs a named report over a tables folder and writes it."""

from __future__ import annotations

import os
import tempfile

from tidemark.__main__ import available, main
from tidemark.plans import reports as R


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "best_year" in listed and "sync_plan" not in listed and set(listed) == set(available())


def test_runs_a_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "best_year")
    assert main(["best_year", "--tables", sf001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, R.best_year_from_tables(spark, sf001).collect()))
