"""Builds small tables for the tests of the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function from (doc_id, text) pairs to a table with the columns of ``documents``."""
    def build(rows, partitions=3):
        full = [(i, t, "en", "src1", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(partitions)
    return build
