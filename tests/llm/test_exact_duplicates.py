"""Exact duplicates: against grouping in Python, over several batches, and against SQL."""

import hashlib

from pyspark.sql import functions as F

from tidemark.llm import exact
from tidemark.session import scratch_dir


def test_batches_extend_the_index(spark, documents):
    path = scratch_dir(spark, "test-index")
    first = [(1, "a"), (5, "a"), (2, None), (3, ""), (4, "long " * 50000), (None, "b"), (6, "c"), (6, "c"), (7, "A")]
    got = exact.deduplicate(documents(first).withColumn("keep_id", F.lit(0)).withColumn("row", F.lit("x")), path, buckets=4).collect()
    assert len(got) == len(first)
    kept = [r.doc_id for r in got if r.kept]
    assert sorted((k or 0) for k in kept) == [0, 3, 4, 5, 6, 7]
    a = next(r for r in got if r.doc_id == 1)
    assert (a.keep_id, a.group_size, a.kept, a.text_sha256) == (5, 2, False, hashlib.sha256(b"a").hexdigest())
    again = {r.doc_id: r for r in exact.deduplicate(documents([(90, "a"), (91, "new"), (92, "new")]), path, buckets=4).collect()}
    assert (again[90].keep_id, again[90].group_size, again[90].kept) == (5, 3, False)
    assert (again[91].keep_id, again[91].kept, again[92].kept) == (92, False, True)
    third = exact.deduplicate(documents([(95, "new")]), path, buckets=4).first()
    assert (third.keep_id, third.group_size, third.kept) == (92, 3, False)
    assert exact.deduplicate(documents([]), path, buckets=4).count() == 0


def test_a_batch_can_run_again(spark, documents):
    path = scratch_dir(spark, "test-index")
    exact.deduplicate(documents([(1, "a")]), path, buckets=4, batch_id="monday")
    batch = documents([(2, "a"), (3, "b"), (4, "b")])
    runs = [sorted(map(tuple, exact.deduplicate(batch, path, buckets=4, batch_id="tuesday").collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    assert [r[3] for r in runs[1]] == [False, False, True]
    assert spark.read.parquet(path).count() == 2


def test_kept_rows_keep_their_columns(documents):
    docs = documents([(1, "a"), (2, "a"), (3, "b"), (3, "b"), (3, "c"), (None, None), (None, "d")])
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (0, "d"), (2, "a"), (3, "b"), (3, "c")]


def test_against_sql(spark, sf001, matches_sql):
    matches_sql(exact.exact_duplicates_from_tables(spark, sf001), exact.EXACT_DUPLICATES_SQL, sf001)
