"""Exact duplicates against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256. A batch of documents is grouped by digest, the groups are
anti-joined with the index (a sort-merge join in which the index is not shuffled), and the new digests are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, without
from tidemark.session import scratch_dir

BUCKETS = 64


def text_digest(text: str = "text") -> F.Column:
    """SHA-256 of the text in UTF-8, lowercase hex; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def deduplicate(docs: DataFrame, index_path: str, buckets: int = BUCKETS, batch_id: str | None = None) -> DataFrame:
    """Find the documents (doc_id, text) whose text this batch or the index already holds, and extend the index.

    Returns one row per document: doc_id, keep_id (doc_id of the row that stays), group_size (rows of the batch with
    this text, and those counted when the index first stored it), kept and text_sha256. Texts are equal when identical
    after no change; null counts as empty. A text that the index holds stays with its earlier document; of equal new
    texts the row with the largest doc_id stays, a null id only where there is no other, and one row of those that
    repeat the same id. Other columns are ignored; an empty table changes nothing. ``buckets`` must stay the same for
    an index once it exists. A batch that may have to run again needs a ``batch_id`` of its own: texts that an earlier
    run of the same batch has stored count as new again, so the rerun gives the same rows and stores nothing twice.
    """
    spark = docs.sparkSession
    name = f"digest_index_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (text_sha256 STRING, keep_id BIGINT, group_size BIGINT, batch_id STRING) USING parquet "
              f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{index_path}'")
    try:
        index, own = spark.table(name), None
        if batch_id is not None:
            same = F.col("batch_id").eqNullSafe(F.lit(batch_id))
            index, own = index.where(~same), index.where(same).select("text_sha256")
        index = index.drop("batch_id")
        rows = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_digest().alias("text_sha256")), "digests")
        order = F.coalesce("doc_id", F.lit(-2 ** 63))
        batch = stored(rows.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.max_by("row", order).alias("keep_row"),
                                                       F.count("*").alias("group_size"))
                       .repartition(buckets, "text_sha256"), "digest-groups").repartition(buckets, "text_sha256")
        fresh = stored(batch.join(index.hint("merge"), "text_sha256", "left_anti"), "fresh-digests")
        seen = stored(batch.join(index.withColumnsRenamed({"keep_id": "old_id", "group_size": "old_size"}).hint("merge"), "text_sha256")
                      .select("text_sha256", F.col("old_id").alias("keep_id"), F.lit(None).cast("bigint").alias("keep_row"),
                              (F.col("group_size") + F.col("old_size")).alias("group_size")), "seen-digests")
        added = fresh if own is None else fresh.join(own.hint("merge"), "text_sha256", "left_anti")
        added = added.select("text_sha256", "keep_id", "group_size", F.lit(batch_id).cast("string").alias("batch_id"))
        if own is not None:
            added = stored(added, "added-digests")  # the index cannot be read while it is written
        added.repartition(buckets, "text_sha256").write.insertInto(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # the catalog's entry only: the files stay where the caller put them
    verdicts = fresh.unionByName(seen)
    return rows.join(verdicts, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """``docs`` without the rows that ``deduplicate`` drops, columns unchanged; by default against a new index."""
    index_path = index_path or scratch_dir(docs.sparkSession, "digest-index")
    found = stored(deduplicate(docs, index_path), "exact-duplicates")
    return without(docs, found, doc_id=F.col("doc_id"), text_sha256=text_digest())


def exact_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents, against a new index in the shared scratch folder."""
    return deduplicate(spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_dir(spark, "digest-index"))


#: What ``exact_duplicates_from_tables`` returns, over the table ``documents``; repeated rows are not told apart.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
