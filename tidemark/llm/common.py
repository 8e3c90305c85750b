"""Shared steps of the training-data operators: stored intermediates, row selection and linked groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared scratch folder and read it back.

    Cuts the lineage: what follows reads files that outlive any executor, and nothing upstream runs twice.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str, parts: int) -> F.Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``parts``; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id in ``links`` (a, b), as (id, component_id).

    Alternates two regroupings of the links: every id hands its larger, then its smaller neighbours to the
    smallest id next to it, until each group is a star around its smallest id. The number of passes grows with
    the logarithm of a chain's length. Joins are on ids, so an id with very many links is split by adaptive
    execution, and its minimum is aggregated before the shuffle. Rows with a null end are ignored.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v and a is not null and b is not null").distinct(), "links")
    before = None
    while True:
        # larger neighbours: both directions of each link, handed to the smallest neighbour
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        large = stored(large, "links")
        # smaller neighbours: each link points down, so the minimum over v is the smallest one
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        edges = stored(small.select("u", F.col("m").alias("v"))
                       .union(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
                       .distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        before = now


def without(docs: DataFrame, decided: DataFrame, **keys: F.Column) -> DataFrame:
    """The rows of ``docs`` that ``decided`` keeps, one row where kept rows share their keys; columns unchanged.

    ``decided`` has one row per row of ``docs``: a boolean ``kept`` and a column for each of ``keys``, which say how
    to compute the same key from ``docs``. Keys compare null-safely. Only the keys to drop and those that occur more
    than once are joined with the documents: they are the smaller part.
    """
    counts = decided.groupBy(*keys).agg(F.sum(F.col("kept").cast("bigint")).alias("n_kept"), F.count("*").alias("n"))
    counts = stored(counts.where("n_kept < n or n_kept > 1"), "keys")
    named = {f"__key_{k}": column for k, column in keys.items()}
    tagged = docs.withColumns(named)

    def joined(rows: DataFrame, some: DataFrame, how: str) -> DataFrame:
        on = [rows[f"__key_{k}"].eqNullSafe(some[k]) for k in keys]
        return rows.join(some, on, how)

    single = joined(tagged, counts, "left_anti")
    several = joined(tagged, counts.where("n_kept > 0"), "left_semi").dropDuplicates(list(named))
    return single.unionByName(several).drop(*named)


def sample_rows(rows: DataFrame, key: str, n: int, per: str | None = None) -> DataFrame:
    """``n`` rows chosen by the hash of ``key``, alike on every run; with ``per``, up to ``n`` for each of its values."""
    order = F.xxhash64(F.col(key), F.lit(17))
    if per is None:
        return rows.orderBy(order, key).limit(n)
    ranked = rows.withColumn("__rank", F.row_number().over(Window.partitionBy(per).orderBy(order, key)))
    return ranked.where(F.col("__rank") <= n).drop("__rank")


def labelled_texts(docs: DataFrame, labels: DataFrame, n: int) -> DataFrame:
    """Texts (doc_id, text, label) of ``n`` labelled documents, chosen by the hash of doc_id from ``labels`` (doc_id, label).

    Only ids and labels are shuffled; the chosen ones, ``n`` rows, are broadcast to the texts."""
    known = labels.where("label in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = stored(sample_rows(known, "doc_id", n), "labels")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
