"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's set holds its distinct five-word shingles. The sketch places every shingle into one of ``SIZE``
bins by a fresh hash per round until no bin is empty; the last ``SIZE`` rounds fill one bin each, so every
coordinate is filled after a bounded number of rounds, however small the set. The share of equal coordinates
estimates the similarity with the concentration of fully independent samples.

Documents that share a band of coordinates are compared on their full sets. Equal sets count once. Each bucket
first links its members to its smallest one; only buckets that still hold several groups go on to compare
members of different groups, in blocks of bounded size, so a large family of near copies costs about one
comparison per member instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as T
from tidemark.llm.common import connected_components, stored, without
from tidemark.session import ensure_importable

WORDS = 5
SIZE = 128
BAND = 4
#: Most rows on either side of one block of comparisons.
BLOCK = 1024

_CLASSES = T.word_classes()
_VALUES = T.byte_values(lower_ascii=True)
_WEIGHTS = T.mix(np.arange(11, 11 + WORDS, dtype=np.uint64)) | np.uint64(1)
_EMPTY = np.uint64(2 ** 64 - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words, _, first = T.run_hashes(data, offsets, _CLASSES, _VALUES)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    shingles = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        shingles += padded[k:k + len(words)] * _WEIGHTS[k]
    shingles = T.mix(shingles)
    sets = []
    for a, z in zip(first[:-1].tolist(), first[1:].tolist()):
        if z - a >= WORDS:
            own = np.sort(shingles[a:z - WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(T.mix((words[a:z] * _WEIGHTS[:z - a]).sum(keepdims=True, dtype=np.uint64)) if z > a else words[:0])
    return sets


def sketches(sets: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """One row of ``size`` coordinates for each set; rows of empty sets hold no value."""
    values = np.full(len(sets) * size, _EMPTY, np.uint64)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)) * size, [len(s) for s in sets])
    for turn in range(2 * size):
        if len(items) == 0:
            break
        hashed = T.mix(items ^ T.mix(np.array([turn + 1], np.uint64)))
        bins = (hashed % np.uint64(size)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(values, owner + bins, (hashed >> np.uint64(9)) | np.uint64(turn << 55))
        unfilled = (values.reshape(-1, size) == _EMPTY).any(1)[owner // size]
        items, owner = items[unfilled], owner[unfilled]
    return values.reshape(-1, size)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in T.text_slices(batch.column(1)):
            sets = shingle_sets(data, offsets)
            values = sketches(sets)
            keys = np.zeros((len(sets), SIZE // BAND), np.uint64)
            keys += np.arange(SIZE // BAND, dtype=np.uint64)
            for k in range(BAND):
                keys = T.mix(keys + values[:, k::BAND])
            marks = np.array([[s.sum(dtype=np.uint64), T.mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
            yield pa.record_batch([
                batch.column(0).slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(marks[:, 0].view(np.int64)), pa.array(marks[:, 1].view(np.int64)),
                T.as_lists(keys.view(np.int64)), T.as_binary(values.astype(np.uint16))],
                ["doc_id", "n_shingles", "mark1", "mark2", "keys", "sketch"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in T.text_slices(batch.column(1)):
            yield pa.record_batch([batch.column(0).slice(first, end - first),
                                   pa.array([s.tobytes() for s in shingle_sets(data, offsets)], pa.binary())],
                                  ["doc_id", "shingles"])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity, counted in whole shingles."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            linked = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                      for x, y in zip(left, right)]
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with equal ``key`` in sorted batches, a run that crosses batches joined up."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, z in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(a, z - a)
            if held and held[-1].column(batch.schema.get_field_index(key))[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _compare_blocks(percent: int):
    """Links between members of different groups in each block; a pair is compared in the first band it shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _whole_groups(batches, "block"):
            if block.num_rows < 2:
                continue
            ids, group, side, band = (block[c].to_numpy().copy() for c in ("doc_id", "group", "side", "band"))
            sketch = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint16).reshape(len(ids), SIZE)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["shingles"].combine_chunks()]
            # side 0 meets side 1; side 2 marks a block that is compared with itself
            rows = np.flatnonzero(side != 1)
            found = []
            for i in rows.tolist():
                others = np.flatnonzero((side == 1) & (group != group[i])) if side[i] == 0 else \
                    np.flatnonzero(group[i + 1:] != group[i]) + i + 1
                if len(others) == 0:
                    continue
                equal = sketch[others] == sketch[i]
                first = equal.reshape(len(others), SIZE // BAND, BAND).all(2).argmax(1)
                others = others[first == band[0]]
                for j in others.tolist():
                    if group[j] != group[i] and similar(sets[i], sets[j], percent):
                        found.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
            if found:
                a, b = zip(*found)
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _blocks(members: DataFrame) -> DataFrame:
    """Lay out bucket members (key, band, doc_id, group) as blocks to compare.

    Members of a bucket's most common group never meet each other: they form one side, all others the second.
    Both sides are cut into chunks of about ``BLOCK`` rows; the second side meets every chunk of both.
    """
    per_group = members.groupBy("key", "group").agg(F.count("*").alias("n"))
    sizes = (per_group.groupBy("key").agg(F.max_by("group", "n").alias("main"), F.max("n").alias("n_main"),
                                          F.sum("n").alias("n_all")).where("n_all > n_main"))
    chunks = lambda n: F.ceil(n / F.lit(float(BLOCK))).cast("int")
    rows = (members.join(sizes, "key")
            .withColumn("is_main", F.col("group") == F.col("main"))
            .withColumn("main_chunks", chunks(F.col("n_main")))
            .withColumn("rest_chunks", chunks(F.col("n_all") - F.col("n_main")))
            .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.when(F.col("is_main"), F.col("main_chunks"))
                                        .otherwise(F.col("rest_chunks"))).cast("int")))
    label = lambda kind, x, y: F.xxhash64("key", F.lit(kind), x, y)
    # each chunk of the main group meets each chunk of the rest
    with_main = F.when(F.col("is_main"), F.transform(F.sequence(F.lit(0), F.col("rest_chunks") - 1), lambda r: F.struct(
        label("main", F.col("chunk"), r).alias("block"), F.lit(1).alias("side")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("main_chunks") - 1), lambda m: F.struct(
            label("main", m, F.col("chunk")).alias("block"), F.lit(0).alias("side"))))
    # chunks of the rest meet each other and themselves
    with_rest = F.transform(F.sequence(F.lit(0), F.col("rest_chunks") - 1), lambda r: F.struct(
        label("rest", F.least(r, F.col("chunk")), F.greatest(r, F.col("chunk"))).alias("block"),
        F.when(r == F.col("chunk"), 2).when(r > F.col("chunk"), 0).otherwise(1).alias("side")))
    return rows.select("doc_id", "group", "band", F.explode(
        F.when(F.col("is_main"), with_main).otherwise(F.concat(with_main, with_rest))).alias("at")).select(
        "doc_id", "group", "band", "at.block", "at.side")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents (doc_id, text) linked by a shingle similarity of ``percent`` or more.

    Returns per row doc_id, n_shingles (size of its set), component_id (smallest doc_id reachable over links) and
    kept (doc_id = component_id). Words are runs of bytes other than space and tab to carriage return, A-Z in lower
    case. A text of one to four words is one shingle; a null, empty or blank text has none and links with nothing.
    Rows that repeat a doc_id are one document with the links of all its texts; rows with a null doc_id have a null
    component and are kept. Other columns are ignored. An empty table gives an empty result.
    """
    ensure_importable()
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stored(texts.mapInArrow(T.releasing(_sketch_batches), "doc_id bigint, n_shingles bigint, mark1 bigint, mark2 bigint, "
                                       "keys array<bigint>, sketch binary"), "sketches")
    usable = sketched.where("n_shingles > 0 and doc_id is not null")
    # documents with equal sets count as one, named by the smallest id
    marks = ["n_shingles", "mark1", "mark2"]
    classes = usable.groupBy(*marks).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    copies = (usable.select("doc_id", *marks).join(classes.where("n > 1"), marks)
              .select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")))
    firsts = usable.join(classes.select(*marks, F.col("first_id").alias("doc_id")), [*marks, "doc_id"], "left_semi")
    keys = firsts.select("doc_id", F.posexplode("keys").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    members = stored(keys.join(shared.select("key", "head"), "key"), "bands")

    involved = members.select("doc_id").distinct()
    sets = stored(texts.join(involved, "doc_id", "left_semi").mapInArrow(T.releasing(_set_batches), "doc_id bigint, shingles binary"), "shingles")
    stars = members.where("doc_id <> head").select("doc_id", "head").distinct()
    heads = sets.select(F.col("doc_id").alias("head"), F.col("shingles").alias("head_shingles"))
    verify, schema = T.releasing(_verify(percent)), "a bigint, b bigint"
    near = stored(stars.join(sets, "doc_id").join(heads, "head").select("doc_id", "head", "shingles", "head_shingles")
                  .mapInArrow(verify, schema), "links")

    groups = connected_components(near)
    labelled = members.select("key", "band", "doc_id").join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "key", "band", "doc_id", F.coalesce("component_id", "doc_id").alias("group"))
    blocks = (_blocks(labelled).join(sets, "doc_id")
              .join(firsts.select("doc_id", "sketch"), "doc_id"))
    rest = (blocks.repartition("block").sortWithinPartitions("block")
            .mapInArrow(T.releasing(_compare_blocks(percent)), schema))
    labels = connected_components(copies.union(near).union(rest))
    out = sketched.select("doc_id", "n_shingles").join(labels, F.col("doc_id") == F.col("id"), "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged.

    Of rows that repeat a doc_id one stays; rows with a null doc_id all stay.
    """
    found = stored(near_duplicates(docs, percent), "near-duplicates").where("doc_id is not null")
    return without(docs, found, doc_id=F.col("doc_id"))


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
