"""Choose the documents most like a target collection: importance resampling on hashed word n-grams.

Words and word pairs fall into a fixed number of buckets. How much more frequent a bucket is in the target than in the
documents gives its gain; a document's weight is the mean gain of its n-grams, looked up in one array. Gumbel noise added
to the weights turns taking the highest scores into drawing without replacement. The draw is a distributed quickselect:
each turn counts the rows before, at and after a few random pivot keys, until the last key to draw is known. Only the
drawn rows are then sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.text import text_slices
from tidemark.session import ensure_importable

BUCKETS = 10_000
#: Pivot keys counted in one turn of the selection.
PIVOTS = 16
#: Words longer than this are hashed one at a time.
LONG_WORD = 64

#: Bytes of words: digits, letters (A-Z read as a-z) and all bytes of characters beyond ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def extend_crc(register: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 registers after reading one word each, all words side by side, byte by byte."""
    order = np.argsort(-lengths, kind="stable")
    longer = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))  # words with more than i bytes
    crc, at, out = register[order], starts[order], np.empty_like(register)
    alone = int(longer[LONG_WORD]) if len(longer) > LONG_WORD else 0
    for i in range(alone):
        word = data[at[i]:at[i] + lengths[order[i]]]
        crc[i] = zlib.crc32(word, int(crc[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    for i, n in enumerate(longer[:LONG_WORD].tolist()):
        if n <= alone:
            break
        part = crc[alone:n]
        crc[alone:n] = _CRC[(part ^ data[at[alone:n] + i]) & 0xFF] ^ (part >> np.uint32(8))
    out[order] = crc
    return out


def feature_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, of all pairs of neighbours, and the position of each text's first word and of its first pair."""
    data = _LOWER[data]
    inside = _IN_WORD[data]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    before[heads] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    after[heads[heads > 0] - 1] = False
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    first = np.searchsorted(starts, offsets)
    words = extend_crc(np.full(len(starts), 0xFFFFFFFF, np.uint32), data, starts, lengths)
    left = np.ones(len(starts), bool)  # words with a right neighbour in their text
    left[first[1:][first[1:] > first[:-1]] - 1] = False
    left = np.flatnonzero(left)
    space = _CRC[(words[left] ^ np.uint32(0x20)) & 0xFF] ^ (words[left] >> np.uint32(8))
    pairs = extend_crc(space, data, starts[left + 1], lengths[left + 1]) if len(left) else space
    return ~words % BUCKETS, ~pairs % BUCKETS, first, np.searchsorted(left, first)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            words, pairs, *_ = feature_buckets(data, offsets)
            counts += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs, minlength=BUCKETS)
    held = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(held), pa.array(counts[held])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all whole texts fall into each bucket. Each task counts for itself first; the driver receives
    one number per bucket."""
    ensure_importable()
    rows = (texts.select(F.col("text").cast("string")).mapInArrow(_count_batches, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, each count raised by one."""
    all_target, all_source = int(target.sum()), int(source.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for t, s in zip(target.tolist(), source.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Words, n-grams and weight of every document: doc_id, n_words, n_features, weight (mean gain, rounded down)."""
    ensure_importable()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column(1)):
                words, pairs, first_word, first_pair = feature_buckets(data, offsets)
                total = (np.diff(np.concatenate([[0], np.cumsum(gains[words])])[first_word])
                         + np.diff(np.concatenate([[0], np.cumsum(gains[pairs])])[first_pair]))
                n_words = np.diff(first_word)
                n = n_words + np.diff(first_pair)
                yield pa.record_batch([batch.column(0).slice(begin, end - begin), pa.array(n_words), pa.array(n),
                                       pa.array(total // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _before(score: int, doc_id: int) -> F.Column:
    """Whether a row comes before the key: a higher score, or the same one and a smaller id."""
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") < doc_id))


def last_drawn(rows: DataFrame, n: int) -> tuple[int, int] | None:
    """The key (score, doc_id) of the ``n``-th row by falling score, then rising doc_id; None if there are fewer.

    Distributed quickselect: pivot keys are drawn at random from the rows still in question, and exact counts of the
    rows before and at each pivot leave only those between two neighbouring pivots. The driver sees keys and counts.
    """
    left, turn = rows, 0
    while n > 0:
        pivots = [(r.score, r.doc_id) for r in left.select("score", "doc_id").orderBy(
            F.xxhash64("score", "doc_id", F.lit(turn)), "score", "doc_id").limit(PIVOTS).distinct().collect()]
        if not pivots:
            return None
        at = lambda p: (F.col("score") == p[0]) & (F.col("doc_id") == p[1])
        found = left.agg(*[F.count_if(test) for p in pivots for test in (_before(*p), at(p))]).first()
        counts = sorted(zip(found[::2], found[1::2], pivots))
        for before, same, pivot in counts:
            if before < n <= before + same:
                return pivot
        lower = [(before + same, pivot) for before, same, pivot in counts if before + same < n]
        upper = [pivot for before, _, pivot in counts if before >= n]
        if upper:
            left = left.where(_before(*upper[0]))
        if lower:
            passed, pivot = lower[-1]
            left = left.where(~_before(*pivot) & ~at(pivot))
            n -= passed
        turn += 1
    return None


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank (1, 2, 3...) by falling score, then rising doc_id, sorted in ranges side by side."""
    order = [F.col("score").desc(), F.col("doc_id")]
    # the id holds the number of the range in its upper bits and the place in it in the lower 33
    at = F.monotonically_increasing_id()
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", at), "ranked")
    ranges = placed.groupBy(F.shiftright("place", 33).alias("range")).agg(F.count("*").alias("n"))
    # one row for each range
    earlier = ranges.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("earlier"))
    return (placed.withColumn("range", F.shiftright("place", 33)).join(F.broadcast(earlier), "range")
            .withColumn("rank", F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("place", "range", "earlier"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text) of at least ``least_words`` words, the likelier the more they
    resemble the texts of ``target`` (text).

    Returns every document: doc_id, n_features, weight, score (weight and noise, in thousandths) and rank, from 1 for the
    highest score; null for documents not drawn. Words are runs of digits, letters and characters beyond ASCII, A-Z in
    lower case. A null or empty text has no features and weight 0. Of rows that repeat a doc_id and text each may be
    drawn. Rows without an id have no score and are never drawn. Other columns are ignored; an empty table gives an empty one.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("bigint") + 0.5) / F.lit(4294967296.0))))
    scored = stored(weigh(docs, gains).withColumn("score", F.col("weight") + noise), "scores")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    n = scored.where(able).count() * percent // 100
    last = last_drawn(scored.where(able), n)
    drawn = able & (_before(*last) | ((F.col("score") == last[0]) & (F.col("doc_id") == last[1]))) if last else F.lit(False)
    out = ["doc_id", "n_features", "weight", "score"]
    # rows that repeat the last key may be more than are left to draw
    winners = ranked(scored.where(drawn)).select(*out, F.when(F.col("rank") <= n, F.col("rank")).alias("rank"))
    return winners.unionByName(scored.where(~drawn).select(*out, F.lit(None).cast("bigint").alias("rank")))


def resample_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn towards the benchmark's texts."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
