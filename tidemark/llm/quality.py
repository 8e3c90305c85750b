"""Text quality by logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

Words are runs of letters and digits, or runs of other marks; a text is the mean over its words and pairs of words, each
hashed to one of ``FEATURES`` weights. A pair that repeats its word is the same feature for all words. Its score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fold, labelled_texts, sample_rows, stored
from tidemark.llm.text import SPACES, byte_values, mix, run_hashes, text_slices
from tidemark.session import ensure_importable

FEATURES = 1 << 18
#: Most labelled documents to learn from, the parts they are learned in side by side, and passes over each part.
SAMPLE = 12_000
PARTS = 6
PASSES = 4
#: Learning rate, its smoothing, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
#: Scale of the mean, so that a text's inputs are near one.
SCALE = 20.0

_CLASSES = np.full(256, 2, np.uint8)
_CLASSES[SPACES] = 0
_CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_VALUES = byte_values(lower_ascii=False)
_REPEATED = mix(np.array([101, 102], np.uint64))


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every word and pair of words, and where each text's features begin (one more at the end)."""
    words, _, first = run_hashes(data, offsets, _CLASSES, _VALUES)
    pairs = mix(words + np.concatenate([words[1:], words[:1]]) * np.uint64(3))
    for apart in (2, 1):  # a word that comes again at once is one feature, whatever the word
        again = np.flatnonzero(words[apart:] == words[:-apart])
        pairs[again] = _REPEATED[apart - 1]
    last = first[1:][first[1:] > first[:-1]] - 1
    pairs[last] = words[last]  # the last word of a text has no successor and counts twice
    both = np.stack([words, pairs], axis=1).ravel() >> np.uint64(46)
    return both.astype(np.int64), first * 2


def dot_products(weights: np.ndarray, items: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean weight of each text's features times ``SCALE``; 0 for a text without words."""
    totals = np.concatenate([[0.0], np.cumsum(weights[items], dtype=np.float64)])
    return SCALE * (totals[starts[1:]] - totals[starts[:-1]]) / np.maximum(np.diff(starts), 1)


def follow_the_leader(texts: list[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Weights after FTRL-proximal updates, one text (features, inputs, label) at a time; index 0 is the bias' own."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weigh(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0.0, -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    share = max(1, sum(y for _, _, y in texts)) / max(1, len(texts))
    rng = np.random.default_rng(5)
    for _ in range(passes):
        for k in rng.permutation(len(texts)):
            items, inputs, label = texts[k]
            weights = weigh(items)
            chance = 1 / (1 + np.exp(-np.clip(weights @ inputs, -35, 35)))
            # both labels count alike in total, so that 0.5 parts them
            slope = (chance - label) * inputs * (0.5 / share if label else 0.5 / max(1 - share, 1e-9))
            z[items] += slope - (np.sqrt(n[items] + slope ** 2) - np.sqrt(n[items])) / ALPHA * weights
            n[items] += slope ** 2
    return weigh(np.arange(FEATURES + 1))


def _learn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = []
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for first, end, data, offsets in text_slices(batch.column(0)):
            items, starts = features(data, offsets)
            for i in range(end - first):
                own, counts = np.unique(items[starts[i]:starts[i + 1]], return_counts=True)
                texts.append((np.append(own, FEATURES), np.append(SCALE * counts / max(counts.sum(), 1), 1.0), labels[first + i]))
    if texts:
        yield pa.record_batch([pa.array([len(texts)]), pa.array([follow_the_leader(texts).astype(np.float32).tobytes()], pa.binary())], ["n", "weights"])


def fit_quality(labelled: DataFrame) -> np.ndarray:
    """Learn weights from rows (doc_id, text, label of 0 or 1); the last one is the bias.

    At most ``SAMPLE`` whole texts are used, chosen by a hash of doc_id. They are learned in ``PARTS`` parts side by
    side, whose weights are averaged. Rows without a label are left out; without any, every text scores 0.5.
    """
    ensure_importable()
    sample = stored(sample_rows(labelled.where("label in (0, 1)").select("doc_id", "label"), "doc_id", SAMPLE), "quality-labels").distinct()
    texts = labelled.select("doc_id", "text", "label").join(F.broadcast(sample), ["doc_id", "label"], "left_semi")
    parts = (texts.repartition(PARTS, F.xxhash64("doc_id")).select(F.coalesce("text", F.lit("")).alias("text"), "label")
             .mapInArrow(_learn_batches, "n bigint, weights binary").collect())
    total = sum(p.n for p in parts)
    return sum((np.frombuffer(p.weights, np.float32) * (p.n / total) for p in sorted(parts)), np.zeros(FEATURES + 1, np.float32)).astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, *extra: F.Column) -> DataFrame:
    """Score every whole text: doc_id, the ``extra`` columns, score (0 to 1) and predicted (1 from 0.5 on).

    A null text counts as empty, and an empty text gets the score of the bias. Other columns are ignored; every row,
    repeated or without an id, gets its own result, and an empty table gives an empty one.
    """
    ensure_importable()
    asked = docs.select(F.struct("doc_id", *extra).alias("carried"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                fit = dot_products(weights, *features(data, offsets)) + float(weights[-1])
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(1 / (1 + np.exp(-np.clip(fit, -35, 35))))], ["carried", "score"])

    found = asked.mapInArrow(run, asked.select("carried").schema.add("score", "double"))
    return found.select("carried.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def learn_and_score(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Learn from ``labels`` (doc_id, quality) outside the held-out fold and score all documents:
    doc_id, held_out, score, predicted."""
    known = labels.where(fold("doc_id", folds) != held_out).groupBy("doc_id").agg(F.max("quality").alias("label"))
    weights = fit_quality(labelled_texts(docs, known, SAMPLE))
    return score_quality(docs, weights, F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"))


def quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of all documents."""
    return learn_and_score(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
