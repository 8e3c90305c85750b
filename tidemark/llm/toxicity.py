"""Toxicity by a support vector machine on a subsequence string kernel.

The kernel of two strings counts the subsequences of four bytes that they share, each pair of neighbours in one at most
one byte apart further than it need be; every inserted byte lowers the weight by ``DECAY``. Insults therefore keep
most of their score when letters are spaced out, doubled or dotted, and stems keep it with other endings.

The machine is trained on words and short passages from labelled texts. Some of them are landmarks (Nyström): every other
string enters the machine as its kernel values with these. Since the kernel is linear in the subsequences, landmarks and
machine fold into one table of subsequence weights, and a text of any length is scored in one pass: the worst passage of
``WINDOW`` bytes decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fold, labelled_texts, sample_rows, stored
from tidemark.llm.text import text_slices
from tidemark.session import ensure_importable

BITS = 20
DECAY = 0.6
#: Penalty on large weights; lets what many texts share outweigh what a few hold by chance.
RIDGE = 1e-2
WINDOW = 12
#: Room at the end of a text for the last passage and its subsequences, none of which then reach the next text.
PADDING = " " * 20
#: Most labelled documents to learn from, and words and clean passages taken from them.
SAMPLE = 12_000
TOXIC_WORDS, CLEAN_WORDS, PASSAGES = 20_000, 4000, 3000
#: Strings that the others are compared with, two thirds of them toxic where there are so many.
LANDMARKS = 1000
#: Toxic texts that a word must occur in to count as an insult, whatever the number of labels.
LEAST_TEXTS = 2
#: Words most typical of toxic texts, which lead to their first passages.
TYPICAL_WORDS = 200

_GAPS = list(itertools.product((0, 1), repeat=3))


def subsequences(data: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For every pattern of gaps its weight and, from each byte on, the hashed subsequence; shorter by its span."""
    codes = data.astype(np.uint32)
    pairs = [(codes[:len(codes) - 1 - g] << np.uint32(8) | codes[1 + g:]) for g in (0, 1)]
    left = [p * np.uint32(0x9E3779B1) for p in pairs]
    right = [(p + np.uint32(7)) * np.uint32(0x85EBCA77) for p in pairs]
    for a, b, c in _GAPS:
        n = len(codes) - 3 - a - b - c
        if n > 0:
            yield DECAY ** (a + b + c), ((left[a][:n] ^ (right[c][2 + a + b:2 + a + b + n] >> np.uint32(3))) * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BITS)


def worst_passages(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest sum of subsequence weights over any ``WINDOW`` starts of each text, and where that passage begins.

    Every text ends with ``PADDING``."""
    value = np.zeros(len(data), np.float32)
    for weight, items in subsequences(data):
        value[:len(items)] += np.float32(weight) * weights[items]
    sums = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
    passage = np.full(len(data), -np.inf)
    passage[:len(data) - WINDOW + 1] = sums[WINDOW:] - sums[:-WINDOW]
    inside = np.ones(len(data), bool)  # passages that begin in the last bytes of a text would reach into the next
    inside[(offsets[1:, None] - np.arange(1, WINDOW)).ravel()] = False
    passage[~inside] = -np.inf
    best = np.maximum.reduceat(passage, offsets[:-1])
    hits = np.flatnonzero(passage == np.repeat(best, np.diff(offsets)))
    return best, hits[np.searchsorted(hits, offsets[:-1])]


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    slope: float
    shift: float

    def chance(self, passage: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * passage + self.shift, -35, 35)))


def _prepared(text: F.Column) -> F.Column:
    return F.concat(F.lit(" "), F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(PADDING))


def _passage_batches(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                best, at = worst_passages(weights, data, offsets)
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(best),
                                       pa.array([data[i:i + WINDOW + 4].tobytes().decode(errors="ignore") for i in at.tolist()], pa.string())], ["carried", "best", "passage"])
    return run


def _string_features(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences of each string as (string number, feature, weight)."""
    who, what, how = [], [], []
    for k, string in enumerate(strings):
        for weight, items in subsequences(np.frombuffer(string, np.uint8)):
            who.append(np.full(len(items), k))
            what.append(items.astype(np.int64))
            how.append(np.full(len(items), weight))
    return np.concatenate(who), np.concatenate(what), np.concatenate(how)


def kernel(strings: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel values of every string with every landmark."""
    of, feature, height = _string_features(landmarks)
    order = np.argsort(feature, kind="stable")
    of, feature, height = of[order], feature[order], height[order]
    values = []
    for k in range(0, len(strings), 500):
        part = strings[k:k + 500]
        who, what, how = _string_features(part)
        first = np.searchsorted(feature, what)
        n = np.searchsorted(feature, what, side="right") - first
        # one row for every landmark that has the string's subsequence too
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        values.append(np.bincount(np.repeat(who, n) * len(landmarks) + of[at], np.repeat(how, n) * height[at],
                                  len(part) * len(landmarks)).reshape(len(part), -1))
    return np.concatenate(values)


def choose_landmarks(labels: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Positions of the landmarks: the toxic strings that count most, and clean ones from the whole of their list."""
    toxic, clean = np.flatnonzero(labels > 0), np.flatnonzero(labels < 0)
    toxic = toxic[np.argsort(-counts[toxic], kind="stable")][:max(2 * most // 3, most - len(clean))]
    return np.concatenate([toxic, clean[np.unique(np.linspace(0, len(clean) - 1, most - len(toxic)).astype(int))]])


def train_machine(strings: list[bytes], labels: np.ndarray, counts: np.ndarray, most: int = LANDMARKS) -> np.ndarray:
    """Weights of all subsequences after fitting a squared-hinge machine on the strings' kernel values with landmarks.

    ``labels`` are 1 or -1; an example weighs as much as its count, and both labels count alike in total."""
    landmarks = [strings[i] for i in choose_landmarks(labels, counts, most)]
    # whitened by the landmarks' own kernel, so that products of inputs are kernel values again
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    whiten = vectors[:, values > 1e-6 * values.max()] / np.sqrt(values[values > 1e-6 * values.max()])
    inputs = kernel(strings, landmarks) @ whiten
    balance = counts * np.where(labels > 0, 0.5 / counts[labels > 0].sum(), 0.5 / counts[labels < 0].sum())
    fit = np.zeros(inputs.shape[1] + 1)  # the last one is the shift

    def decide(w: np.ndarray) -> np.ndarray:
        return inputs @ w[:-1] + w[-1]

    def gather(r: np.ndarray) -> np.ndarray:
        return np.append(r @ inputs, r.sum())

    for _ in range(30):  # Newton steps on the rows inside the margin, each solved by conjugate gradients
        share = balance * (labels * decide(fit) < 1)
        step = fit.copy()
        rest = gather(share * (labels - decide(step))) - RIDGE * step
        way, size = rest.copy(), rest @ rest
        enough = 1e-8 * size
        for _ in range(100):
            if size <= enough:
                break
            ahead = gather(share * decide(way)) + RIDGE * way
            length = size / (way @ ahead)
            step += length * way
            rest -= length * ahead
            size, before = rest @ rest, size
            way = rest + size / before * way
        done = np.abs(step - fit).max() < 1e-4
        fit = step
        if done:
            break
    of, feature, height = _string_features(landmarks)
    return np.bincount(feature, height * (whiten @ fit[:-1])[of], 1 << BITS).astype(np.float32)


def _fit_chance(best: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve over the worst passages."""
    centre, scale = best.mean(), best.std() + 1e-9
    x = np.stack([(best - centre) / scale, np.ones(len(best))], axis=1)
    share = np.full(len(best), 1.0 / len(best))
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -35, 35)))
        fit -= np.linalg.solve(x.T @ (x * (share * p * (1 - p))[:, None]) + 1e-4 * np.eye(2), x.T @ (share * (p - toxic)) + 1e-4 * fit)
    return float(fit[0] / scale), float(fit[1] - fit[0] * centre / scale)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows (doc_id, text, label of 0 or 1).

    At most ``SAMPLE`` whole texts are used, chosen by a hash of doc_id. A first fit sets the words most typical of toxic
    texts and those that occur in toxic texts alone against frequent and rare words of clean texts. It finds the worst
    passage of every text in the sample. The second fit learns from these passages, toxic and clean, so that ordinary
    words can be toxic together, and from the words of one side alone. The driver receives words and passages, never
    texts. Without both labels every text scores 0.
    """
    ensure_importable()
    chosen = stored(sample_rows(labelled.where("label in (0, 1)").select("doc_id", "label"), "doc_id", SAMPLE), "toxicity-labels").distinct()
    sample = stored(labelled.select("doc_id", "text", "label").join(F.broadcast(chosen), ["doc_id", "label"], "left_semi")
                    .select("doc_id", "label", F.lower("text").alias("text")), "toxicity-sample")
    # near copies mostly share the smallest hash of their long words and so count as one text
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}{2,24}"), F.lit(0)))
    texts = sample.select("doc_id", "label", words.alias("words")).withColumn("mark", F.coalesce(
        F.array_min(F.transform(F.filter("words", lambda w: F.length(w) >= 10), lambda w: F.xxhash64(w))), "doc_id"))
    counts = stored(texts.select("label", "mark", F.explode("words").alias("word")).distinct()
                    .groupBy("word").agg(F.sum("label").cast("bigint").alias("toxic"), F.count("*").alias("n")), "toxicity-words")
    sizes = {r.label: r.n for r in texts.groupBy("label").agg(F.count_distinct("mark").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, -35.0)
    # how far a word's share of toxic texts exceeds that of all texts, as the log-likelihood ratio of the two
    usual, share = F.lit(sizes[1] / (sizes[0] + sizes[1])), F.col("toxic") / F.col("n")
    excess = F.col("toxic") * F.log(share / usual) + F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    typical = {r.word: r.excess for r in counts.where(share > usual).select("word", excess.alias("excess"))
               .orderBy(F.desc("excess"), "word").limit(TYPICAL_WORDS).collect()}
    insults = {r.word: float(r.toxic) for r in counts.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= 0.95 * F.col("n")))
               .orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect()}
    clean = counts.where(F.col("toxic") <= 0.5 * F.col("n"))
    others = sorted({r.word for order in ([F.desc("n"), "word"], [F.xxhash64("word"), "word"])
                     for r in clean.orderBy(*order).limit(CLEAN_WORDS // 2).collect()})

    def fitted(toxic: list[tuple[str, float]], harmless: list[str]) -> tuple[np.ndarray, list]:
        strings = [*[t for t, _ in toxic], *harmless]
        weights = train_machine([t.encode() for t in strings], np.repeat([1.0, -1.0], [len(toxic), len(harmless)]),
                                np.array([n for _, n in toxic] + [1.0] * len(harmless)))
        found = sample.select("label", _prepared(F.col("text"))).mapInArrow(_passage_batches(weights), "carried int, best double, passage string")
        return weights, sorted(found.collect(), key=lambda r: (-r.best, r.passage))

    spaced = lambda some: [f" {w} " for w in some]
    first = typical | insults
    if not first or not others:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, -35.0)
    _, found = fitted([*zip(spaced(first), first.values())], spaced(w for w in others if w not in first) or [" "])
    weights, found = fitted([*zip(spaced(insults), insults.values()), *[(r.passage, 1.0) for r in found if r.carried == 1]],
                            spaced(others) + [r.passage for r in found if r.carried == 0][:PASSAGES])
    return ToxicityModel(weights, *_fit_chance(np.array([r.best for r in found]), np.array([r.carried for r in found], np.float64)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *extra: F.Column) -> DataFrame:
    """Score every whole text: doc_id, the ``extra`` columns, score (0 to 1), predicted (1 from 0.5 on) and passage, the
    worst ``WINDOW`` bytes or so in lower case.

    A null text counts as empty; an empty text has no insult and scores low. Other columns are ignored; every row,
    repeated or without an id, gets its own result, and an empty table gives an empty one.
    """
    ensure_importable()
    asked = docs.select(F.struct("doc_id", *extra).alias("carried"), _prepared(F.col("text")).alias("text"))
    schema = asked.select("carried").schema.add("best", "double").add("passage", "string")
    found = asked.mapInArrow(_passage_batches(model.weights), schema)
    score = 1 / (1 + F.exp(-(F.col("best") * model.slope + model.shift)))
    return (found.select("carried.*", score.alias("score"), "passage")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def learn_and_score(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Learn from ``labels`` (doc_id, toxic) outside fold 0 and score all documents: doc_id, held_out, score, predicted."""
    known = labels.where(fold("doc_id", folds) != 0).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    model = fit_toxicity(labelled_texts(docs, known, SAMPLE))
    return score_toxicity(docs, model, F.coalesce(fold("doc_id", folds) == 0, F.lit(False)).alias("held_out")).select(
        "doc_id", "held_out", "score", "predicted", "passage")


def toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of all documents."""
    return learn_and_score(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
