"""Language identification by string-kernel ridge regression.

A text is the set of byte n-grams of one to three bytes that occur in it, whatever their number. The kernel of two texts
is the cosine of these sets. Landmark texts (Nyström) turn a text into its kernel values with them, and one ridge
regression per language is fitted on those. Since the kernel is linear in the n-grams, landmarks and regressions fold
into one matrix of n-grams by languages: a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import fold, sample_rows
from tidemark.llm.text import release_memory, releasing, text_slices
from tidemark.session import ensure_importable

#: Hashed n-grams.
GRAMS = 1 << 15
#: Most texts to learn from in each language, and how many of them are landmarks.
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 60
#: Most landmarks of all languages together; with very many languages each has fewer.
MOST_LANDMARKS = 3000
#: Texts whose n-gram sets are laid out in full at a time while learning.
FITTED_AT_ONCE = 512
RIDGE = 1e-3
UNDETERMINED = "und"


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which n-grams occur in each text, one row of flags for each."""
    rows = len(offsets) - 1
    flags = np.zeros(rows * GRAMS, bool)
    at = np.repeat(np.arange(rows, dtype=np.int64) * GRAMS, np.diff(offsets))
    codes = data.astype(np.uint32)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))  # bytes up to the end of the text
    gram = np.zeros(len(data), np.uint32)
    for n in range(3):
        held = len(data) - n
        if held <= 0:
            break
        gram = gram[:held] * np.uint32(257) + codes[n:] + np.uint32(1)
        inside = left[:held] > n
        flags[at[:held][inside] + ((gram[inside] * np.uint32(0x9E3779B1)) >> np.uint32(17))] = True
    return flags.reshape(rows, GRAMS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, flags: np.ndarray) -> np.ndarray:
        """A share for each language, summing to one in each row."""
        size = np.sqrt(np.maximum(flags.sum(1, keepdims=True), 1))
        fit = (flags.astype(np.float32) @ self.weights) / size
        fit = np.exp(8 * (fit - fit.max(1, keepdims=True)))
        return fit / fit.sum(1, keepdims=True)


def _presence_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_slices(batch.column(1), most_rows=256):
            packed = np.packbits(presence(data, offsets), axis=1)
            yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array([r.tobytes() for r in packed], pa.binary())], ["lang", "grams"])


def _prepared(text: str) -> F.Column:
    return F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))


def _unit_rows(packed: np.ndarray) -> np.ndarray:
    """N-gram sets held as bits, as vectors of length one."""
    flags = np.unpackbits(packed, axis=1).astype(np.float32)
    return flags / np.sqrt(np.maximum(flags.sum(1, keepdims=True), 1))


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[i:i + FITTED_AT_ONCE] for i in range(0, len(rows), FITTED_AT_ONCE)]


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kernel values of every set of ``a`` with every set of ``b``, in parts of bounded size."""
    return np.vstack([np.hstack([left @ _unit_rows(part).T for part in _parts(b)]) for left in map(_unit_rows, _parts(a))])


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from rows (doc_id, text, lang). At most ``TEXTS_PER_LANGUAGE`` whole texts of each language are used,
    chosen by a hash of doc_id; the driver receives their n-gram sets, 4 KB each, not their texts, and lays out a bounded number of them at a time. Rows without a
    language, and texts without a letter, teach nothing; without any row every text is undetermined."""
    ensure_importable()
    taught = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = sample_rows(taught.select("doc_id", "lang"), "doc_id", TEXTS_PER_LANGUAGE, per="lang").select("doc_id", "lang").distinct()
    rows = (taught.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
            .select("lang", _prepared("text")).mapInArrow(releasing(_presence_batches), "lang string, grams binary").collect())
    rows.sort()
    languages = sorted({r.lang for r in rows})
    if not rows:
        return LanguageModel([UNDETERMINED], np.zeros((GRAMS, 1), np.float32))
    packed = np.frombuffer(b"".join(r.grams for r in rows), np.uint8).reshape(len(rows), -1)
    lang = np.searchsorted(languages, [r.lang for r in rows])
    each = max(1, min(LANDMARKS_PER_LANGUAGE, MOST_LANDMARKS // len(languages)))
    landmarks = packed[np.concatenate([np.flatnonzero(lang == k)[:each] for k in range(len(languages))])]
    # Nyström: kernel values with the landmarks, whitened by the landmarks' own kernel
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    squares, products = RIDGE * np.eye(len(landmarks)), np.zeros((len(landmarks), len(languages)))
    sizes = np.bincount(lang)
    for texts, own in zip(_parts(packed), _parts(lang)):
        inputs = _kernel(texts, landmarks) @ whiten
        balanced = inputs / sizes[own][:, None]
        squares += inputs.T @ balanced
        products += balanced.T @ np.where(own[:, None] == np.arange(len(languages)), 1.0, -1.0)
    shares = whiten @ np.linalg.solve(squares, products)
    weights = sum(_unit_rows(part).T @ own for part, own in zip(_parts(landmarks), _parts(shares)))
    return LanguageModel(languages, weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, *extra: F.Column) -> DataFrame:
    """Predict the language of every whole text: doc_id, the ``extra`` columns, lang_pred and score (0 to 1).

    A text that is null or has no letter is ``und`` with score 0. Other columns of ``docs`` are ignored; every row,
    repeated or without an id, gets its own result, and an empty table gives an empty one.
    """
    ensure_importable()
    asked = docs.select(F.struct("doc_id", *extra).alias("carried"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), _prepared("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.languages)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(2), most_rows=256):
                shares = model.scores(presence(data, offsets))
                yield pa.record_batch([batch.column(0).slice(first, end - first), batch.column(1).slice(first, end - first),
                                       names.take(pa.array(shares.argmax(1))), pa.array(shares.max(1).astype(np.float64))],
                                      ["carried", "letters", "lang_pred", "score"])

    schema = asked.select("carried", "letters").schema.add("lang_pred", "string").add("score", "double")
    found = asked.mapInArrow(releasing(run), schema)
    return found.select("carried.*", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def learn_and_identify(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Learn from the documents outside fold 0 and predict all: doc_id, held_out, lang_pred, score."""
    model = fit_languages(docs.where(fold("doc_id", folds) != 0))
    return identify_language(docs, model, F.coalesce(fold("doc_id", folds) == 0, F.lit(False)).alias("held_out"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text has no language (null, or no letter).

    The language is predicted for every row; those of all known languages stay. A null ``lang`` becomes the predicted
    one; all else is unchanged.
    """
    model = fit_languages(docs.where(fold("doc_id", 5) != 0))

    @F.arrow_udf("string")
    def predicted(texts: pa.Array) -> pa.Array:
        best = [model.scores(presence(data, offsets)).argmax(1) for _, _, data, offsets in text_slices(texts, most_rows=256)]
        release_memory()
        return pa.array(model.languages).take(pa.array(np.concatenate([np.zeros(0, np.int64), *best])))

    # only the texts go through Python; the other columns stay where they are
    lang = F.coalesce("lang", predicted(_prepared("text"))).alias("lang")
    return docs.where(F.col("text").rlike(r"\p{L}")).select(*[lang if c == "lang" else docs[f"`{c}`"] for c in docs.columns])


def languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents."""
    return learn_and_identify(spark.read.parquet(f"{tables_dir}/documents.parquet"))
