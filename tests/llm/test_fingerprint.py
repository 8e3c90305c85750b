"""Fingerprints against votes counted one by one, and the radius search against all pairs."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import fingerprint, text


def encoded(texts):
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0] + [len(r) for r in raw])


def slowly(words):
    """Votes of every word pair on every bit."""
    hashes = [text.run_hashes(*encoded([w]), fingerprint._CLASSES, fingerprint._VALUES)[0][0] for w in words]
    terms = [(h * np.uint64(3) + g, len((v + w).encode())) for h, g, v, w in zip(hashes, hashes[1:], words, words[1:])]
    terms = terms or [(h * np.uint64(3), len(w.encode())) for h, w in zip(hashes, words)]
    votes = np.zeros(128, int)
    for term, weight in terms:
        pair = text.mix(np.array([term], np.uint64))
        both = [int(pair[0]), int(text.mix(pair + np.uint64(1))[0])]
        votes += [min(weight, 15) * (1 if both[k // 64] >> k % 64 & 1 else -1) for k in range(128)]
    return [sum(1 << k for k in range(64) if votes[half * 64 + k] > 0) for half in (0, 1)]


def test_fingerprints_follow_the_votes():
    rng = random.Random(2)
    texts = ["", "one", " two  three ", "Über naïve"] + [" ".join(rng.choices(["a", "bcd", "efghijk", "é", "lmnopqrstuvwxyz"], k=rng.randrange(60))) for _ in range(30)]
    with np.errstate(over="ignore"):
        assert fingerprint.simhash(*encoded(texts)).tolist() == [slowly(t.split()) for t in texts]
        long = ["wordlongenough" + str(k % 7) for k in range(9000)]  # more votes than one lane holds
        assert fingerprint.simhash(*encoded(["x", " ".join(long), "y z"]))[1].tolist() == slowly(long)


def test_likeness_tells_copies_from_other_texts(documents):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(5000)]
    own, other = rng.choices(words, k=300), rng.choices(words, k=300)
    rows = [(1, " ".join(own)), (2, " ".join(own).upper()), (3, " ".join(own[:150] + other[150:])), (4, " ".join(other)), (5, None), (6, ""), (7, " ".join(own))]
    table = documents(rows).select("doc_id", fingerprint.fingerprint(F.col("text")).alias("print"))
    first = table.where("doc_id = 1").select(F.col("print").alias("first"))
    got = {r.doc_id: r for r in table.crossJoin(first).select("doc_id", fingerprint.as_text(F.col("print")).alias("text"),
                                                            fingerprint.likeness(F.col("print"), F.col("first")).alias("like")).collect()}
    assert got[1].text == got[2].text == got[7].text and got[1].like == got[7].like == 1.0
    assert 0.25 < got[3].like < 0.75 and got[4].like < 0.3 and got[5].text == got[6].text == "0" * 32


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_search_finds_all_pairs_within_the_radius(spark, radius):
    rng = random.Random(radius)
    rows = []
    for _ in range(12):
        base = rng.getrandbits(128)
        for _ in range(12):
            value = base
            for bit in rng.sample(range(128), rng.randrange(0, 9)):
                value ^= 1 << bit
            rows.append((len(rows), value))
    rows += [(len(rows) + k, rows[5][1]) for k in range(6)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(i, (signed(v >> 64), signed(v & (1 << 64) - 1))) for i, v in rows] + [(999, None), (None, (1, 1))],
                                  f"doc_id bigint, print {fingerprint.PRINT}")
    got = {r.doc_id: r.n_near for r in fingerprint.count_near(table, F.col("doc_id") % 5 == 0, radius).collect()}
    assert len(got) == len(rows) + 2 and got[999] is None and got[None] is None
    for i, v in rows:
        assert got[i] == (sum((v ^ w).bit_count() <= radius for _, w in rows) - 1 if i % 5 == 0 else None)


def test_no_rows_and_too_wide_a_radius(documents):
    table = documents([]).select("doc_id", fingerprint.fingerprint(F.col("text")).alias("print"))
    assert fingerprint.count_near(table, F.lit(True)).count() == 0
    with pytest.raises(ValueError, match="radius"):
        fingerprint.near_fingerprints(table, table, 7)


def test_versions_are_compared_with_their_texts(spark):
    rows = [(0, "one two three four", "one two three", "ONE two three four"), (50, None, "", "x y"), (3, "ONE two three four", None, "q r s"), (None, "é", "é", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, edited string, following string").selectExpr("*", "1 as print", "2 as n_near")
    got = {r.doc_id: r for r in fingerprint.compare_versions(docs).collect()}
    assert got[0].n_chars == 18 and got[0].near_next == 1.0 and got[0].n_near == 1 and got[0].fingerprint == got[3].fingerprint
    assert got[0].edited_sha256 == hashlib.sha256(b"one two three").hexdigest()
    assert got[50].n_chars == 0 and got[50].near_edited == 1.0 and got[50].n_near == 0
    assert got[3].n_near is None and got[None].near_edited == 1.0 and got[None].n_near is None
