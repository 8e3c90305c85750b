"""Importance resampling against counting and sorting in plain Python."""

import collections
import hashlib
import math
import random
import re
import zlib

from tidemark.llm import resampling


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def expected(rows, target, percent, least_words):
    have = collections.Counter(b for _, t in rows for b in features(t)[1])
    want = collections.Counter(b for t in target for b in features(t)[1])
    s_all, t_all = sum(have.values()), sum(want.values())
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (s_all + 10000) / ((have[b] + 1) * (t_all + 10000))))
    out, able = {}, []
    for i, text in rows:
        words, own = features(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(own), weight, score, None]
        if len(words) >= least_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return out


def test_draw_matches_plain_python(spark, documents, monkeypatch):
    monkeypatch.setattr(resampling, "PIVOTS", 3)
    rng = random.Random(6)
    vocabulary = ["The", "cat", "über", "naïve", "x1", "2024", "mat", "the", "中文", "w" * 100, "v" * 70 + "é"]
    rows = [(i, rng.choice([" ", "-", ", ", "\n"]).join(rng.choices(vocabulary[rng.randrange(4):], k=rng.randrange(0, 60)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "?!"), (1003, "word " * 30), (1004, "word " * 30), (1005, "a" * 5000)]
    target = ["the cat the cat", "中文 mat", None, ""]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (25, 100, 0):
        got = resampling.resample(documents(rows).selectExpr("*", "1 as rank", "2 as score"), table, percent).collect()
        want = expected(rows, target, percent, 20)
        assert len(got) == len(rows)
        for r in got:
            assert [r.n_features, r.weight, r.score, r["rank"]] == want[r.doc_id], r.doc_id


def test_repeated_rows_missing_ids_and_empty_tables(documents):
    text = "one two three " * 10
    docs = documents([(1, text)] * 5 + [(None, text), (2, "short")])
    got = resampling.resample(docs, docs, percent=50).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2] and len(got) == 7
    assert all(r.score is None and r["rank"] is None for r in got if r.doc_id is None)
    assert resampling.resample(documents([]), documents([])).count() == 0


def test_selection_finds_every_place(spark):
    rng = random.Random(1)
    keys = [(rng.randrange(5), i // 2) for i in range(60)]
    rows = spark.createDataFrame(keys, "score bigint, doc_id bigint").coalesce(2)
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    for n in (1, 2, 31, 60):
        assert resampling.last_drawn(rows, n) == ordered[n - 1]
    assert resampling.last_drawn(rows, 61) is None and resampling.last_drawn(rows, 0) is None
