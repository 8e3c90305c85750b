"""Periodic runs against a search over every period and position."""

import hashlib
import random
import re

import numpy as np
import pytest

from tidemark.llm import repetition


def all_runs(words):
    """Runs (start, length, period) by looking at every period, each with its smallest period only."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def texts():
    rng = random.Random(8)
    made = [None, "", " \n ", "a", "a " * 23, "a " * 24, "x\t" + "a b\n" * 13, "é ü " * 400, "word " * 3000]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choices(["a", "b", "c", "dd", "é", "the"][:rng.randrange(2, 7)], k=rng.choice([1, 2, 5, 9, 17, 40, 70, 130, 300]))
            words += part * rng.choice([1, 1, 2, 3, 4, 30 if len(part) < 10 else 3]) + part[:rng.randrange(0, len(part) + 1)]
        made.append(rng.choice([" ", "  ", "\n", " \t"]).join(words))
    made.append(" ".join(f"w{i % 700}" for i in range(2500)) + " end")  # a period of 700 words
    return made


def test_runs_and_collapsed_texts_match_a_full_search(documents):
    rows = list(enumerate(texts())) + [(3, "a " * 30), (3, "a " * 30), (None, "b " * 30)]
    got = repetition.periodic_runs(documents(rows).selectExpr("*", "1 as runs", "2 as start")).collect()
    assert len(got) == len(rows)
    by_id = dict(rows[:-3])
    for r in got:
        if r.doc_id in (None, 3):
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", by_id[r.doc_id] or "")
        want = all_runs(words)
        assert [tuple(x) for x in r.runs] == want, r.doc_id
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert sorted(r.collapsed for r in got if r.doc_id in (None, 3)) == ["a", "a", "a", "b"]


def test_summary_names_the_strongest_run(documents):
    texts = {1: "a b " * 12 + "z " + "c " * 24, 2: "no runs", 3: None, 4: "a b c " * 9 + "z " + "x y q " * 9}
    got = {r.doc_id: r for r in repetition.summarize_runs(documents(list(texts.items()))).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 25, 24, 1, 24000)
    assert got[1].runs_sha256 == hashlib.sha256(b"0,24,2\n25,24,1\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"a b z c").hexdigest()
    assert got[4].start == 0 and got[4].exponent_milli == 9000
    assert got[2].n_runs == 0 and got[2].start is None and got[2].exponent_milli is None
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert repetition.summarize_runs(documents([])).count() == 0


def test_long_texts_without_runs():
    words = np.random.default_rng(1).integers(0, 2 ** 63, 1000).astype(np.uint64)
    assert repetition.find_runs(words, np.array([0, 400, 400, 1000])).shape == (0, 3)


@pytest.mark.parametrize("size", [8, 64])
def test_transform_counts_differences_exactly(size):
    rng = np.random.default_rng(size)
    codes = rng.integers(0, 3, 40 * size).astype(float)
    codes[5 * size + 3:6 * size + 3] = codes[:size]
    starts = np.arange(0, 20 * size, size)
    squares = np.concatenate([[0.0], np.cumsum(codes * codes)])
    at, distance = repetition.occurrences(codes, squares, starts, 5 * size, size)
    want = [(s, d) for s in starts for d in range(5 * size, 6 * size) if (codes[s:s + size] == codes[s + d:s + d + size]).all()]
    assert list(zip(at, distance)) == want and (0, 5 * size + 3) in want
