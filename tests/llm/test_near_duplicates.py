"""Near-duplicate groups against a comparison of every pair."""

import random
import re

import numpy as np
import pyarrow as pa

from tidemark.llm import minhash


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    root = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and root[i] < root[j] and 100 * len(a & b) >= 75 * len(a | b):
                    root[j] = root[i]
                    changed = True
    return root


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
    return " ".join(words)


def test_groups_match_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 8)
    rng = random.Random(4)
    vocabulary = [f"w{i}é" for i in range(500)]
    rows = []
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([30, 120, 400]))
        rows += [(len(rows), " ".join(words))]
        for _ in range(rng.choice([0, 2, 30])):
            rows.append((len(rows), edited(rng, words, rng.randrange(0, max(2, len(words) // 18)))))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one  TWO"), (905, "one two three"),
             (906, rows[0][1]), (906, rows[0][1]), (907, "É a b c d"), (908, "é a b c d"), (None, "one two")]
    got = minhash.near_duplicates(documents(rows).selectExpr("*", "1 as key", "2 as component_id")).collect()
    want = groups(rows)
    assert len(got) == len(rows)
    text = dict(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
            continue
        assert r.n_shingles == len(shingles(text[r.doc_id]))
        assert r.component_id == want[r.doc_id], r
        assert r.kept == (r.doc_id == r.component_id)


def test_one_document_of_each_group_stays(documents):
    docs = documents([(1, "a b c d e f"), (2, "A b c d e f"), (2, "A b c d e f"), (3, "other words"), (3, "other words"), (None, "x")])
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]


def test_empty_table(documents):
    assert minhash.near_duplicates(documents([])).count() == 0


def test_pairs_that_share_a_band_are_compared_whatever_their_sketches():
    sets = [np.arange(100, dtype=np.uint64), np.arange(10, 110, dtype=np.uint64)]  # similarity 90 / 110
    sketch = np.stack([np.zeros(minhash.SIZE, np.uint16), np.arange(minhash.SIZE, dtype=np.uint16) // minhash.BAND])
    block = pa.table({"doc_id": [1, 2], "group": [1, 2], "band": [0, 0], "block": [5, 5], "side": [2, 2],
                      "sketch": [s.tobytes() for s in sketch], "shingles": [s.tobytes() for s in sets]})
    assert [b.to_pylist() for b in minhash._compare_blocks(75)(iter(block.to_batches()))] == [[{"a": 1, "b": 2}]]
