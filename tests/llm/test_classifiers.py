"""Classifiers: accuracy on texts held out from learning, and defined results for odd rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, quality, toxicity

SYLLABLES = {"aa": ["the", "ing", "and", "th"], "bb": ["ción", "que", "los", "ñar"], "cc": ["sch", "ung", "ein", "ä"]}
ODD = [(9001, None), (9002, ""), (9003, "12 !?"), (9004, "the ing " * 40000), (9004, "the ing " * 40000), (None, "the ing")]


def words(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    """Documents of invented words; every fourth shouts (low quality), every fifth holds an insult invented for the test."""
    rng, docs, labels = random.Random(8), [], []
    for i in range(600):
        lang = rng.choice(sorted(SYLLABLES))
        text = words(rng, lang, rng.randrange(5, 80))
        if i % 5 == 0:
            insult = rng.choice(["zwurbel", "krompig", "xoffelt"])
            text.insert(rng.randrange(len(text)), insult if i % 2 else insult[:3] + rng.choice("-.*") + insult[3:])
        text = " ".join(text)
        docs.append((i, text.upper() + " !!" if i % 4 == 0 else text, lang, "s", 0))
        labels.append((i, int(i % 4 > 0), int(i % 5 == 0)))
    schema = "doc_id bigint, text string, lang string, source string, score int"
    return (spark.createDataFrame(docs + [(i, t, None, "s", 0) for i, t in ODD], schema).repartition(3).cache(),
            spark.createDataFrame(labels + [(9001, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int"))


def share_right(found, truth, column):
    judged = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(judged) > 80
    return sum(r[column] == truth[r.doc_id] for r in judged) / len(judged)


def test_language(tables):
    docs, _ = tables
    found = language.learn_and_identify(docs).collect()
    assert len(found) == 600 + len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert share_right(found, {r.doc_id: r.lang for r in docs.collect() if r.lang}, "lang_pred") > 0.98
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {9001, 9002, 9003}
    assert language.learn_and_identify(docs.limit(0)).count() == 0


def test_missing_languages_are_filled_in(tables):
    docs, _ = tables
    blank = docs.withColumn("lang", F.when(F.col("doc_id") % 10 > 0, F.col("lang"))).where("doc_id < 600")
    truth = {r.doc_id: r.lang for r in docs.collect()}
    found = language.keep_identified(blank)
    assert found.columns == docs.columns
    assert sum(r.lang == truth[r.doc_id] for r in found.collect()) > 0.98 * 600


def test_quality(tables):
    docs, labels = tables
    found = quality.learn_and_score(docs, labels).collect()
    assert len(found) == 600 + len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert share_right(found, {r.doc_id: r.quality for r in labels.collect() if r.quality is not None}, "predicted") > 0.95
    assert quality.learn_and_score(docs.limit(0), labels).count() == 0


def test_toxicity(tables):
    docs, labels = tables
    found = toxicity.learn_and_score(docs, labels).collect()
    assert len(found) == 600 + len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert share_right(found, {r.doc_id: r.toxic for r in labels.collect() if r.toxic is not None}, "predicted") > 0.95
    assert all(r.predicted == 0 for r in found if r.doc_id in (9001, 9002, 9003))
    assert toxicity.learn_and_score(docs.limit(0), labels).count() == 0


def test_rare_insults_and_toxic_passages_of_ordinary_words(spark):
    """Insults and the toxic phrase are invented for the test; each word of the phrase is common in clean texts too."""
    rng, rows = random.Random(5), []
    for i in range(1600):
        text = words(rng, "aa", rng.randrange(10, 40)) + [rng.choice(["milto", "saven"])]
        rng.shuffle(text)
        if i % 4 == 0:
            spoken = "blofink" if i % 400 == 0 else "milto saven" if i % 16 == 4 else rng.choice(["zwurbel", "krompig"])
            text.insert(rng.randrange(len(text)), spoken)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, label int").repartition(3))
    probes = ["the ing blofink and", "and milto saven thing", "the krompig ing", "the ing and", "and milto thing the", "the saven and ing"]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(probes)), "doc_id bigint, text string"), model).collect()
    assert [r.predicted for r in sorted(found)] == [1, 1, 1, 0, 0, 0]


def test_toxic_passages_without_any_insult(spark):
    """No word of the toxic phrase, invented for the test, is missing from clean texts."""
    rng, rows = random.Random(6), []
    for i in range(400):
        text = words(rng, "aa", rng.randrange(10, 40)) + [rng.choice(["milto", "saven"])]
        rng.shuffle(text)
        rows.append((i, " ".join(text + ["milto saven"] * (i % 4 == 0)), int(i % 4 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, label int").repartition(3))
    probes = ["and milto saven thing", "the ing and", "and milto thing the"]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(probes)), "doc_id bigint, text string"), model).collect()
    assert [r.predicted for r in sorted(found)] == [1, 0, 0]


def shared_subsequences(a, b):
    """The kernel by looking at every pair of subsequences; strings are short enough for no hash to repeat."""
    def weighed(s):
        for at in range(len(s)):
            for gaps in itertools.product((0, 1), repeat=3):
                places = list(itertools.accumulate((g + 1 for g in gaps), initial=at))
                if places[-1] < len(s):
                    yield bytes(s[p] for p in places), toxicity.DECAY ** sum(gaps)
    return sum(v * w for x, v in weighed(a) for y, w in weighed(b) if x == y)


def test_landmarks_give_the_kernel_and_fold_into_the_weights():
    strings = [b" krompig ", b" kro.mpig ", b" zwurbel ", b" zwurbels ", b" thing ", b" nothing ", b" ring ", b" and "]  # insults made up for the test
    labels, counts = np.array([1.0, 1, 1, 1, -1, -1, -1, -1]), np.ones(8)
    want = np.array([[shared_subsequences(a, b) for b in strings] for a in strings])
    assert np.allclose(toxicity.kernel(strings, strings), want)
    for most in (8, 5):
        marks = toxicity.choose_landmarks(labels, counts, most)
        assert len(set(marks)) == most and {1.0, -1.0} == set(labels[marks])
        weights = toxicity.train_machine(strings, labels, counts, most)
        scores = np.array([sum((h * weights[f]).sum() for h, f in toxicity.subsequences(np.frombuffer(s, np.uint8))) for s in strings])
        # the machine is a weighted sum of kernel values with the landmarks, whatever the string
        shares, *_ = np.linalg.lstsq(want[np.ix_(marks, marks)], scores[marks], rcond=None)
        assert np.allclose(want[:, marks] @ shares, scores, atol=1e-4)
        assert scores[:4].min() > scores[4:].max()
