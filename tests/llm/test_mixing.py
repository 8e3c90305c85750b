"""Mixing: margins are met, capacities hold, and odd rows have their defined result."""

import collections
import itertools

import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing


def corpus(spark, sizes):
    rows, i = [], 0
    for (source, lang), n in sizes.items():
        for _ in range(n):
            rows.append((i, "word " * 20 + ("a|b" if i % 5 == 0 else "plain"), lang, source, 1))
            i += 1
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, mix_tokens int").repartition(3)


def test_margins_meet_their_targets(spark):
    docs = corpus(spark, {("big", "en"): 3000, ("big", "de"): 500, ("small", "en"): 800, ("small", "de"): 700})
    got = mixing.mix(docs, share=0.3, targets={"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "de": 0.4}}).collect()
    assert len(got) == 5000
    wanted, kept = collections.Counter(), collections.Counter()
    for r in got:
        for value in (r.source, r.lang):
            wanted[value] += r.probability * r.n_tokens
            kept[value] += r.kept * r.n_tokens
    total = 0.3 * sum(r.n_tokens for r in got)
    for value, share in {"big": 0.5, "small": 0.5, "en": 0.6, "de": 0.4}.items():
        assert wanted[value] == pytest.approx(share * total, rel=0.01)
        assert kept[value] == pytest.approx(share * total, rel=0.12)


def test_a_cell_gives_no_more_than_it_has(spark):
    docs = corpus(spark, {("big", "en"): 1000, ("tiny", "en"): 10})
    got = mixing.mix(docs, share=0.5, targets={"source": {"big": 0.5, "tiny": 0.5}}).collect()
    assert all(r.probability <= 1 for r in got)
    assert all(r.kept for r in got if r.source == "tiny")


def plain_raking(cells, goals, sweeps=200):
    """Wanted tokens by textbook raking over a dictionary of cells, each held to its own tokens."""
    budget = sum(goals[0].values())
    wanted = {cell: n * budget / sum(cells.values()) for cell, n in cells.items()}
    for _ in range(sweeps):
        for k, goal in enumerate(goals):
            now = collections.Counter()
            for cell, n in wanted.items():
                now[cell[k]] += n
            wanted = {cell: min(n * goal[cell[k]] / now[cell[k]], cells[cell]) for cell, n in wanted.items()}
    return wanted


def test_fitted_cells_equal_plain_raking(spark):
    cells = {(s, l, t): 500 + 37 * i * i % 300 for i, (s, l, t) in enumerate(itertools.product("abcd", "xyz", "pq"))}
    total = sum(cells.values())
    targets = {"source": {"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}, "lang": {"x": 0.5, "y": 0.3, "z": 0.2}, "topic": {"p": 0.6, "q": 0.4}}
    goals = [{value: weight * total * 0.2 for value, weight in targets[name].items()} for name in mixing.MARGINS]
    table = spark.createDataFrame([(*cell, n) for cell, n in cells.items()], "mix_source string, mix_lang string, mix_topic string, mix_tokens bigint")
    got = {(r.mix_source, r.mix_lang, r.mix_topic): r.wanted for r in mixing.rake(table, share=0.2, targets=targets, tolerance=1e-5).collect()}
    assert got == pytest.approx(plain_raking(cells, goals), rel=1e-3)


def test_topics_by_their_terms(spark):
    texts = ["The court read the Copyright notice", "Ein FUSSBALL, ein Fußball!", "supermarket bankrupt", "bank and bank, doctor and patient", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", mixing.topic_of(F.col("text")).alias("topic"))
    assert [r.topic for r in rows.orderBy("i").collect()] == ["law", "sport", "other", "health", "other"]


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "s", 0), (None, "a b", "en", "s", 3),
                                  (4, "x " * 100000, "en", "s", 1), (4, "x " * 100000, "en", "s", 1)], schema)
    assert mixing.mix(docs).count() == 5
    kept = mixing.sample_to_weights(docs, share=1.0, temper=1.0)
    assert kept.columns == docs.columns and kept.count() == 5
    assert mixing.mix(docs.limit(0)).count() == 0


def test_targets_set_the_budget(spark):
    docs = corpus(spark, {("big", "en"): 3000, ("small", "en"): 500})
    got = mixing.mix(docs, share=None, temper=1.0, targets={"source": {"big": 0.75, "small": 0.25}}).collect()
    assert all(r.probability == pytest.approx(1.0 if r.source == "small" else 0.5, rel=0.01) for r in got)
