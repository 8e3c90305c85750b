"""Mix sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. The tokens wanted of each cell are raked: scaled in turn until
their sums meet the target of every source, every language and every topic. A document is then kept with the
probability that its cell's wanted tokens have of the cell's tokens. Only the cells, not the documents, take part in
the fitting. They stay spread over Spark's tasks: each step sums one margin and joins the ratios back, so neither many
sources nor a language with nearly all cells ends up in one task. Everything is DataFrame operations.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored

MARGINS = ("source", "lang", "topic")
CELL = [f"mix_{name}" for name in MARGINS]
MOST_SWEEPS = 30
TOLERANCE = 1e-3

# Words that give away a subject, in English, German, French and Spanish.
TOPIC_TERMS = {
    "business": ["bank", "market", "invoice", "shares", "markt", "aktien", "rechnung", "banque", "entreprise", "mercado", "empresa"],
    "health": ["hospital", "patient", "doctor", "disease", "krankheit", "arzt", "maladie", "santé", "enfermedad", "salud"],
    "law": ["license", "licence", "copyright", "court", "gericht", "gesetz", "lizenz", "tribunal", "licencia", "derecho"],
    "science": ["theory", "experiment", "research", "physics", "forschung", "physik", "recherche", "physique", "ciencia", "teoría"],
    "sport": ["football", "match", "tournament", "fußball", "turnier", "spieler", "joueur", "équipe", "fútbol", "jugador"],
    "technology": ["software", "computer", "server", "password", "rechner", "passwort", "ordinateur", "logiciel", "ordenador", "contraseña"],
}


def topic_of(text: F.Column, terms: Mapping[str, Sequence[str]] = TOPIC_TERMS) -> F.Column:
    """The topic with the most different terms in ``text``, ties to the later name; 'other' if there is none.

    ``terms`` lists for each topic lower-case words; they count as whole words in any case. The text is searched once."""
    tails = defaultdict(set)
    for word in chain(*terms.values()):
        tails[word[0]].add(re.escape(word[1:]))
    # grouped by first letter, so that most words of a text are ruled out by one comparison
    any_term = "|".join(f"{re.escape(first)}(?:{'|'.join(sorted(rest))})" for first, rest in sorted(tails.items()))
    pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{any_term})(?![\p{{L}}\p{{N}}])"
    found = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(pattern), 0))
    counts = [F.struct(F.size(F.array_intersect(found, F.array(*map(F.lit, listed)))).alias("n"), F.lit(name).alias("name"))
              for name, listed in terms.items()]
    best = F.array_max(F.array(*counts))
    return F.when(best["n"] > 0, best["name"]).otherwise("other")


def token_count(text: F.Column) -> F.Column:
    """Words between white space."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("bigint")


def _facts(topic: F.Column | None) -> dict[str, F.Column]:
    text = F.coalesce(F.col("text"), F.lit(""))
    return {"mix_source": F.coalesce("source", F.lit("")), "mix_lang": F.coalesce("lang", F.lit("")),
            "mix_topic": F.coalesce(topic if topic is not None else topic_of(text), F.lit("")),
            "mix_tokens": token_count(text), "mix_draw": F.pmod(F.xxhash64("doc_id", text, F.lit(29)), F.lit(1 << 30)) / float(1 << 30)}


def _weight(name: str, temper: float, targets: dict[str, dict[str, float]]) -> F.Column:
    if name not in targets:
        return F.pow(F.col("held").cast("double"), F.lit(temper))
    given = [F.lit(x) for value, weight in targets[name].items() for x in (value, float(weight))]
    return F.coalesce(F.create_map(*given)[F.col(f"mix_{name}")], F.lit(0.0)) if given else F.lit(0.0)


def rake(cells: DataFrame, share: float | None = 0.5, temper: float = 0.7, targets: dict[str, dict[str, float]] | None = None,
         sweeps: int = MOST_SWEEPS, tolerance: float = TOLERANCE) -> DataFrame:
    """Wanted tokens and keeping probability of each cell (mix_source, mix_lang, mix_topic, mix_tokens).

    ``targets`` gives the weight of each value for 'source', 'lang' or 'topic'; values it leaves out get none. With a
    ``share``, the result is to hold that part of all tokens, and what has no target is weighted by its own tokens to the
    power ``temper``, which lifts small sources. Without one, it holds as many tokens as the targets allow before a value
    runs short, and what has no target is left as it is: with no targets at all, everything is kept.

    No cell can give more than it has: what it lacks is spread by later sweeps. Sweeps end when one moves less than
    ``tolerance`` of the wanted tokens, or after ``sweeps`` of them.
    """
    targets = targets or {}
    fitted_margins = [name for name in MARGINS if share is not None or name in targets]
    total = cells.agg(F.sum("mix_tokens")).first()[0] or 0
    budget = total * (1.0 if share is None else float(share))
    weights = {}
    for name in fitted_margins:
        held = cells.groupBy(f"mix_{name}").agg(F.sum("mix_tokens").alias("held")).withColumn("weight", _weight(name, temper, targets))
        whole, least = held.agg(F.sum("weight"), F.min(F.when(F.col("weight") > 0, F.col("held") / F.col("weight")))).first()
        weights[name] = held, whole or 0.0
        if share is None:
            budget = min(budget, (least or 0.0) * (whole or 0.0))
    fitted = cells.withColumn("wanted", F.col("mix_tokens") * F.lit(budget / total if total else 1.0))
    for name, (held, whole) in weights.items():
        goal = F.col("weight") * F.lit(budget / whole if whole else 0.0)
        fitted = fitted.join(held.select(f"mix_{name}", goal.alias(f"goal_{name}")), f"mix_{name}")
    for _ in range(sweeps if fitted_margins else 0):
        fitted = fitted.withColumn("before", F.col("wanted"))
        for name in fitted_margins:
            sums = fitted.groupBy(f"mix_{name}").agg(F.sum("wanted").alias("now"), F.max(f"goal_{name}").alias("goal"))
            ratios = sums.select(f"mix_{name}", F.coalesce(F.try_divide("goal", "now"), F.lit(0.0)).alias("ratio"))
            fitted = (fitted.join(ratios, f"mix_{name}")
                      .withColumn("wanted", F.least(F.col("wanted") * F.col("ratio"), F.col("mix_tokens").cast("double"))).drop("ratio"))
        fitted = stored(fitted, "mixing-sweep")
        moved = fitted.agg(F.sum(F.abs(F.col("wanted") - F.col("before")))).first()[0] or 0.0
        fitted = fitted.drop("before")
        if moved <= tolerance * budget:
            break
    return fitted.select(*CELL, "mix_tokens", "wanted", F.coalesce(F.try_divide("wanted", "mix_tokens"), F.lit(1.0)).alias("probability"))


def _cells(facts: DataFrame) -> DataFrame:
    return stored(facts.groupBy(*CELL).agg(F.sum("mix_tokens").alias("mix_tokens")), "mixing-cells")


def mix(docs: DataFrame, topic: F.Column | None = None, **fitting) -> DataFrame:
    """Decide which documents (doc_id, text, lang, source) to keep so that token weights meet their targets.

    Returns per row doc_id, source, lang, topic, n_tokens, probability and kept. A null source, language or text counts
    as an empty one; a document without words costs nothing and shares its cell's probability, or stays if its cell has
    no words at all. The draw depends on doc_id and text alone, so repeated rows share their fate and every run agrees.
    ``topic`` computes the topic from the columns of ``docs``; ``fitting`` goes to ``rake``.
    """
    facts = stored(docs.select("doc_id", *[c.alias(k) for k, c in _facts(topic).items()]), "mixing-facts")
    fitted = rake(_cells(facts), **fitting).drop("mix_tokens")
    return facts.join(fitted, CELL).select(
        "doc_id", F.col("mix_source").alias("source"), F.col("mix_lang").alias("lang"), F.col("mix_topic").alias("topic"),
        F.col("mix_tokens").alias("n_tokens"), "probability", (F.col("mix_draw") < F.col("probability")).alias("kept"))


def sample_to_weights(docs: DataFrame, topic: F.Column | None = None, **fitting) -> DataFrame:
    """The rows of ``docs`` that ``mix`` keeps, columns unchanged."""
    names = {name: f"__{name}" for name in (*CELL, "mix_tokens", "mix_draw")}
    facts = _facts(topic)
    fitted = rake(_cells(docs.select(*[column.alias(name) for name, column in facts.items()])), **fitting)
    fitted = fitted.select(*[F.col(name).alias(names[name]) for name in CELL], F.col("probability").alias("__mix_probability"))
    tagged = docs.withColumns({names[name]: column for name, column in facts.items() if name != "mix_tokens"})
    return (tagged.join(fitted, [names[name] for name in CELL]).where("__mix_draw < __mix_probability")
            .drop(*names.values(), "__mix_probability"))


def mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their keeping probabilities: half of the tokens, with small sources lifted."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
