"""Toxicity by weak supervision.

Voters are small rules that fire on a text or stay silent: words and word beginnings of a lexicon, and
patterns (several different hits, shouting). The lexicon starts with a few common
insults and grows with word beginnings that labelled toxic texts hold and clean ones do not.
A generative label model estimates by expectation maximisation how often each voter fires on
toxic and on clean texts, and how far voters repeat each other within a class, which lowers their
weight. Its posterior labels then train a linear classifier, which scores every whole text.

Learning reads at most ``SAMPLE`` labelled documents of each class, drawn by a hash of the id. An
absent or empty text has no votes and gets the score of a text without any. Without labelled documents
of both classes the lexicon votes with fixed weights.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.sources.store import materialize

SAMPLE = 6000
THRESHOLD = 0.7
# Common English insults that the lexicon starts with.
INSULTS = ("idiot", "moron", "scum", "stupid", "pathetic", "worthless", "disgusting", "loser", "trash", "clown")
BEGINNINGS = (4, 5, 6)
MOST_TERMS = 400
# Share of toxic documents among those with a term, classes weighed alike, for it to join the lexicon.
PRECISION = 0.99
PATTERNS = ("two hits", "three hits", "five hits", "shouting")
_WORD = re.compile(r"\w+")


def terms_of(text: str) -> set[str]:
    """The distinct words of ``text``, each as a whole (ending in ``$``) and by its beginnings."""
    words = set(_WORD.findall(text.lower()))
    return {w + "$" for w in words} | {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}


def votes(text: str, voters: dict[str, int]) -> set[int]:
    """Indexes of the voters that fire: lexicon terms first, then PATTERNS."""
    fired, hits = set(), 0
    for word in set(_WORD.findall(text.lower())):
        own = [voters[t] for t in (word + "$", word[:4], word[:5], word[:6]) if t in voters]
        hits += bool(own)
        fired.update(own)
    first = len(voters)
    fired.update(first + i for i, least in enumerate((2, 3, 5)) if hits >= least)
    if text.count("!") * 20 > len(text):
        fired.add(first + 3)
    return fired


@dataclass
class Classifier:
    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        logit = self.bias + sum(self.weights[i] for i in votes(text, self.voters))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def label_posteriors(fired: np.ndarray, start: np.ndarray, weight: np.ndarray, turns: int = 10) -> np.ndarray:
    """Probability that each row is toxic, from its votes (rows x voters), by expectation maximisation.

    ``start`` holds what the given labels say, a vote that is always heard; ``weight`` says
    how many documents a row stands for.
    """
    toxic = start.astype(float)
    given = np.log(start / (1 - start))
    for _ in range(turns):
        mass, clean = toxic * weight, (1 - toxic) * weight
        on_toxic = (mass @ fired + 0.1) / (mass.sum() + 0.2)
        on_clean = (clean @ fired + 0.1) / (clean.sum() + 0.2)
        # Voters that fire together within a class share one vote.
        rest = (fired - np.outer(toxic, on_toxic) - np.outer(1 - toxic, on_clean)) * np.sqrt(weight)[:, None]
        spread = np.sqrt((rest * rest).sum(0)) + 1e-9
        together = np.abs(rest.T @ rest / np.outer(spread, spread))
        share = 1 / np.maximum(1, np.where(together > 0.1, together, 0).sum(0))
        says = np.log(on_toxic / on_clean) * share
        silent = np.log((1 - on_toxic) / (1 - on_clean)) * share
        logit = given + fired @ says + (1 - fired) @ silent
        toxic = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return toxic


def fit_linear(fired: np.ndarray, target: np.ndarray, weight: np.ndarray, turns: int = 25) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on soft labels by Newton steps."""
    rows = np.hstack([fired, np.ones((len(fired), 1))])
    ridge = np.full(rows.shape[1], 0.1)
    ridge[-1] = 1e-3
    beta = np.zeros(rows.shape[1])
    for _ in range(turns):
        guess = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (guess - target)) + ridge * beta
        curve = (rows * (weight * np.maximum(guess * (1 - guess), 1e-6))[:, None]).T @ rows + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        beta -= step * min(1, 5 / (np.abs(step).max() + 1e-9))
    return beta[:-1], float(beta[-1])


def _mined_terms(sample: DataFrame, toxic: int, clean: int) -> list[str]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                terms = list(terms_of(text.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([label] * len(terms), pa.int32())], ["term", "toxic"])

    found = sample.select("toxic", "text").mapInArrow(run, "term string, toxic int").groupBy("term").agg(
        F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses")
    )
    share = F.col("hits") / toxic
    sure = share / (share + (F.col("misses") + 0.5) / clean) >= PRECISION
    best = found.where((F.col("hits") >= max(3, toxic // 200)) & sure).orderBy(F.desc("hits"), "term").limit(MOST_TERMS)
    return [r.term for r in best.collect()]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic") -> Classifier:
    """Fit on the documents that ``labels`` (id, label 0 or 1) marks. Repeated labels of an id count as toxic if one is."""
    marks = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(id_col).alias("id"))
    marks = marks.agg((F.max(label) > 0).cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in marks.groupBy("toxic").count().collect()}
    drawn = [marks.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for c in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # At most 2 * SAMPLE ids are broadcast.
    sample = materialize(texts.join(F.broadcast(drawn[0].union(drawn[1])), "id").select("toxic", "text"), "labelled-texts")
    there = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    seeds = [w + "$" for w in INSULTS]
    if not there.get(0) or not there.get(1):
        return Classifier({t: i for i, t in enumerate(seeds)}, np.array([2.0] * len(seeds) + [1.0, 1.0, 1.0, 0.0]), -4.0)
    terms = dict.fromkeys(seeds + _mined_terms(sample, there[1], there[0]))
    voters = {t: i for i, t in enumerate(terms)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = [sorted(votes(t.as_py(), voters)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fired, pa.list_(pa.int32()))], ["toxic", "fired"])

    # One short list per sampled document. Equal lists are counted, not repeated.
    rows = sample.mapInArrow(run, "toxic int, fired array<int>").groupBy("toxic", "fired").count().orderBy("toxic", "fired").collect()
    fired = np.zeros((len(rows), len(voters) + len(PATTERNS)))
    for i, r in enumerate(rows):
        fired[i, r.fired] = 1
    known = np.array([r.toxic for r in rows], float)
    weight = np.array([r["count"] * sizes[r.toxic] / there[r.toxic] for r in rows])
    posterior = label_posteriors(fired, np.where(known > 0, 0.95, 0.05), weight)
    return Classifier(voters, *fit_linear(fired, posterior, weight))


def toxicity(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``score`` and ``predicted``."""
    scored = docs.select(id_col, _score_column(model, F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _score_column(model: Classifier, text: Column) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return score(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below the threshold."""
    return docs.where(_score_column(model, F.col(text)) < THRESHOLD)
