"""Language identification word by word with a linear-chain conditional random field.

A word's features are its beginnings, endings, letter triples and itself, hashed
into one weight table; learned transitions say how often the language changes between neighbouring
words. Forward-backward gives each word's probability of each language, so a
text that switches languages is labelled in parts. A text's language is the
one with the largest share over all its words.

Texts are read whole; a long run of letters without spaces counts as several words. A chain runs over at most ``CHAIN`` words; a longer text is several
chains. Training takes about ``SAMPLE`` different texts of each language, drawn by a hash of the text, and
of these at most ``SAMPLE_CHAINS`` chains for each language. An absent text, or one without a letter, is ``und`` with score 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHAIN = 128
SAMPLE = 500
SAMPLE_CHAINS = 1000
TABLE = 1 << 17
UNKNOWN = "und"
# Signs such as fractions are no digits to a pattern, so what it finds is searched for letters once more.
_WORD = re.compile(r"[^\W\d_]+")
# Numbers in one batch of label scores while a model is fitted.
_BATCH = 1 << 22
_REMEMBERED = 200_000
_FEATURES = 16
# Letters of a word whose triples all have room among its features.
_LONGEST = _FEATURES - 5


def words_of(text: str) -> list[str]:
    """The words of ``text`` in lower case; longer runs of letters are cut into about equal pieces."""
    words = []
    runs = _WORD.findall(text)
    if not all(map(str.isalpha, runs)):
        runs = [w for run in runs for w in "".join(c if c.isalpha() else " " for c in run).split()]
    for word in runs:
        word = word.lower()
        pieces = -(-len(word) // _LONGEST)
        words += [word] if pieces == 1 else [word[len(word) * i // pieces : len(word) * (i + 1) // pieces] for i in range(pieces)]
    return words


def word_features(word: str) -> list[int]:
    """Rows of the weight table for a word: beginnings, endings, the word itself and its letter triples."""
    ends = f"<{word}>"
    names = [ends[:2], ends[:3], ends[:4], ends[-2:], ends[-3:], ends[-4:], "=" + word[:24]]
    names += [ends[i : i + 3] for i in range(1, min(len(word) - 1, _FEATURES - len(names) + 1))]
    return [zlib.crc32(n.encode()) % (TABLE - 1) + 1 for n in names[:_FEATURES]]


def _feature_table(words: list[str]) -> np.ndarray:
    table = np.zeros((len(words), _FEATURES), np.int32)
    for i, word in enumerate(words):
        own = word_features(word)
        table[i, : len(own)] = own
    return table


def forward_backward(scores: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Label probabilities of every word. scores: chains x words x labels, above zero; step: labels x labels."""
    forward, backward = _passes(scores, lengths, step)
    both = forward * backward
    return both / both.sum(2, keepdims=True)


def expected_steps(scores: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities as above, and how often each label is expected to follow each other one."""
    forward, backward = _passes(scores, lengths, step)
    total = np.zeros_like(step)
    for t in range(scores.shape[1] - 1):
        after = scores[:, t + 1] * backward[:, t + 1]
        share = (t + 1 < lengths) / ((forward[:, t] @ step) * after).sum(1)
        total += step * ((forward[:, t] * share[:, None]).T @ after)
    both = forward * backward
    return both / both.sum(2, keepdims=True), total


def step_slope(seen: np.ndarray, expected: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The slope of the log-likelihood by the logits of ``step``, whose rows are shares."""
    missing = seen - expected
    return missing - step * missing.sum(1, keepdims=True)


def _passes(scores: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n, longest, labels = scores.shape
    forward, backward = np.empty_like(scores), np.ones_like(scores)
    now = np.full((n, labels), 1 / labels)
    for t in range(longest):
        now = (now @ step if t else now) * scores[:, t]
        now /= now.sum(1, keepdims=True)
        forward[:, t] = now
    for t in range(longest - 2, -1, -1):
        later = (backward[:, t + 1] * scores[:, t + 1]) @ step.T
        later /= later.sum(1, keepdims=True)
        backward[:, t] = np.where((t + 1 < lengths)[:, None], later, 1)
    return forward, backward


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    step: np.ndarray
    _known: dict[str, np.ndarray] = field(default_factory=dict)

    def word_scores(self, words: list[str]) -> np.ndarray:
        fresh = [w for w in dict.fromkeys(words) if w not in self._known]
        if len(self._known) + len(fresh) > _REMEMBERED:
            self._known.clear()
            fresh = list(dict.fromkeys(words))
        if fresh:
            raw = self.weights[_feature_table(fresh)].sum(1)
            self._known.update(zip(fresh, np.exp(raw - raw.max(1, keepdims=True)) + 1e-9, strict=True))
        return np.array([self._known[w] for w in words])

    def word_languages(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each list of words, the probability of every language at every word."""
        lengths = np.array([len(c) for words in texts for c in chains(words)], int)
        if not len(lengths):
            return [np.empty((0, len(self.languages))) for _ in texts]
        scores = np.ones((len(lengths), CHAIN, len(self.languages)))
        inside = np.arange(CHAIN) < lengths[:, None]
        scores[inside] = self.word_scores([w for words in texts for w in words])
        found = forward_backward(scores, lengths, self.step)[inside]
        return np.split(found, np.cumsum([len(words) for words in texts])[:-1])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        words = [words_of(t or "") for t in texts]
        out = []
        for found in self.word_languages(words):
            share = found.mean(0) if len(found) else None
            best = None if share is None else int(share.argmax())
            out.append((UNKNOWN, 0.0) if best is None else (self.languages[best], float(min(1.0, share[best]))))
        return out


def chains(words: list[str]) -> list[list[str]]:
    return [words[i : i + CHAIN] for i in range(0, len(words), CHAIN)]


def fit(rows: list[tuple[str, list[str]]], turns: int = 40, rate: float = 0.3) -> Model:
    """Maximise the likelihood of (language, chain of words) rows by adaptive gradient steps."""
    languages = sorted({lang for lang, _ in rows})
    count = len(languages)
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, chain in rows for w in chain))}
    table = _feature_table(list(vocabulary))
    lengths = np.array([len(chain) for _, chain in rows])
    of_chain = np.array([languages.index(lang) for lang, _ in rows])
    at = np.array([vocabulary[w] for _, chain in rows for w in chain])
    ends = np.concatenate([[0], np.cumsum(lengths)])
    batch = max(1, _BATCH // (CHAIN * count))
    weights, change = np.zeros((TABLE, count)), np.full((count, count), -2.0) + 2 * np.eye(count)
    seen_w, seen_c = np.full_like(weights, 1e-2), np.full_like(change, 1e-2)
    # The given labels never change in a chain.
    stays = np.diag(np.bincount(of_chain, lengths - 1, count))
    for _ in range(turns):
        raw = sum(weights[table[:, i]] for i in range(_FEATURES))
        of_word = np.exp(raw - raw.max(1, keepdims=True)) + 1e-9
        step = np.exp(change) / np.exp(change).sum(1, keepdims=True)
        by_word, steps = np.zeros((len(vocabulary), count)), np.zeros_like(change)
        for first in range(0, len(rows), batch):
            some = slice(first, first + batch)
            words = at[ends[first] : ends[min(first + batch, len(rows))]]
            inside = np.arange(CHAIN) < lengths[some, None]
            scores = np.ones((len(inside), CHAIN, count))
            scores[inside] = of_word[words]
            found, expected = expected_steps(scores, lengths[some], step)
            wrong = -found[inside]
            wrong[np.arange(len(words)), np.repeat(of_chain[some], lengths[some])] += 1
            for k in range(count):
                by_word[:, k] += np.bincount(words, wrong[:, k], len(vocabulary))
            steps += expected
        slope = np.stack([np.bincount(table.ravel(), np.repeat(by_word[:, k], _FEATURES), TABLE) for k in range(count)], 1)
        slope = slope / len(rows) - 1e-5 * weights
        slope[0] = 0
        seen_w += slope * slope
        weights += rate * slope / np.sqrt(seen_w)
        turn = step_slope(stays, steps, step) / len(at)
        seen_c += turn * turn
        change += 0.1 * turn / np.sqrt(seen_c)
    step = np.exp(change) / np.exp(change).sum(1, keepdims=True)
    return Model(languages, weights, step)


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> Model | None:
    """Fit on ``docs`` with a text and a language; None when there are none."""
    known = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = known.select("lang", F.xxhash64("text").alias("text")).distinct().groupBy("lang").count()
    # One row per language.
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(SAMPLE * float(1 << 30)) / F.col("count")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(lang, " ".join(c)) for lang, t in zip(batch.lang, batch.text, strict=True) for c in chains(words_of(t))]
            yield pd.DataFrame(found, columns=["lang", "words"])

    sample = known.join(F.broadcast(counts), "lang").where(drawn).select("lang", "text").distinct().mapInPandas(cut, "lang string, words string")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("words"), "words"))
    taken = sample.withColumn("place", place).where(F.col("place") <= SAMPLE_CHAINS)
    rows = taken.orderBy(F.xxhash64("words"), "words", "lang").collect()
    return fit([(r.lang, r.words.split(" ")) for r in rows]) if rows else None


def identify(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred`` and ``score``, the share of the text in that language."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for i in range(0, len(texts), 128):
            part = texts.iloc[i : i + 128].tolist()
            found += model.predict(part) if model else [(UNKNOWN, 0.0)] * len(part)
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return docs.select(F.col(id_col), predict(F.col(text)).alias("found")).select(id_col, "found.lang_pred", "found.score")
