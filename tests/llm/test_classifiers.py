"""Language and toxicity models: exact inference, held-out accuracy and odd texts."""

import itertools
import random

import numpy as np
import pytest

import corpus_pipeline
from starforge.llm import language_id, toxicity


def test_forward_backward_equals_summing_all_paths():
    rng = np.random.default_rng(0)
    scores, step = rng.random((1, 4, 3)) + 0.1, rng.dirichlet([1, 1, 1], 3)
    expected = np.zeros((4, 3))
    for path in itertools.product(range(3), repeat=4):
        mass = np.prod([scores[0, t, k] for t, k in enumerate(path)]) * np.prod([step[a, b] for a, b in itertools.pairwise(path)])
        for t, k in enumerate(path):
            expected[t, k] += mass
    got = language_id.forward_backward(scores, np.array([4]), step)[0]
    assert got == pytest.approx(expected / expected.sum(1, keepdims=True))


def test_transition_slope_equals_small_changes():
    rng = np.random.default_rng(1)
    scores, lengths, logits = rng.random((3, 4, 3)) + 0.1, np.array([4, 2, 1]), rng.standard_normal((3, 3))
    gold = [[0, 0, 1, 2], [2, 1], [1]]
    shares = lambda x: np.exp(x) / np.exp(x).sum(1, keepdims=True)

    def likelihood(logits):
        step, total = shares(logits), 0
        for chain, labels in zip(scores, gold, strict=True):
            mass = lambda path: np.prod([chain[t, k] for t, k in enumerate(path)]) * np.prod([step[a, b] for a, b in itertools.pairwise(path)])
            total += np.log(mass(labels) / sum(mass(p) for p in itertools.product(range(3), repeat=len(labels))))
        return total

    seen = np.zeros((3, 3))
    for labels in gold:
        for a, b in itertools.pairwise(labels):
            seen[a, b] += 1
    slope = language_id.step_slope(seen, language_id.expected_steps(scores, lengths, shares(logits))[1], shares(logits))
    for at in np.ndindex(3, 3):
        moved = np.zeros((3, 3))
        moved[at] = 1e-5
        assert slope[at] == pytest.approx((likelihood(logits + moved) - likelihood(logits - moved)) / 2e-5, abs=1e-6)


def test_only_letters_make_words():
    assert language_id.words_of("½ ² Ⅷ ٣ _ x²y Été") == ["x", "y", "été"]


def _made_up(parts, rng, words):
    return " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(words))


def test_languages_are_told_apart_word_by_word(spark):
    rng = random.Random(1)
    kinds = {"xx": ["sch", "ung", "ein", "keit"], "yy": ["eau", "oir", "que", "ment"]}
    rows = [(i, _made_up(kinds[k], rng, 40), k, 1) for i, k in enumerate(["xx", "yy"] * 60)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string, score int"))
    fresh = {k: _made_up(kinds[k], rng, 300) for k in kinds}
    odd = [(1, fresh["xx"]), (2, fresh["yy"]), (3, None), (4, ""), (5, "12 !"), (6, fresh["xx"] * 40), (None, fresh["yy"])]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert {i: r.lang_pred for i, r in found.items()} == {1: "xx", 2: "yy", 3: "und", 4: "und", 5: "und", 6: "xx", None: "yy"}
    assert all(0 <= r.score <= 1 for r in found.values())
    switched = fresh["xx"].split()[:20] + fresh["yy"].split()[:20]
    assert list(model.word_languages([switched])[0].argmax(1)) == [0] * 20 + [1] * 20


def test_long_runs_of_letters_are_read_whole():
    run = "".join(chr(0x4E00 + i) for i in range(1000))
    words = language_id.words_of(f"Ein {run} Wort")
    assert "".join(words) == f"ein{run}wort" and max(map(len, words)) <= 11 and len(words) > 90


def test_long_texts_and_copies_leave_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_CHAINS", 50)
    monkeypatch.setattr(language_id, "fit", lambda rows: rows)
    rng = random.Random(3)
    rows = [("xx", _made_up(["sch", "ung", "ein", "keit"], rng, 3000)) for _ in range(20)]
    short = [_made_up(["eau", "oir", "que", "ment"], rng, 10) for _ in range(20)]
    rows += [("yy", text) for text in short + short[:1] * 100]
    taken = language_id.train(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(" ".join(words) for lang, words in taken if lang == "yy") == sorted(short)
    assert sum(lang == "xx" for lang, _ in taken) == 50


def test_languages_without_any_to_learn(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert model is None and language_id.identify(docs, model).first().lang_pred == "und"


def _labelled(spark):
    rng = random.Random(2)
    # Invented insults: the stem "gruk" with any ending marks a toxic text.
    texts = [(i, " ".join(["gruk" + rng.choice("abcdefgh") * 2 for _ in range(3)] * (i % 4 == 0) + [_made_up(["ba", "to", "mi", "re"], rng, 20)]), "s") for i in range(800)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, score string")
    return docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 800, 2)], "doc_id long, toxic int")


def test_toxic_stems_are_learned_and_clean_rows_stay(spark):
    docs, labels = _labelled(spark)
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.predicted for r in toxicity.toxicity(docs, model).collect()}
    assert sum(found[i] == (i % 4 == 0) for i in range(800)) >= 795
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "GRUKxx grukyy gruk", "c"), (4, "ba " * 90_000, None)], docs.schema)
    kept = toxicity.drop_toxic(odd, model)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {1, 2, 4}


def test_without_labels_the_lexicon_votes(spark):
    docs, labels = _labelled(spark)
    model = toxicity.train(docs, labels.limit(0))
    assert model.score("You idiot, you pathetic moron") >= toxicity.THRESHOLD > model.score("a fine day")


def test_stages_keep_the_columns_and_store_their_results(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.materialize(stage(spark, rows, sf001), "stage-test")
        assert rows.columns == docs.columns and rows.count() > 0, name
    packed = corpus_pipeline.STAGES[-1][1](spark, rows, sf001)
    assert packed.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
