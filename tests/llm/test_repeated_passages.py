"""Removed bytes against a plain search for every 50-byte string."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import repeated_passages
from starforge.llm.repeated_passages import drop_repeated_passages


def _plain(rows, length=50):
    seen, out = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if seen.setdefault(data[p : p + length], doc_id) < doc_id:
                gone[p : p + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("piece", [1 << 20, 61])
def test_removed_bytes_equal_a_plain_search(spark, piece):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(7))
    passages = ["".join(word() for _ in range(n)) for n in (7, 8, 9, 30, 100)]
    rows = [(i, "".join(rng.choice([*passages, word(), word() * 3]) for _ in range(rng.randrange(12)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "a" * 49), (203, "a" * 50), (204, "a" * 400), (205, "a" * 60 + "b" * 60), (206, rows[5][1]), (207, "ab" * 90), (208, "ba" * 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs, piece=piece).collect()}
    assert got == _plain(rows)
    assert drop_repeated_passages(docs.limit(0)).count() == 0
    nobody = spark.createDataFrame([(None, "x" * 80), (None, "x" * 80)], docs.schema)
    assert [r.n_removed for r in drop_repeated_passages(nobody).collect()] == [0, 0]


def test_runs_are_hashed_as_a_whole(monkeypatch):
    mix, hashed = repeated_passages.mix, []
    monkeypatch.setattr(repeated_passages, "mix", lambda values: hashed.append(len(values)) or mix(values))
    text = "".join(random.Random(5).choices("abcdefgh ", k=20_000))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["id", "text"])
    everything = np.full(1 << 10, 255, np.uint8)
    assert sum(part.num_rows for part in repeated_passages._runs(50, 1 << 16, everything)([batch])) > 1000
    # One hash for each byte, and few more for each run.
    assert sum(hashed) < 1.5 * len(text)
