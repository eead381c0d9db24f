"""Mined negatives against a plain ranking of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _plain(rows, step):
    scaled = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows}
    out = []
    for anchor in (i for i in scaled if i % step == 0):
        label, a = scaled[anchor]
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, (other, v) in scaled.items() if i != anchor)
        for positive_score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            inside = [r for r in ranked if r[2] != label and -80 * positive_score <= -100 * r[0] <= -100 * positive_score][:5]
            out += [(anchor, positive, n, i, -positive_score, -s) for n, (s, i, _) in enumerate(inside, 1)]
    return sorted(out)


def _vectors(rng, count, width):
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    for i in range(count):
        spread = rng.choice([0.01, 0.3, 3])
        v = [x + rng.gauss(0, spread) for x in rng.choice(centres)]
        norm = math.hypot(*v)
        yield i, rng.randrange(4), [x / norm for x in v], "kept apart"


@pytest.mark.parametrize("block", [1 << 13, 70])
def test_equals_a_plain_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    rows = list(_vectors(random.Random(block), 400, 19))
    rows += [(i, 1, rows[7][2], None) for i in range(400, 440)]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 9 == 0)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 9)


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0], ""), (1, 1, [0.5, 0.5], ""), (1, 1, [0.5, 0.5], ""), (2, 2, [0.5], ""), (3, 3, [0.45, 9.0], "")]
    odd = [(4, None, [1.0, 1.0], ""), (5, 2, None, ""), (6, 2, [None, 1.0], ""), (7, 2, [math.nan, 1.0], ""), (8, 2, [math.inf, 0.0], ""), (None, 2, [0.5, 0.0], ""), (9, 2, [], "")]
    found = mining.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("id") == 0)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 32768, 32768), (0, 1, 2, 3, 32768, 29440)]
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") == 0).count() == 0


def test_index_finds_all_pairs_at_every_threshold():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-90, 90, (300, 21)), rng.integers(-90, 90, (20, 21))
    rows[:, 5] *= 30
    scores = anchors @ rows.T
    for least in (-(10**7), -1, 0, 1, 5000, 60000, 10**7):
        a, r, found = mining.ThresholdIndex(rows).pairs(anchors, np.full(20, least))
        assert sorted(zip(a, r, found)) == [(i, j, scores[i, j]) for i in range(20) for j in range(300) if scores[i, j] >= least]
