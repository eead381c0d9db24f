"""Prestige against the exact solution of its equations."""

import random

import numpy as np
import pytest

from starforge.plans import prestige
from starforge.plans.prestige import player_prestige
from starforge.sources.store import materialize

SCHEMA = "player_id long, opponent_player_id long, is_winner int"


def _exact(wins, damping):
    players = sorted({p for pair in wins for p in pair})
    place = {p: i for i, p in enumerate(players)}
    passed = np.zeros((len(players), len(players)))
    for winner, loser in wins:
        passed[place[winner], place[loser]] += 1
    losses = passed.sum(axis=0)
    share = np.where(losses > 0, passed / np.maximum(losses, 1), 1 / len(players))
    prestige = np.linalg.solve(np.eye(len(players)) - damping * share, np.full(len(players), (1 - damping) / len(players)))
    return {p: (passed[i].sum(), losses[i], prestige[i]) for p, i in place.items()}


@pytest.mark.parametrize("damping", [0.85, 0.0])
def test_equals_the_exact_solution(spark, damping):
    rng = random.Random(6)
    wins = [(int(rng.paretovariate(1)), rng.randrange(2, 40)) for _ in range(200)]
    wins = [(w % 40, l) for w, l in wins if w % 40 != l] + [(77, 3), (3, 78), (3, 78)]
    rows = [(w, l, 1) for w, l in wins] + [(l, w, 0) for w, l in wins] + [(5, 5, 1), (None, 5, 1), (90, None, 1)]
    found = {r.player_id: (r.wins, r.losses, r.prestige) for r in player_prestige(spark.createDataFrame(rows, SCHEMA), damping).collect()}
    exact = _exact(wins, damping)
    assert found.keys() == exact.keys()
    for player, (won, lost, prestige) in exact.items():
        assert found[player][:2] == (won, lost) and found[player][2] == pytest.approx(prestige, rel=1e-3), player
    assert sum(p for _, _, p in found.values()) == pytest.approx(1)


def test_without_matches(spark):
    assert player_prestige(spark.createDataFrame([(1, 1, 1), (1, None, 1), (1, 2, 0)], SCHEMA)).count() == 0


def test_sends_no_players_to_the_driver(spark, monkeypatch):
    plans = []

    def kept(df, label):
        plans.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return materialize(df, label)

    monkeypatch.setattr(prestige, "materialize", kept)
    player_prestige(spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 3, 1)], SCHEMA))
    rounds = [plan for label, plan in plans if label == "prestige"]
    assert rounds and not any("Broadcast" in plan for plan in rounds)
