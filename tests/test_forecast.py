"""Forecasts from earlier seasons: their shape, what they rest on, and how often they are right."""

import random

from pyspark.ml.classification import LogisticRegressionModel

from starforge import jobs
from starforge.plans.forecast import described_matches, match_forecast
from starforge.session import run_folder
from starforge.sources.schemas import STAGING_ROWS


def _rows(spark, matches):
    """Staging rows of (date, match number, winner, loser), where a player's id is the rank as well."""
    from datetime import date

    out = []
    for day, number, winner, loser in matches:
        for me, other, flag in ((winner, loser, 1), (loser, winner, 0)):
            row = dict.fromkeys(STAGING_ROWS.fieldNames())
            row |= {"date": day and date.fromisoformat(day), "player_id": me, "opponent_player_id": other, "tournament_id": 1}
            row |= {"match_num": number, "is_winner": flag, "rank": me}
            out.append(tuple(row.values()))
    return spark.createDataFrame(out, STAGING_ROWS)


def test_learns_that_a_better_rank_wins(spark):
    rng = random.Random(3)
    matches = []
    for i in range(300):
        a, b = sorted(rng.sample(range(1, 60), 2))
        matches.append((f"{2001 + i % 3}-05-01", i, *((a, b) if rng.random() < 0.8 else (b, a))))
    odd = [("2003-05-01", 900, 7, 7), (None, 901, 1, 2), ("2003-05-01", 902, None, 2), ("2003-05-01", 2, *matches[2][2:])]
    path = run_folder(spark, "forecast-test")
    found = match_forecast(_rows(spark, matches + odd), path).collect()
    latest = [m for m in matches if m[0] > "2003"] + odd[3:]
    assert sorted((r.match_num, r.player_a, r.player_b, r.a_won) for r in found) == sorted(
        (n, min(w, l), max(w, l), w < l) for _, n, w, l in latest
    )
    assert all(0.5 < r.p_a < 1 for r in found if r.player_b - r.player_a > 20)
    assert LogisticRegressionModel.load(path).numFeatures == 5


def test_a_record_holds_earlier_seasons_only(spark):
    rows = _rows(spark, [("2001-01-01", 1, 1, 2), ("2001-06-01", 2, 1, 2), ("2003-01-01", 3, 2, 1)])
    records = {r.match_num: r.record for r in described_matches(rows).collect()}
    assert records[1] == records[2] == 0
    assert abs(records[3] - (7 / 12 - 5 / 12)) < 1e-12


def test_without_earlier_seasons_or_matches(spark):
    found = match_forecast(_rows(spark, [("2001-01-01", 1, 1, 2)]), run_folder(spark, "forecast-test")).collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, 2, True, 0.5)]
    assert match_forecast(spark.createDataFrame([], STAGING_ROWS), run_folder(spark, "forecast-test")).count() == 0


def test_is_as_good_as_choosing_the_better_rank(spark, sf01):
    staging = jobs.fact_rows_relational(spark, sf01).unionByName(jobs.fact_rows_wide(spark, sf01))
    ranks = {
        (r.tournament_id, r.match_num, r.player_id): r["rank"]
        for r in staging.select("tournament_id", "match_num", "player_id", "rank").collect()
    }
    right = by_rank = n = 0
    for r in jobs.match_forecast(spark, sf01).collect():
        a, b = (ranks.get((r.tournament_id, r.match_num, p)) or 0 for p in (r.player_a, r.player_b))
        if a > 0 and b > 0 and a != b:
            n += 1
            right += (r.p_a > 0.5) == r.a_won
            by_rank += (a < b) == r.a_won
    assert n > 0 and right / n >= by_rank / n - 0.02
