"""Reports over a stored star: the same rows whether dimensions are broadcast or joined by shuffle."""

import pytest

from starforge.operators import joins
from starforge.plans import reports
from starforge.plans.star import FACT_COLUMNS


@pytest.fixture
def star(spark):
    """Forty facts of two players; every seventh fact has no tournament."""
    return {
        "dim_player": spark.createDataFrame([(1, "Ann", "R", 180, "A", None), (2, "Bo", "L", None, "B", "Asia")], "player_tk long, name string, hand string, height int, country_name string, region string"),
        "dim_country": spark.createDataFrame([(1, "A", 5, "Europe")], "country_tk long, name string, population long, region string"),
        "dim_tournament": spark.createDataFrame([(1, "Open", "Clay", 32, "A", "x", "A", None)], "tournament_tk long, name string, surface string, draw_size int, level string, city string, country_name string, region string"),
        "dim_date": spark.sql("SELECT 1L AS date_tk, DATE'2020-02-03' AS date, 3 AS day, 2020 AS year, 1 AS quarter, 2 AS month"),
        "dim_match_info": spark.createDataFrame([(1, "6-1", 3, "F", "1", "WC", 9)], "match_info_tk long, score string, best_of int, round string, seed string, entry string, rank int"),
        "fact_player_match": spark.range(40, 0, -1).selectExpr(
            "id AS fact_player_match_tk", "1L AS date_tk", "1 + id % 2 AS player_tk", "2 - id % 2 AS opponent_player_tk",
            "if(id % 7 = 1, NULL, 1L) AS tournament_tk", "1L AS country_tk", "1L AS match_info_tk",
            *[f"int(id) AS {c}" for c in FACT_COLUMNS[7:]],
        ),
    }


def _exchanges(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_dimensions_join_the_export_after_the_only_ordering(spark, star, monkeypatch):
    small = reports.flat_export(star)
    assert "rangepartitioning(fact_player_match_tk" in _exchanges(small) and "rangepartitioning(record_id" not in _exchanges(small)
    rows = small.collect()
    assert [r.record_id for r in rows] == list(range(1, 41))
    assert (rows[0].tournament_name, rows[0].player_name, rows[0].opponent_name, rows[1].surface) == (None, "Bo", "Ann", "Clay")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    large = reports.flat_export(star)
    assert "rangepartitioning(record_id" in _exchanges(large) and large.collect() == rows


def test_preview_looks_at_few_facts_unless_their_keys_find_nothing(star, monkeypatch):
    expected = [2, 3, 4, 5, 6]
    first = reports.preview(star)
    assert [r.match_num for r in first.collect()] == expected
    assert "limit=" in _exchanges(first).lower() or "Limit" in _exchanges(first)
    monkeypatch.setattr(reports, "FIRST_FACTS", 3)
    assert [r.match_num for r in reports.preview(star).collect()] == expected
