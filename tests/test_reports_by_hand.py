"""Set rows and hierarchy totals on rows written by hand."""

from starforge.plans import rollup
from starforge.plans.rollup import hierarchy_rollup
from starforge.plans.scores import match_sets


def test_scores_become_sets(spark):
    scores = ["6-4 3-6 7-6(5)", "\t6-1  2-0 ret ", "W/O", "DEF", None, " ", "6-1 RET 6-2", "6-1 x", "RET RET"]
    rows = [(7, n, 1, 2, 1, score) for n, score in enumerate(scores)] + [(7, 0, 2, 1, 0, "6-4")]
    staging = spark.createDataFrame(rows, "tournament_id long, match_num int, player_id long, opponent_player_id long, is_winner int, score string")
    found = sorted((tuple(r)[1:] for r in match_sets(staging).collect()), key=repr)
    none = (None,) * 4
    assert found == sorted([
        (0, 1, 2, "completed", 1, 6, 4, None), (0, 1, 2, "completed", 2, 3, 6, None), (0, 1, 2, "completed", 3, 7, 6, 5),
        (1, 1, 2, "retired", 1, 6, 1, None), (1, 1, 2, "retired", 2, 2, 0, None),
        (2, 1, 2, "walkover", *none), (3, 1, 2, "default", *none), *[(n, 1, 2, "unknown", *none) for n in range(4, 9)],
    ], key=repr)


def test_totals_at_each_level(spark):
    tournament = spark.createDataFrame(
        [(1, "Europe", "A", "x", "Open"), (2, "Europe", None, "y", "Cup")], "tournament_tk long, region string, country_name string, city string, name string"
    )
    date = spark.createDataFrame([(1, 2000, 1, 1, 3)], "date_tk long, year int, quarter int, month int, day int")
    facts = [(1, 1, 5, 2, 60), (1, 1, 6, None, 60), (2, 1, 5, 1, 31), (2, 1, None, 1, 31), (None, None, 5, 1, None)]
    fact = spark.createDataFrame(facts, "tournament_tk long, date_tk long, player_tk long, ace int, minutes int")
    rows = hierarchy_rollup(fact, tournament, date).collect()
    found = {(r.place_level, r.region, r.country_name, r.time_level, r.year): tuple(r)[-4:] for r in rows if r.time_level in ("all", "year") and r.place_level in ("all", "region", "country")}
    assert found["all", None, None, "all", None] == (5, 2, 5, 91.0)
    assert found["region", None, None, "year", None] == (1, 1, 1, 0.0)
    assert found["region", "Europe", None, "all", None] == (4, 2, 4, 91.0)
    assert found["country", "Europe", None, "year", 2000] == (2, 1, 2, 31.0)
    levels = {}
    for r in rows:
        levels[r.place_level, r.time_level] = levels.get((r.place_level, r.time_level), 0) + r.player_rows
    assert len(levels) == 25 and set(levels.values()) == {5}


def test_more_facts_make_more_tasks_for_the_totals(spark, monkeypatch):
    monkeypatch.setattr(rollup, "ROWS_PER_TASK", 10)
    tournament = spark.createDataFrame([(1, "Europe", "A", "x", "Open")], "tournament_tk long, region string, country_name string, city string, name string")
    date = spark.createDataFrame([(1, 2000, 1, 1, 3)], "date_tk long, year int, quarter int, month int, day int")
    fact = spark.range(1, 101).selectExpr("1L as tournament_tk", "1L as date_tk", "nullif(id, 7) as player_tk", "1 as ace", "2 as minutes")
    found = hierarchy_rollup(fact, tournament, date)
    assert "spread" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 11), REPARTITION_BY_NUM" in plan
    assert {tuple(r)[-4:] for r in found.collect()} == {(100, 99, 100, 100.0)}
