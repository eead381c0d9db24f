"""Star building on hand-built sources and invariants on the stored tables."""

import datetime

import pytest
from pyspark.sql import functions as F

from starforge.operators.joins import null_safe_key_join, sentinel_key_join
from starforge.plans import single_source, star
from starforge.plans.reports import flat_export
from starforge.sources.schemas import (
    DB_COUNTRY,
    DB_MATCH,
    DB_PLAYER,
    DB_PLAYER_MATCH_STATS,
    DB_TOURNAMENT,
    MATCH_BATCH,
)
from starforge.sources.tables import read_database, read_table


def batch_row(**overrides):
    row = {f.name: None for f in MATCH_BATCH.fields}
    row.update(
        tourney_id=200000000001, tourney_country="Landia", tourney_city="alpha", tourney_name="open a",
        surface="hard", draw_size=32, tourney_level="A", tourney_date="2000-01-03", match_num=1,
        winner_id=1, winner_country="landia", winner_seed=1.0, winner_entry="Main Draw", winner_name="ANN ONE",
        winner_hand="R", winner_ht=180.5, loser_id=9, loser_country=" isles and land", loser_seed=0.0,
        loser_entry="Q ", loser_name="bob nine", loser_hand="L", loser_ht=170.0, score="6-1 6-1", best_of=3,
        round="F", minutes=61.0, winner_rank=3.0, winner_rank_points=100.0, loser_rank=7.0, loser_rank_points=20.0,
    )
    for side in "wl":
        for code in ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]:
            row[f"{side}_{code}"] = 2.0
    row.update(overrides)
    return tuple(row[f.name] for f in MATCH_BATCH.fields)


def stats_row(id_, match_fk, player_fk, is_winner, seed="0", entry="Main Draw", rank=5):
    return (id_, match_fk, player_fk, is_winner, rank, 10, seed, entry, 1, 1, 1, 1, 1, 1, 1, 1, 1)


@pytest.fixture()
def small_sources(spark):
    country = spark.createDataFrame([(1, "Landia", 100, "europe"), (2, "Other", 5, "Asia")], DB_COUNTRY)
    tournament = spark.createDataFrame(
        [(200000000001, " Open A", "Hard", 32, "A", datetime.date(2000, 1, 3), "Alpha", 1)], DB_TOURNAMENT
    )
    player = spark.createDataFrame(
        [(1, "Ann One", "R", 181, 1), (2, "Cy Two", "L", None, None), (3, "Di Three", "R", 170, 2)], DB_PLAYER
    )
    match = spark.createDataFrame(
        [(10, 200000000001, 1, "6-0 6-0", 3, "F", 50, 1, 2), (11, 200000000001, 2, "6-0 6-0", 3, "SF", 40, 3, 1)],
        DB_MATCH,
    )
    stats = spark.createDataFrame(
        [
            stats_row(19, 10, 1, 1, seed="1"),
            stats_row(20, 10, 2, 0, seed="1.0", entry=None),
            stats_row(21, 11, 3, 1, seed="7.0", entry=""),
            stats_row(22, 11, 1, 0, seed=" 1"),
        ],
        DB_PLAYER_MATCH_STATS,
    )
    batch = spark.createDataFrame([batch_row(), batch_row(match_num=2, winner_id=9, loser_id=1, winner_name="bob nine", winner_ht=170.9, loser_name="ANN ONE")], MATCH_BATCH)
    return star.Sources(country, tournament, player, match, stats, batch)


def test_database_row_wins_and_batch_only_player_has_no_region(small_sources):
    players = {r.player_id: r for r in star.dim_player(small_sources).collect()}
    assert players[1].height == 181 and players[1].region == "Europe"
    assert players[9].name == "Bob Nine" and players[9].region is None and players[9].height == 170
    assert sorted(r.player_tk for r in players.values()) == [1, 2, 3, 4]
    countries = {r.name: r for r in star.dim_country(small_sources).collect()}
    assert countries["Isles And Land"].country_id is None
    assert countries["Landia"].population == 100


def test_seed_forms_make_one_match_info_row(small_sources):
    rows = star.dim_match_info(small_sources).where(F.col("round") == "F").collect()
    assert {r.seed for r in rows if r.entry in (None, "Main Draw") and r.score == "6-0 6-0"} == {"1"}


def test_null_and_empty_entry_differ_null_safe_but_not_with_sentinels(spark):
    dim = spark.createDataFrame([(1, None), (2, "")], "k long, entry string")
    rows = spark.createDataFrame([(10, None), (11, "")], "id long, entry string")
    null_safe = sorted(tuple(r) for r in null_safe_key_join(rows, dim, ["entry"], ["k"]).select("id", "k").collect())
    assert null_safe == [(10, 1), (11, 2)]
    sentinel = sorted(tuple(r) for r in sentinel_key_join(rows, dim, ["entry"], ["k"]).select("id", "k").collect())
    assert sentinel == [(10, 1), (10, 2), (11, 1), (11, 2)]


def test_player_without_country_kept_two_source_dropped_single_source(small_sources):
    dims = star.build_dimensions(small_sources)
    fact = star.fact_player_match(small_sources, dims)
    assert fact.count() == 2 * (2 + 2)
    assert fact.where(F.col("country_tk").isNull()).count() >= 1
    ss_dims = single_source.build_dimensions(small_sources)
    ss_fact = single_source.fact_single_source(small_sources, ss_dims)
    player_two = ss_dims["dim_player"].where("player_id = 2").first().player_tk
    assert ss_fact.where(F.col("player_tk") == player_two).count() == 0


def _invariants(tables):
    fact = tables["fact_player_match"]
    n = fact.count()
    keys = sorted(r[0] for r in fact.select("fact_player_match_tk").collect())
    assert keys == list(range(1, n + 1))
    for dim, key in [("dim_player", "player_tk"), ("dim_tournament", "tournament_tk"), ("dim_country", "country_tk"),
                     ("dim_date", "date_tk"), ("dim_match_info", "match_info_tk")]:
        ks = sorted(r[0] for r in tables[dim].select(key).collect())
        assert ks == list(range(1, len(ks) + 1)), dim
    for col, dim, key in [("player_tk", "dim_player", "player_tk"), ("opponent_player_tk", "dim_player", "player_tk"),
                          ("tournament_tk", "dim_tournament", "tournament_tk"), ("country_tk", "dim_country", "country_tk"),
                          ("date_tk", "dim_date", "date_tk"), ("match_info_tk", "dim_match_info", "match_info_tk")]:
        orphans = fact.where(F.col(col).isNotNull()).join(tables[dim], fact[col] == tables[dim][key], "left_anti")
        assert orphans.count() == 0, col


def test_empty_sources_give_empty_tables(spark):
    empty = star.Sources.batch_only(spark, spark.createDataFrame([], MATCH_BATCH))
    dims = star.build_dimensions(empty)
    assert all(df.count() == 0 for df in dims.values())
    assert star.fact_player_match(empty, dims).count() == 0


def test_star_does_not_depend_on_shuffle_partitions(spark, sf001):
    src = star.Sources.of(read_database(spark, sf001), read_table(spark, sf001, "match_batch"))
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            dims = star.build_dimensions(src)
            fact = star.fact_player_match(src, dims)
            results.append(
                {name: sorted(map(tuple, df.collect()), key=repr) for name, df in {**dims, "fact": fact}.items()}
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_only_the_earliest_matches_are_compared_by_all_columns(spark):
    matches = [batch_row(match_num=n, winner_name=f"name {n}", loser_id=100 + n) for n in range(2, 40)]
    matches += [batch_row(tourney_id=-5, match_num=7, winner_name=name, loser_id=50) for name in ("late", None)]
    matches += [batch_row(tourney_id=-5, match_num=None, winner_name=name, loser_id=id_) for name, id_ in (("second", 61), ("first", 60))]
    candidates = star.player_candidates(star.Sources.batch_only(spark, spark.createDataFrame(matches, MATCH_BATCH))).where("player_id = 1")
    assert sorted(r.name for r in star._earliest(candidates, "player_id").collect()) == ["First", "Second"]
    src = star.Sources.batch_only(spark, spark.createDataFrame(matches, MATCH_BATCH))
    assert [r.name for r in star.players(src).where("player_id = 1").collect()] == ["First"]
