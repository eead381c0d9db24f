"""Jobs that keep tables between calls, or show what they found."""

import datetime
import os
import shutil
from collections import Counter

from starforge import jobs
from starforge.plans.star import wide_staging_rows


def _copy(folder, tmp_path):
    target = tmp_path / "tables"
    shutil.copytree(folder, target)
    for name in os.listdir(target):
        os.chmod(target / name, 0o644)
    os.chmod(target, 0o755)
    return str(target)


def _with_fewer_matches(spark, folder, tmp_path):
    import pyarrow.parquet as pq

    target = _copy(folder, tmp_path)
    batch = pq.read_table(f"{target}/match_batch.parquet")
    pq.write_table(batch.slice(0, 40), f"{target}/match_batch.parquet")
    return target


def test_a_second_load_replaces_the_first(spark, sf001, tmp_path):
    fewer = _with_fewer_matches(spark, sf001, tmp_path)
    for job, database, fact in (
        (jobs.load_relational_schema, "t_relational", "match"),
        (jobs.star_etl, "t_star", "fact_player_match"),
    ):
        job(spark, sf001, database)
        counts = {r.table_name: r.rows for r in job(spark, fewer, database).collect()}
        stored = {r.tableName for r in spark.sql(f"SHOW TABLES IN {database}").collect()}
        assert stored == set(counts)
        assert spark.table(f"{database}.{fact}").count() == counts[fact]
    assert spark.table("t_relational.match").count() == 40
    assert sum(r.namespace.startswith("t_star") for r in spark.sql("SHOW DATABASES").collect()) == 1


def test_the_star_built_from_the_raw_file_has_two_facts_per_clean_match(spark, sf001):
    clean = jobs.clean_matches(spark, sf001)
    expected = wide_staging_rows(clean)
    got = jobs.warehouse_from_raw(spark, sf001)
    assert got.columns == expected.columns
    assert Counter(map(tuple, got.drop("country_name").collect())) == Counter(map(tuple, expected.drop("country_name").collect()))
    countries = {(r.player_id, r.country_name) for r in expected.collect()}
    assert {(r.player_id, r.country_name) for r in got.collect()} <= countries


def test_the_stream_goes_on_where_the_last_call_ended(spark, sf001, tmp_path):
    folder = _copy(sf001, tmp_path)
    shutil.copy(f"{folder}/match_batch.parquet", f"{folder}/match_batch_archive.parquet")
    first = jobs.stream_match_batches(spark, folder).count()
    assert first == 2 * spark.read.parquet(f"{folder}/match_batch.parquet").count()
    assert jobs.stream_match_batches(spark, folder).count() == first


def test_exploration_shows_rows_and_value_counts(spark, sf001, capsys):
    jobs.explore_raw_matches(spark, sf001)
    shown = capsys.readouterr().err
    assert shown.index("first rows in match order") < shown.index("value counts")
    assert "column_name=tourney_id, value=" in shown


def test_schema_is_that_of_the_file(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "raw_matches.parquet"))
    assert [tuple(r) for r in jobs.profile_schema(spark, str(tmp_path)).collect()] == [(1, "id", "bigint")]


def _staging(spark, *rows):
    """Staging rows made up for the tests: the given values, all others NULL."""
    from starforge.sources.schemas import STAGING_ROWS

    return spark.createDataFrame([tuple(row.get(c) for c in STAGING_ROWS.fieldNames()) for row in rows], STAGING_ROWS)


def test_reports_on_rows_written_by_hand(spark):
    from starforge.plans import reports

    day = datetime.date(2001, 5, 7)
    won = dict(date=day, player_id=1, opponent_player_id=2, tournament_id=9, round="F", best_of=5, is_winner=1, rank=4,
               rank_points=10, ace=3, double_fault=1, minutes=90, service_points=10, first_in=5, first_won=4, second_won=1,
               break_points_saved=0, break_points_faced=0)
    lost = dict(won, player_id=2, opponent_player_id=1, is_winner=0, rank=0, ace=None, service_points=0, first_in=0, first_won=0, second_won=0)
    nobody = dict(won, player_id=None, date=None, tournament_id=None)
    rows = _staging(spark, won, won, lost, lost, nobody)

    def found(df):
        return sorted(map(tuple, df.collect()), key=str)

    assert found(reports.player_season_summary(rows)) == [(1, 2001, 2, 2, 0, 6, 2, 180, 1.0), (2, 2001, 2, 0, 2, 0, 2, 180, 0.0)]
    assert found(reports.head_to_head(rows)) == [(1, 2, 2, 2, 0)]
    assert found(reports.player_serve_profile(rows)) == [
        (1, 20, 10, 8, 2, 0, 0, 0.5, 0.8, 0.2, None),
        (2, 0, 0, 0, 0, 0, 0, None, None, None, None),
    ]
    assert found(reports.player_rank_trajectory(rows)) == [(1, day, 4, 10, 4, None)]
    assert found(reports.tournament_round_summary(rows)) == [(9, "F", 2, 90.0, 1.0, 6)]
    hard = rows.selectExpr("*", "if(tournament_id = 9, 'Hard', null) AS surface")
    assert found(reports.surface_performance(hard)) == [("Hard", 4, 6, 1.5, 180.0), (None, 1, 3, 3.0, 45.0)]
