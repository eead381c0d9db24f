"""Cleaning chain on small hand-built raw rows, including odd ones."""

import pytest
from pyspark.errors import PySparkException

from starforge import jobs
from starforge.operators.clean import exact_medians, impute_median
from starforge.operators.lookup import DuplicateLookupKey, decode_codes, lookup_enrich
from starforge.plans.matches import clean_matches, rejected_matches, without_team_cup
from starforge.sources.schemas import IOC_COUNTRIES, RAW_MATCHES, VENUE_LOOKUP


def raw_row(**overrides):
    row = {f.name: None for f in RAW_MATCHES.fields}
    row.update(
        tourney_id="2000-0001", tourney_name="Open A", surface="Hard", draw_size=32, tourney_level="A",
        tourney_date=20000103, match_num=1, winner_id=1, winner_name="A One", winner_hand="R",
        winner_ht=180.0, winner_ioc="AAA", loser_id=2, loser_name="B Two", loser_hand="L", loser_ht=170.0,
        loser_ioc="BBB", score="6-1 6-1", best_of=3, round="F", minutes=60,
        winner_rank=1, winner_rank_points=100, loser_rank=2, loser_rank_points=50,
        winner_seed=1, loser_seed=2, winner_entry="Q", loser_entry="WC",
    )
    for side in "wl":
        for code in ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]:
            row[f"{side}_{code}"] = 1
    row.update(overrides)
    return tuple(row[f.name] for f in RAW_MATCHES.fields)


@pytest.fixture()
def lookups(spark):
    venues = spark.createDataFrame([("Open A", "Alpha", "Landia")], VENUE_LOOKUP)
    codes = spark.createDataFrame([("AAA", "Landia"), ("BBB", " Isles and Land")], IOC_COUNTRIES)
    return venues, codes


def test_missing_level_survives_filter_but_not_cleaning(spark, lookups):
    raw = spark.createDataFrame([raw_row(tourney_level=None), raw_row(match_num=2), raw_row(tourney_level="D", tourney_id="DC-X")], RAW_MATCHES)
    assert without_team_cup(raw).count() == 2
    out = clean_matches(raw, *lookups).collect()
    assert [r.match_num for r in out] == [2]
    assert out[0].tourney_id == 20000001
    assert out[0].loser_country == " Isles and Land"


@pytest.mark.parametrize("bad", [{"tourney_id": "2000-X1"}, {"tourney_date": 20001340}])
def test_bad_id_or_date_fails_the_job(spark, lookups, bad):
    raw = spark.createDataFrame([raw_row(), raw_row(**bad)], RAW_MATCHES)
    with pytest.raises(PySparkException):
        clean_matches(raw, *lookups).collect()


def test_heights_take_their_own_column_median(spark, lookups):
    raw = spark.createDataFrame(
        [
            raw_row(winner_ht=180.0, loser_ht=170.0),
            raw_row(winner_ht=185.0, loser_ht=170.0, match_num=2),
            raw_row(winner_ht=None, loser_ht=None, match_num=3),
        ],
        RAW_MATCHES,
    )
    medians = exact_medians(raw, ["winner_ht", "loser_ht"]).first()
    assert (medians.winner_ht, medians.loser_ht) == (182.5, 170.0)
    filled = {r.match_num: (r.winner_ht, r.loser_ht) for r in clean_matches(raw, *lookups).collect()}
    assert filled[3] == (182.5, 170.0)


def test_all_missing_height_column_drops_every_row(spark, lookups):
    raw = spark.createDataFrame([raw_row(winner_ht=None), raw_row(winner_ht=None, match_num=2)], RAW_MATCHES)
    assert impute_median(raw.select("winner_ht"), ["winner_ht"]).first().winner_ht is None
    assert clean_matches(raw, *lookups).count() == 0


def test_repeated_lookup_key_is_rejected(spark, lookups):
    raw = spark.createDataFrame([raw_row()], RAW_MATCHES)
    venues = spark.createDataFrame([("Open A", "Alpha", "Landia"), ("Open A", "Beta", "Landia")], VENUE_LOOKUP)
    with pytest.raises(DuplicateLookupKey):
        lookup_enrich(raw, venues)
    codes = spark.createDataFrame([("AAA", "Landia"), ("AAA", "Other")], IOC_COUNTRIES)
    with pytest.raises(DuplicateLookupKey):
        decode_codes(raw, codes, {"winner_ioc": "winner_country"})


def test_empty_input_keeps_schema(spark, lookups):
    raw = spark.createDataFrame([], RAW_MATCHES)
    out = clean_matches(raw, *lookups)
    assert out.count() == 0
    assert len(out.columns) == 49


def test_exact_median_on_many_distinct_values_matches_brute_force(spark):
    import statistics
    from itertools import accumulate

    from starforge.operators.clean import exact_median
    from starforge.operators.keys import running_total

    values = [((i * 7919) % 1013) / 4.0 for i in range(1200)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    present = [v for v in values if v is not None and v == v]
    assert exact_median(df, "x").first().median == statistics.median(present)
    odd = spark.createDataFrame([(v,) for v in present[:-1]], "x double")
    assert exact_median(odd, "x").first().median == statistics.median(present[:-1])
    sums = [(k, (k * 31) % 17 + 1) for k in range(300)]
    total = {r.k: r.t for r in running_total(spark.createDataFrame(sums, "k int, w int").repartition(7), ["k"], "w", "t").collect()}
    assert total == dict(enumerate(accumulate(w for _, w in sums)))


@pytest.mark.parametrize("column,value", [("tourney_id", "2000-X1"), ("tourney_date", 20001340)])
def test_bad_values_stop_the_job_even_in_incomplete_rows(spark, sf001, tmp_path, column, value):
    from pyspark.sql import functions as F

    from starforge import jobs

    for name in ("venue_lookup", "ioc_countries"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    raw = spark.read.parquet(f"{sf001}/raw_matches.parquet").where("tourney_level != 'D'").limit(20)
    # One value is spoilt for the test, in a row that would be dropped as incomplete.
    bad = raw.limit(1).withColumn(column, F.lit(value).cast(raw.schema[column].dataType)).withColumn("minutes", F.lit(None).cast("int"))
    raw.unionByName(bad).write.parquet(str(tmp_path / "raw_matches.parquet"))
    with pytest.raises(Exception, match=str(value)):
        jobs.clean_matches(spark, str(tmp_path)).count()


def test_seed_text_keeps_what_is_not_a_whole_number(spark):
    from starforge.functions.text import seed_text

    cases = {"7d": "7d", "0x10p0": "0x10p0", "9007199254740993": "9007199254740993", " 7.0 ": "7", "0.0": "0", "7.5": "7.5", "Q": "Q"}
    rows = spark.createDataFrame([(k,) for k in cases], "seed string").select("seed", seed_text("seed").alias("text")).collect()
    assert {r.seed: r.text for r in rows} == cases


@pytest.mark.parametrize(
    ("job", "row"), [(jobs.normalize_id, ("2000-x1", 20000103, "A")), (jobs.parse_compact_date, ("2000-1", 20000231, "A"))]
)
def test_a_bad_value_fails_a_count_too(spark, tmp_path, job, row):
    rows = spark.createDataFrame([("2000-1", 20000103, "A"), row], "tourney_id string, tourney_date int, tourney_level string")
    rows.write.parquet(f"{tmp_path}/raw_matches.parquet")
    with pytest.raises(Exception, match="not an integer|not a valid"):
        job(spark, str(tmp_path)).count()


def test_rejected_rows_carry_their_reason_and_columns(spark, lookups):
    raw = spark.createDataFrame(
        [
            raw_row(),
            raw_row(match_num=2, tourney_level="D", tourney_id="DC-X", score=None),
            raw_row(match_num=3, tourney_id="2000-X1", winner_hand=None),
            raw_row(match_num=4, tourney_date=20001340),
            raw_row(match_num=5, tourney_name="Elsewhere", loser_ioc="ZZZ", winner_ht=None, winner_seed=None),
            raw_row(match_num=6, minutes=None),
            raw_row(match_num=6, minutes=None),
        ],
        RAW_MATCHES,
    )
    found = sorted((r.match_num, r.tourney_id, r.reason, r.fault_columns) for r in rejected_matches(raw, *lookups).collect())
    assert found == [
        (2, "DC-X", "team cup", []),
        (3, "2000-X1", "unreadable", ["tourney_id", "winner_hand"]),
        (4, "2000-0001", "unreadable", ["tourney_date"]),
        (5, "2000-0001", "incomplete", ["tourney_country", "tourney_city", "loser_country"]),
        (6, "2000-0001", "incomplete", ["minutes"]),
        (6, "2000-0001", "incomplete", ["minutes"]),
    ]


def test_without_heights_every_row_is_rejected(spark, lookups):
    raw = spark.createDataFrame([raw_row(loser_ht=None)], RAW_MATCHES)
    assert clean_matches(raw, *lookups).count() == 0
    assert [r.fault_columns for r in rejected_matches(raw, *lookups).collect()] == [["loser_ht"]]
    assert rejected_matches(raw.limit(0), *lookups).count() == 0
