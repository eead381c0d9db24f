"""Declared schemas of the match warehouse's inputs and stored tables.

Every reader in the library passes one of these to ``spark.read.schema`` so
that no job pays for, or depends on, schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
}


def schema_of(spec: str) -> StructType:
    """Build a nullable ``StructType`` from ``"name type, name type, ..."``."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# The nine serve counters, as the raw file abbreviates them and as the
# relational and star tables name them, in their stored order.
COUNTER_CODES = ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]
COUNTER_NAMES = [
    "ace",
    "double_fault",
    "service_points",
    "first_in",
    "first_won",
    "second_won",
    "service_games",
    "break_points_saved",
    "break_points_faced",
]
COUNTERS = dict(zip(COUNTER_CODES, COUNTER_NAMES))


def _counter_spec(prefix: str, type_name: str) -> str:
    return ", ".join(f"{prefix}_{code} {type_name}" for code in COUNTER_CODES)


RAW_MATCHES = schema_of(
    "tourney_id string, tourney_name string, surface string, draw_size int, tourney_level string, "
    "tourney_date int, match_num int, "
    "winner_id bigint, winner_seed int, winner_entry string, winner_name string, winner_hand string, "
    "winner_ht double, winner_ioc string, winner_age double, "
    "loser_id bigint, loser_seed int, loser_entry string, loser_name string, loser_hand string, "
    "loser_ht double, loser_ioc string, loser_age double, "
    "score string, best_of int, round string, minutes int, "
    + _counter_spec("w", "int")
    + ", "
    + _counter_spec("l", "int")
    + ", winner_rank int, winner_rank_points int, loser_rank int, loser_rank_points int"
)

CLEAN_MATCHES = schema_of(
    "tourney_id bigint, tourney_country string, tourney_city string, tourney_name string, "
    "surface string, draw_size int, tourney_level string, tourney_date date, match_num int, "
    "winner_id bigint, winner_country string, winner_seed int, winner_entry string, "
    "winner_name string, winner_hand string, winner_ht double, "
    "loser_id bigint, loser_country string, loser_seed int, loser_entry string, "
    "loser_name string, loser_hand string, loser_ht double, "
    "score string, best_of int, round string, minutes int, "
    + _counter_spec("w", "int")
    + ", "
    + _counter_spec("l", "int")
    + ", winner_rank int, winner_rank_points int, loser_rank int, loser_rank_points int"
)

MATCH_BATCH = schema_of(
    "tourney_id bigint, tourney_country string, tourney_city string, tourney_name string, "
    "surface string, draw_size int, tourney_level string, tourney_date string, match_num int, "
    "winner_id bigint, winner_country string, winner_seed double, winner_entry string, "
    "winner_name string, winner_hand string, winner_ht double, "
    "loser_id bigint, loser_country string, loser_seed double, loser_entry string, "
    "loser_name string, loser_hand string, loser_ht double, "
    "score string, best_of int, round string, minutes double, "
    + _counter_spec("w", "double")
    + ", "
    + _counter_spec("l", "double")
    + ", winner_rank double, winner_rank_points double, loser_rank double, loser_rank_points double"
)

# Cleaned matches with the file and the day that brought them.
MATCH_ARRIVALS = StructType([*schema_of("arrival_id bigint, arrived_on date").fields, *MATCH_BATCH.fields])

VENUE_LOOKUP = schema_of("tourney_name string, tourney_city string, tourney_country string")
IOC_COUNTRIES = schema_of("ioc string, country string")
COUNTRY_STATS = schema_of("name string, population bigint, region string")

DB_COUNTRY = schema_of("id bigint, name string, population bigint, region string")
DB_TOURNAMENT = schema_of(
    "id bigint, name string, surface string, draw_size int, level string, start_date date, "
    "city string, country_fk bigint"
)
DB_PLAYER = schema_of("id bigint, name string, hand string, height int, country_fk bigint")
DB_MATCH = schema_of(
    "id bigint, tournament_fk bigint, match_num int, score string, best_of int, round string, "
    "minutes int, winner_fk bigint, loser_fk bigint"
)
DB_PLAYER_MATCH_STATS = schema_of(
    "id bigint, match_fk bigint, player_fk bigint, is_winner int, rank int, rank_points int, "
    "seed string, entry string, "
    + ", ".join(f"{name} int" for name in COUNTER_NAMES)
)

# Stored names of the project's input tables and their schemas.
INPUT_TABLES: dict[str, StructType] = {
    "raw_matches": RAW_MATCHES,
    "venue_lookup": VENUE_LOOKUP,
    "ioc_countries": IOC_COUNTRIES,
    "country_stats": COUNTRY_STATS,
    "db_country": DB_COUNTRY,
    "db_tournament": DB_TOURNAMENT,
    "db_player": DB_PLAYER,
    "db_match": DB_MATCH,
    "db_player_match_stats": DB_PLAYER_MATCH_STATS,
    "match_batch": MATCH_BATCH,
    "match_arrivals": MATCH_ARRIVALS,
}

# The five database tables and the names the relational model gives them.
DATABASE_TABLES = {
    "country": "db_country",
    "tournament": "db_tournament",
    "player": "db_player",
    "match": "db_match",
    "player_match_stats": "db_player_match_stats",
}

# Staging rows that both fact sources produce before surrogate keys exist.
STAGING_ROWS = schema_of(
    "date date, player_id bigint, opponent_player_id bigint, tournament_id bigint, "
    "country_name string, score string, best_of int, round string, seed string, entry string, "
    "rank int, is_winner int, match_num int, "
    + ", ".join(f"{name} int" for name in COUNTER_NAMES)
    + ", rank_points int, minutes int"
)

# Staging rows with their arrival and their week, the tournament date as it was given.
STAGED_ARRIVALS = StructType([*schema_of("arrival_id bigint, arrived_on date, week string").fields, *STAGING_ROWS.fields])
