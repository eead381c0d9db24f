"""The star built from the relational database alone, with values as stored.

Unlike the two-source star, nothing is trimmed or re-cased, dimensions are
plain distinct rows, and the fact finds its keys through inner lookups: a
stats row whose player, opponent, tournament, country, date or match-info
row is missing is left out. Match-info is matched with NULL read as ``''``
in text and ``-1`` in numbers, so one stats row can match several rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_parts
from starforge.functions.roles import opponent_of
from starforge.operators.joins import key_lookup, sentinel_key_join
from starforge.operators.keys import dense_sequence
from starforge.plans.star import FACT_COLUMNS, FACT_KEYS, FACT_MEASURES, MATCH_INFO_COLUMNS, MATCH_INFO_ORDER, STAR_TABLES, DIMENSIONS, Sources, _prefixed, stats_with_match
from starforge.reporting import show_rows
from starforge.sources.schemas import COUNTER_NAMES
from starforge.sources.store import TableStore, materialize


def _numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    staged = materialize(df, name.replace("_", "-"))
    rest = [c for c in staged.columns if c not in order]
    return dense_sequence(staged, [*order, *rest], name, stable_input=True)


def dim_player(src: Sources) -> DataFrame:
    c = _prefixed(src.country, "c_")
    rows = src.player.join(c, F.col("country_fk") == F.col("c_id"), "left").select(
        F.col("id").alias("player_id"), "name", "hand", "height",
        F.col("c_name").alias("country_name"), F.col("c_region").alias("region"),
    ).distinct()
    return _numbered(rows, ["player_id", "name"], "player_tk").select(
        "player_tk", "player_id", "name", "hand", "height", "country_name", "region"
    )


def dim_tournament(src: Sources) -> DataFrame:
    c = _prefixed(src.country, "c_")
    rows = src.tournament.join(c, F.col("country_fk") == F.col("c_id"), "left").select(
        F.col("id").alias("tournament_id"), "name", "surface", "draw_size", "level", "city",
        F.col("c_name").alias("country_name"), F.col("c_region").alias("region"),
    ).distinct()
    return _numbered(rows, ["tournament_id", "name"], "tournament_tk").select(
        "tournament_tk", "tournament_id", "name", "surface", "draw_size", "level", "city", "country_name", "region"
    )


def dim_country(src: Sources) -> DataFrame:
    rows = src.country.select(F.col("id").alias("country_id"), "name", "population", "region").distinct()
    return _numbered(rows, ["name"], "country_tk").select("country_tk", "country_id", "name", "population", "region")


def dim_date(src: Sources) -> DataFrame:
    rows = src.tournament.select(F.col("start_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    numbered = _numbered(rows, ["date"], "date_tk")
    return numbered.select("date_tk", "date", *[v.alias(k) for k, v in date_parts("date").items()])


def match_info_values(src: Sources) -> DataFrame:
    """The six attributes of every stats row with its match, as stored."""
    return stats_with_match(src).select(
        F.col("m_score").alias("score"),
        F.col("m_best_of").alias("best_of"),
        F.col("m_round").alias("round"),
        F.col("s_seed").alias("seed"),
        F.col("s_entry").alias("entry"),
        F.col("s_rank").alias("rank"),
    )


def dim_match_info(src: Sources) -> DataFrame:
    rows = match_info_values(src).distinct()
    return _numbered(rows, MATCH_INFO_ORDER, "match_info_tk").select("match_info_tk", *MATCH_INFO_COLUMNS)


def build_dimensions(src: Sources) -> dict[str, DataFrame]:
    return {
        "dim_player": dim_player(src),
        "dim_tournament": dim_tournament(src),
        "dim_country": dim_country(src),
        "dim_date": dim_date(src),
        "dim_match_info": dim_match_info(src),
    }


def fact_rows(src: Sources, dims: dict[str, DataFrame]) -> DataFrame:
    """Stats rows with every surrogate key found by inner lookups, unnumbered."""
    t = _prefixed(src.tournament, "t_")
    p = _prefixed(src.player, "p_")
    c = _prefixed(src.country, "c_")
    rows = (
        stats_with_match(src)
        .join(t, F.col("m_tournament_fk") == F.col("t_id"))
        .join(p, F.col("s_player_fk") == F.col("p_id"))
        .join(c, F.col("p_country_fk") == F.col("c_id"), "left")
        .select(
            F.col("s_player_fk").alias("player_id"),
            opponent_of("s_player_fk", "m_winner_fk", "m_loser_fk").alias("opponent_id"),
            F.col("t_id").alias("tournament_id"),
            F.col("c_id").alias("country_id"),
            F.col("t_start_date").alias("date"),
            F.col("m_score").alias("score"),
            F.col("m_best_of").alias("best_of"),
            F.col("m_round").alias("round"),
            F.col("s_seed").alias("seed"),
            F.col("s_entry").alias("entry"),
            F.col("s_rank").alias("rank"),
            F.col("s_is_winner").alias("is_winner"),
            F.col("m_match_num").alias("match_num"),
            *[F.col(f"s_{n}").alias(n) for n in COUNTER_NAMES],
            F.col("s_rank_points").alias("rank_points"),
            F.col("m_minutes").alias("minutes"),
        )
    )
    player = dims["dim_player"]
    rows = key_lookup(rows, player, "player_id", "player_id", "player_tk", "player_tk", "inner")
    rows = key_lookup(rows, player, "opponent_id", "player_id", "player_tk", "opponent_player_tk", "inner")
    rows = key_lookup(rows, dims["dim_tournament"], "tournament_id", "tournament_id", "tournament_tk", "tournament_tk", "inner")
    rows = key_lookup(rows, dims["dim_country"], "country_id", "country_id", "country_tk", "country_tk", "inner")
    rows = key_lookup(rows, dims["dim_date"], "date", "date", "date_tk", "date_tk", "inner")
    rows = sentinel_key_join(rows, dims["dim_match_info"], MATCH_INFO_COLUMNS, ["match_info_tk"], "inner")
    return rows.select(*FACT_KEYS, *FACT_MEASURES)


def fact_single_source(src: Sources, dims: dict[str, DataFrame]) -> DataFrame:
    head = ["date_tk", "tournament_tk", "match_num", "player_tk"]
    order = head + [c for c in [*FACT_KEYS, *FACT_MEASURES] if c not in head]
    return dense_sequence(fact_rows(src, dims), order, "fact_player_match_tk", total_order=True).select(*FACT_COLUMNS)


def load_single_source_star(src: Sources, store: TableStore, preview_rows: int = 5) -> DataFrame:
    """Rebuild the six star tables in ``store``: each is written to new files
    first; then the old tables are dropped (fact first) and the dimensions and
    the fact are registered over the new files. A short readable preview is
    shown and the six row counts are returned.
    """
    from starforge.plans.reports import preview

    staged = {}
    dims = {}
    for name, df in build_dimensions(src).items():
        staged[name] = store.stage(name, df)
        dims[name] = store.spark.read.parquet(staged[name])
    staged["fact_player_match"] = store.stage("fact_player_match", fact_single_source(src, dims))
    store.drop("fact_player_match", *DIMENSIONS)
    for name in [*DIMENSIONS, "fact_player_match"]:
        store.register(name, staged[name])
    tables = {name: store.read(name) for name in STAR_TABLES}
    show_rows("first facts", preview(tables, preview_rows))
    return store.row_counts(STAR_TABLES)
