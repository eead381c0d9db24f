"""Runnable jobs: each takes a session and the folder holding the input tables
(``<name>.parquet`` per table) and returns its result as a DataFrame.

Jobs that store tables keep them under the session's ``spark.checkpoint.dir``:
loads replace the tables of a database, which belongs to one input folder unless it is named,
streams add to their staged tables, and CSV shares go to a new folder each time. All return what they stored.
Reports read the stored star, and build it only if there is none.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.roles import opponent_of
from starforge.functions.text import seed_text, title_name
from starforge.operators import checks as chk
from starforge.operators import clean as cln
from starforge.operators import profile as prof
from starforge.operators.joins import null_safe_key_join, role_playing, sentinel_key_join
from starforge.operators.keys import dense_sequence
from starforge.operators.lookup import decode_codes as decode_codes_op
from starforge.operators.lookup import enrich_with_defaults as enrich_op
from starforge.operators.lookup import lookup_enrich as lookup_enrich_op
from starforge.operators.reshape import stack_distinct
from starforge.operators.reshape import unpivot_roles as unpivot_roles_op
from starforge.operators.sample import sample_fraction as sample_op
from starforge.operators.sample import split_complement as split_op
from starforge.plans import forecast, matches, prestige, relational, reports, rollup, scores, single_source, star, warehouse
from starforge.plans.explore import explore, show_exploration
from starforge.session import checkpoint_root, run_folder
from starforge.sources.loads import GrowingTables
from starforge.sources.schemas import COUNTER_CODES, COUNTER_NAMES
from starforge.sources.store import TableStore, materialize, open_store
from starforge.sources.tables import read_database, read_table, table_path


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_matches")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.clean_matches(
        _raw(spark, data_dir),
        read_table(spark, data_dir, "venue_lookup"),
        read_table(spark, data_dir, "ioc_countries"),
    )


def _sources(spark: SparkSession, data_dir: str) -> star.Sources:
    return star.Sources.of(read_database(spark, data_dir), read_table(spark, data_dir, "match_batch"))


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_batch")


def _level_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.without_team_cup(_raw(spark, data_dir))


# ------------------------------------------------------------------ profiling


def explore_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: position, type, row count, missing and distinct values.

    The first rows in match order and the most frequent values are shown on the way.
    """
    found = explore(_raw(spark, data_dir))
    show_exploration(found)
    return found.profile


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw file and of its cleaned rows."""
    return prof.shape(_raw(spark, data_dir), "raw").unionByName(prof.shape(_clean(spark, data_dir), "clean"))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the raw file with the types it stores them in."""
    return prof.schema_table(spark.read.parquet(table_path(data_dir, "raw_matches")))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_counts(_raw(spark, data_dir))


def profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.distinct_counts(_raw(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.ordered_value_counts(_raw(spark, data_dir))


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = prof.duplicate_row_count(_raw(spark, data_dir)).select(F.lit("raw").alias("stage"), "n_duplicates")
    clean = prof.duplicate_row_count(_clean(spark, data_dir)).select(F.lit("clean").alias("stage"), "n_duplicates")
    return raw.unionByName(clean)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_distinct_counts(_raw(spark, data_dir))


# ------------------------------------------------------------------- cleaning


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete, enriched rows of the raw match file."""
    return _clean(spark, data_dir)


def preprocess_raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows labelled with their share ('20' or '80'); both shares are
    also written as CSV folders under a fresh run folder."""
    result = matches.preprocess(
        _raw(spark, data_dir),
        read_table(spark, data_dir, "venue_lookup"),
        read_table(spark, data_dir, "ioc_countries"),
        output_dir=run_folder(spark, "preprocess"),
    )
    return result.rows


def rejected_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw matches that cleaning drops or cannot read, with the reason, stored in a table of their own."""
    rejected = matches.rejected_matches(
        _raw(spark, data_dir),
        read_table(spark, data_dir, "venue_lookup"),
        read_table(spark, data_dir, "ioc_countries"),
    )
    store = open_store(spark, f"rejected_{_short_name(data_dir)}")
    store.overwrite("rejected_matches", rejected)
    return store.read("rejected_matches")


def filter_exclude_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return _level_filtered(spark, data_dir)


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tournament ids with their integer value. A bad id stops the job before it returns anything."""
    ids = _level_filtered(spark, data_dir).select("tourney_id", F.col("tourney_id").alias("tourney_num")).distinct()
    return cln.normalize_id(ids, "tourney_num")


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tournament dates in both forms. A bad date stops the job before it returns anything."""
    dates = _level_filtered(spark, data_dir).select("tourney_date", F.col("tourney_date").alias("start_date")).distinct()
    return cln.parse_compact_date(dates, "start_date")


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [
        "tourney_id", "match_num", "winner_id", "loser_id", "winner_seed", "loser_seed",
        "winner_entry", "loser_entry", "winner_rank", "loser_rank", "winner_rank_points", "loser_rank_points",
    ]
    return cln.fill_defaults(_raw(spark, data_dir).select(*cols), matches.MISSING_DEFAULTS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _level_filtered(spark, data_dir).select(
        "tourney_id", "match_num", "winner_id", "loser_id", "winner_ht", "loser_ht"
    )
    return cln.impute_median(rows, matches.HEIGHT_COLUMNS)


def _median_sides(one_row: DataFrame, name: str) -> DataFrame:
    return one_row.select(
        F.inline(
            F.array(
                F.struct(F.lit("winner").alias("side"), F.col("winner_ht").alias(name)),
                F.struct(F.lit("loser").alias("side"), F.col("loser_ht").alias(name)),
            )
        )
    )


def exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    medians = cln.exact_medians(_level_filtered(spark, data_dir), matches.HEIGHT_COLUMNS)
    return _median_sides(medians, "median_ht")


def approx_median_height(spark: SparkSession, data_dir: str) -> DataFrame:
    medians = cln.approx_medians(_level_filtered(spark, data_dir), matches.HEIGHT_COLUMNS)
    return _median_sides(medians, "approx_median_ht")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cln.drop_incomplete_rows(_raw(spark, data_dir).drop(*matches.AGE_COLUMNS))


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_op(materialize(_clean(spark, data_dir), "clean-matches"), 0.2, 1)


def split_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_op(materialize(_clean(spark, data_dir), "clean-matches"), 0.2, 1)


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    names = stack_distinct(_raw(spark, data_dir), ["winner_name", "loser_name"], "name")
    return names.select("name", title_name("name").alias("normalized"))


def number_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = read_table(spark, data_dir, "db_player_match_stats").select("seed").where(F.col("seed").isNotNull()).distinct()
    return seeds.select("seed", seed_text("seed").alias("seed_text"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["tourney_id", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date"]
    return _raw(spark, data_dir).select(*cols).distinct()


# -------------------------------------------------------------------- lookups


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _raw(spark, data_dir).select("tourney_id", "match_num", "winner_id", "loser_id", "tourney_name")
    return lookup_enrich_op(rows, read_table(spark, data_dir, "venue_lookup"))


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _raw(spark, data_dir).select("tourney_id", "match_num", "winner_id", "loser_id", "winner_ioc", "loser_ioc")
    return decode_codes_op(
        rows, read_table(spark, data_dir, "ioc_countries"), {"winner_ioc": "winner_country", "loser_ioc": "loser_country"}
    )


def stack_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_distinct(_batch(spark, data_dir), relational.COUNTRY_COLUMNS, "name")


def enrich_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    names = stack_distinct(_batch(spark, data_dir), relational.COUNTRY_COLUMNS, "name")
    return enrich_op(names, read_table(spark, data_dir, "country_stats"))


def unpivot_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    def side(me: str, other: str, prefix: str, flag: int) -> dict:
        return {
            "role": F.lit("winner" if flag else "loser"),
            "player_id": F.col(f"{me}_id"),
            "opponent_id": F.col(f"{other}_id"),
            "is_winner": F.lit(flag),
            **{a: F.col(f"{me}_{a}") for a in ("name", "hand", "ht", "country", "seed", "entry", "rank", "rank_points")},
            **{name: F.col(f"{prefix}_{code}") for code, name in zip(COUNTER_CODES, COUNTER_NAMES)},
        }

    return unpivot_roles_op(
        _batch(spark, data_dir),
        {"winner": side("winner", "loser", "w", 1), "loser": side("loser", "winner", "l", 0)},
        carry=["tourney_id", "match_num"],
    )


# ---------------------------------------------------------------------- joins


def join_computed_key(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = read_table(spark, data_dir, "db_player_match_stats").select("id", "match_fk", "player_fk")
    match = read_table(spark, data_dir, "db_match").select(F.col("id").alias("m_id"), "winner_fk", "loser_fk")
    player = read_table(spark, data_dir, "db_player").select(F.col("id").alias("p_id"), F.col("name").alias("opponent_name"))
    rows = stats.join(match, stats.match_fk == match.m_id).select(
        "id", opponent_of("player_fk", "winner_fk", "loser_fk").alias("opponent_id")
    )
    return rows.join(player, rows.opponent_id == player.p_id).select("id", "opponent_id", "opponent_name")


def join_role_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    match = read_table(spark, data_dir, "db_match").select("id", "winner_fk", "loser_fk")
    player = read_table(spark, data_dir, "db_player")
    named = role_playing(
        match, player, "id", {"winner_fk": {"name": "winner_name"}, "loser_fk": {"name": "loser_name"}}
    )
    return named.select("id", "winner_name", "loser_name")


def join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _sources(spark, data_dir)
    dim = star.dim_match_info(src)
    rows = star.stats_with_match(src).select(
        F.col("s_id").alias("id"),
        F.trim("m_score").alias("score"),
        F.col("m_best_of").alias("best_of"),
        F.trim("m_round").alias("round"),
        seed_text("s_seed").alias("seed"),
        F.trim("s_entry").alias("entry"),
        F.col("s_rank").alias("rank"),
    )
    return null_safe_key_join(rows, dim, star.MATCH_INFO_COLUMNS, ["match_info_tk"], "inner").select("id", "match_info_tk")


def join_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _sources(spark, data_dir)
    dim = single_source.dim_match_info(src)
    rows = star.stats_with_match(src).select(
        F.col("s_id").alias("id"),
        F.col("m_score").alias("score"),
        F.col("m_best_of").alias("best_of"),
        F.col("m_round").alias("round"),
        F.col("s_seed").alias("seed"),
        F.col("s_entry").alias("entry"),
        F.col("s_rank").alias("rank"),
    )
    return sentinel_key_join(rows, dim, star.MATCH_INFO_COLUMNS, ["match_info_tk"], "inner").select("id", "match_info_tk")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    match = read_table(spark, data_dir, "db_match").select("id", "tournament_fk", "match_num")
    return dense_sequence(match, ["tournament_fk", "match_num", "id"], "seq", stable_input=True).select("id", "seq")


# ----------------------------------------------------------------- relational


def _relational(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return relational.build_relational(
        _batch(spark, data_dir), read_table(spark, data_dir, "country_stats"), stable_input=True
    )


def rel_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.rel_country(_batch(spark, data_dir), read_table(spark, data_dir, "country_stats"))


def rel_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _batch(spark, data_dir)
    country = materialize(relational.rel_country(batch, read_table(spark, data_dir, "country_stats")), "rel-country")
    return relational.rel_tournament(batch, country)


def rel_player(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = _batch(spark, data_dir)
    country = materialize(relational.rel_country(batch, read_table(spark, data_dir, "country_stats")), "rel-country")
    return relational.rel_player(batch, country)


def rel_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.rel_match(relational.numbered_matches(_batch(spark, data_dir), stable_input=True))


def rel_player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.rel_player_match_stats(relational.numbered_matches(_batch(spark, data_dir), stable_input=True))


def load_relational_schema(spark: SparkSession, data_dir: str, database: str = "relational") -> DataFrame:
    """Replace the five tables of ``database``; one row count per table."""
    load = relational.load_relational(
        _batch(spark, data_dir),
        read_table(spark, data_dir, "country_stats"),
        open_store(spark, database),
        stable_input=True,
    )
    return load.counts


# ----------------------------------------------------------------------- star


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_player(_sources(spark, data_dir))


def dim_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_tournament(_sources(spark, data_dir))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_country(_sources(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(_sources(spark, data_dir))


def dim_match_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_match_info(_sources(spark, data_dir))


def fact_rows_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.relational_staging_rows(_sources(spark, data_dir))


def fact_rows_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.wide_staging_rows(_batch(spark, data_dir))


def fact_player_match(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _sources(spark, data_dir)
    return star.fact_player_match(src, star.build_dimensions(src))


def _short_name(path: str) -> str:
    """A name for what belongs to one input path."""
    return hashlib.sha256(path.encode()).hexdigest()[:16]


def _star_store(spark: SparkSession, data_dir: str, database: str | None) -> TableStore:
    return open_store(spark, database or f"star_{_short_name(data_dir)}")


def star_etl(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Build and check the two-source star and replace the stored one; one row count per table."""
    return warehouse.load_star(_sources(spark, data_dir), _star_store(spark, data_dir, database)).counts


def _stored_star(spark: SparkSession, data_dir: str, database: str | None) -> dict[str, DataFrame]:
    store = _star_store(spark, data_dir, database)
    if not all(map(store.exists, star.STAR_TABLES)):
        warehouse.load_star(_sources(spark, data_dir), store)
    return warehouse.star_tables(store)


def star_append_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the match batch to the star of this folder's database, and return all stored facts.

    The first call stores the database's own star. A batch that is in the star already is not added again.
    """
    tables = GrowingTables(spark, f"{checkpoint_root(spark)}/starforge/growing-star/{_short_name(data_dir)}")
    if not tables.loads():
        warehouse.store_database_star(read_database(spark, data_dir), tables)
    warehouse.append_batch(_batch(spark, data_dir), tables)
    return tables.read("fact_player_match")


def warehouse_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and split the raw file, load one share into the relational tables, build the star from
    these and the other share, and return its facts with their natural keys."""
    load = warehouse.warehouse_from_raw(
        _raw(spark, data_dir),
        read_table(spark, data_dir, "venue_lookup"),
        read_table(spark, data_dir, "ioc_countries"),
        read_table(spark, data_dir, "country_stats"),
        run_folder(spark, "from-raw"),
        open_store(spark, "raw_relational"),
        open_store(spark, "raw_star"),
    )
    return reports.natural_facts(warehouse.star_tables(load.store))


def union_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player records of both sources in one table; the batch has no region."""
    return star.player_candidates(_sources(spark, data_dir)).drop("_pick")


def star_flat_export(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The 44-column flat export of the stored star, in record order."""
    return reports.flat_export(_stored_star(spark, data_dir, database))


def star_preview(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Five facts of the stored star with names in place of keys."""
    return reports.preview(_stored_star(spark, data_dir, database))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _sources(spark, data_dir)
    fact = star.keyed_fact_rows(star.staging_rows(src), star.build_dimensions(src))
    return chk.row_count_check(star.expected_fact_rows(src), fact)


def star_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tournament, why the database's matches give fewer or more facts than two each."""
    return star.star_loss_report(_sources(spark, data_dir))


def check_null_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _sources(spark, data_dir)
    fact = star.keyed_fact_rows(star.staging_rows(src), star.build_dimensions(src))
    return chk.null_counts_in(fact, star.FACT_KEYS)


def star_single_source(spark: SparkSession, data_dir: str, database: str = "star_single") -> DataFrame:
    """Replace the star in ``database`` by one of the relational tables alone; one row count per table."""
    src = _sources(spark, data_dir)
    return single_source.load_single_source_star(src, open_store(spark, database))


def fact_single_source(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _sources(spark, data_dir)
    dims = {name: materialize(df, name.replace("_", "-")) for name, df in single_source.build_dimensions(src).items()}
    return single_source.fact_single_source(src, dims)


# --------------------------------------------------------------------- checks


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    db = read_database(spark, data_dir)
    parts = [
        chk.duplicate_keys(db["country"], "id", "db_country"),
        chk.duplicate_keys(db["country"], "name", "db_country"),
        chk.duplicate_keys(db["tournament"], "id", "db_tournament"),
        chk.duplicate_keys(db["player"], "id", "db_player"),
        chk.duplicate_keys(db["match"], "id", "db_match"),
        chk.duplicate_keys(db["player_match_stats"], "id", "db_player_match_stats"),
    ]
    editions = _raw(spark, data_dir).select(
        "tourney_id", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date"
    ).distinct()
    parts.append(chk.duplicate_keys(editions, "tourney_id", "raw_matches"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_DB_RULES = [replace(rule, table=f"db_{rule.table}") for rule in relational.COLUMN_RULES]
_DB_FOREIGN_KEYS = [
    replace(key, child_table=f"db_{key.child_table}", parent_table=f"db_{key.parent_table}") for key in relational.FOREIGN_KEYS
]


def _stored_database(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {stored: read_table(spark, data_dir, stored) for stored in _database_table_names()}


def _database_table_names() -> list[str]:
    from starforge.sources.schemas import DATABASE_TABLES

    return list(DATABASE_TABLES.values())


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return chk.column_rule_violations(_stored_database(spark, data_dir), _DB_RULES)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return chk.foreign_key_violations(_stored_database(spark, data_dir), _DB_FOREIGN_KEYS)


# ------------------------------------------------------------------ analytics


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.staging_rows(_sources(spark, data_dir))


def player_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_season_summary(_staging(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.head_to_head(_staging(spark, data_dir))


def player_serve_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_serve_profile(_staging(spark, data_dir))


def surface_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    surfaces = star.tournaments(_sources(spark, data_dir)).select("tournament_id", "surface")
    return reports.surface_performance(_staging(spark, data_dir).join(surfaces, "tournament_id", "left"))


# ------------------------------------------------------------------ streaming


def stream_match_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage what the batch holds beyond earlier calls and return all committed rows.

    Every input folder has one checkpoint and one staged table, so a call goes on where the last one ended.
    """
    from starforge.streaming.batches import StagingStream

    source = _short_name(table_path(data_dir, "match_batch"))
    folder = f"{checkpoint_root(spark)}/starforge/stream/{source}"
    stream = StagingStream(
        # A pattern, since a stream reads folders and patterns; it matches this one table only.
        source=table_path(data_dir, "match_batc[h]"),
        base_path=data_dir,
        sink=f"{folder}/staged",
        checkpoint=f"{folder}/checkpoint",
    )
    stream.run_available(spark)
    return stream.staged(spark)


def stream_match_batches_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrivals beyond earlier calls and return all rows that changed a week after it was loaded."""
    from starforge.streaming.arrivals import ArrivalStream

    path = table_path(data_dir, "match_arrivals")
    # A pattern that matches this one table only, as a stream reads folders and patterns.
    stream = ArrivalStream(
        source=table_path(data_dir, "match_arrival[s]"),
        folder=f"{checkpoint_root(spark)}/starforge/arrivals/{_short_name(path)}",
        base_path=data_dir,
    )
    stream.run_available(spark)
    return stream.late_rows(spark)


def player_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of both sources rated by whom they beat."""
    return prestige.player_prestige(_staging(spark, data_dir))


def match_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast winners of the latest season; the model that earlier seasons taught is kept in a new run folder."""
    return forecast.match_forecast(_staging(spark, data_dir), run_folder(spark, "forecast-model"))


def player_rank_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and date: best rank held, rank points, best rank so far and change."""
    return reports.player_rank_trajectory(_staging(spark, data_dir))


def tournament_round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tournament edition and round: matches, average minutes, five-set share, aces."""
    return reports.tournament_round_summary(_staging(spark, data_dir))


def match_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores of both sources, one row per set."""
    return scores.match_sets(_staging(spark, data_dir))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of all facts at every pair of a place level and a time level."""
    src = _sources(spark, data_dir)
    dims = star.build_dimensions(src)
    return rollup.hierarchy_rollup(star.keyed_fact_rows(star.staging_rows(src), dims), dims["dim_tournament"], dims["dim_date"])
