"""The player-match star schema: five dimensions and one fact.

Two sources feed it: the five tables of the relational match database and a
cleaned wide batch of newer matches (``match_batch``-shaped rows). Text is
normalised the same way on both sides, the database row wins wherever both
sources describe the same entity, and every surrogate key is dense (1..n) in
a stated order, so a rebuild on the same input gives the same tables.

Dimensions are small next to the fact but are not assumed small: each is
built with partial aggregation and numbered with the distributed dense key.
Dimensions that a count proves small are broadcast into the fact's key
lookups; the others are joined by shuffle, with adaptive execution splitting
skewed keys (popular players, a very large tournament edition).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import date_parts, iso_date
from starforge.functions.numbers import whole_int
from starforge.functions.roles import opponent_of
from starforge.functions.text import seed_text, title_name, trim_spaces
from starforge.operators.joins import key_lookup, null_safe_key_join, small_table
from starforge.operators.keys import dense_sequence, first_per_key
from starforge.operators.reshape import stack_distinct, union_all, unpivot_roles
from starforge.plans.matches import MATCH_ORDER_KEYS, match_order
from starforge.sources.schemas import COUNTER_CODES, COUNTER_NAMES, DATABASE_TABLES, INPUT_TABLES, STAGING_ROWS
from starforge.sources.store import materialize

MATCH_INFO_COLUMNS = ["score", "best_of", "round", "seed", "entry", "rank"]
MATCH_INFO_ORDER = ["round", "best_of", "score", "seed", "entry", "rank"]
FACT_MEASURES = ["is_winner", "match_num", *COUNTER_NAMES, "rank_points", "minutes"]
FACT_KEYS = ["date_tk", "player_tk", "opponent_player_tk", "tournament_tk", "country_tk", "match_info_tk"]
FACT_COLUMNS = ["fact_player_match_tk", *FACT_KEYS, *FACT_MEASURES]
DIMENSIONS = ["dim_player", "dim_tournament", "dim_country", "dim_date", "dim_match_info"]
STAR_TABLES = [*DIMENSIONS, "fact_player_match"]
STAGING_COLUMNS = STAGING_ROWS.fieldNames()


@dataclass
class Sources:
    """The star's inputs: the database tables by relational name, and the batch."""

    country: DataFrame
    tournament: DataFrame
    player: DataFrame
    match: DataFrame
    player_match_stats: DataFrame
    batch: DataFrame

    @classmethod
    def of(cls, database: dict[str, DataFrame], batch: DataFrame) -> "Sources":
        return cls(batch=batch, **{name: database[name] for name in DATABASE_TABLES})

    @classmethod
    def batch_only(cls, spark: SparkSession, batch: DataFrame) -> "Sources":
        """Sources in which the database holds no rows at all."""
        empty = {
            name: spark.createDataFrame([], INPUT_TABLES[stored]) for name, stored in DATABASE_TABLES.items()
        }
        return cls(batch=batch, **empty)


# ---------------------------------------------------------------- staging rows


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def stats_with_match(src: Sources) -> DataFrame:
    """Every stats row with its match (inner), columns prefixed ``s_`` and ``m_``."""
    s = _prefixed(src.player_match_stats, "s_")
    m = _prefixed(src.match, "m_")
    return s.join(m, F.col("s_match_fk") == F.col("m_id"))


def relational_staging_rows(src: Sources) -> DataFrame:
    """Fact staging rows from the database: one per stats row that has its
    match, tournament and player; the player's country is optional."""
    t = _prefixed(small_table(src.tournament).select("id", "start_date"), "t_")
    p = _prefixed(small_table(src.player).select("id", "country_fk"), "p_")
    c = _prefixed(src.country, "c_")
    rows = (
        stats_with_match(src)
        .join(t, F.col("m_tournament_fk") == F.col("t_id"))
        .join(p, F.col("s_player_fk") == F.col("p_id"))
        .join(c, F.col("p_country_fk") == F.col("c_id"), "left")
    )
    return rows.select(
        F.col("t_start_date").alias("date"),
        F.col("s_player_fk").alias("player_id"),
        opponent_of("s_player_fk", "m_winner_fk", "m_loser_fk").alias("opponent_player_id"),
        F.col("t_id").alias("tournament_id"),
        title_name("c_name").alias("country_name"),
        trim_spaces("m_score").alias("score"),
        F.col("m_best_of").alias("best_of"),
        trim_spaces("m_round").alias("round"),
        seed_text("s_seed").alias("seed"),
        trim_spaces("s_entry").alias("entry"),
        F.col("s_rank").alias("rank"),
        F.col("s_is_winner").alias("is_winner"),
        F.col("m_match_num").alias("match_num"),
        *[F.col(f"s_{n}").alias(n) for n in COUNTER_NAMES],
        F.col("s_rank_points").alias("rank_points"),
        F.col("m_minutes").alias("minutes"),
    )


def _wide_side(me: str, other: str, counter_prefix: str, is_winner: int) -> dict:
    return {
        "date": iso_date("tourney_date"),
        "player_id": F.col(f"{me}_id").cast("long"),
        "opponent_player_id": F.col(f"{other}_id").cast("long"),
        "tournament_id": F.col("tourney_id").cast("long"),
        "country_name": title_name(f"{me}_country"),
        "score": trim_spaces("score"),
        "best_of": whole_int("best_of"),
        "round": trim_spaces("round"),
        "seed": seed_text(f"{me}_seed"),
        "entry": trim_spaces(f"{me}_entry"),
        "rank": whole_int(f"{me}_rank"),
        "is_winner": F.lit(is_winner),
        "match_num": whole_int("match_num"),
        **{name: whole_int(f"{counter_prefix}_{code}") for code, name in zip(COUNTER_CODES, COUNTER_NAMES)},
        "rank_points": whole_int(f"{me}_rank_points"),
        "minutes": whole_int("minutes"),
    }


def wide_staging_rows(batch: DataFrame, carry: dict[str, str] | None = None) -> DataFrame:
    """Fact staging rows from wide match rows: the winner's row, then the loser's.

    ``carry`` names columns that both rows take over, by the names they get.
    """
    carried = {name: F.col(c) for name, c in (carry or {}).items()}
    return unpivot_roles(
        batch,
        {
            "winner": carried | _wide_side("winner", "loser", "w", 1),
            "loser": carried | _wide_side("loser", "winner", "l", 0),
        },
    )


def staging_rows(src: Sources) -> DataFrame:
    """Staging rows of both sources together, not de-duplicated."""
    return relational_staging_rows(src).unionByName(wide_staging_rows(src.batch))


# ------------------------------------------------------------------ dimensions


def _batch_order(batch: DataFrame) -> list:
    return [F.col(c) for c in match_order(batch.columns)]


def player_candidates(src: Sources) -> DataFrame:
    """Player rows from both sources with a priority and an order to pick by."""
    batch_order = _batch_order(src.batch)
    c = _prefixed(src.country, "c_")
    db = src.player.join(c, F.col("country_fk") == F.col("c_id"), "left").select(
        F.col("id").alias("player_id"),
        title_name("name").alias("name"),
        trim_spaces("hand").alias("hand"),
        F.col("height").cast("int").alias("height"),
        title_name("c_name").alias("country_name"),
        title_name("c_region").alias("region"),
        F.struct(F.lit(0).alias("source"), F.lit(0).alias("role"), F.struct(F.col("id"), F.col("name"), F.col("hand"), F.col("height"), F.col("country_fk")).alias("db"), F.lit(None).alias("batch")).alias("_pick"),
    )

    def side(me: str, role: int) -> dict:
        return {
            "player_id": F.col(f"{me}_id").cast("long"),
            "name": title_name(f"{me}_name"),
            "hand": trim_spaces(f"{me}_hand"),
            "height": whole_int(f"{me}_ht"),
            "country_name": title_name(f"{me}_country"),
            "_pick": F.struct(F.lit(1).alias("source"), F.lit(role).alias("role"), F.lit(None).alias("db"), F.struct(*batch_order).alias("batch")),
        }

    wide = unpivot_roles(src.batch, {"winner": side("winner", 0), "loser": side("loser", 1)})
    return _align_pick(db, wide)


def _align_pick(db: DataFrame, wide: DataFrame) -> DataFrame:
    """Union database and batch candidates, giving ``_pick`` one common struct type.

    The batch has no region, so its rows get NULL.
    """
    db_struct = db.schema["_pick"].dataType["db"].dataType
    batch_struct = wide.schema["_pick"].dataType["batch"].dataType

    def retype(df: DataFrame) -> DataFrame:
        p = F.col("_pick")
        return df.withColumn(
            "_pick",
            F.struct(
                p["source"].alias("source"),
                p["role"].alias("role"),
                p["db"].cast(db_struct).alias("db"),
                p["batch"].cast(batch_struct).alias("batch"),
            ),
        )

    return union_all([retype(db), retype(wide)], allow_missing=True)


def _earliest(candidates: DataFrame, key: str) -> DataFrame:
    """For each ``key``, the candidates with the first source, role, tournament and match number.

    The first candidate is one of them. Most others go before whole matches have to be sorted.
    """
    pick = F.col("_pick")
    tournament, match = (pick["batch"][c] for c in MATCH_ORDER_KEYS[:2])
    number = lambda value, digits: F.lit(str(value)).cast(f"decimal({digits})")
    # One number sorts as the four values do, so no rows are sorted here. A missing value comes before all others.
    place = (
        (2 * pick["source"] + pick["role"]).cast("decimal(1)") * number(10**30, 31)
        + F.coalesce(tournament.cast("decimal(19)"), number(-(2**63) - 1, 19)) * number(10**10, 11)
        + F.coalesce(match.cast("decimal(10)"), number(-(2**31) - 1, 10))
    )
    placed = candidates.withColumn("_place", place)
    first = materialize(placed.groupBy(key).agg(F.min("_place").alias("_place")), "first-places")
    return placed.join(small_table(first), [key, "_place"], "left_semi").drop("_place")


def players(src: Sources) -> DataFrame:
    """One row per player id: the database row if any, else the first batch
    appearance (winners before losers, each in match order)."""
    candidates = player_candidates(src).where(F.col("player_id").isNotNull() & F.col("name").isNotNull())
    return first_per_key(_earliest(candidates, "player_id"), ["player_id"], ["_pick"], ["name", "hand", "height", "country_name", "region"])


def dim_player(src: Sources) -> DataFrame:
    """The players with a dense key."""
    return numbered_members("dim_player", players(src))


def tournament_candidates(src: Sources) -> DataFrame:
    batch_order = _batch_order(src.batch)
    c = _prefixed(src.country, "c_")
    db = src.tournament.join(c, F.col("country_fk") == F.col("c_id"), "left").select(
        F.col("id").alias("tournament_id"),
        title_name("name").alias("name"),
        title_name("surface").alias("surface"),
        F.col("draw_size").alias("draw_size"),
        trim_spaces("level").alias("level"),
        title_name("city").alias("city"),
        title_name("c_name").alias("country_name"),
        title_name("c_region").alias("region"),
        F.struct(F.lit(0).alias("source"), F.lit(0).alias("role"), F.struct(*[F.col(x) for x in src.tournament.columns]).alias("db"), F.lit(None).alias("batch")).alias("_pick"),
    )
    wide = src.batch.select(
        F.col("tourney_id").cast("long").alias("tournament_id"),
        title_name("tourney_name").alias("name"),
        title_name("surface").alias("surface"),
        whole_int("draw_size").alias("draw_size"),
        trim_spaces("tourney_level").alias("level"),
        title_name("tourney_city").alias("city"),
        title_name("tourney_country").alias("country_name"),
        F.struct(F.lit(1).alias("source"), F.lit(0).alias("role"), F.lit(None).alias("db"), F.struct(*batch_order).alias("batch")).alias("_pick"),
    )
    return _align_pick(db, wide)


def tournaments(src: Sources) -> DataFrame:
    """One row per tournament id: the database row if any, else the first batch
    row in match order."""
    candidates = tournament_candidates(src).where(
        F.col("tournament_id").isNotNull() & F.col("name").isNotNull()
    )
    attrs = ["name", "surface", "draw_size", "level", "city", "country_name", "region"]
    return first_per_key(_earliest(candidates, "tournament_id"), ["tournament_id"], ["_pick"], attrs)


def dim_tournament(src: Sources) -> DataFrame:
    """The tournaments with a dense key."""
    return numbered_members("dim_tournament", tournaments(src))


def countries(src: Sources) -> DataFrame:
    """One row per normalised country name: database data first (smallest id),
    else a name seen only in the batch with NULL id, population and region."""
    db = src.country.select(
        F.col("id").alias("country_id"),
        title_name("name").alias("name"),
        F.col("population").alias("population"),
        title_name("region").alias("region"),
        F.lit(0).alias("_source"),
    )
    names = stack_distinct(
        src.batch.select(*[title_name(c).alias(c) for c in ("tourney_country", "winner_country", "loser_country")]),
        ["tourney_country", "winner_country", "loser_country"],
    )
    wide = names.select(
        F.lit(None).cast("long").alias("country_id"),
        "name",
        F.lit(None).cast("long").alias("population"),
        F.lit(None).cast("string").alias("region"),
        F.lit(1).alias("_source"),
    )
    candidates = db.unionByName(wide).where(F.col("name").isNotNull())
    chosen = first_per_key(
        candidates, ["name"], ["_source", "country_id", "population", "region"], ["country_id", "population", "region"]
    )
    return chosen.select("country_id", "name", "population", "region")


def dim_country(src: Sources) -> DataFrame:
    """The countries with a dense key."""
    return numbered_members("dim_country", countries(src))


def dates(src: Sources) -> DataFrame:
    """Distinct tournament start dates of both sources with their calendar parts."""
    found = src.tournament.select(F.col("start_date").alias("date")).unionByName(
        src.batch.select(iso_date("tourney_date").alias("date"))
    )
    distinct = found.where(F.col("date").isNotNull()).distinct()
    return distinct.select("date", *[v.alias(k) for k, v in date_parts("date").items()])


def dim_date(src: Sources) -> DataFrame:
    """The dates with a dense key."""
    return numbered_members("dim_date", dates(src))


def match_info_rows(src: Sources) -> DataFrame:
    """The six match-info attributes of every database stats row (with its
    match) and of both sides of every batch row, normalised."""
    db = stats_with_match(src).select(
        trim_spaces("m_score").alias("score"),
        F.col("m_best_of").alias("best_of"),
        trim_spaces("m_round").alias("round"),
        seed_text("s_seed").alias("seed"),
        trim_spaces("s_entry").alias("entry"),
        F.col("s_rank").alias("rank"),
    )
    wide = wide_staging_rows(src.batch).select(*MATCH_INFO_COLUMNS)
    return db.unionByName(wide)


def match_infos(src: Sources) -> DataFrame:
    """Distinct attribute combinations, NULL equal to NULL."""
    return match_info_rows(src).distinct()


def dim_match_info(src: Sources) -> DataFrame:
    """The attribute combinations with a dense key."""
    return numbered_members("dim_match_info", match_infos(src))


@dataclass(frozen=True)
class Dimension:
    """A dimension's key, what tells its members apart, the order that numbers them, and where they come from."""

    key: str
    natural: list[str]
    order: list[str]
    members: Callable[[Sources], DataFrame]


DIMENSION_PLANS = {
    "dim_player": Dimension("player_tk", ["player_id"], ["player_id", "name"], players),
    "dim_tournament": Dimension("tournament_tk", ["tournament_id"], ["tournament_id", "name"], tournaments),
    "dim_country": Dimension("country_tk", ["name"], ["name"], countries),
    "dim_date": Dimension("date_tk", ["date"], ["date"], dates),
    "dim_match_info": Dimension("match_info_tk", MATCH_INFO_COLUMNS, MATCH_INFO_ORDER, match_infos),
}


def numbered_members(name: str, members: DataFrame, start: int = 1) -> DataFrame:
    """The members of a dimension with dense keys from ``start`` on."""
    plan = DIMENSION_PLANS[name]
    staged = materialize(members, name.replace("_", "-"))
    return dense_sequence(staged, plan.order, plan.key, start, stable_input=True).select(plan.key, *members.columns)


# ------------------------------------------------------------------------ fact


def keyed_fact_rows(staging: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap natural keys for the six surrogate keys by left joins.

    A miss leaves a NULL key and keeps the row; each dimension is unique on
    its natural key, so no row is multiplied.
    """
    date = small_table(dims["dim_date"]).select("date", "date_tk")
    country = dims["dim_country"].select("name", "country_tk")
    player = small_table(dims["dim_player"]).select("player_id", "player_tk")
    tournament = small_table(dims["dim_tournament"]).select("tournament_id", "tournament_tk")
    rows = key_lookup(staging, date, "date", "date", "date_tk", "date_tk")
    rows = key_lookup(rows, player, "player_id", "player_id", "player_tk", "player_tk")
    rows = key_lookup(rows, player, "opponent_player_id", "player_id", "player_tk", "opponent_player_tk")
    rows = key_lookup(rows, tournament, "tournament_id", "tournament_id", "tournament_tk", "tournament_tk")
    rows = key_lookup(rows, country, "country_name", "name", "country_tk", "country_tk")
    rows = null_safe_key_join(rows, dims["dim_match_info"], MATCH_INFO_COLUMNS, ["match_info_tk"])
    return rows.select(*FACT_KEYS, *FACT_MEASURES)


def number_facts(keyed: DataFrame, start: int = 1) -> DataFrame:
    """Add the dense fact key in (date, tournament, match, player) order, ties
    broken by the remaining columns in stored order."""
    head = ["date_tk", "tournament_tk", "match_num", "player_tk"]
    order = head + [c for c in [*FACT_KEYS, *FACT_MEASURES] if c not in head]
    numbered = dense_sequence(keyed, order, "fact_player_match_tk", start, total_order=True)
    return numbered.select(*FACT_COLUMNS)


def fact_player_match(src: Sources, dims: dict[str, DataFrame]) -> DataFrame:
    return number_facts(keyed_fact_rows(staging_rows(src), dims))


def build_dimensions(src: Sources, stage=None) -> dict[str, DataFrame]:
    """The five dimensions, each staged once (by ``stage``, default
    :func:`materialize`) so that the fact and the stored tables see the same keys."""
    stage = stage or (lambda name, df: materialize(df, name.replace("_", "-")))
    built = {
        "dim_player": dim_player(src),
        "dim_tournament": dim_tournament(src),
        "dim_country": dim_country(src),
        "dim_date": dim_date(src),
        "dim_match_info": dim_match_info(src),
    }
    return {name: stage(name, df) for name, df in built.items()}


def expected_fact_rows(src: Sources) -> DataFrame:
    """One row, ``expected``: two fact rows for every database and batch match."""
    db = src.match.agg(F.count(F.lit(1)).alias("n"))
    batch = src.batch.agg(F.count(F.lit(1)).alias("b"))
    return db.select((2 * (F.col("n") + batch.scalar())).cast("long").alias("expected"))


def star_loss_report(src: Sources) -> DataFrame:
    """Per tournament of the database's matches: why its facts are fewer or more than two per match.

    Every stats row that is no fact is counted under one cause, the first that applies: its
    tournament is not found, or its player. ``n_no_stats`` counts the stats rows that do not exist
    (negative if there are too many), so the three causes add up to ``expected - facts``.
    """
    match = src.match.select(F.col("id").alias("m_id"), "tournament_fk")
    player = src.player.select(F.col("id").alias("p_id"))
    found = src.tournament.select(F.col("id").alias("t_id"))
    stats = (
        src.player_match_stats.select("match_fk", "player_fk")
        .join(match, F.col("match_fk") == F.col("m_id"))
        .join(player, F.col("player_fk") == F.col("p_id"), "left")
    )
    rows = match.select("tournament_fk", F.lit(1).alias("match"), F.lit(0).alias("stats"), F.lit(0).alias("named")).unionByName(
        stats.select("tournament_fk", F.lit(0).alias("match"), F.lit(1).alias("stats"), F.col("p_id").isNotNull().cast("int").alias("named"))
    )
    totals = rows.groupBy("tournament_fk").agg(*[F.sum(c).alias(c) for c in ("match", "stats", "named")])
    known, none = F.col("t_id").isNotNull(), F.lit(0).cast("long")
    return totals.join(found, F.col("tournament_fk") == F.col("t_id"), "left").select(
        F.col("tournament_fk").alias("tournament_id"),
        known.alias("tournament_found"),
        F.col("match").alias("matches"),
        (2 * F.col("match")).alias("expected"),
        F.when(known, F.col("named")).otherwise(none).alias("facts"),
        (2 * F.col("match") - F.col("stats")).alias("n_no_stats"),
        F.when(known, none).otherwise(F.col("stats")).alias("n_no_tournament"),
        F.when(known, F.col("stats") - F.col("named")).otherwise(none).alias("n_no_player"),
    )
