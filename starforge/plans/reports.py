"""Serving queries over the star and analytics over the staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import is_small, small_table
from starforge.plans.star import FACT_KEYS
from starforge.sources.schemas import COUNTER_NAMES, STAGING_ROWS

# Facts that a preview looks at before it looks at all of them.
FIRST_FACTS = 1000


def flat_export(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact with all dimension attributes (44 columns), by ``record_id``.

    Left joins keep every fact; a NULL or unmatched key gives NULL attributes.
    Where all dimensions but the match info are small enough to broadcast, the facts are put in order first and get most
    attributes afterwards, so that these are never shuffled. Otherwise the complete rows are ordered.
    """
    fact = star["fact_player_match"]
    person = ["name", "hand", "height", "country_name", "region"]
    player, country, tournament, date = (small_table(star[name]) for name in ("dim_player", "dim_country", "dim_tournament", "dim_date"))
    in_order = all(map(is_small, (star["dim_player"], star["dim_country"], star["dim_tournament"], star["dim_date"])))
    p = player.select(F.col("player_tk").alias("_p_tk"), *[F.col(c).alias(f"player_{c}") for c in person])
    o = player.select(F.col("player_tk").alias("_o_tk"), *[F.col(c).alias(f"opponent_{c}") for c in person])
    c = country.select(
        F.col("country_tk").alias("_c_tk"),
        F.col("name").alias("country_name"),
        F.col("population").alias("country_population"),
        F.col("region").alias("country_region"),
    )
    t = tournament.select(
        F.col("tournament_tk").alias("_t_tk"),
        F.col("name").alias("tournament_name"),
        "surface",
        "draw_size",
        F.col("level").alias("tournament_level"),
        F.col("city").alias("tournament_city"),
        F.col("country_name").alias("tournament_country_name"),
        F.col("region").alias("tournament_region"),
    )
    d = date.select(F.col("date_tk").alias("_d_tk"), F.col("date").alias("full_date"), "day", "year", "quarter", "month")
    m = star["dim_match_info"].select(
        F.col("match_info_tk").alias("_m_tk"), "score", "round", "best_of", "seed", "entry", "rank"
    )
    rows = fact.join(m, fact.match_info_tk == m._m_tk, "left")
    if in_order:
        rows = rows.repartitionByRange("fact_player_match_tk")
    rows = (
        rows.join(p, F.col("player_tk") == p._p_tk, "left")
        .join(o, F.col("opponent_player_tk") == o._o_tk, "left")
        .join(t, F.col("tournament_tk") == t._t_tk, "left")
        .join(c, F.col("country_tk") == c._c_tk, "left")
        .join(d, F.col("date_tk") == d._d_tk, "left")
    )
    export = rows.select(
        F.col("fact_player_match_tk").alias("record_id"),
        *[f"player_{c}" for c in person],
        *[f"opponent_{c}" for c in person],
        "country_name",
        "country_population",
        "country_region",
        "tournament_name",
        "surface",
        "draw_size",
        "tournament_level",
        "tournament_city",
        "tournament_country_name",
        "tournament_region",
        "full_date",
        "day",
        "year",
        "quarter",
        "month",
        "score",
        "round",
        "best_of",
        "seed",
        "entry",
        "rank",
        "is_winner",
        *COUNTER_NAMES,
        "rank_points",
        "minutes",
    )
    # Broadcast joins leave each row in its range of ids.
    return export.sortWithinPartitions("record_id") if in_order else export.orderBy("record_id")


def natural_facts(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact with the ids and attributes its keys stand for, in the columns of the staging rows."""
    fact = star["fact_player_match"]
    player = small_table(star["dim_player"]).select("player_tk", "player_id")
    return (
        fact.join(small_table(star["dim_date"]).select("date_tk", "date"), "date_tk", "left")
        .join(player, "player_tk", "left")
        .join(
            player.select(F.col("player_tk").alias("opponent_player_tk"), F.col("player_id").alias("opponent_player_id")),
            "opponent_player_tk",
            "left",
        )
        .join(small_table(star["dim_tournament"]).select("tournament_tk", "tournament_id"), "tournament_tk", "left")
        .join(star["dim_country"].select("country_tk", F.col("name").alias("country_name")), "country_tk", "left")
        .join(star["dim_match_info"], "match_info_tk", "left")
        .select(*STAGING_ROWS.fieldNames())
    )


def preview(star: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The ``n`` facts with the smallest key among those whose every key finds
    its dimension row, with names in place of keys.

    The first ``FIRST_FACTS`` facts with all keys are looked up alone. All others follow only if too few of these find
    their dimension rows.
    """
    fact = star["fact_player_match"].dropna(subset=FACT_KEYS)
    first = _readable(star | {"fact_player_match": F.broadcast(fact.orderBy("fact_player_match_tk").limit(FIRST_FACTS))}, n)
    return first if first.count() == n else _readable(star | {"fact_player_match": fact}, n)


def _readable(star: dict[str, DataFrame], n: int) -> DataFrame:
    fact = star["fact_player_match"]
    player = star["dim_player"]
    p = player.select(F.col("player_tk").alias("_p_tk"), F.col("name").alias("player"))
    o = player.select(F.col("player_tk").alias("_o_tk"), F.col("name").alias("opponent"))
    t = star["dim_tournament"].select(F.col("tournament_tk").alias("_t_tk"), F.col("name").alias("tournament"))
    c = star["dim_country"].select(F.col("country_tk").alias("_c_tk"), F.col("name").alias("country"))
    d = star["dim_date"].select(F.col("date_tk").alias("_d_tk"), "year", "month")
    m = star["dim_match_info"].select(F.col("match_info_tk").alias("_m_tk"), "round", "best_of")
    rows = (
        fact.join(p, fact.player_tk == p._p_tk)
        .join(o, fact.opponent_player_tk == o._o_tk)
        .join(t, fact.tournament_tk == t._t_tk)
        .join(c, fact.country_tk == c._c_tk)
        .join(d, fact.date_tk == d._d_tk)
        .join(m, fact.match_info_tk == m._m_tk)
    )
    return (
        rows.orderBy("fact_player_match_tk")
        .limit(n)
        .select(
            "player", "opponent", "tournament", "country", "year", "month", "round", "best_of",
            "match_num", "ace", "double_fault", "rank_points", "minutes",
        )
    )


def _sum0(c: str):
    return F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).cast("long")


def player_season_summary(staging: DataFrame) -> DataFrame:
    """Per player and calendar year: matches, wins, losses, aces, double faults,
    minutes and win rate."""
    rows = staging.where(F.col("date").isNotNull() & F.col("player_id").isNotNull())
    agg = rows.groupBy("player_id", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"),
        _sum0("is_winner").alias("wins"),
        _sum0("ace").alias("aces"),
        _sum0("double_fault").alias("double_faults"),
        _sum0("minutes").alias("minutes"),
    )
    return agg.select(
        "player_id",
        "year",
        "matches",
        "wins",
        (F.col("matches") - F.col("wins")).alias("losses"),
        "aces",
        "double_faults",
        "minutes",
        (F.col("wins") / F.col("matches")).alias("win_rate"),
    )


def surface_performance(rows: DataFrame) -> DataFrame:
    """Per surface (NULL its own group): player rows, aces, aces per row and
    match minutes, halving minutes because both rows of a match carry them."""
    agg = rows.groupBy("surface").agg(
        F.count(F.lit(1)).alias("player_rows"),
        _sum0("ace").alias("aces"),
        _sum0("minutes").alias("_minutes"),
    )
    return agg.select(
        "surface",
        "player_rows",
        "aces",
        (F.col("aces") / F.col("player_rows")).alias("aces_per_row"),
        (F.col("_minutes") / F.lit(2.0)).alias("match_minutes"),
    )


def head_to_head(staging: DataFrame) -> DataFrame:
    """Per unordered pair of players who met: matches and wins of each."""
    rows = staging.where(
        (F.col("is_winner") == 1)
        & F.col("player_id").isNotNull()
        & F.col("opponent_player_id").isNotNull()
        & (F.col("player_id") != F.col("opponent_player_id"))
    )
    a = F.least("player_id", "opponent_player_id")
    b = F.greatest("player_id", "opponent_player_id")
    agg = rows.groupBy(a.alias("player_a"), b.alias("player_b")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(F.col("player_id") == a, 1).otherwise(0)).cast("long").alias("wins_a"),
    )
    return agg.select("player_a", "player_b", "matches", "wins_a", (F.col("matches") - F.col("wins_a")).alias("wins_b"))


def player_serve_profile(staging: DataFrame) -> DataFrame:
    """Per player: serve counters summed over all matches, with rates."""
    counters = ["service_points", "first_in", "first_won", "second_won", "break_points_saved", "break_points_faced"]
    agg = staging.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        *[_sum0(c).alias(c) for c in counters]
    )

    def rate(num, den):
        return F.when(den != 0, num / den)

    return agg.select(
        "player_id",
        *counters,
        rate(F.col("first_in"), F.col("service_points")).alias("first_in_rate"),
        rate(F.col("first_won"), F.col("first_in")).alias("first_won_rate"),
        rate(F.col("second_won"), F.col("service_points") - F.col("first_in")).alias("second_won_rate"),
        rate(F.col("break_points_saved"), F.col("break_points_faced")).alias("bp_saved_rate"),
    )


def player_rank_trajectory(staging: DataFrame) -> DataFrame:
    """Per player and tournament start date: the best rank held that day, the
    highest rank points, the best rank so far and the change from the
    player's previous dated rank (negative is an improvement).

    Unranked rows (rank 0 or NULL) are left out. Rows are first reduced to
    one per (player, date) by a partial aggregation, so the per-player window
    only sees one row per date however many matches a player has.
    """
    from pyspark.sql import Window

    ranked = staging.where(
        F.col("player_id").isNotNull() & F.col("date").isNotNull() & (F.col("rank") > 0)
    )
    daily = ranked.groupBy("player_id", "date").agg(
        F.min("rank").alias("rank"), F.max("rank_points").alias("rank_points")
    )
    by_date = Window.partitionBy("player_id").orderBy("date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "player_id",
        "date",
        "rank",
        "rank_points",
        F.min("rank").over(so_far).alias("best_rank_to_date"),
        (F.col("rank") - F.lag("rank").over(by_date)).alias("rank_change"),
    )


def tournament_round_summary(staging: DataFrame) -> DataFrame:
    """Per tournament edition and round: matches (one winner row each), average
    match minutes, the share of best-of-five matches and all aces served."""
    rows = staging.where(F.col("tournament_id").isNotNull())
    winner = F.col("is_winner") == 1
    agg = rows.groupBy("tournament_id", "round").agg(
        F.sum(F.when(winner, 1).otherwise(0)).cast("long").alias("matches"),
        F.avg(F.when(winner, F.col("minutes"))).alias("avg_minutes"),
        F.sum(F.when(winner & (F.col("best_of") == 5), 1).otherwise(0)).alias("_five"),
        _sum0("ace").alias("aces"),
    )
    return agg.select(
        "tournament_id",
        "round",
        "matches",
        "avg_minutes",
        F.when(F.col("matches") > 0, F.col("_five") / F.col("matches")).alias("best_of_5_share"),
        "aces",
    )
