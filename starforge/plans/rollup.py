"""Totals at every level of the place and date hierarchies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.sources.store import materialize

PLACES = {"region": "region", "country": "country_name", "city": "city", "tournament": "tournament_name"}
TIMES = ["year", "quarter", "month", "day"]
ROWS_PER_TASK = 25_000


def _levels(names: list[str], left: str) -> Column:
    """For each level, from the finest to all: how many of the columns ``names`` are left out, and the others' values."""
    kept = [F.struct(F.lit(n).alias(left), *[(F.col(c) if i < len(names) - n else F.lit(None)).alias(c) for i, c in enumerate(names)]) for n in range(len(names) + 1)]
    return F.inline(F.array(*kept))


def hierarchy_rollup(fact: DataFrame, tournament: DataFrame, date: DataFrame) -> DataFrame:
    """Facts, distinct players, aces and match minutes for each pair of a place level and a time level.

    Columns below a level are NULL; the level columns tell them from values that are NULL. Facts are
    added up per player first, so a distinct count at any level is a count of rows and no task gathers a level's players.
    All rows of a player are in one task, which adds up every level of about ``ROWS_PER_TASK`` rows: more facts make
    more tasks, not larger ones.
    """
    places = tournament.select("tournament_tk", "region", "country_name", "city", F.col("name").alias("tournament_name"))
    rows = fact.select("tournament_tk", "date_tk", "player_tk", "ace", "minutes")
    rows = rows.join(places, "tournament_tk", "left").join(date.select("date_tk", *TIMES), "date_tk", "left")
    columns = [*PLACES.values(), *TIMES]
    measures = ["n", "ace", "minutes"]
    own = rows.groupBy(*columns, "player_tk").agg(F.count(F.lit(1)).alias("n"), F.sum("ace").alias("ace"), F.sum("minutes").alias("minutes"))
    own = materialize(own, "own-totals")
    tasks = own.count() // ROWS_PER_TASK + 1
    # Rows without a player need not meet, so they are spread over the tasks.
    spread = F.when(F.col("player_tk").isNull(), F.pmod(F.xxhash64(*columns), F.lit(tasks)))
    dealt = own.withColumn("spread", F.coalesce(spread, F.col("player_tk"))).repartition(tasks, "spread")
    each = dealt.select("spread", "player_tk", *TIMES, *measures, _levels(list(PLACES.values()), "places_left"))
    each = each.select("spread", "player_tk", "places_left", *PLACES.values(), *measures, _levels(TIMES, "times_left"))
    totals = each.groupBy("spread", "player_tk", "places_left", "times_left", *columns).agg(*[F.sum(c).alias(c) for c in measures])

    def level(names: list[str], left: str):
        return F.element_at(F.array(*map(F.lit, ["all", *names][::-1])), F.col(left).cast("int") + 1)

    found = totals.groupBy("places_left", "times_left", *columns).agg(
        F.sum("n").alias("player_rows"),
        F.count("player_tk").alias("players"),
        F.coalesce(F.sum("ace"), F.lit(0)).alias("aces"),
        (F.coalesce(F.sum("minutes"), F.lit(0)) / 2).cast("double").alias("match_minutes"),
    )
    return found.select(
        level(list(PLACES), "places_left").alias("place_level"),
        *PLACES.values(),
        level(TIMES, "times_left").alias("time_level"),
        *TIMES,
        "player_rows",
        "players",
        "aces",
        "match_minutes",
    )
