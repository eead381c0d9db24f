"""Reading match scores: one row for each set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a match ended, by the marker that follows its sets.
ENDINGS = {"RET": "retired", "W/O": "walkover", "DEF": "default"}
# The winner's and the loser's games, and in brackets the tie-break points of the player who lost the set.
_SET = r"^([0-9]{1,9})-([0-9]{1,9})(?:\(([0-9]{1,9})\))?$"


def match_sets(staging: DataFrame) -> DataFrame:
    """One row per set of each match in ``staging``, taken from its winner's row.

    A match without a set keeps one row: its ``ending`` tells a marker that stands alone from a score that is
    absent or cannot be read, which is ``unknown``.
    """
    parts = F.filter(F.split("score", r"\s+"), lambda part: part != "")
    ending = F.create_map(*[F.lit(x) for pair in ENDINGS.items() for x in pair])[F.upper(F.try_element_at("parts", F.lit(-1)))]
    sets = F.when(F.col("ending").isNull(), F.col("parts")).otherwise(F.slice("parts", F.lit(1), F.size("parts") - 1))
    readable = F.coalesce((F.size("parts") > 0) & F.forall("sets", lambda part: part.rlike(_SET)), F.lit(False))
    read = (
        staging.where("is_winner = 1")
        .withColumn("parts", parts)
        .withColumn("ending", ending)
        .withColumn("sets", sets)
        .withColumn("readable", readable)
    )
    each = read.select(
        "tournament_id",
        "match_num",
        F.col("player_id").alias("winner_id"),
        F.col("opponent_player_id").alias("loser_id"),
        F.when(F.col("readable"), F.coalesce("ending", F.lit("completed"))).otherwise("unknown").alias("ending"),
        F.posexplode_outer(F.when(F.col("readable"), F.col("sets"))).alias("place", "written"),
    )

    def number(group: int):
        return F.regexp_extract("written", _SET, group).try_cast("int")

    return each.select(
        *each.columns[:5],
        (F.col("place") + 1).alias("set_no"),
        number(1).alias("winner_games"),
        number(2).alias("loser_games"),
        number(3).alias("tiebreak_points"),
    )
