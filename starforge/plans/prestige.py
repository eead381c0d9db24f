"""Rating players by whom they beat.

Every player holds a share of one unit of prestige and keeps passing it on to those who beat them, in proportion to
the defeats. A part of it is spread over all players each time, and so is all that players without a defeat hold. What
settles is the rating: a win counts by the prestige of the loser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starforge.operators.reshape import unpivot_roles
from starforge.sources.store import materialize

DAMPING = 0.85
TOLERANCE = 0.001


def defeats(staging: DataFrame) -> DataFrame:
    """How often each ``winner`` beat each ``loser``; rows without one of them, or with the same player twice, do not count."""
    players = F.col("player_id").isNotNull() & (F.col("player_id") != F.col("opponent_player_id"))
    won = staging.where((F.col("is_winner") == 1) & players)
    return won.groupBy(F.col("player_id").alias("winner"), F.col("opponent_player_id").alias("loser")).agg(F.count(F.lit(1)).alias("n"))


def player_prestige(staging: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Per player: ``wins``, ``losses`` and ``prestige``, each within a relative ``tolerance`` of its exact value.

    One round passes prestige along the distinct pairs of players. Players are joined by key, never broadcast, so only
    three sums of each round reach the driver, however many players there are. These sums tell when the rest of all
    rounds to come cannot change any value by more than the tolerance.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1: {damping}")
    pairs = materialize(defeats(staging), "defeats")
    none = F.lit(0).cast("long")
    sides = unpivot_roles(
        pairs,
        {"winner": {"player_id": "winner", "wins": "n", "losses": none}, "loser": {"player_id": "loser", "wins": none, "losses": "n"}},
    )
    players = materialize(sides.groupBy("player_id").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses")), "players")
    count, unbeaten = players.agg(F.count(F.lit(1)), F.count_if(F.col("losses") == 0)).first()
    held = players.withColumn("prestige", F.lit(1 / max(1, count)))
    if not count:
        return held
    spread = unbeaten / count
    while True:
        share = held.where("losses > 0").select(F.col("player_id").alias("loser"), (F.col("prestige") / F.col("losses")).alias("each"))
        passed = pairs.join(share.hint("merge"), "loser")
        gained = passed.groupBy(F.col("winner").alias("player_id")).agg(F.sum(F.col("n") * F.col("each")).alias("gained"))
        new = (1 - damping + damping * spread) / count + damping * F.coalesce("gained", F.lit(0.0))
        settled = Observation()
        after = (
            held.join(gained.hint("merge"), "player_id", "left")
            .select("player_id", "wins", "losses", new.alias("prestige"), F.abs(new - F.col("prestige")).alias("moved"))
            .observe(
                settled,
                F.sum("moved").alias("moved"),
                F.min("prestige").alias("least"),
                F.coalesce(F.sum(F.when(F.col("losses") == 0, F.col("prestige"))), F.lit(0.0)).alias("unbeaten"),
            )
        )
        held = materialize(after.drop("moved"), "prestige")
        spread = settled.get["unbeaten"]
        # Every further round moves at most ``damping`` times what the one before it moved.
        if settled.get["moved"] * damping <= tolerance * (1 - damping) * settled.get["least"]:
            return held
