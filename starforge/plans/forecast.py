"""Forecasting match winners with a model learned from earlier seasons.

A season is a calendar year. What describes a player before a match is the rank, the rank points and the
seed held at the tournament, and the share of matches won in all earlier seasons. A match is described by the
differences of its two players, so that swapping them turns a forecast p into 1 - p.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.sources.store import materialize

# The rank that stands for a missing one.
UNRANKED = 2000
# Matches, half of them won, that are added to each player's record, so that short records count little.
PRIOR_MATCHES = 10
FEATURES = ["better_rank", "rank", "rank_points", "seed", "record"]
_SAME_MATCH = ["date", "tournament_id", "match_num", "player_id", "opponent_player_id"]


def _standing(staging: DataFrame) -> DataFrame:
    rank = F.when(F.col("rank") > 0, F.col("rank"))
    seed = F.col("seed").try_cast("double")
    return staging.withColumns(
        {
            "rank": -F.log(F.coalesce(rank, F.lit(UNRANKED)).cast("double")),
            "rank_points": F.log1p(F.greatest(F.coalesce("rank_points", F.lit(0)), F.lit(0)).cast("double")),
            "seed": F.when(seed >= 1, 1 / seed).otherwise(0.0),
        }
    )


def _records(won: DataFrame) -> DataFrame:
    """Per player and season of ``won``: the share of matches won in the seasons before it."""
    sides = F.array(
        F.struct(F.col("player_id").alias("player"), F.lit(1).alias("won")),
        F.struct(F.col("opponent_player_id").alias("player"), F.lit(0).alias("won")),
    )
    seasons = won.select("season", F.inline(sides)).groupBy("player", "season").agg(
        F.sum("won").alias("wins"), F.count(F.lit(1)).alias("played")
    )
    before = Window.partitionBy("player").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    wins, played = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("wins", "played"))
    return seasons.select("player", "season", ((wins + PRIOR_MATCHES / 2) / (played + PRIOR_MATCHES)).alias("record"))


def described_matches(staging: DataFrame) -> DataFrame:
    """One row per winner's row of ``staging``, with :data:`FEATURES` as ``player_a``'s lead over ``player_b``.

    ``player_a`` has the smaller id. Rows without a date or a player, or with one player on both sides, are left
    out. A loser without a row of their own counts as unranked and unseeded.
    """
    told = _standing(staging.where("date IS NOT NULL AND player_id <> opponent_player_id"))
    traits = ["rank", "rank_points", "seed"]
    won = told.where("is_winner = 1").select(*_SAME_MATCH, *traits, F.year("date").alias("season"))
    # The loser's row names the same two players the other way round.
    swapped = {"player_id": F.col("opponent_player_id"), "opponent_player_id": F.col("player_id")}
    lost = told.where("is_winner = 0").withColumns(swapped).groupBy(*_SAME_MATCH)
    lost = lost.agg(*[F.max(c).alias(f"other_{c}") for c in traits])
    records = _records(won)

    def record_of(column: str, name: str) -> DataFrame:
        return records.select(F.col("player").alias(column), "season", F.col("record").alias(name))

    rows = (
        won.join(lost, _SAME_MATCH, "left")
        .join(record_of("player_id", "record"), ["player_id", "season"])
        .join(record_of("opponent_player_id", "other_record"), ["opponent_player_id", "season"])
    )
    a_won = F.col("player_id") < F.col("opponent_player_id")
    absent = {"rank": -F.log(F.lit(float(UNRANKED)))}
    lead = {c: F.col(c) - F.coalesce(f"other_{c}", absent.get(c, F.lit(0.0))) for c in [*traits, "record"]}
    lead["better_rank"] = F.signum(lead["rank"])
    return rows.select(
        "season",
        "tournament_id",
        "match_num",
        F.least("player_id", "opponent_player_id").alias("player_a"),
        F.greatest("player_id", "opponent_player_id").alias("player_b"),
        a_won.alias("a_won"),
        *[F.when(a_won, lead[c]).otherwise(-lead[c]).alias(c) for c in FEATURES],
    )


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def learn(matches: DataFrame) -> LogisticRegressionModel:
    """A logistic regression of :func:`described_matches`. Each match is shown from both sides."""
    sides = [
        F.struct(label.alias("label"), *[(F.col(c) * sign).alias(c) for c in FEATURES])
        for label, sign in ((F.col("a_won").cast("double"), 1), ((~F.col("a_won")).cast("double"), -1))
    ]
    return LogisticRegression(fitIntercept=False, regParam=1e-3).fit(_vectors(matches.select(F.inline(F.array(*sides)))))


def forecast(matches: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``matches`` with ``p_a``, the probability that ``player_a`` wins."""
    return model.transform(_vectors(matches)).withColumn("p_a", vector_to_array("probability")[1])


def match_forecast(staging: DataFrame, model_path: str) -> DataFrame:
    """Forecasts for all matches of the latest season, by a model of all earlier ones.

    The model is saved in the new folder ``model_path`` and can be loaded from there for later
    matches. Without an earlier season nothing is learned or saved, and every forecast is 0.5.
    """
    matches = materialize(described_matches(staging), "described-matches")
    latest = matches.agg(F.max("season")).first()[0]
    earlier, rows = matches.where(F.col("season") < latest), matches.where(F.col("season") == latest)
    if earlier.isEmpty():
        told = rows.withColumn("p_a", F.lit(0.5))
    else:
        learn(earlier).save(model_path)
        told = forecast(rows, LogisticRegressionModel.load(model_path))
    return told.select("tournament_id", "match_num", "player_a", "player_b", "a_won", "p_a")
