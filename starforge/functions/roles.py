"""Role expressions for two-sided match rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def opponent_of(player, winner, loser) -> Column:
    """The loser when the player is the winner, otherwise the winner.

    A NULL comparison counts as "not the winner", so it yields the winner.
    """
    return F.when(_col(player) == _col(winner), _col(loser)).otherwise(_col(winner))
