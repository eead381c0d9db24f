"""Join forms the warehouse needs beyond plain equi-joins.

All of them remain equi-joins for Spark's planner (hash or sort-merge, chosen
at run time by adaptive execution): null-safe equality, sentinel equality and
computed keys are rewritten into ordinary join keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Rows of a dimension that is copied to every executor for a join: some 300 MB there at most.
BROADCAST_ROWS = 3_000_000


def is_small(stored: DataFrame) -> bool:
    """Whether a count proves a stored table small enough to broadcast."""
    return stored.count() <= BROADCAST_ROWS


def small_table(stored: DataFrame) -> DataFrame:
    """A stored table to join rows to by key: broadcast if it is small, so that the rows stay where they are."""
    return F.broadcast(stored) if is_small(stored) else stored


def null_safe_key_join(
    rows: DataFrame,
    dim: DataFrame,
    columns: Sequence[str],
    take: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``dim`` on ``columns`` where NULL equals NULL and add its ``take`` columns."""
    side = dim.select(*[F.col(c).alias(f"_nk_{c}") for c in columns], *take)
    condition = None
    for c in columns:
        term = rows[c].eqNullSafe(side[f"_nk_{c}"])
        condition = term if condition is None else condition & term
    return rows.join(side, condition, how).drop(*[f"_nk_{c}" for c in columns])


def sentinel(column: Column, data_type) -> Column:
    """NULL replaced by ``''`` for text and ``-1`` for numbers."""
    if isinstance(data_type, StringType):
        return F.coalesce(column, F.lit(""))
    if isinstance(data_type, NumericType):
        return F.coalesce(column, F.lit(-1).cast(data_type))
    return column


def sentinel_key_join(
    rows: DataFrame,
    dim: DataFrame,
    columns: Sequence[str],
    take: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``dim`` on ``columns`` after NULL becomes ``''`` or ``-1`` on both sides.

    Unlike :func:`null_safe_key_join`, NULL also equals the sentinel itself,
    so one row can match several dimension rows and appear once per match.
    """
    left_types = {f.name: f.dataType for f in rows.schema.fields}
    right_types = {f.name: f.dataType for f in dim.schema.fields}
    side = dim.select(*[sentinel(F.col(c), right_types[c]).alias(f"_sk_{c}") for c in columns], *take)
    keyed = rows.select("*", *[sentinel(F.col(c), left_types[c]).alias(f"_sl_{c}") for c in columns])
    condition = None
    for c in columns:
        term = keyed[f"_sl_{c}"] == side[f"_sk_{c}"]
        condition = term if condition is None else condition & term
    joined = keyed.join(side, condition, how)
    return joined.drop(*[f"_sk_{c}" for c in columns], *[f"_sl_{c}" for c in columns])


def key_lookup(
    rows: DataFrame,
    dim: DataFrame,
    on: str | Column,
    dim_key: str,
    value: str,
    alias: str,
    how: str = "left",
) -> DataFrame:
    """Replace a natural key by a surrogate: add ``dim[value]`` as ``alias``.

    ``on`` is a column of ``rows`` or an expression over it (a computed key).
    ``dim`` must be unique on ``dim_key`` so no row is multiplied.
    """
    key = F.col(on) if isinstance(on, str) else on
    side = dim.select(F.col(dim_key).alias(f"_kl_{alias}"), F.col(value).alias(alias))
    return rows.join(side, key == side[f"_kl_{alias}"], how).drop(f"_kl_{alias}")


def role_playing(
    rows: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, Mapping[str, str]],
    how: str = "left",
) -> DataFrame:
    """Join one dimension several times, once per role.

    ``roles`` maps a key column of ``rows`` to ``{dim column: output name}``.
    """
    out = rows
    for key, attributes in roles.items():
        side = dim.select(F.col(dim_key).alias(f"_rp_{key}"), *[F.col(a).alias(n) for a, n in attributes.items()])
        out = out.join(side, out[key] == side[f"_rp_{key}"], how).drop(f"_rp_{key}")
    return out
