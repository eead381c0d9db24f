"""Reshaping: one row per role, stacked columns and schema-aligned unions.

All reshapes read their input once: the roles of a row become an array of
structs that ``inline`` expands in the same task, instead of one scan and a
union per role.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unpivot_roles(df: DataFrame, roles: Mapping[str, Mapping[str, object]], carry: Sequence[str] = ()) -> DataFrame:
    """One output row per input row and role.

    ``roles`` maps a role label to its output columns, each given as a column
    name or expression over the input; every role must list the same output
    names in the same order. ``carry`` columns are copied to every role row.
    """
    names = None
    structs = []
    for spec in roles.values():
        if names is None:
            names = list(spec)
        elif list(spec) != names:
            raise ValueError("every role must define the same output columns in the same order")
        structs.append(F.struct(*[_col(c) for c in carry], *[_col(v).alias(k) for k, v in spec.items()]))
    return df.select(F.inline(F.array(*structs)))


def stack_distinct(df: DataFrame, columns: Sequence[str], name: str = "name") -> DataFrame:
    """Distinct non-null values of several columns, stacked as one column ``name``."""
    stacked = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name))
    return stacked.where(F.col(name).isNotNull()).distinct()


def union_all(frames: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """UNION ALL by column name; with ``allow_missing`` absent columns become NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=allow_missing)
    return out
