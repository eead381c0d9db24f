"""Lookup joins: enrich rows from small reference tables by exact key.

A lookup may only add columns, never rows, so its key must be unique. Each
lookup is checked once (one small aggregation) before it is joined: a
repeated key stops the job. Spark itself decides from the table's size in
bytes whether to broadcast it or to shuffle both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateLookupKey(ValueError):
    """A lookup table holds one key on more than one row."""


def checked_lookup(lookup: DataFrame, key: str) -> DataFrame:
    """``lookup`` itself, after a check that ``key`` is unique in it.

    NULL keys never match anything and are therefore allowed to repeat.
    """
    stats = lookup.agg(
        F.count(F.col(key)).alias("n_keyed"),
        F.count_distinct(F.col(key)).alias("n_distinct"),
    ).first()
    if stats.n_keyed != stats.n_distinct:
        raise DuplicateLookupKey(
            f"lookup key {key!r} repeats: {stats.n_keyed} keyed rows, {stats.n_distinct} distinct keys"
        )
    return lookup


def lookup_columns(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left-join ``lookup`` on ``df[on] == lookup[key]`` and add ``columns``.

    ``columns`` maps lookup column → new column name. A miss or a NULL key
    gives NULL; every input row appears exactly once.
    """
    small = checked_lookup(lookup.select(key, *columns), key)
    renamed = small.select(
        F.col(key).alias("_lk_key"), *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
    return df.join(renamed, df[on] == renamed["_lk_key"], "left").drop("_lk_key")


def lookup_enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: str = "tourney_name",
    columns: Sequence[str] = ("tourney_city", "tourney_country"),
) -> DataFrame:
    """Add the lookup's ``columns`` to each row by exact match on ``on``."""
    return lookup_columns(df, lookup, on, on, {c: c for c in columns})


def decode_codes(
    df: DataFrame,
    mapping: DataFrame,
    columns: dict[str, str],
    code: str = "ioc",
    value: str = "country",
) -> DataFrame:
    """Replace code columns by the mapped value; ``columns`` maps code → new column.

    The mapping is checked once and used for every column.
    """
    small = checked_lookup(mapping.select(code, value), code)
    out = df
    for source, target in columns.items():
        side = small.select(F.col(code).alias("_dc_code"), F.col(value).alias(target))
        out = out.join(side, out[source] == side["_dc_code"], "left").drop("_dc_code", source)
    return out


def enrich_with_defaults(
    names: DataFrame,
    reference: DataFrame,
    name: str = "name",
    defaults: dict | None = None,
) -> DataFrame:
    """Attach reference columns to each name, matched on the name trimmed of
    spaces, with ``defaults`` (column → value) where the reference has no row.
    """
    defaults = defaults or {"population": 0, "region": "Unknown"}
    ref = checked_lookup(reference.select(name, *defaults), name)
    ref = ref.select(F.col(name).alias("_ref_name"), *defaults)
    joined = names.join(ref, F.trim(names[name]) == ref["_ref_name"], "left")
    return joined.select(
        *[names[c] for c in names.columns],
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()],
    )
