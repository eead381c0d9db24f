"""Dense ordered keys and keep-first de-duplication, without single-task steps.

A global ``row_number()`` window moves every row into one partition. Here the
rows are instead range-partitioned on the full sort key, sorted within each
partition and numbered locally; a tiny table of per-partition counts turns the
local numbers into global ones. Identical sort keys are spread by a salt, so a
key that holds a large share of the rows does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.sources.store import materialize

_PART = "_sf_part"
_POS = "_sf_pos"
_SALT = "_sf_salt"


def _as_order(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dense_sequence(
    df: DataFrame,
    order: Sequence,
    name: str = "seq",
    start: int = 1,
    stable_input: bool = False,
    total_order: bool = False,
) -> DataFrame:
    """Add ``name`` numbering the rows ``start..start+n-1`` in ``order``.

    ``order`` holds column names or sort expressions; a plain name sorts
    ascending with NULLs first. Rows equal in every order column get
    consecutive numbers in an unspecified order, so make ``order`` total when
    the numbering must be reproducible. The ordered rows are staged once under
    the checkpoint folder, which makes the numbering stable across retries.

    The salt that spreads equal keys is a row position, so it must be taken
    from input that reads back identically when a task is retried. Unless
    ``stable_input`` says ``df`` already is stored rows (a file scan or a
    staged table), the rows are staged first. With ``total_order``, ``order`` holds
    every column, so only rows that repeat each other fully are equal in it: these stay
    together, and the rows are staged once instead of twice.
    """
    keys = [_as_order(c) for c in order]
    if total_order:
        salted, spread = df, keys
    else:
        df = df if stable_input else materialize(df, "sequence-input")
        salted, spread = df.withColumn(_SALT, F.monotonically_increasing_id()), [*keys, F.col(_SALT)]
    ranged = (
        salted.repartitionByRange(*spread)
        .sortWithinPartitions(*spread)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
        .drop(_SALT)
    )
    staged = materialize(ranged, "sequence")
    counts = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the shuffle partition count, not the data.
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_sf_offset"),
    )
    numbered = staged.join(F.broadcast(offsets), _PART).withColumn(
        name, (F.col("_sf_offset") + F.col(_POS) + F.lit(start)).cast("long")
    )
    return numbered.drop(_PART, _POS, "_sf_offset")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order`` (ascending, NULLs first).

    Implemented as a ``min`` over a struct of the order and the kept columns,
    which aggregates partially before the shuffle, so a key with very many
    rows costs one partial row per task rather than one huge group.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order_fields = [_as_order(c).alias(f"_o{i}") for i, c in enumerate(order)]
    kept = [F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*order_fields, *kept)).alias("_first"))
    return best.select(*keys, *[F.col(f"_first._v{i}").alias(c) for i, c in enumerate(columns)])


def running_total(
    df: DataFrame,
    order: Sequence,
    weight: str,
    name: str = "running_total",
    stable_input: bool = False,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over every row up to and including
    this one in ``order`` (ascending, NULLs first; ties in an unspecified order).

    Works like :func:`dense_sequence`: rows are range-partitioned on the order
    (ties spread by a salt), each partition adds up its own rows, and a table
    with one row per partition supplies what the earlier partitions hold.
    """
    keys = [_as_order(c) for c in order]
    w = F.col(weight)
    if not stable_input:
        df = materialize(df, "running-total-input")
    salted = df.withColumn(_SALT, F.monotonically_increasing_id())
    ranged = materialize(
        salted.repartitionByRange(*keys, F.col(_SALT)).withColumn(_PART, F.spark_partition_id()), "running-total"
    )
    sums = ranged.groupBy(_PART).agg(F.sum(w).alias("_w"))
    # One row per partition: bounded by the shuffle partition count, not the data.
    offsets = sums.select(
        _PART,
        F.coalesce(
            F.sum("_w").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_sf_offset"),
    )
    within = F.sum(w).over(
        Window.partitionBy(_PART).orderBy(*keys, F.col(_SALT)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = ranged.join(F.broadcast(offsets), _PART).withColumn(name, F.col("_sf_offset") + within)
    return out.drop(_PART, _SALT, "_sf_offset")
