"""Row filters, strict parsers, default filling and imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from starforge.functions.dates import readable_date


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows whose ``column`` equals ``value`` exactly; NULLs are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def readable_id(c: Column) -> Column:
    """``c`` with every hyphen deleted as a bigint; NULL unless only digits are left."""
    text = F.replace(c.cast("string"), F.lit("-"), F.lit(""))
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("long"))


def id_fault(column: str) -> Column:
    """What is wrong with an id that cannot be read (a missing one included), else NULL."""
    shown = F.coalesce(F.col(column).cast("string"), F.lit("NULL"))
    return F.when(readable_id(F.col(column)).isNull(), F.concat(F.lit(f"{column} is not an integer: "), shown))


def date_fault(column: str) -> Column:
    """What is wrong with a ``YYYYMMDD`` value that is no date, else NULL; a missing value is no fault."""
    unread = F.col(column).isNotNull() & readable_date(column).isNull()
    return F.when(unread, F.concat(F.lit("not a valid YYYYMMDD date: "), F.col(column).cast("string")))


def unless_fault(value: Column, fault: Column) -> Column:
    """``value``, but reading it stops the job where ``fault`` is not NULL."""
    return F.when(fault.isNotNull(), F.raise_error(fault)).otherwise(value)


def _require(df: DataFrame, fault: Column) -> None:
    """Stop when a row has a ``fault``.

    This is a pass of its own over one column. A check inside the plan would be skipped for
    rows that a later filter drops at the scan, and altogether when the column is not needed.
    """
    df.agg(F.max(unless_fault(F.lit(0), fault))).collect()


def normalize_id(df: DataFrame, column: str = "tourney_id") -> DataFrame:
    """Replace ``column`` by its hyphen-free integer value, failing on bad ids at once."""
    _require(df, id_fault(column))
    return df.withColumn(column, readable_id(F.col(column)))


def parse_compact_date(df: DataFrame, column: str = "tourney_date") -> DataFrame:
    """Replace a ``YYYYMMDD`` column by a date, failing on invalid values at once."""
    _require(df, date_fault(column))
    return df.withColumn(column, readable_date(column))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULL in each named column with its default value."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c)
            if c in defaults
            else F.col(c)
            for c in df.columns
        ]
    )


def _is_float(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, column: str) -> Column:
    """True where ``column`` is NULL, or NaN in a floating-point column."""
    c = F.col(column)
    return (c.isNull() | F.isnan(c)) if _is_float(df, column) else c.isNull()


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no missing value (NULL, or NaN in a float column)."""
    columns = list(subset) if subset else df.columns
    condition = F.lit(True)
    for c in columns:
        condition = condition & ~missing(df, c)
    return df.where(condition)


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """One row, ``median``: the exact median of ``column``, see :func:`exact_medians`."""
    return exact_medians(df, [column]).select(F.col(column).alias("median"))


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding the exact median of each column (NULL and NaN ignored).

    The middle value, or the mean of the two middle values when their number
    is even; NULL without values. One pass over ``df``, made at once, counts the
    values of all columns (combined map-side). The counts are then added up in value order
    with a distributed running total, and the one or two values that hold the middle
    positions of each column are picked. No task ever holds more than its share of distinct
    values, however many there are.
    """
    from starforge.operators.keys import running_total
    from starforge.sources.store import materialize

    cells = [
        F.struct(F.lit(i).alias("_c"), F.when(~missing(df, c), F.col(c)).cast("double").alias("_v"))
        for i, c in enumerate(columns)
    ]
    counted = df.select(F.inline(F.array(*cells))).groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    counts = materialize(counted, "median-counts").where(F.col("_v").isNotNull())
    ranked = running_total(counts, ["_c", "_v"], "_n", "_upto", stable_input=True)
    # One row per column: how many values it has, and how many the columns before it have.
    totals = counts.groupBy("_c").agg(F.sum("_n").alias("_total"))
    before = F.sum("_total").over(Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_total")
    placed = ranked.join(F.broadcast(totals.withColumn("_before", before)), "_c")
    upto = F.col("_upto") - F.col("_before")

    def value_at(i: int, place: Column) -> Column:
        holds = (F.col("_c") == i) & (upto - F.col("_n") <= place) & (place < upto)
        return F.max(F.when(holds, F.col("_v")))

    low, high = F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2)
    return placed.agg(*[((value_at(i, low) + value_at(i, high)) / 2).alias(c) for i, c in enumerate(columns)])


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 100_000) -> DataFrame:
    """One row holding an approximate median of each column (NULL and NaN ignored).

    ``percentile_approx`` keeps a bounded sketch per task, so its memory does
    not grow with the number of distinct values; relative rank error is about
    ``1 / accuracy``.
    """
    return df.agg(
        *[
            F.percentile_approx(F.when(~missing(df, c), F.col(c)).cast("double"), 0.5, accuracy).alias(c)
            for c in columns
        ]
    )


def impute_median(df: DataFrame, columns: Sequence[str], medians: DataFrame | None = None) -> DataFrame:
    """Fill missing values of each column with that column's exact median over ``df``.

    ``medians`` is the row of :func:`exact_medians` if it is known already. It becomes one
    scalar subquery (a struct of all medians), computed once and then used as constants.
    """
    if medians is None:
        medians = exact_medians(df, columns)
    medians = medians.select(F.struct(*[F.col(c) for c in columns]).alias("m")).scalar()
    return df.select(
        *[
            F.when(missing(df, c), medians.getField(c)).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
    )
