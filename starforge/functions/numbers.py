"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """Treat a floating-point NaN as a missing value."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def whole_int(c, type_name: str = "int") -> Column:
    """Truncate toward zero to a whole number; NaN and out-of-range give NULL."""
    return _col(c).try_cast(type_name)
