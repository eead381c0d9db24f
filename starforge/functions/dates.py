"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable_date(c) -> Column:
    """A ``YYYYMMDD`` number or text as a date; NULL unless it is eight digits naming a real calendar day."""
    text = _col(c).cast("string")
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")
    return F.when(text.rlike("^[0-9]{8}$") & (F.date_format(parsed, "yyyyMMdd") == text), parsed)


def compact_date(c) -> Column:
    """Parse a ``YYYYMMDD`` number or text into a date, strictly.

    Anything that is not eight digits naming a real calendar day stops the job
    with an error naming the value; a NULL stays NULL.
    """
    text, parsed = _col(c).cast("string"), readable_date(c)
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a valid YYYYMMDD date: "), text)).cast("date")
    )


def iso_date(c) -> Column:
    """A ``YYYY-MM-DD`` text, date or timestamp as a date."""
    return F.to_date(_col(c))


def date_parts(c) -> dict[str, Column]:
    """Day of month, month, quarter and year of a date, as ints."""
    d = _col(c)
    return {
        "day": F.dayofmonth(d).cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
    }
