"""Column expressions used across the warehouse: all built from Spark's own
functions, so they stay inside whole-stage code generation."""

from starforge.functions.dates import compact_date, date_parts, iso_date
from starforge.functions.numbers import nan_to_null, whole_int
from starforge.functions.roles import opponent_of
from starforge.functions.text import seed_text, title_name, trim_spaces

__all__ = [
    "compact_date",
    "date_parts",
    "iso_date",
    "nan_to_null",
    "whole_int",
    "opponent_of",
    "seed_text",
    "title_name",
    "trim_spaces",
]
