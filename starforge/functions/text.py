"""Text normalisation of names, codes and seeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove spaces (only spaces; tabs stay) from both ends, keeping case."""
    return F.trim(_col(c))


def title_name(c) -> Column:
    """The warehouse form of a name: trimmed of spaces, then each space-separated
    word with its first character upper-cased and the rest lower-cased.

    Hyphens and apostrophes do not start words, so ``ANNA-MARIA`` becomes
    ``Anna-maria``; inner spaces are kept. Applying it twice changes nothing.
    """
    return F.initcap(F.trim(_col(c)))


def seed_text(c) -> Column:
    """A seed as text: integer text when it reads as a whole number.

    ``7``, ``7.0``, ``'7.0'`` and ``' 7'`` all give ``'7'`` and ``0.0`` gives
    ``'0'``; any other value is only trimmed of spaces. Works on numeric and
    text columns alike and is idempotent.
    """
    text = F.trim(_col(c).cast("string"))
    digits = F.regexp_replace(F.regexp_replace(text, r"\.0*$", ""), "^(-?)0+(?=[0-9])", "$1")
    # Large numbers of a double column are written with an exponent, as in 1.0E7.
    large = text.rlike(r"^-?[0-9]\.[0-9]+E[0-9]+$") & (text.try_cast("double") % 1 == 0)
    return (
        F.when(text.rlike(r"^-?[0-9]+(\.0*)?$"), F.when(digits == "-0", "0").otherwise(digits))
        .when(large, F.coalesce(text.try_cast("decimal(38,0)").cast("string"), text))
        .otherwise(text)
    )
