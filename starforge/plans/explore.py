"""Exploration of the raw match file: a per-column profile, a preview of the
first rows in match order and the frequency table of every column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.profile import column_profile, in_frequency_order, value_counts
from starforge.plans.matches import match_order
from starforge.reporting import show_rows
from starforge.sources.store import materialize


# Values of each column that the report shows.
MOST_FREQUENT = 3


@dataclass
class Exploration:
    profile: DataFrame
    preview: DataFrame
    value_counts: DataFrame
    frequent: DataFrame


def explore(raw: DataFrame, preview_rows: int = 5) -> Exploration:
    """Profile ``raw``; nothing is removed or changed.

    The preview is the first ``preview_rows`` rows in match order, taken as a
    top-k (each task keeps its own first rows), not by sorting the file. The
    value counts are stored once; the profile is derived from them.
    """
    preview = raw.orderBy(*match_order(raw.columns)).limit(preview_rows)
    counts = materialize(value_counts(raw), "value-counts")
    place = F.row_number().over(Window.partitionBy("position").orderBy(F.col("n").desc(), "value"))
    frequent = in_frequency_order(counts.withColumn("place", place).where(F.col("place") <= MOST_FREQUENT))
    return Exploration(column_profile(raw, counts), preview, in_frequency_order(counts), frequent)


def show_exploration(result: Exploration) -> None:
    """Print the preview and the most frequent values of every column."""
    show_rows("first rows in match order", result.preview)
    show_rows("value counts", result.frequent, MOST_FREQUENT * len(result.preview.columns))
