"""Cleaning and splitting of the wide raw match file.

The chain runs in a fixed order, because the order changes results: team-cup
rows go first, medians are taken over the rows that remain at that point, and
only at the very end are incomplete rows (lookup misses included) dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import readable_date
from starforge.operators.clean import (
    date_fault,
    drop_incomplete_rows,
    exact_medians,
    exclude_value,
    fill_defaults,
    id_fault,
    impute_median,
    missing,
    readable_id,
    unless_fault,
)
from starforge.operators.lookup import decode_codes, lookup_enrich
from starforge.operators.profile import duplicate_row_count, shape
from starforge.operators.sample import assign_share
from starforge.reporting import show_rows
from starforge.sources.schemas import CLEAN_MATCHES

TEAM_CUP_LEVEL = "D"
SIDES = ("winner", "loser")

# Project defaults for values the source leaves empty.
MISSING_DEFAULTS = {
    "winner_seed": 0,
    "loser_seed": 0,
    "winner_entry": "Main Draw",
    "loser_entry": "Main Draw",
    "winner_rank": 0,
    "winner_rank_points": 0,
    "loser_rank": 0,
    "loser_rank_points": 0,
}

HEIGHT_COLUMNS = ["winner_ht", "loser_ht"]
AGE_COLUMNS = ["winner_age", "loser_age"]
CLEAN_COLUMNS = CLEAN_MATCHES.fieldNames()
REJECTED_KEYS = ["tourney_id", "tourney_date", "match_num", "winner_id", "loser_id"]

# The order that stands for "first" among match rows: these keys, then every
# other column in stored order as tie-breakers.
MATCH_ORDER_KEYS = ["tourney_id", "match_num", "winner_id", "loser_id"]


def match_order(columns: list[str]) -> list[str]:
    return MATCH_ORDER_KEYS + [c for c in columns if c not in MATCH_ORDER_KEYS]


def without_team_cup(raw: DataFrame) -> DataFrame:
    """Rows whose level is not exactly the team-cup code; a missing level stays."""
    return exclude_value(raw, "tourney_level", TEAM_CUP_LEVEL)


def _completed(rows: DataFrame, medians: DataFrame, venues: DataFrame, countries: DataFrame) -> DataFrame:
    """Parse the ids and dates of raw rows, NULL where they cannot be read, and add defaults, medians and names."""
    rows = rows.withColumns({"tourney_id": readable_id(F.col("tourney_id")), "tourney_date": readable_date("tourney_date")})
    rows = fill_defaults(rows.drop(*AGE_COLUMNS), MISSING_DEFAULTS)
    rows = impute_median(rows, HEIGHT_COLUMNS, medians)
    rows = lookup_enrich(rows, venues, "tourney_name", ["tourney_city", "tourney_country"])
    return decode_codes(rows, countries, {"winner_ioc": "winner_country", "loser_ioc": "loser_country"})


def clean_matches(raw: DataFrame, venues: DataFrame, countries: DataFrame) -> DataFrame:
    """Clean and enrich raw match rows into complete rows (see module notes).

    ``venues`` maps ``tourney_name`` to ``tourney_city`` and ``tourney_country``;
    ``countries`` maps an ``ioc`` code to its ``country`` name. A repeated
    lookup key, an id that is not an integer once hyphens are removed, or an
    invalid ``YYYYMMDD`` date stops the job.
    """
    rows = without_team_cup(raw)
    # The pass that counts the heights for their medians checks every id and date as well.
    fault = F.coalesce(id_fault("tourney_id"), date_fault("tourney_date"))
    first = HEIGHT_COLUMNS[0]
    medians = exact_medians(rows.withColumn(first, unless_fault(F.col(first), fault)), HEIGHT_COLUMNS)
    return drop_incomplete_rows(_completed(rows, medians, venues, countries).select(*CLEAN_COLUMNS))


def rejected_matches(raw: DataFrame, venues: DataFrame, countries: DataFrame) -> DataFrame:
    """The raw rows that :func:`clean_matches` drops or cannot read, each with its reason.

    ``reason`` is ``team cup``, ``unreadable`` (tournament id or date) or ``incomplete``.
    ``fault_columns`` lists the cleaned columns without a value, none for the team cup.
    """
    written = F.struct(*REJECTED_KEYS)
    cup = raw.where(F.col("tourney_level") == TEAM_CUP_LEVEL).select(
        *REJECTED_KEYS, F.lit("team cup").alias("reason"), F.array().cast("array<string>").alias("fault_columns")
    )
    rows = without_team_cup(raw)
    unreadable = F.coalesce(id_fault("tourney_id"), date_fault("tourney_date")).isNotNull()
    told = rows.withColumns({"_written": written, "_unreadable": unreadable})
    done = _completed(told, exact_medians(rows, HEIGHT_COLUMNS), venues, countries)
    faults = F.array_compact(F.array(*[F.when(missing(done, c), F.lit(c)) for c in CLEAN_COLUMNS]))
    rest = done.select(
        "_written.*",
        F.when(F.col("_unreadable"), "unreadable").otherwise("incomplete").alias("reason"),
        faults.alias("fault_columns"),
    )
    return cup.unionByName(rest.where(F.size("fault_columns") > 0))


@dataclass
class Preprocessed:
    """Everything the preprocessing step reports, plus the labelled rows."""

    rows: DataFrame
    shapes: DataFrame
    n_duplicate_clean_rows: int
    paths: dict[str, str]


def preprocess(
    raw: DataFrame,
    venues: DataFrame,
    countries: DataFrame,
    output_dir: str | None = None,
    fraction: float = 0.2,
    seed: int = 1,
) -> Preprocessed:
    """Clean, then split the clean rows into a 20% and an 80% share.

    The clean rows are staged once so that the split, the reports and the
    writes all read the same stored rows. With ``output_dir`` each share is
    written as its own CSV folder with a header row.
    """
    from starforge.sources.store import materialize

    clean = materialize(clean_matches(raw, venues, countries), "clean-matches")
    shares = assign_share(clean, fraction, seed, column="share", taken="20", rest="80")
    shares = materialize(shares, "shares")
    shapes = shape(raw, "raw").unionByName(shape(clean, "clean"))
    n_dup = duplicate_row_count(clean).first()[0]
    show_rows("rows and columns before and after cleaning", shapes.withColumn("n_repeated", F.when(F.col("stage") == "clean", n_dup)))
    paths = {}
    if output_dir:
        from starforge.sources.files import write_csv

        # Each share is a write of its own, so an empty one still leaves a readable folder.
        paths = {share: f"{output_dir.rstrip('/')}/matches-{share}" for share in ("20", "80")}
        for share, path in paths.items():
            write_csv(shares.where(F.col("share") == share).drop("share"), path)
    return Preprocessed(shares, shapes, n_dup, paths)
