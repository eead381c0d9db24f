"""Exact de-duplication of documents, in DataFrame functions only.

Two texts are copies when they are equal after their ASCII white space is
deleted. Rows are grouped by a 128-bit hash of that normalised text and, inside
a hash value, by the normalised bytes themselves, so two different texts whose
hashes collide never share a group. Spark combines equal rows before it
shuffles them: a text with very many copies sends one row per task.

Of a group, the row with the most characters in its original text stays, then
the one with the smallest id (an absent id comes last). An absent text counts as empty, and
empty texts form one group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ASCII white space that normalisation deletes: tab to carriage return, and the space.
WHITE_SPACE = "\t\n\x0b\x0c\r "


def _original(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _normalised(text: str) -> Column:
    return F.translate(_original(text), WHITE_SPACE, "")


def _best_copies(docs: DataFrame, id_col: str, text: str, content_hash: Callable[[Column], Column]) -> DataFrame:
    """One row per distinct normalised text: its hashes, the row that stays and the number of rows."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.length(_original(text)).alias("chars"), _normalised(text).alias("body")
    )
    order = F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id").alias("id"))
    return (
        rows.groupBy(content_hash(F.col("body")).alias("hash128"), "body")
        .agg(F.min(order).alias("first"), F.max("chars").alias("keep_chars"), F.count(F.lit(1)).alias("group_size"))
        .select("hash128", F.sha2("body", 256).alias("text_sha256"), F.col("first.id").alias("keep_id"), "keep_chars", "group_size")
    )


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the id of the row that stays of this row's group. Rows that
    repeat the id that stays are all marked ``kept`` if they are as long.
    """
    groups = _best_copies(docs, id_col, text, content_hash)
    rows = docs.select(
        F.col(id_col).alias("id"), F.length(_original(text)).alias("chars"), _normalised(text).alias("body")
    ).select("id", "chars", content_hash(F.col("body")).alias("hash128"), F.sha2("body", 256).alias("text_sha256"))
    return rows.join(groups, ["hash128", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies, with all their columns: one row of each group.

    A row that repeats the row that stays, id included, goes too.
    """
    stay = _best_copies(docs, id_col, text, F.md5).select(
        F.struct(F.col("keep_id").alias("id"), F.col("keep_chars").alias("chars"), "text_sha256").alias("key")
    )
    rows = docs.select(
        F.struct(
            F.col(id_col).alias("id"), F.length(_original(text)).alias("chars"), F.sha2(_normalised(text), 256).alias("text_sha256")
        ).alias("key"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    # The keys are compared as one struct, in which an absent id equals an absent id.
    return rows.join(stay, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
