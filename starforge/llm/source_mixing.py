"""Mixing sources to target weights by pivotal rounding, in DataFrame functions only.

Every source gets a share of the corpus by its weight. A share stops at a
multiple of the source's own words; what is above it goes to the other sources
by weight. A document then is copied ``target / words of the source`` times on
average: the whole part of that number is given to every document, and pivotal
rounding decides who gets one copy more.

The rounding pairs two documents of a source that both have a fractional
chance. Words' worth of chance moves from one to the other, by a random draw
that keeps both expectations, until the chance of one is 0 or 1; the other
goes on to the next pair. Chance is weighed by document length, so the words a source
gives stay at its target up to part of one document. The pairing
runs as a reduction tree: documents are dealt into small groups, each group
leaves one undecided document, and these are dealt into groups again. The
draws are hashes of the ids and a seed, so a second run takes the same rows.

Rows that repeat an id within a source, with the same number of words, are
decided together. Documents without words have nothing to mix and are
taken once. An absent source is a source of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.sources.store import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents that meet in one group of the reduction tree, on average.
GROUP_WIDTH = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for an absent text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """One row per source of (source, size): ``source_size``, ``documents`` and ``target`` words.

    Sources take the weights in turn, in code point order with an absent source last.
    The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    # Sources fill up in order of limit per weight; one is full if its limit lies below an even
    # spread, over it and those after it, of what the earlier ones have left.
    spread = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    full = full.withColumn("full", F.col("limit") <= spread * F.col("weight"))
    left = total - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(left * F.col("weight") / open_weight)
    return full.withColumn("target", target.cast("double")).select("source", "source_size", "documents", "target")


def _settle(acc: Column, unit: Column, seed: int) -> Column:
    """One pivotal step between the undecided document of ``acc`` and ``unit``."""
    held = acc["open"]
    need, give = (1 - held["chance"]) * held["mass"], held["chance"] * held["mass"]
    unit_need, unit_give = (1 - unit["chance"]) * unit["mass"], unit["chance"] * unit["mass"]
    up, down = F.least(need, unit_give), F.least(give, unit_need)
    draw = F.pmod(F.xxhash64(held["id"], held["size"], unit["id"], unit["size"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    rises = draw * (up + down) < down
    held_ends = F.when(rises, need <= unit_give).otherwise(give <= unit_need)
    held_chance = F.when(rises, held["chance"] + up / held["mass"]).otherwise(held["chance"] - down / held["mass"])
    unit_chance = F.when(rises, unit["chance"] - up / unit["mass"]).otherwise(unit["chance"] + down / unit["mass"])

    def with_chance(doc: Column, chance: Column) -> Column:
        return F.struct(*[doc[c].alias(c) for c in ("id", "size", "rows", "whole", "mass")], F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("chance"))

    ended = F.when(held_ends, with_chance(held, rises.cast("double"))).otherwise(with_chance(unit, (~rises).cast("double")))
    still = F.when(held_ends, with_chance(unit, unit_chance)).otherwise(with_chance(held, held_chance))
    return F.struct(still.alias("open"), F.array_append(acc["done"], ended).alias("done"))


def _round(units: DataFrame, most_documents: int, seed: int) -> DataFrame:
    """Give every unit (source, documents, unit) a chance of 0 or 1."""
    kind = dict(units.dtypes)["unit"]
    done, level, width = [], 0, GROUP_WIDTH
    while True:
        last = width >= most_documents
        groups = F.greatest(F.lit(1), F.ceil(F.col("documents") / F.lit(width)))
        dealt = F.pmod(F.xxhash64("unit.id", "unit.size", F.lit(seed + level)), groups)
        lists = units.groupBy("source", "documents", dealt.alias("group")).agg(F.sort_array(F.collect_list("unit")).alias("units"))
        first = F.struct(F.element_at("units", 1).alias("open"), F.expr(f"cast(array() as array<{kind}>)").alias("done"))
        folded = F.aggregate(F.slice("units", 2, F.size("units")), first, lambda a, u: _settle(a, u, seed))
        step = materialize(lists.select("source", "documents", folded.alias("fold")), "mix-level")
        done.append(step.select("source", F.explode("fold.done").alias("unit")))
        units = step.select("source", "documents", F.col("fold.open").alias("unit"))
        if last:
            break
        level, width = level + 1, width * GROUP_WIDTH
    # One document of each source is left; a draw of its own decides it.
    draw = F.pmod(F.xxhash64("unit.id", "unit.size", F.lit(seed - 1)), F.lit(1 << 52)) / float(1 << 52)
    rest = units.select("source", F.col("unit").withField("chance", (draw < F.col("unit.chance")).cast("double")).alias("unit"))
    for part in done:
        rest = rest.unionByName(part)
    return rest


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = 20,
) -> DataFrame:
    """How often the mix takes each document.

    One row per distinct (id, source, size) of ``docs``, ``size`` being the words of
    the text: id, source, size, ``rows`` (how many rows it stands for), ``source_size``,
    ``target`` and ``copies``, which is at most ``most``.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    units = materialize(sizes.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "mix-sizes")
    targets = materialize(
        source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, most), "mix-targets"
    )
    near = 1e-9
    rate = F.col("target") / F.col("source_size")
    whole = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.floor(rate + near)).cast("int")
    chance = F.when(F.col("size") == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), rate - F.floor(rate + near)))
    shares = (
        units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", whole)
        .withColumn("chance", chance)
    )
    fractional = F.col("chance") > near
    unit = F.struct("id", "size", "rows", "whole", (F.col("size") * F.col("rows")).cast("double").alias("mass"), "chance")
    most_documents = targets.agg(F.max("documents")).first()[0] or 0
    rounded = _round(shares.where(fractional).select("source", "documents", unit.alias("unit")), most_documents, seed)
    decided = rounded.select("source", "unit.id", "unit.size", "unit.rows", (F.col("unit.whole") + F.col("unit.chance").cast("int")).alias("copies"))
    fixed = shares.where(~fractional).select("source", "id", "size", "rows", F.col("whole").alias("copies"))
    return (
        decided.unionByName(fixed)
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("id").alias(id_col), F.col("source").alias(source), "size", "rows", "source_size", "target", "copies")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: each repeated as often as it is copied, some not at all."""
    copies = mix_sources(docs, id_col, source, text, **options).where("copies > 0")
    rows = docs.select(
        F.struct(*_key_fields(id_col, source), word_count(F.col(text)).alias("size")).alias("key"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    counts = copies.select(F.struct(*_key_fields(id_col, source), "size").alias("key"), "copies")
    return rows.join(counts, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def _key_fields(id_col: str, source: str) -> list[Column]:
    """The fields of a struct key, in which absent values equal each other."""
    return [F.col(id_col).alias("id"), F.col(source).alias("source")]
