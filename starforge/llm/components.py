"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.store import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step on links (hi, lo) with hi > lo.

    Every node first ties its larger neighbours to the smallest node it knows, then its
    smaller ones. Both steps keep the components and bring the links closer to stars.
    """
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    known = large.groupBy("hi").agg(F.min("lo").alias("m"))
    tied = large.join(known, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return tied.union(known.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(``id``, ``component``) for every node that has a link to another one.

    ``component`` is the smallest id reachable. Each step is written to the shared
    checkpoint folder; only a count and a checksum of the links reach the driver.
    """
    pairs = links.where(F.col(left) != F.col(right))
    current = pairs.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")).distinct()
    state = None
    while True:
        current = materialize(current, "components")
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if seen == state or not seen[0]:
            return current.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
                current.select("lo", "lo").distinct()
            )
        state, current = seen, _toward_smallest(current)
