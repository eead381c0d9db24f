"""Near-duplicate embeddings by sorted projection passes.

In every pass each vector gets ``HASH_BITS`` random hyperplane signs,
concatenated to one number. Vectors are sorted by it, which is a lexicographic order
of the signs, and each is compared with the ``WINDOW`` vectors after it, also across the ends of
partitions. Close vectors share long prefixes, so in some pass they stand close to each other; the
pairs of all passes whose cosine in double precision reaches the threshold are united.

How many passes that takes depends on the table: the more vectors there are, and the more they all resemble
each other, the more of them stand between two close ones. So up to ``PROBES`` vectors get a made-up partner just
above the threshold, which takes part in the passes. Passes are added until ``FOUND`` of these partners are linked.

Windows alone would miss pairs inside a group larger than a window. So members of
one connected group are then compared with each other in blocks, and only counts
leave a block: ``n_links`` is complete within a group whatever its size.

Equal vectors are joined first and count as linked. Vectors that are null, zero, or hold
a null or a component that is not finite link with nothing, nor do vectors of different lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.sources.store import materialize

THRESHOLD = 0.95
RECALL = 0.999
# The share of made-up partners that must be linked, a little lower than the aim as it is measured on few.
FOUND = 0.995
PROBES = 1000
LEAST_PASSES = 12
HASH_BITS = 62
WINDOW = 128
# Rows at the ends of partitions that one task compares.
END_ROWS = 100_000
# Members of a group that are compared with each other in one piece of work.
BLOCK = 1024


def passes_for(count: int, threshold: float) -> int:
    """Sorted passes over ``count`` evenly spread vectors that find a pair at the threshold with probability ``RECALL``."""
    # Two vectors are compared when they share so many signs that only a window of vectors shares them.
    signs = max(0, math.ceil(math.log2(max(count, 1) / WINDOW)))
    equal = 1 - min(0.5, math.acos(max(-1.0, min(1.0, threshold))) / math.pi)
    missed = 1 - equal**signs
    return max(LEAST_PASSES, math.ceil(math.log(1 - RECALL) / math.log(missed))) if missed > 0 else LEAST_PASSES


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow."""
    rows = np.asarray(vectors, np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length with the places of its vectors and these scaled to length one."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, _unit(vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length))


def _partners(threshold: float):
    """Each vector replaced by one just above the threshold, in a random direction from it."""
    cosine = threshold + 0.02 * (1 - threshold)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for vector in rows.vector:
                unit = _unit([vector])[0]
                aside = np.random.default_rng(len(made)).standard_normal(len(unit))
                aside -= (aside @ unit) * unit
                size = np.linalg.norm(aside)
                # A vector with one component has no other direction.
                made.append(cosine * unit + math.sqrt(1 - cosine**2) * aside / size if len(unit) > 1 else unit)
            yield rows.assign(vector=made)

    return run


def _projected(turns: range):
    """One row per vector and pass, with the signs of the pass as a number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, units in _by_length(batch.column("vector")):
                ids, probes, vectors = (batch.column(c).take(pa.array(at)) for c in ("id", "probe", "vector"))
                for turn in turns:
                    planes = np.random.default_rng([turn, length]).standard_normal((length, HASH_BITS))
                    signs = (units @ planes > 0) @ (1 << np.arange(HASH_BITS, dtype=np.int64))
                    places = np.full(len(at), turn, np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(signs), ids, probes, vectors], _ROW)

    return run


_ROW = ["turn", "signs", "id", "probe", "vector"]
_ORDER = _ROW[:4]


def _near_places(units: np.ndarray, kinds: np.ndarray, probes: np.ndarray, fresh: int, threshold: float) -> np.ndarray:
    """Places (i, j) of near rows of one kind, at most ``WINDOW`` apart, with j from ``fresh`` on.

    A pair is left out if a row between the two is near both: its shorter links connect them as well.
    So a group of copies gives as many links as it has members. Partners are no such rows, and keep all their links.
    """
    found = [np.empty((0, 2), np.int64)]
    for start in range(0, len(units), WINDOW):
        block, kind, probe = (x[start : start + 2 * WINDOW] for x in (units, kinds, probes))
        near = np.triu(block @ block.T >= threshold, 1) & (kind[:, None] == kind)
        near &= ~np.triu(near, WINDOW + 1)
        if not near[:WINDOW].any():
            continue
        real = (near & ~probe & ~probe[:, None]).astype(np.float32)
        near &= (real @ real == 0) | probe | probe[:, None]
        places = np.argwhere(near[:WINDOW]) + start
        found.append(places[places[:, 1] >= fresh])
    return np.concatenate(found)


def _neighbours(threshold: float):
    """Links as ``a`` and ``b``, and beside them the first and last ``WINDOW`` rows of the partition.

    A link of a made-up partner is marked by ``probe``, with the partner's id as ``a``.
    """
    names = ["a", "b", *_ROW]

    def row_batches(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for part in rows.to_batches():
            if len(part):
                none = pa.nulls(len(part), part.schema.field("id").type)
                yield pa.RecordBatch.from_arrays([none, none, *part.columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        seen = 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from row_batches(rows.slice(0, max(0, WINDOW - seen)))
            seen += len(rows)
            fresh = len(held) if held is not None else 0
            rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
            held = rows.slice(max(0, len(rows) - WINDOW))
            if not len(rows):
                continue
            vectors = pa.concat_arrays(rows["vector"].chunks)
            lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
            units = np.zeros((len(rows), lengths.max()))
            for length, at, scaled in _by_length(vectors):
                units[at, :length] = scaled
            probes = rows["probe"].to_numpy()
            kinds = rows["turn"].to_numpy().astype(np.int64) << 32 | lengths
            left, right = _near_places(units, kinds, probes, fresh, threshold).T
            one = ~(probes[left] & probes[right])
            left, right = left[one], right[one]
            left, right = np.where(probes[right], right, left), np.where(probes[right], left, right)
            # One link tells that a partner was found.
            once = np.union1d(np.flatnonzero(~probes[left]), np.unique(np.where(probes[left], left, -1), return_index=True)[1])
            left, right = left[once], right[once]
            if len(left):
                ids = pa.concat_arrays(rows["id"].chunks)
                none = {n: pa.nulls(len(left), batch.schema.field(n).type) for n in _ROW}
                none["probe"] = pa.array(probes[left])
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(left)), ids.take(pa.array(right)), *none.values()], names)
        if held is not None:
            # Those among the first rows are out already.
            yield from row_batches(held.slice(max(0, WINDOW - (seen - len(held)))))

    return run


def _sorted_links(rows: DataFrame, turns: range, threshold: float) -> DataFrame:
    """What the passes ``turns`` find among ``rows`` (id, probe, vector): ``a``, ``b`` and ``probe``."""
    kind, array = (rows.schema[c].dataType.simpleString() for c in ("id", "vector"))
    row = f"turn int, signs long, id {kind}, probe boolean, vector {array}"
    dealt = rows.mapInArrow(_projected(turns), row).repartitionByRange(*_ORDER)
    links, last = None, False
    while True:
        compared = dealt.sortWithinPartitions(*_ORDER).mapInArrow(_neighbours(threshold), f"a {kind}, b {kind}, {row}")
        step = materialize(compared, "vector-neighbours")
        found = step.where("a is not null").select("a", "b", "probe")
        links = found if links is None else links.union(found)
        if last:
            return links
        # Rows near each other in two partitions are among the ends, as are all rows between them. The ends
        # are compared in the same way, until one task can take those that are left.
        ends = step.where("a is null").select(*_ROW)
        tasks = math.ceil(ends.count() / END_ROWS)
        last = tasks <= 1
        dealt = ends.repartition(1) if last else ends.repartitionByRange(tasks, *_ORDER)


def _all_links(single: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) between the vectors of ``single``, from as many passes as their partners need."""
    rows = single.select("id", F.lit(False).alias("probe"), "vector")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PROBES).withColumn("probe", F.lit(True))
    probes = materialize(sample.mapInPandas(_partners(threshold), rows.schema), "vector-partners")
    wanted = probes.select("id").distinct().count()
    done, turns, links = 0, passes_for(single.count(), threshold), None
    while True:
        found = _sorted_links(rows.union(probes), range(done, turns), threshold)
        links = found if links is None else links.union(found)
        missed = 1 - links.where("probe").select("a").distinct().count() / wanted if wanted else 0
        if missed <= 1 - FOUND:
            return links.where("not probe").select("a", "b").distinct()
        # Each pass leaves the same share of the missing ones; a first guess from few finds is not trusted far.
        needed = turns * math.log(1 - RECALL) / math.log(missed) if missed < 1 else math.inf
        done, turns = turns, math.ceil(min(needed, 4 * turns)) + 1


def _link_counts(threshold: float, kind: str):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        rows = rows.reset_index(drop=True)
        left, right = rows[rows.block == low], rows[rows.block == high]
        out = []
        lengths_l, lengths_r = left.vector.map(len), right.vector.map(len)
        for length in np.intersect1d(lengths_l.unique(), lengths_r.unique()):
            one, two = left[lengths_l == length], right[lengths_r == length]
            near = _unit(one.vector.tolist()) @ _unit(two.vector.tolist()).T >= threshold
            if low == high:
                np.fill_diagonal(near, False)
            else:
                out.append(pd.DataFrame({"id": two.id, "links": near.T @ one.copies.to_numpy()}))
            out.append(pd.DataFrame({"id": one.id, "links": near @ two.copies.to_numpy()}))
        return pd.concat(out) if out else pd.DataFrame({"id": rows.id[:0], "links": rows.copies[:0]})

    return run, f"id {kind}, links long"


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``vectors``: its id, ``n_links`` (other rows linked directly), ``component_id`` and ``kept``."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    single = materialize(
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors"
    )
    links = _all_links(single, threshold)
    groups = materialize(connected_components(links, "a", "b"), "vector-groups")

    # Blocks of each group, and every pair of blocks once.
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = (
        single.join(groups, "id")
        .join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "vector", "copies")
    )
    count, schema = _link_counts(threshold, kind)
    counted = members.groupBy("component", "low", "high").applyInPandas(count, schema).groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        single.join(groups, "id", "left")
        .join(counted, "id", "left")
        .select(
            F.col("vector").alias("of"),
            F.coalesce("component", "id").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    component = F.coalesce("component", "id")
    return rows.join(classes, (F.col("vector") == F.col("of")) & F.col("id").isNotNull(), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
