"""Hard negatives for training an embedding model: rows of another label that score almost as high as a positive.

For every anchor, its positives are the rows of its own label with the highest inner products. The hard
negatives of a positive are the highest rows of other labels that score no more than it and no less than a share of it.

Both searches are threshold joins. Anchors and rows are cut into blocks, and each pair of
blocks is one piece of work. There, an inverted index holds the rows by component, the weightiest components first. The
components at a row's end stay out of the index while the norms of what is left, multiplied, cannot reach the
threshold. The index adds up partial scores; a pair goes when its partial score and the remaining norms stay below the
threshold, and only the other pairs are finished. Thresholds begin high and are lowered for the anchors whose windows are not yet full.
Every block returns its own best rows, of which the best of all blocks remain, so no row is left out.

Components are multiplied by ``scale`` and rounded down, which makes scores exact integers. Rows take no part if they have no id, no label or
no vector, or a component that is absent, not finite or 2**27 or more after scaling. A shorter
vector counts as filled up with zeros. Of rows that repeat an id, the one with the smallest label and vector counts. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.sources.store import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# The least score of a negative, in hundredths of the positive's.
LEAST_PERCENT = 80
# Rows, or anchors, of one block, and anchors whose partial scores are held at once.
BLOCK = 8192
ANCHORS_AT_ONCE = 256
# Shares of the highest possible score that thresholds are lowered to, one after the other; the last one admits every row.
STEPS = (0.9, 0.7, 0.5, 0.35, 0.2, 0.0, -2.0)
_LARGEST = 1 << 27
# Components that join or leave the index together.
_STRIDE = 8


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix, filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def _norms_left(vectors: np.ndarray) -> np.ndarray:
    """For each row and k from 0 to the width, the norm of its components from k on."""
    squares = np.cumsum(vectors[:, ::-1].astype(np.float64) ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([squares, np.zeros((len(vectors), 1))], axis=1))


class ThresholdIndex:
    """Finds the pairs of an anchor and a row whose inner product reaches the anchor's threshold."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-(rows.astype(np.float64) ** 2).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.left = _norms_left(self.rows)

    def pairs(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the anchors and of the rows, and their scores, for all scores of ``least`` or more."""
        anchors = anchors[:, self.order]
        left, width = _norms_left(anchors), anchors.shape[1]
        needed = self.left * left.max(axis=0) >= least.min() - 0.5
        indexed = np.minimum(-(-needed.sum(axis=1) // _STRIDE) * _STRIDE, width)
        by_depth = np.argsort(-indexed, kind="stable")
        partial = np.zeros((len(anchors), len(by_depth)))
        for k in range(0, int(indexed.max()), _STRIDE):
            # The rows that the index has for these components come first.
            held = by_depth[: np.count_nonzero(indexed > k)]
            part = slice(k, k + _STRIDE)
            partial[:, : len(held)] += anchors[:, part].astype(np.float64) @ self.rows[held, part].T.astype(np.float64)
        depth = indexed[by_depth]
        reachable = partial + left[:, depth] * self.left[by_depth, depth]
        # Half a point more than rounding errors of the norms and sums.
        a, at = np.nonzero(reachable + np.abs(reachable) * 1e-12 + 0.5 >= least[:, None])
        r = by_depth[at]
        scores = np.concatenate([np.einsum("ij,ij->i", anchors[a[i : i + BLOCK]], self.rows[r[i : i + BLOCK]]) for i in range(0, len(a), BLOCK)] or [a])
        reached = scores >= least[a]
        return a[reached], r[reached], scores[reached]


def _best(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The places of the first ``count`` entries of each group: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, groups))
    sorted_groups = groups[order]
    starts = np.searchsorted(sorted_groups, sorted_groups)
    return order[np.arange(len(order)) - starts < count]


def best_positives(anchors: np.ndarray, anchor_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, count: int) -> tuple:
    """The best ``count`` other rows of each anchor: places of the anchors and of the rows, and the scores."""
    index = ThresholdIndex(rows)
    highest = _norms_left(anchors)[:, 0] * index.left[:, 0].max()
    still, out = np.arange(len(anchors)), []
    for step in STEPS:
        a, r, scores = index.pairs(anchors[still], highest[still] * step - 1)
        other = anchor_ids[still][a] != row_ids[r]
        a, r, scores = a[other], r[other], scores[other]
        full = np.bincount(a, minlength=len(still)) >= count
        done = full | (step == STEPS[-1])
        kept = np.flatnonzero(done[a])
        kept = kept[_best(a[kept], scores[kept], row_ids[r[kept]], count)]
        out.append((still[a[kept]], r[kept], scores[kept]))
        still = still[~done]
        if not len(still):
            break
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def best_negatives(anchors: np.ndarray, windows: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, count: int, percent: int) -> tuple:
    """The best ``count`` rows in each window of each anchor: places of the anchors, windows and rows, and the scores.

    ``windows`` has a column for each positive: the most that a negative may score. An unused window is negative.
    """
    index = ThresholdIndex(rows)
    floors = -(-windows * percent // 100)
    top, floor = windows.max(axis=1), np.where(windows >= 0, floors, np.iinfo(np.int64).max).min(axis=1)
    still, out = np.flatnonzero(top >= 0), []
    for step in STEPS:
        if not len(still):
            break
        least = np.maximum(floor[still], np.ceil(top[still] * step).astype(np.int64))
        a, r, scores = index.pairs(anchors[still], least)
        found, full = [], np.ones(len(still), bool)
        for w in range(windows.shape[1]):
            inside = np.flatnonzero((scores <= windows[still, w][a]) & (scores >= floors[still, w][a]))
            full &= (np.bincount(a[inside], minlength=len(still)) >= count) | (least <= floors[still, w]) | (windows[still, w] < 0)
            found.append(inside)
        for w, inside in enumerate(found):
            kept = inside[full[a[inside]]]
            kept = kept[_best(a[kept], scores[kept], row_ids[r[kept]], count)]
            out.append((still[a[kept]], np.full(len(kept), w), r[kept], scores[kept]))
        still = still[~full]
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.empty(0, np.int64),) * 4


def _blocks(anchors: pa.Table, rows: pa.Table):
    """Per label of the anchors, in bounded pieces: the places of anchors, their vectors and all rows with their vectors and ids."""
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (anchors, rows))
    vectors, labels = _matrix(anchors["vector"], width), anchors["label"].to_numpy()
    of_rows, row_labels, row_ids = _matrix(rows["vector"], width), rows["label"].to_numpy(), rows["id"].to_numpy()
    for label in np.unique(labels):
        at = np.flatnonzero(labels == label)
        for i in range(0, len(at), ANCHORS_AT_ONCE):
            piece = at[i : i + ANCHORS_AT_ONCE]
            yield piece, vectors[piece], row_labels == label, of_rows, row_ids


def _positives_of(count: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        if len(anchors) and len(rows):
            ids = anchors["id"].to_numpy()
            for piece, vectors, same, of_rows, row_ids in _blocks(anchors, rows):
                if same.any():
                    a, r, scores = best_positives(vectors, ids[piece], of_rows[same], row_ids[same], count)
                    out.append(np.array([ids[piece][a], row_ids[same][r], scores]))
        return pa.Table.from_arrays(list(map(pa.array, np.concatenate(out, axis=1))), ["anchor", "positive", "score"])

    return run


def _negatives_of(count: int, percent: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [np.empty((5, 0), np.int64)]
        if len(anchors) and len(rows):
            ids = anchors["id"].to_numpy()
            found = pc.list_value_length(anchors["scores"]).to_numpy()
            positives, windows = (_matrix(anchors[c], found.max()) for c in ("positives", "scores"))
            windows[np.arange(found.max()) >= found[:, None]] = -1
            for piece, vectors, same, of_rows, row_ids in _blocks(anchors, rows):
                if not same.all():
                    a, w, r, scores = best_negatives(vectors, windows[piece], of_rows[~same], row_ids[~same], count, percent)
                    out.append(np.array([ids[piece][a], positives[piece][a, w], windows[piece][a, w], row_ids[~same][r], scores]))
        names = ["anchor", "positive", "positive_score", "negative", "score"]
        return pa.Table.from_arrays(list(map(pa.array, np.concatenate(out, axis=1))), names)

    return run


def usable_rows(vectors: DataFrame, id_col: str, label: str, vector: str, scale: int) -> DataFrame:
    """``id``, ``label`` and the scaled ``vector`` of the rows that take part, one row for each id."""
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    good = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < _LARGEST))
    present = F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.coalesce(good, F.lit(False))
    rows = vectors.where(present).select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), scaled.cast("array<int>").alias("vector"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """Per anchor and positive the ``negatives`` best negatives, ranked from 1.

    ``is_anchor`` chooses the anchors by the column ``id``. Ids and labels are integers.
    """
    rows = materialize(usable_rows(vectors, id_col, label, vector, scale), "scaled-vectors")
    anchors = materialize(rows.where(is_anchor), "anchors")
    row_blocks, anchor_blocks = (max(1, -(-t.count() // BLOCK)) for t in (rows, anchors))

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def work(of_anchors: DataFrame, run, schema: str) -> DataFrame:
        """Each block of anchors meets each block of rows once."""
        left = of_anchors.withColumn("a", block(anchor_blocks)).withColumn("r", every(row_blocks))
        right = rows.withColumn("r", block(row_blocks)).withColumn("a", every(anchor_blocks))
        return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(run, schema)

    def ranked(found: DataFrame, keys: list[str], tie: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), tie)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = ranked(work(anchors, _positives_of(positives), "anchor long, positive long, score long"), ["anchor"], "positive", positives)
    chosen = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("positive", "score")).alias("best"))
    with_best = materialize(anchors.join(chosen, "id").select("id", "label", "vector", F.col("best.positive").alias("positives"), F.col("best.score").alias("scores")), "positives")
    schema = "anchor long, positive long, positive_score long, negative long, score long"
    far = ranked(work(with_best, _negatives_of(negatives, least_percent), schema), ["anchor", "positive"], "negative", negatives)
    return far.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("negative").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
