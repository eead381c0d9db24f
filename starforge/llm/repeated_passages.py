"""Removing passages that an earlier document holds, byte for byte.

Suffixes are sampled and sorted, and the order of the others is induced from
them. A suffix is compared by its first ``length`` bytes. Its sample is the
smallest hash among the ``GRAM``-byte strings inside these bytes, so equal beginnings
always have equal samples. Neighbouring suffixes with one sample form a run.

A first pass finds the samples that two documents share. Only runs with such a sample go on, one row
for each. A run whose bytes also stand in a document with a smaller id is
repeated as a whole. Where runs share their sample but not their bytes, which
happens at the ends of a common passage, their single suffixes are compared in a second step. Spark's
external sort and partial aggregation carry all steps, so no task holds a shard in memory, and every stored step is
dropped when the next ones no longer read it.

Texts are hashed in pieces of about 64 kB, short ones together and long ones piece by piece. Beside its pieces, a
worker holds a long text about four times.

An absent text is empty. Rows without an id are left as they are and remove nothing; rows that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import bit_table
from starforge.llm.words import mix
from starforge.sources.store import ScratchTables

LENGTH = 50
GRAM = 26
# Suffixes that are hashed at once.
PIECE = 1 << 16
# Texts whose repeated passages are cut out at once.
ROWS = 1000
# Bits of the table of shared samples.
TABLE_BITS = 1 << 27
_BASE = 0x9E3779B97F4A7C15
# A random number for each byte.
_VALUES = np.random.default_rng(10).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of an odd number and of its inverse, modulo 2**64."""
    bases = (_BASE, pow(_BASE, -1, 1 << 64))
    up, down = (np.multiply.accumulate(np.array([1] + [base] * (count - 1), np.uint64)) for base in bases)
    return up, down


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


@dataclass
class Runs:
    """Neighbouring suffixes with one sample: where each run begins, how many suffixes it has, its text's row and its sample."""

    starts: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    samples: np.ndarray

    def only(self, kept: np.ndarray) -> Runs:
        return Runs(self.starts[kept], self.sizes[kept], self.rows[kept], self.samples[kept])


@dataclass
class Suffixes:
    """The suffixes of some pieces of text that have ``length`` bytes or more.

    A piece is a stretch of one text: ``rows`` and ``offsets`` say of which one and from where on. A suffix is known by
    its place in the joined pieces.
    """

    rows: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    begins: np.ndarray
    length: int

    def __post_init__(self):
        # After these places, a piece has no suffix left.
        self.ends = np.append(self.begins[1:], len(self.data)) - self.length + 1
        up, self.down = _powers(1 << int(len(self.data)).bit_length())
        self.total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_VALUES[self.data] * up[: len(self.data)], out=self.total[1:])

    def hashes(self, places: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """A 64-bit hash of the bytes from each place on, from one running sum."""
        return mix((self.total[places + sizes] - self.total[places]) * self.down[places])

    def all_hashes(self, size: int) -> np.ndarray:
        """The same for every place, those across two pieces too."""
        found = self.total[size:] - self.total[:-size]
        found *= self.down[: len(found)]
        return mix(found)

    def piece_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, places, "right") - 1

    def runs(self) -> Runs:
        samples = _least(self.all_hashes(GRAM), self.length - GRAM + 1)
        first = np.ones(len(samples), bool)
        np.not_equal(samples[1:], samples[:-1], out=first[1:])
        first[self.begins] = True
        first[self.ends[:-1]] = True
        starts = np.flatnonzero(first)
        piece = self.piece_of(starts)
        found = Runs(starts, np.diff(starts, append=len(samples)), self.rows[piece], samples[starts])
        return found.only(starts < self.ends[piece])

    def content(self, runs: Runs) -> np.ndarray:
        """One hash for all suffixes of each run."""
        return self.hashes(runs.starts, runs.sizes + (self.length - 1))


def suffix_pieces(texts: pa.Array, length: int, size_of_piece: int) -> Iterator[Suffixes]:
    """All suffixes of ``texts``, about ``size_of_piece`` at a time. Pieces of one text overlap, so each suffix is in one of them."""
    found: list[tuple[int, int, bytes]] = []
    size = 0

    def joined() -> Suffixes:
        rows, offsets, parts = zip(*found, strict=True)
        begins = np.cumsum([0, *map(len, parts[:-1])])
        return Suffixes(np.array(rows), np.array(offsets), np.frombuffer(b"".join(parts), np.uint8), begins, length)

    for row, text in enumerate(texts):
        data = memoryview(text.as_buffer()) if text.is_valid else b""
        for offset in range(0, len(data) - length + 1, size_of_piece):
            found.append((row, offset, bytes(data[offset : offset + size_of_piece + length - 1])))
            size += len(found[-1][2])
            if size >= size_of_piece:
                yield joined()
                found, size = [], 0
    if found:
        yield joined()


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _distinct(rows: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """The places of one of each group of equal entries."""
    order = np.argsort(_in_row(rows, sum(hashes)))
    changed = np.zeros(max(0, len(order) - 1), bool)
    for values in (rows, *hashes):
        values = values[order]
        changed |= values[1:] != values[:-1]
    return order[np.concatenate([np.ones(min(1, len(order)), bool), changed])]


def _samples(length: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for suffixes in suffix_pieces(batch.column(1).cast(pa.binary()), length, piece):
                runs = suffixes.runs()
                one = _distinct(runs.rows, runs.samples)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(runs.rows[one])), _signed(runs.samples[one])], ["id", "sample"])

    return run


def _runs(length: int, piece: int, shared: np.ndarray):
    """The runs whose sample may be one of the ``shared`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for suffixes in suffix_pieces(batch.column(1).cast(pa.binary()), length, piece):
                runs = suffixes.runs()
                runs = runs.only(bit_table.may_hold(shared, runs.samples))
                content = suffixes.content(runs)
                one = _distinct(runs.rows, runs.samples, content)
                columns = [batch.column(0).take(pa.array(runs.rows[one])), _signed(runs.samples[one]), _signed(content[one])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "sample", "run"])

    return run


class Listed:
    """The hashes that a column lists for each row of a batch."""

    def __init__(self, lists: pa.Array):
        sizes = pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.hashes = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        self.keys = _in_row(np.repeat(np.arange(len(lists)), sizes), self.hashes)

    def near(self, rows: np.ndarray) -> slice:
        """What is listed from the first to the last of ``rows``, which ascend."""
        return slice(self.bounds[rows[0]], self.bounds[rows[-1] + 1])

    def places(self, suffixes: Suffixes) -> np.ndarray:
        """Where the suffixes are whose hash is in the list of their text."""
        near = self.hashes[self.near(suffixes.rows)]
        if not len(near):
            return np.zeros(0, np.int64)
        # Most hashes are told from all listed ones by 16 bits.
        hashes = suffixes.all_hashes(suffixes.length)
        ends = np.zeros(1 << 16, bool)
        ends[near.astype(np.uint16)] = True
        places = np.flatnonzero(ends[hashes.astype(np.uint16)])
        piece = suffixes.piece_of(places)
        inside = places < suffixes.ends[piece]
        places, piece = places[inside], piece[inside]
        return places[self.hold(suffixes.rows[piece], hashes[places])]

    def hold(self, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """For each hash, whether the list of its row has it. ``rows`` ascend."""
        near = self.keys[self.near(rows)] if len(rows) else []
        return np.isin(_in_row(rows, hashes), near) if len(near) else np.zeros(len(rows), bool)


def _in_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The hashes, told apart by their rows."""
    return mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1)))


def _single_suffixes(length: int, piece: int):
    """The suffix hashes of the runs listed in the third column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = Listed(batch.column(2))
            for suffixes in suffix_pieces(batch.column(1).cast(pa.binary()), length, piece):
                runs = suffixes.runs()
                runs = runs.only(listed.hold(runs.rows, suffixes.content(runs)))
                rows = np.repeat(runs.rows, runs.sizes)
                # Each run's places follow each other.
                before = np.cumsum(runs.sizes) - runs.sizes
                hashes = suffixes.hashes(np.arange(len(rows)) + np.repeat(runs.starts - before, runs.sizes), length)
                one = _distinct(rows, hashes)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows[one])), _signed(hashes[one])], ["id", "suffix"])

    return run


def _repeated_bytes(texts: pa.Array, runs: Listed, single: Listed, length: int, piece: int) -> dict[int, np.ndarray]:
    """For each text with a repeated suffix, which of its bytes such suffixes cover."""
    covered: dict[int, np.ndarray] = {}
    for suffixes in suffix_pieces(texts, length, piece):
        found = suffixes.runs()
        found = found.only(runs.hold(found.rows, suffixes.content(found)))
        alone = single.places(suffixes)
        edges = np.zeros(len(suffixes.data) + 1, np.int32)
        for starts, sizes in ((found.starts, found.sizes), (alone, 1)):
            edges[starts] += 1
            edges[starts + sizes + (length - 1)] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        ends = np.append(suffixes.begins[1:], len(gone))
        for i in np.unique(suffixes.piece_of(np.concatenate([found.starts, alone]))):
            row, offset, part = int(suffixes.rows[i]), suffixes.offsets[i], gone[suffixes.begins[i] : ends[i]]
            if row not in covered:
                covered[row] = np.zeros(len(texts[row].as_buffer()), bool)
            covered[row][offset : offset + len(part)] |= part
    return covered


def _without(length: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What is left of the texts is built beside them, so a few are taken at a time.
        for batch in (whole.slice(first, ROWS) for whole in batches for first in range(0, whole.num_rows, ROWS)):
            texts = batch.column(1).cast(pa.binary())
            listed = pc.or_(batch.column(2).is_valid(), batch.column(3).is_valid())
            some = np.flatnonzero(listed.to_numpy(zero_copy_only=False))
            part = batch.take(pa.array(some))
            covered = _repeated_bytes(part.column(1).cast(pa.binary()), Listed(part.column(2)), Listed(part.column(3)), length, piece)
            covered = {int(some[i]): bytes_gone for i, bytes_gone in covered.items()}
            kept, removed, spans = [], [], []
            for i, text in enumerate(texts):
                data, gone = text.as_buffer(), covered.get(i)
                kept.append(data if gone is None else np.frombuffer(data, np.uint8)[~gone].tobytes())
                removed.append(0 if gone is None else int(gone.sum()))
                spans.append(0 if gone is None else int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            columns = [pa.array([len(t.as_buffer()) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(map(bytes, kept), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and the bytes ``kept``."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    with_id = rows.where("id is not null")
    two = F.min("id") != F.max("id")
    with ScratchTables(docs.sparkSession) as scratch:
        samples = with_id.mapInArrow(_samples(length, piece), f"id {kind}, sample long")
        shared = bit_table.build(samples.groupBy("sample").agg(two.alias("two")).where("two"), "sample", TABLE_BITS)
        runs = scratch.keep(with_id.mapInArrow(_runs(length, piece, shared), f"id {kind}, sample long, run long"), "runs")
        firsts = scratch.keep(runs.groupBy("sample", "run").agg(F.min("id").alias("first"), F.max("id").alias("last")), "firsts")
        repeated = runs.join(firsts.where("first != last").select("sample", "run", "first"), ["sample", "run"]).where("id > first")
        # Lists of one document's runs or suffixes are bounded by its own text.
        whole = scratch.keep(repeated.groupBy("id").agg(F.collect_set("run").alias("runs")), "repeated")
        scratch.drop(runs)

        unlike = firsts.groupBy("sample").agg((F.min("run") != F.max("run")).alias("unlike")).where("unlike").select("sample")
        opened = firsts.join(unlike, "sample", "left_semi").groupBy(F.col("first").alias("id")).agg(F.collect_set("run").alias("open"))
        single = with_id.join(opened, "id").select("id", "text", "open").mapInArrow(_single_suffixes(length, piece), f"id {kind}, suffix long")
        single = scratch.keep(single, "suffixes")
        scratch.drop(firsts)
        earliest = single.groupBy("suffix").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
        later = single.join(earliest.select("suffix", "first"), "suffix").where("id > first")
        suffixes = scratch.keep(later.groupBy("id").agg(F.collect_set("suffix").alias("suffixes")), "later")
        scratch.drop(single)

    joined = rows.join(whole, "id", "left").join(suffixes, "id", "left").select("id", "text", "runs", "suffixes")
    out = joined.mapInArrow(_without(length, piece), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)
