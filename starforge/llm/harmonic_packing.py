"""Harmonic packing of documents into training sequences.

A piece longer than ``capacity / (k + 1)`` and not longer than ``capacity / k``
belongs to class ``k``, and every sequence of class ``k`` holds exactly ``k`` pieces. No
class needs to know what another one holds, so each task packs its own
documents in one pass and keeps only the sequences it has not filled yet.

Documents are cut to make classes fit well: first into whole
sequences, then, if a rest would leave more than ``SLACK`` of its sequences
empty, at the length of the next class. The unfilled sequences at the end of a task
are laid end to end into full ones; what is left then is cut into
sequences whose lengths are powers of two, which need no padding.

An absent text is empty; every document ends with the end token, so it has at
least one. Rows with repeated or absent ids are packed each on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from starforge.llm.tokens import encoder, vocabulary_path

CAPACITY = 1024
END_TOKEN = 0
# Part of a sequence that a class may leave empty, and the length below which pieces are not cut for it.
SLACK = 1 / 128
SHORT = 64
_ID_BYTES = 4

Piece = tuple[object, int, bytes, int]  # document id, start, ids, ids of the whole document
Placed = tuple[Piece, int, int]  # piece, sequence, offset


def piece_lengths(length: int, capacity: int = CAPACITY) -> list[int]:
    """Where to cut a document of ``length`` ids."""
    lengths = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        per_sequence = capacity // rest
        fits = capacity - per_sequence * rest <= SLACK * capacity
        cut = rest if fits or rest < SHORT else capacity // (per_sequence + 1)
        lengths.append(cut)
        rest -= cut
    return lengths


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[: at * _ID_BYTES], total), (doc, start + at, ids[at * _ID_BYTES :], total)


def _lay_end_to_end(pieces: list[Piece], capacity: int, sequence: int) -> Iterator[Placed]:
    """Fill sequences one after the other, the last ones with lengths that are powers of two."""
    left = sum(len(p[2]) for p in pieces) // _ID_BYTES
    room = offset = 0
    for piece in pieces:
        while piece[2]:
            if not room:
                room, offset = (capacity if left >= capacity else 1 << (left.bit_length() - 1)), 0
                left -= room
                sequence += 1
            head, piece = _cut(piece, min(room, len(piece[2]) // _ID_BYTES))
            yield head, sequence, offset
            size = len(head[2]) // _ID_BYTES
            room, offset = room - size, offset + size


def pack(documents: Iterable[tuple[object, bytes]], capacity: int = CAPACITY, first: int = 0) -> Iterator[Placed]:
    """Place every piece of ``documents`` (id, token ids) in sequences numbered from ``first``."""
    unfilled: dict[int, list[Piece]] = {}
    sequence = first - 1
    for doc, ids in documents:
        total = len(ids) // _ID_BYTES
        start = 0
        for length in piece_lengths(total, capacity):
            piece = (doc, start, ids[start * _ID_BYTES : (start + length) * _ID_BYTES], total)
            start += length
            per_sequence = capacity // length
            waiting = unfilled.setdefault(per_sequence, [])
            waiting.append(piece)
            if len(waiting) == per_sequence:
                sequence += 1
                offset = 0
                for one in waiting:
                    yield one, sequence, offset
                    offset += len(one[2]) // _ID_BYTES
                del unfilled[per_sequence]
    yield from _lay_end_to_end([p for waiting in unfilled.values() for p in waiting], capacity, sequence)


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", capacity: int = CAPACITY, vocabulary: str | None = None
) -> DataFrame:
    """One row per piece: id, ``start`` (the document's ids before it), ``length``, ``tokens``
    (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType(
        [StructField(id_col, rows.schema["id"].dataType)]
        + [StructField(n, LongType()) for n in ("start", "length")]
        + [StructField("tokens", BinaryType())]
        + [StructField(n, LongType()) for n in ("doc_tokens", "sequence_id", "offset")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(vocabulary_path(vocabulary)).encode
        end = END_TOKEN.to_bytes(_ID_BYTES, "little")
        kind = None

        def documents() -> Iterator[tuple[object, bytes]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                for doc, words in zip(batch.column(0), batch.column(1), strict=True):
                    yield doc.as_py(), encode(words.as_py()) + end

        def table(placed: list[Placed]) -> pa.RecordBatch:
            pieces, sequences, offsets = zip(*placed, strict=True)
            ids, starts, tokens, totals = zip(*pieces, strict=True)
            columns = [
                pa.array(ids, kind),
                pa.array(starts, pa.int64()),
                pa.array([len(t) // _ID_BYTES for t in tokens], pa.int64()),
                pa.array(tokens, pa.binary()),
                pa.array(totals, pa.int64()),
                pa.array(sequences, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, schema.names)

        ready: list[Placed] = []
        # Every task numbers its sequences in a range of its own.
        for placed in pack(documents(), capacity, TaskContext.get().partitionId() << 33):
            ready.append(placed)
            if len(ready) == 4096:
                yield table(ready)
                ready = []
        if ready:
            yield table(ready)

    return rows.mapInArrow(run, schema)
