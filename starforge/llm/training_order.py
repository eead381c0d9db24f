"""Token sequences on disk in training order.

Documents become token ids, each closed by the end token, and are laid end to
end in sequences of a fixed length. A keyed Feistel permutation gives every
sequence its slot: it maps the numbers below a power of four onto themselves,
and a result at or above the number of sequences is mapped again until it falls
below (cycle walking). So slots ``0 .. n-1`` are all taken once, no shuffle table is kept, and
a slot can be computed for any sequence at any time.

Sequences then are range-partitioned into shards of a fixed number of slots, so a
reader that stopped at slot ``s`` opens shard ``s // shard_slots`` and filters it by slot.

An absent text is empty. The last sequence of a task is filled up with
``PADDING``; ``length`` says how many ids are real.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.tokens import encoder, vocabulary_path
from starforge.sources.store import materialize

SEQUENCE_LENGTH = 1024
SHARD_SLOTS = 8192
END_TOKEN = 0
PADDING = 0
ROUNDS = 4


def token_sequences(docs: DataFrame, text: str = "text", length: int = SEQUENCE_LENGTH, vocabulary: str | None = None) -> DataFrame:
    """Fixed-length sequences: ``part`` (the task), ``position`` in it, ``length`` and ``tokens``,
    ``length`` little-endian unsigned 16-bit ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from pyspark import TaskContext

        encode = encoder(vocabulary_path(vocabulary)).encode
        part, size, position, held = TaskContext.get().partitionId(), 2 * length, 0, bytearray()
        end = np.array([END_TOKEN], "<u2").tobytes()

        def table(records: list[bytes], last: int = length) -> pa.RecordBatch:
            n = len(records)
            lengths = [length] * (n - 1) + [last]
            columns = [pa.array([part] * n, pa.int32()), pa.array(range(position, position + n), pa.int64()), pa.array(lengths, pa.int32()), pa.array(records, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "position", "length", "tokens"])

        for batch in batches:
            for words in batch.column(0):
                ids = np.frombuffer(encode(words.as_py()), "<u4")
                if len(ids) and ids.max() > 0xFFFF:
                    raise ValueError("the vocabulary has ids that do not fit 16 bits")
                held += ids.astype("<u2").tobytes() + end
                if len(held) >= 512 * size:
                    full = len(held) // size
                    yield table([bytes(held[i * size : (i + 1) * size]) for i in range(full)])
                    position += full
                    del held[: full * size]
        if held:
            records = [bytes(held[i : i + size]) for i in range(0, len(held), size)]
            last = len(records[-1]) // 2
            records[-1] += np.full(length - last, PADDING, "<u2").tobytes()
            yield table(records, last)

    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "part int, position long, length int, tokens binary")


def training_slot(number: Column, sequences: int, key: int) -> Column:
    """The slot of sequence ``number`` among ``sequences``: a permutation of ``0 .. sequences-1``."""
    half = max(1, ((max(sequences, 2) - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def permuted(value: Column) -> Column:
        # Halves are swapped and mixed once a round, in struct fields so that no round's expression is repeated.
        def mixed(state: Column, turn: Column) -> Column:
            keyed = F.xxhash64(state["right"], turn, F.lit(key)).bitwiseAND(F.lit(mask))
            return F.struct(state["right"].alias("left"), state["left"].bitwiseXOR(keyed).alias("right"))

        halves = F.struct(F.shiftright(value, half).alias("left"), value.bitwiseAND(F.lit(mask)).alias("right"))
        return F.aggregate(
            F.array(*[F.lit(i) for i in range(ROUNDS)]), halves, mixed, lambda s: F.shiftleft(s["left"], half).bitwiseOR(s["right"])
        )

    def walked(value: Column, steps: int) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(steps)), value, lambda v, _: F.when(v < sequences, v).otherwise(permuted(v))
        )

    # The domain is below four times the number of sequences, so most walks end after a few steps and a
    # walk of 272 steps falls short with a chance below 1e-33; the slot then is NULL, not wrong.
    near = walked(permuted(number.cast("long")), 16)
    far = F.when(near < sequences, near).otherwise(walked(near, 256))
    return F.when(far < sequences, far)


def in_training_order(
    docs: DataFrame,
    text: str = "text",
    length: int = SEQUENCE_LENGTH,
    shard_slots: int = SHARD_SLOTS,
    key: int = 7,
    vocabulary: str | None = None,
) -> DataFrame:
    """All sequences of ``docs`` in training order: ``slot``, ``shard``, ``record`` (place in the
    shard), ``length`` and ``tokens``. Each partition holds whole shards, sorted by slot."""
    stored = materialize(token_sequences(docs, text, length, vocabulary), "token-sequences")
    counts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # One row per task that wrote sequences.
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = counts.select("part", before.alias("first"))
    total = stored.count()
    slotted = stored.join(F.broadcast(firsts), "part").withColumn("slot", training_slot(F.col("first") + F.col("position"), total, key))
    shards = max(1, -(-total // shard_slots))
    return (
        slotted.withColumn("shard", F.floor(F.col("slot") / shard_slots))
        .repartitionByRange(shards, "shard")
        .sortWithinPartitions("slot")
        .select("slot", "shard", (F.col("slot") % shard_slots).alias("record"), "length", "tokens")
    )


def write_shards(sequences: DataFrame, path: str) -> None:
    """Write sequences in training order to a new folder, one subfolder per shard."""
    sequences.write.mode("errorifexists").partitionBy("shard").parquet(path)


def read_from(sequences: DataFrame, slot: int, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The stored sequences from ``slot`` on, in order; earlier shards are not opened."""
    return sequences.where((F.col("shard") >= slot // shard_slots) & (F.col("slot") >= slot)).orderBy("slot")
