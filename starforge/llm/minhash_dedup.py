"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature has ``CHUNKS * CHUNK_SLOTS`` slots of 16 bits. Two
signatures that differ in at most ``2 * CHUNKS - 1`` slots have, by the pigeonhole
principle, a chunk with at most one differing slot. So every chunk is
indexed once for each slot that may be wrong, without that slot, and any such pair
meets under an equal key. Pairs that meet are confirmed on their full
sets of word shingles.

Documents with equal sets are joined first and go on as one. Pairs inside a key are not
all listed: in a few rounds every member is compared with one drawn member of its key. Keys
whose members then still belong to several groups are compared in full, block by block, but only between groups.
So a key with very many near copies costs a few pairs per member, and no link between groups is lost.

An absent or empty text, or one without words, is linked with nothing. Rows
that repeat an id count as one document; a row without an id is linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.words import mix, shingle_sets, text_blocks
from starforge.sources.store import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
CHUNKS = 6
CHUNK_SLOTS = 5
SLOTS = CHUNKS * CHUNK_SLOTS
# 64-bit words of a document's parity sketch.
SKETCH_WORDS = 32
# Rounds in which the members of a key are compared with one of them only.
STAR_ROUNDS = 3
# Members of a key that are compared with as many others at once.
BLOCK_MEMBERS = 256


def _signature_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        rng = np.random.default_rng(5)
        flips, factors = rng.integers(0, 1 << 63, (2, SLOTS, 1), dtype=np.uint64)
        factors |= np.uint64(1)
        key_names = mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for rows, texts in text_blocks(batches, 1):
            sizes, digests, slots = [], [], np.zeros((len(texts), SLOTS), np.uint64)
            sketches = np.zeros((len(texts), SKETCH_WORDS), np.int64)
            for i, shingles in enumerate(shingle_sets(texts, width)):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                flipped = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
                sketches[i] = np.packbits((flipped % 2).astype(np.uint8)).view(np.int64)
                if len(shingles):
                    parts = range(0, len(shingles), 8192)
                    least = [((shingles[None, p : p + 8192] ^ flips) * factors).min(1) for p in parts]
                    slots[i] = mix(np.min(least, axis=0)) & np.uint64(0xFFFF)
            keys = np.empty((len(texts), SLOTS), np.uint64)
            for k in range(SLOTS):
                chunk = range(k - k % CHUNK_SLOTS, k - k % CHUNK_SLOTS + CHUNK_SLOTS)
                packed = np.zeros(len(texts), np.uint64)
                for slot in chunk:
                    if slot != k:
                        packed = (packed << np.uint64(16)) | slots[:, slot]
                keys[:, k] = mix(packed ^ key_names[k])

            def lists(table: np.ndarray) -> pa.ListArray:
                offsets = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
                return pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel()))

            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    lists(sketches),
                    lists(keys.view(np.int64)),
                ],
                ["id", "n_shingles", "digest", "sketch", "keys"],
            )

    return run


def signatures(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: ``id``, ``n_shingles``, a ``digest`` of the whole set, a parity ``sketch`` of it and the signature's index ``keys``."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_signature_batches(width), f"id {kind}, n_shingles long, digest binary, sketch array<long>, keys array<long>")


def _within_reach(size_a, size_b, differing, least, greatest, similarity: float):
    """Whether sets of these sizes can reach the similarity if at least ``differing`` shingles are in one of them only."""
    near = 1e-6
    alike = least(size_a, size_b) >= similarity * greatest(size_a, size_b) - near
    return alike & (differing <= (1 - similarity) / (1 + similarity) * (size_a + size_b) + near)


def _may_link(a: Column, b: Column, similarity: float) -> Column:
    """False only for documents (n_shingles, sketch) that cannot reach the similarity.

    A sketch has a bit for each hash value, flipped once for each shingle that has it. So two
    sketches never differ in more bits than the sets have shingles that only one of them holds, and linked
    sets have few of those.
    """
    differing = reduce(add, [F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(SKETCH_WORDS)])
    return _within_reach(a["n_shingles"], b["n_shingles"], differing, F.least, F.greatest, similarity)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity. docs: (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        last_text, last_set = b"", np.empty(0, np.uint64)
        for rows, texts in text_blocks(batches, 2):
            keep = []
            for text, shingles in zip(rows.column(3).cast(pa.binary()), shingle_sets(texts, width), strict=True):
                other = text.as_py() or b""
                if other != last_text:
                    last_text, last_set = other, next(shingle_sets([other], width))
                shared = len(np.intersect1d(shingles, last_set, assume_unique=True))
                keep.append(shared > 0 and shared >= similarity * (len(shingles) + len(last_set) - shared) - 1e-9)
            yield rows.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    texts = pairs.join(docs.toDF("a", "text_a"), "a").join(docs.toDF("b", "text_b"), "b")
    kind = docs.schema["id"].dataType.simpleString()
    return texts.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """(key, id, traits, group) with the group that the links found so far give each member."""
    groups = connected_components(links, "a", "b")
    return materialize(members.join(groups, "id", "left").select("key", "id", "traits", F.coalesce("component", "id").alias("group")), "key-groups")


def _star_pairs(grouped: DataFrame, turn: int, similarity: float) -> DataFrame:
    """Each member with one member of its key that stands in another group, the same one for all; another one each turn."""
    heads = grouped.groupBy("key").agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("draw"), "id", "group", "traits")).alias("head"))
    apart = F.col("group") != F.col("head.group")
    pairs = grouped.join(heads, "key").where(apart & _may_link(F.col("traits"), F.col("head.traits"), similarity))
    return pairs.select(F.greatest("id", "head.id").alias("a"), F.least("id", "head.id").alias("b")).distinct()


def _compared_blocks(similarity: float):
    """The pairs (a, b) of two blocks' members that stand in different groups and may be linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        def parts(members: pa.StructArray) -> tuple:
            groups, sizes = (members.field(name).to_numpy() for name in ("group", "n_shingles"))
            return members.field("id"), groups, sizes, members.field("sketch").flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)

        for batch in batches:
            for one, other in zip(*batch.columns, strict=True):
                ids_a, groups_a, sizes_a, sketches_a = parts(one.values)
                ids_b, groups_b, sizes_b, sketches_b = parts(other.values)
                differing = np.zeros((len(ids_a), len(ids_b)), np.int64)
                for word in range(SKETCH_WORDS):
                    differing += np.bitwise_count(sketches_a[:, None, word] ^ sketches_b[None, :, word])
                may = _within_reach(sizes_a[:, None], sizes_b[None, :], differing, np.minimum, np.maximum, similarity)
                at_a, at_b = np.nonzero(may & (groups_a[:, None] != groups_b[None, :]))
                yield pa.RecordBatch.from_arrays([ids_a.take(pa.array(at_a)), ids_b.take(pa.array(at_b))], ["a", "b"])

    return run


def _pairs_across(grouped: DataFrame, similarity: float) -> DataFrame:
    """The pairs of members of a key that still stand in different groups and may be linked.

    The members of a key are dealt to blocks of about BLOCK_MEMBERS, and blocks are compared with blocks, so a
    key with very many members is spread over many rows of bounded size.
    """
    mixed = grouped.groupBy("key").agg(F.min("group").alias("first"), F.max("group").alias("last"), F.count(F.lit(1)).alias("n"))
    apart = grouped.join(mixed.where("first != last").select("key", "first", "n"), "key")
    member = F.struct("id", F.xxhash64("group").alias("group"), "traits.n_shingles", "traits.sketch")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK_MEMBERS)).alias("block")

    def blocks(members: DataFrame, name: str) -> DataFrame:
        return members.groupBy("key", block).agg(F.collect_list(member).alias(name)).drop("block")

    met = blocks(apart.where("group != first"), "stray").join(blocks(apart, "every"), "key").select("stray", "every")
    kind = grouped.schema["id"].dataType.simpleString()
    pairs = met.mapInArrow(_compared_blocks(similarity), f"a {kind}, b {kind}")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, ``component_id`` (the smallest id that links reach) and ``kept``."""
    signed = materialize(signatures(docs, id_col, text, width), "signatures")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).where("id is not null")
    with_words = signed.where("n_shingles > 0 and id is not null")
    equal = with_words.groupBy("digest").agg(F.min("id").alias("first"))
    single = materialize(
        with_words.join(equal.select(F.col("digest").alias("of"), "first"), (F.col("digest") == F.col("of")) & (F.col("id") == F.col("first")))
        .select("id", "n_shingles", "sketch", "keys"),
        "distinct-sets",
    )
    indexed = single.select("id", F.explode("keys").alias("key"))
    shared = indexed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    traits = single.select("id", F.struct("n_shingles", "sketch").alias("traits"))
    members = materialize(indexed.join(shared.select("key"), "key", "left_semi").join(traits, "id"), "key-members")
    # Only documents that share a key are compared, so only their texts are shuffled again.
    texts = materialize(texts.join(members.select("id").distinct(), "id", "left_semi"), "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _confirmed(pairs, texts, width, similarity)

    links = materialize(confirmed(_star_pairs(members.withColumn("group", F.col("id")), 0, similarity)), "links")
    for turn in range(1, STAR_ROUNDS):
        links = materialize(links.union(confirmed(_star_pairs(_grouped(members, links), turn, similarity))), "links")
    links = materialize(links.union(confirmed(_pairs_across(_grouped(members, links), similarity))), "links")

    groups = connected_components(links, "a", "b")
    classes = equal.join(groups, F.col("first") == F.col("id"), "left").select(
        F.col("digest").alias("of"), F.coalesce("component", "first").alias("component")
    )
    rows = signed.select("id", "n_shingles", "digest")
    linked = (F.col("digest") == F.col("of")) & (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    return rows.join(classes, linked, "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, all columns, without those linked to a smaller id."""
    gone = near_duplicates(docs, id_col, text, **options).where("not kept").select(F.col(id_col).alias("id")).distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(gone, "id", "left_anti").select("row.*")
