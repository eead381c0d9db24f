"""Removing lines that a later document shares with an earlier one.

Every block of lines that just reaches ``LEAST_CHARACTERS`` leads to the first document that holds
the same block. A document then has at most two partners for each of its lines,
and no pairs inside a group of copies are listed. The two documents are aligned by patience diff: equal
beginnings and ends are aligned first, then the longest run of lines that occur once in either and keep their order in
both, and the stretches between these in the same way; a stretch without such lines gets an ordinary
diff. Aligned blocks of at least ``LEAST_CHARACTERS`` are deleted from the document with the larger id.
A diff leaves out what stands in another order or more often than before, so blocks that it did not align are
looked up in the earlier document: no block of that size that an earlier document holds stays.

Only 64-bit line hashes are shuffled for this; texts are read again at the end. Lines
are compared without leading and trailing spaces; blank lines match nothing of their own. An absent text
has no lines and stays absent. Rows that repeat an id are treated as the same document; one
without an id is left as it is.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.store import materialize

LEAST_CHARACTERS = 40
# Bits of an ordinary diff's table that are held at once; a larger table is halved first.
_TABLE_BITS = 1 << 28


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by their first number, whose second numbers increase."""
    ends: list[int] = []
    heads: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(ends, b)
        before.append(heads[at - 1] if at else -1)
        ends[at : at + 1] = [b]
        heads[at : at + 1] = [i]
    out, i = [], heads[-1] if heads else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def _rows(a: list[int], b: list[int]) -> Iterator[int]:
    """For each beginning of ``a``, a number whose bit j is 0 where ``b[j]`` lengthens the longest common subsequence."""
    places: dict[int, list[int]] = {}
    for j, h in enumerate(b):
        places.setdefault(h, []).append(j)

    @lru_cache(maxsize=max(16, _TABLE_BITS // len(b)))
    def mask(h: int) -> int:
        bits = bytearray(len(b) // 8 + 1)
        for j in places.get(h, ()):
            bits[j >> 3] |= 1 << (j & 7)
        return int.from_bytes(bits, "little")

    full = (1 << len(b)) - 1
    row = full
    for h in a:
        same = row & mask(h)
        row = (row + same | row - same) & full
        yield row


def _common_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` with every beginning of ``b``."""
    row = (1 << len(b)) - 1
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.concatenate([[0], np.cumsum(bits == 0)])


def _ordinary(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places (in ``a``, in ``b``) of a longest common subsequence."""
    if not a or not b:
        return []
    if len(a) > 1 and len(a) * len(b) > _TABLE_BITS:
        half = len(a) // 2
        cut = int((_common_lengths(a[:half], b) + _common_lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
        return _ordinary(a[:half], b[:cut]) + [(i + half, j + cut) for i, j in _ordinary(a[half:], b[cut:])]
    rows, out = list(_rows(a, b)), []
    i, j = len(a), len(b)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if not i or rows[i - 1] >> (j - 1) & 1:
                j -= 1
                out.append((i, j))
    return out[::-1]


def _aligned(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """The places (in ``later``, in ``earlier``) of equal lines that patience diff aligns."""
    out: list[tuple[int, int]] = []
    open_stretches = [(0, len(earlier), 0, len(later))]
    while open_stretches:
        a, end_a, b, end_b = open_stretches.pop()
        while a < end_a and b < end_b and earlier[a] == later[b]:
            out.append((b, a))
            a, b = a + 1, b + 1
        while a < end_a and b < end_b and earlier[end_a - 1] == later[end_b - 1]:
            end_a, end_b = end_a - 1, end_b - 1
            out.append((end_b, end_a))
        count_a, count_b = Counter(earlier[a:end_a]), Counter(later[b:end_b])
        place = {h: i for i, h in enumerate(earlier[a:end_a], a) if count_a[h] == count_b[h] == 1}
        fixed = _in_order([(j, place[h]) for j, h in enumerate(later[b:end_b], b) if h in place])
        if fixed:
            for j, i in fixed:
                out.append((j, i))
                open_stretches.append((a, i, b, j))
                a, b = i + 1, j + 1
            open_stretches.append((a, end_a, b, end_b))
        else:
            # Lines that only one side has are in no common subsequence.
            left = [i for i in range(a, end_a) if earlier[i] in count_b]
            right = [j for j in range(b, end_b) if later[j] in count_a]
            out += [(right[j], left[i]) for i, j in _ordinary([earlier[i] for i in left], [later[j] for j in right])]
    return sorted(out)


def aligned_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Blocks (start, end) of ``later`` that patience diff aligns with equal lines of ``earlier``.

    The lines of a block follow each other in both documents.
    """
    blocks: list[tuple[int, int]] = []
    before = None
    for line, other in _aligned(earlier, later):
        start = blocks.pop()[0] if (line - 1, other - 1) == before else line
        blocks.append((start, line + 1))
        before = line, other
    return blocks


def least_blocks(sizes: list[int], least: int) -> list[tuple[int, int]]:
    """Blocks (start, end) of at least ``least`` characters that are as short as their last or their first line
    allows. They cover every larger block, save for blank lines at its ends."""
    least = max(1, least)
    written = [i for i, n in enumerate(sizes) if n]
    found = set()
    total = first = 0
    for end in written:
        total += sizes[end]
        while total - sizes[written[first]] >= least:
            total -= sizes[written[first]]
            first += 1
        if total >= least:
            found.add((written[first], end + 1))
    total, last = 0, len(written) - 1
    for start in reversed(written):
        total += sizes[start]
        while total - sizes[written[last]] >= least:
            total -= sizes[written[last]]
            last -= 1
        if total >= least:
            found.add((start, written[last] + 1))
    return sorted(found)


def _key(block: list[int]) -> int:
    """One number for a block of line hashes: the hash itself for a single line."""
    return block[0] if len(block) == 1 else hash(tuple(block))


def _leads(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for hashes, sizes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                out.append(list({_key(hashes[start:end]) for start, end in least_blocks(sizes, least)}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int64()))], ["id", "keys"])

    return run


def shared_lines(earlier: list[int], later: list[int], sizes: list[int], least: int) -> list[int]:
    """The lines of ``later`` in blocks of at least ``least`` characters that ``earlier`` has too."""
    lines = {line for start, end in aligned_blocks(earlier, later) if sum(sizes[start:end]) >= least for line in range(start, end)}
    left = [(start, end) for start, end in least_blocks(sizes, least) if not lines.issuperset(range(start, end))]
    if left:
        # Lines that ``later`` lacks end a block.
        known = dict(zip(later, sizes, strict=True))
        held = {tuple(earlier[start:end]) for start, end in least_blocks([known.get(h, least) for h in earlier], least)}
        for start, end in left:
            if tuple(later[start:end]) in held:
                lines.update(range(start, end))
    return sorted(lines)


def _shared(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(1, 4)]
            out = [shared_lines(earlier, later, sizes, least) for earlier, later, sizes in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int32()))], ["id", "lines"])

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, blocks in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            drop = {line for block in blocks or () for line in block}
            removed.append(len(drop))
            if drop:
                text = "\n".join(line for i, line in enumerate((text or "").split("\n")) if i not in drop)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["id", "n_removed_lines", "text"]
        )


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least: int = LEAST_CHARACTERS) -> DataFrame:
    """Per row of ``docs``: its id, ``n_removed_lines`` and the ``text`` without blocks of earlier documents."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.trim(line))
    hashed = materialize(
        rows.where("id is not null and text is not null")
        .select("id", lines.alias("lines"))
        .select("id", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"), F.transform("lines", lambda x: F.length(x)).alias("sizes"))
        .dropDuplicates(["id"]),
        "line-hashes",
    )
    each = hashed.mapInArrow(_leads(least), f"id {kind}, keys array<long>").select("id", F.explode("keys").alias("key"))
    first = each.groupBy("key").agg(F.min("id").alias("earlier"), F.max("id").alias("last")).where("earlier != last")
    partners = each.join(first.select("key", "earlier"), "key").where("id != earlier").select("id", "earlier").distinct()
    pairs = partners.join(hashed, "id").join(hashed.select(F.col("id").alias("earlier"), F.col("hashes").alias("before")), "earlier")
    shared = pairs.select("id", "before", "hashes", "sizes").mapInArrow(_shared(least), f"id {kind}, lines array<int>").where(F.size("lines") > 0)
    # A document has at most two partners for each line, so its list is bounded by its own text.
    removed = shared.groupBy("id").agg(F.collect_list("lines").alias("removed"))
    return (
        rows.join(removed, "id", "left")
        .select("id", "text", "removed")
        .mapInArrow(_without, f"id {kind}, n_removed_lines long, text string")
        .withColumnRenamed("id", id_col)
    )
