"""Hashes of words and word shingles, for whole blocks of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_SPACES = [9, 10, 11, 12, 13, 32]
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# Bytes of text hashed at once; a longer text is a block of its own.
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random number for each byte; 0 for white space, A-Z as a-z."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all 64 bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= _MIX
    values ^= values >> np.uint64(29)
    return values


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` in order, and where each text's words begin (one more entry than texts).

    A word is a run of bytes other than ASCII white space; A-Z count as a-z.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    values = _byte_values()[data]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    offsets = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.empty(0, np.uint64), offsets
    up, down = _powers(1 << max(21, int(len(data) - 1).bit_length()))
    return mix(np.add.reduceat(values * up[: len(data)], starts) * down[starts]), offsets


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words; with fewer words, of all its words as one."""
    words, offsets = word_hashes(texts)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        joined = mix(joined + words[i : i + len(joined)])
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= width:
            yield np.unique(joined[start : end - width + 1])
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for word in words[start:end]:
                whole = mix(whole + word)
            yield whole
        else:
            yield np.empty(0, np.uint64)


def text_blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of ``batches`` whose texts in ``column`` hold about BLOCK bytes, with these texts as bytes."""
    for batch in batches:
        start = size = 0
        texts: list[bytes] = []
        for i, text in enumerate(batch.column(column).cast(pa.binary())):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= BLOCK or i == batch.num_rows - 1:
                yield batch.slice(start, i + 1 - start), texts
                start, size, texts = i + 1, 0, []
