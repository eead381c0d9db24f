"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

VOCABULARY = "byte_bpe_50k.json"
# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before white space or the end does not begin a piece; all other spaces do.
_INNER_SPACE = re.compile(r" (?=\s|$)")
# Words whose ids are remembered at once.
_REMEMBERED = 200_000


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the default file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable bytes
    stand for themselves, the others for the letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids. The vocabulary's added tokens, such as
    ``<|endoftext|>``, keep their own ids where a text contains them."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        if any(t.get(rule) for t in stored.get("added_tokens", []) for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on the text around them are not supported")
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in word): i for word, i in stored["model"]["vocab"].items() if word not in special}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._added = {content: np.array([i], "<u4").tobytes() for content, i in special.items()}
        # Of two that begin at one place the longer counts.
        self._cut = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        out, end = [], 0
        for found in self._cut.finditer(text) if self._cut else ():
            out += [self._ordinary(text[end : found.start()]), self._added[found[0]]]
            end = found.end()
        return b"".join([*out, self._ordinary(text[end:])])

    def _ordinary(self, text: str) -> bytes:
        if _INNER_SPACE.search(text):
            return self._ids(text)
        # Every space begins a piece here, so words can be encoded one by one and remembered.
        known, out = self._known, []
        first, *words = text.split(" ")
        out.append(self._ids(first))
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                ids = self._ids(" " + word)
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of ``path``, made once in each Python worker."""
    return Encoder(path)
