"""Finding personal data, and the terms that give it away.

Addresses and numbers are found by their form: e-mail and IP addresses, payment card and phone numbers. These are
the protected entities. A term can reveal one without naming it, as a nickname does that stands nowhere but beside one address.

The corpus tells which terms do. An entity that stands in n(e) of N documents carries log2(N / n(e)) bits of information.
If a term stands in n(t) documents, and in n(t, e) of them near the entity, then whoever reads the term lacks only
log2(n(t) / n(t, e)) of these bits. A term that leaves less than a tenth of them is disclosing, and is marked wherever it
stands. It must be seen near the entity in several different contexts, so that copies of one text are no evidence. An
entity that one document in 32 holds is common knowledge and is not protected in this way.

Three passes read the texts: for the entities with the terms near them, for the number of documents of each
candidate, and for the places of the disclosing terms. Workers skip other terms by a bit table of fixed
size; what its collisions let through, an exact join removes.

A term is a run of ASCII letters and digits and of any characters beyond ASCII; A-Z count as a-z. An absent text is empty.
Rows with the same id and text get the same result; an absent id is a value like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.bit_table import build, may_hold
from starforge.llm.words import mix, text_blocks
from starforge.sources.store import materialize

KINDS = ["email", "ip", "card", "phone", "term"]
# Terms on either side of an entity that count as near, and the most characters they may take.
NEAR_TERMS = 8
NEAR_CHARACTERS = 160
LEAST_CONTEXTS = 3
REVEALED_SHARE = 0.9
COMMON_BITS = 5.0
# Bytes of text whose terms are hashed at once.
_PIECE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(found: str) -> bool:
    parts = [p.lstrip("0") for p in found.split(".")]
    return all(len(p) < 4 and int(p or 0) < 256 for p in parts)


def _is_card(found: str) -> bool:
    digits = _NO_DIGIT.sub("", found)
    return 16 <= len(digits) <= 19 and luhn(digits)


def _is_phone(found: str) -> bool:
    return 8 <= len(_NO_DIGIT.sub("", found)) <= 15


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all addresses and numbers in code points, by kind as in ``KINDS`` and then by start."""
    found = [("email", *span) for span in _emails(text)]
    for kind, form, real in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(kind, *m.span()) for m in form.finditer(text) if real(m.group())]
    return found


def _term_bytes() -> np.ndarray:
    """A random number for each byte of a term, 0 for other bytes."""
    values = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[[b for b in range(128) if not chr(b).isalnum()]] = 0
    return values


_VALUES = _term_bytes()


def terms(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash, start and end of every term of a UTF-8 text, in bytes.

    Long texts are read in pieces that end between two terms; a run without such a place is cut where the piece ends.
    """
    out, at = [], 0
    while at < len(data):
        values = _VALUES[np.frombuffer(data, np.uint8, min(_PIECE, len(data) - at), at)]
        if at + len(values) < len(data):
            breaks = np.flatnonzero(values == 0)
            values = values[: breaks[-1] + 1] if len(breaks) else values
        edges = np.diff((values != 0).astype(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        place = np.arange(len(values)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(values)]])))
        each = np.where(values != 0, mix(values + place.astype(np.uint64) * _STEP), np.uint64(0))
        hashes = mix(np.add.reduceat(each, starts)) if len(starts) else np.empty(0, np.uint64)
        out.append((hashes, starts + at, ends + at))
        at += len(values)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))


def _near(masked: str, start: int, end: int) -> list[int]:
    """The terms on both sides of a stretch. Those that the limit of characters may have cut are left out."""
    before, after = max(0, start - NEAR_CHARACTERS), end + NEAR_CHARACTERS
    left = terms(masked[before:start].encode())[0].view(np.int64)[1 if before else 0 :]
    right = terms(masked[end:after].encode())[0].view(np.int64)
    return [*left[-NEAR_TERMS:].tolist(), *(right[:-1] if after < len(masked) else right)[:NEAR_TERMS].tolist()]


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_SEEN = pa.struct([("entity", pa.string()), ("context", pa.int64()), ("terms", pa.list_(pa.int64()))])


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its entities, and for each different one the terms near it."""
    for batch in batches:
        spans, near = [], []
        for text in batch.column(2).to_pylist():
            found = entities(text)
            seen: dict[str, tuple[int, set[int]]] = {}
            if found:
                pieces, at = [], 0
                for _, start, end in sorted(found, key=lambda x: x[1:]):
                    if end > at:
                        pieces += [text[at : max(at, start)], " " * (end - max(at, start))]
                        at = end
                masked = "".join([*pieces, text[at:]])
                for kind, start, end in found:
                    around = _near(masked, start, end)
                    context = int(np.bitwise_xor.reduce(mix(np.array(around, np.int64).view(np.uint64) + np.arange(len(around), dtype=np.uint64))).view(np.int64)) if around else 0
                    seen.setdefault(f"{kind}:{text[start:end]}", (context, set()))[1].update(around)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            near.append([{"entity": e, "context": c, "terms": list(t)} for e, (c, t) in seen.items()])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, pa.list_(_SPAN)), pa.array(near, pa.list_(_SEEN))], ["id", "digest", "spans", "near"])


def _hits(table: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the terms of ``texts`` that are in the table: the text's number, the hash, start and end in the joined texts."""
    hashes, starts, ends = terms(b" ".join(texts))
    kept = may_hold(table, hashes)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return np.searchsorted(bounds, starts[kept], side="right"), hashes[kept].view(np.int64), starts[kept], ends[kept]


def _document_counts(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, texts in text_blocks(iter([batch]), 0):
                number, hashes, _, _ = _hits(table, texts)
                if len(hashes):
                    order = np.lexsort((number, hashes))
                    first = np.concatenate([[True], (np.diff(hashes[order]) != 0) | (np.diff(number[order]) != 0)])
                    out.append(hashes[order][first])
            found, counts = np.unique(np.concatenate(out or [np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.astype(np.int64))], ["term", "documents"])

    return run


def _places(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_blocks(iter([batch]), 2):
                number, hashes, starts, ends = _hits(table, texts)
                if len(hashes):
                    # Characters before each byte of the joined texts, counted by the bytes that begin one.
                    data = np.frombuffer(b" ".join(texts), np.uint8)
                    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
                    own = before[np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])][number]
                    rows = pa.array(number)
                    columns = [part.column(0).take(rows), part.column(1).take(rows), *map(pa.array, (hashes, before[starts] - own, before[ends] - own))]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "term", "start", "end"])

    return run


def disclosing_terms(found: DataFrame, rows: DataFrame) -> DataFrame:
    """The column ``term``: hashes of the terms that give an entity away."""
    near = found.select(F.explode("near").alias("n")).select("n.*")
    pairs = (
        near.select("entity", "context", F.explode("terms").alias("term"))
        .groupBy("entity", "term", "context")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("entity", "term")
        .agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("contexts"))
        .where(F.col("contexts") >= LEAST_CONTEXTS)
    )
    pairs = materialize(pairs, "terms-near-entities")
    counts = rows.select("text").mapInArrow(_document_counts(build(pairs, "term")), "term long, documents long")
    counts = counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    own = near.groupBy("entity").agg(F.count(F.lit(1)).alias("of_entity"))
    information = F.log2(F.lit(found.count()) / F.col("of_entity"))
    lacking = F.log2(F.col("documents") / F.col("together"))
    revealed = (information >= COMMON_BITS) & (lacking <= (1 - REVEALED_SHARE) * information)
    return pairs.join(own, "entity").join(counts, "term").where(revealed).select("term").distinct()


def personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, a ``digest`` of its text, and ``spans``: kind, start and end in code points.

    Spans are ordered by kind as in ``KINDS`` and then by start. Disclosing terms have the kind ``term``.
    """
    given = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(given).alias("digest"), given.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    span = "array<struct<kind:string,start:bigint,end:bigint>>"
    found = rows.mapInArrow(_found, f"id {kind}, digest long, spans {span}, near array<struct<entity:string,context:bigint,terms:array<bigint>>>")
    found = materialize(found, "entities")
    revealing = materialize(disclosing_terms(found, rows), "disclosing-terms")
    places = rows.mapInArrow(_places(build(revealing, "term")), f"id {kind}, digest long, term long, start long, end long").join(revealing, "term", "left_semi")
    marked = places.groupBy(F.col("id").alias("of"), F.col("digest").alias("with")).agg(
        F.sort_array(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("marked")
    )
    joined = found.join(marked, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("with")), "left")
    both = F.concat("spans", F.coalesce("marked", F.array().cast(span)))
    return joined.select(F.col("id").alias(id_col), "digest", both.alias("spans"))


def without_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each entity replaced by its kind. A disclosing term becomes the more general
    ``<number>`` or ``<name>`` if it is a number or capitalised; others go. Of spans that overlap the first stays."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start < at:
            continue
        term = text[start:end]
        general = "<number>" if term.isdigit() else "<name>" if term[:1].isupper() else ""
        out += [text[at:start], general if kind == "term" else f"<{kind}>"]
        at = end
    return "".join([*out, text[at:]])


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            without_spans(text, [(s["kind"], s["start"], s["end"]) for s in spans]) if spans else text
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])


def sanitised(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and its text without personal data and disclosing terms."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    spans = personal_data(docs, id_col, text).where(F.size("spans") > 0).dropDuplicates([id_col, "digest"])
    spans = spans.select(F.col(id_col).alias("of"), "digest", "spans")
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("digest")), "left")
    kind = rows.schema["id"].dataType.simpleString()
    return joined.select("id", "text", "spans").mapInArrow(_rewritten, f"id {kind}, text string").withColumnsRenamed({"id": id_col, "text": text})
