"""Token ids, harmonic packing and training order, checked by whole round trips."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starforge.llm.harmonic_packing import CAPACITY, pack, pack_documents, piece_lengths
from starforge.llm.tokens import encoder, vocabulary_path
from starforge.llm.training_order import in_training_order, read_from, token_sequences, write_shards

# Invented texts with the white space, scripts and special names that splitting must get right.
ODD = ["", None, " ", "a  b", "a \n b\n\n c", "it's  I'll\tgo ", "<|endoftext|> x", "a <|endoftext|><|endoftext|>  b<|endoftext|", "üß 你好 12 3.4!?", "x" * 3000, "word " * 9000, "tab\x1c y z  q"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def _ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizer(tokenizer):
    for text in ODD:
        assert np.frombuffer(encoder(vocabulary_path()).encode(text or ""), "<u4").tolist() == _ids(tokenizer, text)


def test_an_added_token_is_one_id():
    assert np.frombuffer(encoder(vocabulary_path()).encode("<|endoftext|> x"), "<u4").tolist() == [50256, 2124]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab '\n\t  \x1c1.sé你"), max_size=30))
def test_ids_equal_the_tokenizer_for_any_white_space(tokenizer, text):
    assert np.frombuffer(encoder(vocabulary_path()).encode(text), "<u4").tolist() == _ids(tokenizer, text)


def _check_sequences(placed):
    """placed: (sequence, offset, length). No gap, nothing over capacity; returns the padded share."""
    sequences = {}
    for sequence, offset, length in placed:
        sequences.setdefault(sequence, []).append((offset, length))
    padded = total = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= CAPACITY
        total += end
        padded += 0 if end & (end - 1) == 0 else CAPACITY - end
    return padded / max(1, total)


@pytest.mark.parametrize("length", [1, 63, 64, 300, 341, 342, 511, 512, 513, 700, 1023, 1024, 1025, 5000])
def test_cuts_add_up(length):
    lengths = piece_lengths(length)
    assert sum(lengths) == length and all(0 < n <= CAPACITY for n in lengths)


def test_packing_wastes_little():
    rng = np.random.default_rng(1)
    docs = [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate(rng.lognormal(6, 1.2, 4000).astype(int) + 1)]
    placed = [(s, o, len(p[2]) // 4) for p, s, o in pack(docs)]
    assert sum(n for _, _, n in placed) == sum(len(b) // 4 for _, b in docs)
    assert _check_sequences(placed) < 0.005


def test_packed_pieces_rebuild_every_document(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").repartition(3)
    rows = pack_documents(docs).collect()
    _check_sequences([(r.sequence_id, r.offset, r.length) for r in rows])
    for doc_id, text in enumerate(ODD):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist()
        assert ids == [*_ids(tokenizer, text), 0]
        assert all(r.doc_tokens == len(ids) and r.length == len(r.tokens) // 4 for r in pieces)
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces[:-1]]))
    assert pack_documents(docs.limit(0)).count() == 0
    assert pack_documents(spark.createDataFrame([(None, None), (None, "a")], docs.schema)).count() >= 2
    assert zlib.crc32(b"\0\0\0\0") == zlib.crc32(next(r.tokens for r in rows if r.doc_id == 0))


def test_every_slot_is_taken_once_and_reading_resumes(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"document {i} " * (i % 50)) for i in range(800)] + [(-1, None)], "doc_id long, text string").repartition(4)
    plain = token_sequences(docs, length=16)
    out = in_training_order(docs, length=16, shard_slots=64, key=3)
    write_shards(out, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    rows = stored.orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(plain.count()))
    assert all(r.shard == r.slot // 64 and r.record == r.slot % 64 and len(r.tokens) == 32 for r in rows)
    assert sorted(bytes(r.tokens) for r in rows) == sorted(bytes(r.tokens) for r in plain.collect())
    assert [r.slot for r in read_from(stored, 130, 64).collect()] == list(range(130, len(rows)))
    other = in_training_order(docs, length=16, shard_slots=64, key=4)
    assert [bytes(r.tokens) for r in other.orderBy("slot").collect()] != [bytes(r.tokens) for r in rows]
    assert in_training_order(docs.limit(0)).count() == 0
    assert os.listdir(tmp_path) == ["shards"]
