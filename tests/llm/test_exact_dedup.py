"""Exact copies: who stays, group sizes, hash collisions and odd rows."""

from hashlib import sha256

from pyspark.sql import functions as F

from starforge.llm.exact_dedup import copy_groups, drop_copies

SCHEMA = "doc_id long, text string, kept string, row string"
ROWS = [
    (5, "a b", "x", None),
    (2, "ab", "x", "r"),
    (3, "a\tb", None, "r"),
    (4, None, "x", "r"),
    (9, "", "x", "r"),
    (7, " \n", "x", "r"),
    (8, "Ab", "x", "r"),
    (10, "a b", "x", "r"),
    (11, "long " * 50_000, "x", "r"),
    (12, "long" * 50_000, "x", "r"),
    (None, "ab", "x", "r"),
]


def _expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        body = "".join(c for c in text or "" if c not in "\t\n\x0b\x0c\r ")
        groups.setdefault(body, []).append((-len(text or ""), doc_id is None, doc_id or 0))
    out = {}
    for doc_id, text, *_ in rows:
        body = "".join(c for c in text or "" if c not in "\t\n\x0b\x0c\r ")
        keep = min(groups[body])[2]
        out[doc_id] = (keep, len(groups[body]), doc_id == keep, sha256(body.encode()).hexdigest())
    return out


def test_groups_equal_a_plain_grouping(spark):
    got = {r[0]: tuple(r[1:]) for r in copy_groups(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == _expected(ROWS)


def test_texts_with_colliding_hashes_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    same = copy_groups(docs, content_hash=lambda body: F.lit("one hash for all"))
    assert {r[0]: tuple(r[1:]) for r in same.collect()} == _expected(ROWS)


def test_dropping_keeps_one_whole_row_of_each_group(spark):
    docs = spark.createDataFrame(ROWS + [ROWS[0]], SCHEMA)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8, 10, 11]
    assert drop_copies(docs.limit(0)).count() == 0


def test_rows_without_ids_are_kept_once_each(spark):
    docs = spark.createDataFrame([(None, "x", "", ""), (None, "y", "", ""), (None, "y", "", "")], SCHEMA)
    assert sorted(r.text for r in drop_copies(docs).collect()) == ["x", "y"]
