"""Dense keys and keep-first against brute-force numbering."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.keys import dense_sequence, first_per_key


def _rows(n, hot_share=0.35, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        if rnd.random() < hot_share:
            rows.append((1, "hot", 5))  # one key holding about a third of all rows
        else:
            a = rnd.choice([None, 1, 2, 3, 4])
            b = rnd.choice([None, "x", "y", "zz", ""])
            rows.append((a, b, rnd.randint(0, 1000)))
    return rows


def test_distributed_sequence_equals_global_row_number(spark):
    df = spark.createDataFrame(_rows(3000), "a int, b string, c int").repartition(7)
    got = dense_sequence(df, ["a", "b", "c"], "k")
    seqs = sorted(r.k for r in got.collect())
    assert seqs == list(range(1, 3001))
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("a", "b", "c")))
    # Equal keys may be numbered in any order among themselves, so compare
    # the ordered tuples that each key points at.
    by_key = {r.k: (r.a, r.b, r.c) for r in got.collect()}
    by_ref = {r.k: (r.a, r.b, r.c) for r in expected.collect()}
    assert by_key == by_ref


def test_distinct_rows_are_numbered_as_sorted(spark):
    rows = sorted(set(_rows(500, hot_share=0.0)), key=lambda r: [(v is not None, v) for v in r])
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    got = {(r.a, r.b, r.c): r.k for r in dense_sequence(df, ["a", "b", "c"], "k").collect()}
    assert got == {row: i for i, row in enumerate(rows, 1)}


def test_nulls_sort_first_and_start_offset(spark):
    df = spark.createDataFrame([(3,), (None,), (1,)], "a int")
    got = sorted((r.k, r.a) for r in dense_sequence(df, ["a"], "k", start=10).collect())
    assert got == [(10, None), (11, 1), (12, 3)]


def test_sequence_ignores_partitioning(spark):
    base = spark.createDataFrame(_rows(800, hot_share=0.0), "a int, b string, c int").dropDuplicates()
    one = {(r.a, r.b, r.c): r.k for r in dense_sequence(base.coalesce(1), ["a", "b", "c"], "k").collect()}
    many = {(r.a, r.b, r.c): r.k for r in dense_sequence(base.repartition(11), ["a", "b", "c"], "k").collect()}
    assert one == many


def test_first_per_key_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 20), rnd.choice([None, 1, 2]), rnd.randint(0, 9), f"v{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "k int, o1 int, o2 int, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["o1", "o2", "v"], ["v"]).collect()}

    def sort_key(row):
        return (row[1] is not None, row[1] or 0, row[2], row[3])

    expected = {}
    for row in sorted(rows, key=sort_key):
        expected.setdefault(row[0], row[3])
    assert got == expected
