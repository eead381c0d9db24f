"""Column functions on hand-built rows, including awkward values."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starforge.functions import compact_date, opponent_of, seed_text, title_name, whole_int


def test_title_name_rules(spark):
    rows = [
        ("  ANNA-MARIA o'neil ",),
        ("\tjohn smith",),
        ("élodie DU pont",),
        ("mc DONALD  jr",),
        ("",),
        (None,),
    ]
    out = [r.n for r in spark.createDataFrame(rows, "s string").select(title_name("s").alias("n")).collect()]
    assert out == ["Anna-maria O'neil", "\tjohn Smith", "Élodie Du Pont", "Mc Donald  Jr", "", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aBcD éÉ-'\t", max_size=12), min_size=1, max_size=8))
def test_title_name_is_idempotent_and_ignores_case(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    out = df.select(
        title_name("s").alias("once"),
        title_name(title_name("s")).alias("twice"),
        title_name(F.upper(F.concat(F.lit("  "), "s"))).alias("shouted"),
    ).collect()
    for r in out:
        assert r.once == r.twice == r.shouted


def test_seed_text_whole_numbers_and_text(spark):
    rows = [("7",), ("7.0",), (" 7",), ("0.0",), ("0",), ("WC",), (" Q ",), ("7.5",), ("NaN",), (None,), ("",)]
    out = [r.t for r in spark.createDataFrame(rows, "s string").select(seed_text("s").alias("t")).collect()]
    assert out == ["7", "7", "7", "0", "0", "WC", "Q", "7.5", "NaN", None, ""]


def test_seed_text_from_doubles_is_idempotent(spark):
    df = spark.createDataFrame([(7.0,), (0.0,), (12.5,), (None,)], "d double")
    out = df.select(seed_text("d").alias("t"), seed_text(seed_text("d")).alias("tt")).collect()
    assert [r.t for r in out] == ["7", "0", "12.5", None]
    assert all(r.t == r.tt for r in out)


def test_whole_int_truncates_toward_zero(spark):
    df = spark.createDataFrame([(185.5,), (-3.7,), (float("nan"),), (None,)], "d double")
    assert [r.i for r in df.select(whole_int("d").alias("i")).collect()] == [185, -3, None, None]


def test_compact_date_parses_valid_dates(spark):
    df = spark.createDataFrame([(20000228,), (20240229,), (None,)], "d int")
    out = [r.x for r in df.select(compact_date("d").alias("x")).collect()]
    assert out == [datetime.date(2000, 2, 28), datetime.date(2024, 2, 29), None]


@pytest.mark.parametrize("bad", [20001340, 20230229, 2000134, 199912311])
def test_compact_date_fails_on_invalid(spark, bad):
    df = spark.createDataFrame([(20000101,), (bad,)], "d int")
    with pytest.raises(PySparkException):
        df.select(compact_date("d")).collect()


def test_opponent_of_null_comparison_gives_winner(spark):
    df = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (None, 1, 2), (1, None, 2)], "p long, w long, l long")
    out = [r.o for r in df.select(opponent_of("p", "w", "l").alias("o")).collect()]
    assert out == [2, 1, 1, None]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.integers(min_value=-10**6, max_value=10**6).map(str),
            st.floats(allow_nan=True, allow_infinity=True, width=32).map(str),
            st.text(alphabet="0123456789. eE-+WCQabc", max_size=8),
        ),
        min_size=1,
        max_size=10,
    )
)
def test_seed_text_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    for r in df.select(seed_text("s").alias("once"), seed_text(seed_text("s")).alias("twice")).collect():
        assert r.once == r.twice
