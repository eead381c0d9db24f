"""Exact-size reproducible sampling and its complement."""

from collections import Counter


def _frame(spark, n=1003, copies=40):
    rows = [(i % 97, f"r{i % 389}", float(i % 13)) for i in range(n)]
    rows += [(1, "same", 1.0)] * copies  # identical rows are interchangeable
    return spark.createDataFrame(rows, "a int, b string, c double")


def test_sample_jobs_split_the_clean_rows(spark, sf01):
    from starforge import jobs

    clean = Counter(map(tuple, jobs.clean_matches(spark, sf01).collect()))
    sample = Counter(map(tuple, jobs.sample_fraction(spark, sf01).collect()))
    rest = Counter(map(tuple, jobs.split_complement(spark, sf01).collect()))
    n = sum(clean.values())
    assert sum(sample.values()) == round(0.2 * n)
    assert sample + rest == clean
    again = Counter(map(tuple, jobs.sample_fraction(spark, sf01).collect()))
    assert again == sample
    shares = Counter(r.share for r in jobs.preprocess_raw_matches(spark, sf01).select("share").collect())
    assert shares == {"20": round(0.2 * n), "80": n - round(0.2 * n)}
