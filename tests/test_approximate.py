"""Approximate profiles against their exact counterparts."""

import pytest

from starforge import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_distinct_within_ten_percent(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = {r.column_name: r.n_distinct for r in jobs.profile_distinct_counts(spark, folder).collect()}
    approx = {r.column_name: r.approx_distinct for r in jobs.approx_distinct_profile(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for column, n in exact.items():
        if n == 0:
            assert approx[column] == 0
        else:
            assert abs(approx[column] - n) <= 0.1 * n, column


def test_approx_median_within_one_percent(spark, sf01):
    exact = {r.side: r.median_ht for r in jobs.exact_median(spark, sf01).collect()}
    approx = {r.side: r.approx_median_ht for r in jobs.approx_median_height(spark, sf01).collect()}
    for side in ("winner", "loser"):
        assert abs(approx[side] - exact[side]) <= 0.01 * exact[side]
