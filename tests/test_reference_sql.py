"""Each job with a reference SQL statement must return exactly the rows that
the statement returns on DuckDB over the same tables."""

import pytest

from conftest import as_bag, duckdb_views
from starforge import jobs
from starforge.reference_sql import all_reference_sql

REFERENCE = all_reference_sql()


@pytest.fixture(scope="module")
def duck(sf01):
    return duckdb_views(sf01)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, sf01, duck, name):
    expected = duck.execute(REFERENCE[name]).fetchall()
    result = getattr(jobs, name)(spark, sf01)
    actual = [tuple(r) for r in result.collect()]
    assert len(actual) == len(expected)
    exp_bag, act_bag = as_bag(expected), as_bag(actual)
    missing = exp_bag - act_bag
    extra = act_bag - exp_bag
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
