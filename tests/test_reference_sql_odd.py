"""The same reference comparison on the small tables with NULLs, repeated rows
and repeated keys. Where the reference SQL itself rejects the data (an id or
date that cannot be parsed), the job must fail as well."""

import os

import pytest

from conftest import as_bag, duckdb_views
from starforge import jobs
from starforge.reference_sql import all_reference_sql

REFERENCE = all_reference_sql()
# Jobs whose store-and-check step refuses this data before returning rows.
REFUSED_BY_CHECKS = {"star_etl", "star_flat_export", "star_preview", "load_relational_schema"}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.fixture(scope="module")
def duck(odd_dir):
    return duckdb_views(odd_dir)


@pytest.mark.parametrize("name", sorted(set(REFERENCE) - REFUSED_BY_CHECKS))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck, name):
    try:
        expected = duck.execute(REFERENCE[name]).fetchall()
    except Exception:
        with pytest.raises(Exception):
            getattr(jobs, name)(spark, odd_dir).collect()
        return
    actual = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    exp_bag, act_bag = as_bag(expected), as_bag(actual)
    assert len(actual) == len(expected)
    assert exp_bag == act_bag, f"missing {list((exp_bag - act_bag).items())[:3]} extra {list((act_bag - exp_bag).items())[:3]}"


@pytest.mark.parametrize("name", sorted(REFUSED_BY_CHECKS))
def test_checked_loads_refuse_inconsistent_rows(spark, odd_dir, name):
    with pytest.raises(Exception):
        getattr(jobs, name)(spark, odd_dir).collect()
