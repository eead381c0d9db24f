"""Adding batches to a stored star, on rows written by hand."""

import pytest
from pyspark.sql import functions as F
from test_star import batch_row

from starforge import jobs
from starforge.plans import star
from starforge.sources.loads import  fingerprint
from starforge.sources.schemas import MATCH_BATCH


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def test_fingerprint(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "a int, b string")
    assert fingerprint(rows) == fingerprint(rows.orderBy(F.desc("a")).select("b", "a"))
    assert len({fingerprint(df) for df in (rows, rows.distinct(), rows.limit(0), rows.limit(2))}) == 4


def test_job_keeps_stored_facts(spark, sf001):
    first = jobs.star_append_batch(spark, sf001)
    stored = _rows(first)
    assert _rows(jobs.star_append_batch(spark, sf001)) == stored
    batch = spark.read.schema(MATCH_BATCH).parquet(f"{sf001}/match_batch.parquet")
    assert len(stored) == star.relational_staging_rows(jobs._sources(spark, sf001)).count() + 2 * batch.count()
