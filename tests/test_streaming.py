"""The staging stream loses and repeats nothing across stops and restarts."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from conftest import as_bag
from starforge.plans.star import wide_staging_rows
from starforge.sources.schemas import MATCH_BATCH
from starforge.sources.tables import read_table
from starforge.streaming.batches import StagingStream


def test_restarts_give_exactly_the_batch_staging_rows(spark, sf001):
    batch = read_table(spark, sf001, "match_batch")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Split the batch into several arriving files; one repeated row is kept twice on purpose.
    parts = batch.orderBy("tourney_id", "match_num", "winner_id", "loser_id").collect()
    chunks = [parts[i::4] for i in range(4)]
    chunks[3] = chunks[3] + chunks[3][:1]
    stream = StagingStream(
        source=landing, sink=os.path.join(work, "staged"), checkpoint=os.path.join(work, "ckpt"), max_files_per_trigger=1
    )
    for i, chunk in enumerate(chunks):
        table = spark.createDataFrame(chunk, MATCH_BATCH).toArrow()
        pq.write_table(table, os.path.join(landing, f"part{i}.parquet"))
        # Stop after what has arrived, then restart with the same checkpoint.
        stream.run_available(spark)
        stream.run_available(spark)
    expected_input = spark.createDataFrame([r for c in chunks for r in c], MATCH_BATCH)
    expected = as_bag(wide_staging_rows(expected_input).collect())
    got = as_bag(stream.staged(spark).collect())
    assert got == expected
    assert sum(got.values()) == 2 * (len(parts) + 1)


def test_stream_reads_a_single_file_table(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = StagingStream(
        source=f"{sf001}/match_batch*.parquet", base_path=sf001,
        sink=os.path.join(work, "staged"), checkpoint=os.path.join(work, "ckpt"),
    )
    stream.run_available(spark)
    stream.run_available(spark)
    got = Counter(map(tuple, stream.staged(spark).collect()))
    expected = Counter(map(tuple, wide_staging_rows(read_table(spark, sf001, "match_batch")).collect()))
    assert got == expected


def test_a_running_stream_stopped_midway_resumes_without_loss(spark, sf001):
    import time

    batch = read_table(spark, sf001, "match_batch")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    rows = batch.collect()
    for i in range(6):
        table = spark.createDataFrame(rows[i::6], MATCH_BATCH).toArrow()
        pq.write_table(table, os.path.join(landing, f"part{i}.parquet"))
    stream = StagingStream(
        source=landing, sink=os.path.join(work, "staged"), checkpoint=os.path.join(work, "ckpt"), max_files_per_trigger=1
    )
    query = stream.start(spark, available_now=False, processing_time="1 second")
    deadline = time.time() + 60
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.5)
    query.stop()  # stopped while files are still waiting
    stream.run_available(spark)
    got = as_bag(stream.staged(spark).collect())
    assert got == as_bag(wide_staging_rows(batch).collect())
