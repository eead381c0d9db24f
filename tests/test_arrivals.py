"""Late matches from a stream, with files in any order and stops between them."""

import datetime
import random

import pytest
from conftest import as_bag
from test_star import batch_row

from starforge.plans.star import wide_staging_rows
from starforge.sources.schemas import MATCH_ARRIVALS, MATCH_BATCH
from starforge.streaming.arrivals import ArrivalStream

MONDAY = datetime.date(2000, 1, 10)


def _file(number, weeks_later, *matches):
    day = MONDAY + datetime.timedelta(weeks=weeks_later)
    return [(number, day, *batch_row(tourney_date=week, match_num=n, minutes=float(number))) for week, n in matches]


# The week of January 3 is loaded by files 1 and 2, which came on one day; that of January 17 by file 4.
FILES = [
    _file(1, 0, ("2000-01-03", 1), ("2000-01-03", 1)),
    _file(2, 0, ("2000-01-03", 2)),
    _file(3, 2, ("2000-01-03", 1), ("2000-01-03", 3), ("2000-01-03", 3)),
    _file(4, 3, ("2000-01-17", 1)),
    _file(5, 4, ("2000-01-17", 1), ("2000-01-03", 4)),
]
LATE = [(3, "2000-01-03", 1), (3, "2000-01-03", 3), (3, "2000-01-03", 3), (5, "2000-01-17", 1), (5, "2000-01-03", 4)]


@pytest.mark.parametrize("seed", [None, 1])
def test_late_rows_do_not_depend_on_order_or_stops(spark, tmp_path, seed):
    landing = f"{tmp_path}/landing"
    stream = ArrivalStream(landing, f"{tmp_path}/kept", max_files_per_trigger=2)
    files = FILES if seed is None else random.Random(seed).sample(FILES[::-1], len(FILES))
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, MATCH_ARRIVALS).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            stream.run_available(spark)
        if i == 3:
            # One of the two queries stops before it has read anything more.
            stream.stage(spark).awaitTermination()
    stream.run_available(spark)
    stream.run_available(spark)
    late = stream.late_rows(spark)
    shown = sorted((r.arrival_id, str(r.date), r.match_num) for r in late.where("is_winner = 1").collect())
    assert shown == sorted(LATE)
    rows = [row for file in FILES for row in file]
    matches = [row[2:] for row in rows if row[0] in (3, 5)]
    assert as_bag(late.drop("arrival_id", "arrived_on").collect()) == as_bag(wide_staging_rows(spark.createDataFrame(matches, MATCH_BATCH)).collect())
    assert {(r.arrival_id, r.arrived_on) for r in late.collect()} == {row[:2] for row in rows if row[0] in (3, 5)}
