import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from linefold.jobs.incremental import merge_run, merged_set
from linefold.plans import incremental
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(incremental.monthly_incremental_merge(spark, root), root,
                incremental.MONTHLY_INCREMENTAL_MERGE_SQL)


def test_rerun_and_stop_change_nothing(spark, workdir):
    state = os.path.join(workdir, "state")
    lines = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (2, 1, "b"), (2, 2, "c"), (3, 1, "a"), (3, 2, "d")],
        "file_id long, line_no long, line string")
    jan = spark.createDataFrame([(1,)], "file_id long")
    feb = spark.createDataFrame([(2,), (3,)], "file_id long")
    merge_run(spark, lines, jan, state, "2026-01", dt.date(2026, 1, 1))
    merge_run(spark, lines, feb, state, "2026-02", dt.date(2026, 2, 1))
    once = sorted(map(tuple, merged_set(spark, state).collect()))
    # January again, and February again under its label: nothing changes.
    merge_run(spark, lines, jan, state, "2026-01", dt.date(2026, 1, 1))
    merge_run(spark, lines, feb, state, "2026-02", dt.date(2026, 2, 1))
    # A stopped February write: only staged files, then a rerun.
    staged = os.path.join(state, "lines", "run=2026-03", "_temporary", "0")
    os.makedirs(staged)
    merge_run(spark, lines, feb, state, "2026-03", dt.date(2026, 3, 1))
    again = sorted(map(tuple, merged_set(spark, state).collect()))
    assert once == again
    assert once == [("a", dt.date(2026, 1, 1)), ("b", dt.date(2026, 1, 1)),
                    ("c", dt.date(2026, 2, 1)), ("d", dt.date(2026, 2, 1))]


def test_late_files_are_merged(spark, workdir):
    state = os.path.join(workdir, "state")
    lines = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, "c")],
                                  "file_id long, line_no long, line string")
    files = lambda *ids: spark.createDataFrame([(i,) for i in ids], "file_id long")
    month = dt.date(2026, 1, 1)
    # A stopped run: its files are claimed, its lines are not merged yet.
    files(1).withColumn("first_month", F.lit(month)).write.parquet(
        f"{state}/processed/run=000000-2026-01")
    merge_run(spark, lines, files(1, 2), state, "2026-01", month)
    assert sorted(r.line for r in merged_set(spark, state).collect()) == ["a", "b"]
    merge_run(spark, lines, files(1, 2, 3), state, "2026-01", month)  # the month runs again
    assert sorted(r.line for r in merged_set(spark, state).collect()) == ["a", "b", "c"]
