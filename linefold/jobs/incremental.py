"""Keeping a merged set of distinct lines current, one run per delivery period.

State lives in one folder:

* ``processed/run=<label>``: ids of the files a run consumed;
* ``lines/run=<label>``: the distinct lines that run added, with the first
  day of its period.

A run takes the files of its period that no committed run processed, adds
their distinct lines that the set lacks, then records the files.  Both
writes commit once per run label, so a run stopped anywhere and started
again, or a period run twice, leaves the set as it was: lines already added
are found in the set, files already recorded are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.sinks.commit import write_once


def committed_runs(spark: SparkSession, folder: str) -> dict[str, str]:
    """Label and path of every committed run under ``folder`` (run=<label> subfolders)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    return {st.getPath().getName().removeprefix("run="): st.getPath().toString()
            for st in fs.listStatus(path)
            if st.getPath().getName().startswith("run=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))}


def run_rows(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of all committed runs under ``folder``."""
    done = committed_runs(spark, folder)
    return spark.read.parquet(*done.values()) if done else None


def _merge_claimed(spark: SparkSession, lines: DataFrame, state: str) -> None:
    """Merge the lines of every run whose files were claimed but not merged yet."""
    claims = committed_runs(spark, f"{state}/processed")
    for label in sorted(claims.keys() - committed_runs(spark, f"{state}/lines").keys()):
        batch = (lines.join(spark.read.parquet(claims[label]), "file_id")
                 .groupBy("line").agg(F.min("first_month").alias("first_month")))
        merged = run_rows(spark, f"{state}/lines")
        if merged is not None:
            batch = batch.join(merged.select("line"), "line", "left_anti")
        write_once(batch, f"{state}/lines/run={label}")


def merge_run(spark: SparkSession, lines: DataFrame, files: DataFrame, state: str,
              label: str, period_start: dt.date) -> None:
    """One run: merge the lines of ``files`` not processed before into the set.

    ``lines`` holds (file_id, line_no, line); ``files`` the files of this
    period (file_id).  A run first commits the list of files it claims and
    then merges exactly these, so a run that stops in between is finished by
    the next one, and files that arrive meanwhile, or for a period that ran
    before, are claimed by a run of their own.
    """
    _merge_claimed(spark, lines, state)
    todo = files.select("file_id").distinct()
    processed = run_rows(spark, f"{state}/processed")
    if processed is not None:
        todo = todo.join(processed, "file_id", "left_anti")
    attempt = len(committed_runs(spark, f"{state}/processed"))
    write_once(todo.withColumn("first_month", F.lit(period_start)),
               f"{state}/processed/run={attempt:06d}-{label}")
    _merge_claimed(spark, lines, state)


def merged_set(spark: SparkSession, state: str) -> DataFrame:
    rows = run_rows(spark, f"{state}/lines")
    if rows is None:
        return spark.createDataFrame([], "line string, first_month date")
    return rows.select("line", "first_month")


