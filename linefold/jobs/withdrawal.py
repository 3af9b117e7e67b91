"""Merged lines that files can be taken back out of.

A plain merge forgets which files a line came from, so a bad file can't be
removed without merging everything again.  Here each run writes how many files
it adds to or takes from the support of each line; a line is in the merge while
its support is above zero.  A run reads only the lines of its own files.

State lives in one folder:

* ``files/run=<n>``: the files a run adds (change 1) or withdraws (change -1);
* ``support/run=<n>``: the change it makes to each of their lines.

Both are committed once.  A run first commits its list of files, so one that
stops in between is finished by the next one, and adding or withdrawing the same
files again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.jobs.incremental import committed_runs, run_rows
from linefold.sinks.commit import write_once


def _finish(lines: DataFrame, state: str) -> None:
    """Write the support changes of every run that only got as far as its list of files."""
    spark = lines.sparkSession
    listed = committed_runs(spark, f"{state}/files")
    for run in sorted(listed.keys() - committed_runs(spark, f"{state}/support").keys()):
        # A file counts once for a line, however often it holds it.
        held = (lines.select("file_id", "line").join(spark.read.parquet(listed[run]), "file_id")
                .distinct())
        write_once(held.groupBy("line").agg(F.sum("change").alias("change")),
                   f"{state}/support/run={run}")


def _run(lines: DataFrame, todo: DataFrame, state: str, change: int) -> None:
    run = len(committed_runs(lines.sparkSession, f"{state}/files"))
    write_once(todo.withColumn("change", F.lit(change)), f"{state}/files/run={run:06d}")
    _finish(lines, state)


def add_files(lines: DataFrame, files: DataFrame, state: str) -> None:
    """Merge the lines (file_id, line) of all ``files`` that no run has merged before."""
    _finish(lines, state)
    todo, before = files.select("file_id").distinct(), run_rows(lines.sparkSession, f"{state}/files")
    if before is not None:
        todo = todo.join(before, "file_id", "left_anti")
    _run(lines, todo, state, 1)


def withdraw_files(lines: DataFrame, files: DataFrame, state: str) -> None:
    """Take ``files`` back out.  Files that aren't merged, or no longer, change nothing."""
    _finish(lines, state)
    before = run_rows(lines.sparkSession, f"{state}/files")
    if before is not None:
        merged = before.groupBy("file_id").agg(F.sum("change").alias("n")).where("n > 0")
        todo = files.select("file_id").distinct().join(merged, "file_id", "left_semi")
        _run(lines, todo, state, -1)


def line_support(spark: SparkSession, state: str) -> DataFrame:
    """Per line ever merged: files_left and files_withdrawn, the files that hold it."""
    rows = run_rows(spark, f"{state}/support")
    if rows is None:
        return spark.createDataFrame([], "line string, files_left long, files_withdrawn long")
    withdrawn = F.sum(F.when(F.col("change") < 0, -F.col("change")).otherwise(0))
    return rows.groupBy("line").agg(F.sum("change").alias("files_left"),
                                    withdrawn.alias("files_withdrawn"))
