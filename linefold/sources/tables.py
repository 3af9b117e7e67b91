"""Loading the feed tables.

The tables live as Parquet under one root folder, one ``<name>.parquet`` per
table.  Loaders select only the columns a job needs so the scan reads only
those column chunks, and filters stay declarative so they reach the scan.

Data rules applied here, once, for every job:

* ``feed_lines`` rows equal in (file_id, line_no) are one line loaded twice;
  ``lines_once`` keeps one copy.  It is a grouping on both keys, so copies of
  a hot line are spread by line number and never meet in one task.
* Files whose name starts with '.' (hidden) or '_' (markers) are not part of
  any merge; ``visible_files`` drops them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.functions.lines import is_visible_path


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, *cols: str) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*cols) if cols else df


def feed_files(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "feed_files", *(cols or ()))


def visible_files(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """feed_files rows of files that take part in merges."""
    wanted = list(dict.fromkeys(("file_id",) + cols))
    return (read_table(spark, root, "feed_files")
            .where(is_visible_path("path"))
            .select(*wanted))


def raw_lines(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """feed_lines with the requested columns."""
    return read_table(spark, root, "feed_lines", *(cols or ("file_id", "line_no", "line")))


def lines_once(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): rows loaded twice count once.

    Keyed on the two numbers only: hashing whole lines (some are thousands
    of characters of junk) as keys measured slower.
    """
    return lines.dropDuplicates(["file_id", "line_no"])


def visible_lines(spark: SparkSession, root: str, *file_cols: str,
                  once: bool = True) -> DataFrame:
    """Lines of visible files, with the requested feed_files columns.

    ``once=False`` skips the copy removal for jobs whose result does not
    depend on multiplicity (distinct-value merges), saving a shuffle.
    """
    lines = raw_lines(spark, root)
    files = visible_files(spark, root, *file_cols)
    if file_cols:
        joined = lines.join(files, "file_id")
    else:
        joined = lines.join(files, "file_id", "left_semi")
    return lines_once(joined) if once else joined


def notices(spark: SparkSession, root: str) -> DataFrame:
    """constituent_events, one row per event_id (copies are identical rows)."""
    return read_table(spark, root, "constituent_events").dropDuplicates(["event_id"])


def pair_notices(spark: SparkSession, root: str) -> DataFrame:
    """Notices that name a ticker, one row per event_id (copies are identical)."""
    events = read_table(spark, root, "constituent_events",
                        "event_id", "index_code", "ticker", "action",
                        "effective_at", "published_at")
    return events.where(F.col("ticker").isNotNull()).distinct()
