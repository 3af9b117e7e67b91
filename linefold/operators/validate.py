"""Line validation: status and cleaned pair for every delivered line.

The index list is a small reference table, so the planner broadcasts it by its
size and lines need not shuffle to be validated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.functions.lines import (VALID, is_well_formed, line_status, pair_parts,
                                      pair_parts_unchecked, stripped_line)


def known_codes(indexes: DataFrame) -> DataFrame:
    """The index list as a lookup (codes are unique in it)."""
    return indexes.select(F.col("index_code").alias("__code"), F.lit(True).alias("__known"))


def classify(lines: DataFrame, indexes: DataFrame, line: str = "line") -> DataFrame:
    """Add ``status``, ``index_code`` and ``ticker`` to each row of ``lines``.

    index_code and ticker are set for 'valid' and 'unknown_index' lines and
    NULL otherwise; the ticker is upper-cased.
    """
    base = lines.columns
    stripped = lines.withColumn("__s", stripped_line(line))
    code, ticker = pair_parts("__s")
    parsed = stripped.withColumn("index_code", code).withColumn("ticker", ticker)
    codes = known_codes(indexes)
    joined = parsed.join(codes, parsed["index_code"] == codes["__code"], "left")
    status = line_status("__s", "index_code", F.coalesce(F.col("__known"), F.lit(False)))
    return joined.select(*base, status.alias("status"), "index_code", "ticker")


def valid_lines(lines: DataFrame, indexes: DataFrame, line: str = "line") -> DataFrame:
    """Rows of ``lines`` that are valid, with their clean index_code and ticker.

    The code lookup is an inner semi-style join, so invalid codes drop out
    without computing statuses.
    """
    base = lines.columns
    stripped = lines.withColumn("__s", stripped_line(line)).where(is_well_formed("__s"))
    code, ticker = pair_parts_unchecked("__s")
    parsed = stripped.withColumn("index_code", code).withColumn("ticker", ticker)
    codes = known_codes(indexes)
    joined = parsed.join(codes, parsed["index_code"] == codes["__code"], "inner")
    return joined.select(*base, "index_code", "ticker")


def is_valid(status_col: str = "status"):
    return F.col(status_col) == F.lit(VALID)
