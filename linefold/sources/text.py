"""Text source: the files of one or more folders as one row per line.

Spark's text reader already has the semantics delivered files need:

* a line ends at LF, CR LF or a lone CR, and a final terminator adds no line;
* a UTF-8 byte-order mark is dropped at the very start of a file only;
* files ending in ``.gz`` (and other known codec extensions) are decompressed;
* names starting with ``.`` or ``_`` (hidden files, ``_SUCCESS`` markers)
  are skipped;
* a missing folder fails the read (``PATH_NOT_FOUND``);
* line bytes are kept as they are, invalid UTF-8 included.

Files are split across tasks by size (``spark.sql.files.maxPartitionBytes``),
except compressed ones, which are read whole by one task each.  Only the
``value`` column is kept, so partition folders such as ``k=1`` add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """All lines of the files in ``paths`` (folders or files), repeats kept."""
    if not paths:
        raise ValueError("read_lines needs at least one path")
    return spark.read.text(list(paths)).select(F.col("value").alias("line"))
