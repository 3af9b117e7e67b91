"""CSV export as a spreadsheet reads it (RFC 4180 with CR LF record ends).

Records are formatted with built-in string functions and written with the
text writer, so every byte is under our control: no header, fields joined by
commas, leading and trailing spaces kept, a field holding a comma, quote, CR
or LF quoted with inner quotes doubled, an empty string written as ``""``
and a NULL as nothing.  Each record ends in CR (added here) and LF (added by
the text writer).

(Spark's own CSV writer would turn an LF inside a quoted value into CR LF,
changing the value.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Read-back marker for a quoted empty field; never produced by real text.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"
_NEEDS_QUOTES = "[,\"\r\n]"


def csv_field(c: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(c.isNull(), F.lit(""))
            .when((c == F.lit("")) | c.rlike(_NEEDS_QUOTES), quoted)
            .otherwise(c))


def csv_records(df: DataFrame) -> DataFrame:
    """One string per row: the CSV record of all columns, ending in CR."""
    fields = [csv_field(F.col(c).cast("string")) for c in df.columns]
    return df.select(F.concat(F.concat_ws(",", *fields), F.lit("\r")).alias("value"))


def write_csv(df: DataFrame, path: str, single_file: bool = True,
              sort_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless CSV with CR LF record ends.

    ``single_file`` puts all records in one partition (one writer task);
    ``sort_by`` orders the records (byte order for strings) before
    formatting.
    """
    out = df.repartition(1) if single_file else df
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    csv_records(out).write.mode(mode).text(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file written by ``write_csv`` back: '' stays '', NULL stays NULL."""
    raw = (spark.read.schema(schema)
           .options(multiLine="true", quote='"', escape='"', nullValue="",
                    emptyValue=_EMPTY_MARK, ignoreLeadingWhiteSpace="false",
                    ignoreTrailingWhiteSpace="false", header="false")
           .csv(path))
    return raw.select(*[
        F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c)
        for c in raw.columns])
