"""The merge job: all text files of the input folders into sorted distinct lines.

    python -m linefold.jobs.merge_files OUTPUT INPUT [INPUT ...]
        [--shards N] [--no-tab] [--resume]

Reads every visible file of the inputs (gzip decompressed), keeps each
distinct line once (byte equality, nothing normalized, blank lines count),
and writes the lines ascending by unsigned UTF-8 bytes, each followed by a
TAB and LF, plus a ``_SUCCESS`` marker.  The result does not depend on file
order, file split or repeats.

Plan: scan, partial dedup in every scan task, one hash exchange, final
dedup, then one sort.  With ``shards=1`` (the default, one output file) the
sort and the write run in a single task; ``shards>1`` range-partitions the
distinct lines so several tasks sort and write files whose name order is the
line order.

Output safety: an output folder with a ``_SUCCESS`` marker is never touched.
Files move into the output only when the whole result is written.  A run that
stops meanwhile leaves some part files and no marker; ``resume=True`` adds the
missing ones if the input is still the same, and else refuses the folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.operators.sets import dedup_records
from linefold.sinks.commit import commit
from linefold.sinks.text import range_sorted_shards, sorted_single_file, with_trailing_tab
from linefold.sources.text import read_lines


def merged_lines(spark: SparkSession, inputs: list[str]) -> DataFrame:
    """Distinct lines of all inputs (unordered)."""
    return dedup_records(read_lines(spark, *inputs))


def input_state(spark: SparkSession, inputs: list[str]) -> str:
    """A short text that changes when a file of the inputs is added, removed or written anew."""
    files = spark.read.format("binaryFile").load(inputs)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return "{} files {}".format(*files.agg(F.count("*"), F.sum(mark)).first())


def merge_files(spark: SparkSession, inputs: list[str], output: str, shards: int = 1,
                trailing_tab: bool = True, resume: bool = False) -> None:
    """Merge the files of ``inputs`` into sorted distinct lines at ``output``."""
    distinct = merged_lines(spark, inputs)
    ordered = (sorted_single_file(distinct) if shards == 1
               else range_sorted_shards(distinct, shards))
    out = with_trailing_tab(ordered) if trailing_tab else ordered
    origin = f"{input_state(spark, inputs)} shards {shards} tab {trailing_tab}"
    commit(out, output, "text", resume=resume, origin=origin)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linefold.jobs.merge_files",
                                     description="Merge text files into sorted distinct lines.")
    parser.add_argument("output")
    parser.add_argument("inputs", nargs="+")
    parser.add_argument("--shards", type=int, default=1)
    parser.add_argument("--no-tab", action="store_true", help="do not append a TAB to each line")
    parser.add_argument("--resume", action="store_true",
                        help="complete an output left by a stopped attempt")
    args = parser.parse_args(argv)
    from linefold.session import build_session
    spark = build_session(app_name="merge_files")
    try:
        merge_files(spark, args.inputs, args.output, shards=args.shards,
                    trailing_tab=not args.no_tab, resume=args.resume)
    except Exception as exc:  # reported as a failed run
        print(f"merge_files failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
