"""The pair model: lines of ``group_id,member`` text.

A delivered line names one membership, an index code and a constituent
ticker.  These operators turn lines into pairs, merge pair tables and build
the member set of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.functions.lines import first_comma_split
from linefold.operators.sets import merge_distinct


def split_pairs(df: DataFrame, line: str = "line", keep: tuple[str, ...] = (),
                sep: str = ",") -> DataFrame:
    """Split each line at its first ``sep`` into ``group_id`` and ``member``.

    Nothing is trimmed or case-folded; a line without the separator gives the
    whole line as group_id and a NULL member.  ``keep`` columns are carried
    along.
    """
    group_id, member = first_comma_split(line, sep)
    return df.select(*keep, group_id.alias("group_id"), member.alias("member"))


def merge_pairs(*dfs: DataFrame, key: str = "group_id", value: str = "member") -> DataFrame:
    """One row per distinct (key, value) over all inputs; NULL values kept."""
    return merge_distinct(*(d.select(key, value) for d in dfs))


def collect_members(df: DataFrame, key: str = "group_id", value: str = "member",
                    out: str = "members") -> DataFrame:
    """One row per key with the ascending array of its distinct non-null values.

    Pairs are made distinct first, spread over tasks by the whole pair, so a
    hot key reaches its final task as distinct members only; a key whose only
    value is NULL gets an empty array.
    """
    distinct_pairs = df.select(key, value).distinct()
    return (distinct_pairs.groupBy(key)
            .agg(F.sort_array(F.collect_list(value)).alias(out)))
