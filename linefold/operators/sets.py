"""Whole-record set operators: pool, dedup, sort, merge, dedup-against.

They work on every column of any schema whose columns Spark can compare
(a table of lines is the one-column case).  Equality is Spark's: strings by
bytes, NULL equal to NULL inside ``distinct``.

Plans: ``merge_distinct`` is a Union feeding one HashAggregate pair (partial
per map task, final after one hash exchange), so duplicates of a hot record
collapse before the shuffle.  Ordering costs a second, range-partitioned
shuffle, so only ``sort_records`` and the sinks pay for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Pool the rows of all inputs, keeping every repeat (SQL UNION ALL)."""
    if not dfs:
        raise ValueError("union_all needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def dedup_records(df: DataFrame) -> DataFrame:
    """One row per distinct record, comparing all columns."""
    return df.distinct()


def merge_distinct(*dfs: DataFrame) -> DataFrame:
    """Pool the inputs and keep each distinct record once (SQL UNION)."""
    return dedup_records(union_all(*dfs))


def sort_records(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending order on ``cols`` (all columns by default); strings by bytes."""
    return df.orderBy(*(cols or df.columns))


def first_in_order(df: DataFrame, col: str, n: int,
                   position: str = "position") -> DataFrame:
    """The first ``n`` rows by ascending ``col`` with their 1-based position.

    Planned as a per-partition top-n and a merge of at most n rows per
    partition, so no task ever holds more than n rows per input partition.
    """
    top = df.orderBy(col).limit(n)
    w = Window.orderBy(col)
    return top.select(F.row_number().over(w).cast("int").alias(position), *df.columns)


def dedup_against(df: DataFrame, known: DataFrame, on: list[str] | None = None,
                  null_safe: bool = False) -> DataFrame:
    """Distinct records of ``df`` that ``known`` lacks (left anti join).

    ``on`` names the key columns (all columns of ``df`` by default) and must
    exist in ``known``.  With ``null_safe`` a NULL key equals a NULL key;
    otherwise a NULL key matches nothing, so such records are kept.

    The distinct step and the anti join use the same hash partitioning, so
    only ``known`` is shuffled for the join (or broadcast, when the planner
    finds it small).
    """
    keys = on or df.columns
    left = df.select(*keys).distinct()
    right = known.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
    conds: list[Column] = []
    for k in keys:
        lc, rc = left[k], right[f"__k_{k}"]
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = reduce(lambda a, b: a & b, conds)
    return left.join(right, cond, "left_anti")
