"""Looking up the latest fact at a row's time, without pairing rows with facts.

Rows and facts of a key are put in one order, and each row takes the last fact
before it.  As one key may hold a large share of all rows, the order is kept per
key and stretch of time; what an earlier stretch ends with is handed on through
a table of one row per stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds whose rows are ordered together: 30 days, so that stretches are far fewer than rows.
STRETCH = 30 * 86_400 * 1_000_000


def latest_fact(rows: DataFrame, facts: DataFrame, keys: list[str], row_time: Column,
                fact_time: Column, fact: Column, name: str, stretch: int = STRETCH) -> DataFrame:
    """Add ``name`` to ``rows``: the ``fact`` with the latest time at or before the row's.

    Times are whole numbers, such as microseconds (turned negative, the lookup
    gives the earliest fact at or after a row).  Of facts at the same time the
    greatest counts.  Null if there is none.  Keys are never null.
    """
    at, in_stretch = F.col("__at"), F.floor(F.col("__at") / stretch).alias("__stretch")
    row = F.struct(*rows.columns)
    known = facts.select(*keys, fact_time.alias("__at"), fact.alias("__fact"))
    both = (rows.select(*keys, row_time.alias("__at"), row.alias("__row"))
            .unionByName(known, allowMissingColumns=True).select("*", in_stretch)
            .where("__stretch IS NOT NULL"))
    # Facts have no row and so come before the rows of their time.
    order = Window.partitionBy(*keys, "__stretch").orderBy(at, "__row", "__fact")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = both.withColumn("__near", F.last("__fact", ignorenulls=True).over(before))

    # With all columns and filters of ``near``, the stretches' ends come from the same shuffle as the rows.
    ends = near.withColumn("__next", F.lead(at).over(order)).where("__next IS NULL")
    earlier = (Window.partitionBy(*keys).orderBy("__stretch")
               .rowsBetween(Window.unboundedPreceding, -1))
    handed_on = ends.select(*keys, "__stretch", F.last("__near", ignorenulls=True)
                            .over(earlier).alias("__earlier"))
    return (near.where(F.col("__row").isNotNull()).join(handed_on, [*keys, "__stretch"])
            .select("__row.*", F.coalesce("__near", "__earlier").alias(name)))
