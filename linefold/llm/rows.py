"""Telling rows apart, and joining them with tables whose keys are unevenly used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is common if it has this share of all rows: there are 1,000 such keys at most.
COMMON_SHARE = 0.001


def row_key() -> Column:
    """Two hashes that tell documents apart; rows equal in doc_id and text share them."""
    return F.struct(F.xxhash64("doc_id", "text").alias("a"),
                    F.xxhash64("text", "doc_id").alias("b")).alias("row_key")


def join_by_use(rows: DataFrame, table: DataFrame, key: str, n_rows: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` with a ``table`` of distinct keys, where ``n`` says how many rows have each.

    Rows with common keys meet the table's few rows for them where they are, so
    no task gets all rows of a key.  ``table`` must have narrow rows.
    """
    common = F.col("n") > n_rows * COMMON_SHARE
    values = [x for x in table.columns if x != key]
    pack = lambda part, name: table.where(part).select(F.col(key).alias(f"{name}_key"),
                                                       F.struct(*values).alias(name))
    met = rows.join(F.broadcast(pack(common, "often")), F.col(key) == F.col("often_key"), "left")
    rest = F.when(F.col("often_key").isNull(), F.col(key))
    found = met.join(pack(~common, "seldom"), rest == F.col("seldom_key"), "left").withColumn(
        "met", F.coalesce("often", "seldom"))
    if how == "inner":
        found = found.where("met IS NOT NULL")
    return found.select(*rows.columns, "met.*")
