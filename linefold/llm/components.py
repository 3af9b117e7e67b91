"""Connected components by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of its neighbours and itself."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), "least")
    return moved.union(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least id that each linked id is connected with: id, component.

    ``links`` has the columns a and b, in any order and number.  Every round
    is checkpointed in the shared folder.  Rounds end when the links are stars:
    each id has one link, to an id that has none itself.  Ids without a link
    are not returned.
    """
    checkpoint_root(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").checkpoint())
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        ends = (links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                .union(links.select("b", F.lit(0), F.lit(1)))
                .groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
        if ends.where("up > 1 OR up = 1 AND down = 1").isEmpty():
            break
    heads = ends.where("up = 0").select("id", F.col("id").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(heads)
