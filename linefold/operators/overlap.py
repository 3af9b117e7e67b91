"""Set overlap between groups without pairing group members in a shuffle.

``cooccurrence`` counts, for every two keys, the items both hold.  Items are
gathered with their key lists (one shuffle, partial aggregation first), then
each task adds every item's key pairs into a dense key-by-key counter in
memory and emits only the non-zero cells; the per-task counts are summed in
one more small shuffle.  Keys must be integers in ``[0, key_space)``: index
codes are three digits, so the counter is at most 1000 x 1000.  No pair of
rows is ever materialized as a row, and no task holds more than one key list
at a time plus the counter.

``connected_components`` labels each vertex with the smallest vertex of its
component by repeated min-label propagation over an edge list, checkpointing
each round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.session import checkpoint_root


def cooccurrence(pairs: DataFrame, key: str, item: str, key_space: int = 1000) -> DataFrame:
    """(key_a, key_b, shared) for key_a < key_b with shared > 0."""
    lists = (pairs.select(F.col(key).cast("int").alias("k"), F.col(item).alias("i"))
             .distinct().groupBy("i").agg(F.collect_list("k").alias("ks")))

    def count(batches):
        grid = np.zeros((key_space, key_space), dtype=np.int64)
        for pdf in batches:
            for ks in pdf["ks"]:
                if len(ks) > 1:
                    a = np.asarray(ks, dtype=np.int64)
                    grid[np.ix_(a, a)] += 1
        rows, cols = np.nonzero(np.triu(grid, 1))
        yield pd.DataFrame({"key_a": rows.astype("int32"), "key_b": cols.astype("int32"),
                            "shared": grid[rows, cols]})

    partial = lists.select("ks").mapInPandas(count, "key_a int, key_b int, shared long")
    return partial.groupBy("key_a", "key_b").agg(F.sum("shared").alias("shared"))


def jaccard_pairs(pairs: DataFrame, key: str, item: str, key_space: int = 1000) -> DataFrame:
    """Shared, union size and Jaccard for every two keys sharing an item.

    Keys come back as the original strings of ``key`` (three-digit codes).
    """
    sizes = (pairs.select(key, item).distinct().groupBy(key)
             .agg(F.count(F.lit(1)).alias("n"))
             .select(F.col(key).cast("int").alias("k"), F.col(key).alias("code"), "n"))
    sizes = F.broadcast(sizes)  # one row per key, at most key_space rows
    co = cooccurrence(pairs, key, item, key_space)
    a = sizes.select(F.col("k").alias("key_a"), F.col("code").alias("code_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col("k").alias("key_b"), F.col("code").alias("code_b"), F.col("n").alias("n_b"))
    joined = co.join(a, "key_a").join(b, "key_b")
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return joined.select("code_a", "code_b", "shared", union.alias("union_size"),
                         (F.col("shared") / union).alias("jaccard"))


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """(v, label): label is the smallest vertex id reachable from v.

    ``vertices`` has column v; ``edges`` has src and dst (either direction).
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"),
                                                         F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint()
    for _ in range(max_rounds):
        offers = both.join(labels.withColumnRenamed("v", "src"), "src").select(
            F.col("dst").alias("v"), "label")
        merged = (labels.unionByName(offers).groupBy("v").agg(F.min("label").alias("label")))
        step = (merged.join(labels.withColumnRenamed("label", "old"), "v")
                .withColumn("changed", F.col("label") != F.col("old")).drop("old")
                .checkpoint())
        labels = step.drop("changed")
        if step.where("changed").limit(1).count() == 0:
            return labels
    raise RuntimeError("components did not converge")
