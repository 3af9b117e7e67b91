"""Following chains of ticker renames to their end.

Each rename row (change_id, old_ticker, new_ticker, effective_on) has at most
one successor: the earliest rename of its new ticker that takes effect
strictly later (ties to the smaller change_id).  Successors are found with
an as-of lookup: renames and "what comes next" probes are unioned per ticker
and one window per ticker picks the first later rename, so no ticker's
renames are ever paired with each other.

Chains are then resolved by pointer doubling: every round each row jumps to
where its target row currently points, doubling the distance covered, so a
chain of length L needs about log2(L) rounds of one shuffle join each,
however long the chain.  Each round's state is checkpointed to the shared
checkpoint folder to keep the plan small and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefold.session import checkpoint_root


def successors(renames: DataFrame) -> DataFrame:
    """(change_id, next_id): the rename that continues each rename's chain."""
    probes = renames.select(F.col("new_ticker").alias("t"), F.col("effective_on").alias("at"),
                            F.lit(1).alias("kind"), F.col("change_id").alias("probe"),
                            F.lit(None).cast("bigint").alias("cand"))
    cands = renames.select(F.col("old_ticker").alias("t"), F.col("effective_on").alias("at"),
                           F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("probe"),
                           F.col("change_id").alias("cand"))
    # Read backwards in time: probes come before candidates of the same date, so
    # a probe has only strictly later renames behind it.  The last one seen is the
    # earliest of them, then the one with the smallest id.
    w = (Window.partitionBy("t").orderBy(F.desc("at"), F.desc("kind"), F.desc(F.coalesce("cand", "probe")))
         .rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.last("cand", ignorenulls=True).over(w)
    both = probes.unionByName(cands)
    return (both.select("probe", nxt.alias("next_id"))
            .where(F.col("probe").isNotNull())
            .select(F.col("probe").alias("change_id"), "next_id"))


def chain_ends(renames: DataFrame, max_rounds: int = 64) -> DataFrame:
    """For each rename: ``end_id`` (last rename of its chain) and ``hops``
    (renames followed after it)."""
    spark = renames.sparkSession
    checkpoint_root(spark)
    succ = successors(renames)
    state = succ.select(
        "change_id",
        F.coalesce("next_id", "change_id").alias("to"),
        F.when(F.col("next_id").isNotNull(), 1).otherwise(0).alias("hops"))
    state = state.checkpoint()
    for _ in range(max_rounds):
        target = state.select(F.col("change_id").alias("t_id"), F.col("to").alias("t_to"),
                              F.col("hops").alias("t_hops"))
        stepped = (state.join(target, state["to"] == target["t_id"])
                   .select("change_id", F.col("t_to").alias("to"),
                           (F.col("hops") + F.col("t_hops")).alias("hops"),
                           (F.col("t_hops") > 0).alias("moved"))
                   .checkpoint())
        state = stepped.drop("moved")
        if stepped.where("moved").limit(1).count() == 0:
            break
    else:
        raise RuntimeError("rename chains did not converge")
    return state.select("change_id", F.col("to").alias("end_id"), "hops")


def resolve(renames: DataFrame) -> DataFrame:
    """Per distinct old ticker: current_ticker, steps and last_effective_on.

    ``renames`` holds one row per change_id.  The walk starts at the
    ticker's earliest rename (by effective_on, then change_id).
    """
    ends = chain_ends(renames)
    first = (renames.groupBy("old_ticker")
             .agg(F.min(F.struct("effective_on", "change_id")).alias("f"))
             .select(F.col("old_ticker").alias("ticker"), F.col("f.change_id").alias("change_id")))
    last = renames.select(F.col("change_id").alias("end_id"), F.col("new_ticker").alias("current_ticker"),
                          F.col("effective_on").alias("last_effective_on"))
    return (first.join(ends, "change_id").join(last, "end_id")
            .select("ticker", "current_ticker", (F.col("hops") + 1).cast("int").alias("steps"),
                    "last_effective_on"))
