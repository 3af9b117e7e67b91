"""Estimates, samples and similarity between index member sets.

The estimating jobs trade exactness for bounded memory per task; each states
its error bound.  Index overlap is exact but output-sensitive: it counts
co-occurrences per ticker in memory instead of pairing rows in a shuffle.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linefold.operators.overlap import connected_components, cooccurrence, jaccard_pairs
from linefold.operators.pairs import split_pairs
from linefold.operators.sketches import bloom_filter, in_bloom_filter, minhash_columns
from linefold.plans.quality import VISIBLE_CLASSIFIED_SQL, clean_lines, clean_pairs
from linefold.sources.tables import read_table, visible_lines

# Relative standard error of the HyperLogLog++ distinct counts (1%).
HLL_RSD = 0.01
# Lines the frequency sketch tracks: estimates are within 0.03% of all lines.
TRACKED_LINES = 10_000
# MinHash LSH: bands x rows per band; a pair at Jaccard 0.5 becomes a
# candidate with probability 1 - (1 - 0.5**2)**32 > 0.9999.
LSH_BANDS, LSH_ROWS = 32, 2


def approx_distinct_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact line count and a HyperLogLog estimate of distinct lines.

    Two aggregates: in one, the exact count would give each line a sketch of its own.
    """
    lines = visible_lines(spark, root, once=False)
    total = lines.select(F.count_distinct("file_id", "line_no")).scalar()
    return (lines.agg(F.approx_count_distinct("line", HLL_RSD).cast("double").alias("distinct_est"))
            .select(total.alias("lines"), "distinct_est"))


def approx_members_per_index(spark: SparkSession, root: str) -> DataFrame:
    """Per index code, a HyperLogLog estimate of its distinct clean tickers."""
    lines = clean_lines(spark, root, once=False)
    return (lines.groupBy("index_code")
            .agg(F.approx_count_distinct("ticker", HLL_RSD).cast("double").alias("members_est")))


def approx_heavy_lines(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Raw lines making up at least ``share`` of all lines, with estimated counts.

    The sketch never counts a line too low, so no line at the share is missed.
    """
    top = F.expr(f"approx_top_k(line, {int(2 / share)}, {TRACKED_LINES})")
    found = visible_lines(spark, root).agg(F.count("*").alias("total"), top.alias("top"))
    return (found.select("total", F.inline("top"))
            .where(F.col("count") >= F.col("total") * share)
            .select(F.col("item").alias("line"), F.col("count").cast("double").alias("occurrences_est")))


def pair_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Shared members, union size and Jaccard for index codes sharing members."""
    return jaccard_pairs(clean_pairs(spark, root), "index_code", "ticker")


PAIR_OVERLAPS_SQL = VISIBLE_CLASSIFIED_SQL + """
, n AS (SELECT index_code, count(*) AS n FROM cp GROUP BY index_code),
s AS (SELECT a.index_code AS code_a, b.index_code AS code_b, count(*) AS shared
      FROM cp a JOIN cp b ON a.ticker = b.ticker AND a.index_code < b.index_code GROUP BY ALL)
SELECT code_a, code_b, shared, na.n + nb.n - shared AS union_size,
       shared / (na.n + nb.n - shared) AS jaccard
FROM s JOIN n na ON na.index_code = code_a JOIN n nb ON nb.index_code = code_b
"""


def similarity_clusters(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Index codes grouped by chains of member-set Jaccard >= ``threshold``."""
    pairs = clean_pairs(spark, root)
    codes = pairs.select(F.col("index_code").alias("v")).distinct()
    links = jaccard_pairs(pairs, "index_code", "ticker").where(F.col("jaccard") >= threshold)
    labels = connected_components(codes, links.select(F.col("code_a").alias("src"),
                                                      F.col("code_b").alias("dst")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("index_code"),
                                             F.col("label").alias("cluster"), "size")


SIMILARITY_CLUSTERS_SQL = PAIR_OVERLAPS_SQL.replace(
    "SELECT code_a, code_b, shared, na.n + nb.n - shared AS union_size,",
    ", j AS (SELECT code_a, code_b, shared, na.n + nb.n - shared AS union_size,").replace(
    "FROM s JOIN n na ON na.index_code = code_a JOIN n nb ON nb.index_code = code_b",
    "FROM s JOIN n na ON na.index_code = code_a JOIN n nb ON nb.index_code = code_b)") + """
, e AS (SELECT code_a AS x, code_b AS y FROM j WHERE jaccard >= 0.3
        UNION SELECT code_b, code_a FROM j WHERE jaccard >= 0.3),
r AS (SELECT * FROM (WITH RECURSIVE reach(v, w) USING KEY (v, w) AS (
        SELECT index_code, index_code FROM n
        UNION SELECT reach.v, e.y FROM reach JOIN e ON e.x = reach.w)
      SELECT v, min(w) AS cluster FROM reach GROUP BY v))
SELECT v AS index_code, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM r
"""


def similar_index_pairs(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Index pairs with Jaccard >= ``threshold``, found by MinHash LSH.

    Each index gets a MinHash signature (one min per hash function, a
    map-side aggregate); codes sharing a band bucket become candidates.
    Shared members are counted for the candidates only, so the estimate
    returned is exact and pairs below the threshold never appear.
    """
    pairs = clean_pairs(spark, root)
    k = LSH_BANDS * LSH_ROWS
    hashed = pairs.select("index_code", *[h.alias(f"h{i}") for i, h in
                                          enumerate(minhash_columns(F.col("ticker"), k))])
    sig = hashed.groupBy("index_code").agg(F.count("*").alias("n"),
                                           *[F.min(f"h{i}").alias(f"m{i}") for i in range(k)])
    buckets = sig.select("index_code", "n", F.posexplode(F.array(*[
        F.xxhash64(*[F.col(f"m{b * LSH_ROWS + r}") for r in range(LSH_ROWS)])
        for b in range(LSH_BANDS)])).alias("band", "bucket"))
    near = (buckets.toDF("code_a", "n_a", "band", "bucket")
            .join(buckets.toDF("code_b", "n_b", "band", "bucket"), ["band", "bucket"])
            .where("code_a < code_b").select("code_a", "code_b", "n_a", "n_b").distinct())
    shared = (near.join(pairs.toDF("code_a", "ticker"), "code_a")
              .join(pairs.toDF("code_b", "ticker"), ["code_b", "ticker"])
              .groupBy("code_a", "code_b", "n_a", "n_b").agg(F.count("*").alias("shared")))
    jaccard = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    return (shared.select("code_a", "code_b", jaccard.alias("jaccard_est"))
            .where(F.col("jaccard_est") >= threshold))


def bloom_missing_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct split pairs membership lacks, tested against a Bloom filter.

    A pair the filter does not contain is certainly unknown, so every row
    returned is right; a false positive only loses a row (about one in 2,000).
    """
    batch = split_pairs(visible_lines(spark, root, once=False)).distinct()
    known = read_table(spark, root, "membership", "index_code", "ticker").dropna().distinct()
    words = known.count() // 2 + 1
    table = bloom_filter(known, ["index_code", "ticker"], words)
    seen = in_bloom_filter(batch, ["group_id", "member"], table, words)
    return seen.where("member IS NULL OR NOT maybe_known").select("group_id", "member")


def file_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile file size per feed (rank error 0.01%)."""
    qs = [0.5, 0.9, 0.99]
    files = read_table(spark, root, "feed_files", "feed", "size_bytes")
    agg = files.groupBy("feed").agg(F.percentile_approx("size_bytes", qs, 10_000).alias("v"))
    return agg.select("feed", F.posexplode("v").alias("i", "size_bytes")).select(
        "feed", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"))


def sampled_members(spark: SparkSession, root: str, per_index: int = 20,
                    seed: int | None = None) -> DataFrame:
    """Up to ``per_index`` distinct clean tickers per index, uniformly at random.

    Each distinct pair gets a hash of itself and a per-run seed as its random
    key, so a retried task draws the same keys; the filter on row_number lets
    Spark keep only the top keys per index inside each task before the
    shuffle.
    """
    seed = random.randrange(1 << 31) if seed is None else seed
    pairs = clean_pairs(spark, root)
    w = Window.partitionBy("index_code").orderBy(
        F.xxhash64("index_code", "ticker", F.lit(seed)), "ticker")
    return (pairs.select("index_code", "ticker", F.row_number().over(w).alias("rn"))
            .where(F.col("rn") <= per_index).select("index_code", "ticker"))
