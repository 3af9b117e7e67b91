"""Benchmark passages in training documents.

Word windows of all benchmark items form a hash set that every task receives.
Each window of each document is looked up in it, and a hit counts after its
words have been compared.  A benchmark too large to be sent is looked up by a
shuffle of hashes and positions; words are compared where the documents are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.rows import row_key
from linefold.sources.tables import read_table

WINDOW_WORDS = 10
#: Most bytes of benchmark windows that are sent to every task; if there are
#: more, the windows' hashes are looked up by a shuffle.
MAX_SENT_BYTES = 128 << 20
#: What separates words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Words of a text column, A-Z in lower case and other letters as they are."""
    column = F.col(text)
    lowered = F.when(F.octet_length(column) == F.char_length(column), F.lower(column)).otherwise(
        F.translate(column, string.ascii_uppercase, string.ascii_lowercase))
    return F.filter(F.split(lowered, SEPARATORS), lambda x: x != "")


def with_window_hashes(rows: DataFrame, size: int) -> DataFrame:
    """Add hashes: one for each window of ``size`` neighbours in the column words.

    Hashes of 1, 2, 4 and 8 neighbours are combined from the ones before, so
    a window costs a few steps, however long it is.
    """
    rows = rows.withColumn("hash_1", F.transform("words", lambda x: F.xxhash64(x)))
    joined = lambda left, right, gap: F.zip_with(
        left, F.expr(f"slice({right}, {gap + 1}, greatest(size(words), 0))"),
        lambda x, y: F.xxhash64(x, y))
    have = 1
    while 2 * have <= size:
        rows = rows.withColumn(f"hash_{2 * have}", joined(f"hash_{have}", f"hash_{have}", have))
        have *= 2
    hashes, part = f"hash_{have}", have
    while have < size:
        part //= 2
        if have + part <= size:
            rows = rows.withColumn("hash_all", joined(hashes, f"hash_{part}", have))
            hashes, have = "hash_all", have + part
    return rows.withColumn("hashes", F.expr(f"slice({hashes}, 1, greatest(size(words) - {size - 1}, 0))"))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Each distinct window of the items: size, window and the item_ids it is from."""
    worded = items.select("item_id", words_of("text").alias("words")).where("size(words) > 0")
    sized = worded.withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    found = sized.select("item_id", "size", F.explode(F.expr(
        "transform(sequence(1, size(words) - size + 1), i -> slice(words, i, size))")).alias("window"))
    return found.groupBy("size", "window").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _hits(worded: DataFrame, known: DataFrame, size: int, sent: bool) -> DataFrame:
    """Places (from 0) of the ``known`` windows of ``size`` words: row_key, at, items."""
    # The outer form spares a filter on empty lists, which would work out all hashes twice.
    hashed = with_window_hashes(worded, size).select(
        "row_key", "words", F.posexplode_outer("hashes").alias("at", "hash"))
    # Not written as an equation: that would be a second join key, worked out for every window.
    same = F.expr(f"array_contains(array(window), slice(words, at + 1, {size}))")
    if sent:
        return hashed.join(F.broadcast(known), "hash").where(same).select("row_key", "at", "items")
    # Only hashes and places travel, and the documents that may have a hit.
    places = (hashed.select("row_key", "at", "hash").join(known.select("hash").distinct(), "hash")
              .groupBy("row_key").agg(F.collect_set(F.struct("at", "hash")).alias("places")))
    return (worded.join(places, "row_key").select("row_key", "words", F.inline("places"))
            .select("row_key", "at", "hash", F.expr(f"slice(words, at + 1, {size})").alias("found"))
            .join(known, "hash").where("found = window").select("row_key", "at", "items"))


def find_leaks(docs: DataFrame, items: DataFrame, max_sent_bytes: int = MAX_SENT_BYTES) -> DataFrame:
    """Benchmark passages in each row of ``docs``.

    A window is 10 consecutive words of an item; an item with fewer is one
    window.  Adds n_words, n_hit (words inside any hit), item_ids (of the items
    hit, as strings in order) and contaminated to the columns of ``docs``,
    replacing columns with these names.  A null text has no words.  Null
    texts among ``items`` are ignored, and without items nothing is hit.
    Repeated rows each have their result, and repeated items change nothing.
    """
    docs = docs.drop("n_words", "n_hit", "item_ids", "contaminated")
    windows = benchmark_windows(items)
    text_bytes = F.octet_length(F.array_join("window", "  ")) + F.octet_length(F.array_join("items", "  "))
    sizes = (windows.groupBy("size").agg(F.sum(text_bytes + 64).alias("n_bytes"))
             .collect())  # one row for each size up to 10
    sent = sum(r.n_bytes for r in sizes) <= max_sent_bytes
    keyed = docs.select(row_key(), words_of("text").alias("words"))
    hits = None
    for size in sorted(r["size"] for r in sizes) or [WINDOW_WORDS]:
        known = (with_window_hashes(windows.where(F.col("size") == size)
                                    .withColumn("words", F.col("window")), size)
                 .select(F.col("hashes")[0].alias("hash"), "window", "items"))
        found = _hits(keyed, known, size, sent).select(
            "row_key", "items", F.expr(f"sequence(at, at + {size - 1})").alias("hit"))
        hits = found if hits is None else hits.unionByName(found)
    distinct = lambda column: F.array_distinct(F.flatten(F.collect_set(column)))
    leaks = hits.groupBy("row_key").agg(F.size(distinct("hit")).alias("n_hit"),
                                        F.sort_array(distinct("items")).alias("item_ids"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    counted = docs.select(row_key(), F.struct(*columns).alias("row"),
                          F.coalesce(F.size(words_of("text")), F.lit(0)).alias("n_words"))
    return (counted.join(leaks, "row_key", "left")
            .select("row.*", F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def leaks_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark passages, and how much of them."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    found = find_leaks(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")
