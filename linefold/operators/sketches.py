"""Small-memory summaries: Bloom filters kept as tables, MinHash signatures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits that a key sets in its word of the filter.
BITS_PER_KEY = 6


def _word_and_bits(key: list[str], words: int) -> tuple[Column, Column]:
    """The filter word a key belongs to, and the bits it sets there."""
    picks = F.xxhash64(*key, F.lit(2))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftright(picks, 6 * i).bitwiseAND(63).cast("int"))
            for i in range(BITS_PER_KEY)]
    return F.pmod(F.xxhash64(*key, F.lit(1)), F.lit(words)), reduce(Column.bitwiseOR, bits)


def bloom_filter(keys: DataFrame, key: list[str], words: int) -> DataFrame:
    """A Bloom filter of ``words`` 64-bit words, as rows (word, bits).

    Every key lies in one word, so the filter is built by one aggregation and
    asked by one join, whatever its size.  With two keys to a word, about one
    unknown key in 2,000 is taken for a known one.
    """
    word, bits = _word_and_bits(key, words)
    return keys.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(
        F.bit_or("bits").alias("bits"))


def in_bloom_filter(rows: DataFrame, key: list[str], table: DataFrame, words: int) -> DataFrame:
    """``rows`` with ``maybe_known``: false only for keys the filter never got."""
    word, bits = _word_and_bits(key, words)
    asked = rows.withColumns({"word": word, "asked": bits})
    known = F.coalesce(F.col("bits").bitwiseAND(F.col("asked")) == F.col("asked"), F.lit(False))
    return (asked.join(table, "word", "left").withColumn("maybe_known", known)
            .drop("word", "asked", "bits"))


def minhash_columns(item: Column, count: int, seed: int = 17) -> list[Column]:
    """``count`` independent 64-bit hashes of ``item`` (min over a set gives
    its MinHash signature)."""
    return [F.xxhash64(item, F.lit(seed + i)) for i in range(count)]
