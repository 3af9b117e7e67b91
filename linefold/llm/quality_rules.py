"""Quality rules: plain counts, and likeness to trusted documents.

Two multinomials over hashed words are compared: that of trusted documents and
that of the whole corpus.  A text's likeness is the mean log-ratio of its
distinct words, so it doesn't depend on length.  A word counts once for a
document, both when frequencies are learned and when a text is judged; else one
text that repeats a word ten thousand times would make it look untrusted.
Every text is held against the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.arrays import IS_SPACE, LOWER, RangeHash, Words, mix, slices, text_column
from linefold.session import scratch_path
from linefold.sources.tables import read_table

#: Least likeness of a text that is kept.
THRESHOLD = -0.008
#: A word's log-ratio counts if it is below this; what is above may be chance.
TELLING = -1.2
#: Added to both sides of a ratio, so that rare words don't tell.
PRIOR = 2
#: Buckets that words are hashed to.
BUCKETS = 1 << 22
#: Trusted frequencies are learned from about this many documents, if there are more.
MAX_TRUSTED = 100_000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8

SYMBOL = np.zeros(256, dtype=np.int64)
SYMBOL[list(b"#*$%&|<>")] = 1
NOT_LINE = np.zeros(256, dtype=bool)
NOT_LINE[10] = True
#: Words are runs of letters and digits, or runs of other visible signs.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[48:58] = NOT_LETTER[65:91] = NOT_LETTER[97:123] = NOT_LETTER[128:] = False
NOT_SIGN = ~NOT_LETTER | IS_SPACE
#: The count columns of ``judge_quality``, in order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _earlier_equals(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its text has an equal one, and an equal one before it."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    before, twice = np.zeros((2, len(keys)), dtype=bool)
    before[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, before


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each distinct word of each text, without regard to case, and its text."""
    data = LOWER[data]
    parts = [Words(data, offsets, x) for x in (NOT_LETTER, NOT_SIGN)]
    hashes = np.concatenate([x.hashes(data) for x in parts])
    owner = np.concatenate([np.repeat(np.arange(len(offsets) - 1), np.diff(x.first)) for x in parts])
    _, before = _earlier_equals(hashes, owner)
    return (hashes[~before] % np.uint64(BUCKETS)).astype(np.int64), owner[~before]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's documents have each word, of all and of the trusted ones."""
    counts = np.zeros((2, BUCKETS), dtype=np.int32)
    for batch in batches:
        data, offsets = text_column(batch.column("text"))
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        for a, b in slices(offsets):
            found, owner = distinct_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            for side, words in zip(counts, (found, found[trusted[a:b][owner]])):
                words, n = np.unique(words, return_counts=True)
                side[words] += n.astype(np.int32)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_pydict({"word": used.astype(np.int32), "n": counts[0, used],
                                      "n_trusted": counts[1, used]})


def learn_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of telling words and their log-ratios, from text and trusted of all documents."""
    path = scratch_path(docs.sparkSession, "word-counts")
    (docs.select("text", "trusted").mapInArrow(_count_words, "word int, n int, n_trusted int")
     .groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
     .write.parquet(path))
    counts = docs.sparkSession.read.parquet(path)
    n, n_trusted = counts.agg(F.sum("n"), F.sum("n_trusted")).first()
    share = (n_trusted or 0) / max(n or 0, 1)
    ratio = F.log((F.col("n_trusted") + PRIOR) / (F.col("n") * share + PRIOR))
    found = counts.select("word", ratio.alias("ratio")).where(F.col("ratio") < TELLING).toArrow()
    return found["word"].to_numpy(), found["ratio"].to_numpy()


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    n = len(offsets) - 1
    words = Words(data, offsets)
    total = lambda x: np.diff(np.append(0, np.cumsum(x, dtype=np.int64))[offsets])
    hashes = RangeHash(words.hashes(data))
    owner = np.repeat(np.arange(n), np.diff(words.first))
    start = np.flatnonzero(np.arange(len(words)) + REPEAT_WORDS <= words.first[1:][owner])
    twice, _ = _earlier_equals(hashes.ranges(start, start + REPEAT_WORDS), owner[start])
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, start[twice], 1)
    np.add.at(covered, start[twice] + REPEAT_WORDS, -1)
    lines = Words(data, offsets, NOT_LINE)
    filled = np.append(0, np.cumsum(~IS_SPACE[data]))
    used = filled[lines.end] > filled[lines.start]
    line_owner = np.repeat(np.arange(n), np.diff(lines.first))[used]
    _, before = _earlier_equals(lines.hashes(data)[used], line_owner)
    repeated = owner[np.cumsum(covered[:-1]) > 0]
    return {"n_words": np.diff(words.first),
            "word_chars": total(~IS_SPACE[data] & ((data & 0xC0) != 0x80)),
            "n_symbols": total(SYMBOL[data]),
            "n_dup_lines": np.bincount(line_owner[before], minlength=n),
            "n_repeat_words": np.bincount(repeated, minlength=n)}


def _judge(words: np.ndarray, ratios: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS, dtype=np.float32)
        table[words] = ratios
        for batch in batches:
            data, offsets = text_column(batch.column("text"))
            for a, b in slices(offsets):
                part, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                found, owner = distinct_words(part, cuts)
                size = np.maximum(np.bincount(owner, minlength=b - a), 1)
                likeness = np.bincount(owner, table[found], minlength=b - a) / size
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id").slice(a, b - a)}
                    | text_counts(part, cuts) | {"likeness": likeness})

    return task


def some_ids(ids: DataFrame, most: int) -> DataFrame:
    """About ``most`` of the distinct doc_ids, chosen by hash."""
    ids = ids.select("doc_id").distinct()
    share = min(1.0, most / max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD,
                  max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """Counts, likeness to trusted documents and verdict for each row of ``docs``.

    ``trusted_ids`` lists the doc_id of documents to learn from.  Returns doc_id,
    the columns of COUNTS, likeness (0 or less), base_failed (too few words, or
    too many of them in repeated windows) and kept.  A null text has no words
    and fails.  Repeated rows are judged alike, and each counts in the corpus.
    Without trusted documents the counts alone decide.  Corpus frequencies come
    from all of ``docs``, trusted ones from about ``max_trusted`` documents at
    most, so that their ids can be broadcast and no text is shuffled.
    """
    ids = some_ids(trusted_ids, max_trusted).withColumn("trusted", F.lit(True))
    words, ratios = learn_words(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left")
                                .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{x} long" for x in COUNTS)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (docs.select("doc_id", "text")
            .mapInArrow(_judge(words, ratios), f"doc_id {id_type}, {counts}, likeness double")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("likeness") >= threshold)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts for all documents; those labelled good and not toxic are trusted."""
    trusted = read_table(spark, root, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return judge_quality(read_table(spark, root, "documents"), trusted)
