"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

1. Each document's set of five-word shingles gets many universal hash minima,
   its signature.  Documents whose whole sets have the same 256-bit digest are
   one from here on.
2. The minima are cut into bands.  Each document is a candidate for the first
   one in each of its bands.  Pairs whose signatures agree are compared on full
   sets, and the similar ones form groups.
3. Most bands now hold one group, however large, and are done.  In the others,
   members of different groups are compared with each other, in blocks of
   bounded size.
4. Links make components, by alternating large-star and small-star.

Two documents at the threshold share no band with a chance below 1 in 40,000;
all that share one end in one component.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.llm.arrays import (LOWER, RangeHash, Words, mix, slices, text_column)
from linefold.llm.components import connected_components
from linefold.llm.rows import join_by_use
from linefold.session import scratch_path
from linefold.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, MAX_ROWS = 28, 20
#: Chance that two documents at the threshold share no band.
MISSED = 1 / 40_000
#: Texts, and bytes of them, that meet in one comparison from either side.
BLOCK_TEXTS, BLOCK_BYTES = 256, 4 << 20
#: Standard errors by which signatures may differ more than the sets of a
#: similar pair would let expect: one such pair in a billion is left out.
SIGNATURE_ERRORS = 6

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(1, 1 << 32, BANDS * MAX_ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * MAX_ROWS, dtype=np.uint32)


def rows_per_band(percent: int) -> int:
    """Most minima a band may have for pairs at the threshold to share one."""
    share = math.log(1 - MISSED ** (1 / BANDS)) / math.log(min(percent, 99) / 100)
    return min(max(int(share), 1), MAX_ROWS)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin.

    A text with fewer than five words has its whole sequence as the only one.
    """
    data = LOWER[data]
    words = Words(data, offsets)
    hashes = RangeHash(words.hashes(data))
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    doc = np.repeat(np.arange(len(size)), np.maximum(size - SHINGLE_WORDS + 1, 0))
    begin = np.arange(len(doc)) - np.searchsorted(doc, doc) + words.first[doc]
    doc = np.append(doc, short)
    found = np.append(hashes.ranges(begin, begin + SHINGLE_WORDS),
                      hashes.ranges(words.first[short], words.first[short + 1]))
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(doc[new], np.arange(len(size) + 1))


def signatures(sets: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """``size`` minima of every non-empty set, one row each."""
    begin = first[:-1][np.diff(first) > 0]
    low = (sets >> np.uint64(32)).astype(np.uint32) ^ sets.astype(np.uint32)
    out = np.empty((len(begin), size), dtype=np.uint32)
    for i, (factor, shift) in enumerate(zip(_FACTORS[:size], _SHIFTS)):
        x = low * factor + shift
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x85EBCA6B)
        out[:, i] = np.minimum.reduceat(x, begin)
    return out


SETS = "doc_id long, n_shingles long, n_bytes long, digest binary, bands array<long>, signature binary"


def _summaries(rows: int):
    """The task that returns SETS for each document; signature has a byte of each minimum."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_column(batch.column("text"))
            for a, b in slices(offsets):
                sets, first = shingles(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                size = np.diff(first)
                bands = np.zeros((b - a, BANDS), dtype=np.int64)
                signature = np.zeros((b - a, BANDS * rows), dtype=np.uint8)
                if len(sets):
                    minima = signatures(sets, first, BANDS * rows)
                    signature[size > 0] = minima
                    minima = minima.astype(np.uint64).reshape(-1, BANDS, rows)
                    keys = np.full(minima.shape[:2], 17, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for i in range(rows):
                        keys = mix(keys + minima[:, :, i])
                    bands[size > 0] = keys.view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a).cast(pa.int64()),
                    "n_shingles": size, "n_bytes": np.diff(offsets[a:b + 1]),
                    "digest": pa.array([hashlib.sha256(sets[i:j]).digest() for i, j in zip(first, first[1:])],
                                       pa.binary()),
                    "bands": pa.FixedSizeListArray.from_arrays(
                        pa.array(bands.ravel()), BANDS).cast(pa.list_(pa.int64())),
                    "signature": pa.array([x.tobytes() for x in signature], pa.binary())})

    return task


def _agreeing(percent: int):
    """The task that keeps pairs whose signatures agree about as often as similar sets do."""
    share = percent / 100

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (text_column(batch.column(x))[0] for x in ("signature", "head_signature"))
            agreeing = (one == other).reshape(batch.num_rows, -1)
            least = share - SIGNATURE_ERRORS * math.sqrt(share * (1 - share) / agreeing.shape[1])
            yield batch.select(["doc_id", "head", "n_bytes"]).filter(pa.array(agreeing.mean(axis=1) >= least))

    return task


def similar_links(texts: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Pairs (one of ``left``, one of ``right``) that join all similar sets among them.

    ``texts`` are sorted sets; the sizes of their intersections are counted by
    a matrix product.
    """
    size = np.array([len(x) for x in texts])
    ids, column = np.unique(np.concatenate(texts), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), size)
    common = np.bincount(column, minlength=len(ids)) > 1
    keep = common[column]
    column, owner = (np.cumsum(common) - 1)[column[keep]], owner[keep]
    both = np.zeros((len(left), len(right)), dtype=np.float32)
    row = np.full((2, len(texts)), -1)
    row[0, left], row[1, right] = np.arange(len(left)), np.arange(len(right))
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = 8192
    for at in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(column, (at, at + width)))
        sides = []
        for side, n in enumerate((len(left), len(right))):
            mine = row[side, owner[part]]
            table = np.zeros((n, width), dtype=np.float32)
            table[mine[mine >= 0], column[part][mine >= 0] - at] = 1
            sides.append(table)
        both += sides[0] @ sides[1].T
    union = size[left][:, None] + size[right][None, :] - both
    found = np.argwhere(100 * both >= percent * union)
    parent = list(range(len(texts)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    out = []
    for i, j in found.tolist():
        a, b = int(left[i]), int(right[j])
        x, y = root(a), root(b)
        if x != y:
            parent[x] = y
            out.append((a, b))
    return out


def _compare(percent: int):
    def task(key: tuple, table: pa.Table) -> pa.Table:
        data, offsets = text_column(table.column("text").combine_chunks())
        sets, first = shingles(data, offsets)
        texts = [sets[i:j] for i, j in zip(first[:-1], first[1:])]
        side, ids = table.column("side").to_numpy(), table.column("doc_id").to_numpy()
        left, right = np.flatnonzero(side & LEFT), np.flatnonzero(side & RIGHT)
        found = similar_links(texts, left, right, percent) if len(left) and len(right) else []
        return pa.table({"a": pa.array([int(ids[i]) for i, _ in found], pa.int64()),
                         "b": pa.array([int(ids[j]) for _, j in found], pa.int64())})

    return task


#: The sides of a comparison that a document is on.
LEFT, RIGHT = 1, 2


def _similar(docs: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join similar documents from the two sides of each meeting.

    ``meetings`` says who comes: meeting, doc_id and side.
    """
    return (docs.join(meetings, "doc_id").select("meeting", "doc_id", "text", "side")
            .groupBy("meeting").applyInArrow(_compare(percent), "a long, b long"))


def _n_blocks(n: str, n_bytes: str) -> Column:
    return F.greatest(F.ceil(F.expr(n) / BLOCK_TEXTS), F.ceil(F.expr(n_bytes) / BLOCK_BYTES))


def _links_to_heads(docs: DataFrame, sets: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """Similar pairs of a document and the first one in one of its bands (band, doc_id, head)."""
    pairs = (bands.where("doc_id > head").select("doc_id", "head").distinct()
             .join(sets.select("doc_id", "n_bytes", "signature"), "doc_id"))
    used = pairs.groupBy("head").agg(F.count("*").alias("n"))
    known = used.join(sets.select(F.col("doc_id").alias("head"), F.col("signature").alias("head_signature")), "head")
    n_pairs = used.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    pairs = (join_by_use(pairs, known, "head", n_pairs)
             .select("doc_id", "head", "n_bytes", "signature", "head_signature")
             .mapInArrow(_agreeing(percent), "doc_id long, head long, n_bytes long").distinct())
    path = scratch_path(docs.sparkSession, "candidate-pairs")
    pairs.write.parquet(path)
    pairs = docs.sparkSession.read.parquet(path)
    parts = pairs.groupBy("head").agg(F.count("*").alias("n"), _n_blocks("count(*)", "sum(n_bytes)").alias("parts"))
    meeting = F.struct("head", "part").alias("meeting")
    others = (join_by_use(pairs, parts, "head", n_pairs)
              .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
              .select(meeting, "doc_id", F.lit(RIGHT).alias("side")))
    first = (parts.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
             .select(meeting, F.col("head").alias("doc_id"), F.lit(LEFT).alias("side")))
    return _similar(docs, others.unionByName(first), percent)


def _links_between_groups(docs: DataFrame, sets: DataFrame, bands: DataFrame, groups: DataFrame,
                          percent: int) -> DataFrame:
    """Similar pairs that share a band but no group yet.

    Large groups have blocks of their own, which never meet each other; small
    ones share blocks.
    """
    grouped = (sets.groupBy("doc_id").agg(F.max("n_bytes").alias("n_bytes")).join(groups, F.col("doc_id") == F.col("id"), "left")
               .select("doc_id", "n_bytes", F.coalesce("component", "doc_id").alias("group")))
    members = bands.join(grouped, "doc_id")
    several = members.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b")
    path = scratch_path(docs.sparkSession, "mixed-bands")
    members.join(several.select("band"), "band").select("band", "doc_id", "n_bytes", "group").write.parquet(path)
    members = docs.sparkSession.read.parquet(path)
    sizes = members.groupBy("band", "group").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("n_bytes"),
                                                 _n_blocks("count(*)", "sum(n_bytes)").alias("n_blocks"))
    large = F.when(F.col("n_blocks") > 1, F.struct("group", "n_blocks"))
    small = lambda x: F.coalesce(F.sum(F.when(F.col("n_blocks") <= 1, F.col(x))), F.lit(0)).alias(x)
    mixed = (sizes.groupBy("band").agg(F.collect_list(large).alias("large"), small("n"), small("n_bytes"))
             .select("band", "large", _n_blocks("n", "n_bytes").alias("shared")))
    placed = (members.join(mixed, "band")
              .withColumn("own", F.expr("get(filter(large, x -> x.group = group), 0).n_blocks")))
    block = F.expr("""IF(own IS NULL, xxhash64(-1L, pmod(xxhash64(group), shared)),
                         xxhash64(group, pmod(xxhash64(doc_id), own)))""")
    others = F.expr("""concat(
        IF(shared > 0, transform(sequence(0, greatest(shared - 1, 0)), i -> xxhash64(-1L, i)),
           CAST(array() AS array<bigint>)),
        flatten(transform(filter(large, x -> own IS NULL OR x.group <> group),
                          x -> transform(sequence(0, x.n_blocks - 1), i -> xxhash64(x.group, i)))))""")
    meetings = (placed.withColumn("block", block).withColumn("other", F.explode(others))
                .select(F.struct("band", F.least("block", "other").alias("low"),
                                 F.greatest("block", "other").alias("high")).alias("meeting"), "doc_id",
                        F.when(F.col("block") == F.col("other"), LEFT | RIGHT)
                        .when(F.col("block") < F.col("other"), LEFT).otherwise(RIGHT).alias("side")))
    return _similar(docs, meetings, percent)


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents whose five-word shingle sets overlap by ``percent`` or more.

    Words are split at white space, A-Z lower-cased.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id that similar documents lead
    to) and kept (it is that document) for each row of ``docs``; other columns
    are ignored.  A text without words is similar to none.  Rows that share a
    doc_id belong together.  A row without doc_id has no component and is kept.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "shingle-sets")
    docs.select("doc_id", "text").mapInArrow(_summaries(rows_per_band(percent)), SETS).write.parquet(path)
    all_sets = spark.read.parquet(path)
    full = all_sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    n_sets = full.count()
    first = full.groupBy("digest").agg(F.min("doc_id").alias("head"), F.count("*").alias("n"))
    headed = join_by_use(full.select("doc_id", "digest"), first.where("n > 1"), "digest", n_sets)
    copies = headed.where("doc_id > head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))

    path = scratch_path(spark, "distinct-sets")
    (full.join(first.select(F.col("head").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
     .select("doc_id", "n_bytes", "bands", "signature").write.parquet(path))
    sets = spark.read.parquet(path)
    bands = sets.select("doc_id", F.explode("bands").alias("band"))
    heads = (bands.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"),
                                       F.count("*").alias("n")).where("head < last").drop("last"))
    path = scratch_path(spark, "shared-bands")
    (join_by_use(bands, heads, "band", BANDS * n_sets).select("band", "doc_id", "head").distinct()
     .write.parquet(path))
    bands = spark.read.parquet(path)
    # Texts that share a band are few, and used twice.  A merge join finds them at every size.
    path = scratch_path(spark, "candidate-texts")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .join(bands.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").write.parquet(path))
    texts = spark.read.parquet(path)
    path = scratch_path(spark, "similar-pairs")
    _links_to_heads(texts, sets, bands, percent).unionByName(copies).write.parquet(path)
    links = spark.read.parquet(path)
    groups = connected_components(links)
    more = _links_between_groups(texts, sets, bands, groups, percent).checkpoint()
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(more))
    component = F.coalesce("component", "doc_id")
    return (all_sets.join(groups, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their shingles."""
    return near_duplicates(read_table(spark, root, "documents"), percent=85)
