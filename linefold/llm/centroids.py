"""Clustering of embeddings around centroids, in whole numbers.

Vectors are stored in chunks.  A chunk splits its vectors into blocks of two
components and holds each block as a dictionary of its distinct subvectors and
one code per vector, without loss.  A round works out the distance of every
dictionary entry to the matching part of every centroid once; a vector's
distance to a centroid is then a sum of looked-up numbers.  All arithmetic is
exact, so results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linefold.session import scratch_path
from linefold.sources.tables import read_table

#: Components of a subvector.
BLOCK = 2
#: Vectors in a chunk.
CHUNK = 1 << 14
#: Largest component, as a whole number: squared distances of up to 4,096 components and
#: the sums of a trillion components stay exact in 64 bits.
LARGEST = 1 << 22


class Totals(NamedTuple):
    """What one assignment of all vectors adds up to, by cluster."""

    count: np.ndarray
    sums: np.ndarray
    inertia: np.ndarray


def encode(vectors: np.ndarray) -> dict[str, bytes]:
    """Whole-number vectors as codes and the dictionaries they point into."""
    n, blocks = len(vectors), vectors.shape[1] // BLOCK
    codes, entries, sizes = np.empty((blocks, n), np.uint16), [], []
    for b in range(blocks):
        part = vectors[:, b * BLOCK:(b + 1) * BLOCK]
        found, codes[b] = np.unique((part[:, 0] << 32) + part[:, 1], return_inverse=True)
        second = (found + (1 << 31)) % (1 << 32) - (1 << 31)
        entries.append(np.stack([(found - second) >> 32, second], axis=1).astype(np.int32))
        sizes.append(len(found))
    return {"codes": codes.tobytes(), "entries": np.concatenate(entries).tobytes(),
            "sizes": np.array(sizes, np.int32).tobytes()}


class Chunk:
    """An encoded chunk."""

    def __init__(self, codes: bytes, entries: bytes, sizes: bytes):
        self.ends = np.cumsum(np.frombuffer(sizes, np.int32))
        self.codes = np.frombuffer(codes, np.uint16).reshape(len(self.ends), -1)
        self.entries = np.frombuffer(entries, np.int32).reshape(-1, BLOCK).astype(np.int64)

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each block's first component, dictionary and codes."""
        start = 0
        for b, end in enumerate(self.ends):
            yield b * BLOCK, self.entries[start:end], self.codes[b]
            start = end

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector (the first of equals) and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for at, entries, codes in self.blocks():
            gaps = entries[:, None, :] - centroids[None, :, at:at + BLOCK]
            total += (gaps * gaps).sum(axis=2)[codes]
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(total)), cluster]

    def totals(self, centroids: np.ndarray) -> Totals:
        cluster, distance = self.nearest(centroids)
        k = len(centroids)
        sums = np.zeros(centroids.shape, np.int64)
        for at, entries, codes in self.blocks():
            uses = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries))
            sums[:, at:at + BLOCK] = uses.reshape(k, -1) @ entries
        inertia = np.zeros(k, np.int64)
        np.add.at(inertia, cluster, distance)
        return Totals(np.bincount(cluster, minlength=k), sums, inertia)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for row in batch.select(["codes", "entries", "sizes"]).to_pylist():
            yield Chunk(**row)


def _encode(dimensions: int, scale: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False)
                whole = np.floor(scale * flat).astype(np.int64).reshape(-1, dimensions)
                whole = np.pad(whole, ((0, 0), (0, -dimensions % BLOCK)))
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()),
                                                    part.column("id")),
                    **{name: pa.array([x], pa.binary()) for name, x in encode(whole).items()}})

    return task


def _add_up(centroids: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [chunk.totals(centroids) for chunk in _chunks(batches)]
        if found:
            count, sums, inertia = (sum(x) for x in zip(*found))
            yield pa.RecordBatch.from_pydict({
                "cluster": np.arange(len(centroids)), "n": count, "inertia": inertia,
                "sums": pa.array(sums.tolist(), pa.list_(pa.int64()))})

    return task


def _assign(centroids: np.ndarray):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, chunk in enumerate(_chunks([batch])):
                cluster, distance = chunk.nearest(centroids)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("ids").slice(i, 1).flatten(),
                    "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    return task


def add_up(chunks: DataFrame, centroids: np.ndarray) -> Totals:
    """Assign all vectors; only one row per cluster reaches the caller."""
    k, width = centroids.shape
    rows = (chunks.select("codes", "entries", "sizes")
            .mapInArrow(_add_up(centroids), "cluster long, n long, inertia long, sums array<long>")
            .groupBy("cluster")
            .agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"),
                 *(F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(width)))
            .orderBy("cluster").collect())
    table = np.array([tuple(row) for row in rows], np.int64).reshape(k, -1)
    return Totals(table[:, 1], table[:, 3:], table[:, 2])


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id",
                    vector_column: str = "embedding", k: int = 16, rounds: int = 3,
                    dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster vectors around ``k`` centroids by squared Euclidean distance.

    Components become whole numbers, floor(scale * x).  The first centroids are
    the vectors whose ids have the least hashes under ``seed``; each round
    replaces a centroid by the mean of its vectors, rounded down.

    Returns id_column, cluster, distance (squared, to the last centroids),
    cluster_inertia and inertia (distances added up by cluster and over all)
    and centroid_sha256 (of the centroid's components, joined by commas).
    Vectors that are null, have another number of components, or hold a null,
    a non-finite number or one beyond 4 million after scaling are left out;
    an empty table gives an empty result.  Repeated rows are vectors of their
    own.  With fewer than ``k`` vectors each is a centroid.  Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_column].dataType.simpleString()
    vector = F.col(vector_column).cast("array<double>")
    sound = lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST)  # NaN is greater than any number
    kept = (vectors.select(F.col(id_column).alias("id"), vector.alias("vector"))
            .where((F.size("vector") == dimensions) & F.forall("vector", sound)))
    first = (kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
                          .asc_nulls_last(), "vector").limit(k).collect())
    result = (f"{id_column} {id_type}, cluster int, distance long, cluster_inertia long, "
              "inertia long, centroid_sha256 string")
    if not first:
        return spark.createDataFrame([], result)
    centroids = np.floor(scale * np.array([row.vector for row in first])).astype(np.int64)
    centroids = np.pad(centroids, ((0, 0), (0, -dimensions % BLOCK)))

    path = scratch_path(spark, "vector-chunks")
    (kept.mapInArrow(_encode(dimensions, scale),
                     f"ids array<{id_type}>, codes binary, entries binary, sizes binary")
     .write.parquet(path))
    chunks = spark.read.parquet(path)
    for _ in range(rounds):
        found = add_up(chunks, centroids)
        means = found.sums // np.maximum(found.count, 1)[:, None]
        centroids = np.where(found.count[:, None] > 0, means, centroids)
    inertia = add_up(chunks, centroids).inertia.tolist()

    digests = [hashlib.sha256(",".join(map(str, x[:dimensions])).encode()).hexdigest()
               for x in centroids.tolist()]
    of_cluster = lambda values: F.array(*map(F.lit, values))[F.col("cluster")]
    return chunks.mapInArrow(_assign(centroids), f"id {id_type}, cluster int, distance long").select(
        F.col("id").alias(id_column), "cluster", "distance",
        of_cluster(inertia).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"),
        of_cluster(digests).alias("centroid_sha256"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings with their cluster and its figures."""
    return cluster_vectors(read_table(spark, root, "embeddings", "vec_id", "embedding"))
