"""Hashed byte n-grams and their counts over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed to.
BUCKETS = 1 << 16


def buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the ``size`` bytes (at most four) that start at each position."""
    n = max(0, len(data) - size + 1)
    grams = np.zeros(n, dtype=np.uint32)
    for i in range(size):
        grams = (grams << np.uint32(8)) | data[i:i + n]
    grams *= np.uint32(0x9E3779B1)
    return (grams >> np.uint32(16)).astype(np.int64)


def count_by_class(docs: DataFrame, key: str, found: Callable) -> dict[str, np.ndarray]:
    """How often each bucket occurs in the texts of each class.

    ``docs`` has text and ``key``, the class.  ``found(batch)`` yields pairs of
    a class and the buckets of some of its text.  Tasks add up what they read;
    the driver gets at most one number for each class and bucket.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, seen in found(batch):
                if name not in sums:
                    sums[name] = np.zeros(BUCKETS, dtype=np.int64)
                sums[name] += np.bincount(seen, minlength=BUCKETS)
        for name, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"name": pa.array([name] * len(used), pa.string()), "bucket": used,
                 "n": counts[used]})

    rows = (docs.select("text", key).mapInArrow(task, "name string, bucket long, n long")
            .groupBy("name", "bucket").agg(F.sum("n").alias("n")).toPandas())
    out = {}
    for name, part in rows.groupby("name"):
        out[name] = np.zeros(BUCKETS)
        out[name][part["bucket"]] = part["n"]
    return out
