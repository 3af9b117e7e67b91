"""Clustering in whole numbers against a plain version."""

import hashlib
import math
import random
from collections import Counter

import pytest

from linefold.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds, dimensions):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda x: (hashlib.sha256(f"1:{x[0]}".encode()).hexdigest(), x[1]))
    means = [v for _, v in order[:k]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((gap(v, c), n) for n, c in enumerate(means))
    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), n in zip(kept, of) if n == m] for m in range(len(means))]
        means = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, means)]
    last = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = Counter()
    for _, n, d in last:
        inertia[n] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in means]
    return Counter((i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, n, d in last)


@pytest.mark.parametrize("dimensions", [6, 7])
def test_clusters_equal_a_plain_version(spark, dimensions, monkeypatch):
    rng = random.Random(3)
    vector = lambda: [rng.gauss(rng.choice([-2, 0, 1]), 0.3) for _ in range(dimensions)]
    rows = [(i, [float(f"{x:.3f}") for x in vector()], "x") for i in range(300)]
    rows += [rows[5], rows[5], (7, rows[8][1], "x"), (400, None, "x"), (401, [1.0], "x"), (402, [], "x"),
             (403, [math.nan] * dimensions, "x"), (404, [math.inf] * dimensions, "x"),
             (405, [None] * dimensions, "x"), (406, [-0.0] * dimensions, "x")]
    monkeypatch.setattr(centroids, "CHUNK", 37)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    exact = [(r.vec_id, r.embedding, "") for r in vectors.collect()]  # as stored in 32 bits
    got = centroids.cluster_vectors(vectors, k=5, dimensions=dimensions).collect()
    assert Counter(map(tuple, got)) == plain_clusters(exact, 5, 3, dimensions)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [3.0, 4.0], "")], SCHEMA)
    assert {r.distance for r in centroids.cluster_vectors(two, dimensions=2).collect()} == {0}
    assert centroids.cluster_vectors(two.limit(0), dimensions=2).count() == 0
    assert centroids.cluster_vectors(two).count() == 0  # none has 64 components
