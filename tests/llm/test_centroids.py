from __future__ import annotations

import hashlib
import math
import random

from tally.llm.centroids import cluster_vectors, embedding_clusters


def by_hand(vectors: dict, clusters: int, rounds: int, dimensions: int):
    """The same clustering with plain integers."""
    whole = {}
    for i, v in vectors.items():
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(256 * x) for x in v]
    order = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:clusters]]

    def place():
        return {
            i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in whole.items()
        }

    for _ in range(rounds):
        held = {}
        for i, (_, n) in place().items():
            held.setdefault(n, []).append(whole[i])
        for n, members in held.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return place(), centroids


def test_all_embeddings(spark, sf001):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    placed, centroids = by_hand(vectors, 40, 5, 64)
    rows = embedding_clusters(spark, sf001).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in rows} == placed
    total = sum(d for d, _ in placed.values())
    for r in rows:
        digest = hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.centroid_sha256 == digest and r.inertia == total
        assert r.cluster_inertia == sum(d for d, n in placed.values() if n == r.cluster)


def test_odd_vectors(spark):
    pick = random.Random(1)
    vectors = {i: [pick.uniform(-2, 2), pick.uniform(-2, 2)] for i in range(50)}
    vectors |= {50 + i: [1.0, 1.0] for i in range(100)}
    vectors |= {200: None, 201: [], 202: [1.0], 203: [1.0, None], 204: [math.nan, 0.0], 205: [math.inf, 0.0], 206: [0.0, -math.inf]}
    table = spark.createDataFrame([(k, v, "x") for k, v in vectors.items()], "distance long, vector array<double>, cluster string")
    found, centroids = cluster_vectors(table, "distance", "vector", clusters=6, dimensions=2)
    placed, expected = by_hand(vectors, 6, 5, 2)
    assert centroids == expected
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == placed

    few, centroids = cluster_vectors(table.filter("distance < 3"), "distance", "vector", clusters=6, dimensions=2)
    assert few.count() == 3 and len(centroids) == 3
    none, centroids = cluster_vectors(table.filter("false"), "distance", "vector", dimensions=2)
    assert none.collect() == [] and centroids == []

    repeated = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.25, 0.0])], "vec_id long, embedding array<float>")
    assert cluster_vectors(repeated, dimensions=2)[0].count() == 3
