"""Grouping vectors around centroids with Spark's own column expressions.

Components are turned into integers first, so every distance and every mean
is exact and no result depends on the order of the rows. The centroids of a
round are literal arrays inside one expression that picks the nearest; its
result is grouped by cluster and the components are summed column by column.
A round thus reads the vectors once and sends one partial row per task and
cluster to a shuffle, and the cluster table itself comes back as one row per
centroid.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import read_table, stored

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
#: Larger integer components would let a squared distance exceed 64 bits.
LARGEST = 1 << 26


def whole_vector(vector: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; null if the vector can't be used.

    A vector is usable if it has exactly ``dimensions`` components, all of
    them finite numbers of magnitude below ``LARGEST / scale``.
    """
    numbers = F.transform(vector, lambda x: x.cast("double") * scale)
    # NaN is larger than every number here, so one comparison finds it and both infinities.
    usable = (F.size(vector) == dimensions) & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x)))


def _dot(vector: Column, other: Column, start: int = 0) -> Column:
    products = F.zip_with(vector, other, lambda a, b: a * b)
    return F.aggregate(products, F.lit(start).cast("bigint"), lambda total, p: total + p)


def nearest(vector: Column, centroids: list[list[int]], longest: int) -> Column:
    """A struct ``(offset, cluster)`` for the centroid nearest to ``vector``.

    The squared distance is ``|v|^2 + offset`` with ``offset = |c|^2 - 2 v.c``,
    so the offset alone decides. Of equally near centroids the one with the
    smaller number is taken. No vector may be longer than ``longest``: that
    bounds every ``2 v.c``, so that the products with several centroids fit
    side by side into one 64-bit number, each in its own run of bits.
    """
    squares = [sum(n * n for n in c) for c in centroids]
    width = (2 * longest * (math.isqrt(max(squares)) + 1)).bit_length() + 1
    if width > 62:
        raise ValueError("the vectors are too long for 64-bit distances")
    lanes, half = 62 // width, 1 << (width - 1)
    # Half the range is added to each product, so that none is negative.
    start = sum(half << (width * i) for i in range(lanes))
    totals = []
    for first in range(0, len(centroids), lanes):
        group = centroids[first : first + lanes]
        packed = [sum(2 * n << (width * i) for i, n in enumerate(column)) for column in zip(*group)]
        totals.append(_dot(vector, F.expr(f"array({','.join(f'{n}L' for n in packed)})"), start))
    products = F.flatten(
        F.transform(
            F.array(*totals),
            lambda t: F.array(*[F.shiftright(t, width * i).bitwiseAND(F.lit((1 << width) - 1)) for i in range(lanes)]),
        )
    )
    known = F.expr(f"array({','.join(f'struct({half + q}L AS n, {i} AS cluster)' for i, q in enumerate(squares))})")
    offsets = F.zip_with(
        F.slice(products, 1, len(centroids)), known, lambda p, c: F.struct((c["n"] - p).alias("offset"), c["cluster"].alias("cluster"))
    )
    return F.array_min(offsets)


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest hashes, in that order."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    return [r.vector for r in vectors.orderBy(F.sha2(name, 256), "vector").limit(clusters).select("vector").collect()]


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = 2,
) -> tuple[DataFrame, list[list[int]]]:
    """Each usable vector's cluster, and the final centroids.

    Returns ``(vec_id, cluster, distance)`` and the centroids in the order of
    their numbers. Every round assigns all vectors and moves each centroid to
    the mean of its own, rounded down; a centroid without vectors stays. Null,
    ragged and non-finite vectors have no row (see ``whole_vector``). With
    fewer vectors than ``clusters``, each is a centroid at first; an empty
    table gives no rows and no centroids. Rows repeated under one id, or
    without an id, count each by itself.
    """
    whole = vectors.select(F.col(id_col).alias("vec_id"), whole_vector(F.col(vector_col), dimensions, scale).alias("vector"))
    whole = whole.filter(F.col("vector").isNotNull()).withColumn("square", _dot(F.col("vector"), F.col("vector")))
    whole = stored(whole, "whole-vectors")
    centroids = _first_centroids(whole, clusters, seed)
    if not centroids:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    longest = math.isqrt(whole.agg(F.max("square")).first()[0]) + 1
    for _ in range(rounds):
        placed = whole.select(nearest(F.col("vector"), centroids, longest)["cluster"].alias("cluster"), "vector")
        sums = [F.sum(F.get("vector", i)).alias(f"s{i}") for i in range(dimensions)]
        # One row per centroid reaches the driver.
        for cluster, count, *totals in placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
            centroids[cluster] = [total // count for total in totals]
    found = whole.select("vec_id", "square", nearest(F.col("vector"), centroids, longest).alias("nearest"))
    distance = F.col("square") + F.col("nearest.offset")
    placed = found.select("vec_id", F.col("nearest.cluster").alias("cluster"), distance.alias("distance"))
    return stored(placed, "vector-clusters"), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    placed, centroids = cluster_vectors(read_table(spark, base_dir, "embeddings"))
    spread = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(cluster, inertia, sum(spread.values()), digests[cluster]) for cluster, inertia in spread.items()]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    # One row per centroid.
    return placed.join(F.broadcast(spark.createDataFrame(rows, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
