"""Connected components of an undirected graph given as an edge table.

The edges are rewritten by the alternating large-star and small-star steps
of Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014)
until they no longer change; each component then is a star around its
smallest node, reached in O(log^2 n) rounds even on long chains.

* Large star: every node links each strictly larger neighbour to the
  smallest node among itself and its neighbours.
* Small star: every node links itself and each smaller neighbour to the
  smallest of them.

Both steps are a grouped minimum (with a partial stage) and a join, so a
node with a huge number of neighbours is pre-aggregated map-side and split
by adaptive execution in the join. Every round's edges are written as
Parquet under the session's checkpoint folder and read back, so the lineage
stays one round deep and a lost executor only repeats that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.checkpoints import RoundFiles


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each undirected edge as the two directed rows ``(a, b)`` and ``(b, a)``, once."""
    flipped = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.unionByName(flipped).filter(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("_m"))
    linked = edges.filter(F.col("b") > F.col("a")).join(low, "a")
    return _both_ways(linked.select(F.col("b").alias("a"), F.least("a", "_m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Each undirected edge is handled once, at its larger end.
    smaller = edges.filter(F.col("b") < F.col("a"))
    low = smaller.groupBy("a").agg(F.min("b").alias("_m"))
    to_min = smaller.join(low, "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    self_to_min = low.select("a", F.col("_m").alias("b"))
    return _both_ways(to_min.unionByName(self_to_min))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component, n_members)`` for every node on at least one edge.

    ``component`` is the smallest node id of the node's component in the
    column's own ordering. The rounds end when the edges no longer change.
    """
    store = RoundFiles(edges.sparkSession, "component-edges")
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    current = store.save(_both_ways(pairs), "edges")
    while True:
        nxt = store.save(_small_star(_large_star(current)), "edges")
        changed = not nxt.exceptAll(current).isEmpty() or not current.exceptAll(nxt).isEmpty()
        store.drop(keep_last=1)
        current = nxt
        if not changed:
            break

    labels = current.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n_members"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "n_members")
