"""Recommendations from products that the same users reviewed.

Two products are alike if many of their reviewers are shared. Only a
product's nearest neighbours take part in the scoring join, so it makes at
most ``neighbours`` rows for each rating, whatever the number of products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.baskets import unordered_pair_counts


def _best(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group, with their rank ``pos``; each task drops its own surplus first."""
    return df.withColumn("pos", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(F.col("pos") <= k)


def item_neighbours(owner_item: DataFrame, neighbours: int = 10, min_common: int = 2) -> DataFrame:
    """``(item, neighbour, likeness)``: the items most like each item.

    Likeness is the number of common owners over the root of the product of
    both items' owners, rounded half up to six decimals and kept as an exact
    decimal. Items with fewer than ``min_common`` common owners are not alike;
    ties go to the smaller id.
    """
    owners = owner_item.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = unordered_pair_counts(owner_item).filter(F.col("freq") >= min_common)
    sized = pairs.join(owners.toDF("item_a", "_na"), "item_a").join(owners.toDF("item_b", "_nb"), "item_b")
    likeness = F.round(F.col("freq") / F.sqrt(F.col("_na").cast("double") * F.col("_nb")), 6).cast("decimal(7,6)")
    ways = F.array(
        F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("neighbour")),
        F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("neighbour")),
    )
    both = sized.select(likeness.alias("likeness"), F.explode(ways).alias("_w")).select("_w.item", "_w.neighbour", "likeness")
    return _best(both, "item", [F.desc("likeness"), F.asc("neighbour")], neighbours).drop("pos")


def recommend(owner_item: DataFrame, k: int = 10, neighbours: int = 10, min_common: int = 2) -> DataFrame:
    """``(owner, item, score, pos)``: the ``k`` best items that each owner doesn't have yet.

    An item's score is the sum of its likeness to those of the owner's items
    that have it as a neighbour; ties go to the smaller id. Owners without
    candidates have no rows.
    """
    near = item_neighbours(owner_item, neighbours, min_common)
    scored = owner_item.join(near, "item").groupBy("owner", "neighbour").agg(F.sum("likeness").alias("score"))
    fresh = scored.withColumnRenamed("neighbour", "item").join(owner_item, ["owner", "item"], "left_anti")
    best = _best(fresh, "owner", [F.desc("score"), F.asc("item")], k)
    return best.select("owner", "item", F.col("score").cast("double").alias("score"), "pos")
