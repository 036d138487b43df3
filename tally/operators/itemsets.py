"""Frequent item sets of any size, found level by level.

A set can only be frequent if all its subsets are, so each level joins the
frequent sets of the one before and drops candidates with an infrequent
subset before any owner is looked at. Owners with the same frequent items are
counted once, with their number as a weight.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.sources.checkpoints import RoundFiles


def _grown(level: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of rows that agree in ``keys`` and ``head``, as one set with one more item."""
    other = level.select(*keys, "head", F.col("tail").alias("_next"))
    joined = level.join(other, [*keys, "head"]).filter(F.col("tail") < F.col("_next"))
    return joined.withColumn("head", F.concat("head", F.array("tail"))).withColumn("tail", F.col("_next")).drop("_next")


def _candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Sets ``(head, tail)`` of ``size`` items whose subsets of one item less are all in ``frequent``."""
    grown = _grown(frequent.select("head", "tail"), [])

    def without(i: int) -> Column:
        return F.concat(F.slice("head", 1, i), F.slice("head", i + 2, size)).alias("_subset")

    # The two subsets that a set was grown from are frequent already.
    subsets = grown.select("head", "tail", F.explode(F.array(*[without(i) for i in range(size - 2)])).alias("_subset"))
    known = frequent.select(F.col("head").alias("_subset"), "tail")
    held = subsets.join(known, ["_subset", "tail"], "left_semi").groupBy("head", "tail").agg(F.count(F.lit(1)).alias("_n"))
    return held.filter(F.col("_n") == size - 2).select("head", "tail")


def frequent_itemsets(owner_item: DataFrame, n_owners: int, min_share: float = 0.01) -> DataFrame:
    """``(items, freq)``: every set of items that at least ``min_share`` of the owners hold.

    ``owner_item`` has distinct ``(owner, item)`` rows; ``n_owners`` counts all
    owners, those without items included. The share is compared exactly and
    inclusively. ``items`` ascend. The search ends with the first level that
    has no frequent set.
    """
    least = max(1, ceil(Fraction(str(min_share)) * n_owners))
    store = RoundFiles(owner_item.sparkSession, "itemsets")
    single = owner_item.groupBy(F.col("item").alias("tail")).agg(F.count(F.lit(1)).alias("freq"))
    single = single.filter(F.col("freq") >= least).withColumn("head", F.array().cast("array<string>"))
    frequent = store.save(single.select("head", "tail", "freq"), "frequent")

    # An owner's frequent items are at most as many as there are frequent items at all.
    kept = owner_item.join(frequent.select(F.col("tail").alias("item")), "item", "left_semi")
    baskets = kept.groupBy("owner").agg(F.array_sort(F.collect_set("item")).alias("items"))
    baskets = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("weight"))
    baskets = store.save(baskets.withColumn("basket", F.monotonically_increasing_id()), "baskets")
    held = baskets.select("basket", "weight", F.array().cast("array<string>").alias("head"), F.explode("items").alias("tail"))

    found, size = [frequent], 1
    while not frequent.isEmpty():
        size += 1
        grown = _grown(held, ["basket", "weight"])
        if size > 2:
            grown = grown.join(_candidates(frequent, size), ["head", "tail"], "left_semi")
        grown = store.save(grown.select("basket", "weight", "head", "tail"), "held")
        counts = grown.groupBy("head", "tail").agg(F.sum("weight").alias("freq")).filter(F.col("freq") >= least)
        frequent = store.save(counts, "frequent")
        held = grown.join(frequent.select("head", "tail"), ["head", "tail"], "left_semi")
        found.append(frequent)
    every = found[0]
    for level in found[1:]:
        every = every.unionByName(level)
    return every.select(F.concat("head", F.array("tail")).alias("items"), "freq")
