"""Basket queries over ``basket_lines``: parsed baskets, directed and
unordered co-occurrence counts, per-owner item sets and ranked pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import baskets as ops
from tally.operators import itemsets, rows
from tally.sources.tables import load


def baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.parse_baskets(load(spark, base_dir, "basket_lines"))


# Baskets parsed by SQL: trailing commas dropped, split at every comma.
_BASKETS_SQL = """
  SELECT line_id, f[1] AS basket_id, f[2:] AS items
  FROM (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM basket_lines)
"""

BASKET_RECORDS_SQL = f"SELECT line_id, basket_id, items FROM ({_BASKETS_SQL})"


def basket_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(line_id, basket_id, items)``: one parsed basket per line, repeats kept."""
    return baskets(spark, base_dir).select("line_id", "basket_id", "items")


# Directed pairs by self-joining item positions of the same line.
BASKET_PAIR_COUNTS_SQL = f"""
WITH b AS ({_BASKETS_SQL}),
p AS (SELECT line_id, unnest(items) AS item, generate_subscripts(items, 1) AS i FROM b)
SELECT x.item AS item_a, y.item AS item_b, count(*)::BIGINT AS freq
FROM p x JOIN p y ON x.line_id = y.line_id AND x.i <> y.i AND x.item <> y.item
GROUP BY 1, 2
"""


def basket_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(item_a, item_b, freq)``: directed co-occurrences, repeated items multiplying."""
    return ops.ordered_pair_counts(baskets(spark, base_dir), key="line_id")


TOP_PAIRS_SQL = f"""
SELECT item_a, item_b, freq,
       row_number() OVER (ORDER BY freq DESC, item_a || ',' || item_b DESC)::BIGINT AS pos
FROM ({BASKET_PAIR_COUNTS_SQL}) ORDER BY pos LIMIT 100
"""


def top_pairs(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent pairs; ties go to the larger ``item_a,item_b`` string."""
    order = [F.desc("freq"), F.desc(F.concat_ws(",", "item_a", "item_b"))]
    return rows.top_k(counts, order, k).select("item_a", "item_b", "freq", "pos")


def basket_top_pairs(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent directed basket pairs with their rank ``pos``."""
    return top_pairs(basket_pair_counts(spark, base_dir), k)


BASKET_DISTINCT_ITEMS_SQL = f"""
WITH b AS ({_BASKETS_SQL})
SELECT basket_id, list_sort(list_distinct(flatten(list(items)))) AS items,
       len(list_distinct(flatten(list(items))))::BIGINT AS n_items
FROM b GROUP BY basket_id
"""


def basket_distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(basket_id, items, n_items)``: each owner's distinct items over all its lines."""
    parsed = baskets(spark, base_dir)
    per_item = parsed.select(F.col("basket_id").alias("owner"), F.explode_outer("items").alias("item"))
    sets = ops.item_sets(per_item)
    return sets.select(F.col("owner").alias("basket_id"), "items", "n_items")


BASKET_UNORDERED_PAIR_COUNTS_SQL = f"""
WITH b AS ({_BASKETS_SQL}),
d AS (SELECT DISTINCT basket_id, unnest(items) AS item FROM b)
SELECT x.item AS item_a, y.item AS item_b, count(*)::BIGINT AS freq
FROM d x JOIN d y ON x.basket_id = y.basket_id AND x.item < y.item
GROUP BY 1, 2
"""


def basket_unordered_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(item_a, item_b, freq)``: owners holding both items, ``item_a < item_b``."""
    return ops.unordered_pair_counts(ops.basket_owner_items(baskets(spark, base_dir)))


def frequent_pairs(counts: DataFrame, min_count: int = 2) -> DataFrame:
    """Pairs with ``freq >= min_count``, numbered by freq descending, then items ascending."""
    kept = counts.filter(F.col("freq") >= min_count)
    ranked = rows.ranked(kept, [F.desc("freq"), F.asc("item_a"), F.asc("item_b")])
    return ranked.select("item_a", "item_b", "freq", "pos")


BASKET_FREQUENT_PAIRS_SQL = f"""
SELECT item_a, item_b, freq, row_number() OVER (ORDER BY freq DESC, item_a, item_b)::BIGINT AS pos
FROM ({BASKET_UNORDERED_PAIR_COUNTS_SQL}) WHERE freq >= 2
"""


def basket_frequent_pairs(spark: SparkSession, base_dir: str, min_count: int = 2) -> DataFrame:
    """Unordered basket pairs held by at least ``min_count`` owners, most supported first."""
    return frequent_pairs(basket_unordered_pair_counts(spark, base_dir), min_count)


def frequent_itemsets(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """``(itemset, n_items, freq, support)``: every set of items that a share of all owners hold together."""
    return itemset_rows(baskets(spark, base_dir), min_share)


def itemset_rows(parsed: DataFrame, min_share: float) -> DataFrame:
    """The frequent item sets of parsed baskets, items joined by commas; see ``frequent_itemsets``."""
    n_owners = parsed.select("basket_id").distinct().count()
    sets = itemsets.frequent_itemsets(ops.basket_owner_items(parsed), n_owners, min_share)
    return sets.select(
        F.array_join("items", ",").alias("itemset"), F.size("items").alias("n_items"), "freq", (F.col("freq") / F.lit(n_owners)).alias("support")
    )
