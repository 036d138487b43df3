"""Co-occurrence counting over baskets: directed pairs, per-owner item sets,
unordered pairs and their ranking.

Pair counts grow with the square of a basket's size, so no operator builds
an array of all pairs: pairs are emitted by exploding in two steps and are
counted by a partial-then-final aggregate. Per-owner item sets are never
collected to generate pairs; they are joined on the owner instead. A basket
or owner with more than ``PAIR_BLOCK`` items is cut into blocks and paired
block by block, so its quadratic number of pairs is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.checkpoints import RoundFiles


def parse_baskets(df: DataFrame, col: str = "line") -> DataFrame:
    """Adds ``basket_id`` and ``items`` parsed from ``owner,item,item,…`` lines.

    Trailing commas are removed, then the line is split at every comma.
    Nothing is trimmed or case-folded: an empty middle field is the item
    ``''`` and repeated items stay. An owner-only line has no items; an
    empty line gives owner ``''`` and no items.
    """
    fields = F.split(F.regexp_replace(F.col(col), r",+\z", ""), ",", -1)
    return df.withColumn("basket_id", F.get(fields, 0)).withColumn("items", F.slice(fields, 2, F.size(fields)))


# Items per block when a large group's pairs are spread over tasks: one task
# emits at most about PAIR_BLOCK * PAIR_BLOCK pairs of any group.
PAIR_BLOCK = 1024
# A task makes and counts about so many pairs of owners' items, whatever the input's size.
TASK_PAIRS = 1 << 20


def _block_pairs(
    tagged: DataFrame, group: list[str], left_cols: list[str], right_cols: list[str], tasks: int | None = None
) -> DataFrame:
    """Joins the rows of each group with themselves, one join key per pair of blocks.

    ``tagged`` carries ``_blk`` (the row's block) and ``_nb`` (blocks in its
    group). A row of block ``b`` meets every block ``>= b`` on the left side
    and every block ``<= b`` on the right, so each block pair ``(bi, bj)`` with
    ``bi <= bj`` is one key of the join and lands in its own task. A group of
    one block is a plain self-join on the group. ``tasks`` fixes the number of
    tasks that the keys are spread over.
    """
    keys = [*group, "_bi", "_bj"]
    left = tagged.select(
        *group, *left_cols, F.col("_blk").alias("_bi"), F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_bj")
    )
    right = tagged.select(
        *group, *right_cols, F.col("_blk").alias("_bj"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blk"))).alias("_bi")
    )
    if tasks:
        left, right = left.repartition(tasks, *keys), right.repartition(tasks, *keys)
    return left.join(right, keys)


def ordered_pair_counts(
    baskets: DataFrame, items: str = "items", key: str | None = None, block: int = PAIR_BLOCK
) -> DataFrame:
    """``(item_a, item_b, freq)``: directed co-occurrences over all baskets.

    Every ordered pair of positions whose items differ counts once, so a
    repeated item multiplies: ``[A, A, B]`` gives ``(A,B) = 2`` and
    ``(B,A) = 2``. The counts are symmetric, so only position pairs ``i < j``
    are emitted, keyed by the smaller item first; the mirrored row is added
    after aggregation. That halves the rows that reach the shuffle.

    A basket of at most ``block`` items makes its pairs in the task that
    reads it, by exploding twice. A larger basket is cut into blocks of
    positions and paired by a join with one key per block pair, so its
    quadratic number of pairs is spread over many tasks. ``key`` names a
    column that identifies a basket (a generated id is used otherwise).
    """
    sized = baskets.withColumn("_n", F.size(items))

    small = sized.filter(F.col("_n") <= block)
    first = small.select(F.posexplode(items).alias("_i", "_a"), F.col(items).alias("_items"))
    small_pairs = first.select(
        "_a", F.explode(F.slice("_items", F.col("_i") + 2, F.size("_items"))).alias("_b")
    ).filter(F.col("_a") != F.col("_b"))

    # The basket id is fixed in its own projection, before the explode, so
    # every position of a basket carries the same id.
    basket_key = F.col(key) if key else F.monotonically_increasing_id()
    large = sized.filter(F.col("_n") > block).withColumn("_g", basket_key)
    positions = large.select("_g", "_n", F.posexplode(items).alias("_i", "_item")).select(
        "_g",
        "_i",
        "_item",
        F.floor(F.col("_i") / block).cast("bigint").alias("_blk"),
        F.ceil(F.col("_n") / block).cast("bigint").alias("_nb"),
    )
    joined = _block_pairs(
        positions,
        ["_g"],
        [F.col("_i").alias("_il"), F.col("_item").alias("_a")],
        [F.col("_i").alias("_ir"), F.col("_item").alias("_b")],
    )
    large_pairs = joined.filter((F.col("_il") < F.col("_ir")) & (F.col("_a") != F.col("_b"))).select("_a", "_b")

    keyed = small_pairs.unionByName(large_pairs).select(
        F.least("_a", "_b").alias("_lo"), F.greatest("_a", "_b").alias("_hi")
    )
    counts = keyed.groupBy("_lo", "_hi").agg(F.count(F.lit(1)).alias("freq"))
    both = F.array(
        F.struct(F.col("_lo").alias("item_a"), F.col("_hi").alias("item_b")),
        F.struct(F.col("_hi").alias("item_a"), F.col("_lo").alias("item_b")),
    )
    return counts.select(F.explode(both).alias("_p"), "freq").select("_p.item_a", "_p.item_b", "freq")


def owner_items(df: DataFrame, owner: str, item: str) -> DataFrame:
    """Distinct ``(owner, item)`` rows; duplicates are removed map-side first."""
    return df.select(F.col(owner).alias("owner"), F.col(item).alias("item")).distinct()


def basket_owner_items(baskets: DataFrame) -> DataFrame:
    """Distinct ``(owner, item)`` rows of parsed baskets."""
    exploded = baskets.select(F.col("basket_id").alias("owner"), F.explode("items").alias("item"))
    return exploded.distinct()


def item_sets(pairs: DataFrame) -> DataFrame:
    """``(owner, items, n_items)``: each owner's distinct items, sorted ascending.

    ``pairs`` holds ``(owner, item)`` rows with a null item for owners without
    items; those owners get an empty list. ``collect_set`` deduplicates in
    its partial stage, so repeated rows never reach the shuffle.
    """
    grouped = pairs.groupBy("owner").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return grouped.withColumn("n_items", F.size("items").cast("bigint"))


def unordered_pair_counts(owner_item: DataFrame, block: int = PAIR_BLOCK, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """``(item_a, item_b, freq)``: owners whose item set holds both, ``item_a < item_b``.

    ``owner_item`` must be distinct ``(owner, item)`` rows. Pairs come from
    joining it with itself on the owner; an owner with more than ``block``
    items is cut into hash blocks of items and joined block pair by block
    pair, so the pairs of one very large owner are made by many tasks. The
    rows are stored once under the checkpoint folder, and the join gets as
    many tasks as there are ``task_pairs`` pairs to make.
    """
    spark = owner_item.sparkSession
    owner_item = RoundFiles(spark, "owner-items").save(owner_item, "rows")
    sizes = owner_item.groupBy("owner").agg(F.count(F.lit(1)).alias("_n"))
    made = sizes.agg(F.sum(F.col("_n").cast("double") * F.col("_n") / 2)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, int(made // task_pairs) + 1)
    # Only owners above one block need their size; the rest form one block.
    # The large owners are few unless skew is everywhere, so adaptive
    # execution can broadcast them after measuring the table.
    large = sizes.filter(F.col("_n") > block)
    n_blocks = F.coalesce(F.ceil(F.col("_n") / block), F.lit(1)).cast("bigint")
    tagged = owner_item.join(large, "owner", "left").select(
        "owner",
        "item",
        n_blocks.alias("_nb"),
        F.pmod(F.xxhash64("item"), n_blocks).alias("_blk"),
    )
    joined = _block_pairs(tagged, ["owner"], [F.col("item").alias("_l")], [F.col("item").alias("_r")], tasks)
    # Inside one block each pair appears in both orders; across blocks once.
    kept = joined.filter((F.col("_l") != F.col("_r")) & ((F.col("_bi") < F.col("_bj")) | (F.col("_l") < F.col("_r"))))
    pairs = kept.select(F.least("_l", "_r").alias("item_a"), F.greatest("_l", "_r").alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("freq"))
