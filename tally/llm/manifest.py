"""A Merkle tree over a dataset: one root digest, and a proof for every row.

Rows become leaves, ordered by id within their group. While a group has more
than one node, each run of three consecutive nodes becomes their common
digest; the group roots, in order of the group, are reduced to the root of the
dataset in the same way. A proof lists the other members of a row's run at
every level, so one row can be checked against the root without the others.

A level is a window over rows in order. The node of a run stays in the row of
its first child, so siblings are at fixed lags and leads, masked by the row's
place in the run. Windows cover blocks of 3^7 nodes, which no run crosses:
seven levels need one shuffle, and a group of any size is spread over many
tasks. The next seven levels work on one node per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.texts import stored
from tally.operators.rows import ranked

#: Nodes that are hashed together.
RUN = 3
#: Levels that one block of nodes covers.
LEVELS = 7
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts joined."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of one row's values: ``-`` for null, else the byte count, a colon and the value as text."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[field(v) for v in values])


def _blocks(nodes: DataFrame) -> DataFrame:
    """Digests up to ``LEVELS`` levels of the tree over ``(group, place, n, hash)``.

    ``place`` counts a group's nodes from 0 and ``n`` is their number. Adds
    ``block``; ``path``, the siblings at each level, as structs of those to the
    left and to the right; and ``top``, the block's digest, in its first row.
    """
    rows = nodes.withColumns({"block": F.floor(F.col("place") / RUN**LEVELS), "top": F.col("hash"), "path": F.array().cast(_PATH)})
    order = Window.partitionBy("group", "block").orderBy("place")
    for level in range(LEVELS):
        step = RUN**level
        # The last run of a level may be short; a level of one node is the group's root.
        going = F.col("n") > step
        slot = F.floor(F.col("place") / step) % RUN
        shifted = {f"_before{i}": F.lag("top", i * step).over(order) for i in range(1, RUN)}
        shifted |= {f"_after{i}": F.lead("top", i * step).over(order) for i in range(1, RUN)}
        rows = rows.withColumns(shifted)
        left = F.concat(*[F.when(slot >= i, F.col(f"_before{i}")).otherwise("") for i in reversed(range(1, RUN))])
        right = F.concat(*[F.when(slot + i < RUN, F.coalesce(F.col(f"_after{i}"), F.lit(""))).otherwise("") for i in range(1, RUN)])
        siblings = F.struct(left.alias("left"), right.alias("right"))
        is_node = F.col("place") % step == 0
        rows = rows.withColumn("_siblings", F.when(going & is_node, siblings)).drop(*shifted)
        # All rows below a node lie between it and the next one.
        nearest = F.last("_siblings", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumn("path", F.when(going, F.concat("path", F.array(nearest))).otherwise(F.col("path")))
        parent = F.when(F.col("place") % (step * RUN) == 0, digest("top", "_siblings.right"))
        rows = rows.withColumn("top", F.when(going, parent).otherwise(F.col("top"))).drop("_siblings")
    return rows


_PATH = "array<struct<left:string,right:string>>"


def _climb(nodes: DataFrame) -> DataFrame:
    """Adds ``path``, every node's siblings up to its group's root, and that ``root``.

    ``nodes`` has the columns that ``_blocks`` needs; others stay.
    """
    levels = []
    while True:
        rows = stored(_blocks(nodes), "tree-levels")
        levels.append(rows)
        tops = rows.filter(F.col("place") % RUN**LEVELS == 0)
        if tops.filter(F.col("n") > RUN**LEVELS).isEmpty():
            break
        size = F.ceil(F.col("n") / RUN**LEVELS)
        nodes = tops.select("group", F.col("block").alias("place"), size.alias("n"), F.col("top").alias("hash"))
    # The only block left of a group holds its root; from there the paths are joined downwards.
    above = tops.select("group", "block", F.array().cast(_PATH).alias("_above"), F.col("top").alias("root"))
    for rows in reversed(levels):
        full = rows.join(above, ["group", "block"]).withColumn("path", F.concat("path", "_above")).drop("_above")
        above = full.select("group", F.col("place").alias("block"), F.col("path").alias("_above"), "root")
    return full


def _placed(leaves: DataFrame) -> DataFrame:
    """Replaces ``group`` by its number; adds ``place``, a row's position in it, and its size ``n``."""
    numbered = ranked(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("doc_id"), F.asc("hash")])
    groups = numbered.groupBy("group").agg(F.min("pos").alias("_first"), F.count(F.lit(1)).alias("n"))
    groups = ranked(groups, [F.asc_nulls_first("group")]).select(F.col("group").alias("_name"), "_first", "n", (F.col("pos") - 1).alias("_number"))
    placed = numbered.join(groups, F.col("group").eqNullSafe(F.col("_name")))
    return placed.withColumns({"place": F.col("pos") - F.col("_first"), "group": F.col("_number")}).drop("_name", "_first", "_number", "pos")


def build_manifest(rows: DataFrame, leaf: Column, group: str = "source", id_col: str = "doc_id", keep: Column | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, path, kept)`` for every row; ``kept`` is the value of ``keep``.

    ``path`` holds the digests beside the row's own at each level up to the
    root, those to the left and those to the right. Groups are ordered by
    their UTF-8 bytes, null first; it is a group like any other. Within a
    group rows are ordered by id, null first, and rows with one id by their
    leaf, so the root doesn't depend on how the rows are stored. An empty
    table has no root and gives no rows.
    """
    kept = F.lit(None).cast("string") if keep is None else keep
    leaves = rows.select(F.col(group).alias("group"), F.col(id_col).alias("doc_id"), leaf.alias("hash"), kept.alias("kept"))
    within = _climb(_placed(stored(leaves, "leaves"))).drop("n", "top", "block")
    subroots = within.filter("place = 0").select(F.lit(0).alias("group"), F.col("group").alias("place"), F.col("root").alias("hash"))
    subroots = stored(subroots, "subroots")
    whole = _climb(subroots.withColumn("n", F.lit(subroots.count())))
    whole = whole.select(F.col("place").alias("group"), F.col("path").alias("_above"), F.col("root").alias("_root"))
    path = F.concat("path", "_above").alias("path")
    return within.join(whole, "group").select(
        "doc_id", F.col("hash").alias("leaf"), F.col("root").alias("subroot"), F.col("_root").alias("root"), path, "kept"
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def verify_copies(docs: DataFrame, received: str) -> DataFrame:
    """Checks the text of every document as received in a copy against the manifest of the originals.

    ``docs`` has the columns of documents and, in ``received``, the text that
    arrived. Returns the manifest with ``proof_sha256``, the root
    ``folded_root`` that follows from the received text, and ``verified``:
    whether it is the dataset's root.
    """
    own = [F.col(c) for c in COLUMNS]
    leaf, other = leaf_digest(*own), leaf_digest(*own[:-1], F.col(received))
    changed = ~F.col("text").eqNullSafe(F.col(received))
    manifest = build_manifest(docs, leaf, keep=F.when(changed, other))
    folded = manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("path")).alias("proof_sha256"),
        fold(F.coalesce("kept", "leaf"), F.col("path")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
