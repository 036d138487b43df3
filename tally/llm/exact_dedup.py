"""Exact copies of texts, found by refining groups step by step.

Rows are grouped by the length of their text, then by a hash of its
beginning, and only rows still sharing both are compared by the digest of the
whole text. Texts are equal when they are identical after replacing each run
of ASCII white space by one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import read_table, stored, without

COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


#: A table of at most this many rows of two numbers is sent to every executor (16 MB).
BROADCAST_ROWS = 1_000_000


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256) -> DataFrame:
    """The groups of equal texts with more than one row: ``(text_sha256, keep_id, group_size)``.

    ``keep_id`` is the smallest id of the group, null if no row of it has an
    id. Only texts that share both their length and their beginning with
    another row are read to the end. The groups are stored, so a join with
    them can be split where one group holds many rows.
    """
    rows = docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("_text"))
    rows = rows.withColumns({"_length": F.length("_text"), "_start": F.xxhash64(F.substring("_text", 1, prefix_chars))})
    same_start = rows.groupBy("_length", "_start").agg(F.count(F.lit(1)).alias("_rows"))
    # One length with a single beginning needs no further look, nor does a beginning seen once.
    same_start = stored(same_start.filter("_rows > 1").select("_length", "_start"), "shared-beginnings")
    if same_start.count() <= BROADCAST_ROWS:
        same_start = F.broadcast(same_start)
    groups = (
        rows.join(same_start, ["_length", "_start"], "left_semi")
        .groupBy(F.sha2("_text", 256).alias("text_sha256"))
        .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )
    return stored(groups, "copy-groups")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id with the row that stands for its text.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per
    input row. A null text counts as empty. Rows repeated under one id count
    one by one in ``group_size`` and are kept or dropped together.
    """
    groups = copy_groups(docs, id_col, text_col)
    digests = docs.select(F.col(id_col).alias("doc_id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text equals that of a row with a smaller id.

    All columns stay as they are. Only the dropped rows' ids are matched
    against the table.
    """
    groups = copy_groups(docs, id_col, text_col)
    digests = docs.select(F.col(id_col).alias("_id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))
    dropped = digests.join(groups, "text_sha256").filter(~F.col("_id").eqNullSafe(F.col("keep_id"))).select("_id")
    return without(docs, stored(dropped.distinct(), "dropped-copies"), id_col)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the first document with the same text."""
    return exact_copies(read_table(spark, base_dir, "documents"))
