"""Merging batches of reviews into a table of latest ratings.

Rows lie in hash buckets of their user and product. A merge reads, merges and
writes only the buckets that the batch touches, as a new version; the small
index of that version names for every bucket the version that holds its newest
rows. The index is written last, so a merge that dies half-way leaves the
table as it was, and readers see whole versions only. The merge itself is
order-free and idempotent: a replayed or re-ordered batch gives the same table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.ratings import merge_latest, valid_reviews

LATEST_SCHEMA = "user_id string, product_id string, review_id bigint, score double"
#: Buckets of a new table. A very large table needs more, so that one bucket is a task's work.
BUCKETS = 16

_INDEX = "_index.json"


class LatestTable:
    """The table in the folder ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark, self.dir = spark, table_dir.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        root = self._path(self.dir)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in self._fs.listStatus(root)] if self._fs.exists(root) else []
        #: All version numbers, those of unfinished merges too, which are never written over.
        self.versions = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def index(self) -> dict:
        """``buckets``, their number, and ``held``, the version that holds each bucket."""
        for version in reversed(self.versions):
            path = self._path(f"{self.dir}/version={version}/{_INDEX}")
            if self._fs.exists(path):
                stream = self._fs.open(path)
                try:
                    return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                finally:
                    stream.close()
        return {"buckets": BUCKETS, "held": {}}

    def read(self, index: dict, buckets: list[int] | None = None) -> DataFrame:
        """The rows of ``buckets``, or of all of them; other buckets' files are not opened."""
        held = {int(b): v for b, v in index["held"].items() if buckets is None or int(b) in buckets}
        if not held:
            return self.spark.createDataFrame([], LATEST_SCHEMA)
        return self.spark.read.schema(LATEST_SCHEMA).parquet(*[f"{self.dir}/version={v}/bucket={b}" for b, v in sorted(held.items())])

    def write(self, rows: DataFrame, index: dict, buckets: list[int]) -> dict:
        """Writes ``rows``, all those of ``buckets``, as the next version; returns its index."""
        version = self.versions[-1] + 1 if self.versions else 0
        path = f"{self.dir}/version={version}"
        # Large buckets are split over tasks, small ones share one.
        placed = rows.withColumn("bucket", _bucket(index["buckets"])).hint("rebalance", "bucket")
        placed.write.mode("errorifexists").partitionBy("bucket").parquet(path)
        index = index | {"held": index["held"] | {str(b): version for b in buckets}}
        stream = self._fs.create(self._path(f"{path}/{_INDEX}"), False)
        try:
            stream.writeBytes(json.dumps(index))
        finally:
            stream.close()
        return index


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("user_id", "product_id"), F.lit(buckets)).cast("int")


def read_latest_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest whole version of the table, or an empty table."""
    table = LatestTable(spark, table_dir)
    return table.read(table.index())


def merge_batch(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merges raw reviews into the table and returns its new state.

    A valid review inserts its (user, product) or replaces the stored row
    when its ``review_id`` is higher; invalid reviews are ignored.
    """
    table = LatestTable(spark, table_dir)
    index = table.index()
    # At most as many values as there are buckets.
    touched = valid_reviews(batch).select(_bucket(index["buckets"]).alias("b")).distinct().collect()
    buckets = [r.b for r in touched]
    if buckets:
        index = table.write(merge_latest(table.read(index, buckets), batch), index, buckets)
    return table.read(index)
