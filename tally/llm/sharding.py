"""Placing documents into shards of nearly equal size through fixed virtual slots.

Every document belongs to one of a fixed number of slots by the hash of its
id, for ever. A small versioned table maps slots to shards. Balancing the
shards again, or changing their number, edits that table and moves whole
slots; documents never change their slot.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.texts import read_table, stored

#: Slots are many enough that one slot is a small part of a shard.
SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16

MAP_SCHEMA = "version int, slot int, shard int, first_row bigint"


def slot_of(id_col: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a document id; null has a slot too."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int")


def record_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus the record's fixed part."""
    return (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + F.lit(RECORD_BYTES)).cast("bigint")


def slot_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``(slot, n_rows, n_bytes)`` of every slot that holds documents."""
    return docs.groupBy(slot_of(id_col, slots).alias("slot")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(record_bytes(text_col)).alias("n_bytes")
    )


def map_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.001) -> DataFrame:
    """A new version of the slot map for ``shards`` shards of nearly equal bytes.

    The table has a row per slot: the shard, and ``first_row``, the position
    within the shard where the slot's rows begin. Without ``current``, slots
    go by falling size to the shard that is smallest so far. With it, slots
    stay where they are, except those of removed shards and those that must
    leave a shard more than ``slack`` above the mean size. Slots are bounded
    in number, so the map is made on the driver.
    """
    spark = sizes.sparkSession
    rows = {r.slot: (r.n_bytes, r.n_rows) for r in sizes.collect()}
    place: dict[int, int] = {}
    version = 1
    if current is not None:
        old = current.collect()
        version = max((r.version for r in old), default=0) + 1
        place = {r.slot: r.shard for r in old if r.slot in rows and r.shard < shards}
    load = [0] * shards
    for slot, shard in place.items():
        load[shard] += rows[slot][0]
    mean = sum(size for size, _ in rows.values()) / shards
    # Large slots leave first, as long as their shard stays at the mean: so few move.
    for slot in sorted(place, key=lambda s: (-rows[s][0], s)):
        if load[place[slot]] - rows[slot][0] >= mean:
            load[place.pop(slot)] -= rows[slot][0]
    for slot in sorted(place, key=lambda s: (rows[s][0], s)):
        if load[place[slot]] > mean * (1 + slack):
            load[place.pop(slot)] -= rows[slot][0]
    smallest = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(smallest)
    for slot in sorted(rows.keys() - place.keys(), key=lambda s: (-rows[s][0], s)):
        size, shard = heapq.heappop(smallest)
        place[slot] = shard
        heapq.heappush(smallest, (size + rows[slot][0], shard))
    filled = [0] * shards
    table = []
    for slot in sorted(place):
        shard = place[slot]
        table.append((version, slot, shard, filled[shard]))
        filled[shard] += rows[slot][1]
    return spark.createDataFrame(table, MAP_SCHEMA)


def save_map(slot_map: DataFrame, path: str) -> None:
    """Adds a version of the slot map to the table at ``path``; earlier versions stay."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The newest slot map stored at ``path``, or the one of ``version``."""
    table = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return table.filter(F.col("version") == version)


def place_documents(
    docs: DataFrame, slot_map: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS
) -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, shard, slot)`` for every row.

    ``slot`` is the row's position within its shard, without gaps from 0.
    Rows are numbered within their virtual slot by id and text, so no task
    sees a whole shard. Rows repeated under one id get positions of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        record_bytes(text_col).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(id_col, slots).alias("virtual_slot"),
    )
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = rows.withColumn("_row", F.row_number().over(order) - 1)
    # The map has one row per slot, a fixed number.
    places = F.broadcast(slot_map.select(F.col("slot").alias("virtual_slot"), "shard", "first_row"))
    return numbered.join(places, "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first_row") + F.col("_row")).alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    docs = read_table(spark, base_dir, "documents")
    slot_map = map_slots(slot_sizes(docs), shards)
    return place_documents(docs, stored(slot_map, "slot-map")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
