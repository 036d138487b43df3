from __future__ import annotations

import zlib

from llm.rows import DOCS, documents
from pyspark.sql import functions as F
from tally.llm import sharding


def place(spark, docs, shards):
    slot_map = sharding.map_slots(sharding.slot_sizes(docs), shards)
    return slot_map, sharding.place_documents(docs, slot_map)


def test_sizes_are_near_equal_and_positions_have_no_gaps(spark):
    texts = [("é" * (i % 97)) if i % 11 else None for i in range(4000)]
    docs = documents(spark, texts)
    rows = place(spark, docs, 7)[1].collect()
    assert len(rows) == len(texts)
    loads, positions = [0] * 7, [[] for _ in range(7)]
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert r["size"] == len(data) + 16 and r.text_crc32 == zlib.crc32(data)
        loads[r.shard] += r["size"]
        positions[r.shard].append(r.slot)
    assert max(loads) - min(loads) <= max(r["size"] for r in rows)
    assert all(sorted(p) == list(range(len(p))) for p in positions)


def test_rebalancing_moves_few_slots_and_keeps_versions(spark, scratch):
    docs = documents(spark, ["x" * (i % 50) for i in range(3000)])
    sizes = sharding.slot_sizes(docs)
    first = sharding.map_slots(sizes, 10)
    grown = sharding.map_slots(sizes, 11, first)
    for table in (first, grown):
        sharding.save_map(table, f"{scratch}/map")
    assert {r.version for r in sharding.load_map(spark, f"{scratch}/map").collect()} == {2}
    old = {r.slot: r.shard for r in sharding.load_map(spark, f"{scratch}/map", 1).collect()}
    new = {r.slot: r.shard for r in grown.collect()}
    moved = [s for s in old if old[s] != new[s]]
    assert len(moved) < 0.2 * len(old)
    loads = {}
    for r in sizes.collect():
        loads[new[r.slot]] = loads.get(new[r.slot], 0) + r.n_bytes
    assert len(loads) == 11 and max(loads.values()) < 1.1 * min(loads.values())


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["a", "a"]).unionByName(documents(spark, ["a", "b"])).withColumn("doc_id", F.expr("nullif(doc_id, 1)"))
    rows = place(spark, docs, 2)[1].collect()
    assert len(rows) == 4 and len({(r.shard, r.slot) for r in rows}) == 4
    assert place(spark, spark.createDataFrame([], DOCS), 3)[1].count() == 0
