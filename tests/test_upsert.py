"""The table of latest ratings: merges in any order, and untouched buckets left alone."""

from __future__ import annotations

import glob
import os
import random

from tally.jobs.upsert import LatestTable, merge_batch, read_latest_table

REVIEWS = "review_id long, user_id string, product_id string, score string"


def test_batches_in_any_order_with_replays(spark, scratch):
    pick = random.Random(2)
    rows = [(i, f"u{pick.randint(1, 9)}", f"p{pick.randint(1, 9)}", pick.choice(["1", "5", "4.5", "NaN", None, " 3"])) for i in range(300)]
    expected = {}
    for i, user, product, score in rows:
        if score in ("1", "5", "4.5"):
            expected[user, product] = (i, float(score))
    batches = [rows[i : i + 60] for i in range(0, 300, 60)]
    pick.shuffle(batches)
    for batch in [*batches, batches[0], batches[2]]:
        merged = merge_batch(spark, f"{scratch}/t", spark.createDataFrame(batch, REVIEWS))
    for table in (merged, read_latest_table(spark, f"{scratch}/t")):
        assert {(r.user_id, r.product_id): (r.review_id, r.score) for r in table.collect()} == expected


def test_a_small_batch_touches_one_bucket(spark, scratch):
    many = spark.createDataFrame([(i, f"u{i}", "p", "4") for i in range(2000)], REVIEWS)
    merge_batch(spark, f"{scratch}/t", many)
    before = LatestTable(spark, f"{scratch}/t").index()
    merge_batch(spark, f"{scratch}/t", spark.createDataFrame([(9999, "u7", "p", "1")], REVIEWS))
    table = LatestTable(spark, f"{scratch}/t")
    after = table.index()
    changed = [b for b, version in after["held"].items() if before["held"][b] != version]
    assert len(changed) == 1
    # Only that bucket was written, and reading it opens no file of another one.
    assert [os.path.basename(p) for p in glob.glob(f"{scratch}/t/version=1/bucket=*")] == [f"bucket={changed[0]}"]
    files = table.read(after, [int(changed[0])]).inputFiles()
    assert files and all(f"version=1/bucket={changed[0]}/" in f for f in files)
    assert read_latest_table(spark, f"{scratch}/t").count() == 2000


def test_an_unfinished_merge_changes_nothing(spark, scratch):
    batch = spark.createDataFrame([(1, "u", "p", "4")], REVIEWS)
    merge_batch(spark, f"{scratch}/t", batch)
    # A merge that died before its index was written.
    batch.selectExpr("user_id", "product_id", "99L AS review_id", "1D AS score", "0 AS bucket").write.partitionBy("bucket").parquet(
        f"{scratch}/t/version=1"
    )
    assert read_latest_table(spark, f"{scratch}/t").first().review_id == 1
    merge_batch(spark, f"{scratch}/t", spark.createDataFrame([(2, "u", "p", "5"), (3, "u", "p", "x")], REVIEWS))
    assert [r.review_id for r in read_latest_table(spark, f"{scratch}/t").collect()] == [2]
    merge_batch(spark, f"{scratch}/t", spark.createDataFrame([(9, "v", "p", None)], REVIEWS))
    assert read_latest_table(spark, f"{scratch}/t").count() == 1
