"""Review jobs over the ten-column review CSV: ingestion with quarantine,
bias-free product ratings, per-user product lists and co-review pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.jobs.common import JobResult, log, records_result
from tally.operators import baskets as pairs_ops
from tally.operators import ratings, rows
from tally.plans.baskets import frequent_pairs
from tally.plans.reviews import recommendation_rows
from tally.sinks.text import key_value_line, write_item_lists, write_key_values, write_ordered
from tally.sources.checkpoints import RoundFiles
from tally.sources.reviews import read_reviews_csv
from tally.sources.text import read_lines, read_pair_frequencies


def _parsed_once(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The reviews of a CSV file, stored: a file whose fields hold line breaks can't be split, so it is parsed once."""
    reviews = read_reviews_csv(spark, path)
    return RoundFiles(spark, "reviews").save(reviews.select(*columns) if columns else reviews, "parsed")


def review_ingest_job(spark: SparkSession, input_path: str, valid_path: str, quarantine_path: str) -> JobResult:
    """Splits raw reviews into typed valid rows and a quarantine of the rest.

    Valid rows (numeric score) are written as a Parquet table of
    ``(review_id, product_id, user_id, score, review_time)``; invalid rows go
    unchanged to a second Parquet table. Both counts are reported.
    """
    raw = _parsed_once(spark, input_path)
    cols = ["review_id", "product_id", "user_id", "score", "review_time"]
    ratings.valid_reviews(raw).select(*cols).write.mode("errorifexists").parquet(valid_path)
    ratings.invalid_reviews(raw).write.mode("errorifexists").parquet(quarantine_path)
    valid = spark.read.parquet(valid_path)
    quarantined = spark.read.parquet(quarantine_path)
    counts = valid.select(F.lit(1).alias("v")).unionByName(quarantined.select(F.lit(0).alias("v"))).agg(
        F.count_if(F.col("v") == 1).alias("valid"), F.count_if(F.col("v") == 0).alias("quarantined")
    ).first()
    result = JobResult(
        outputs={"valid": valid, "quarantined": quarantined},
        counters={"valid": counts.valid, "quarantined": counts.quarantined},
    )
    return result.report("review_ingest")


def normalized_ratings_job(spark: SparkSession, input_path: str, centered_path: str, means_path: str) -> JobResult:
    """Averages each product's ratings after removing each reviewer's bias.

    Writes the centred ratings as ``product<TAB>centred`` lines (one per
    user and product) and the product means as ``product<TAB>mean`` lines.
    Rows without a numeric score are rejected before anything is computed.
    """
    valid = ratings.valid_reviews(_parsed_once(spark, input_path, "review_id", "product_id", "user_id", "score"))
    write_key_values(ratings.centered_ratings(valid), centered_path, ["product_id"], "centered")
    stored = _read_product_values(spark, centered_path, "centered")
    write_key_values(ratings.product_mean_rating(stored), means_path, ["product_id"], "mean_rating")
    means = _read_product_values(spark, means_path, "mean_rating")
    return JobResult(outputs={"centered": stored, "means": means})


def item_lists_job(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Writes each reviewer's distinct products as ``user<TAB>product,product,…`` lines."""
    reviews = read_reviews_csv(spark, input_path)
    sets = pairs_ops.item_sets(pairs_ops.owner_items(reviews, "user_id", "product_id"))
    write_item_lists(sets.withColumnRenamed("owner", "user_id"), output_path)
    lines = read_lines(spark, output_path)
    return JobResult(outputs={"lines": lines.select(F.split("line", "\t", 2).getItem(0).alias("user_id"), "line")})


def co_review_job(spark: SparkSession, input_path: str, output_dir: str, min_count: int = 2) -> JobResult:
    """Finds product pairs reviewed by at least ``min_count`` common users, most shared first.

    Under ``output_dir`` it writes ``products`` (``user<TAB>product,…``),
    ``pairs`` (every pair with its count, ``a,b<TAB>freq``) and ``frequent``
    (kept pairs in rank order, one file). It reports the number of distinct
    pairs and logs a ten-pair preview. The score is never read.
    """
    base = output_dir.rstrip("/")
    reviews = _parsed_once(spark, input_path, "user_id", "product_id")
    owner_item = pairs_ops.owner_items(reviews, "user_id", "product_id")
    write_item_lists(pairs_ops.item_sets(owner_item).withColumnRenamed("owner", "user_id"), f"{base}/products")
    write_key_values(pairs_ops.unordered_pair_counts(owner_item), f"{base}/pairs", ["item_a", "item_b"], "freq")
    pairs = read_pair_frequencies(spark, f"{base}/pairs")
    n_pairs = pairs.count()
    for row in rows.first_rows(pairs, 10).collect():
        log.info("co_review preview %s,%s\t%s", row.item_a, row.item_b, row.freq)
    best = frequent_pairs(pairs, min_count)
    write_ordered(best, f"{base}/frequent", key_value_line(["item_a", "item_b"], "freq"), "pos")
    frequent = frequent_pairs(read_pair_frequencies(spark, f"{base}/frequent"), min_count)
    result = JobResult(outputs={"pairs": pairs, "frequent": frequent}, counters={"n_pairs": n_pairs})
    return result.report("co_review")


def recommendation_job(spark: SparkSession, input_path: str, output_path: str, k: int = 10) -> JobResult:
    """Writes for each reviewer the ``k`` unreviewed products most like the reviewed ones."""
    return records_result("recommendations", recommendation_rows(read_reviews_csv(spark, input_path), k), output_path)


def _read_product_values(spark: SparkSession, path: str, name: str):
    """``(product_id, name)`` from ``product<TAB>number`` lines."""
    parts = F.split("line", "\t", 2)
    return read_lines(spark, path).select(
        F.get(parts, 0).alias("product_id"), F.get(parts, 1).cast("double").alias(name)
    )
