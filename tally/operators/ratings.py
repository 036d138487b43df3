"""Review validation and bias-free product ratings.

A user's scores carry a personal bias. The normalisation subtracts each
user's mean valid score from the user's latest score for a product, then
averages those centred values per product, one value per user.

Every step is an aggregate with a partial stage, and per-user values reach
the ratings through a join rather than a window, so a reviewer with a huge
number of reviews is pre-aggregated map-side and, in the join, split by
adaptive execution instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import parse_decimal


def with_valid_score(reviews: DataFrame, score: str = "score") -> DataFrame:
    """Adds ``score_value``: the score as a double when it is a plain decimal number, else null."""
    return reviews.withColumn("score_value", parse_decimal(score))


def valid_reviews(reviews: DataFrame, score: str = "score") -> DataFrame:
    """Reviews whose score matches ``[-+]?[0-9]*\\.?[0-9]+`` entirely, the score as a double."""
    checked = with_valid_score(reviews, score).filter(F.col("score_value").isNotNull())
    return checked.withColumn(score, F.col("score_value")).drop("score_value")


def invalid_reviews(reviews: DataFrame, score: str = "score") -> DataFrame:
    """Reviews set aside by ``valid_reviews``, unchanged."""
    return with_valid_score(reviews, score).filter(F.col("score_value").isNull()).drop("score_value")


def user_means(valid: DataFrame) -> DataFrame:
    """``(user_id, n_reviews, mean_score)`` over every valid row, repeats included."""
    return valid.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"), F.avg("score").alias("mean_score")
    )


def latest_ratings(valid: DataFrame) -> DataFrame:
    """``(user_id, product_id, review_id, score)``: the valid row with the highest ``review_id``.

    ``max`` over a ``(review_id, score)`` struct keeps one row per pair with
    a partial aggregate, instead of ranking all rows of a pair in a window.
    """
    best = valid.groupBy("user_id", "product_id").agg(F.max(F.struct("review_id", "score")).alias("_best"))
    return best.select("user_id", "product_id", "_best.review_id", "_best.score")


def centered_ratings(valid: DataFrame) -> DataFrame:
    """``(user_id, product_id, review_id, centered)``: latest score minus the user's mean.

    The mean covers all of the user's valid rows, re-posts included, before
    any row is dropped; only then is one row per (user, product) kept.
    """
    means = user_means(valid).select("user_id", "mean_score")
    latest = latest_ratings(valid)
    return latest.join(means, "user_id").select(
        "user_id", "product_id", "review_id", (F.col("score") - F.col("mean_score")).alias("centered")
    )


def product_mean_rating(centered: DataFrame) -> DataFrame:
    """``(product_id, mean_rating)``: unweighted mean of the product's centred ratings."""
    return centered.groupBy("product_id").agg(F.avg("centered").alias("mean_rating"))


def product_rating_summary(valid: DataFrame) -> DataFrame:
    """``(product_id, n_reviews, mean_score, mean_centered)`` per product with a valid review."""
    raw = valid.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"), F.avg("score").alias("mean_score")
    )
    centred = product_mean_rating(centered_ratings(valid)).withColumnRenamed("mean_rating", "mean_centered")
    return raw.join(centred, "product_id")


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merges review rows into a table of latest ratings per (user, product).

    ``target`` holds ``(user_id, product_id, review_id, score)``; ``batch``
    holds raw reviews. Invalid reviews are ignored and a row replaces the
    stored one only with a higher ``review_id``, so merging is order-free
    and merging the same batch twice changes nothing.
    """
    incoming = valid_reviews(batch).select("user_id", "product_id", "review_id", "score")
    both = target.select("user_id", "product_id", "review_id", "score").unionByName(incoming)
    return latest_ratings(both)
