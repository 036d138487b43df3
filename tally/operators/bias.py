"""Baseline rating model: a global mean plus user and product offsets.

``r(u, p) ~ mu + b_u + b_p``, fitted by alternating regularised updates:
each round sets every product offset from the residuals of its ratings
given the current user offsets, then every user offset given the new
product offsets. Each half-round is one join and one grouped sum with a
partial stage; offsets are checkpointed after every half-round so the
lineage stays short and a lost executor repeats at most one step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.checkpoints import require_checkpoint_dir


@dataclass
class BiasModel:
    mu: DataFrame  # one row: mu
    users: DataFrame  # user_id, b_u
    products: DataFrame  # product_id, b_p


def fit_biases(ratings: DataFrame, lam: float = 10.0, rounds: int = 10) -> BiasModel:
    """Fits offsets to ``(user_id, product_id, score)`` rows.

    One round: ``b_p = sum(r - mu - b_u) / (lam + n_p)`` over the product's
    ratings, then ``b_u = sum(r - mu - b_p) / (lam + n_u)`` with the new
    ``b_p``; ``n`` counts ratings. All offsets start at 0.

    The residuals are checkpointed once and kept as two cached copies, one
    hash-placed by user and one by product. Grouping a copy by its own key
    needs no shuffle, and joining it to an offset table moves only the
    offsets; the only rating-sized data that crosses the network in a round
    are the partial sums of each task.
    """
    spark = ratings.sparkSession
    require_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mu = ratings.agg(F.avg("score").alias("mu")).checkpoint()
    resid = ratings.select(
        "user_id", "product_id", (F.col("score") - mu.select("mu").scalar()).alias("resid")
    ).checkpoint()
    # Cached copies keep their hash placement (a checkpoint forgets it under
    # adaptive execution); a lost block is rebuilt from the checkpointed
    # residuals with one shuffle.
    by_user = resid.repartition(parts, "user_id").persist(StorageLevel.MEMORY_AND_DISK)
    by_product = resid.repartition(parts, "product_id").persist(StorageLevel.MEMORY_AND_DISK)

    def update(placed: DataFrame, offsets: DataFrame | None, on: str, other: str, key: str, name: str) -> DataFrame:
        rows = placed if offsets is None else placed.join(offsets, on, "left")
        known = F.lit(0.0) if offsets is None else F.coalesce(F.col(other), F.lit(0.0))
        total = F.sum(F.col("resid") - known)
        return rows.groupBy(key).agg((total / (F.lit(lam) + F.count(F.lit(1)))).alias(name)).checkpoint()

    users = None
    products = None
    for _ in range(rounds):
        if users is None:
            products = update(by_product, None, "user_id", "b_u", "product_id", "b_p")
        else:
            products = update(by_user, users, "user_id", "b_u", "product_id", "b_p")
        users = update(by_product, products, "product_id", "b_p", "user_id", "b_u")
    if products is None:
        products = by_product.select("product_id").distinct().withColumn("b_p", F.lit(0.0)).checkpoint()
        users = by_user.select("user_id").distinct().withColumn("b_u", F.lit(0.0)).checkpoint()
    by_user.unpersist()
    by_product.unpersist()
    return BiasModel(mu=mu, users=users, products=products)


def bias_table(model: BiasModel) -> DataFrame:
    """``(entity, entity_id, bias)``: one row per user, per product, and the global mean."""
    return (
        model.users.select(F.lit("user").alias("entity"), F.col("user_id").alias("entity_id"), F.col("b_u").alias("bias"))
        .unionByName(
            model.products.select(
                F.lit("product").alias("entity"), F.col("product_id").alias("entity_id"), F.col("b_p").alias("bias")
            )
        )
        .unionByName(model.mu.select(F.lit("global").alias("entity"), F.lit("").alias("entity_id"), F.col("mu").alias("bias")))
    )


def predict(model: BiasModel, rows: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    """Adds ``predicted = mu + b_u + b_p``, clipped to ``[low, high]``; unknown ids add 0."""
    scored = (
        rows.join(model.users, "user_id", "left")
        .join(model.products, "product_id", "left")
        .withColumn(
            "predicted",
            model.mu.select("mu").scalar() + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_p", F.lit(0.0)),
        )
    )
    clipped = F.least(F.lit(high), F.greatest(F.lit(low), F.col("predicted")))
    return scored.withColumn("predicted", clipped).drop("b_u", "b_p")
