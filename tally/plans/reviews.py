"""Review queries over the ``reviews`` table: validation, reviewer bias,
bias-free product ratings, co-review pairs and models built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators import baskets as pairs_ops
from tally.operators import bias, graph, ratings, rows
from tally.operators.recommend import recommend
from tally.plans.baskets import frequent_pairs, top_pairs
from tally.sources.checkpoints import RoundFiles
from tally.sources.tables import load


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "reviews")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings.valid_reviews(_reviews(spark, base_dir).select("review_id", "product_id", "user_id", "score"))


# Valid reviews: the whole score is a plain decimal number.
_VALID_SQL = """
  SELECT review_id, product_id, user_id, TRY_CAST(score AS DOUBLE) AS score, review_time
  FROM reviews WHERE regexp_full_match(score, '[-+]?[0-9]*\\.?[0-9]+')
"""

REVIEW_INGEST_SQL = f"SELECT review_id, product_id, user_id, score, review_time FROM ({_VALID_SQL})"


def review_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid reviews as typed rows ``(review_id, product_id, user_id, score, review_time)``."""
    cols = ["review_id", "product_id", "user_id", "score", "review_time"]
    return ratings.valid_reviews(_reviews(spark, base_dir).select(*cols)).select(*cols)


REVIEW_QUARANTINE_SQL = """
SELECT * FROM reviews WHERE NOT coalesce(regexp_full_match(score, '[-+]?[0-9]*\\.?[0-9]+'), false)
"""


def review_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews without a numeric score, every column unchanged."""
    return ratings.invalid_reviews(_reviews(spark, base_dir))


USER_MEAN_SCORES_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n_reviews, avg(score) AS mean_score FROM ({_VALID_SQL}) GROUP BY user_id
"""


def user_mean_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, n_reviews, mean_score)``: each reviewer's mean valid score."""
    return ratings.user_means(_valid(spark, base_dir))


LATEST_RATINGS_SQL = f"""
SELECT user_id, product_id, review_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY review_id DESC) AS rn
  FROM ({_VALID_SQL})) WHERE rn = 1
"""


def latest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, product_id, review_id, score)``: latest valid score per reviewer and product."""
    return ratings.latest_ratings(_valid(spark, base_dir))


CENTERED_RATINGS_SQL = f"""
SELECT l.user_id, l.product_id, l.review_id, l.score - m.mean_score AS centered
FROM ({LATEST_RATINGS_SQL}) l JOIN ({USER_MEAN_SCORES_SQL}) m USING (user_id)
"""


def centered_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, product_id, review_id, centered)``: latest score minus the reviewer's mean."""
    return ratings.centered_ratings(_valid(spark, base_dir))


NORMALIZED_RATINGS_SQL = f"""
SELECT product_id, avg(centered) AS mean_rating FROM ({CENTERED_RATINGS_SQL}) GROUP BY product_id
"""


def normalized_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(product_id, mean_rating)``: unweighted mean of bias-free ratings per product."""
    return ratings.product_mean_rating(ratings.centered_ratings(_valid(spark, base_dir)))


PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT r.product_id, r.n_reviews, r.mean_score, c.mean_rating AS mean_centered
FROM (SELECT product_id, count(*)::BIGINT AS n_reviews, avg(score) AS mean_score FROM ({_VALID_SQL}) GROUP BY 1) r
JOIN ({NORMALIZED_RATINGS_SQL}) c USING (product_id)
"""


def product_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: valid review count, raw mean score and mean bias-free rating."""
    return ratings.product_rating_summary(_valid(spark, base_dir))


# ------------------------------------------------------------ co-review pairs


def _user_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairs_ops.owner_items(_reviews(spark, base_dir), "user_id", "product_id")


USER_PRODUCTS_SQL = """
SELECT user_id, list_sort(list(DISTINCT product_id)) AS items, count(DISTINCT product_id)::BIGINT AS n_items
FROM reviews GROUP BY user_id
"""


def user_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, items, n_items)``: each reviewer's distinct products, sorted; score ignored."""
    sets = pairs_ops.item_sets(_user_products(spark, base_dir))
    return sets.select(F.col("owner").alias("user_id"), "items", "n_items")


ITEM_LISTS_SQL = """
SELECT user_id, user_id || chr(9) || array_to_string(list_sort(list(DISTINCT product_id)), ',') AS line
FROM reviews GROUP BY user_id
"""


def item_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, line)`` with ``line = user<TAB>product,product,…``, products sorted."""
    sets = user_products(spark, base_dir)
    return sets.select("user_id", F.concat_ws("\t", "user_id", F.array_join("items", ",")).alias("line"))


REVIEW_PAIR_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT user_id, product_id FROM reviews)
SELECT x.product_id AS item_a, y.product_id AS item_b, count(*)::BIGINT AS freq
FROM d x JOIN d y ON x.user_id = y.user_id AND x.product_id < y.product_id
GROUP BY 1, 2
"""


def review_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(item_a, item_b, freq)``: users who reviewed both products, ``item_a < item_b``."""
    return pairs_ops.unordered_pair_counts(_user_products(spark, base_dir))


CO_REVIEW_PAIR_TOTAL_SQL = f"""
SELECT count(*)::BIGINT AS n_pairs, count_if(freq >= 2)::BIGINT AS n_frequent FROM ({REVIEW_PAIR_COUNTS_SQL})
"""


def co_review_pair_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``(n_pairs, n_frequent)``: distinct co-reviewed pairs, and those shared twice or more."""
    return review_pair_counts(spark, base_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
        F.count_if(F.col("freq") >= 2).cast("bigint").alias("n_frequent"),
    )


def co_review_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` co-reviewed pairs with their shared-reviewer counts (not the top ones)."""
    return rows.first_rows(review_pair_counts(spark, base_dir), n)


CO_REVIEW_TOP_PAIRS_SQL = f"""
SELECT item_a, item_b, freq,
       row_number() OVER (ORDER BY freq DESC, item_a || ',' || item_b DESC)::BIGINT AS pos
FROM ({REVIEW_PAIR_COUNTS_SQL}) ORDER BY pos LIMIT 100
"""


def co_review_top_pairs(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs shared by the most reviewers; ties go to the larger ``a,b`` string."""
    return top_pairs(review_pair_counts(spark, base_dir), k)


CO_REVIEW_FREQUENT_PAIRS_SQL = f"""
SELECT item_a, item_b, freq, row_number() OVER (ORDER BY freq DESC, item_a, item_b)::BIGINT AS pos
FROM ({REVIEW_PAIR_COUNTS_SQL}) WHERE freq >= 2
"""


def co_review_frequent_pairs(spark: SparkSession, base_dir: str, min_count: int = 2) -> DataFrame:
    """Pairs reviewed by at least ``min_count`` common users, most shared first, with ``pos``."""
    return frequent_pairs(review_pair_counts(spark, base_dir), min_count)


TOP_CO_REVIEWED_SQL = f"""
WITH p AS ({REVIEW_PAIR_COUNTS_SQL}),
b AS (SELECT item_a AS product_id, item_b AS partner_id, freq AS shared FROM p
      UNION ALL SELECT item_b, item_a, freq FROM p)
SELECT product_id, partner_id, shared, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, partner_id)::INTEGER AS pos FROM b)
WHERE pos <= 10
"""


def top_partners(pair_counts: DataFrame, k: int = 10) -> DataFrame:
    """``(product_id, partner_id, shared, pos)``: each product's ``k`` most shared partners.

    The filter on ``row_number`` lets Spark plan a partial group limit before
    the shuffle, so a product with very many partners sends at most ``k``
    rows per task rather than all of them.
    """
    mirrored = F.array(
        F.struct(F.col("item_a").alias("product_id"), F.col("item_b").alias("partner_id")),
        F.struct(F.col("item_b").alias("product_id"), F.col("item_a").alias("partner_id")),
    )
    both = pair_counts.select(F.explode(mirrored).alias("_p"), F.col("freq").alias("shared")).select(
        "_p.product_id", "_p.partner_id", "shared"
    )
    w = Window.partitionBy("product_id").orderBy(F.desc("shared"), F.asc("partner_id"))
    return both.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k)


def top_co_reviewed_per_product(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products most often reviewed by the same users."""
    return top_partners(review_pair_counts(spark, base_dir), k)


def product_components(spark: SparkSession, base_dir: str, min_shared: int = 2) -> DataFrame:
    """``(product_id, component_id, n_members)``: connected components of the co-review graph.

    Products are linked when at least ``min_shared`` users reviewed both;
    ``component_id`` is the smallest product id of the component.
    """
    edges = review_pair_counts(spark, base_dir).filter(F.col("freq") >= min_shared)
    comps = graph.connected_components(edges, "item_a", "item_b")
    return comps.select(F.col("node").alias("product_id"), F.col("component").alias("component_id"), "n_members")


APPROX_DISTINCT_REVIEWERS_EXACT_SQL = """
SELECT product_id, count(DISTINCT user_id)::DOUBLE AS est_users FROM reviews GROUP BY product_id
"""


def approx_distinct_reviewers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """``(product_id, est_users)``: HyperLogLog++ estimate of distinct reviewers per product.

    Each task keeps one fixed-size sketch per product and only sketches are
    shuffled, so memory does not grow with a product's review count.
    """
    return _reviews(spark, base_dir).groupBy("product_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users")
    )


# ---------------------------------------------------------------- bias model


def _bias_fit_sql(lam: float = 10.0, rounds: int = 10) -> str:
    """The alternating fit unrolled into one CTE per half-round."""
    ctes = [
        f"lr AS ({LATEST_RATINGS_SQL})",
        "g AS (SELECT avg(score) AS mu FROM lr)",
        "base AS (SELECT user_id, product_id, score - (SELECT mu FROM g) AS resid FROM lr)",
        "u0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS b FROM base)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"p{i} AS (SELECT base.product_id, sum(resid - u{i - 1}.b) / ({lam} + count(*)) AS b "
            f"FROM base JOIN u{i - 1} USING (user_id) GROUP BY base.product_id)"
        )
        ctes.append(
            f"u{i} AS (SELECT base.user_id, sum(resid - p{i}.b) / ({lam} + count(*)) AS b "
            f"FROM base JOIN p{i} USING (product_id) GROUP BY base.user_id)"
        )
    body = (
        f"SELECT 'user' AS entity, user_id AS entity_id, b AS bias FROM u{rounds} "
        f"UNION ALL SELECT 'product', product_id, b FROM p{rounds} "
        "UNION ALL SELECT 'global', '', mu FROM g"
    )
    return "WITH " + ",\n".join(ctes) + "\n" + body


RATING_BIAS_FIT_SQL = _bias_fit_sql()


def rating_bias_fit(spark: SparkSession, base_dir: str, lam: float = 10.0, rounds: int = 10) -> DataFrame:
    """``(entity, entity_id, bias)``: global mean plus user and product offsets of the latest ratings."""
    latest = ratings.latest_ratings(_valid(spark, base_dir))
    return bias.bias_table(bias.fit_biases(latest, lam, rounds))


def score_prediction(spark: SparkSession, base_dir: str, lam: float = 5.0, rounds: int = 5) -> DataFrame:
    """``(review_id, predicted)`` for held-out reviews (``review_id % 10 = 0``).

    The model is the bias baseline fitted on every other valid review:
    global mean plus the reviewer's and the product's offsets, clipped to
    the 1–5 scale. Unknown reviewers or products fall back to offset 0.
    """
    valid = _valid(spark, base_dir)
    held_out = (F.col("review_id") % 10) == 0
    model = bias.fit_biases(valid.filter(~held_out), lam, rounds)
    return bias.predict(model, valid.filter(held_out)).select("review_id", "predicted")


RECOMMENDATIONS_SQL = """
WITH o AS (SELECT DISTINCT user_id, product_id FROM reviews),
n AS (SELECT product_id, count(*) AS n FROM o GROUP BY 1),
p AS (
  SELECT x.product_id AS item, y.product_id AS other, count(*) AS c
  FROM o x JOIN o y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 2
),
l AS (
  SELECT item, other, round(c / sqrt(a.n::DOUBLE * b.n), 6)::DECIMAL(7, 6) AS likeness
  FROM p JOIN n a ON a.product_id = item JOIN n b ON b.product_id = other
  QUALIFY row_number() OVER (PARTITION BY item ORDER BY likeness DESC, other) <= 10
),
s AS (SELECT user_id, other AS product_id, sum(likeness) AS score FROM o JOIN l ON l.item = o.product_id GROUP BY 1, 2)
SELECT user_id, product_id, score::DOUBLE AS score,
       (row_number() OVER (PARTITION BY user_id ORDER BY s.score DESC, product_id))::INTEGER AS pos
FROM s ANTI JOIN o USING (user_id, product_id) QUALIFY pos <= 10
"""


def recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each reviewer, the unreviewed products most like the reviewed ones."""
    return recommendation_rows(_reviews(spark, base_dir), k)


def recommendation_rows(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, product_id, score, pos)`` from raw reviews; scores given are never read."""
    pairs = pairs_ops.owner_items(reviews, "user_id", "product_id")
    # Five steps need the pairs; they are made once.
    best = recommend(RoundFiles(reviews.sparkSession, "reviewed").save(pairs, "pairs"), k)
    return best.select(F.col("owner").alias("user_id"), F.col("item").alias("product_id"), "score", "pos")
