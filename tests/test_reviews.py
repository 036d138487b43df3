"""Review validation, bias-free ratings, co-review pairs and models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql, rows_of_sql
from tally.operators import ratings
from tally.plans import reviews as plans

# A known sample of twelve reviews by five users of five products, whose
# bias-free means are in EXPECTED; ids run down each product column in turn.
SAMPLE = [
    # (user, product, score)
    ("A2", "B1", 5), ("A4", "B1", 4), ("A5", "B1", 1),
    ("A1", "B2", 3),
    ("A2", "B3", 5), ("A3", "B3", 4), ("A4", "B3", 5), ("A5", "B3", 4),
    ("A4", "B4", 5),
    ("A2", "B5", 5), ("A4", "B5", 2), ("A5", "B5", 3),
]
EXPECTED = {"B1": -0.5555555555555555, "B2": 0.0, "B3": 0.5833333333333334, "B4": 1.0, "B5": -0.5555555555555555}


def reviews_df(spark, rows):
    data = [(i + 1, p, u, str(s)) for i, (u, p, s) in enumerate(rows)]
    return spark.createDataFrame(data, "review_id bigint, product_id string, user_id string, score string")


def product_means(spark, rows):
    valid = ratings.valid_reviews(reviews_df(spark, rows))
    return {r.product_id: r.mean_rating for r in ratings.product_mean_rating(ratings.centered_ratings(valid)).collect()}


def test_sample_product_means(spark):
    got = product_means(spark, SAMPLE)
    assert got.keys() == EXPECTED.keys()
    for k, v in EXPECTED.items():
        assert abs(got[k] - v) < 1e-12


def test_repeats_count_towards_the_mean_but_are_kept_once(spark):
    got = product_means(spark, SAMPLE + [("A2", "B1", 5), ("A4", "B5", 2)])
    want = {"B1": -0.422222, "B2": 0.0, "B3": 0.683333, "B4": 1.4, "B5": -0.422222}
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6


def test_score_validation(spark):
    scores = ["5", "-2.0", "+3", ".5", "4.0", "5.", "1e3", "NaN", "", " 4", "five", "4,5", None]
    df = spark.createDataFrame([(i, "P", "U", s) for i, s in enumerate(scores)],
                               "review_id bigint, product_id string, user_id string, score string")
    got = sorted(r.score for r in ratings.valid_reviews(df).collect())
    assert got == [-2.0, 0.5, 3.0, 4.0, 5.0]
    assert ratings.invalid_reviews(df).count() == 8


def test_single_review_user_is_centered_at_zero(spark):
    valid = ratings.valid_reviews(reviews_df(spark, [("U", "P", 4)]))
    assert [r.centered for r in ratings.centered_ratings(valid).collect()] == [0.0]


def test_merge_latest_is_order_free_and_repeat_safe(spark):
    df = reviews_df(spark, SAMPLE + [("A2", "B1", 1), ("A4", "B5", 5)])
    empty = spark.createDataFrame([], "user_id string, product_id string, review_id bigint, score double")
    a = df.filter("review_id <= 7")
    b = df.filter("review_id > 7")
    t1 = ratings.merge_latest(ratings.merge_latest(empty, b), a)
    t2 = ratings.merge_latest(ratings.merge_latest(ratings.merge_latest(empty, a), b), b)
    want = ratings.latest_ratings(ratings.valid_reviews(df))
    key = lambda d: sorted(tuple(r) for r in d.select("user_id", "product_id", "review_id", "score").collect())
    assert key(t1) == key(want) == key(t2)


CASES = [
    (plans.review_ingest, plans.REVIEW_INGEST_SQL),
    (plans.user_mean_scores, plans.USER_MEAN_SCORES_SQL),
    (plans.latest_ratings, plans.LATEST_RATINGS_SQL),
    (plans.centered_ratings, plans.CENTERED_RATINGS_SQL),
    (plans.normalized_ratings, plans.NORMALIZED_RATINGS_SQL),
    (plans.product_rating_summary, plans.PRODUCT_RATING_SUMMARY_SQL),
    (plans.user_products, plans.USER_PRODUCTS_SQL),
    (plans.item_lists, plans.ITEM_LISTS_SQL),
    (plans.review_pair_counts, plans.REVIEW_PAIR_COUNTS_SQL),
    (plans.co_review_pair_total, plans.CO_REVIEW_PAIR_TOTAL_SQL),
    (plans.co_review_top_pairs, plans.CO_REVIEW_TOP_PAIRS_SQL),
    (plans.co_review_frequent_pairs, plans.CO_REVIEW_FREQUENT_PAIRS_SQL),
    (plans.top_co_reviewed_per_product, plans.TOP_CO_REVIEWED_SQL),
    (plans.rating_bias_fit, plans.RATING_BIAS_FIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(query(spark, base), base, sql)


def test_preview_rows_are_pair_counts(spark, sf001):
    preview = plans.co_review_preview(spark, sf001).collect()
    assert len(preview) == 10
    full = {(a, b): f for a, b, f in rows_of_sql(sf001, plans.REVIEW_PAIR_COUNTS_SQL)}
    for r in preview:
        assert r.item_a < r.item_b and full[(r.item_a, r.item_b)] == r.freq


def test_approx_distinct_reviewers_error(spark, sf001):
    got = {r.product_id: r.est_users for r in plans.approx_distinct_reviewers(spark, sf001).collect()}
    exact = dict(rows_of_sql(sf001, plans.APPROX_DISTINCT_REVIEWERS_EXACT_SQL))
    assert got.keys() == exact.keys()
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.2
    assert sum(e <= 0.05 for e in errs) >= 0.99 * len(errs)


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (c, sizes[c]) for n, c in comp.items()}


def test_components_match_union_find(spark):
    from tally.operators.graph import connected_components

    # A chain whose smallest id sits at the far end, a triangle, a self loop.
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("y", "z"), ("z", "x"), ("q", "r")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.n_members) for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_product_components_at_sf001(spark, sf001):
    got = {r.product_id: (r.component_id, r.n_members) for r in plans.product_components(spark, sf001).collect()}
    edges = [(a, b) for a, b, f in rows_of_sql(sf001, plans.REVIEW_PAIR_COUNTS_SQL) if f >= 2]
    assert got == brute_components(edges)


def test_score_prediction_beats_the_mean(spark, sf001):
    pred = plans.score_prediction(spark, sf001)
    valid = ratings.valid_reviews(spark.read.parquet(f"{sf001}/reviews.parquet"))
    test = valid.filter(F.col("review_id") % 10 == 0).select("review_id", "score")
    train_mean = valid.filter(F.col("review_id") % 10 != 0).agg(F.avg("score")).first()[0]
    rows = pred.join(test, "review_id").collect()
    assert len(rows) == test.count()
    assert all(1.0 <= r.predicted <= 5.0 for r in rows)
    rmse = math.sqrt(sum((r.predicted - r.score) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((train_mean - r.score) ** 2 for r in rows) / len(rows))
    assert rmse <= base


def test_components_of_a_long_chain(spark):
    from tally.operators.graph import connected_components

    # A path of 200 nodes in scrambled id order, the smallest id inside it,
    # next to a second short path.
    names = [f"n{(i * 37) % 200:03d}" for i in range(200)]
    edges = list(zip(names, names[1:])) + [("z2", "z1"), ("z3", "z2")]
    got = connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.node: (r.component, r.n_members) for r in got} == brute_components(edges)


def test_one_reviewer_with_a_third_of_the_rows(spark):
    # Made-up ids: one heavy reviewer writes a third of all reviews, with
    # re-posts, next to many light reviewers.
    rows = [("heavy", f"P{i % 40}", (i % 5) + 1) for i in range(300)]
    rows += [(f"u{i}", f"P{i % 40}", ((i * 3) % 5) + 1) for i in range(600)]
    valid = ratings.valid_reviews(reviews_df(spark, rows))
    got = {r.product_id: r.mean_rating for r in ratings.product_mean_rating(ratings.centered_ratings(valid)).collect()}
    users, latest = {}, {}
    for rid, (u, p, s) in enumerate(rows, start=1):
        users.setdefault(u, []).append(s)
        latest[(u, p)] = s  # ids increase, so the last row wins
    sums = {}
    for (u, p), s in latest.items():
        sums.setdefault(p, []).append(s - sum(users[u]) / len(users[u]))
    want = {p: sum(v) / len(v) for p, v in sums.items()}
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) < 1e-9 for p in want)


def test_positional_reading_shifts_on_quoted_commas(spark, tmp_path):
    from tally.sources.reviews import read_reviews

    # A made-up review whose profile name holds a comma inside quotes.
    path = tmp_path / "reviews.csv"
    path.write_text(
        "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text\n"
        '1,P,U,"Doe, J",2,3,5,0,s,t\n'
    )
    quoted = read_reviews(spark, str(path)).first()
    plain = read_reviews(spark, str(path), quoted=False).first()
    assert (quoted.review_id, quoted.score) == (1, 5.0)
    assert plain.score == 3.0
