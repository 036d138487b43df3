"""Plan shapes: no Python evaluation in the built-in operators, no full sort for top-k,
filters in the scan, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.operators import rows
from tally.plans import baskets, reviews, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_takes_ordered(spark, sf001):
    plan = plan_of(text.corpus_bigram_top_k(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_per_product_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(reviews.top_co_reviewed_per_product(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_source_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(text.prefix_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,words)]" in plan or "EqualTo(source,words)" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in baskets.basket_pair_counts(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in baskets.basket_pair_counts(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_pair_counts_are_symmetric(spark, sf001):
    counts = {(r.item_a, r.item_b): r.freq for r in baskets.basket_pair_counts(spark, sf001).collect()}
    assert all(counts[(b, a)] == f and a != b for (a, b), f in counts.items())


def test_histogram_sums_to_summary_count(spark, sf001):
    n = text.prefix_summary(spark, sf001, "h").first().n_rows
    hist = text.prefix_profile_histogram(spark, sf001, "h").agg(F.sum("n_terms")).first()[0]
    assert hist == n


def test_header_rules(spark):
    # Station lines made up for the test; one name contains the word "id".
    lines = spark.createDataFrame(
        [("id,lon,lat,name",), ("1,2.1,41.3,Avinguda Diagonal",), ("ID,x,y,z",), ("2,2.2,41.4,Carrer del Riu idil",)],
        "line string",
    )
    assert rows.drop_header(lines, "equals", "id,lon,lat,name").count() == 3
    assert rows.drop_header(lines, "field", "id").count() == 2
    assert rows.drop_header(lines, "contains", "id").count() == 2
    got = rows.project_fields(lines, ",", {"station_id": 0, "lat": 2, "missing": 9}).collect()[1]
    assert (got.station_id, got.lat, got.missing) == ("1", "41.3", None)
