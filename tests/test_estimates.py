"""Approximate queries against exact answers, and station clustering."""

from __future__ import annotations

import pyarrow as pa
import pytest

from oracle import rows_of_sql
from tally.operators import sketches
from tally.operators.sketches import _task_summary
from tally.plans import text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_bigrams_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    est = text.approx_distinct_bigrams(spark, base).first().n_distinct
    exact = len(rows_of_sql(base, text.BIGRAM_COUNTS_SQL))
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_bigrams_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = dict(rows_of_sql(base, text.BIGRAM_COUNTS_SQL))
    n = sum(exact.values())
    got = {r.term: r.est_freq for r in text.approx_top_bigrams(spark, base).collect()}
    assert {t for t, f in exact.items() if f >= 0.001 * n} <= set(got)
    for t, est in got.items():
        assert exact[t] >= 0.0005 * n
        assert exact[t] - 0.0001 * n <= est <= exact[t] + 0.0001 * n


def test_heavy_hitters_on_skewed_partitions(spark):
    # One term holds a third of the rows; many rare terms fill the rest.
    rows = [("hot",)] * 3000 + [(f"t{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "term string").repartition(7)
    got = {r.term: r.est_freq for r in sketches.heavy_hitters(df, support=0.01, error=0.001).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 9 <= got["hot"] <= 3000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequency_quantile_ranks(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    values = sorted(r[3] for r in rows_of_sql(base, text.FREQUENCY_RECORDS_SQL) if r[1] == "words")
    n = len(values)
    got = text.approx_frequency_quantiles(spark, base).collect()
    assert sorted(r.level for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        lo = sum(v < r.freq_value for v in values) + 1
        hi = sum(v <= r.freq_value for v in values)
        target = r.level * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quantiles_of_nothing(spark):
    df = spark.createDataFrame([], "freq bigint")
    assert sketches.approx_quantiles(df, "freq", [0.5]).count() == 0


def test_summaries_of_terms_are_passed_on_in_runs():
    read = []

    def batches():
        for i in range(10):
            read.append(i)
            yield pa.RecordBatch.from_pydict({"term": ["often"] * 50 + [f"once{i}x{j}" for j in range(50)]})

    summaries = _task_summary(20, run=300)(batches())
    first = next(summaries)
    assert read == [0, 1, 2] and first.to_pydict() == {"term": ["often"], "cnt": [150]}
    assert [s.to_pydict()["cnt"] for s in summaries] == [[150], [150], [50]]
