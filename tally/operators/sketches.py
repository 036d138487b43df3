"""Approximate summaries: distinct counts, heavy hitters and quantiles.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task
  keeps a fixed-size sketch and only sketches are merged.
* Heavy hitters use per-task frequent-item summaries in the spirit of
  Misra and Gries: every task counts its terms in runs of bounded length
  (Arrow ``value_counts``) and passes on only those above ``n_run / k``, at
  most ``k`` of them, so memory and shuffle stay small whatever the vocabulary.
  Summing the summaries underestimates a term by at most ``N / k`` over the
  whole input of ``N`` occurrences, and never overestimates it.
* Quantiles use ``percentile_approx`` (Greenwald–Khanna summaries merged
  across tasks).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row ``n_distinct``: estimated number of distinct values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("n_distinct"))


#: Terms that a task counts before it passes on their summary.
SUMMARY_TERMS = 2_000_000


def _task_summary(k: int, run: int = SUMMARY_TERMS):
    def summarize(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        def summary(parts: list, total: int):
            merged = pa.concat_tables(parts).group_by("term").aggregate([("cnt", "sum")])
            kept = merged.filter(pc.greater(merged["cnt_sum"], total / k))
            return pa.RecordBatch.from_arrays(
                [kept["term"].combine_chunks(), kept["cnt_sum"].combine_chunks().cast(pa.int64())],
                names=["term", "cnt"],
            )

        parts = []
        total = 0
        for batch in batches:
            col = batch.column(0)
            total += len(col) - col.null_count
            counts = pc.value_counts(col.drop_null())
            parts.append(pa.table({"term": counts.field("values"), "cnt": counts.field("counts")}))
            if total >= run:
                yield summary(parts, total)
                parts, total = [], 0
        if total:
            yield summary(parts, total)

    return summarize


def heavy_hitters(terms: DataFrame, support: float = 0.001, error: float = 0.00005, col: str = "term") -> DataFrame:
    """``(term, est_freq)`` for terms whose share of occurrences may reach ``support``.

    With ``k = ceil(1 / error)`` every term with true count ``f >= support * N``
    is returned, no term with ``f < (support - error) * N`` is, and each
    estimate lies in ``[f - error * N, f]``. Summaries are built on
    Arrow batches; ``N`` is a plain count in the JVM.
    """
    k = math.ceil(1.0 / error)
    values = terms.select(F.col(col).alias("term"))
    total = values.filter(F.col("term").isNotNull()).agg(F.count(F.lit(1)).cast("double")).scalar()
    summaries = values.mapInArrow(_task_summary(k), "term string, cnt bigint")
    merged = summaries.groupBy("term").agg(F.sum("cnt").cast("double").alias("est_freq"))
    return merged.filter(F.col("est_freq") >= F.lit(support - error) * total)


def approx_quantiles(df: DataFrame, col: str, levels: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``(level, value)`` rows: an element of ``col`` whose rank is within ``n / accuracy`` of ``level * n``.

    No rows for an empty input.
    """
    qs = F.percentile_approx(col, [float(q) for q in levels], accuracy)
    arr = df.agg(qs.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in levels]).alias("level"), F.col("_q").alias("value"))
    out = arr.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.level").alias("level"), F.col("_p.value").alias("value")
    )
    return out.filter(F.col("value").isNotNull())
