"""Basket job: directed pair counts and the most frequent pairs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tally.jobs.common import JobResult, records_result
from tally.operators.baskets import ordered_pair_counts
from tally.plans.baskets import itemset_rows, top_pairs
from tally.sinks.text import key_value_line, write_key_values, write_ordered
from tally.sources.text import read_baskets, read_pair_frequencies


def top_pairs_job(
    spark: SparkSession, input_path: str, counts_path: str, top_path: str, k: int = 100
) -> JobResult:
    """Counts ordered co-occurrences of items in ``owner,item,…`` baskets.

    Writes every pair count as ``a,b<TAB>freq`` to ``counts_path``, then reads
    them back and writes the ``k`` most frequent pairs, in rank order, to
    ``top_path`` as one file. The top-k step keeps ``k`` rows per task, so
    it never sorts all pairs.
    """
    baskets = read_baskets(spark, input_path).withColumn("line_no", F.monotonically_increasing_id())
    counts = ordered_pair_counts(baskets, key="line_no")
    write_key_values(counts, counts_path, ["item_a", "item_b"], "freq")
    stored = read_pair_frequencies(spark, counts_path)
    best = top_pairs(stored, k)
    write_ordered(best, top_path, key_value_line(["item_a", "item_b"], "freq"), "pos", single_file=True)
    top = read_pair_frequencies(spark, top_path)
    ranked_top = top_pairs(top, k)
    return JobResult(outputs={"counts": stored, "top": ranked_top.select("item_a", "item_b", "freq", "pos")})


def frequent_itemsets_job(spark: SparkSession, input_path: str, output_path: str, min_share: float = 0.01) -> JobResult:
    """Writes every set of items that at least ``min_share`` of the basket owners hold, with its count and share."""
    return records_result("itemsets", itemset_rows(read_baskets(spark, input_path), min_share), output_path)
