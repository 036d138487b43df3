"""Command line: ``python -m tally.jobs JOB ARGS…``.

Jobs and their arguments:

  bigram_count INPUT OUTPUT
  word_count INPUT OUTPUT
  prefix_filter INPUT OUTPUT [PREFIX]
  word_search INPUT OUTPUT [WORD]
  prefix_profile PREFIX INPUT OUTPUT_DIR
  top_pairs INPUT COUNTS_OUTPUT TOP_OUTPUT [K]
  normalized_ratings INPUT CENTERED_OUTPUT MEANS_OUTPUT
  co_review INPUT OUTPUT_DIR
  review_ingest INPUT VALID_OUTPUT QUARANTINE_OUTPUT
  item_lists INPUT OUTPUT
  register_ingest INPUT TYPED_OUTPUT QUARANTINE_OUTPUT
  critical_stations READINGS STATIONS OUTPUT [THRESHOLD]
  critical_stations_sql READINGS STATIONS OUTPUT [THRESHOLD]
  alternative_stations READINGS STATIONS OUTPUT [THRESHOLD]
  full_periods INPUT OUTPUT
  frequent_itemsets INPUT OUTPUT [MIN_SHARE]
  recommendations INPUT OUTPUT [K]
  collocations INPUT OUTPUT
  document_keywords INPUT OUTPUT [K]
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import SparkSession

from tally.jobs import baskets, reviews, stations, text

JOBS = {
    "bigram_count": (text.bigram_count_job, ()),
    "word_count": (text.word_count_job, ()),
    "prefix_filter": (text.prefix_filter_job, (str,)),
    "word_search": (text.word_search_job, (str,)),
    "prefix_profile": (text.prefix_profile_job, ()),
    "top_pairs": (baskets.top_pairs_job, (int,)),
    "normalized_ratings": (reviews.normalized_ratings_job, ()),
    "co_review": (reviews.co_review_job, ()),
    "review_ingest": (reviews.review_ingest_job, ()),
    "item_lists": (reviews.item_lists_job, ()),
    "register_ingest": (stations.register_ingest_job, ()),
    "critical_stations": (stations.critical_stations_job, (float,)),
    "critical_stations_sql": (stations.critical_stations_sql_job, (float,)),
    "alternative_stations": (stations.alternative_stations_job, (float,)),
    "full_periods": (stations.full_periods_job, ()),
    "frequent_itemsets": (baskets.frequent_itemsets_job, (float,)),
    "recommendations": (reviews.recommendation_job, (int,)),
    "collocations": (text.collocation_job, ()),
    "document_keywords": (text.document_keywords_job, (int,)),
}


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[1] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    job, optional = JOBS[argv[1]]
    args = argv[2:]
    n_required = job.__code__.co_argcount - 1 - len(optional)
    fixed = args[:n_required]
    extra = [conv(v) for conv, v in zip(optional, args[n_required:])]
    spark = SparkSession.builder.appName(f"tally {argv[1]}").getOrCreate()
    result = job(spark, *fixed, *extra)
    for name, value in result.counters.items():
        print(f"{name}\t{value}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
