"""Word and bigram counting, frequency records and prefix profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from tally.operators import rows, text
from tally.plans import text as plans


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def as_dict(df, key="term", value="freq"):
    return {r[key]: r[value] for r in df.collect()}


# ------------------------------------------------------------- known answers

SAMPLE_DOCS = [
    # A small corpus about word counting, made up for the test.
    "the word count program counts the word",
    "word program word program",
    "a word program is a word count",
    "hadoop hadoop hadoop",
    "the word count",
]


def test_bigram_generator_edges(spark):
    got = text.bigram_counts(
        lines_df(spark, ["Red fox RED fox", "a b, c d", " x\t9", "café noir", "solo", "", "x x x"])
    )
    assert as_dict(got) == {"red fox": 2, "fox red": 1, "c d": 1, "x 9": 1, "x x": 2}


def test_bigrams_stay_inside_a_line(spark):
    got = text.bigram_counts(lines_df(spark, ["a b", "c d"]))
    assert as_dict(got) == {"a b": 1, "c d": 1}


def test_overlapping_pairs_count(spark):
    got = as_dict(text.bigram_counts(lines_df(spark, SAMPLE_DOCS)))
    brute = {}
    for line in SAMPLE_DOCS:
        toks = line.lower().split()
        for a, b in zip(toks, toks[1:]):
            brute[f"{a} {b}"] = brute.get(f"{a} {b}", 0) + 1
    assert got == brute
    assert got["hadoop hadoop"] == 2
    assert sum(got.values()) == sum(max(len(x.split()) - 1, 0) for x in SAMPLE_DOCS)


def test_word_counts_keep_punctuation_and_fold_case(spark):
    got = as_dict(text.word_counts(lines_df(spark, ["Hope; (hot HOT", "\thot\r", ""])))
    assert got == {"hope;": 1, "(hot": 1, "hot": 2}


def test_word_counts_ignore_letter_case(spark):
    a = as_dict(text.word_counts(lines_df(spark, SAMPLE_DOCS)))
    b = as_dict(text.word_counts(lines_df(spark, [x.upper() for x in SAMPLE_DOCS])))
    assert a == b


FREQS = [("ha", 1000), ("hb", 801), ("hc", 800), ("hd", 500), ("he", 499), ("hf", 100),
         ("hg", 99), ("hh", 0), ("hi", -1), ("Hz", 7), ("zz", 5000)]


def freq_lines_df(spark, records):
    return spark.createDataFrame([(i, f"{t}\t{v}") for i, (t, v) in enumerate(records)], "line_id bigint, line string")


def test_prefix_profile_known_answer(spark):
    recs = text.frequency_records(freq_lines_df(spark, FREQS))
    counts = rows.split_counts(recs, text.prefix_predicate("term", "h")).first()
    assert (counts.selected, counts.discarded) == (9, 2)
    kept = text.filter_prefix(recs, "h")
    summary = text.frequency_summary(kept).first()
    assert (summary.n_rows, summary.max_freq) == (9, 1000)
    assert sorted(r.term for r in text.near_max_terms(kept, 0.8).collect()) == ["ha", "hb"]
    hist = as_dict(text.frequency_histogram(kept), "bucket", "n_terms")
    assert hist == {"Group 0": 2, "Group 1": 1, "Group 4": 1, "Group 5": 5}


def test_empty_prefix_result(spark):
    recs = text.frequency_records(freq_lines_df(spark, FREQS))
    kept = text.filter_prefix(recs, "nothing")
    summary = text.frequency_summary(kept).first()
    assert (summary.n_rows, summary.max_freq) == (0, None)
    assert text.near_max_terms(kept).count() == 0
    counts = rows.split_counts(kept, F.lit(True)).first()
    assert (counts.selected, counts.discarded) == (0, 0)


def test_malformed_values_are_dropped(spark):
    raw = ["a\t12", "b\t12a", "c\t3.0", "d\t 7", "e\t9 ", "f\t1e3", "g\t+4", "h\t٣", "i\t",
           "j", "k\t-5\r", "\t8", "l\t99999999999999999999", "m\t1\t2"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(raw)], "line_id bigint, line string")
    got = {r.term: r.freq for r in text.frequency_records(df).collect()}
    assert got == {"a": 12, "g": 4, "k": -5, "": 8}


def test_key_value_split_at_first_tab(spark):
    df = spark.createDataFrame([(0, "w\tx\t5"), (1, "noTab"), (2, "t\t3\r"), (3, "")], "line_id bigint, line string")
    got = {r.line_id: (r.term, r.raw_value) for r in text.key_value_records(df).collect()}
    assert got == {0: ("w", "x\t5"), 1: ("noTab", ""), 2: ("t", "3"), 3: ("", "")}


def test_word_search_is_not_a_substring_test(spark):
    terms = ["i like", "like it", "like like", "likely so", "Like it", "like", "", "a b like"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    kept = [r.term for r in text.filter_bigrams_by_word(df, "like").collect()]
    assert sorted(kept) == ["i like", "like it", "like like"]


def test_top_k_ties_go_to_larger_term(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1)], "term string, freq bigint")
    got = [(r.term, r.pos) for r in rows.top_k(df, [F.desc("freq"), F.desc("term")], 3).orderBy("pos").collect()]
    assert got == [("c", 1), ("b", 2), ("a", 3)]


def test_ranked_keeps_every_row_over_many_partitions(spark):
    wide = spark.range(0, 1_000_000, numPartitions=8).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("w"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = rows.ranked(wide, [F.asc("w")]).agg(F.count("*"), F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (1_000_000, 1_000_000, 1, 1_000_000)


def test_ranked_numbers_a_total_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = rows.ranked(df, [F.desc("v")]).collect()
    assert sorted((r.pos, r.v) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]


# ------------------------------------------------------------------- oracles

CASES = [
    (plans.corpus_bigram_counts, plans.BIGRAM_COUNTS_SQL),
    (plans.corpus_word_counts, plans.WORD_COUNTS_SQL),
    (plans.corpus_bigram_top_k, plans.BIGRAM_TOP_K_SQL),
    (plans.corpus_word_top_k, plans.WORD_TOP_K_SQL),
    (plans.corpus_bigrams_with_prefix, plans.BIGRAMS_WITH_PREFIX_SQL),
    (plans.corpus_bigrams_with_word, plans.BIGRAMS_WITH_WORD_SQL),
    (plans.corpus_near_max_words, plans.NEAR_MAX_WORDS_SQL),
    (plans.corpus_prefix_word_histogram, plans.PREFIX_WORD_HISTOGRAM_SQL),
    (plans.key_value_records, plans.KEY_VALUE_RECORDS_SQL),
    (plans.frequency_records, plans.FREQUENCY_RECORDS_SQL),
    (plans.prefix_filter_counts, plans.PREFIX_FILTER_COUNTS_SQL),
    (plans.word_search_counts, plans.WORD_SEARCH_COUNTS_SQL),
    (plans.prefix_summary, plans.PREFIX_SUMMARY_SQL),
    (plans.near_max_terms, plans.NEAR_MAX_TERMS_SQL),
    (plans.bigram_frequency_histogram, plans.BIGRAM_FREQUENCY_HISTOGRAM_SQL),
    (plans.prefix_profile_histogram, plans.PREFIX_PROFILE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(query(spark, base), base, sql)
