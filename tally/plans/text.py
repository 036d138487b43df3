"""Text queries over the ``doc_lines`` corpus and the ``freq_lines`` records.

Each function takes a session and the folder holding the tables, and returns
a lazy DataFrame. ``*_SQL`` constants state the same result in plain SQL
over tables registered under their own names; the tests run them on DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import rows, text
from tally.sources.tables import load


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "doc_lines").select("line")


def _freq_source(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    return load(spark, base_dir, "freq_lines").filter(F.col("source") == source)


# ---------------------------------------------------------------- corpus counts

# Tokens of a line: lower-cased, split on white-space runs, empty tokens dropped.
_TOKENS_SQL = """
  SELECT list_filter(regexp_split_to_array(lower(line), '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS t
  FROM doc_lines
"""

BIGRAM_COUNTS_SQL = f"""
WITH toks AS ({_TOKENS_SQL}),
pairs AS (
  SELECT t[i] || ' ' || t[i + 1] AS term
  FROM toks, range(1, len(t)) AS r(i)
)
SELECT term, count(*)::BIGINT AS freq FROM pairs
WHERE regexp_full_match(term, '[a-z0-9]+ [a-z0-9]+')
GROUP BY term
"""

WORD_COUNTS_SQL = f"""
WITH toks AS ({_TOKENS_SQL})
SELECT term, count(*)::BIGINT AS freq FROM (SELECT unnest(t) AS term FROM toks)
GROUP BY term
"""


def corpus_bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every two-word sequence of the corpus: ``(term, freq)``."""
    return text.bigram_counts(_lines(spark, base_dir))


def corpus_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token of the corpus, punctuation kept: ``(term, freq)``."""
    return text.word_counts(_lines(spark, base_dir))


def _top_terms(counts: DataFrame, k: int) -> DataFrame:
    # Highest count first; equal counts go to the larger term (binary order).
    return rows.top_k(counts, [F.desc("freq"), F.desc("term")], k).select("term", "freq", "pos")


BIGRAM_TOP_K_SQL = f"""
SELECT term, freq, row_number() OVER (ORDER BY freq DESC, term DESC)::BIGINT AS pos
FROM ({BIGRAM_COUNTS_SQL}) ORDER BY freq DESC, term DESC LIMIT 100
"""

WORD_TOP_K_SQL = f"""
SELECT term, freq, row_number() OVER (ORDER BY freq DESC, term DESC)::BIGINT AS pos
FROM ({WORD_COUNTS_SQL}) ORDER BY freq DESC, term DESC LIMIT 100
"""


def corpus_bigram_top_k(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent bigrams with their rank ``pos``."""
    return _top_terms(corpus_bigram_counts(spark, base_dir), k)


def corpus_word_top_k(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens with their rank ``pos``."""
    return _top_terms(corpus_word_counts(spark, base_dir), k)


BIGRAMS_WITH_PREFIX_SQL = f"""
SELECT term, freq FROM ({BIGRAM_COUNTS_SQL}) WHERE starts_with(term, 'ho')
"""


def corpus_bigrams_with_prefix(spark: SparkSession, base_dir: str, prefix: str = "ho") -> DataFrame:
    """Corpus bigrams starting with ``prefix`` (literally), with their counts.

    The prefix test is applied to the exploded bigrams before counting, so
    non-matching bigrams never reach the shuffle.
    """
    terms = text.filter_prefix(text.bigrams(_lines(spark, base_dir)), prefix)
    return text.term_counts(terms)


BIGRAMS_WITH_WORD_SQL = f"""
SELECT term, freq FROM ({BIGRAM_COUNTS_SQL})
WHERE split_part(term, ' ', 1) = 'like' OR split_part(term, ' ', 2) = 'like'
"""


def corpus_bigrams_with_word(spark: SparkSession, base_dir: str, word: str = "like") -> DataFrame:
    """Corpus bigrams having ``word`` as first or second word, with their counts."""
    terms = text.filter_bigrams_by_word(text.bigrams(_lines(spark, base_dir)), word)
    return text.term_counts(terms)


NEAR_MAX_WORDS_SQL = f"""
WITH c AS (SELECT * FROM ({WORD_COUNTS_SQL}) WHERE starts_with(term, 'ho'))
SELECT term, freq FROM c WHERE freq::DOUBLE > 0.8::DOUBLE * (SELECT max(freq) FROM c)::DOUBLE
"""


def corpus_near_max_words(
    spark: SparkSession, base_dir: str, prefix: str = "ho", ratio: float = 0.8
) -> DataFrame:
    """Corpus words with ``prefix`` whose count exceeds ``ratio`` times the highest such count."""
    terms = text.filter_prefix(text.words(_lines(spark, base_dir)), prefix)
    return text.near_max_terms(text.term_counts(terms), ratio)


PREFIX_WORD_HISTOGRAM_SQL = f"""
SELECT 'Group ' || CASE WHEN freq >= 0 AND freq < 500 THEN floor(freq / 100)::BIGINT ELSE 5 END AS bucket,
       count(*)::BIGINT AS n_terms
FROM ({WORD_COUNTS_SQL}) WHERE starts_with(term, 'ho') GROUP BY 1
"""


def corpus_prefix_word_histogram(spark: SparkSession, base_dir: str, prefix: str = "ho") -> DataFrame:
    """How the counts of corpus words with ``prefix`` spread over six buckets."""
    terms = text.filter_prefix(text.words(_lines(spark, base_dir)), prefix)
    return text.frequency_histogram(text.term_counts(terms))


# ------------------------------------------------------------ frequency records

# Record split at its first tab after dropping one trailing CR.
_KV_SQL = """
  SELECT line_id, source,
         CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, 1, strpos(l, chr(9)) - 1) ELSE l END AS term,
         CASE WHEN strpos(l, chr(9)) > 0 THEN substr(l, strpos(l, chr(9)) + 1) ELSE '' END AS raw_value,
         strpos(l, chr(9)) > 0 AS has_tab
  FROM (SELECT line_id, source, regexp_replace(line, '\\r$', '') AS l FROM freq_lines)
"""

KEY_VALUE_RECORDS_SQL = f"SELECT line_id, source, term, raw_value FROM ({_KV_SQL})"

FREQUENCY_RECORDS_SQL = f"""
SELECT line_id, source, term, TRY_CAST(raw_value AS BIGINT) AS freq FROM ({_KV_SQL})
WHERE has_tab AND regexp_full_match(raw_value, '[+-]?[0-9]+') AND TRY_CAST(raw_value AS BIGINT) IS NOT NULL
"""


def key_value_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every frequency line split into ``term`` and ``raw_value`` at its first tab."""
    kv = text.key_value_records(load(spark, base_dir, "freq_lines"))
    return kv.select("line_id", "source", "term", "raw_value")


def frequency_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed ``term<TAB>integer`` records as ``(line_id, source, term, freq)``."""
    recs = text.frequency_records(load(spark, base_dir, "freq_lines"))
    return recs.select("line_id", "source", "term", "freq")


def frequency_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``(kept, dropped)``: well-formed and malformed frequency records."""
    recs = text.frequency_records(load(spark, base_dir, "freq_lines"), keep_malformed=True)
    counts = rows.split_counts(recs, F.col("freq").isNotNull())
    return counts.select(F.col("selected").alias("kept"), F.col("discarded").alias("dropped"))


PREFIX_FILTER_COUNTS_SQL = f"""
SELECT count_if(starts_with(term, 'ho'))::BIGINT AS selected,
       count_if(NOT starts_with(term, 'ho'))::BIGINT AS discarded
FROM ({_KV_SQL}) WHERE source = 'words'
"""


def prefix_filter_counts(spark: SparkSession, base_dir: str, prefix: str = "ho") -> DataFrame:
    """One row ``(selected, discarded)``: word records kept and dropped by the prefix filter."""
    kv = text.key_value_records(_freq_source(spark, base_dir, "words"))
    return rows.split_counts(kv, text.prefix_predicate("term", prefix))


WORD_SEARCH_COUNTS_SQL = f"""
SELECT count_if(ok)::BIGINT AS selected, count_if(NOT ok)::BIGINT AS discarded FROM (
  SELECT len(string_split(term, ' ')) >= 2
         AND (string_split(term, ' ')[1] = 'like' OR string_split(term, ' ')[2] = 'like') AS ok
  FROM ({_KV_SQL}) WHERE source = 'bigrams')
"""


def word_search_counts(spark: SparkSession, base_dir: str, word: str = "like") -> DataFrame:
    """One row ``(selected, discarded)``: bigram records kept and dropped by the word search."""
    kv = text.key_value_records(_freq_source(spark, base_dir, "bigrams"))
    return rows.split_counts(kv, text.word_predicate("term", word))


PREFIX_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, max(freq)::BIGINT AS max_freq
FROM ({FREQUENCY_RECORDS_SQL}) WHERE source = 'words' AND starts_with(term, 'ho')
"""


def _word_records_with_prefix(spark: SparkSession, base_dir: str, prefix: str) -> DataFrame:
    recs = text.frequency_records(_freq_source(spark, base_dir, "words"))
    return text.filter_prefix(recs, prefix)


def prefix_summary(spark: SparkSession, base_dir: str, prefix: str = "ho") -> DataFrame:
    """One row ``(n_rows, max_freq)`` over well-formed word records with ``prefix``."""
    return text.frequency_summary(_word_records_with_prefix(spark, base_dir, prefix))


NEAR_MAX_TERMS_SQL = f"""
WITH c AS (SELECT * FROM ({FREQUENCY_RECORDS_SQL}) WHERE source = 'words' AND starts_with(term, 'ho'))
SELECT line_id, term, freq FROM c
WHERE freq::DOUBLE > 0.8::DOUBLE * (SELECT max(freq) FROM c)::DOUBLE
"""


def near_max_terms(spark: SparkSession, base_dir: str, prefix: str = "ho", ratio: float = 0.8) -> DataFrame:
    """Word records with ``prefix`` whose frequency exceeds ``ratio`` times the highest among them."""
    recs = _word_records_with_prefix(spark, base_dir, prefix)
    return text.near_max_terms(recs, ratio).select("line_id", "term", "freq")


BIGRAM_FREQUENCY_HISTOGRAM_SQL = f"""
SELECT 'Group ' || CASE WHEN freq >= 0 AND freq < 500 THEN floor(freq / 100)::BIGINT ELSE 5 END AS bucket,
       count(*)::BIGINT AS n_terms
FROM ({FREQUENCY_RECORDS_SQL}) WHERE source = 'bigrams' GROUP BY 1
"""


def bigram_frequency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six-bucket histogram of all well-formed bigram frequency records."""
    recs = text.frequency_records(_freq_source(spark, base_dir, "bigrams"))
    return text.frequency_histogram(recs)


PREFIX_PROFILE_HISTOGRAM_SQL = f"""
SELECT 'Group ' || CASE WHEN freq >= 0 AND freq < 500 THEN floor(freq / 100)::BIGINT ELSE 5 END AS bucket,
       count(*)::BIGINT AS n_terms
FROM ({FREQUENCY_RECORDS_SQL}) WHERE source = 'words' AND starts_with(term, 'ho') GROUP BY 1
"""


def prefix_profile_histogram(spark: SparkSession, base_dir: str, prefix: str = "ho") -> DataFrame:
    """Histogram of the well-formed word records with ``prefix``."""
    return text.frequency_histogram(_word_records_with_prefix(spark, base_dir, prefix))


PREFIX_FILTER_RECORDS_SQL = f"""
SELECT term, raw_value FROM ({_KV_SQL}) WHERE source = 'words' AND starts_with(term, 'ho')
"""

BIGRAM_PREFIX_FILTER_RECORDS_SQL = f"""
SELECT term, raw_value FROM ({_KV_SQL}) WHERE source = 'bigrams' AND starts_with(term, 'ho')
"""

WORD_SEARCH_RECORDS_SQL = f"""
SELECT term, raw_value FROM ({_KV_SQL}) WHERE source = 'bigrams'
  AND len(string_split(term, ' ')) >= 2
  AND (string_split(term, ' ')[1] = 'like' OR string_split(term, ' ')[2] = 'like')
"""


# ----------------------------------------------------------------- estimates


def approx_distinct_bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row ``n_distinct``: HyperLogLog++ estimate of the distinct bigrams of the corpus."""
    from tally.operators.sketches import approx_distinct

    return approx_distinct(text.bigrams(_lines(spark, base_dir)), "term")


def approx_top_bigrams(spark: SparkSession, base_dir: str, support: float = 0.001, error: float = 0.00005) -> DataFrame:
    """``(term, est_freq)``: the heaviest bigrams with approximate counts (see ``heavy_hitters``)."""
    from tally.operators.sketches import heavy_hitters

    return heavy_hitters(text.bigrams(_lines(spark, base_dir)), support, error)


def approx_frequency_quantiles(spark: SparkSession, base_dir: str, levels=(0.5, 0.9, 0.99)) -> DataFrame:
    """``(level, freq_value)``: approximate quantiles of well-formed word frequencies."""
    from tally.operators.sketches import approx_quantiles

    recs = text.frequency_records(_freq_source(spark, base_dir, "words"))
    q = approx_quantiles(recs, "freq", levels)
    return q.select(F.col("level"), F.col("value").cast("bigint").alias("freq_value"))


FREQUENCY_RECORD_COUNTS_SQL = f"""
SELECT count_if(ok)::BIGINT AS kept, count_if(NOT ok)::BIGINT AS dropped FROM (
  SELECT coalesce(has_tab AND regexp_full_match(raw_value, '[+-]?[0-9]+')
                  AND TRY_CAST(raw_value AS BIGINT) IS NOT NULL, false) AS ok
  FROM ({_KV_SQL}))
"""


# Log-likelihood ratio of the two-by-two table of first and second words.
COLLOCATIONS_SQL = f"""
WITH g AS (SELECT term, freq, split_part(term, ' ', 1) AS x, split_part(term, ' ', 2) AS y FROM ({BIGRAM_COUNTS_SQL})),
t AS (
  SELECT term, freq, freq::DOUBLE AS a, (sum(freq) OVER (PARTITION BY x))::DOUBLE AS r,
         (sum(freq) OVER (PARTITION BY y))::DOUBLE AS c, (sum(freq) OVER ())::DOUBLE AS n
  FROM g
),
s AS (
  SELECT term, freq, 2 * (
      a * ln(a * n / (r * c))
      + CASE WHEN r > a THEN (r - a) * ln((r - a) * n / (r * (n - c))) ELSE 0 END
      + CASE WHEN c > a THEN (c - a) * ln((c - a) * n / ((n - r) * c)) ELSE 0 END
      + CASE WHEN n - r - c + a > 0 THEN (n - r - c + a) * ln((n - r - c + a) * n / ((n - r) * (n - c))) ELSE 0 END
    ) AS strength
  FROM t WHERE a >= 2 AND a * n > r * c
)
SELECT * FROM s WHERE strength >= 10.83
"""


def corpus_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring bigrams whose words follow each other significantly more often than chance."""
    return text.collocations(corpus_bigram_counts(spark, base_dir))


DOCUMENT_KEYWORDS_SQL = """
WITH w AS (
  SELECT doc_name, unnest(string_split_regex(lower(line), '[ \\t\\n\\x0B\\f\\r]+')) AS term FROM doc_lines
),
c AS (SELECT doc_name, term, count(*)::BIGINT AS freq FROM w WHERE term <> '' GROUP BY 1, 2),
s AS (
  SELECT doc_name, term, freq,
         round(freq * ln((SELECT count(DISTINCT doc_name) FROM c) / (count(*) OVER (PARTITION BY term))), 6) AS score
  FROM c
)
SELECT doc_name, term, freq, score, (row_number() OVER (PARTITION BY doc_name ORDER BY score DESC, term))::INTEGER AS pos
FROM s QUALIFY pos <= 10
"""


def document_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The words that set each document apart from the rest of the corpus."""
    return text.document_keywords(load(spark, base_dir, "doc_lines"), k)
