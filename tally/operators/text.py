"""Word and bigram counting, term-frequency records, prefix profiles.

All operators are lazy DataFrame-to-DataFrame functions built from Spark
built-ins. Counting runs as a partial (map-side) aggregate followed by one
shuffle on the term, so a very frequent term never lands on one task as raw
rows: each task sends at most one partial count per term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import (
    bigram_terms,
    frequency_bucket,
    has_word,
    parse_integer,
    split_first_tab,
    strip_trailing_cr,
    tokenize,
)


def words(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row ``term`` per token occurrence (lower-cased, punctuation kept)."""
    return lines.select(F.explode(tokenize(col)).alias("term"))


def bigrams(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row ``term`` per bigram occurrence; bigrams never span lines."""
    return lines.select(F.explode(bigram_terms(tokenize(col))).alias("term"))


def term_counts(terms: DataFrame, col: str = "term") -> DataFrame:
    """``(term, freq)``: occurrences of each distinct term."""
    return terms.groupBy(F.col(col).alias("term")).agg(F.count(F.lit(1)).alias("freq"))


def word_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(term, freq)`` for every token of the corpus."""
    return term_counts(words(lines, col))


def bigram_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(term, freq)`` for every bigram of the corpus."""
    return term_counts(bigrams(lines, col))


def key_value_records(df: DataFrame, col: str = "line", strip_cr: bool = True) -> DataFrame:
    """Adds ``term`` and ``raw_value``: the line split at its first tab.

    One trailing CR is removed first (unless ``strip_cr`` is false). Nothing
    is trimmed or parsed; a line without a tab gives ``raw_value = ''``.
    Also adds ``has_tab``.
    """
    line = strip_trailing_cr(col) if strip_cr else F.col(col)
    key, value, has_tab = split_first_tab(line)
    return df.withColumn("term", key).withColumn("raw_value", value).withColumn("has_tab", has_tab)


def frequency_records(df: DataFrame, col: str = "line", keep_malformed: bool = False) -> DataFrame:
    """Parses ``term<TAB>integer`` records into ``term`` and ``freq``.

    A record is well formed when it has a tab and its value is an optional
    sign and ASCII digits fitting 64 bits. Malformed records are dropped,
    unless ``keep_malformed`` is set, in which case they stay with a null
    ``freq`` (to count or quarantine them).
    """
    kv = key_value_records(df, col)
    parsed = kv.withColumn("freq", F.when(F.col("has_tab"), parse_integer("raw_value")))
    if not keep_malformed:
        parsed = parsed.filter(F.col("freq").isNotNull())
    return parsed


def prefix_predicate(term: Column | str, prefix: str) -> Column:
    """Literal, case-sensitive prefix test; an empty prefix keeps everything."""
    t = F.col(term) if isinstance(term, str) else term
    if prefix == "":
        return t.isNotNull()
    return t.startswith(prefix)


def filter_prefix(df: DataFrame, prefix: str, col: str = "term") -> DataFrame:
    """Rows whose ``col`` starts with ``prefix``; reaches a Parquet scan as ``StringStartsWith``."""
    return df.filter(prefix_predicate(col, prefix))


def word_predicate(term: Column | str, word: str) -> Column:
    """First or second word of a bigram equals ``word`` (see ``has_word``)."""
    return has_word(term, word)


def filter_bigrams_by_word(df: DataFrame, word: str, col: str = "term") -> DataFrame:
    """Bigrams having ``word`` as their first or second word; not a substring test."""
    return df.filter(word_predicate(col, word))


def frequency_summary(freqs: DataFrame, col: str = "freq") -> DataFrame:
    """One row ``(n_rows, max_freq)``; ``max_freq`` is null for no rows."""
    return freqs.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.max(col).cast("bigint").alias("max_freq"),
    )


def near_max_terms(freqs: DataFrame, ratio: float = 0.8, col: str = "freq") -> DataFrame:
    """Rows with ``freq > ratio * max(freq)``; a row exactly on the threshold is excluded.

    The maximum stays inside the plan as a scalar subquery: Spark computes
    the one-row aggregate first (partial maxima per task, one merge) and
    feeds the value into the filter, with no join and no round trip of data
    through the application. Comparison is in double precision; with no rows
    the maximum is null and nothing passes.
    """
    top = freqs.agg(F.max(col).cast("double")).scalar()
    return freqs.filter(F.col(col).cast("double") > F.lit(float(ratio)) * top)


def frequency_histogram(freqs: DataFrame, col: str = "freq", width: int = 100, buckets: int = 6) -> DataFrame:
    """``(bucket, n_terms)``: rows per ``Group k`` label; empty buckets are absent."""
    return freqs.groupBy(frequency_bucket(col, width, buckets).alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_terms")
    )



def collocations(counts: DataFrame, min_count: int = 2, min_strength: float = 10.83) -> DataFrame:
    """``(term, freq, strength)``: bigrams whose words meet significantly more often than chance.

    ``counts`` has the bigrams and their ``freq``. ``strength`` is the
    log-likelihood ratio of the two-by-two table of first and second words;
    10.83 is exceeded by chance in fewer than one of a thousand cases. Both
    marginals are sums over the distinct bigrams, not over the corpus.
    """
    pairs = counts.select("term", "freq", F.split_part("term", F.lit(" "), F.lit(1)).alias("_x"), F.split_part("term", F.lit(" "), F.lit(2)).alias("_y"))
    firsts = pairs.groupBy("_x").agg(F.sum("freq").cast("double").alias("_row"))
    seconds = pairs.groupBy("_y").agg(F.sum("freq").cast("double").alias("_column"))
    total = counts.agg(F.sum("freq").cast("double").alias("_all"))
    # One row.
    table = pairs.filter(F.col("freq") >= min_count).join(firsts, "_x").join(seconds, "_y").crossJoin(F.broadcast(total))
    a, row, column, every = F.col("freq").cast("double"), F.col("_row"), F.col("_column"), F.col("_all")

    def part(cell: Column, rows: Column, columns: Column) -> Column:
        return F.when(cell > 0, cell * F.ln(cell * every / (rows * columns))).otherwise(0.0)

    strength = 2 * (
        part(a, row, column)
        + part(row - a, row, every - column)
        + part(column - a, every - row, column)
        + part(every - row - column + a, every - row, every - column)
    )
    found = table.filter(a * every > row * column).select("term", "freq", strength.alias("strength"))
    return found.filter(F.col("strength") >= min_strength)


def document_keywords(lines: DataFrame, k: int = 10, doc: str = "doc_name", col: str = "line") -> DataFrame:
    """``(doc_name, term, freq, score, pos)``: the ``k`` words that set each document apart.

    The score is the word's count in the document times the logarithm of the
    share of documents without counting those that hold it, ``freq * ln(D /
    df)``, rounded half up to six decimals; ties go to the smaller word.
    Documents without words count neither in ``D`` nor in the result.
    """
    words_of = lines.select(F.col(doc).alias("doc_name"), F.explode(tokenize(col)).alias("term"))
    counts = words_of.groupBy("doc_name", "term").agg(F.count(F.lit(1)).alias("freq"))
    held = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    # One row.
    documents = F.broadcast(counts.select("doc_name").distinct().agg(F.count(F.lit(1)).alias("_d")))
    score = F.round(F.col("freq") * F.ln(F.col("_d") / F.col("_df")), 6)
    scored = counts.join(held, "term").crossJoin(documents).select("doc_name", "term", "freq", score.alias("score"))
    order = Window.partitionBy("doc_name").orderBy(F.desc("score"), F.asc("term"))
    return scored.withColumn("pos", F.row_number().over(order)).filter(F.col("pos") <= k)
