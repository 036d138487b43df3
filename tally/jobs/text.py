"""Text jobs: corpus counts, record filters with counters, prefix profile.

Each job reads text files from an input path, writes ``term<TAB>value``
lines to output folders that must not exist yet, and returns its outputs
read back from those folders together with its counters.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tally.jobs.common import JobResult, records_result
from tally.operators import rows, text
from tally.sinks.text import write_key_values, write_lines
from tally.sources.checkpoints import RoundFiles
from tally.sources.text import read_frequencies, read_key_values, read_lines


def bigram_count_job(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Counts every two-word sequence of the corpus into ``term<TAB>freq`` files."""
    write_key_values(text.bigram_counts(read_lines(spark, input_path)), output_path, ["term"], "freq")
    return JobResult(outputs={"counts": read_frequencies(spark, output_path)})


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Counts every token of the corpus, punctuation kept, into ``term<TAB>freq`` files.

    The output is the word-frequency file that the prefix jobs read.
    """
    write_key_values(text.word_counts(read_lines(spark, input_path)), output_path, ["term"], "freq")
    return JobResult(outputs={"counts": read_frequencies(spark, output_path)})


def _filter_records_job(spark, input_path, output_path, predicate, name) -> JobResult:
    records = text.key_value_records(read_lines(spark, input_path))
    kept, counts = rows.observed_filter(records, predicate, name)
    write_key_values(kept, output_path, ["term"], "raw_value")
    counters = counts.get
    result = JobResult(
        outputs={"records": read_key_values(spark, output_path, strip_cr=False)},
        counters={"selected": counters["selected"], "discarded": counters["discarded"]},
    )
    return result.report(name)


def prefix_filter_job(spark: SparkSession, input_path: str, output_path: str, prefix: str = "ho") -> JobResult:
    """Keeps the records whose term starts with ``prefix``; counts kept and dropped records.

    Values are passed through as text. Both counters come from the same pass
    that writes the output.
    """
    return _filter_records_job(spark, input_path, output_path, text.prefix_predicate("term", prefix), "prefix_filter")


def word_search_job(spark: SparkSession, input_path: str, output_path: str, word: str = "like") -> JobResult:
    """Keeps the bigram records with ``word`` as first or second word; counts kept and dropped."""
    return _filter_records_job(spark, input_path, output_path, text.word_predicate("term", word), "word_search")


def prefix_profile_job(
    spark: SparkSession, prefix: str, input_path: str, output_dir: str, ratio: float = 0.8
) -> JobResult:
    """Profiles the word records with ``prefix``.

    Writes four outputs under ``output_dir``: ``records`` (kept records as
    ``term<TAB>freq``), ``near_max`` (terms with ``freq > ratio * max``, one
    per line), ``histogram`` (``bucket<TAB>n_terms``) and ``summary``
    (``n_rows<TAB>max_freq``). The kept records are written first and the
    later steps read them back, so the raw input is scanned once.
    """
    base = output_dir.rstrip("/")
    kept = text.filter_prefix(text.frequency_records(read_lines(spark, input_path)), prefix)
    write_key_values(kept, f"{base}/records", ["term"], "freq")
    records = read_frequencies(spark, f"{base}/records")
    summary = text.frequency_summary(records)
    write_key_values(summary, f"{base}/summary", ["n_rows"], "max_freq")
    write_lines(text.near_max_terms(records, ratio), f"{base}/near_max", "term")
    write_key_values(text.frequency_histogram(records), f"{base}/histogram", ["bucket"], "n_terms")
    stats = read_frequencies(spark, f"{base}/summary").first()
    hist = read_frequencies(spark, f"{base}/histogram").select(
        F.col("term").alias("bucket"), F.col("freq").alias("n_terms")
    )
    near = read_lines(spark, f"{base}/near_max").withColumnRenamed("line", "term")
    result = JobResult(
        outputs={"records": records, "near_max": near, "histogram": hist},
        counters={
            "n_rows": int(stats.term) if stats else 0,
            "max_freq": stats.freq if stats else None,
            "n_near_max": near.count(),
        },
    )
    return result.report("prefix_profile")


def collocation_job(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Writes the corpus's collocations as ``term<TAB>freq<TAB>strength`` lines."""
    # The counts feed four sums, so they are made once.
    counts = RoundFiles(spark, "bigrams").save(text.bigram_counts(read_lines(spark, input_path)), "counts")
    return records_result("collocations", text.collocations(counts), output_path)


def document_keywords_job(spark: SparkSession, input_path: str, output_path: str, k: int = 10) -> JobResult:
    """Writes each document's ``k`` keywords with their counts, scores and ranks.

    An input line is a document's name, a tab and one line of its text.
    """
    lines = read_key_values(spark, input_path, strip_cr=False)
    return records_result("keywords", text.document_keywords(lines, k, "term", "raw_value"), output_path)
