"""Running word and bigram counts over corpus lines that arrive as a stream.

The per-term totals live in Spark's state store under the checkpoint, so
a restarted job resumes where it stopped and no line is counted twice.
After each micro-batch the terms whose totals changed are appended to the
result log (see ``tally.streaming.logs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tally.operators.text import bigrams, term_counts, words
from tally.streaming.logs import append_batch, latest, read_log


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_term_counts(
    lines: DataFrame, checkpoint: str, result_dir: str, kind: str = "bigrams", available_now: bool = False
) -> StreamingQuery:
    """Starts counting the bigrams (``kind='bigrams'``) or tokens (``'words'``) of a stream of lines.

    ``lines`` is a streaming DataFrame with a ``line`` column. With
    ``available_now`` the query processes what has arrived and stops.
    """
    terms = bigrams(lines) if kind == "bigrams" else words(lines)
    counts = term_counts(terms)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, result_dir, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(f"{kind}_counts")
        .foreachBatch(write)
    )
    return _trigger(writer, available_now).start()


def read_term_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current ``(term, freq)`` table of a running or finished count."""
    return latest(read_log(spark, result_dir, "term string, freq bigint", copies=True), ["term"])
