"""Readers for the ten-column review CSV.

Fields may hold commas, doubled double quotes and line breaks, so the file
is parsed as real CSV (multi-line records). Only an unquoted empty field is
null; a quoted ``""`` is the empty string. Header rows are dropped only
where the whole record equals the header, wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV header and the columns it maps to, in file order.
REVIEW_CSV_HEADER = (
    "Id", "ProductId", "UserId", "ProfileName", "HelpfulnessNumerator",
    "HelpfulnessDenominator", "Score", "Time", "Summary", "Text",
)
REVIEW_COLUMNS = (
    ("review_id", "bigint"), ("product_id", "string"), ("user_id", "string"), ("profile_name", "string"),
    ("helpfulness_numerator", "int"), ("helpfulness_denominator", "int"), ("score", "string"),
    ("review_time", "bigint"), ("summary", "string"), ("review_text", "string"),
)

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed reviews from CSV files with the ten-column header.

    The schema is declared, never inferred: every field is first read as
    text so a header line anywhere can be recognised and dropped, then cast
    to its declared type.
    """
    text_schema = ", ".join(f"c{i} string" for i in range(len(REVIEW_COLUMNS)))
    raw = (
        spark.read.schema(text_schema)
        .options(header="false", multiLine="true", mode="FAILFAST", **CSV_OPTIONS)
        # No text stands for null: only an unquoted empty field is null.
        .option("nullValue", None)
        .csv(path)
    )
    is_header = F.lit(True)
    for i, name in enumerate(REVIEW_CSV_HEADER):
        is_header = is_header & F.coalesce(F.col(f"c{i}") == name, F.lit(False))
    typed = [F.col(f"c{i}").cast(t).alias(n) for i, (n, t) in enumerate(REVIEW_COLUMNS)]
    return raw.filter(~is_header).select(*typed)


def read_review_fields_positional(spark: SparkSession, path: str) -> DataFrame:
    """Review lines split at every comma with quotes ignored, fields taken by position.

    This is the naive reading of simple mappers: a comma inside a quoted
    field shifts every later field, and a record spanning lines becomes
    several rows. Lines equal to the header are dropped. Returns
    ``(line, n_fields, review_id, product_id, user_id, score)`` with the
    fields at positions 0, 1, 2 and 6, as text.
    """
    from tally.sources.text import read_lines

    header = ",".join(REVIEW_CSV_HEADER)
    lines = read_lines(spark, path).filter(F.col("line") != header)
    f = F.split("line", ",", -1)
    return lines.select(
        "line",
        F.size(f).cast("bigint").alias("n_fields"),
        F.get(f, 0).alias("review_id"),
        F.get(f, 1).alias("product_id"),
        F.get(f, 2).alias("user_id"),
        F.get(f, 6).alias("score"),
    )


def read_reviews(spark: SparkSession, path: str, quoted: bool = True, require_score: bool = True) -> DataFrame:
    """``(review_id, product_id, user_id, score)`` from the review CSV.

    ``quoted`` parses real CSV; ``quoted=False`` splits every line at every
    comma and takes fields 0, 1, 2 and 6, as simple mappers do (a comma in a
    quoted field then shifts the score). With ``require_score`` only rows
    whose score is a plain decimal number are kept, the score as a double;
    without it every row stays and the score stays text.
    """
    from tally.operators.ratings import valid_reviews

    if quoted:
        rows = read_reviews_csv(spark, path).select("review_id", "product_id", "user_id", "score")
    else:
        rows = read_review_fields_positional(spark, path).select(
            F.col("review_id").try_cast("bigint").alias("review_id"), "product_id", "user_id", "score"
        )
    return valid_reviews(rows) if require_score else rows
