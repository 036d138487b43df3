"""Readers for plain-text inputs: corpus lines, ``term<TAB>value`` records
and ``owner,item,…`` baskets.

Lines are split at LF only, so a carriage return stays part of its line and
the parsers decide what to do with it. Text files are splittable, so a large
input is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.operators.baskets import parse_baskets
from tally.operators.rows import project_fields
from tally.operators.text import frequency_records, key_value_records
from tally.sinks.text import NULL


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``line`` per line of a file, or of every file in a folder."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_key_values(spark: SparkSession, path: str, strip_cr: bool = True) -> DataFrame:
    """``(term, raw_value)``: each line split at its first tab, value passed through as text.

    One trailing CR is removed from raw input; pass ``strip_cr=False`` to
    read back lines this library wrote, whose values are already clean.
    """
    return key_value_records(read_lines(spark, path), strip_cr=strip_cr).select("term", "raw_value")


def read_frequencies(spark: SparkSession, path: str) -> DataFrame:
    """``(term, freq)`` from ``term<TAB>integer`` lines; malformed records are dropped."""
    return frequency_records(read_lines(spark, path)).select("term", "freq")


def read_pair_frequencies(spark: SparkSession, path: str) -> DataFrame:
    """``(item_a, item_b, freq)`` from ``a,b<TAB>freq`` lines."""
    recs = frequency_records(read_lines(spark, path))
    parts = F.split("term", ",", 2)
    return recs.select(F.get(parts, 0).alias("item_a"), F.get(parts, 1).alias("item_b"), "freq")


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Tab-separated records that ``write_records`` wrote, with the types of ``schema``."""
    fields = project_fields(read_lines(spark, path), "\t", {f.name: i for i, f in enumerate(schema)})
    return fields.select(*[F.nullif(F.col(f.name), F.lit(NULL)).cast(f.dataType).alias(f.name) for f in schema])


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """``(basket_id, items)`` from ``owner,item,item,…`` lines, repeated items kept."""
    return parse_baskets(read_lines(spark, path)).select("basket_id", "items")
