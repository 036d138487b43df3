"""Delimited files with a header: names from the header, types from all values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import parse_integer
from tally.functions.time import parse_wallclock

# A number in decimal or exponent notation.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


#: Types from the narrowest to the widest, each with its strict parser; what fits none stays text.
PARSERS = {"bigint": parse_integer, "double": _number, "timestamp": parse_wallclock}


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Reads a delimited file naming columns from its header line; every column is text.

    Quotes are ordinary characters. Of several files each has the header.
    """
    return spark.read.options(header="true", sep=sep, inferSchema="false", quote="").csv(path)


def column_types(table: DataFrame) -> DataFrame:
    """``(position, column_name, data_type)`` of a table whose columns are all text.

    The type is the first of ``PARSERS`` that every non-empty value fits, else
    ``string``, as for a column without values. All values count, in one pass
    that keeps a few flags per column and task.
    """
    flags = []
    for i, name in enumerate(table.columns):
        value = F.col(f"`{name}`")
        filled = value.isNotNull() & (value != "")
        # Null while no value has been seen.
        fits = [F.when(F.bool_and(F.when(filled, parse(value).isNotNull())), F.lit(t)) for t, parse in PARSERS.items()]
        flags.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), F.coalesce(*fits, F.lit("string")).alias("data_type")))
    return table.agg(F.array(*flags).alias("_c")).select(F.explode("_c").alias("_c")).select("_c.*")


def read_typed(spark: SparkSession, path: str, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """A delimited file as a table with inferred types, and the types from ``column_types``.

    Times become ``TIMESTAMP_NTZ``; empty values are null except in text columns.
    """
    table = read_delimited(spark, path, sep)
    types = column_types(table)
    # One row per column.
    parsed = [PARSERS.get(t, lambda c: c)(F.col(f"`{name}`")).alias(name) for _, name, t in sorted(types.collect())]
    return table.select(*parsed), types
