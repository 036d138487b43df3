"""Loading the Parquet tables a deployment keeps its raw inputs in.

Each raw input is one Parquet dataset named after the table under a base
folder: ``doc_lines``, ``freq_lines``, ``basket_lines``, ``reviews``,
``stations`` and ``readings``. The base folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("doc_lines", "freq_lines", "basket_lines", "reviews", "stations", "readings")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Reads table ``name``; column pruning and filters reach the Parquet scan.

    ``partitions`` spreads the rows evenly over that many tasks. That costs a
    shuffle and pays only for a table stored as very few row groups.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return df.repartition(partitions) if partitions else df
