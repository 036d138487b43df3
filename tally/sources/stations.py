"""Readers for the tab-separated occupancy register and station file.

Both files have a header line. Fields are read as text by position, so a
header repeated mid-file is recognised by value and dropped before any
value is converted; a station whose name contains the header's words stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import strip_trailing_cr
from tally.operators.rows import drop_header, project_fields
from tally.sources.text import read_lines

# Header lines of the two files as they are written.
REGISTER_HEADER = "station_id\tts\tused_slots\tfree_slots"
STATIONS_HEADER = "id\tlon\tlat\tname"


def _fields(spark: SparkSession, path: str, header: str, names: list[str]) -> DataFrame:
    """The first fields of every line but the header's, as text."""
    lines = read_lines(spark, path).withColumn("line", strip_trailing_cr("line"))
    return project_fields(drop_header(lines, "equals", header), "\t", {name: i for i, name in enumerate(names)})


def read_register(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """Raw readings ``(station_id, ts, used_slots, free_slots)`` from the register.

    Lines equal to ``header`` are dropped wherever they occur. The time stays
    text for the parser; counts that are empty or not integers become null,
    so the parser can quarantine them.
    """
    names = ["station_id", "ts", "used_slots", "free_slots"]
    fields = _fields(spark, path, REGISTER_HEADER if header is None else header, names)
    counts = {c: F.when(F.col(c).rlike(r"\A[+-]?[0-9]+\z"), F.col(c).try_cast("int")) for c in names[2:]}
    return fields.withColumns(counts)


def read_stations(spark: SparkSession, path: str, header: str = STATIONS_HEADER) -> DataFrame:
    """``(station_id, longitude, latitude)`` from fields 0, 1 and 2; later fields are ignored.

    Only lines equal to ``header`` are dropped.
    """
    fields = _fields(spark, path, header, ["station_id", "longitude", "latitude"])
    return fields.withColumns({c: F.col(c).try_cast("double") for c in ("longitude", "latitude")})
