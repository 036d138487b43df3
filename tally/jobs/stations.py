"""Station jobs over the tab-separated register and station file."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tally.jobs.common import JobResult, records_result
from tally.operators import stations as ops
from tally.operators.alternatives import nearest_alternatives
from tally.operators.periods import full_periods
from tally.plans.stations import critical_stations_by_sql
from tally.sinks.text import write_document
from tally.sources.delimited import read_delimited, read_typed
from tally.sources.stations import read_register, read_stations
from tally.sources.text import read_lines


def register_ingest_job(spark: SparkSession, input_path: str, typed_path: str, quarantine_path: str) -> JobResult:
    """Parses the raw register into typed readings and sets unparsable rows aside.

    Typed readings ``(station_id, ts TIMESTAMP_NTZ, used_slots, free_slots)``
    and the quarantined raw rows are written as two Parquet tables.
    """
    typed, bad = ops.parse_register(read_register(spark, input_path))
    typed.write.mode("errorifexists").parquet(typed_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    out_typed = spark.read.parquet(typed_path)
    out_bad = spark.read.parquet(quarantine_path)
    result = JobResult(
        outputs={"typed": out_typed, "quarantined": out_bad},
        counters={"typed": out_typed.count(), "quarantined": out_bad.count()},
    )
    return result.report("register_ingest")


def critical_stations_job(
    spark: SparkSession, readings_path: str, stations_path: str, output_path: str, threshold: float = 0.4
) -> JobResult:
    """Writes one KML 2.2 document of each station's most critical weekday-hour slot.

    Broken readings (both counts 0), readings with a missing count and
    readings with an unparsable time are dropped; a slot is critical when
    at least ``threshold`` of its readings found the station full. Each
    critical station keeps one slot (highest criticality, then lowest hour,
    then weekday name first alphabetically) and is joined to its
    coordinates; stations without coordinates vanish. The document is one
    text file: opening line, one placemark per station by id, closing line.
    """
    clean = ops.clean_readings(read_register(spark, readings_path))
    best = ops.most_critical_slot(ops.critical_slots(ops.slot_criticality(clean), threshold))
    placed = ops.attach_coordinates(best, read_stations(spark, stations_path))
    stations = placed.select("station_id", "weekday", "hour", "criticality", "longitude", "latitude")
    write_document(ops.kml_lines(stations), output_path)
    lines = read_lines(spark, output_path)
    return JobResult(outputs={"kml": lines})


def critical_stations_sql_job(
    spark: SparkSession, readings_path: str, stations_path: str, output_path: str, threshold: float = 0.4
) -> JobResult:
    """The critical-station search as SQL over files whose columns are named by their headers.

    Writes the stations, ties kept, as tab-separated records.

    The register's header must name ``station_id``, ``ts``, ``used_slots``
    and ``free_slots``; the station file's first three columns are taken as
    id, longitude and latitude whatever their header names.
    """
    readings = read_delimited(spark, readings_path)
    stations_raw = read_delimited(spark, stations_path)
    first = stations_raw.columns
    stations = stations_raw.select(
        F.col(first[0]).alias("station_id"),
        F.col(first[1]).cast("double").alias("longitude"),
        F.col(first[2]).cast("double").alias("latitude"),
    )
    return records_result("stations", critical_stations_by_sql(spark, readings, stations, threshold), output_path)


def typed_tables_job(spark: SparkSession, output_dir: str, **inputs: str) -> JobResult:
    """Turns delimited files into Parquet tables with column types inferred from all values.

    ``inputs`` maps table names to paths. Each table is written to a folder of
    its name under ``output_dir``. The output ``types`` lists ``(table_name,
    position, column_name, data_type)``.
    """
    outputs, types = {}, None
    for name, path in inputs.items():
        table, found = read_typed(spark, path)
        table.write.mode("errorifexists").parquet(f"{output_dir.rstrip('/')}/{name}")
        outputs[name] = spark.read.parquet(f"{output_dir.rstrip('/')}/{name}")
        found = found.select(F.lit(name).alias("table_name"), "*")
        types = found if types is None else types.unionByName(found)
    return JobResult(outputs=outputs | {"types": types})


def alternative_stations_job(
    spark: SparkSession, readings_path: str, stations_path: str, output_path: str, threshold: float = 0.4
) -> JobResult:
    """Writes for each critically full slot the nearest station that is not critical then."""
    slots = ops.slot_criticality(ops.clean_readings(read_register(spark, readings_path)))
    found = nearest_alternatives(slots, read_stations(spark, stations_path), threshold)
    return records_result("alternatives", found, output_path)


def full_periods_job(spark: SparkSession, input_path: str, output_path: str) -> JobResult:
    """Writes each period during which a station stayed full."""
    return records_result("periods", full_periods(ops.clean_readings(read_register(spark, input_path))), output_path)
