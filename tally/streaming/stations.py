"""Streaming versions of the station queries.

* ``start_slot_criticality``: weekly slot counts kept in the state store; a
  slot is a weekly grouping key, so no reading is ever too late.
* ``start_reading_dedup``: repeated deliveries dropped, first arrival kept.
* ``start_critical_stations``: slot counts in state, and after every batch
  the per-station result recomputed from the (small) slot table.
* ``start_hourly_fullness``: calendar-hour windows in event time that close
  once the watermark passes them, so late readings within the allowance
  still count and later ones are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators import stations as ops
from tally.streaming.logs import append_batch, latest, read_log

SLOT_SCHEMA = "station_id string, weekday string, hour int, n_readings bigint, n_full bigint, criticality double"
STATION_SCHEMA = (
    "station_id string, weekday string, hour int, criticality double, longitude double, latitude double"
)
READING_KEY = ["station_id", "ts", "used_slots", "free_slots"]


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_slot_criticality(
    readings: DataFrame, checkpoint: str, result_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Maintains ``(station_id, weekday, hour, n_readings, n_full, criticality)``.

    Readings pass the batch filters (valid time, both counts, not 0/0);
    repeats count each time, as in the batch query.
    """
    slots = ops.slot_criticality(ops.clean_readings(readings))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, result_dir, batch_id)

    writer = slots.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def read_slot_criticality(spark: SparkSession, result_dir: str) -> DataFrame:
    return latest(read_log(spark, result_dir, SLOT_SCHEMA, copies=True), ["station_id", "weekday", "hour"])


def start_reading_dedup(
    readings: DataFrame, checkpoint: str, output_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Appends each distinct reading once to a Parquet table, first arrival kept.

    Two rows are the same reading when all four columns are equal, nulls
    equal to nulls, the time compared as written. The seen readings are kept
    in the state store; the file sink's log makes every append happen once.
    """
    deduped = readings.dropDuplicates(READING_KEY)
    writer = (
        deduped.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def start_critical_stations(
    readings: DataFrame,
    stations: DataFrame,
    checkpoint: str,
    result_dir: str,
    threshold: float = 0.4,
    available_now: bool = False,
) -> StreamingQuery:
    """Keeps each station's most critical slot, with coordinates, current as readings arrive.

    Slot counts live in the state store. After each micro-batch the changed
    slots are logged, and the per-station result is recomputed from the
    current slot table (one row per station and weekly slot, so its size
    does not grow with the readings) and written in full for that batch.
    """
    slots = ops.slot_criticality(ops.clean_readings(readings))
    base = result_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_batch(batch, f"{base}/slots", batch_id)
        current = latest(
            read_log(spark, f"{base}/slots", SLOT_SCHEMA, before=batch_id + 1, copies=True),
            ["station_id", "weekday", "hour"],
        )
        best = ops.most_critical_slot(ops.critical_slots(current, threshold))
        placed = ops.attach_coordinates(best, stations).select(*[c.split()[0] for c in STATION_SCHEMA.split(", ")])
        append_batch(placed, f"{base}/stations", batch_id)
        append_batch(spark.range(1).select(F.lit(batch_id).alias("done")), f"{base}/commits", batch_id)

    writer = slots.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now)


def read_critical_stations(spark: SparkSession, result_dir: str) -> DataFrame:
    """The per-station result of the newest completed micro-batch."""
    base = result_dir.rstrip("/")
    commits = read_log(spark, f"{base}/commits", "done bigint")
    newest = commits.agg(F.max("batch_id")).scalar()
    rows = read_log(spark, f"{base}/stations", STATION_SCHEMA)
    return rows.filter(F.col("batch_id") == newest).drop("batch_id")


def _utc_instant(ntz: F.Column) -> F.Column:
    """The wall-clock time read as UTC: a zone-free instant usable as event time."""
    parts = [F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz), F.second(ntz)]
    return F.make_timestamp(*parts, timezone=F.lit("UTC"))


def _wallclock_of(instant: F.Column) -> F.Column:
    """Inverse of ``_utc_instant``: epoch seconds added to the zone-free epoch."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(instant))


def start_hourly_fullness(
    readings: DataFrame,
    checkpoint: str,
    output_dir: str,
    lateness: str = "6 hours",
    available_now: bool = False,
) -> StreamingQuery:
    """Share of full readings per station and calendar hour, in closing event-time windows.

    A window is emitted once the watermark (latest time seen minus
    ``lateness``) passes its end; readings later than that are dropped by
    design. Output rows: ``station_id, hour_start, hour_end`` (wall-clock),
    ``n_readings, n_full, share_full``.
    """
    clean = ops.clean_readings(readings).withColumn("event_time", _utc_instant(F.col("ts")))
    windows = (
        clean.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "station_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_readings"),
            F.count_if(F.col("free_slots") == 0).cast("bigint").alias("n_full"),
        )
    )
    out = windows.select(
        "station_id",
        _wallclock_of(F.col("window.start")).alias("hour_start"),
        _wallclock_of(F.col("window.end")).alias("hour_end"),
        "n_readings",
        "n_full",
        (F.col("n_full") / F.col("n_readings")).alias("share_full"),
    )
    writer = (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)
