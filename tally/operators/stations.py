"""Station occupancy: cleaning readings, weekly slot criticality, the most
critical slot per station, coordinates and KML placemarks.

The slot (weekday, hour) repeats every week, so it is a grouping key and
not a time window. The heavy work is one partial-then-final aggregate over
the readings; everything after it runs on one row per station and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.kml import KML_CLOSE, KML_OPEN, placemark
from tally.functions.numbers import exact_at_least
from tally.functions.time import hour_of, parse_wallclock, slot_label, weekday_name
from tally.operators.rows import ranked


def typed_readings(readings: DataFrame) -> DataFrame:
    """Adds ``ts_parsed``: the reading time as ``TIMESTAMP_NTZ``, null when unparsable."""
    return readings.withColumn("ts_parsed", parse_wallclock("ts"))


def parse_register(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits raw readings into ``(typed, quarantined)``.

    ``typed`` holds ``(station_id, ts, used_slots, free_slots)`` with ``ts`` a
    wall-clock ``TIMESTAMP_NTZ``, for rows with a valid time and both counts
    present; broken 0/0 readings and repeats stay. ``quarantined`` holds the
    other rows unchanged.
    """
    t = typed_readings(readings)
    good = F.col("ts_parsed").isNotNull() & F.col("used_slots").isNotNull() & F.col("free_slots").isNotNull()
    typed = t.filter(good).select(
        "station_id", F.col("ts_parsed").alias("ts"), F.col("used_slots").cast("int"), F.col("free_slots").cast("int")
    )
    quarantined = t.filter(~good).drop("ts_parsed")
    return typed, quarantined


def drop_invalid_readings(readings: DataFrame) -> DataFrame:
    """Drops a reading only when used and free slots are both 0 (a broken reading)."""
    return readings.filter(~((F.col("used_slots") == 0) & (F.col("free_slots") == 0)))


def keep_partly_filled(readings: DataFrame) -> DataFrame:
    """Readings where neither count is 0 nor null: the station is neither empty nor full.

    It removes every full reading, so it must never feed ``slot_criticality``.
    """
    return readings.filter(
        F.col("used_slots").isNotNull()
        & F.col("free_slots").isNotNull()
        & (F.col("used_slots") != 0)
        & (F.col("free_slots") != 0)
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings that count towards criticality: valid time, both counts, not 0/0.

    Returns ``(station_id, ts, used_slots, free_slots)`` with ``ts`` parsed.
    """
    typed, _ = parse_register(readings)
    return drop_invalid_readings(typed)


def with_slot(readings: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds ``weekday`` (full English name), ``hour`` and ``slot_label``."""
    return (
        readings.withColumn("weekday", weekday_name(ts))
        .withColumn("hour", hour_of(ts))
        .withColumn("slot_label", slot_label(ts))
    )


def slot_criticality(clean: DataFrame) -> DataFrame:
    """``(station_id, weekday, hour, n_readings, n_full, criticality)`` pooled over all weeks.

    ``criticality = n_full / n_readings`` where full means ``free_slots = 0``.
    """
    slotted = clean.select(
        "station_id", weekday_name("ts").alias("weekday"), hour_of("ts").alias("hour"), "free_slots"
    )
    agg = slotted.groupBy("station_id", "weekday", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_readings"),
        F.count_if(F.col("free_slots") == 0).cast("bigint").alias("n_full"),
    )
    return agg.withColumn("criticality", F.col("n_full").cast("double") / F.col("n_readings").cast("double"))


def critical_slots(slots: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Slots with ``criticality >= threshold``, compared as exact ratios."""
    return slots.filter(exact_at_least(F.col("n_full"), F.col("n_readings"), threshold))


def most_critical_slot(slots: DataFrame) -> DataFrame:
    """One slot per station: highest criticality, then lowest hour, then weekday name first alphabetically.

    Equal ratios divide to the same double, so they tie. The choice is a
    ``min`` over a struct ordered by that rule, an aggregate with a partial
    stage rather than a sort of each station's slots.
    """
    key = F.struct((-F.col("criticality")).alias("neg"), "hour", "weekday", "criticality")
    best = slots.groupBy("station_id").agg(F.min(key).alias("_b"))
    return best.select("station_id", "_b.weekday", "_b.hour", "_b.criticality")


def peak_slots_with_ties(slots: DataFrame) -> DataFrame:
    """Every slot reaching its station's highest criticality, ties kept."""
    peak = slots.groupBy("station_id").agg(F.max("criticality").alias("criticality"))
    return slots.join(peak, ["station_id", "criticality"], "left_semi")


def attach_coordinates(slots: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner join on ``station_id``: a station without coordinates disappears."""
    return slots.join(stations.select("station_id", "longitude", "latitude"), "station_id", "inner")


def kml_lines(placed: DataFrame) -> DataFrame:
    """``(line_no, line)`` of one KML document: opening line, one placemark per station
    in ascending ``station_id`` (as a string), closing line.

    The opening and closing lines are ranked together with the placemarks
    under one order key (section, then station id), so every line number,
    the closing one included, comes from a single distributed ranking and
    no step gathers the stations into one task before the final write.
    """
    spark = placed.sparkSession
    marks = placed.select(
        F.lit(1).alias("_section"),
        F.col("station_id").cast("string").alias("_key"),
        placemark("station_id", "weekday", "hour", "criticality", "longitude", "latitude").alias("line"),
    )
    head = spark.range(1).select(F.lit(0).alias("_section"), F.lit("").alias("_key"), F.lit(KML_OPEN).alias("line"))
    tail = spark.range(1).select(F.lit(2).alias("_section"), F.lit("").alias("_key"), F.lit(KML_CLOSE).alias("line"))
    doc = head.unionByName(marks).unionByName(tail)
    numbered = ranked(doc, [F.asc("_section"), F.asc("_key")])
    return numbered.select(F.col("pos").cast("int").alias("line_no"), "line")
