"""Forecasting how likely a station is to be full in each weekday-hour slot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.time import WEEKDAYS
from tally.operators.stations import slot_criticality


def fullness_forecast(clean: DataFrame, slot_weight: float = 5.0, station_weight: float = 20.0) -> DataFrame:
    """``(station_id, weekday, hour, p_full)`` for every station and each of the 168 slots.

    ``clean`` holds the past readings, from ``clean_readings``. A slot's share
    of full readings is drawn towards the share of its station as if
    ``slot_weight`` readings had shown that, and the station's towards the
    share of all stations in the same way. Slots with few readings or none thus
    take over what is known of their station.
    """
    slots = slot_criticality(clean)
    stations = slots.groupBy("station_id").agg(F.sum("n_full").alias("_full"), F.sum("n_readings").alias("_all"))
    # One row.
    overall = F.broadcast(stations.agg((F.sum("_full") / F.sum("_all")).alias("_share")))
    usual = (F.col("_full") + station_weight * F.col("_share")) / (F.col("_all") + station_weight)
    week = F.explode(F.array(*[F.lit(d) for d in WEEKDAYS])).alias("weekday")
    every = stations.crossJoin(overall).select("station_id", usual.alias("_usual"), week)
    every = every.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    seen = every.join(slots.select("station_id", "weekday", "hour", "n_full", "n_readings"), ["station_id", "weekday", "hour"], "left")
    full, readings = F.coalesce("n_full", F.lit(0)), F.coalesce("n_readings", F.lit(0))
    share = (full + slot_weight * F.col("_usual")) / (readings + slot_weight)
    return seen.select("station_id", "weekday", "hour", share.alias("p_full"))
