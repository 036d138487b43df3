"""The nearest station that still has free docks when another one is full.

Stations lie in the cells of a grid over space, not over degrees, so neither
the poles nor the date line are special. A slot is compared with the stations
in the cells around its own. What has no near enough match there is searched
again with larger cells, until the cells cover the Earth; no step compares
all stations with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import exact_at_least
from tally.sources.checkpoints import RoundFiles

EARTH_RADIUS = 6_371_000
#: Edge of the first cells in metres, and the factor by which later ones are larger.
FIRST_CELL, WIDER = 1_000, 4


def great_circle_metres(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Distance on the sphere between two points in degrees, rounded half up to whole metres."""
    half_lat, half_lon = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return F.floor(2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(h))) + 0.5)


def _cells(edge: int) -> list[Column]:
    """The grid cell of a point, per axis."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(axis * EARTH_RADIUS / edge) for axis in axes]


def nearest_alternatives(slots: DataFrame, stations: DataFrame, threshold: float = 0.4) -> DataFrame:
    """For each critical slot, the nearest station that is not critical at that time.

    ``slots`` comes from ``slot_criticality``; stations without coordinates
    take no part. Adds ``alternative_id``, ``alternative_criticality`` and
    ``distance_m`` to the critical slots' ``(station_id, weekday, hour,
    criticality)``; the three are null where every station with readings in
    that slot is critical. Equal distances go to the smaller id.
    """
    known = stations.filter("longitude IS NOT NULL AND latitude IS NOT NULL").select("station_id", "longitude", "latitude")
    placed = slots.join(known, "station_id").withColumn("_full", exact_at_least(F.col("n_full"), F.col("n_readings"), threshold))
    store = RoundFiles(slots.sparkSession, "alternatives")
    placed = store.save(placed.select(*known.columns, "weekday", "hour", "criticality", "_full"), "slots")
    free = placed.filter(~F.col("_full")).select(
        "weekday", "hour", F.struct(*known.columns, "criticality").alias("_other"), "longitude", "latitude"
    )
    waiting = placed.filter("_full").drop("_full")
    found, edge = [], FIRST_CELL
    while True:
        last = edge > 2 * EARTH_RADIUS
        cells = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(_cells(edge))])
        here = free.select("weekday", "hour", "_other", cells.alias("_cell"))
        step = F.array(F.lit(-1), F.lit(0), F.lit(1))
        around = waiting.select("*", *[c.alias(f"_{i}") for i, c in enumerate(_cells(edge))])
        for i in range(3):
            around = around.withColumn("_step", F.explode(step)).withColumn(f"_{i}", F.col(f"_{i}") + F.col("_step")).drop("_step")
        around = around.withColumn("_cell", F.struct("_0", "_1", "_2"))
        metres = great_circle_metres(F.col("longitude"), F.col("latitude"), F.col("_other.longitude"), F.col("_other.latitude"))
        choice = F.struct(metres.alias("distance_m"), F.col("_other.station_id").alias("id"), F.col("_other.criticality").alias("criticality"))
        best = around.join(here, ["weekday", "hour", "_cell"], "left").groupBy(*waiting.columns)
        best = store.save(best.agg(F.min(F.when(F.col("_other").isNotNull(), choice)).alias("_best")), "nearest")
        # Whatever lies outside the cells around is more than one edge away.
        sure = F.lit(True) if last else F.coalesce(F.col("_best.distance_m") < edge, F.lit(False))
        found.append(best.filter(sure))
        waiting = best.filter(~sure).drop("_best")
        if last or waiting.isEmpty():
            break
        edge *= WIDER
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every.select(
        "station_id",
        "weekday",
        "hour",
        "criticality",
        F.col("_best.id").alias("alternative_id"),
        F.col("_best.criticality").alias("alternative_criticality"),
        F.col("_best.distance_m").alias("distance_m"),
    )
