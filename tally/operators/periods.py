"""Periods during which a station stayed full.

Runs are found within the days of a station first. A second step over one row
per station and day carries them across midnight, so a station's history is
never sorted as a whole, however long or dense it is. Both steps read the runs
within days, which are stored once, so the readings are parsed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.sources.checkpoints import RoundFiles


def full_periods(clean: DataFrame) -> DataFrame:
    """``(station_id, started_at, last_full_at, freed_at, n_moments, seconds_full)``.

    ``clean`` comes from ``clean_readings``. Readings of one station at one
    time form a moment, which is full if every one of them has no free dock.
    A period is a longest run of full moments; it ends with the next moment,
    ``freed_at``, which is null if there is none yet.
    """
    moments = clean.groupBy("station_id", "ts").agg(F.bool_and(F.col("free_slots") == 0).alias("_full"))
    moments = moments.withColumn("_day", F.to_date("ts"))
    day = Window.partitionBy("station_id", "_day").orderBy("ts")
    # Null for the first moment of a day: whether it starts a run depends on the day before.
    begins = F.when(F.col("_full") & ~F.lag("_full").over(day), F.col("ts"))
    steps = moments.withColumns({"_begin": begins, "_next": F.lead("ts").over(day)})
    steps = steps.withColumn("_start", F.last("_begin", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0)))

    # Within a day, rows up to the first start have none; full ones among them open the day.
    runs = steps.groupBy("station_id", "_day", "_start").agg(
        F.min("ts").alias("_first"),
        F.min_by("_full", "ts").alias("_opens_full"),
        F.count_if("_full").alias("_n"),
        F.max(F.when(F.col("_full"), F.col("ts"))).alias("_last"),
        F.max_by("_next", F.when(F.col("_full"), F.col("ts"))).alias("_next"),
        F.max_by("_full", "ts").alias("_ends_full"),
        F.max("ts").alias("_end"),
    )
    runs = RoundFiles(clean.sparkSession, "full-periods").save(runs, "runs")
    days = runs.groupBy("station_id", "_day").agg(
        F.min("_first").alias("_day_first"),
        F.min_by("_opens_full", "_first").alias("_day_opens_full"),
        F.max_by("_ends_full", "_end").alias("_day_ends_full"),
        F.max("_start").alias("_day_start"),
    )
    order = Window.partitionBy("station_id").orderBy("_day")
    days = days.withColumn("_joined", F.coalesce(F.lag("_day_ends_full").over(order), F.lit(False)))
    opened = F.when(F.col("_day_opens_full") & ~F.col("_joined"), F.col("_day_first"))
    days = days.withColumns({"_opened": opened, "_tomorrow": F.lead("_day_first").over(order)})
    # The run that is open at midnight began at the latest start of the days before.
    latest = F.last(F.coalesce("_day_start", "_opened"), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("station_id", "_day", "_tomorrow", F.coalesce("_opened", latest).alias("_carried"))

    parts = runs.filter(F.col("_n") > 0).join(days, ["station_id", "_day"])
    parts = parts.withColumn("started_at", F.coalesce("_start", "_carried")).withColumn("_next", F.coalesce("_next", "_tomorrow"))
    periods = parts.groupBy("station_id", "started_at").agg(
        F.max("_last").alias("last_full_at"), F.max_by("_next", "_last").alias("freed_at"), F.sum("_n").alias("n_moments")
    )
    seconds = F.expr("CAST(CAST(freed_at - started_at AS INTERVAL SECOND) AS BIGINT)")
    return periods.withColumn("seconds_full", seconds)
