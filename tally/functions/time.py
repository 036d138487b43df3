"""Wall-clock times of the occupancy register and their weekly slots.

Times carry no zone. They are built field by field into ``TIMESTAMP_NTZ``,
so neither the session time zone nor a daylight-saving gap can move them,
and the weekday and hour are those of the written date and clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second, one space between, fields padded or not.
WALLCLOCK_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Full English weekday names, Monday first (the order of ``weekday``).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(text: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` of a ``y-M-d H:m:s`` string, or null when it is no valid time.

    One pattern test fixes the layout (four-digit year, one space, no zone,
    no fraction); the built-in cast to ``TIMESTAMP_NTZ`` then accepts
    unpadded fields and rejects impossible dates such as ``2024-02-30`` and
    out-of-range fields. ``try_cast`` makes both null under any ANSI
    setting, and a zone-free type is never shifted by the session zone.
    """
    t = _col(text)
    return F.when(t.rlike(WALLCLOCK_PATTERN), t.try_cast("timestamp_ntz"))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name of a wall-clock time."""
    return F.get(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday(_col(ts)))


def hour_of(ts: Column | str) -> Column:
    """Hour 0–23 of a wall-clock time."""
    return F.hour(_col(ts))


def slot_label(ts: Column | str) -> Column:
    """``Weekday,hour`` label of a wall-clock time, hour unpadded (``Thursday,0``)."""
    return F.concat(weekday_name(ts), F.lit(","), hour_of(ts).cast("string"))


def register_slot_function(spark, name: str = "slot_label") -> None:
    """Makes the slot label callable from SQL as ``name(ts)``.

    It is a SQL-bodied temporary function, so it runs as ordinary Catalyst
    expressions and starts no Python worker. It takes a ``TIMESTAMP_NTZ``
    or a ``y-M-d H:m:s`` string.
    """
    days = ", ".join(f"'{d}'" for d in WEEKDAYS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t TIMESTAMP_NTZ) RETURNS STRING "
        f"RETURN concat(get(array({days}), weekday(t)), ',', CAST(hour(t) AS STRING))"
    )
