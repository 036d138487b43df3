"""Register parsing, slot criticality, critical stations and KML."""

from __future__ import annotations

import pytest
from tally.functions.kml import KML_CLOSE, KML_OPEN
from tally.operators import stations as ops

SCHEMA = "station_id string, ts string, used_slots int, free_slots int"


def readings_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_parse_register_rules(spark):
    rows = [
        ("1", "2024-3-5 7:04:09", 1, 2),
        ("1", "2024-03-05 07:04:09", 0, 0),
        ("1", "", 1, 1),
        ("1", "NULL", 1, 1),
        ("1", "2024-02-30 10:00:00", 1, 1),
        ("1", "2024-03-04T10:00:00", 1, 1),
        ("1", "2024-03-04 10:00:00", None, 1),
        ("1", "2024-03-31 02:30:00", 3, 0),
    ]
    typed, bad = ops.parse_register(readings_df(spark, rows))
    got = sorted((str(r.ts), r.used_slots) for r in typed.collect())
    assert got == [("2024-03-05 07:04:09", 0), ("2024-03-05 07:04:09", 1), ("2024-03-31 02:30:00", 3)]
    assert bad.count() == 5


def test_weekday_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Nuuk")
    try:
        df = ops.with_slot(ops.parse_register(readings_df(spark, [("1", "2024-03-30 23:30:00", 1, 1)]))[0])
        r = df.first()
        assert (r.weekday, r.hour, r.slot_label) == ("Saturday", 23, "Saturday,23")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")


def slots_of(spark, rows):
    return ops.slot_criticality(ops.clean_readings(readings_df(spark, rows)))


def test_broken_readings_and_threshold(spark):
    # 2024-03-04 is a Monday.
    rows = [("1", "2024-03-04 09:00:00", u, f) for u, f in [(0, 0), (5, 0), (0, 5), (3, 2)]]
    s = slots_of(spark, rows).first()
    assert (s.n_readings, s.n_full) == (3, 1)
    assert ops.keep_partly_filled(readings_df(spark, rows)).count() == 1
    two_of_five = [("2", "2024-03-04 09:00:00", 1, 0)] * 2 + [("2", "2024-03-04 09:10:00", 1, 1)] * 3
    assert ops.critical_slots(slots_of(spark, two_of_five), 0.4).count() == 1


def test_tie_breaks(spark):
    # Monday 9 and Friday 10 equal: Monday 9 wins on the hour. Monday 9 and
    # Friday 9 equal: Friday wins alphabetically.
    a = [("1", "2024-03-04 09:00:00", 1, 0), ("1", "2024-03-08 10:00:00", 1, 0)]
    b = [("2", "2024-03-04 09:00:00", 1, 0), ("2", "2024-03-08 09:00:00", 1, 0)]
    crit = ops.critical_slots(slots_of(spark, a + b))
    best = {r.station_id: (r.weekday, r.hour) for r in ops.most_critical_slot(crit).collect()}
    assert best == {"1": ("Monday", 9), "2": ("Friday", 9)}
    ties = ops.peak_slots_with_ties(crit)
    assert ties.filter("station_id = '1'").count() == 2


def test_unknown_station_dropped_by_join(spark):
    rows = [("1", "2024-03-04 09:00:00", 1, 0), ("9", "2024-03-04 09:00:00", 1, 0)]
    stations = spark.createDataFrame([("1", 2.18, 41.39, "has id in name")], "station_id string, longitude double, latitude double, station_name string")
    best = ops.most_critical_slot(ops.critical_slots(slots_of(spark, rows)))
    assert [r.station_id for r in ops.attach_coordinates(best, stations).collect()] == ["1"]


def test_kml_layout(spark):
    # 82 of 179 readings full in one Thursday-midnight slot of station 1.
    rows = [("1", "2024-03-07 00:00:00", 3, 0)] * 82 + [("1", "2024-03-07 00:30:00", 3, 1)] * 97
    stations = spark.createDataFrame([("1", 2.180019, 41.397978)], "station_id string, longitude double, latitude double")
    best = ops.attach_coordinates(ops.most_critical_slot(ops.critical_slots(slots_of(spark, rows))), stations)
    lines = [r.line for r in ops.kml_lines(best).orderBy("line_no").collect()]
    assert lines == [
        KML_OPEN,
        '<Placemark><name>1</name><ExtendedData><Data name="DayWeek"><value>Thursday</value></Data>'
        '<Data name="Hour"><value>0</value></Data><Data name="Criticality"><value>0.4581005586592179</value>'
        "</Data></ExtendedData><Point><coordinates>2.180019,41.397978</coordinates></Point></Placemark>",
        KML_CLOSE,
    ]


def test_kml_without_critical_station(spark):
    empty = spark.createDataFrame([], "station_id string, weekday string, hour int, criticality double, longitude double, latitude double")
    got = [(r.line_no, r.line) for r in ops.kml_lines(empty).orderBy("line_no").collect()]
    assert got == [(1, KML_OPEN), (2, KML_CLOSE)]


def test_plain_double(spark):
    from tally.functions.kml import plain_double

    df = spark.createDataFrame([(0.0005,), (1.0,), (2.180019,), (12345678.5,), (-0.00012,)], "x double")
    got = [r.s for r in df.select(plain_double("x").alias("s")).collect()]
    assert got == ["0.0005", "1.0", "2.180019", "12345678.5", "-0.00012"]
