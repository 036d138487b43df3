"""Rendering of KML 2.2 text with built-in string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last line of a KML 2.2 document.
KML_OPEN = '<kml xmlns="http://www.opengis.net/kml/2.2"><Document>'
KML_CLOSE = "</Document></kml>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def xml_escape(text: Column | str) -> Column:
    """Escapes ``& < > " '`` for XML text and attribute values."""
    t = _col(text)
    for raw, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        t = F.replace(t, F.lit(raw), F.lit(ent))
    return t


def plain_double(x: Column | str) -> Column:
    """Shortest decimal digits of a double, never in exponent form, at least one decimal.

    Spark prints ``5.0E-4`` for 0.0005; such values are re-read as a decimal
    and written out in plain notation with trailing zeros removed.
    """
    s = _col(x).cast("string")
    small = s.contains("E-")
    as_decimal = F.when(small, s.try_cast("decimal(38,36)").cast("string")).otherwise(
        s.try_cast("decimal(38,2)").cast("string")
    )
    plain = F.regexp_replace(as_decimal, r"0+\z", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(s.contains("E"), F.coalesce(plain, s)).otherwise(s)


def placemark(station_id, weekday, hour, criticality, longitude, latitude) -> Column:
    """One ``<Placemark>`` line with DayWeek, Hour, Criticality and a ``lon,lat`` point."""

    def data(name: str, value: Column) -> list[Column]:
        return [F.lit(f'<Data name="{name}"><value>'), value, F.lit("</value></Data>")]

    parts = (
        [F.lit("<Placemark><name>"), xml_escape(F.col(station_id).cast("string")), F.lit("</name><ExtendedData>")]
        + data("DayWeek", xml_escape(weekday))
        + data("Hour", F.col(hour).cast("string"))
        + data("Criticality", plain_double(criticality))
        + [
            F.lit("</ExtendedData><Point><coordinates>"),
            plain_double(longitude),
            F.lit(","),
            plain_double(latitude),
            F.lit("</coordinates></Point></Placemark>"),
        ]
    )
    return F.concat(*parts)
