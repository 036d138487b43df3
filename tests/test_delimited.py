"""Type inference from all values, and the tab-separated records that jobs write."""

from __future__ import annotations

import datetime

from tally.jobs.stations import typed_tables_job
from tally.sinks.text import write_records
from tally.sources.delimited import column_types
from tally.sources.text import read_records

CASES = {
    "bigint": ["1", "-7", "+4", "", None, "9223372036854775807"],
    "double": ["1", "2.5", "-3e5", ".5", "5.", "9223372036854775808"],
    "timestamp": ["2024-03-04 07:00:00", "2024-3-5 7:04:09", None],
    "string": ["1", "2024-03-04 07:00:00"],
}


def types_of(spark, values: dict) -> dict:
    n = max(map(len, values.values()))
    rows = list(zip(*[v + [None] * (n - len(v)) for v in values.values()]))
    table = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in values)).repartition(3)
    return {r.column_name: r.data_type for r in column_types(table).collect()}


def test_the_narrowest_type_that_fits_all_values(spark):
    assert types_of(spark, CASES) == {name: name for name in CASES}
    assert types_of(spark, {"none": [None, ""], "a.b": ["1"]}) == {"none": "string", "a.b": "bigint"}


def test_one_misfit_changes_the_type(spark):
    misfits = {"7 ": "string", "x": "string", "1.5": "double", "1e2": "double", "2024-02-30 10:00:00": "string", "٣": "string", "NaN": "string"}
    for value, expected in misfits.items():
        assert types_of(spark, {"c": ["1"] * 50 + [value]}) == {"c": expected}


def test_files_become_typed_tables(spark, scratch):
    # Two files of a made-up register; one value holds quotes.
    for part, line in (("a", '1\t2024-03-04 07:00:00\t"x", y'), ("b", "2\t2024-3-5 7:00:00\t")):
        spark.createDataFrame([(f"id\tat\tname\n{line}",)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/in")
    job = typed_tables_job(spark, f"{scratch}/out", register=f"{scratch}/in")
    assert [tuple(r) for r in job.outputs["types"].collect()] == [
        ("register", 1, "id", "bigint"), ("register", 2, "at", "timestamp"), ("register", 3, "name", "string")
    ]
    rows = sorted(tuple(r) for r in job.outputs["register"].collect())
    assert rows == [(1, datetime.datetime(2024, 3, 4, 7), '"x", y'), (2, datetime.datetime(2024, 3, 5, 7), None)]


def test_records_come_back_as_written(spark, scratch):
    rows = [("", None, 0.1, datetime.datetime(2024, 3, 31, 2, 30)), ("a,b", 5, None, None), (None, -1, 1e-9, None)]
    df = spark.createDataFrame(rows, "name string, n long, x double, at timestamp_ntz")
    write_records(df, f"{scratch}/records")
    assert set(map(tuple, read_records(spark, f"{scratch}/records", df.schema).collect())) == set(rows)
