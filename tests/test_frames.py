"""Lenient conversion of text columns."""

from marquee.operators.frames import cast_lenient


def test_unreadable_values_become_null(spark):
    rows = spark.createDataFrame([("1963", "7,5", "1", "True"), ("1963.0", "x", "2", "no"), (None, "", None, "false")],
                                 "a string, b string, c string, d string")
    got = cast_lenient(rows, {"a": "int", "c": "boolean01", "d": "boolean"}).collect()
    assert [tuple(row) for row in got] == [(1963, "7,5", True, True), (None, "x", None, None), (None, "", None, False)]
