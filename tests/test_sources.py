"""Readers, writers and catalog tables on small files the tests write."""

import os

from pyspark.sql import types as T

from marquee.sources import (
    literal_table,
    month_spine,
    overwrite_table,
    save_table,
    scan_table,
)
from marquee.sources.catalog import ensure_database


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_catalog_tables_bind_by_position(spark, scratch):
    ensure_database(spark, "sources_test", os.path.join(scratch, "wh"))
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    overwrite_table(first, "t", "sources_test")
    swapped = spark.createDataFrame([(2, "b")], "k2 int, v2 string")
    overwrite_table(swapped, "t", "sources_test")
    assert [tuple(r) for r in scan_table(spark, "t", "sources_test").collect()] == [(2, "b")]
    assert scan_table(spark, "t", "sources_test").columns == ["k", "v"]
    save_table(spark.createDataFrame([("x", 1.5)], "name string, rate double"), "s", "sources_test")
    assert scan_table(spark, "s", "sources_test").columns == ["name", "rate"]


def test_literals_and_month_spine(spark):
    spine = month_spine(spark, "1984-01", "2031-12")
    assert spine.count() == 576
    assert sorted(tuple(r) for r in spine.collect())[:2] == [(1, 1984), (1, 1985)]
    assert literal_table(spark, [(1, "pelicula"), (2, "serie")], "k int, v string").count() == 2
