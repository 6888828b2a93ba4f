"""Odd inputs that once lost or changed rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.functions import html as H
from marquee.functions.text import fold_text
from marquee.operators.extract import parse_pages
from marquee.plans.enrichment import export_catalog_csv, refresh_catalog
from marquee.plans.star import Star, build_star_schema, integrity_problems
from marquee.sources.catalog import ensure_database


def test_unknown_sections_are_comments(spark):
    pages = spark.createDataFrame([(1, "listing", '<![foo]><div data-title="A">'), (2, "listing", '<div data-title="B">')],
                                  "page_id long, kind string, html string")
    got = parse_pages(pages, ["listing"], ["page_id"]).select("page_id", "listing.titles").collect()
    assert sorted(map(tuple, got)) == [(1, ["A"]), (2, ["B"])]


@pytest.mark.parametrize("page", [
    '<title><div data-title="x"></title>', '<iframe><div data-title="x"></iframe>', '<!-- <div data-title="x">',
    '<p>a<!-- > --><!--x--!>', '<div data-title="a > b', "<p>1 <div data-title='x"])
def test_markup_that_is_no_element(page):
    assert H.parse(page).find_all("div", data_title=True) == []


def test_text_nodes():
    node = lambda page: H.parse(page).find("p")
    assert node("<p>Rock < Roll</p>").text() == "Rock < Roll"
    assert node("<p>Rock &amp; Roll").text() == "Rock & Roll"
    assert node("<p>a <!-- x --> b</p>").text() == "ab"
    assert node("<p>Vigo, <b>Spain</b></p>").raw_text() == "Vigo, Spain"
    assert node('<p>end<div class="a > b').strings() == ["end"]
    assert H.parse("<title>a &amp; <b></title>").find("title").strings() == ["a & <b>"]


def test_all_marks_are_folded(spark):
    rows = spark.createDataFrame([("हिन्दी",), ("Español",)], "label string")
    assert [row[0] for row in rows.select(fold_text("label")).collect()] == ["हनद", "espanol"]


def test_platforms_without_a_cap_keep_their_titles(spark, scratch):
    lists = spark.createDataFrame([("Other", 4, "Old")], "platform string, id int, title string")
    cards = "".join(f'<div data-title="T{k:04d}">' for k in range(1200))
    pages = spark.createDataFrame([(1, name, 1, datetime.datetime(2025, 3, 1), cards) for name in ("Other", "Netflix")],
                                  "page_id long, platform string, snapshot int, fetched_at timestamp, html string")
    counts = lambda caps: dict(map(tuple, refresh_catalog(lists, pages, caps).groupBy("platform").count().collect()))
    assert counts(None) == {"Other": 1201, "Netflix": 1200}
    assert counts({"Netflix": 5}) == {"Other": 1201, "Netflix": 5}
    export_catalog_csv(spark, refresh_catalog(lists, pages), scratch + "/lists")
    lines = [row.value for row in spark.read.text(scratch + "/lists/platform=Netflix").collect()]
    assert lines[:3] == ["id,Titulo en Espanol", "1,T0000", "2,T0001"] and len(lines) == 1201


def test_broken_star_is_reported_and_not_loaded(spark, small_dir, scratch):
    star = Star.from_folder(spark, small_dir)
    ensure_database(spark, "broken_star_test", scratch + "/warehouse")
    build_star_schema(spark, star, "broken_star_test")
    before = spark.table("broken_star_test.fact_title").count()
    one = star.fact.limit(1)
    star.__dict__["fact"] = star.fact.unionByName(one.withColumn("genre1_key", F.lit(99_999).cast(one.schema["genre1_key"].dataType)))
    found = integrity_problems(star.fact, star.dims).collect()
    assert {(row.column_name, row.problem) for row in found} == {("genre1_key", "dangling"), ("tconst", "duplicate"), ("title_key", "duplicate")}
    with pytest.raises(ValueError):
        build_star_schema(spark, star, "broken_star_test")
    assert spark.table("broken_star_test.fact_title").count() == before
