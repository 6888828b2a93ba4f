"""Star loads that readers get whole, and crawl runs."""

import datetime

import pytest
from pyspark.sql import functions as F

from marquee.plans import daily
from marquee.plans import queries as Q
from marquee.plans.sources import Sources
from marquee.plans.star import STAR_TABLES, Star, build_star_schema
from marquee.session import fresh_dir
from marquee.sources import catalog
from marquee.sources.catalog import ensure_database, publish_tables


def test_tables_change_together(spark, scratch, monkeypatch):
    ensure_database(spark, "together_test", f"{scratch}/db")
    tables = lambda n: {name: spark.range(n).select(F.col("id").alias("k"), F.lit(n).alias("v")) for name in ("a", "b")}
    rows = lambda: [spark.table(f"together_test.{name}").count() for name in ("a", "b")]
    publish_tables(spark, tables(3), "together_test")
    publish_tables(spark, tables(5), "together_test")
    assert rows() == [5, 5] and spark.table("together_test.a").columns == ["k", "v"]
    publish_tables(spark, {"a": tables(2)["a"]}, "together_test")
    assert rows() == [2, 5]

    broken = tables(7)
    broken["b"] = broken["b"].withColumn("v", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, broken, "together_test")
    assert rows() == [2, 5]


def test_broken_fact_is_not_loaded(spark, odd_dir, monkeypatch):
    before = Q.load_fact_title(spark, odd_dir, "fact_test").count()
    star = Star.from_folder(spark, odd_dir)
    star.__dict__["fact"] = star.fact.withColumn("genre1_key", F.lit(99_999))
    monkeypatch.setattr(Q, "_star", lambda *_: star)
    with pytest.raises(ValueError):
        Q.load_fact_title(spark, odd_dir, "fact_test")
    assert spark.table("fact_test.fact_title").where("genre1_key < 99999").count() == before


def test_daily_star_reports_changes_once(spark, odd_dir):
    outputs = fresh_dir(spark, "titles_output"), fresh_dir(spark, "people_output")
    Q.build_star(spark, odd_dir, "daily_test")
    old = {name: spark.table(f"daily_test.{name}").count() for name in STAR_TABLES}
    s = Sources(spark, odd_dir)
    first = {row.table_name: tuple(row)[1:] for row in daily.publish_daily_star(s, *outputs, "daily_test").collect()}
    assert first.keys() == old.keys() and {name: row[0] for name, row in first.items()} == old
    assert all(after == before + added - removed == spark.table(f"daily_test.{name}").count() for name, (before, after, added, removed) in first.items())
    assert first["fact_title"][2] == Q.enrich_titles(spark, odd_dir).count() > 0 == first["fact_title"][3]
    again = daily.publish_daily_star(s, *outputs, "daily_test").collect()
    assert {row.table_name: tuple(row)[1:] for row in again} == {name: (row[1], row[1], 0, 0) for name, row in first.items()}


def test_no_cached_data_is_left(spark, odd_dir):
    spark.catalog.clearCache()
    for query in (Q.company_gross_ranking, Q.load_dim_actor, Q.refresh_catalog, Q.title_surrogate_keys):
        query(spark, odd_dir).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty() or not spark._jsparkSession.sharedState().cacheManager().numCachedEntries()


def brute_runs(fetches):
    """(crawler, start, end, fetches, failed) from {(crawler, page_id): (moment, failed)}."""
    runs = []
    for (crawler, _), (at, failed) in sorted(fetches.items(), key=lambda x: (x[0][0], x[1][0])):
        limit = datetime.timedelta(minutes={"PrimeVideo": 3, "AppleTVPlus": 2}.get(crawler, 5))
        if not runs or runs[-1][0] != crawler or at - runs[-1][2] > limit:
            runs.append([crawler, at, at, 0, 0])
        runs[-1][2:] = [at, runs[-1][3] + 1, runs[-1][4] + failed]
    return sorted(map(tuple, runs))
