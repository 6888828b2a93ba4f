"""Incremental jobs, sinks and streams on the small tables."""

import os

from pyspark.sql import functions as F

from marquee.plans import enrichment as E
from marquee.plans import queries as Q
from marquee.plans.sources import Sources
from marquee.sources.catalog import ensure_database
from tests.test_operators import rows_of


def test_enrich_titles_rerun_adds_nothing(spark, odd_dir, scratch):
    s = Sources(spark, odd_dir)
    out = os.path.join(scratch, "titles_out")
    first = E.enrich_titles(spark, s.title_basics, s.web_pages, out, done=s.titles)
    n = first.count()
    assert n > 0
    assert first.select("tconst").distinct().count() == n
    assert E.enrich_titles(spark, s.title_basics, s.web_pages, out, done=s.titles).count() == 0
    back = E.read_title_output(spark, out)
    assert rows_of(back) == rows_of(first, back.columns)


def test_resumable_run_equals_single_run(spark, odd_dir, scratch):
    s = Sources(spark, odd_dir)
    single = E.enrich_titles(spark, s.title_basics, s.web_pages, os.path.join(scratch, "single"), done=s.titles)
    out = os.path.join(scratch, "chunked")
    # Stop after one chunk of 50 titles, then restart from the output.
    assert E.enrich_titles_in_chunks(spark, s.title_basics, s.web_pages, out, done=s.titles, chunk_size=50,
                                     max_chunks=1) == 1
    E.enrich_titles_in_chunks(spark, s.title_basics, s.web_pages, out, done=s.titles, chunk_size=50)
    E.enrich_titles_in_chunks(spark, s.title_basics, s.web_pages, out, done=s.titles, chunk_size=50)
    got = E.read_title_output(spark, out)
    assert got.count() == got.select("tconst").distinct().count()
    assert rows_of(got) == rows_of(single, got.columns)


def test_enrich_people_rerun_adds_nothing(spark, odd_dir, scratch):
    s = Sources(spark, odd_dir)
    out = os.path.join(scratch, "people_out")
    first = E.enrich_people(spark, s.name_basics, s.web_pages, out, done=s.people)
    assert first.count() > 0
    assert E.enrich_people(spark, s.name_basics, s.web_pages, out, done=s.people).count() == 0
    assert set(first.select("wonOscar").distinct().toPandas()["wonOscar"]) <= {"True", "False"}


def test_tsv_round_trip_is_lossless(spark, odd_dir, scratch):
    titles = Sources(spark, odd_dir).titles
    back = E.tsv_round_trip(spark, titles, os.path.join(scratch, "tsv"))
    expected = titles.select(*[F.when(F.col(c) == "\\N", None).otherwise(F.col(c)).alias(c) for c in titles.columns])
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in titles.columns]
    assert rows_of(back.select(*norm)) == rows_of(expected.select(*norm))


def test_export_catalog_csv_reads_back(spark, odd_dir, scratch):
    s = Sources(spark, odd_dir)
    catalog = E.refresh_catalog(s.catalog_lists, s.listing_pages)
    path = os.path.join(scratch, "catalogs")
    back = E.export_catalog_csv(spark, catalog, path)
    assert rows_of(back) == rows_of(catalog, back.columns)
    folders = sorted(os.listdir(path))
    for f in folders:
        if f.startswith("platform="):
            assert len([x for x in os.listdir(os.path.join(path, f)) if x.endswith(".csv")]) == 1


def test_refresh_catalog_ids_are_positions(spark, odd_dir):
    s = Sources(spark, odd_dir)
    catalog = E.refresh_catalog(s.catalog_lists, s.listing_pages)
    per = catalog.groupBy("platform").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m"),
                                          F.countDistinct("id").alias("d"))
    for r in per.collect():
        assert r["n"] == r["m"] == r["d"]


def test_catalog_files_refresh_in_place(spark, odd_dir, scratch):
    s = Sources(spark, odd_dir)
    path = os.path.join(scratch, "catalog_files")
    first = E.refresh_catalog_files(spark, s.listing_pages, path, {"Netflix": 3, "PrimeVideo": 2, "AppleTVPlus": 1})
    assert first.count() == 6
    second = E.refresh_catalog_files(spark, s.listing_pages, path, {"Netflix": 3, "PrimeVideo": 2, "AppleTVPlus": 1})
    assert second.count() == 12
    again = E.read_catalog_csv(spark, path)
    assert rows_of(again) == rows_of(second, again.columns)
    ids = again.groupBy("platform").agg(F.max("id").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["m"] == r["n"] for r in ids)


def test_finished_titles_are_not_shuffled(spark, odd_dir, scratch):
    s = Sources(spark, odd_dir)
    ensure_database(spark, "bucket_test", f"{scratch}/db")
    half = s.titles.where("tconst < 'tt2'")
    E.keep_finished(half, "finished", "bucket_test", buckets=4)
    E.keep_finished(s.titles.join(half, "tconst", "left_anti"), "finished", "bucket_test", buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pending = Q.pending_titles(spark, odd_dir, "bucket_test.finished")
        plan = pending._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
        assert sorted(map(str, pending.collect())) == sorted(map(str, Q.pending_titles(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
