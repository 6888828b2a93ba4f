"""A day's pages taken all the way to a new star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import extract as X
from marquee.plans import enrichment as E
from marquee.plans.credits import fill_title_crew, with_crew
from marquee.plans.sources import Sources
from marquee.plans.star import STAR_TABLES, Star, build_star_schema
from marquee.sources.catalog import scan_table

# What tells the members of a table apart, whatever their keys.
IDENTITY = {"fact_title": ["tconst"], "dim_release": ["month", "year"], "dim_actor": ["nconst"], "dim_director": ["nconst"], "dim_writer": ["nconst"]}


def star_members(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, member) of every row that readers of the star see."""
    members = []
    for name in STAR_TABLES:
        columns = IDENTITY.get(name, [name.removeprefix("dim_")])
        members.append(scan_table(spark, name, database).select(F.lit(name).alias("table_name"), F.to_json(F.struct(*columns)).alias("member")))
    return E.stage(spark, reduce(DataFrame.unionByName, members), "star_members")


def grown_sources(s: Sources, titles_output: str, people_output: str) -> Sources:
    """The source tables with all that stored pages add to them.

    Newly enriched titles and people are appended to their outputs first; all
    that the outputs hold, earlier runs included, joins the tables.
    """
    spark = s.spark
    E.enrich_titles(spark, s.title_basics, s.web_pages, titles_output, done=s.titles)
    E.enrich_people(spark, s.name_basics, s.web_pages, people_output, done=s.people, retry_missing=True)
    titles = s.titles.unionByName(E.read_title_output(spark, titles_output).select(*s.titles.columns))
    people = s.people.unionByName(E.read_person_output(spark, people_output).select(*s.people.columns))
    titles = with_crew(titles, fill_title_crew(titles, s.catalog_entries, s.web_pages))
    listed = s.catalog_lists.select("platform", "title").unionByName(X.listing_cards(s.listing_pages).select("platform", "title"))
    matched = E.match_catalog_titles(listed, s.title_basics, s.ratings).where("tconst IS NOT NULL")
    entries = s.catalog_entries.unionByName(matched.select("platform", F.col("title").alias("title_spanish"), "tconst"), allowMissingColumns=True)
    return Sources(spark, s.folder, {"titles": E.stage(spark, titles, "grown_titles"), "people": people, "catalog_entries": E.stage(spark, entries, "grown_catalogs")})


def publish_daily_star(s: Sources, titles_output: str, people_output: str, database: str) -> DataFrame:
    """Replace the star in ``database`` by one with the day's titles, people and listings; report what changed.

    Returns table_name, rows_before, rows_after, added and removed. The new
    star is checked before readers get all of its tables at once; if the check
    fails, or the job stops, they keep the old one. A run without new pages changes nothing.
    """
    before = star_members(s.spark, database)
    build_star_schema(s.spark, Star(grown_sources(s, titles_output, people_output), persist_fact=True), database)
    both = before.withColumn("old", F.lit(1)).withColumn("new", F.lit(0)).unionByName(
        star_members(s.spark, database).withColumn("old", F.lit(0)).withColumn("new", F.lit(1)))
    each = both.groupBy("table_name", "member").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return each.groupBy("table_name").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"), F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"))
