"""Who worked on which title: missing writers and directors, people by year, and who worked with whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import strict_int
from marquee.functions.text import col_of
from marquee.operators import extract as X
from marquee.plans import enrichment as E
from marquee.session import fresh_dir
from marquee.sources.files import append_tsv

CREW = ["writer", "director"]


def person_id(c: str | Column) -> Column:
    """The trimmed person id ('nm' and digits); NULL for other text."""
    text = F.trim(col_of(c))
    return F.when(text.rlike("^nm[0-9]+$"), text)


# ---- missing writers and directors ---------------------------------------------

def fill_title_crew(titles: DataFrame, catalog_entries: DataFrame, pages: DataFrame, host: str = X.DEFAULT_HOST) -> DataFrame:
    """(tconst, writer, writer_source, director, director_source) per title.

    The first usable id counts: the title's own ('stored'), the least that the
    catalogs give ('catalog'), the first one linked on its page ('page'). Only
    pages of titles that still miss someone are parsed.
    """
    listed = catalog_entries.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(*[F.min(person_id(r)).alias(f"catalog_{r}") for r in CREW])
    own = titles.select("tconst", *[person_id(r).alias(f"stored_{r}") for r in CREW]).join(listed, "tconst", "left")
    own = E.stage(titles.sparkSession, own, "known_crew")
    missing = own.where(" OR ".join(f"coalesce(stored_{r}, catalog_{r}) IS NULL" for r in CREW)).select(F.col("tconst").alias("id"))
    linked = X.title_crew(E.restrict_pages(pages, ["title_main"], missing, host), host)
    found = own.join(linked.select("tconst", *[F.col(r).alias(f"page_{r}") for r in CREW]), "tconst", "left")
    out = [F.col("tconst")]
    for role in CREW:
        sources = [(F.col(f"{source}_{role}"), source) for source in ("stored", "catalog", "page")]
        out += [F.coalesce(*[c for c, _ in sources]).alias(role),
                F.coalesce(*[F.when(c.isNotNull(), source) for c, source in sources]).alias(f"{role}_source")]
    return found.select(*out)


def with_crew(titles: DataFrame, crew: DataFrame) -> DataFrame:
    """``titles`` with the ids of ``crew``; what nobody knows stays as it was. Other columns don't change."""
    ids = crew.select(F.col("tconst").alias("__id"), *[F.col(r).alias(f"__{r}") for r in CREW])
    joined = titles.join(ids, F.col("tconst") == F.col("__id"), "left")
    return joined.select(*[F.coalesce(f"__{c}", c).alias(c) if c in CREW else c for c in titles.columns])


def store_title_crew(titles: DataFrame, catalog_entries: DataFrame, pages: DataFrame, output_path: str) -> DataFrame:
    """Write ``titles`` with their writers and directors filled in to the titles output; return who was found where."""
    crew = E.stage(titles.sparkSession, fill_title_crew(titles, catalog_entries, pages), "title_crew")
    append_tsv(with_crew(titles, crew).select(*E.TITLE_OUTPUT_COLUMNS), output_path)
    return crew


# ---- people by year ----------------------------------------------------------------

# Sketches of 2^14 registers: a standard error below 1 %.
SKETCH_SIZE = 14


def credited_people(titles: DataFrame) -> DataFrame:
    """(tconst, year, role, nconst) for each usable person id of a title."""
    people = F.array(F.struct(F.lit("actor").alias("role"), F.split("cast", ",").alias("ids")),
                     *[F.struct(F.lit(r).alias("role"), F.array(r).alias("ids")) for r in CREW])
    each = titles.select("tconst", strict_int("startYear").alias("year"), F.inline(people))
    return each.select("tconst", "year", "role", F.explode("ids").alias("id")).select("tconst", "year", "role", person_id("id").alias("nconst")).where("nconst IS NOT NULL")


def add_people_summaries(titles: DataFrame, store: str) -> None:
    """Append a sketch of the people in each role and year of ``titles`` to ``store``.

    Sketches hold people once, however often they are added, so a load may be repeated.
    """
    credited_people(titles).groupBy("role", "year").agg(F.hll_sketch_agg("nconst", SKETCH_SIZE).alias("people")).write.mode("append").parquet(store)


def people_by_year(spark: SparkSession, store: str) -> DataFrame:
    """(role, year, people, people_so_far), estimated from the stored sketches alone; titles without a year come first."""
    years = spark.read.schema("role string, year int, people binary").parquet(store).groupBy("role", "year").agg(F.hll_union_agg("people").alias("people"))
    so_far = Window.partitionBy("role").orderBy(F.col("year").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    estimate = lambda c: F.hll_sketch_estimate(c).cast("double")
    return years.withColumn("all", F.hll_union_agg("people").over(so_far)).select(
        "role", "year", estimate("people").alias("people"), estimate("all").alias("people_so_far"))


# ---- collaboration --------------------------------------------------------------------

def collaboration_distance(titles: DataFrame, name_basics: DataFrame, start: str | None = None) -> DataFrame:
    """(nconst, name, distance): the fewest shared titles between ``start`` and everyone within reach.

    By default the search starts from the person with most titles. Each round
    goes from the people found last to their titles and on to the
    people there, so a title costs one row per person and not one per pair.
    Every round is stored. A start that no title names reaches nobody.
    """
    spark = titles.sparkSession
    credits = E.stage(spark, credited_people(titles).select("tconst", "nconst").distinct(), "credits")
    if start is None:
        most = credits.groupBy("nconst").count().orderBy(F.desc("count"), "nconst").first()
        start = most and most.nconst
    base = fresh_dir(spark, "distances")
    latest = credits.where(F.col("nconst") == F.lit(start)).select("nconst").distinct().withColumn("distance", F.lit(0))
    distance = 0
    while True:
        latest.write.parquet(f"{base}/round={distance}")
        latest = spark.read.schema(latest.schema).parquet(f"{base}/round={distance}")
        if latest.isEmpty():
            break
        distance += 1
        reached = spark.read.schema(latest.schema).parquet(base)
        shared = credits.join(latest.select("nconst"), "nconst").select("tconst").distinct()
        latest = credits.join(shared, "tconst").select("nconst").distinct().join(reached.select("nconst"), "nconst", "left_anti").withColumn("distance", F.lit(distance))
    names = name_basics.groupBy("nconst").agg(F.min("primaryName").alias("name"))
    found = spark.read.schema("nconst string, distance int").parquet(base)
    return found.join(names, "nconst", "left").select("nconst", "name", "distance")
