"""What stored title pages said over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import UNKNOWN
from marquee.operators import extract as X
from marquee.operators.temporal import as_of_join, value_periods
from marquee.plans import enrichment as E


def fetched_titles(pages: DataFrame, host: str = X.DEFAULT_HOST) -> DataFrame:
    """(tconst, fetched_at, page_id, the page's fields) for each usable fetch of a title's main page.

    Of several fetches of a title at the same moment, copies included, the one
    with the largest page_id counts.
    """
    parsed = X.parse_pages(X.usable_pages(pages, ["title_main"], host), ["title_main"], ["entity_id", "fetched_at", "page_id"])
    one = parsed.groupBy("entity_id", "fetched_at").agg(F.max_by("title_main", "page_id").alias("title_main"), F.max("page_id").alias("page_id"))
    return X.clean_title_main(one, F.col("fetched_at"), F.col("page_id")).select("tconst", "fetched_at", "page_id", *E.PAGE_FIELDS)


def title_field_history(pages: DataFrame, host: str = X.DEFAULT_HOST) -> DataFrame:
    """(tconst, field, value, valid_from, valid_to): from when to when a title's pages gave each value.

    A page that doesn't tell a field (NULL, 'Desconocido', a count of 0) is
    passed over for that field. A value that comes back later starts a new period.
    """
    silent = {field: "0" if field in E.COUNT_FIELDS else UNKNOWN for field in E.PAGE_FIELDS}
    told = F.array(*[F.struct(F.lit(field).alias("field"), F.nullif(F.col(field).cast("string"), F.lit(word)).alias("value"))
                     for field, word in silent.items()])
    seen = fetched_titles(pages, host).select("tconst", "fetched_at", F.inline(F.filter(told, lambda x: x["value"].isNotNull())))
    return value_periods(seen, ["tconst", "field"], "value", "fetched_at")


def listing_details_as_of(listing_pages: DataFrame, title_basics: DataFrame, ratings: DataFrame, pages: DataFrame,
                          host: str = X.DEFAULT_HOST) -> DataFrame:
    """Each title of each listing page, with what its own page said when the listing was taken.

    The title's page is the latest one fetched by then. Without such a page,
    or without a known title id, its time and the details are NULL.
    """
    rows = listing_pages.where(F.col("html").isNotNull()).withColumn("kind", F.lit("listing"))
    cards = X.parse_pages(rows, ["listing"], ["page_id", "platform", "snapshot", "fetched_at"])
    listed = cards.select("page_id", "platform", "snapshot", F.explode(F.array_distinct("listing.titles")).alias("title"),
                          F.col("fetched_at").alias("listed_at")).distinct()
    listed = E.stage(listing_pages.sparkSession, listed, "listed_titles")
    matches = E.match_catalog_titles(listed, title_basics, ratings).select("platform", "title", "tconst")
    asked = E.stage(listing_pages.sparkSession, listed.join(matches, ["platform", "title"], "left"), "matched_titles")
    wanted = E.restrict_pages(pages, ["title_main"], asked.where("tconst is not null").select(F.col("tconst").alias("id")).distinct(), host)
    seen = fetched_titles(wanted, host)
    details = F.struct(F.col("fetched_at").alias("page_at"), *E.PAGE_FIELDS)
    found = as_of_join(asked, seen, "tconst", "listed_at", "fetched_at", "page_id", details)
    return found.select("page_id", "platform", "snapshot", "title", "listed_at", "tconst", "found.*")
