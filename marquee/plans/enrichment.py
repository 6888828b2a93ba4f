"""Incremental enrichment of titles and people from stored pages, catalog
refreshes, and the text outputs they append to.

Each job reads what was already produced, works only on what is pending,
and appends its result; a rerun after a stop adds only what is still
pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.numbers import digits_int, strict_int
from marquee.functions.text import UNKNOWN, fold_text, printed_list
from marquee.operators import extract as X
from marquee.operators.incremental import high_water_mark, numeric_id, pending_rows, rows_after_mark
from marquee.operators.keys import asc, assign_keys, ordered_prefix
from marquee.session import fresh_dir
from marquee.sources.catalog import save_bucketed
from marquee.sources.files import CSV_OPTIONS, EXACT_NULL, NULL_TOKEN, OWN_OUTPUT, all_string_schema, append_tsv, export_csv, scan_or_empty, scan_tsv_strings

BASE_TITLE_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
                      "runtimeMinutes", "genres"]
TITLE_OUTPUT_COLUMNS = BASE_TITLE_COLUMNS + ["awards", "nominations", "budget", "grossRevenue",
                                             "productionCompany", "releaseDate", "languages", "country", "cast",
                                             "oscarsWon", "writer", "director"]
BASE_PERSON_COLUMNS = ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"]
PERSON_OUTPUT_COLUMNS = BASE_PERSON_COLUMNS + ["birthDate", "cityOfBirth", "stateOfBirth", "countryOfBirth",
                                               "awardsCount", "wonOscar"]
TITLE_OUTPUT_SCHEMA = all_string_schema(TITLE_OUTPUT_COLUMNS)
PERSON_OUTPUT_SCHEMA = all_string_schema(PERSON_OUTPUT_COLUMNS)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back."""
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Pending sets up to this many ids are broadcast to filter pages before parsing.
RESTRICT_MAX_IDS = 200_000


def keep_finished(rows: DataFrame, name: str, database: str | None = None, buckets: int = 200) -> None:
    """Add the ids of enriched titles to the table of finished ones, for daily runs.

    It lies in buckets by id. So each day's ``pending_titles`` moves only the
    base titles, and what was finished long ago stays in place.
    """
    save_bucketed(rows.select("tconst").distinct(), name, "tconst", buckets, database)


def restrict_pages(pages: DataFrame, kinds: list[str], ids: DataFrame, host: str) -> DataFrame:
    """Only the fetches of ``kinds`` that belong to ``ids`` (column ``id``).

    When a count shows the wanted ids are few (the usual incremental run),
    their page URLs are broadcast and semi-joined before any page is parsed,
    so finished work is not parsed again and HTML is never shuffled. A
    larger set (a first full run) is not pre-filtered: every usable page of
    these kinds is parsed and the small extracted rows are joined afterwards.
    """
    if ids.count() > RESTRICT_MAX_IDS:
        return pages
    urls = ids.select(F.explode(F.array(*[X.page_url(kind, F.col("id"), host) for kind in kinds])).alias("__url"))
    return pages.join(F.broadcast(urls), pages["url"] == urls["__url"], "left_semi")


# ---- titles ------------------------------------------------------------------

def pending_titles(title_basics: DataFrame, done: DataFrame) -> DataFrame:
    """Base titles whose tconst is not yet in the enriched output."""
    return pending_rows(title_basics, done, "tconst")


def enriched_title_rows(pending: DataFrame, pages: DataFrame, host: str = X.DEFAULT_HOST) -> DataFrame:
    """Output rows for pending titles with a stored main page.

    The main page gives the details and cast; the awards page, when present,
    gives the Oscar list (printed like ``['Best Sound']``, ``[]`` when
    missing). Writer and director are not on the pages and stay NULL.
    """
    kinds = ["title_main", "title_awards"]
    wanted = restrict_pages(pages, kinds, pending.select(F.col("tconst").alias("id")), host)
    return title_rows(pending, X.latest_extractions(wanted, kinds, host))


def title_rows(pending: DataFrame, found: DataFrame) -> DataFrame:
    """Output rows for those of ``pending`` whose main page is among the extractions ``found``."""
    details = X.clean_title_main(found, X.oscars_won().alias("oscars"))
    return title_output_columns(pending.select(*BASE_TITLE_COLUMNS).join(details, "tconst"))


def title_output_columns(rows: DataFrame) -> DataFrame:
    """The titles output columns from base columns, cleaned main-page fields and the Oscar list."""
    return rows.select(
        *BASE_TITLE_COLUMNS,
        F.col("awards").cast("string").alias("awards"), F.col("nominations").cast("string").alias("nominations"),
        "budget", "grossRevenue", "productionCompany", "releaseDate", "languages", "country", "cast",
        printed_list(F.col("oscars")).alias("oscarsWon"),
        F.lit(None).cast("string").alias("writer"), F.lit(None).cast("string").alias("director"))


def read_title_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The enriched titles output (a TSV folder); no rows when missing."""
    return scan_or_empty(spark, output_path, TITLE_OUTPUT_SCHEMA, null_token=EXACT_NULL)


def enrich_titles(spark: SparkSession, title_basics: DataFrame, pages: DataFrame, output_path: str,
                  done: DataFrame | None = None, host: str = X.DEFAULT_HOST) -> DataFrame:
    """Append enriched rows for titles not yet in the output; return them.

    ``done`` optionally adds titles finished elsewhere (for example an
    earlier output kept as a table). The returned rows are read back from
    what was appended in this run.
    """
    finished = read_title_output(spark, output_path).select("tconst")
    if done is not None:
        finished = finished.unionByName(done.select("tconst"))
    new = enriched_title_rows(pending_titles(title_basics, finished), pages, host)
    staged = stage(spark, new, "enrich_titles")
    append_tsv(staged, output_path)
    return staged


def enrich_titles_in_chunks(spark: SparkSession, title_basics: DataFrame, pages: DataFrame, output_path: str,
                            done: DataFrame | None = None, chunk_size: int = 1000,
                            max_chunks: int | None = None, host: str = X.DEFAULT_HOST) -> int:
    """Title enrichment in chunks of ``chunk_size`` pending titles.

    Pending titles are numbered in tconst order. All their pages are read and
    parsed once, and the rows found stored by chunk; each chunk is then appended
    before the next begins. Stopping after any chunk (``max_chunks``) and
    running again resumes from the output: finished titles are no longer
    pending, so they are neither parsed nor appended again. Returns the number
    of chunks done.
    """
    finished = read_title_output(spark, output_path).select("tconst")
    if done is not None:
        finished = finished.unionByName(done.select("tconst"))
    numbered = assign_keys(pending_titles(title_basics, finished), [asc("tconst")], "__n", start=0)
    pending = stage(spark, numbered.withColumn("chunk", F.floor(F.col("__n") / chunk_size)).drop("__n"), "pending_titles")
    last = pending.agg(F.max("chunk")).first()[0]
    chunks = range(0 if last is None else last + 1)[:max_chunks]
    first = pending.where(F.col("chunk") < len(chunks))
    rows = enriched_title_rows(first, pages, host).join(first.select("tconst", "chunk"), "tconst")
    path = fresh_dir(spark, "enriched_chunks")
    rows.select(*TITLE_OUTPUT_COLUMNS, "chunk").repartition("chunk").write.partitionBy("chunk").parquet(path)
    for chunk in chunks:
        own = scan_or_empty(spark, f"{path}/chunk={chunk}", TITLE_OUTPUT_SCHEMA, fmt="parquet")
        append_tsv(own, output_path)
    return len(chunks)


# Fields that a title's main page can renew. Counts are compared as numbers.
COUNT_FIELDS = ["awards", "nominations"]
PAGE_FIELDS = [*COUNT_FIELDS, "budget", "grossRevenue", "productionCompany", "releaseDate", "languages", "country"]


def stale_title_fields(titles: DataFrame, pages: DataFrame, host: str = X.DEFAULT_HOST) -> DataFrame:
    """(tconst, field, stored, on_page) where a finished title differs from its latest stored main page.

    What a page doesn't tell (NULL, 'Desconocido', a count of 0) is no
    difference. Texts are compared without the spaces around them.
    """
    page = X.title_details(pages, host).select(F.col("tconst").alias("__id"), *[F.col(c).cast("string").alias(f"__{c}") for c in PAGE_FIELDS])
    both = titles.select("tconst", *PAGE_FIELDS).join(page, F.col("tconst") == F.col("__id"))

    def field(name: str) -> Column:
        stored, seen = F.col(name), F.col(f"__{name}")
        if name in COUNT_FIELDS:
            differs = (seen != "0") & ~strict_int(stored).eqNullSafe(seen.cast("int"))
        else:
            differs = (seen != UNKNOWN) & ~F.trim(stored).eqNullSafe(F.trim(seen))
        return F.when(differs, F.struct(F.lit(name).alias("field"), stored.alias("stored"), seen.alias("on_page")))

    found = F.filter(F.array(*map(field, PAGE_FIELDS)), lambda x: x.isNotNull())
    return both.select("tconst", F.inline(found))


# ---- people ------------------------------------------------------------------

def read_person_output(spark: SparkSession, output_path: str) -> DataFrame:
    """The enriched people output (a TSV folder); no rows when missing."""
    return scan_or_empty(spark, output_path, PERSON_OUTPUT_SCHEMA, null_token=EXACT_NULL)


def person_high_water_mark(done: DataFrame) -> DataFrame:
    return high_water_mark(done, "nconst")


def people_after_mark(name_basics: DataFrame, done: DataFrame) -> DataFrame:
    return rows_after_mark(name_basics, done, "nconst")


def enriched_person_rows(candidates: DataFrame, pages: DataFrame, host: str = X.DEFAULT_HOST) -> DataFrame:
    """Output rows for candidates with a stored biography page."""
    kinds = ["person_bio", "person_awards", "person_main"]
    wanted = restrict_pages(pages, kinds, candidates.select(F.col("nconst").alias("id")), host)
    found = X.latest_extractions(wanted, kinds, host).where(F.col("person_bio").isNotNull())
    bio = found.select(F.col("entity_id").alias("nconst"), "person_bio.*", X.win_count().alias("wins"), X.links_oscar().alias("won_oscar"))
    rows = candidates.select(*BASE_PERSON_COLUMNS).join(X.person_bio_fields(bio, "wins", "won_oscar"), "nconst")
    return rows.select(
        *BASE_PERSON_COLUMNS, F.col("birth_date").alias("birthDate"), F.col("city").alias("cityOfBirth"),
        F.col("state").alias("stateOfBirth"), F.col("country").alias("countryOfBirth"),
        F.col("wins").cast("string").alias("awardsCount"),
        F.when(F.col("won_oscar"), F.lit("True")).otherwise(F.lit("False")).alias("wonOscar"))


def enrich_people(spark: SparkSession, name_basics: DataFrame, pages: DataFrame, output_path: str,
                  done: DataFrame | None = None, host: str = X.DEFAULT_HOST, retry_missing: bool = False) -> DataFrame:
    """Append enriched rows for people above the processed mark; return them.

    The mark is the largest numeric id in the output (and ``done``); a
    person skipped below it is not retried, unless ``retry_missing`` asks for
    everyone who is absent from the output, whatever their id. Rows are written in ascending
    numeric id order (a range-partitioned sort, not a single task).
    """
    finished = read_person_output(spark, output_path).select("nconst")
    if done is not None:
        finished = finished.unionByName(done.select("nconst"))
    wanted = pending_rows(name_basics, finished, "nconst") if retry_missing else people_after_mark(name_basics, finished)
    new = enriched_person_rows(wanted, pages, host)
    staged = stage(spark, new, "enrich_people")
    append_tsv(staged.orderBy(numeric_id("nconst")), output_path)
    return staged


# ---- work list -----------------------------------------------------------------

def crawl_worklist(title_basics: DataFrame, titles_done: DataFrame, name_basics: DataFrame,
                   people_done: DataFrame, pages: DataFrame, host: str = X.DEFAULT_HOST) -> DataFrame:
    """Page URLs still needed for pending titles and people, with whether a
    usable stored page exists and how many fetches were stored."""
    t = pending_titles(title_basics, titles_done).select(F.col("tconst").alias("entity_id"))
    p = people_after_mark(name_basics, people_done).select(F.col("nconst").alias("entity_id"))

    def urls(ids: DataFrame, kinds: list[str]) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(k).alias("kind"), X.page_url(k, F.col("entity_id"), host).alias("url"))
                        for k in kinds])
        return ids.select("entity_id", F.explode(arr).alias("u")).select("entity_id", "u.kind", "u.url")

    wanted = urls(t, ["title_main", "title_awards"]).unionByName(
        urls(p, ["person_bio", "person_awards", "person_main"]))
    stats = pages.groupBy(F.col("url").alias("__u")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("status") == 200) & F.col("html").isNotNull()).alias("stored"))
    out = wanted.join(stats, wanted["url"] == stats["__u"], "left")
    return out.select("entity_id", "kind", "url", F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
                      F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))


# ---- catalogs ------------------------------------------------------------------

def refresh_catalog(catalog_lists: DataFrame, listing_pages: DataFrame,
                    caps: dict[str, int] | None = None) -> DataFrame:
    """Extend each platform's list with unseen titles and renumber it.

    Existing rows keep their order (id, then title) and repeats; then come
    the new titles in first-seen order (snapshot, page, position), each once
    and at most the platform's cap, all of them where ``caps`` names none; ids
    are positions from 1. Positions are
    computed per platform with the bucketed numbering, so a large platform
    never lands in one task.
    """
    cards = X.listing_cards(listing_pages)
    existing = catalog_lists.select("platform", "id", "title")
    unseen = cards.join(existing.select("platform", "title"), ["platform", "title"], "left_anti")
    first = unseen.groupBy("platform", "title").agg(F.min(F.struct("snapshot", "page_id", "position")).alias("s"))
    ranked = ordered_prefix(first.select("platform", "title", "s.snapshot", "s.page_id", "s.position"),
                            ["snapshot", "page_id", "position"], "rank", partition_by=["platform"])
    new = ranked
    if caps:
        cap = F.create_map(*[x for k, v in caps.items() for x in (F.lit(k), F.lit(v))])
        limit = F.try_element_at(cap, F.col("platform"))
        new = ranked.where(limit.isNull() | (F.col("rank") <= limit))
    rows = (existing.select("platform", F.lit(0).alias("grp"), F.col("id").cast("long").alias("o1"), "title")
            .unionByName(new.select("platform", F.lit(1).alias("grp"), F.col("rank").cast("long").alias("o1"), "title")))
    numbered = ordered_prefix(rows, ["grp", "o1", "title"], "pos", partition_by=["platform"])
    return numbered.select("platform", F.col("pos").cast("int").alias("id"), "title")


def match_catalog_titles(listed: DataFrame, title_basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """The title id behind each distinct (platform, title) of ``listed``.

    Titles match if they are equal but for case, accents and spacing. Of
    several candidates the one with most votes is taken, then the least id.
    A title's names are reduced to one row per folded name before they meet
    the lists, so a name that many titles bear costs one row in the join.
    """
    fold = lambda c: F.trim(F.regexp_replace(fold_text(c), "(?U)\\s+", " "))
    names = title_basics.select("tconst", F.explode(F.array_distinct(F.array("primaryTitle", "originalTitle"))).alias("name"))
    names = names.where(F.col("name").isNotNull()).select("tconst", fold("name").alias("name")).where(F.col("name") != "").distinct()
    votes = ratings.groupBy("tconst").agg(F.max(digits_int("numVotes")).alias("votes"))
    best = names.join(votes, "tconst", "left").groupBy("name").agg(
        F.count("*").alias("candidates"), F.min(F.struct((-F.coalesce("votes", F.lit(-1))).alias("order"), "tconst")).alias("best"))
    wanted = listed.select("platform", "title").distinct().withColumn("name", fold("title"))
    return wanted.join(best, "name", "left").select(
        "platform", "title", F.col("best.tconst").alias("tconst"), F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))


def export_catalog_csv(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Write one CSV file per platform (header ``id,Titulo en Espanol``),
    replacing the previous files, and return the rows read back."""
    out = catalog.select("platform", F.col("id"), F.col("title").alias("Titulo en Espanol"))
    export_csv(out, path, partition_by=["platform"], one_file_per_partition=True, order_by=["id"])
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("Titulo en Espanol", T.StringType()),
                           T.StructField("platform", T.StringType())])
    back = spark.read.options(**CSV_OPTIONS, **OWN_OUTPUT).schema(schema).csv(path)
    return back.select("platform", "id", F.col("Titulo en Espanol").alias("title"))


CATALOG_FILE_SCHEMA = T.StructType([T.StructField("id", T.IntegerType()),
                                    T.StructField("Titulo en Espanol", T.StringType()),
                                    T.StructField("platform", T.StringType())])


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Per-platform catalog lists written by ``export_catalog_csv``; a missing
    folder means empty lists."""
    rows = scan_or_empty(spark, path, CATALOG_FILE_SCHEMA, fmt="csv")
    return rows.select("platform", "id", F.col("Titulo en Espanol").alias("title"))


def refresh_catalog_files(spark: SparkSession, listing_pages: DataFrame, path: str,
                          caps: dict[str, int] | None = None) -> DataFrame:
    """Refresh the catalog CSV files in place and return the rows written.

    The previous lists are staged in the shared checkpoint folder before the
    files are overwritten, so the new lists never read the files they
    replace.
    """
    existing = stage(spark, read_catalog_csv(spark, path), "catalog_lists")
    return export_catalog_csv(spark, refresh_catalog(existing, listing_pages, caps), path)


def tsv_round_trip(spark: SparkSession, titles: DataFrame, path: str) -> DataFrame:
    r"""Write titles as a TSV folder (``\N`` for NULL) and read them back as
    strings, with ``\N`` read as NULL."""
    append_tsv(titles, path, null_token=NULL_TOKEN)
    return scan_tsv_strings(spark, path, schema=titles.columns, null_token=NULL_TOKEN, multi_line=True)
