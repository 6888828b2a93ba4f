"""Query entry points: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the source tables as ``<name>.parquet``. Star reports
compute the dimensions and fact from the sources in the same plan; the
``build_star_schema`` job writes them to the catalog instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import printed_list_tokens
from marquee.plans import dimensions as D
from marquee.plans import fact as FT
from marquee.plans import reports as R
from marquee.plans.sources import Sources
from marquee.plans.star import Star, build_star_schema, extend_star_schema, integrity_problems

# New titles taken per platform and run when refreshing catalogs.
NEW_TITLES_PER_RUN = {"Netflix": 500, "PrimeVideo": 1000, "AppleTVPlus": 300}


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.shared(spark, folder)


# ---- reports over the star -------------------------------------------------

def genre_year_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Title count, titles with a profit and total profit per main genre and release year."""
    s = _star(spark, folder)
    return R.genre_year_profit(s.fact, s.dims["dim_genre"], s.dims["dim_release"])


def platform_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, rated titles, mean rating and total votes per platform and title type."""
    s = _star(spark, folder)
    return R.platform_type_counts(s.fact, s.dims["dim_platform"], s.dims["dim_type"])


def top_rated_per_genre(spark: SparkSession, folder: str, min_votes: int = 1000) -> DataFrame:
    """The ten best-rated titles of each main genre among titles with at least ``min_votes`` votes."""
    s = _star(spark, folder)
    return R.top_rated_per_genre(s.fact, s.dims["dim_genre"], min_votes)


def company_gross_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Production companies ranked by total worldwide gross in euros (ties share a rank)."""
    s = _star(spark, folder)
    return R.company_gross_ranking(s.fact, s.dims["dim_company"])


def season_release_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles and mean rating per release year and season."""
    s = _star(spark, folder)
    return R.season_release_counts(s.fact, s.dims["dim_release"])


def actor_title_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per actor: titles featuring them in any cast slot and their mean rating."""
    s = _star(spark, folder)
    return R.actor_title_stats(s.fact, s.dims["dim_actor"])


def director_actor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Titles, mean rating and total profit of every director and actor who worked together."""
    s = _star(spark, folder)
    return R.director_actor_pairs(s.fact, s.dims["dim_director"], s.dims["dim_actor"])


def title_metrics_cube(spark: SparkSession, folder: str) -> DataFrame:
    """All subtotals of titles, ratings, votes and profit by year, type, genre, platform and country."""
    s = _star(spark, folder)
    return R.title_metrics_cube(s.fact, s.dims)


def award_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per best award and production country."""
    s = _star(spark, folder)
    return R.award_country_counts(s.fact, s.dims["dim_country"], s.dims["dim_award"])


def language_profit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Title count, mean profit and loss-making titles per language label."""
    s = _star(spark, folder)
    return R.language_profit_summary(s.fact, s.dims["dim_language"])


def unknown_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact foreign key: rows on the reserved unknown member, NULL rows and the unknown share."""
    return R.unknown_key_report(_star(spark, folder).fact)


def fact_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys that resolve to no dimension row, and repeated titles or title keys."""
    s = _star(spark, folder)
    return integrity_problems(s.fact, s.dims)


def approx_rating_median_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rated count and an approximate median rating per main genre."""
    s = _star(spark, folder)
    return R.approx_rating_median_by_genre(s.fact, s.dims["dim_genre"])


def _warehouse(spark: SparkSession, database: str) -> None:
    from marquee.session import fresh_dir
    from marquee.sources.catalog import ensure_database

    ensure_database(spark, database, fresh_dir(spark, "warehouse"))


def title_genre_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct genre of every title with its title and genre keys (a bridge table)."""
    s = _star(spark, folder)
    return R.title_genre_bridge(s.sources.titles, s.fact, s.dims["dim_genre"])


def build_star(spark: SparkSession, folder: str, database: str = "film_warehouse") -> DataFrame:
    """Write all twelve warehouse tables and report their row counts."""
    _warehouse(spark, database)
    return build_star_schema(spark, _star(spark, folder), database)


def extend_star(spark: SparkSession, folder: str, database: str = "growing_warehouse") -> DataFrame:
    """Load the star, enrich pending titles and people, and add them without changing any key; the fact afterwards."""
    build_star(spark, folder, database)
    s = Sources(spark, folder)
    return extend_star_schema(spark, s.titles.unionByName(enrich_titles(spark, folder)),
                              s.people.unionByName(enrich_people(spark, folder)), s, database)


def load_fact_title(spark: SparkSession, folder: str, database: str = "film_warehouse") -> DataFrame:
    """Compute the fact, check its keys and titles, and replace the rows of table ``fact_title``.

    The table is replaced by position; the returned rows are those stored.
    With a key that doesn't resolve or a repeated title the old rows stay.
    """
    from marquee.plans.star import check_fact
    from marquee.sources.catalog import publish_tables, scan_table

    star = _star(spark, folder)
    check_fact(star.fact, star.dims)
    _warehouse(spark, database)
    publish_tables(spark, {"fact_title": star.fact}, database)
    return scan_table(spark, "fact_title", database)


def load_merged_companies(spark: SparkSession, folder: str, database: str = "film_warehouse") -> DataFrame:
    """Each title's company in its canonical spelling, with one key for all spellings.

    Writes ``dim_company_merged``, and ``fact_title_merged``: the fact with
    these company keys. The tables with companies as written stay.
    """
    from marquee.plans import labels as L
    from marquee.sources.catalog import overwrite_table, save_table

    dim, keys = L.merged_companies(Sources(spark, folder).titles)
    _warehouse(spark, database)
    save_table(dim, "dim_company_merged", database)
    fact = _star(spark, folder).fact
    merged = fact.drop("company_key").join(keys.select("tconst", "company_key"), "tconst").select(fact.columns)
    overwrite_table(merged, "fact_title_merged", database)
    return keys


def publish_daily_star(spark: SparkSession, folder: str, database: str = "daily_warehouse") -> DataFrame:
    """Load the star, then publish one with all that stored pages add, and report what changed in each table."""
    from marquee.plans import daily
    from marquee.session import fresh_dir

    build_star(spark, folder, database)
    return daily.publish_daily_star(Sources(spark, folder), fresh_dir(spark, "titles_output"), fresh_dir(spark, "people_output"), database)


def load_english_dimensions(spark: SparkSession, folder: str, database: str = "film_warehouse") -> DataFrame:
    """Each title's country and language in English, with their keys.

    Writes ``dim_country_english``, ``dim_language_english`` and
    ``fact_title_english``, the fact with these keys. The tables with labels as written stay.
    """
    from marquee.plans import labels as L
    from marquee.sources.catalog import publish_tables

    s = _star(spark, folder)
    dims, keys = L.english_dimensions(s.sources.titles, Sources(spark, folder).label_translations)
    fact = s.fact.drop("country_key", "language_key").join(keys.select("tconst", "country_key", "language_key"), "tconst").select(s.fact.columns)
    _warehouse(spark, database)
    publish_tables(spark, {f"{name}_english": dim for name, dim in dims.items()} | {"fact_title_english": fact}, database)
    return keys


# ---- dimension loads ---------------------------------------------------------

def _load_dim(spark: SparkSession, folder: str, name: str, database: str) -> DataFrame:
    from marquee.sources.catalog import publish_tables, scan_table

    src = Sources(spark, folder)
    if name in D.TITLE_DIMENSIONS:
        dim = D.title_dimensions(src.titles, [name])[name]
    else:
        role = name[len("dim_"):]
        dim = D.person_dimensions(src.people, [role])[name]
    _warehouse(spark, database)
    publish_tables(spark, {name: dim}, database)
    return scan_table(spark, name, database)


def load_dim_genre(spark, folder, database="film_warehouse"):
    """Replace the genre dimension table and return its rows."""
    return _load_dim(spark, folder, "dim_genre", database)


def load_dim_language(spark, folder, database="film_warehouse"):
    """Replace the language dimension table and return its rows."""
    return _load_dim(spark, folder, "dim_language", database)


def load_dim_country(spark, folder, database="film_warehouse"):
    """Replace the production-country dimension table and return its rows."""
    return _load_dim(spark, folder, "dim_country", database)


def load_dim_company(spark, folder, database="film_warehouse"):
    """Replace the production-company dimension table and return its rows."""
    return _load_dim(spark, folder, "dim_company", database)


def load_dim_award(spark, folder, database="film_warehouse"):
    """Replace the award dimension table and return its rows."""
    return _load_dim(spark, folder, "dim_award", database)


def load_dim_actor(spark, folder, database="film_warehouse"):
    """Replace the actor dimension table and return its rows."""
    return _load_dim(spark, folder, "dim_actor", database)


def load_dim_director(spark, folder, database="film_warehouse"):
    """Replace the director dimension table and return its rows."""
    return _load_dim(spark, folder, "dim_director", database)


def load_dim_writer(spark, folder, database="film_warehouse"):
    """Replace the writer dimension table and return its rows."""
    return _load_dim(spark, folder, "dim_writer", database)


# ---- fact steps ------------------------------------------------------------

def typed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title measures cast to numbers; unreadable text becomes NULL."""
    return FT.typed_measures(Sources(spark, folder).titles)


def titles_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every title with its rating and vote count (NULL when unrated)."""
    s = Sources(spark, folder)
    return FT.add_ratings(s.titles.select("tconst"), s.ratings)


def title_money_in_euros(spark: SparkSession, folder: str) -> DataFrame:
    """Budget and gross text converted to whole euros, narrowed to INT, and the profit."""
    s = Sources(spark, folder)
    out = FT.add_money(s.titles.select("tconst", "budget", "grossRevenue"), s.currency_rates)
    return out.select("tconst", "budget_eur", "gross_eur", F.col("budget_int").alias("budget"),
                      F.col("gross_int").alias("gross"), "profit")


def title_type_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The type dimension key of every title."""
    return FT.add_type_key(Sources(spark, folder).titles.select("tconst", "titleType")).select("tconst", "type_key")


def title_platform_key(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog membership flags and the platform key of every title."""
    s = Sources(spark, folder)
    out = FT.add_platform_key(s.titles.select("tconst"), s.catalog_entries)
    return out.select("tconst", "in_netflix", "in_prime", "in_apple", "platform_key")


def title_person_company_country_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Writer, director, country and company keys of every title (1 when unknown)."""
    s = _star(spark, folder)
    t = s.sources.titles.select("tconst", "writer", "director", "country", "productionCompany")
    t = FT.add_person_keys(t, s.dims["dim_actor"], s.dims["dim_director"], s.dims["dim_writer"], with_cast=False)
    t = FT.add_country_key(t, s.dims["dim_country"])
    t = FT.add_company_key(t, s.dims["dim_company"])
    return t.select("tconst", "writer_key", "director_key", "country_key", "company_key")


def title_cast_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The first three cast ids of every title and their actor keys."""
    s = _star(spark, folder)
    t = s.sources.titles.select("tconst", "cast")
    for name, expr in FT.cast_slots().items():
        t = t.withColumn(name, expr)
    t = FT.add_person_keys(t, s.dims["dim_actor"], s.dims["dim_director"], s.dims["dim_writer"],
                           with_writer_director=False)
    return t.select("tconst", "actor1", "actor2", "actor3", "actor1_key", "actor2_key", "actor3_key")


def title_genre_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The first three genres of every title and their genre keys."""
    s = _star(spark, folder)
    t = FT.add_genre_keys(s.sources.titles.select("tconst", "genres"), s.dims["dim_genre"])
    return t.select("tconst", "genre1", "genre2", "genre3", "genre1_key", "genre2_key", "genre3_key")


def title_release_key(spark: SparkSession, folder: str) -> DataFrame:
    """Release month and year of every title and its calendar key."""
    s = _star(spark, folder)
    t = FT.add_release_key(s.sources.titles.select("tconst", "releaseDate"), s.dims["dim_release"])
    return t.select("tconst", "month", "year", "release_key")


def title_language_key(spark: SparkSession, folder: str) -> DataFrame:
    """The language key of every title, fixed keys for several and unknown languages."""
    s = _star(spark, folder)
    t = FT.add_language_key(s.sources.titles.select("tconst", "languages"), s.dims["dim_language"])
    return t.select("tconst", "language_key")


def title_best_award(spark: SparkSession, folder: str) -> DataFrame:
    """The best-ranked Oscar category of every title and its award key."""
    s = _star(spark, folder)
    t = FT.add_award_key(s.sources.titles.select("tconst", "oscarsWon"), s.sources.award_ranking,
                         s.dims["dim_award"])
    return t.select("tconst", "best_award", "award_key")


def title_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free title keys in binary order of tconst."""
    return FT.add_title_key(Sources(spark, folder).titles.select("tconst")).select("tconst", "title_key")


def title_award_list(spark: SparkSession, folder: str) -> DataFrame:
    """The printed Oscar list of every title as an array of names."""
    t = Sources(spark, folder).titles
    return t.select("tconst", printed_list_tokens("oscarsWon").alias("awards"))


def genre_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per title and genre token, in list order, trimmed."""
    t = Sources(spark, folder).titles
    return t.select("tconst", F.posexplode(F.split("genres", ",", -1)).alias("p", "g")).select(
        "tconst", (F.col("p") + 1).cast("int").alias("pos"), F.trim("g").alias("genre"))


# ---- people ------------------------------------------------------------------

def people_by_profession(spark: SparkSession, folder: str, wanted: list[str] | None = None) -> DataFrame:
    """People rows holding a wanted profession token (default director)."""
    from marquee.plans import people as P

    return P.people_by_profession(Sources(spark, folder).people, wanted)


def person_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every people row with its age band and reputation band."""
    from marquee.plans import people as P

    return P.person_bands(Sources(spark, folder).people)


def dedupe_people(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person id: the least of its rows."""
    from marquee.plans import people as P

    return P.dedupe_people(Sources(spark, folder).people)


def approx_people_by_profession(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people per profession token."""
    from marquee.plans import people as P

    return P.approx_people_by_profession(Sources(spark, folder).people)


def person_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The largest numeric person id already processed."""
    from marquee.plans import enrichment as E

    return E.person_high_water_mark(Sources(spark, folder).people)


def people_after_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Base people whose numeric id is above the processed mark."""
    from marquee.plans import enrichment as E

    s = Sources(spark, folder)
    return E.people_after_mark(s.name_basics, s.people)


def fill_title_crew(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Writer and director of every title, enriched ones included, and where each was found.

    The titles with these ids are written to ``output_path`` (a fresh shared folder when not given).
    """
    from marquee.plans import credits as C
    from marquee.session import fresh_dir

    s = Sources(spark, folder)
    titles = s.titles.unionByName(enrich_titles(spark, folder))
    return C.store_title_crew(titles, s.catalog_entries, s.web_pages, output_path or fresh_dir(spark, "titles_output"))


def approx_people_by_year(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Estimated different people per role and year, and so far; ``store`` keeps a summary of each load."""
    from marquee.plans import credits as C
    from marquee.session import fresh_dir

    store = store or fresh_dir(spark, "people_summaries")
    C.add_people_summaries(Sources(spark, folder).titles, store)
    return C.people_by_year(spark, store)


def collaboration_distance(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """How many steps of working together separate a person from everyone else."""
    from marquee.plans import credits as C

    s = Sources(spark, folder)
    return C.collaboration_distance(s.titles, s.name_basics, start)


# ---- labels ------------------------------------------------------------------

def normalized_title_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Country, language and company labels with missing spellings mapped to one label."""
    from marquee.plans import labels as L

    return L.normalized_title_labels(Sources(spark, folder).titles)


def fold_text_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct country and language labels folded to lower case without accents."""
    from marquee.plans import labels as L

    return L.fold_text_labels(Sources(spark, folder).titles)


def proper_case_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct country and language labels capitalised per word."""
    from marquee.plans import labels as L

    return L.proper_case_labels(Sources(spark, folder).titles)


def translate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct country and language labels put into English with the label dictionary."""
    from marquee.plans import labels as L

    s = Sources(spark, folder)
    return L.translate_labels(s.titles, s.label_translations)


def machine_translate_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct country and language labels put into English by a model learned from translated phrases."""
    from marquee.plans import translation as T

    s = Sources(spark, folder)
    return T.machine_translated_labels(s.titles, s.label_phrases)


def canonical_company_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Company spellings grouped by a folded match key, with the shortest as canonical."""
    from marquee.plans import labels as L

    return L.canonical_company_spellings(Sources(spark, folder).titles)


def misspelt_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that are probably one company with a typing error, and how many titles each has."""
    from marquee.plans import labels as L

    return L.misspelt_companies(Sources(spark, folder).titles)


def approx_heavy_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies holding at least one percent of titles, with their counts and shares."""
    from marquee.plans import labels as L

    return L.approx_heavy_companies(Sources(spark, folder).titles)


# ---- page extraction ----------------------------------------------------------

def extract_title_details(spark: SparkSession, folder: str) -> DataFrame:
    """Award counts, money, company, release date, languages and country from title pages."""
    from marquee.operators import extract as X

    d = X.title_details(Sources(spark, folder).web_pages)
    return d.select("tconst", "awards", "nominations", "budget", "grossRevenue", "productionCompany",
                    "releaseDate", "languages", "country")


def standardize_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and standardised release dates from title pages."""
    from marquee.operators import extract as X

    d = X.title_details(Sources(spark, folder).web_pages)
    return d.select("tconst", F.col("raw_release").alias("raw_text"), F.col("releaseDate").alias("release_date"))


def extract_title_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three distinct cast ids per title from the credit blocks of title pages."""
    from marquee.operators import extract as X

    return X.title_details(Sources(spark, folder).web_pages).select("tconst", "cast_ids", "cast")


def extract_title_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Oscar categories each title won, from its awards page."""
    from marquee.operators import extract as X

    return X.title_oscars(Sources(spark, folder).web_pages)


def extract_person_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Raw birth date and birthplace text from biography pages."""
    from marquee.operators import extract as X

    return X.person_bio(Sources(spark, folder).web_pages)


def standardize_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Spanish birth dates as zero-padded dd/MM/yyyy, invalid dates NULL."""
    from marquee.operators import extract as X

    return X.person_bio_fields(X.person_bio(Sources(spark, folder).web_pages)).select("nconst", "birth_date")


def split_birth_places(spark: SparkSession, folder: str) -> DataFrame:
    """City, state and country from birthplace text, counted from the right."""
    from marquee.operators import extract as X

    return X.person_bio_fields(X.person_bio(Sources(spark, folder).web_pages)).select(
        "nconst", "city", "state", "country")


def extract_person_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Win counts read from the banner of person awards pages."""
    from marquee.operators import extract as X

    return X.person_wins(Sources(spark, folder).web_pages)


def flag_oscar_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a person's main page links a 'won N Oscar' note."""
    from marquee.operators import extract as X

    return X.person_oscar_flags(Sources(spark, folder).web_pages)


def extract_listing_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The title cards of each stored listing snapshot, in page order."""
    from marquee.operators import extract as X

    return X.listing_cards(Sources(spark, folder).listing_pages)


def title_field_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which awards, money and details each title's pages gave, and from when to when."""
    from marquee.plans import history as H

    return H.title_field_history(Sources(spark, folder).web_pages)


def listing_details_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed title with the details that its page gave when the listing was taken."""
    from marquee.plans import history as H

    s = Sources(spark, folder)
    return H.listing_details_as_of(s.listing_pages, s.title_basics, s.ratings, s.web_pages)


# ---- incremental jobs ------------------------------------------------------------

def pending_titles(spark: SparkSession, folder: str, finished: str | None = None) -> DataFrame:
    """Base titles not yet present in the enriched titles output.

    Daily runs pass the table of ``finished`` titles that ``keep_finished`` maintains, which is then not shuffled.
    """
    from marquee.plans import enrichment as E

    s = Sources(spark, folder)
    return E.pending_titles(s.title_basics, spark.table(finished) if finished else s.titles)


def crawl_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Page URLs still needed for pending titles and people, with stored-page status and attempts."""
    from marquee.plans import enrichment as E

    s = Sources(spark, folder)
    return E.crawl_worklist(s.title_basics, s.titles, s.name_basics, s.people, s.web_pages)


def enrich_titles(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Enrich pending titles; the titles table counts as already done and the
    new rows are appended to ``output_path`` (a fresh shared folder when not
    given)."""
    from marquee.plans import enrichment as E
    from marquee.session import fresh_dir

    s = Sources(spark, folder)
    out = output_path or fresh_dir(spark, "titles_output")
    return E.enrich_titles(spark, s.title_basics, s.web_pages, out, done=s.titles)


def enrich_titles_resumable(spark: SparkSession, folder: str, output_path: str | None = None,
                            chunk_size: int = 1000) -> DataFrame:
    """Chunked title enrichment run to completion; returns every row the
    output folder holds afterwards."""
    from marquee.plans import enrichment as E
    from marquee.session import fresh_dir

    s = Sources(spark, folder)
    out = output_path or fresh_dir(spark, "titles_output")
    E.enrich_titles_in_chunks(spark, s.title_basics, s.web_pages, out, done=s.titles, chunk_size=chunk_size)
    return E.read_title_output(spark, out)


def enrich_people(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    from marquee.plans import enrichment as E
    from marquee.session import fresh_dir

    s = Sources(spark, folder)
    out = output_path or fresh_dir(spark, "people_output")
    return E.enrich_people(spark, s.name_basics, s.web_pages, out, done=s.people)


def enrich_missing_people(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Enriched rows for everyone absent from the people output, earlier failures included."""
    from marquee.plans import enrichment as E
    from marquee.session import fresh_dir

    s = Sources(spark, folder)
    out = output_path or fresh_dir(spark, "people_output")
    return E.enrich_people(spark, s.name_basics, s.web_pages, out, done=s.people, retry_missing=True)


def refresh_catalog(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Each platform's catalog list extended with unseen listing titles and renumbered.

    Writes one CSV file per platform to ``path`` (a fresh shared folder when
    not given) and returns its rows. Running again on the lists written adds
    only titles that the cap on new titles had left out.
    """
    return export_catalog_csv(spark, folder, path)


def match_catalog_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The title id behind every title of the catalog lists and listing pages."""
    from marquee.operators import extract as X
    from marquee.plans import enrichment as E

    s = Sources(spark, folder)
    listed = s.catalog_lists.select("platform", "title").unionByName(X.listing_cards(s.listing_pages).select("platform", "title"))
    return E.match_catalog_titles(listed, s.title_basics, s.ratings)


def stale_title_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Stored title fields that no longer agree with the title's latest stored page."""
    from marquee.plans import enrichment as E

    s = Sources(spark, folder)
    return E.stale_title_fields(s.titles, s.web_pages)


def export_catalog_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    from marquee.plans import enrichment as E
    from marquee.session import fresh_dir

    s = Sources(spark, folder)
    return E.export_catalog_csv(spark, E.refresh_catalog(s.catalog_lists, s.listing_pages, NEW_TITLES_PER_RUN),
                                path or fresh_dir(spark, "catalogs"))


def tsv_round_trip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    from marquee.plans import enrichment as E
    from marquee.session import fresh_dir

    return E.tsv_round_trip(spark, Sources(spark, folder).titles, path or fresh_dir(spark, "titles_tsv"))
