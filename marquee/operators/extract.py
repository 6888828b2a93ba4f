"""Field extraction from stored web pages.

Stored fetches live in a table ``(page_id, url, fetched_at, status, html)``.
For each page kind the job:

1. keeps usable fetches of that kind (status 200, html present, URL shape)
   with filters Spark pushes to the scan;
2. parses each page once in a row-wise Python function, which only walks
   the tree and returns raw strings and arrays;
3. picks, per URL, the latest fetch (``fetched_at``, then ``page_id``) among
   the small extracted rows with a partial ``max_by`` aggregate, so HTML
   never crosses a shuffle and repeated or late fetches cost one row each;
4. cleans the raw values with native expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import html as H
from marquee.functions.dates import english_long_date, spanish_long_date, strip_parenthesised
from marquee.functions.places import split_places
from marquee.functions.text import UNKNOWN

DEFAULT_HOST = "https://www.filmarchive.example"

# URL path templates per page kind; {id} is the title or person id.
PAGE_KINDS = {
    "title_main": "/title/{id}/",
    "title_awards": "/title/{id}/awards",
    "person_bio": "/es/name/{id}/",
    "person_awards": "/name/{id}/awards",
    "person_main": "/name/{id}/",
}

# Credit block labels that mark the cast.
CAST_LABELS = ["Reparto", "Stars", "Cast", "Star"]
# And those that mark the writer and the director.
CREW_LABELS = {"writer": "Writer", "director": "Director"}


def kind_pattern(kind: str, host: str = DEFAULT_HOST) -> str:
    """Anchored regex for the URLs of a page kind; group 1 is the id."""
    path = PAGE_KINDS[kind].replace("{id}", "\x00")
    escaped = "".join("\\" + ch if ch in ".?*+()[]{}|^$\\" else ch for ch in host + path)
    return "^" + escaped.replace("\x00", "([^/?#]+)") + "$"


def page_url(kind: str, entity: Column, host: str = DEFAULT_HOST) -> Column:
    """The URL of an entity's page of the given kind."""
    prefix, suffix = PAGE_KINDS[kind].split("{id}")
    return F.concat(F.lit(host + prefix), entity, F.lit(suffix))


def page_kind(url: Column, host: str = DEFAULT_HOST) -> Column:
    """The page kind of a URL, or 'other'."""
    expr = None
    for kind in ("title_awards", "title_main", "person_bio", "person_awards", "person_main"):
        cond = url.rlike(kind_pattern(kind, host))
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("other"))


def usable(pages: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def usable_pages(pages: DataFrame, kinds: list[str], host: str = DEFAULT_HOST) -> DataFrame:
    """Usable fetches of ``kinds``: (kind, entity_id, fetched_at, page_id, html)."""
    url = F.col("url")
    wanted, entity = F.lit(False), []
    for kind in kinds:
        of_kind = url.startswith(host + PAGE_KINDS[kind].split("{id}")[0]) & url.rlike(kind_pattern(kind, host))
        wanted |= of_kind
        entity.append(F.when(of_kind, F.regexp_extract("url", kind_pattern(kind, host), 1)))
    return pages.where(usable(pages) & wanted).select(
        page_kind(url, host).alias("kind"), F.coalesce(*entity).alias("entity_id"), "fetched_at", "page_id", "html")


# ---- per-page parsers -------------------------------------------------------

def _li(field: str) -> tuple:
    return ("li", None, {"data-field": field})


def _text_of(node) -> str | None:
    return None if node is None else node.text()


def _unique(nodes) -> list:
    """Nodes in first-seen order without repeats (nested matches meet twice)."""
    seen, out = set(), []
    for n in nodes:
        if id(n) not in seen:
            seen.add(id(n))
            out.append(n)
    return out


def credit_links(fields: dict, labels: list[str]) -> list[str]:
    """Link targets in the first list of each credit block whose label contains one of ``labels``."""
    hrefs = []
    blocks = _unique(b for section in fields.get("credits", []) if section.tag == "section"
                     for b in section.find_all("div", cls="credit"))
    for block in blocks:
        label = block.find("span", cls="label")
        if label is None or not any(k in label.text() for k in labels):
            continue
        ul = block.find("ul")
        if ul is not None:
            hrefs.extend(a.get("href") for a in ul.find_all("a") if a.get("href"))
    return hrefs


def parse_title_main(doc) -> dict:
    fields = H.by_attribute(doc, "data-field")

    def items(name: str) -> list:
        return [n for n in fields.get(name, []) if n.tag == "li"]

    awards = fields.get("awards-summary", [None])[0]
    links = _unique(a for li in items("languages") for a in li.find_all("a", cls="value"))
    languages = [a.text() for a in links]
    return {
        "awards_text": _text_of(awards),
        "budget": _text_of(H.first_below(items("budget"), "span", "value")),
        "gross": _text_of(H.first_below(items("gross-worldwide"), "span", "value")),
        "company": _text_of(H.first_below(items("companies"), "a", "value")),
        "country": _text_of(H.first_below(items("origin"), "a", "value")),
        "release_raw": _text_of(H.first_below(items("release-date"), "a", "value")),
        "languages": languages,
        "cast_hrefs": credit_links(fields, CAST_LABELS),
    }


TITLE_MAIN_SCHEMA = T.StructType([
    T.StructField("awards_text", T.StringType()), T.StructField("budget", T.StringType()),
    T.StructField("gross", T.StringType()), T.StructField("company", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("release_raw", T.StringType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("cast_hrefs", T.ArrayType(T.StringType())),
])


def parse_title_crew(doc) -> dict:
    fields = H.by_attribute(doc, "data-field")
    return {role: credit_links(fields, [label]) for role, label in CREW_LABELS.items()}


TITLE_CREW_SCHEMA = T.StructType([T.StructField(role, T.ArrayType(T.StringType())) for role in CREW_LABELS])


def _trimmed(node) -> str | None:
    """All text below an element with its inner spaces; None without one."""
    return None if node is None else node.raw_text().strip()


def parse_title_awards(doc) -> dict:
    section = doc.find("section", **{"data-ceremony": "academy-awards"}) if doc is not None else None
    rows = []
    if section is not None:
        for li in section.find_all("li", cls="award-row"):
            rows.append({"result": _text_of(li.find("span", cls="result")),
                         "award": _trimmed(li.find("span", cls="award")),
                         "category": _trimmed(li.find("span", cls="category"))})
    return {"rows": rows}


TITLE_AWARDS_SCHEMA = T.StructType([T.StructField("rows", T.ArrayType(T.StructType([
    T.StructField("result", T.StringType()), T.StructField("award", T.StringType()),
    T.StructField("category", T.StringType())])))])


def parse_person_bio(doc) -> dict:
    block = doc.find("div", **{"data-field": "birth-date"}) if doc is not None else None
    spans = block.find_all("span") if block is not None else []
    place = H.select_one(doc, ("section", None, {"data-field": "personal-details"}),
                         _li("birth-place"), ("a", "value", None))
    return {"birth_date_text": spans[-1].text() if spans else None, "place_text": _trimmed(place)}


PERSON_BIO_SCHEMA = T.StructType([T.StructField("birth_date_text", T.StringType()),
                                  T.StructField("place_text", T.StringType())])


def parse_person_awards(doc) -> dict:
    banner = None
    if doc is not None:
        for n in doc.find_all("div", cls="signpost"):
            if n.get("role") == "presentation":
                banner = n
                break
    return {"banner": None if banner is None else banner.raw_text().strip()}


PERSON_AWARDS_SCHEMA = T.StructType([T.StructField("banner", T.StringType())])


def parse_person_main(doc) -> dict:
    texts = [a.single_string() for a in doc.find_all("a")] if doc is not None else []
    return {"link_texts": [t for t in texts if t is not None]}


PERSON_MAIN_SCHEMA = T.StructType([T.StructField("link_texts", T.ArrayType(T.StringType()))])


def parse_listing(doc) -> dict:
    cards = doc.find_all("div", data_title=True) if doc is not None else []
    return {"titles": [c.get("data-title", "") for c in cards]}


LISTING_SCHEMA = T.StructType([T.StructField("titles", T.ArrayType(T.StringType()))])

PARSERS: dict[str, tuple[Callable, T.StructType]] = {
    "title_main": (parse_title_main, TITLE_MAIN_SCHEMA),
    "title_awards": (parse_title_awards, TITLE_AWARDS_SCHEMA),
    "title_crew": (parse_title_crew, TITLE_CREW_SCHEMA),  # read from main pages too
    "person_bio": (parse_person_bio, PERSON_BIO_SCHEMA),
    "person_awards": (parse_person_awards, PERSON_AWARDS_SCHEMA),
    "person_main": (parse_person_main, PERSON_MAIN_SCHEMA),
    "listing": (parse_listing, LISTING_SCHEMA),
}


def parse_pages(pages: DataFrame, kinds: list[str], keep: list[str]) -> DataFrame:
    """Parse the ``html`` column of ``pages`` with the parser that column ``kind`` names.

    Output, one row for every page: the ``keep`` columns plus one struct of
    extracted fields for each of ``kinds``, NULL where a page is of another.
    A row-wise function takes pages from Spark a hundred at a time; an Arrow
    batch would hold the HTML of thousands in each task.
    """
    schema = T.StructType([T.StructField(kind, PARSERS[kind][1]) for kind in kinds])

    def parse(kind: str, html: str) -> dict:
        return {kind: PARSERS[kind][0](H.parse(html))}

    # Spark repeats a deterministic function in filters that it derives; each page is parsed once.
    parsed = F.udf(parse, schema, useArrow=False).asNondeterministic()("kind", "html")
    return pages.select(*keep, parsed.alias("__parsed")).select(*keep, *[F.col("__parsed")[kind].alias(kind) for kind in kinds])


def latest_extractions(pages: DataFrame, kinds: list[str], host: str = DEFAULT_HOST) -> DataFrame:
    """Per entity, a struct for each of ``kinds``: the fields of its latest usable fetch.

    All kinds come from one scan of ``pages``; a kind without a usable page is NULL.
    """
    return latest(parse_pages(usable_pages(pages, kinds, host), kinds, ["entity_id", "fetched_at", "page_id"]), kinds)


def latest(parsed: DataFrame, kinds: list[str]) -> DataFrame:
    """The latest extraction of each kind per entity; also a stream's state."""
    return parsed.groupBy("entity_id").agg(*[
        F.max_by(kind, F.when(F.col(kind).isNotNull(), F.struct("fetched_at", "page_id"))).alias(kind) for kind in kinds])


# ---- cleaning of extracted values ------------------------------------------

def count_before(text: Column, words: str, flags: str = "U") -> Column:
    """The leftmost digit run followed by optional white space and one of
    ``words`` (a regex alternation); 0 when absent."""
    pattern = f"(?{flags})([0-9]+)\\s*({words})"
    got = F.regexp_extract(F.coalesce(text, F.lit("")), pattern, 1)
    return F.coalesce(F.when(got != "", got.try_cast("int")), F.lit(0))


def release_date_text(raw: Column) -> Column:
    """Standardised 'D/MM/YYYY', NULL for other forms, 'Desconocido' when absent."""
    return F.when(raw.isNull(), F.lit(UNKNOWN)).otherwise(english_long_date(strip_parenthesised(raw)))


def cast_ids(hrefs: Column, n: int = 3) -> Column:
    """First ``n`` distinct person ids, in page order, from link targets."""
    ids = F.transform(hrefs, lambda h: F.regexp_extract(h, "/name/(nm[0-9]+)/", 1))
    return F.slice(F.array_distinct(F.filter(ids, lambda x: x != "")), 1, n)


def title_details(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Award counts, money, company, date, languages and country per title,
    plus the cast ids, from the latest main page of each title."""
    return clean_title_main(latest_extractions(pages, ["title_main"], host))


def title_crew(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """(tconst, writer, director): the first person linked in each role on the title's latest main page."""
    mains = usable_pages(pages, ["title_main"], host).withColumn("kind", F.lit("title_crew"))
    found = latest(parse_pages(mains, ["title_crew"], ["entity_id", "fetched_at", "page_id"]), ["title_crew"])
    return found.select(F.col("entity_id").alias("tconst"), *[F.get(cast_ids(F.col("title_crew")[role], 1), F.lit(0)).alias(role) for role in CREW_LABELS])


def clean_title_main(found: DataFrame, *more: Column) -> DataFrame:
    """Cleaned title fields of entities with an extracted main page, and the columns ``more``."""
    f = F.col("title_main")

    def or_unknown(c: Column) -> Column:
        return F.coalesce(c, F.lit(UNKNOWN))

    ids = cast_ids(f["cast_hrefs"])
    return found.where(f.isNotNull()).select(
        F.col("entity_id").alias("tconst"),
        count_before(f["awards_text"], "premio|win").alias("awards"),
        count_before(f["awards_text"], "nominacione|nomination").alias("nominations"),
        or_unknown(f["budget"]).alias("budget"),
        or_unknown(f["gross"]).alias("grossRevenue"),
        or_unknown(f["company"]).alias("productionCompany"),
        f["release_raw"].alias("raw_release"),
        release_date_text(f["release_raw"]).alias("releaseDate"),
        F.when(F.size(f["languages"]) > 0, F.array_join(f["languages"], ", ")).otherwise(F.lit(UNKNOWN)).alias("languages"),
        or_unknown(f["country"]).alias("country"),
        ids.alias("cast_ids"),
        F.array_join(ids, ", ").alias("cast"),
        *more,
    )


def oscars_won() -> Column:
    """Oscar categories won, in the order of the extracted awards page; empty without one."""
    won = F.filter(F.col("title_awards")["rows"],
                   lambda r: ((F.instr(r["result"], "Winner") > 0) | (F.instr(r["result"], "Ganador") > 0))
                   & (F.instr(r["award"], "Oscar") > 0) & r["category"].isNotNull())
    return F.coalesce(F.transform(won, lambda r: r["category"]), F.array().cast("array<string>"))


def title_oscars(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """(tconst, oscars): Oscar categories won, in page order, from the latest
    awards page of each title."""
    found = latest_extractions(pages, ["title_awards"], host)
    return found.select(F.col("entity_id").alias("tconst"), oscars_won().alias("oscars"))


def person_bio(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """(nconst, birth_date_text, place_text) from the latest biography page."""
    return latest_extractions(pages, ["person_bio"], host).select(F.col("entity_id").alias("nconst"), "person_bio.*")


def person_bio_fields(bio: DataFrame, *more: str) -> DataFrame:
    """Standardised birth date and birthplace parts from raw biography text, and the columns ``more``."""
    city, state, country = split_places(F.col("place_text"))
    return bio.select("nconst", spanish_long_date(F.col("birth_date_text")).alias("birth_date"),
                      city.alias("city"), state.alias("state"), country.alias("country"), *more)


def win_count() -> Column:
    """Wins read from the banner of the extracted awards page; 0 without one."""
    got = F.regexp_extract(F.coalesce(F.col("person_awards")["banner"], F.lit("")), "(?iU)^([0-9]+)\\s+win", 1)
    return F.coalesce(F.when(got != "", got.try_cast("int")), F.lit(0))


def person_wins(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """(nconst, wins) from the banner of the latest awards page."""
    found = latest_extractions(pages, ["person_awards"], host)
    return found.select(F.col("entity_id").alias("nconst"), win_count().alias("wins"))


def links_oscar() -> Column:
    """Whether a link on the extracted main page reads 'won N oscar'; false without a page."""
    flag = F.exists(F.col("person_main")["link_texts"], lambda t: t.rlike("(?i)won [0-9]+ oscar"))
    return F.coalesce(flag, F.lit(False))


def person_oscar_flags(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """(nconst, won_oscar): a link on the latest main page reads 'won N oscar'."""
    found = latest_extractions(pages, ["person_main"], host)
    return found.select(F.col("entity_id").alias("nconst"), links_oscar().alias("won_oscar"))


def listing_cards(listing_pages: DataFrame) -> DataFrame:
    """One row per card of each listing page, in page order.

    Columns: page_id, platform, snapshot, position (1-based), title.
    """
    rows = listing_pages.where(F.col("html").isNotNull()).withColumn("kind", F.lit("listing"))
    parsed = parse_pages(rows, ["listing"], ["page_id", "platform", "snapshot"])
    return parsed.select("page_id", "platform", "snapshot",
                         F.posexplode(F.col("listing")["titles"]).alias("p", "title")).select(
        "page_id", "platform", "snapshot", (F.col("p") + 1).cast("int").alias("position"), "title")
