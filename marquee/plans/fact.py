"""The title fact, built as a chain of column steps over the titles table.

Each step adds the columns of one part of the fact and can be run on its
own (the per-step reports in ``marquee.plans.queries`` do that). The full
fact applies them in an order that keeps shuffles down: the two lookups
keyed by ``tconst`` first, then the person lookups folded into one join,
then the small dimensions (which Spark broadcasts by size), and the title
numbering last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.bands import map_codes, membership_key
from marquee.functions.dates import date_parts
from marquee.functions.numbers import (
    convert_currency,
    decimal_float,
    digits_int,
    euros,
    flag_01,
    money_parts,
    narrow_to_int,
    strict_int,
)
from marquee.functions.text import RAW_NULL, UNKNOWN, printed_list_tokens, slot
from marquee.operators.awards import top_priority_label
from marquee.operators.keys import asc, assign_keys
from marquee.operators.lookups import hot_values, is_small, joined_by_sorting, split_hot_join, lookup_key, lookup_null_safe, lookup_with_overrides, membership_flags
from marquee.plans import dimensions as D

# Title types recoded to type keys; anything else is a film (key 1).
TYPE_CODES = {"movie": 1, "tvMovie": 1, "tvSeries": 2}
# Catalog platform labels, the flag column each sets, and the platform key
# when it is the only catalog listing the title.
PLATFORMS = [("Netflix", "in_netflix", 3), ("PrimeVideo", "in_prime", 4), ("AppleTVPlus", "in_apple", 5)]

FACT_COLUMNS = ["title_key", "tconst", "title", "rating", "votes", "runtime", "wins", "nominations",
                "budget", "gross", "profit", "writer_key", "director_key", "actor1_key", "actor2_key",
                "actor3_key", "type_key", "country_key", "platform_key", "award_key", "language_key",
                "genre1_key", "genre2_key", "genre3_key", "release_key", "company_key"]
FOREIGN_KEYS = FACT_COLUMNS[11:]


def typed_measures(titles: DataFrame) -> DataFrame:
    """tconst with runtime, wins, nominations, start_year, end_year (INT) and
    is_adult (BOOLEAN); unreadable text becomes NULL."""
    return titles.select(
        "tconst",
        strict_int("runtimeMinutes").alias("runtime"),
        strict_int("awards").alias("wins"),
        strict_int("nominations").alias("nominations"),
        strict_int("startYear").alias("start_year"),
        strict_int("endYear").alias("end_year"),
        flag_01("isAdult").alias("is_adult"),
    )


def add_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """rating FLOAT and votes INT from the ratings table (NULL when unrated)."""
    r = ratings.select(F.col("tconst").alias("__rt"),
                       decimal_float("averageRating").alias("rating"),
                       digits_int("numVotes").alias("votes"))
    out = titles.join(joined_by_sorting(r), titles["tconst"] == r["__rt"], "left")
    return out.select(*[titles[c] for c in titles.columns], r["rating"], r["votes"])


def add_money(titles: DataFrame, rates: DataFrame) -> DataFrame:
    """budget_eur, gross_eur BIGINT; budget, gross, profit INT."""
    out = convert_currency(titles, {"budget": "budget_eur", "grossRevenue": "gross_eur"}, rates)
    out = out.withColumn("budget_int", narrow_to_int("budget_eur")).withColumn("gross_int", narrow_to_int("gross_eur"))
    profit = F.col("gross_int").cast("long") - F.col("budget_int").cast("long")
    return out.withColumn("profit", profit.try_cast("int"))


def add_type_key(titles: DataFrame, codes: dict[str, int] = TYPE_CODES) -> DataFrame:
    return titles.withColumn("type_key", map_codes("titleType", codes, 1))


def add_platform_key(titles: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Catalog flags per title and the platform key."""
    labels = {label: flag for label, flag, _ in PLATFORMS}
    out = membership_flags(titles, "tconst", catalog_entries, "tconst", "platform", labels)
    key = membership_key([F.col(flag) for _, flag, _ in PLATFORMS], [k for _, _, k in PLATFORMS])
    return out.withColumn("platform_key", key)


def cast_slots(c: str = "cast") -> dict[str, Column]:
    return {f"actor{i + 1}": slot(c, i) for i in range(3)}


def person_dimension(dim_actor: DataFrame, dim_director: DataFrame, dim_writer: DataFrame) -> DataFrame:
    """The three person dimensions as one (role, nconst, key) table."""
    parts = [d.select(F.lit(role).alias("role"), "nconst", F.col(f"{role}_key").alias("key"))
             for role, d in (("actor", dim_actor), ("director", dim_director), ("writer", dim_writer))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("key") != 1)


def add_person_keys(titles: DataFrame, dim_actor: DataFrame, dim_director: DataFrame, dim_writer: DataFrame,
                    with_writer_director: bool = True, with_cast: bool = True,
                    references: DataFrame | None = None) -> DataFrame:
    """writer_key, director_key and actor1..3_key with one join.

    Each title's person references are exploded into (title, slot, role,
    nconst) rows, empty ones dropped, joined once to the combined person
    dimension on (role, nconst) and folded back per title. Unmatched or
    missing references get key 1. Hot people (credited on many titles) are
    split by adaptive skew handling; no NULL key is shuffled. ``references``:
    a plain read of the same titles to take the references from, when
    ``titles`` has already been joined.
    """
    slots: dict[str, tuple[str, Column]] = {}
    if with_writer_director:
        slots["writer_key"] = ("writer", F.col("writer"))
        slots["director_key"] = ("director", F.col("director"))
    if with_cast:
        for name, expr in cast_slots().items():
            slots[f"{name}_key"] = ("actor", expr)
    names = list(slots)
    refs = F.array(*[F.struct(F.lit(i).alias("s"), F.lit(role).alias("r"), expr.alias("v"))
                     for i, (role, expr) in enumerate(slots.values())])
    exploded = ((titles if references is None else references).select(F.col("tconst").alias("__id"), F.explode(refs).alias("__p"))
                .select("__id", "__p.s", "__p.r", "__p.v")
                .where(F.col("v").isNotNull() & (F.col("v") != "")))
    people = person_dimension(dim_actor, dim_director, dim_writer)
    # People credited on a large share of titles are joined through a
    # broadcast of their own rows; the rest take the shuffle join.
    matched = split_hot_join(exploded, people, ["r", "v"], ["role", "nconst"], "inner")
    folded = matched.groupBy("__id").agg(*[F.max(F.when(F.col("s") == i, F.col("key"))).alias(n)
                                          for i, n in enumerate(names)])
    out = titles.join(joined_by_sorting(folded), titles["tconst"] == folded["__id"], "left")
    return out.select(*[titles[c] for c in titles.columns if c not in names],
                      *[F.coalesce(folded[n], F.lit(1)).cast("int").alias(n) for n in names])


def add_country_key(titles: DataFrame, dim_country: DataFrame) -> DataFrame:
    t = F.trim(F.col("country"))
    return lookup_key(titles, t, dim_country, "country", "country_key", "country_key", default=1,
                      is_missing=F.col("country").isNull() | (F.lower(t) == UNKNOWN.lower()))


def add_company_key(titles: DataFrame, dim_company: DataFrame) -> DataFrame:
    c = F.col("productionCompany")
    return lookup_key(titles, c, dim_company, "company", "company_key", "company_key", default=1,
                      is_missing=c.isNull() | (F.lower(c) == UNKNOWN.lower()))


def add_release_key(titles: DataFrame, dim_release: DataFrame) -> DataFrame:
    month, year = date_parts("releaseDate")
    out = titles.withColumn("month", month).withColumn("year", year)
    return lookup_null_safe(out, {"month": "month", "year": "year"},
                            dim_release.select("month", "year", "release_key"), "release_key", "release_key", 1)


def add_language_key(titles: DataFrame, dim_language: DataFrame) -> DataFrame:
    v = F.trim(F.col("languages"))
    rules = [(v.isNull() | (v == "") | (v == UNKNOWN), 2), (F.instr(v, ",") > 0, 1)]
    return lookup_with_overrides(titles, v, dim_language, "language", "language_key", "language_key", rules)


def add_genre_keys(titles: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """genre1..3 (first three trimmed tokens) and their keys (1 when empty,
    '\\N' or unknown)."""
    out = titles
    for i in range(3):
        out = out.withColumn(f"genre{i + 1}", slot("genres", i))
    dim = dim_genre.where(F.col("genre_key") != 1)
    for i in range(1, 4):
        g = F.col(f"genre{i}")
        out = lookup_key(out, g, dim, "genre", "genre_key", f"genre{i}_key", default=1,
                         is_missing=g.isNull() | (g == "") | (g == RAW_NULL))
    return out


def add_award_key(titles: DataFrame, ranking: DataFrame, dim_award: DataFrame) -> DataFrame:
    """best_award (the best-ranked Oscar category) and its award key."""
    out = top_priority_label(titles, "tconst", printed_list_tokens("oscarsWon"), ranking,
                             label_col="award", rank_col="rank", out_col="best_award")
    return lookup_key(out, F.col("best_award"), dim_award.where(F.col("award_key") != 1), "award", "award_key",
                      "award_key", default=1, is_missing=F.col("best_award").isNull())


def add_title_key(titles: DataFrame) -> DataFrame:
    """title_key 1..N in binary order of tconst (unique), gap-free."""
    return assign_keys(titles, [asc("tconst")], "title_key", start=1)


def best_award_expr(tokens: Column, ranking: DataFrame) -> Column | None:
    """The best-ranked token as one expression, or None when the ranking is
    too large to inline (callers then use ``add_award_key``'s join path)."""
    from marquee.operators.awards import RANKING_LITERAL_MAX

    pairs = ranking.select("award", "rank").limit(RANKING_LITERAL_MAX + 1).collect()
    if len(pairs) > RANKING_LITERAL_MAX:
        return None
    if not pairs:
        return F.lit(None).cast("string")
    table = F.create_map(*[x for r in pairs for x in (F.lit(r["award"]), F.lit(r["rank"]))])
    scored = F.transform(tokens, lambda x: F.struct(F.try_element_at(table, x).alias("r"), x.alias("a")))
    return F.array_min(F.filter(scored, lambda e: e["r"].isNotNull()))["a"]


def fact_title(titles: DataFrame, ratings: DataFrame, catalog_entries: DataFrame, rates: DataFrame,
               ranking: DataFrame, dims: dict[str, DataFrame], title_keys: DataFrame | None = None) -> DataFrame:
    """The 26-column fact: one row per title, no title dropped.

    ``title_keys``: (tconst, title_key) of all titles where keys were given
    before; otherwise titles are numbered from 1.

    Row-local work (casts, money parsing, slots, date parts, the best award)
    happens in one projection; the lookups follow as left joins whose keys
    are those projected values, and a final projection applies the
    defaults. Joins keyed by ``tconst`` come first so they share one hash
    partitioning; dimension joins are broadcast by Spark when small.
    """
    best = best_award_expr(printed_list_tokens("oscarsWon"), ranking)
    month, year = date_parts("releaseDate")
    b_cur, b_amt = money_parts("budget")
    g_cur, g_amt = money_parts("grossRevenue")
    lang = F.trim(F.col("languages"))
    lang_fixed = F.when(lang.isNull() | (lang == "") | (lang == UNKNOWN), F.lit(2)).when(F.instr(lang, ",") > 0, F.lit(1))
    country = F.trim(F.col("country"))
    company = F.col("productionCompany")
    cols = [
        F.col("tconst"), F.col("primaryTitle").alias("title"),
        strict_int("runtimeMinutes").alias("runtime"), strict_int("awards").alias("wins"),
        strict_int("nominations").alias("nominations"),
        b_cur.alias("b_cur"), b_amt.alias("b_amt"), g_cur.alias("g_cur"), g_amt.alias("g_amt"),
        map_codes("titleType", TYPE_CODES, 1).alias("type_key"),
        F.when(F.col("country").isNotNull() & (F.lower(country) != UNKNOWN.lower()), country).alias("country_v"),
        F.when(company.isNotNull() & (F.lower(company) != UNKNOWN.lower()), company).alias("company_v"),
        month.alias("month"), year.alias("year"),
        lang_fixed.alias("lang_fixed"), F.when(lang_fixed.isNull(), lang).alias("lang_v"),
        F.col("writer"), F.col("director"), F.col("cast"),
    ]
    for i in range(3):
        g = slot("genres", i)
        cols.append(F.when((g != "") & (g != RAW_NULL), g).alias(f"genre{i + 1}_v"))
    if best is not None:
        cols.append(best.alias("award_v"))
    t = titles.select(*cols)
    if best is None:
        t = add_award_key(t.join(titles.select("tconst", "oscarsWon"), "tconst"), ranking, dims["dim_award"])
        t = t.withColumnRenamed("best_award", "award_v").drop("oscarsWon", "award_key")

    narrow = t  # before any join: hot values are looked for here
    # Lookups keyed by tconst: ratings, catalog flags, title numbering.
    keys = add_title_key(titles.select("tconst")) if title_keys is None else title_keys
    t = add_ratings(t, ratings)
    t = add_platform_key(t, catalog_entries)
    k = keys.select(F.col("tconst").alias("__tk"), "title_key")
    t = t.join(joined_by_sorting(k), t["tconst"] == k["__tk"], "left").select(*[t[c] for c in t.columns], k["title_key"])
    t = add_person_keys(t, dims["dim_actor"], dims["dim_director"], dims["dim_writer"],
                        references=titles.select("tconst", "writer", "director", "cast"))

    # Small dimensions and rates, each one join on the projected value.
    r = rates.select(F.col("currency").alias("__cur"), F.col("rate").alias("__rate"))
    rb = r.select(F.col("__cur").alias("__bc"), F.col("__rate").alias("__br"))
    rg = r.select(F.col("__cur").alias("__gc"), F.col("__rate").alias("__gr"))
    t = t.join(rb, t["b_cur"] == rb["__bc"], "left").join(rg, t["g_cur"] == rg["__gc"], "left")
    lookups = [
        ("country_v", dims["dim_country"], "country", "country_key"),
        ("company_v", dims["dim_company"], "company", "company_key"),
        ("lang_v", dims["dim_language"], "language", "language_key"),
        ("genre1_v", dims["dim_genre"], "genre", "genre_key"),
        ("genre2_v", dims["dim_genre"], "genre", "genre_key"),
        ("genre3_v", dims["dim_genre"], "genre", "genre_key"),
        ("award_v", dims["dim_award"], "award", "award_key"),
    ]
    # Dimensions a count shows to be small are broadcast. For the others, the
    # hot values of their probes (a company holding a large share of titles)
    # are found in one sampled pass and split off the shuffle joins.
    small = {id(dim): is_small(dim) for _, dim, _, _ in lookups}
    hot = hot_values(narrow, [probe for probe, dim, _, _ in lookups if not small[id(dim)]])
    found = {}
    for probe, dim, value_col, key_col in lookups:
        d = dim.select(F.col(value_col).alias(f"__{probe}_d"), F.col(key_col).alias(f"__{probe}_k"))
        t = split_hot_join(t, d, [probe], [f"__{probe}_d"], "left", hot=hot.get(probe, []),
                           right_small=small[id(dim)])
        found[probe] = F.col(f"__{probe}_k")
    rel = dims["dim_release"].select(F.col("month").alias("__rm"), F.col("year").alias("__ry"),
                                     F.col("release_key").alias("__rk"))
    # The calendar has a fixed number of rows; broadcast, undated titles don't meet in one task.
    t = t.join(F.broadcast(rel), t["month"].eqNullSafe(rel["__rm"]) & t["year"].eqNullSafe(rel["__ry"]), "left")

    budget_eur = euros(F.col("b_amt"), F.col("__br"))
    gross_eur = euros(F.col("g_amt"), F.col("__gr"))
    budget = narrow_to_int(budget_eur)
    gross = narrow_to_int(gross_eur)

    def key(c: Column, default: int = 1) -> Column:
        return F.coalesce(c, F.lit(default)).cast("int")

    return t.select(
        F.col("title_key").cast("int").alias("title_key"), "tconst", "title", "rating", "votes", "runtime", "wins",
        "nominations", budget.alias("budget"), gross.alias("gross"),
        (gross.cast("long") - budget.cast("long")).try_cast("int").alias("profit"),
        "writer_key", "director_key", "actor1_key", "actor2_key", "actor3_key", "type_key",
        key(found["country_v"]).alias("country_key"), "platform_key", key(found["award_v"]).alias("award_key"),
        F.coalesce(F.col("lang_fixed"), found["lang_v"]).cast("int").alias("language_key"),
        key(found["genre1_v"]).alias("genre1_key"), key(found["genre2_v"]).alias("genre2_key"),
        key(found["genre3_v"]).alias("genre3_key"), key(F.col("__rk")).alias("release_key"),
        key(found["company_v"]).alias("company_key"))


def build_dimensions(spark, titles: DataFrame, people: DataFrame) -> dict[str, DataFrame]:
    """All eleven dimensions from one snapshot of titles and people."""
    dims = {"dim_type": D.dim_type(spark), "dim_platform": D.dim_platform(spark),
            "dim_release": D.dim_release(spark)}
    dims.update(D.title_dimensions(titles))
    dims.update(D.person_dimensions(people))
    return dims
