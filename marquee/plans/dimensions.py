"""The eleven dimension loads.

Every dimension has an INT key; low keys are reserved for "none" or
"unknown" members and the other members are numbered without gaps in binary
order of their natural value with ``assign_keys`` (no single-task window).
Labels default to the warehouse's Spanish conventions and can be changed by
the caller.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.bands import age_band, reputation_band, season_of_month
from marquee.functions.numbers import bool_text, digits_int
from marquee.functions.text import (
    RAW_NULL,
    UNKNOWN,
    classify_list,
    has_token,
    missing_to_label,
    printed_list_tokens,
    trimmed_tokens,
)
from marquee.operators.keys import asc, dedupe_by_key, ordered_prefix
from marquee.session import materialize
from marquee.sources.literals import literal_table, month_spine

TYPE_LABELS = [(1, "pelicula"), (2, "serie")]
PLATFORM_LABELS = [(1, "Sin plataforma"), (2, "Multiplataforma"), (3, "Netflix"), (4, "PrimeVideo"),
                   (5, "AppleTVPlus")]
NO_GENRE = "Sin genero"
NO_AWARD = "Sin premio"
SEVERAL_LANGUAGES = "Multilenguaje"
CALENDAR_START = "1984-01"
CALENDAR_END = "2031-12"
AGE_AS_OF = 2025

# Roles of the person dimensions: the professions that qualify a person and
# the name of the reserved "none" member.
ROLES = {
    "actor": (["actor", "actress"], "Sin actor"),
    "director": (["director"], "Sin director"),
    "writer": (["writer"], "Sin guionista"),
}


def dim_type(spark: SparkSession, labels=TYPE_LABELS) -> DataFrame:
    """Two fixed rows: films and series."""
    return literal_table(spark, list(labels), "type_key int, type string")


def dim_platform(spark: SparkSession, labels=PLATFORM_LABELS) -> DataFrame:
    """"None", "several", then one row per platform."""
    return literal_table(spark, list(labels), "platform_key int, platform string")


def dim_release(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar at month grain with seasons, plus the unknown row (key 1).

    Keys follow (year, month) from 2 and are computed from the month's
    distance to ``start``, so no numbering pass is needed.
    """
    sy, sm = (int(x) for x in start.split("-"))
    months = month_spine(spark, start, end)
    keyed = months.select(
        ((F.col("year") - sy) * 12 + (F.col("month") - sm) + 2).cast("int").alias("release_key"),
        F.col("month"), season_of_month("month").alias("season"), F.col("year"))
    unknown = literal_table(spark, [(1, None, UNKNOWN, None)],
                            "release_key int, month int, season string, year int")
    return unknown.unionByName(keyed)


TITLE_DIMENSIONS = {
    # name: (value column, key column, reserved labels taking keys 1, 2, ...)
    "dim_genre": ("genre", "genre_key", [NO_GENRE]),
    "dim_language": ("language", "language_key", [SEVERAL_LANGUAGES, UNKNOWN]),
    "dim_country": ("country", "country_key", [UNKNOWN]),
    "dim_company": ("company", "company_key", [UNKNOWN]),
    "dim_award": ("award", "award_key", [NO_AWARD]),
}


def language_class(col: str = "languages"):
    """'Desconocido' when missing, 'Multilenguaje' for a list, else the value."""
    return classify_list(missing_to_label(col), SEVERAL_LANGUAGES)


def country_label(col: str = "country"):
    return missing_to_label(col)


def company_label(col: str = "productionCompany"):
    return missing_to_label(col, markers=(UNKNOWN.lower(),), ignore_case=True, trim_output=False)


def _member_values(name: str):
    """Array of member values one title contributes to dimension ``name``."""
    empty = F.array().cast("array<string>")
    if name == "dim_genre":
        return F.coalesce(F.filter(trimmed_tokens("genres"), lambda t: t != F.lit(RAW_NULL)), empty)
    if name == "dim_language":
        return F.array(language_class())
    if name == "dim_country":
        return F.array(country_label())
    if name == "dim_company":
        return F.array(company_label())
    if name == "dim_award":
        return F.coalesce(F.transform(printed_list_tokens("oscarsWon"),
                                      lambda t: F.when(t == "", F.lit(NO_AWARD)).otherwise(t)), empty)
    raise ValueError(name)


def title_dimension_members(titles: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Distinct (dim, value) members of the title-derived dimensions.

    Each dimension is one small projection of its own column (the scans are
    column-pruned); their union is de-duplicated in one aggregation.
    Reserved labels are always members.
    """
    names = list(names or TITLE_DIMENSIONS)
    parts = [titles.select(F.lit(n).alias("dim"), F.explode(_member_values(n)).alias("value")) for n in names]
    reserved = [(n, label) for n in names for label in TITLE_DIMENSIONS[n][2]]
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    fixed = literal_table(titles.sparkSession, reserved, "dim string, value string")
    return rows.unionByName(fixed).distinct()


def number_title_dimensions(titles: DataFrame, names: list[str] | None = None) -> DataFrame:
    """(dim, value, key): reserved labels first in their order, then the other
    members in binary order, numbered per dimension without gaps, in one
    grouped numbering pass over all requested dimensions."""
    names = list(names or TITLE_DIMENSIONS)
    members = title_dimension_members(titles, names)
    pin = None
    for n in names:
        labels = TITLE_DIMENSIONS[n][2]
        rank = F.lit(len(labels))
        for i, label in reversed(list(enumerate(labels))):
            rank = F.when(F.col("value") == F.lit(label), F.lit(i)).otherwise(rank)
        pin = F.when(F.col("dim") == n, rank) if pin is None else pin.when(F.col("dim") == n, rank)
    ranked = members.withColumn("pin", pin)
    numbered = ordered_prefix(ranked, [asc("pin"), asc("value")], "key", partition_by=["dim"], start=1)
    # Checkpointed: the many lookups and labels that read the dimensions scan
    # the stored rows instead of repeating the numbering.
    return materialize(numbered.select("dim", "value", F.col("key").cast("int").alias("key")))


def title_dimensions(titles: DataFrame, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The requested title-derived dimensions, each as (key, label)."""
    names = list(names or TITLE_DIMENSIONS)
    numbered = number_title_dimensions(titles, names)
    out = {}
    for n in names:
        value_col, key_col, _ = TITLE_DIMENSIONS[n]
        out[n] = numbered.where(F.col("dim") == n).select(F.col("key").alias(key_col),
                                                          F.col("value").alias(value_col))
    return out


def dim_genre(titles: DataFrame) -> DataFrame:
    """Every distinct genre token; key 1 'Sin genero'."""
    return title_dimensions(titles, ["dim_genre"])["dim_genre"]


def dim_language(titles: DataFrame) -> DataFrame:
    """Languages that occur alone on a title; 1 'Multilenguaje', 2 'Desconocido'."""
    return title_dimensions(titles, ["dim_language"])["dim_language"]


def dim_country(titles: DataFrame) -> DataFrame:
    """Distinct trimmed countries; key 1 'Desconocido'."""
    return title_dimensions(titles, ["dim_country"])["dim_country"]


def dim_company(titles: DataFrame) -> DataFrame:
    """Distinct company names as written; key 1 'Desconocido'."""
    return title_dimensions(titles, ["dim_company"])["dim_company"]


def dim_award(titles: DataFrame) -> DataFrame:
    """Every distinct award token, ranked or not; key 1 'Sin premio'."""
    return title_dimensions(titles, ["dim_award"])["dim_award"]


PERSON_COLUMNS = ["nconst", "name", "age_band", "reputation", "city", "state", "country", "won_oscar"]


def person_role_rows(people: DataFrame, roles: list[str] | None = None, as_of: int = AGE_AS_OF) -> DataFrame:
    """(role, person columns) for every role a people row qualifies for, one
    row per (role, nconst): the least of its rows by (name, age_band,
    reputation, city, state, country, won_oscar)."""
    roles = list(roles or ROLES)
    qualifies = F.array(*[F.when(has_token("primaryProfession", ROLES[r][0]), F.lit(r)) for r in roles])
    rows = people.select(
        F.explode(F.filter(qualifies, lambda r: r.isNotNull())).alias("role"),
        F.col("nconst"),
        F.col("primaryName").alias("name"),
        age_band(digits_int("birthYear"), as_of).alias("age_band"),
        reputation_band(digits_int("awardsCount")).alias("reputation"),
        F.col("cityOfBirth").alias("city"),
        F.col("stateOfBirth").alias("state"),
        F.col("countryOfBirth").alias("country"),
        bool_text("wonOscar").alias("won_oscar"),
    )
    return dedupe_by_key(rows, ["role", "nconst"], PERSON_COLUMNS[1:])


def number_person_dimensions(people: DataFrame, roles: list[str] | None = None,
                             as_of: int = AGE_AS_OF) -> DataFrame:
    """(role, key, person columns): key 1 is each role's "none" member, other
    people follow from 2 in binary nconst order; one grouped numbering pass
    covers all roles."""
    roles = list(roles or ROLES)
    rows = person_role_rows(people, roles, as_of)
    none = literal_table(people.sparkSession, [(r, "n/a", ROLES[r][1]) for r in roles],
                         "role string, nconst string, name string")
    all_rows = (rows.withColumn("pin", F.lit(1))
                .unionByName(none.withColumn("pin", F.lit(0)), allowMissingColumns=True))
    numbered = ordered_prefix(all_rows, [asc("pin"), asc("nconst")], "key", partition_by=["role"], start=1)
    return materialize(numbered.select("role", F.col("key").cast("int").alias("key"), *PERSON_COLUMNS))


def person_dimensions(people: DataFrame, roles: list[str] | None = None,
                      as_of: int = AGE_AS_OF) -> dict[str, DataFrame]:
    roles = list(roles or ROLES)
    numbered = number_person_dimensions(people, roles, as_of)
    return {f"dim_{r}": numbered.where(F.col("role") == r).select(F.col("key").alias(f"{r}_key"), *PERSON_COLUMNS)
            for r in roles}


def dim_actor(people: DataFrame, as_of: int = AGE_AS_OF) -> DataFrame:
    """People with an acting profession, banded; key 1 'Sin actor'."""
    return person_dimensions(people, ["actor"], as_of)["dim_actor"]


def dim_director(people: DataFrame, as_of: int = AGE_AS_OF) -> DataFrame:
    """People with the director profession, banded; key 1 'Sin director'."""
    return person_dimensions(people, ["director"], as_of)["dim_director"]


def dim_writer(people: DataFrame, as_of: int = AGE_AS_OF) -> DataFrame:
    """People with the writer profession, banded; key 1 'Sin guionista'."""
    return person_dimensions(people, ["writer"], as_of)["dim_writer"]
