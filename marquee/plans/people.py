"""Jobs over the person tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.bands import age_band, reputation_band
from marquee.functions.numbers import digits_int
from marquee.functions.text import RAW_NULL, has_token, split_list
from marquee.operators.keys import dedupe_by_key

DEFAULT_AS_OF = 2025


def people_by_profession(people: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """People rows whose untrimmed, case-sensitive profession list holds a
    wanted token; repeated rows stay repeated."""
    return people.where(has_token("primaryProfession", list(wanted or ["director"])))


def person_bands(people: DataFrame, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Every people row with its age band and reputation band."""
    by = digits_int("birthYear")
    wins = digits_int("awardsCount")
    return people.select("nconst", by.alias("birth_year"), age_band(by, as_of).alias("age_band"),
                         wins.alias("awards_count"), reputation_band(wins).alias("reputation"))


def dedupe_people(people: DataFrame) -> DataFrame:
    """One row per nconst: the least row comparing columns in table order."""
    return dedupe_by_key(people, "nconst")


def approx_people_by_profession(people: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per profession token (HyperLogLog++).

    Each task keeps one sketch per token and sketches are merged after the
    shuffle, so repeated rows and hot tokens cost nothing extra; the
    relative standard deviation is ``rsd``.
    """
    tokens = people.select("nconst", F.explode(split_list("primaryProfession")).alias("profession"))
    tokens = tokens.where(F.col("profession").isNotNull() & (F.col("profession") != RAW_NULL))
    return tokens.groupBy("profession").agg(
        F.approx_count_distinct("nconst", rsd).cast("double").alias("people_estimate"))
