"""Reports over the star schema.

Every report first aggregates the fact on its integer keys, where partial
aggregation collapses hot keys (a company or genre holding a large share of
titles) on the map side, and only then attaches dimension labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.keys import competition_rank, desc
from marquee.plans.fact import FOREIGN_KEYS


def _label(df: DataFrame, dim: DataFrame, key_col: str, dim_key: str, label_col: str, alias: str) -> DataFrame:
    d = dim.select(F.col(dim_key).alias("__k"), F.col(label_col).alias(alias))
    return df.join(d, df[key_col] == d["__k"], "left").drop("__k")


def genre_year_profit(fact: DataFrame, dim_genre: DataFrame, dim_release: DataFrame) -> DataFrame:
    """Title count and total profit by main genre and release year."""
    pre = fact.groupBy("genre1_key", "release_key").agg(
        F.count(F.lit(1)).alias("titles"), F.count("profit").alias("titles_with_profit"),
        F.sum(F.col("profit").cast("long")).alias("total_profit"))
    labelled = _label(_label(pre, dim_genre, "genre1_key", "genre_key", "genre", "genre"),
                      dim_release, "release_key", "release_key", "year", "year")
    return labelled.groupBy("genre", "year").agg(
        F.sum("titles").cast("long").alias("titles"),
        F.sum("titles_with_profit").cast("long").alias("titles_with_profit"),
        F.sum("total_profit").cast("long").alias("total_profit"))


def platform_type_counts(fact: DataFrame, dim_platform: DataFrame, dim_type: DataFrame) -> DataFrame:
    """Titles, mean rating and votes per platform and title type."""
    pre = fact.groupBy("platform_key", "type_key").agg(
        F.count(F.lit(1)).alias("titles"), F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("double")).alias("__rsum"),
        F.sum(F.col("votes").cast("long")).alias("total_votes"))
    out = _label(_label(pre, dim_platform, "platform_key", "platform_key", "platform", "platform"),
                 dim_type, "type_key", "type_key", "type", "type")
    out = out.groupBy("platform", "type").agg(
        F.sum("titles").cast("long").alias("titles"), F.sum("rated").cast("long").alias("rated"),
        F.sum("__rsum").alias("__rsum"), F.sum("total_votes").cast("long").alias("total_votes"))
    return out.select("platform", "type", "titles", "rated",
                      (F.col("__rsum") / F.when(F.col("rated") > 0, F.col("rated"))).alias("avg_rating"),
                      "total_votes")


def top_rated_per_genre(fact: DataFrame, dim_genre: DataFrame, min_votes: int = 1000, top: int = 10) -> DataFrame:
    """The ``top`` best-rated titles of each main genre with enough votes.

    Ranked by rating, then votes (both descending), then tconst. Spark limits
    each genre to ``top`` rows on the map side before the shuffle, so the
    hot genre does not move its candidates.
    """
    cand = fact.where(F.col("rating").isNotNull() & (F.col("votes") >= min_votes))
    w = Window.partitionBy("genre1_key").orderBy(F.col("rating").desc(), F.col("votes").desc(),
                                                 F.col("tconst").asc())
    kept = cand.select("genre1_key", "tconst", "title", "rating", "votes",
                       F.row_number().over(w).alias("pos")).where(F.col("pos") <= top)
    out = _label(kept, dim_genre, "genre1_key", "genre_key", "genre", "genre")
    return out.select("genre", F.col("pos").cast("int").alias("pos"), "tconst", "title", "rating", "votes")


def company_gross_ranking(fact: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Companies ranked by total worldwide gross; NULL totals rank last together."""
    pre = fact.groupBy("company_key").agg(F.count(F.lit(1)).alias("titles"),
                                          F.sum(F.col("gross").cast("long")).alias("total_gross"))
    labelled = _label(pre, dim_company, "company_key", "company_key", "company", "company")
    per_company = labelled.groupBy("company").agg(F.sum("titles").cast("long").alias("titles"),
                                                  F.sum("total_gross").cast("long").alias("total_gross"))
    ranked = competition_rank(per_company, [desc("total_gross", nulls_first=False)], "gross_rank")
    return ranked.select("company", "titles", "total_gross", "gross_rank")


def season_release_counts(fact: DataFrame, dim_release: DataFrame) -> DataFrame:
    """Titles and mean rating per release year and season."""
    pre = fact.groupBy("release_key").agg(F.count(F.lit(1)).alias("titles"), F.count("rating").alias("rated"),
                                          F.sum(F.col("rating").cast("double")).alias("rsum"))
    d = dim_release.select(F.col("release_key").alias("__k"), "year", "season")
    out = pre.join(d, pre["release_key"] == d["__k"], "left")
    out = out.groupBy("year", "season").agg(F.sum("titles").cast("long").alias("titles"),
                                            F.sum("rated").alias("rated"), F.sum("rsum").alias("rsum"))
    return out.select("year", "season", "titles",
                      (F.col("rsum") / F.when(F.col("rated") > 0, F.col("rated"))).alias("avg_rating"))


def actor_title_stats(fact: DataFrame, dim_actor: DataFrame) -> DataFrame:
    """Per actor: titles featuring them in any cast slot and their mean rating.

    A title counts once per actor even when the key fills several slots.
    Popular actors are hot keys; the count and sum are partial aggregates.
    """
    keys = F.array_distinct(F.array("actor1_key", "actor2_key", "actor3_key"))
    per = (fact.select("tconst", "rating", F.explode(keys).alias("actor_key"))
           .where(F.col("actor_key").isNotNull() & (F.col("actor_key") != 1)))
    agg = per.groupBy("actor_key").agg(F.count(F.lit(1)).alias("titles"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    d = dim_actor.select(F.col("actor_key").alias("__k"), "nconst", "name")
    out = agg.join(d, agg["actor_key"] == d["__k"], "left")
    return out.select(F.col("actor_key").cast("int").alias("actor_key"), "nconst", "name",
                      F.col("titles").cast("long").alias("titles"), "avg_rating")


def director_actor_pairs(fact: DataFrame, dim_director: DataFrame, dim_actor: DataFrame) -> DataFrame:
    """Who works together: titles, mean rating and profit per director and actor.

    A title counts once per pair, whatever the number of slots an actor fills.
    The unknown member makes no pair, nor does a person with themself. Popular
    actors only raise partial sums; names are attached to finished pairs.
    """
    actors = F.array_distinct(F.array("actor1_key", "actor2_key", "actor3_key"))
    per = (fact.where("director_key <> 1").select("director_key", "rating", "profit", F.explode(actors).alias("actor_key"))
           .where("actor_key <> 1"))
    pairs = per.groupBy("director_key", "actor_key").agg(
        F.count(F.lit(1)).alias("titles"), F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.sum(F.col("profit").cast("long")).alias("total_profit"))
    d = dim_director.select("director_key", F.col("nconst").alias("director"), F.col("name").alias("director_name"))
    a = dim_actor.select("actor_key", F.col("nconst").alias("actor"), F.col("name").alias("actor_name"))
    return pairs.join(d, "director_key").join(a, "actor_key").where("director <> actor").select(
        "director", "actor", "director_name", "actor_name", "titles", "avg_rating", "total_profit")


def title_metrics_cube(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Titles, ratings, votes and profit for every subset of five attributes.

    The fact is summed by its keys once; all 32 groupings are made from those
    sums. Means come from sums and counts. The yearly change looks at exactly
    the year before, within the same grouping and other attributes.
    """
    keys = {"year": ("release_key", "dim_release", "release_key", "year"), "type": ("type_key", "dim_type", "type_key", "type"),
            "genre": ("genre1_key", "dim_genre", "genre_key", "genre"), "platform": ("platform_key", "dim_platform", "platform_key", "platform"),
            "country": ("country_key", "dim_country", "country_key", "country")}
    sums = fact.groupBy(*[key for key, *_ in keys.values()]).agg(
        F.count(F.lit(1)).alias("titles"), F.count("rating").alias("rated"), F.sum(F.col("rating").cast("double")).alias("ratings"),
        F.sum(F.col("votes").cast("long")).alias("total_votes"), F.sum(F.col("profit").cast("long")).alias("total_profit"))
    for name, (key, dim, dim_key, label) in keys.items():
        sums = _label(sums, dims[dim], key, dim_key, label, name)
    cube = sums.cube(*keys).agg(
        F.grouping_id().alias("left_out"), *[F.sum(c).alias(c) for c in ("titles", "rated", "ratings", "total_votes", "total_profit")])
    names = [F.when(F.col("left_out").bitwiseAND(1 << (len(keys) - 1 - k)) == 0, F.lit(name)) for k, name in enumerate(keys)]
    year_before = Window.partitionBy("left_out", *list(keys)[1:]).orderBy("year").rangeBetween(-1, -1)
    change = F.col("total_profit") - F.sum("total_profit").over(year_before)
    return cube.select(
        F.concat_ws(",", *names).alias("grouped_by"), F.col("year").cast("int").alias("year"), *list(keys)[1:], "titles",
        (F.col("ratings") / F.nullif(F.col("rated"), F.lit(0))).alias("avg_rating"), "total_votes", "total_profit",
        F.when(F.col("year").isNotNull(), change).alias("profit_change"))


def award_country_counts(fact: DataFrame, dim_country: DataFrame, dim_award: DataFrame) -> DataFrame:
    """How many titles won each best award, by production country."""
    pre = fact.where(F.col("award_key") != 1).groupBy("country_key", "award_key").agg(
        F.count(F.lit(1)).alias("titles"))
    out = _label(_label(pre, dim_country, "country_key", "country_key", "country", "country"),
                 dim_award, "award_key", "award_key", "award", "award")
    return out.groupBy("country", "award").agg(F.sum("titles").cast("long").alias("titles"))


def language_profit_summary(fact: DataFrame, dim_language: DataFrame) -> DataFrame:
    """Title count, mean profit and loss-making titles per language label."""
    pre = fact.groupBy("language_key").agg(
        F.count(F.lit(1)).alias("titles"), F.count("profit").alias("np"),
        F.sum(F.col("profit").cast("long")).alias("psum"),
        F.count(F.when(F.col("profit") < 0, F.lit(1))).alias("losses"))
    out = _label(pre, dim_language, "language_key", "language_key", "language", "language")
    out = out.groupBy("language").agg(F.sum("titles").cast("long").alias("titles"), F.sum("np").alias("np"),
                                      F.sum("psum").alias("psum"), F.sum("losses").cast("long").alias("losses"))
    return out.select("language", "titles",
                      (F.col("psum").cast("double") / F.when(F.col("np") > 0, F.col("np"))).alias("avg_profit"),
                      "losses")


def unknown_key_report(fact: DataFrame) -> DataFrame:
    """Per foreign key: rows sent to the reserved unknown member (key 1; 2 for
    language), NULL rows and the unknown share of all rows. One pass."""
    aggs = [F.count(F.lit(1)).alias("__all")]
    for c in FOREIGN_KEYS:
        unknown = 2 if c == "language_key" else 1
        aggs.append(F.count(F.when(F.col(c) == unknown, F.lit(1))).alias(f"d_{c}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"))
    one = fact.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").alias("default_rows"),
                              F.col(f"n_{c}").alias("null_rows")) for c in FOREIGN_KEYS])
    out = one.select("__all", F.explode(rows).alias("r"))
    return out.select("r.column_name", F.col("r.default_rows").cast("long").alias("default_rows"),
                      F.col("r.null_rows").cast("long").alias("null_rows"),
                      (F.col("r.default_rows") / F.when(F.col("__all") > 0, F.col("__all"))).cast("double").alias("share"))


def approx_rating_median_by_genre(fact: DataFrame, dim_genre: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact rated count and an approximate median rating per main genre.

    ``percentile_approx`` keeps a bounded sketch per genre and merges sketches
    across tasks; its rank error is at most ``1 / accuracy`` of the group.
    """
    pre = fact.where(F.col("rating").isNotNull()).groupBy("genre1_key").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"))
    out = _label(pre, dim_genre, "genre1_key", "genre_key", "genre", "genre")
    return out.select("genre", F.col("rated").cast("long").alias("rated"),
                      F.col("median_rating").cast("float").alias("median_rating"))


def title_genre_bridge(titles: DataFrame, fact: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Every distinct genre of every title, not only the three fact slots.

    One row per title and distinct trimmed genre token (empty and '\\N'
    tokens skipped): title_key, tconst, genre_key, genre and the token's
    first position in the list. The hot genre is reduced by a partial
    aggregate before the shuffle and joined through a checked broadcast or
    the hot-key split.
    """
    from marquee.functions.text import RAW_NULL
    from marquee.operators.lookups import split_hot_join

    tokens = titles.select("tconst", F.posexplode(F.split("genres", ",", -1)).alias("p", "g")).select(
        "tconst", F.trim("g").alias("genre"), (F.col("p") + 1).alias("pos"))
    tokens = tokens.where((F.col("genre") != "") & (F.col("genre") != RAW_NULL))
    first = tokens.groupBy("tconst", "genre").agg(F.min("pos").cast("int").alias("position"))
    keys = fact.select(F.col("tconst").alias("__t"), "title_key")
    with_title = first.join(keys, first["tconst"] == keys["__t"], "inner").drop("__t")
    genres = dim_genre.select(F.col("genre").alias("__g"), F.col("genre_key").alias("__k"))
    out = split_hot_join(with_title, genres, ["genre"], ["__g"], "inner")
    return out.select(F.col("title_key").cast("int").alias("title_key"), "tconst",
                      F.col("__k").cast("int").alias("genre_key"), "genre", "position")
