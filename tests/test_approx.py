"""Approximate reports stay within their stated error against exact results."""

import math

from pyspark.sql import functions as F

from marquee.plans import queries as Q
from marquee.plans.sources import Sources
from marquee.plans.star import Star


def test_people_per_profession_estimate(spark, small_dir):
    people = Sources(spark, small_dir).people
    exact = dict(people.select("nconst", F.explode(F.split("primaryProfession", ",", -1)).alias("p"))
                 .where(F.col("p") != "\\N").groupBy("p").agg(F.countDistinct("nconst")).collect())
    got = dict(Q.approx_people_by_profession(spark, small_dir).collect())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (5 if n < 100 else 0.05 * n)


def test_median_rating_rank_error(spark, small_dir):
    star = Star.from_folder(spark, small_dir)
    fact, genres = star.fact, star.dims["dim_genre"]
    ratings = (fact.where(F.col("rating").isNotNull()).join(genres, fact.genre1_key == genres.genre_key)
               .groupBy("genre").agg(F.sort_array(F.collect_list("rating")).alias("r")))
    exact = {r["genre"]: r["r"] for r in ratings.collect()}
    got = {r["genre"]: r for r in Q.approx_rating_median_by_genre(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for g, values in exact.items():
        n = len(values)
        assert got[g]["rated"] == n
        target = math.ceil(n / 2)
        tol = max(1, int(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[g]["median_rating"]) < 1e-6]
        assert any(abs(r - target) <= tol for r in ranks)


def test_heavy_companies(spark, small_dir):
    labels = Q.normalized_title_labels(spark, small_dir)
    total = labels.count()
    exact = dict(labels.groupBy("company_label").count().collect())
    got = {r["company"]: r for r in Q.approx_heavy_companies(spark, small_dir).collect()}
    for company, n in exact.items():
        if n / total >= 0.01:
            assert company in got
            assert abs(got[company]["titles_estimate"] - n) <= 0.001 * total
        if n / total < 0.009:
            assert company not in got
    assert "Lumen Arcadia Pictures" in got
