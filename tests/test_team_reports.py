"""Reports and loads against SQL over the stored star, or rows counted by hand."""

import duckdb

from marquee.functions.text import _fold_one
from marquee.plans import queries as Q
from marquee.plans.enrichment import enrich_people
from marquee.plans.sources import Sources
from marquee.plans.star import Star
from tests.compare import diff

PAIRS = """
WITH p AS (SELECT DISTINCT f.tconst, f.director_key, a.k, f.rating, f.profit
           FROM fact f, (SELECT tconst, unnest([actor1_key, actor2_key, actor3_key]) AS k FROM fact) a
           WHERE f.tconst = a.tconst AND f.director_key <> 1 AND a.k <> 1)
SELECT d.nconst, a.nconst, d.name, a.name, count(*), avg(CAST(rating AS DOUBLE)), CAST(sum(profit) AS BIGINT)
FROM p JOIN dim_director d USING (director_key) JOIN dim_actor a ON a.actor_key = p.k
WHERE d.nconst <> a.nconst GROUP BY ALL"""

CUBE = """
WITH t AS (SELECT r.year, ty.type, g.genre, p.platform, c.country, f.rating, f.votes, f.profit
           FROM fact f LEFT JOIN dim_release r USING (release_key) LEFT JOIN dim_type ty USING (type_key)
           LEFT JOIN dim_genre g ON g.genre_key = f.genre1_key LEFT JOIN dim_platform p USING (platform_key)
           LEFT JOIN dim_country c USING (country_key)),
q AS (SELECT grouping_id(year, type, genre, platform, country) AS id, year, type, genre, platform, country, count(*) AS n,
      avg(CAST(rating AS DOUBLE)) AS r, CAST(sum(votes) AS BIGINT) AS v, CAST(sum(profit) AS BIGINT) AS profit
      FROM t GROUP BY CUBE (year, type, genre, platform, country))
SELECT concat_ws(',', CASE WHEN q.id & 16 = 0 THEN 'year' END, CASE WHEN q.id & 8 = 0 THEN 'type' END, CASE WHEN q.id & 4 = 0 THEN 'genre' END,
       CASE WHEN q.id & 2 = 0 THEN 'platform' END, CASE WHEN q.id & 1 = 0 THEN 'country' END),
       q.year, q.type, q.genre, q.platform, q.country, q.n, q.r, q.v, q.profit, q.profit - b.profit
FROM q LEFT JOIN q b ON b.id = q.id AND b.year = q.year - 1 AND b.type IS NOT DISTINCT FROM q.type AND b.genre IS NOT DISTINCT FROM q.genre
     AND b.platform IS NOT DISTINCT FROM q.platform AND b.country IS NOT DISTINCT FROM q.country"""


def star_database(spark, folder):
    star = Star.shared(spark, folder)
    database = duckdb.connect()
    for name, table in {**star.dims, "fact": star.fact}.items():
        database.register(name, table.toArrow())
    return database


def test_pairs(spark, odd_dir):
    expected = star_database(spark, odd_dir).execute(PAIRS).fetchall()
    assert expected and diff(Q.director_actor_pairs(spark, odd_dir).collect(), expected) == []


def test_cube(spark, odd_dir):
    expected = star_database(spark, odd_dir).execute(CUBE).fetchall()
    assert any(row[-1] is not None for row in expected)
    assert diff(Q.title_metrics_cube(spark, odd_dir).collect(), expected) == []


def test_missing_people_are_retried_once(spark, odd_dir, scratch):
    s = Sources(spark, odd_dir)
    run = lambda folder, done, **how: [row.nconst for row in enrich_people(spark, s.name_basics, s.web_pages, scratch + folder, done=done, **how).collect()]
    failed = min(set(run("/all", s.people.limit(0), retry_missing=True)) & {row.nconst for row in s.people.collect()})
    done = s.people.where(s.people.nconst != failed)
    got = run("/people", done, retry_missing=True)
    assert failed in got and len(got) == len(set(got))
    assert set(run("/after", done)) == set(got) - {failed}
    assert run("/people", done, retry_missing=True) == []


def test_companies_merge_by_match_key(spark, odd_dir):
    rows = {row.tconst: row for row in Q.load_merged_companies(spark, odd_dir).collect()}
    labels = {row.tconst: row.company_label for row in Q.normalized_title_labels(spark, odd_dir).collect()}
    assert rows.keys() == labels.keys()
    match = lambda name: "".join(c for c in _fold_one(name) if c in "abcdefghijklmnopqrstuvwxyz0123456789") or name
    groups = {}
    for name in set(labels.values()):
        groups.setdefault(match(name), []).append(name)
    best = {key: "Desconocido" if key == "desconocido" else min(names, key=lambda n: (len(n), n.encode())) for key, names in groups.items()}
    keys = {name: k for k, name in enumerate(sorted(set(best.values()) - {"Desconocido"}, key=str.encode), 2)} | {"Desconocido": 1}
    assert all((row.company, row.company_key) == (best[match(labels[t])], keys[best[match(labels[t])]]) for t, row in rows.items())
    stored = {row.tconst: row.company_key for row in spark.table("film_warehouse.fact_title_merged").collect()}
    assert stored == {t: row.company_key for t, row in rows.items()}
