"""Jobs that load dumps, match and renew titles, and extend the stored star."""

import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from marquee.plans import enrichment as E
from marquee.plans import queries as Q
from marquee.plans.dumps import load_dumps
from marquee.plans.sources import Sources
from marquee.plans.star import extend_star_schema


def test_dumps_keep_text_and_report_unreadable_values(spark, scratch):
    ratings = os.path.join(scratch, "ratings.tsv")
    with open(ratings, "w", encoding="utf-8") as out:  # values made up for the test
        out.write('tconst\taverageRating\tnumVotes\ntt1\t7.50\t12\n"tt2\t7.5\t 012 \ntt3\tbad\t\\N\ntt3\t\t99999999999\n')
    catalog = os.path.join(scratch, "catalog.csv")
    with open(catalog, "w", encoding="utf-8") as out:
        out.write('platform,title_spanish,tconst,actors,director,writer\nNetflix,"El ""Faro"", otra vez",tt1,,\\N,nm1\n')
    report = load_dumps(spark, {"ratings": ratings, "catalog_entries": catalog}, "dump_test")
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in report.collect()}
    assert rows["ratings", "tconst"] == ("STRING", 4, 4, 0, 3)
    assert rows["ratings", "averageRating"] == ("FLOAT", 4, 2, 1, 1)
    assert rows["ratings", "numVotes"] == ("INT", 4, 2, 1, 1)
    assert rows["catalog_entries", "director"] == ("STRING", 1, 0, 0, 0)
    assert sorted(map(tuple, spark.table("dump_test.ratings").collect()), key=str) == sorted(
        [("tt1", 7.5, 12), ('"tt2', 7.5, 12), ("tt3", None, None), ("tt3", None, None)], key=str)
    assert spark.table("dump_test.catalog_entries").first().title_spanish == 'El "Faro", otra vez'


def test_empty_dump_reports_every_column(spark, scratch):
    path = os.path.join(scratch, "ratings.tsv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("tconst\taverageRating\tnumVotes\n")
    assert [tuple(r)[3:] for r in load_dumps(spark, {"ratings": path}, "dump_test").collect()] == [(0, 0, 0, 0)] * 3


def test_listed_titles_find_their_ids(spark):
    listed = spark.createDataFrame([("A", "El Último  Faro"), ("B", "el ultimo faro"), ("A", "El Último  Faro"), ("A", "El, ultimo faro"), ("A", " ")],
                                   "platform string, title string")
    basics = spark.createDataFrame([("t3", "EL ULTIMO FARO", "El último faro"), ("t2", "x", "el ultimo faro "), ("t1", "El ultimo faro", None), ("t4", " ", "")],
                                   "tconst string, primaryTitle string, originalTitle string")
    votes = lambda *rows: spark.createDataFrame(list(rows), "tconst string, numVotes string")
    run = lambda ratings: {tuple(r)[:2]: tuple(r)[2:] for r in E.match_catalog_titles(listed, basics, ratings).collect()}
    got = run(votes(("t2", "9"), ("t3", "9"), ("t1", "bad")))
    assert got == {("A", "El Último  Faro"): ("t2", 3), ("B", "el ultimo faro"): ("t2", 3), ("A", "El, ultimo faro"): (None, 0), ("A", " "): (None, 0)}
    assert run(votes(("t3", "0")))["B", "el ultimo faro"] == ("t3", 3)


def test_catalog_matches_equal_a_scan_of_all_titles(spark, odd_dir):
    s = Sources(spark, odd_dir)
    fold = lambda text: " ".join("".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c)[0] != "M").split())
    votes = {r.tconst: int(r.numVotes) for r in s.ratings.collect() if (r.numVotes or "").isdigit()}
    titles = [(r.tconst, {fold(t) for t in (r.primaryTitle, r.originalTitle) if t}) for r in s.title_basics.collect()]
    rows = Q.match_catalog_titles(spark, odd_dir).collect()
    assert any(r.candidates > 1 for r in rows)
    for row in rows:
        found = sorted((-votes.get(t, -1), t) for t, names in titles if fold(row.title) and fold(row.title) in names)
        assert (row.tconst, row.candidates) == (found[0][1] if found else None, len(found))


def test_stale_fields(spark, odd_dir):
    fields = E.PAGE_FIELDS
    pages = {r.tconst: r for r in Q.extract_title_details(spark, odd_dir).collect()}
    titles = Sources(spark, odd_dir).titles
    # One title's stored values are altered for the test.
    known = next(t for t, r in sorted(pages.items()) if r.awards and r.budget != "Desconocido" and titles.where(F.col("tconst") == t).count())
    mine = F.col("tconst") == known
    titles = titles.withColumn("awards", F.when(mine, "many").otherwise(F.col("awards"))).withColumn("budget", F.when(mine, "Desconocido").otherwise(F.col("budget")))
    expected = set()
    for title in titles.collect():
        for field in fields if title.tconst in pages else []:
            seen, stored = pages[title.tconst][field], title[field]
            if seen in (None, "Desconocido", 0):
                continue
            same = (stored or "").strip(" ") == str(seen).strip(" ")
            if not same:
                expected.add((title.tconst, field, stored, str(seen)))
    got = E.stale_title_fields(titles, Sources(spark, odd_dir).web_pages).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {(known, "awards"), (known, "budget")} <= {tuple(r)[:2] for r in got}


def test_extended_star_keeps_its_keys(spark, odd_dir):
    rows = lambda table: sorted(map(tuple, spark.table(f"growth_test.{table}").collect()), key=repr)
    Q.build_star(spark, odd_dir, "growth_test")
    dims = ["dim_actor", "dim_company", "dim_genre"]
    before, members = rows("fact_title"), {d: rows(d) for d in dims}
    s = Sources(spark, odd_dir)
    titles = s.titles.unionByName(Q.enrich_titles(spark, odd_dir)).persist()
    people = s.people.unionByName(Q.enrich_people(spark, odd_dir)).persist()
    extend = lambda titles: extend_star_schema(spark, titles, people, s, "growth_test")
    with pytest.raises(ValueError):
        extend(titles.unionByName(titles.limit(1)))
    assert rows("fact_title") == before
    assert {d: rows(d) for d in dims} == members

    keys = {r.tconst: r.title_key for r in extend(titles).collect()}
    old = {row[1]: row[0] for row in before}
    new = sorted(set(keys) - set(old), key=str.encode)
    assert new and len(keys) == titles.count()
    assert keys == old | {t: k for k, t in enumerate(new, len(old) + 1)}
    for d in dims:
        assert set(members[d]) <= set(rows(d))
        assert sorted(r[0] for r in rows(d)) == list(range(1, len(rows(d)) + 1))
    company = {r.company_key: r.company for r in spark.table("growth_test.dim_company").collect()}
    labels = {r.tconst: r.productionCompany for r in titles.collect()}
    assert all(company[r.company_key] == (labels[r.tconst] or "Desconocido") for r in spark.table("growth_test.fact_title").collect()
               if (labels[r.tconst] or "").lower() != "desconocido")

    after = {t: rows(t) for t in [*dims, "fact_title"]}
    extend(titles)
    assert {t: rows(t) for t in after} == after
