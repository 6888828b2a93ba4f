"""Crew, people by year, collaboration and similar companies against brute-force versions."""

import random
from collections import Counter
from functools import lru_cache
from itertools import product

import pytest

from marquee.operators.similar import near_texts, sharing_variants
from marquee.plans import credits as C
from marquee.plans import labels as L
from marquee.plans import queries as Q
from marquee.plans.sources import Sources

HOST = "https://www.filmarchive.example"


def people_of(row):
    return {p.strip(" ") for p in [*(row.cast or "").split(","), row.writer or "", row.director or ""] if is_person(p.strip(" "))}


def is_person(text):
    return text.startswith("nm") and text[2:].isascii() and text[2:].isdigit()


def test_distances_equal_brute_force(spark, odd_dir):
    titles = [people_of(row) for row in Sources(spark, odd_dir).titles.select("cast", "writer", "director").collect()]
    counts = Counter(p for people in titles for p in people)
    start = min(counts, key=lambda p: (-counts[p], p))
    for first in (None, start, min(counts)):
        reached, latest = {first or start: 0}, {first or start}
        while latest:
            near = {p for people in titles if people & latest for p in people} - reached.keys()
            reached |= dict.fromkeys(near, max(reached.values()) + 1)
            latest = near
        got = Q.collaboration_distance(spark, odd_dir, first).collect()
        assert {row.nconst: row.distance for row in got} == reached and len(got) == len(reached)
    assert Q.collaboration_distance(spark, odd_dir, "nm0").count() == 0


def test_people_estimates_stay_within_five_percent(spark, scratch):
    draw = random.Random(4)
    rows = [(f"tt{k}", draw.choice(["1990", "1991", "1995", "\\N", "x"]), ", ".join(f"nm{draw.randrange(9000)}" for _ in range(3)),
             draw.choice([None, "nm7 ", "somebody", f"nm{k}"]), None) for k in range(12_000)]
    titles = spark.createDataFrame(rows, "tconst string, startYear string, cast string, writer string, director string")
    year = lambda text: int(text) if text.isdigit() else None
    exact = {}
    for row in titles.collect():
        for role, ids in (("actor", row.cast.split(",")), ("writer", [row.writer or ""])):
            exact.setdefault((role, year(row.startYear)), set()).update(p.strip(" ") for p in ids if is_person(p.strip(" ")))
    store = f"{scratch}/people"
    loads = [titles.where("startYear NOT IN ('1991', '1995')"), titles.where("startYear = '1991'"), titles.where("startYear = '1995'")]
    for load in [*loads, loads[1]]:  # one load comes twice
        C.add_people_summaries(load, store)
    got = {(row.role, row.year): row for row in C.people_by_year(spark, store).collect()}
    assert got.keys() == exact.keys()
    for (role, own), row in got.items():
        so_far = set().union(*(people for (r, y), people in exact.items() if r == role and (y or 0) <= (own or 0)))
        assert row.people == pytest.approx(len(exact[role, own]), rel=0.05) and row.people_so_far == pytest.approx(len(so_far), rel=0.05)


def test_crew_is_found_in_order(spark, scratch):
    credit = lambda label, *ids: f'<div class="credit"><span class="label">{label}</span><ul>{"".join(f"<li><a href=/name/{p}/>x</a></li>" for p in ids)}</ul></div>'
    page = lambda *blocks: f'<section data-field="credits">{"".join(blocks)}</section>'
    columns = "tconst string, writer string, director string, primaryTitle string"
    titles = spark.createDataFrame([("t1", " nm1 ", "nm2", "a"), ("t2", "\\N", None, "b"), ("t3", None, "Desconocido", "c"), ("t4", "nm", "nm5x", "d"), ("t5", None, None, "e")], columns)
    entries = spark.createDataFrame([("t1", "nm9", "nm9"), ("t2", "nm30", None), ("t2", "nm4", "x"), ("t2", None, None), (None, "nm1", "nm1")], "tconst string, writer string, director string")
    html = page(credit("Directors", "nm50", "nm51"), credit("Writer", "co7", "nm60"), credit("Cast", "nm70"))
    rows = [(k, f"{HOST}/title/{t}/", None, 200, text) for k, (t, text) in enumerate([
        ("t1", html), ("t2", html), ("t3", page(credit("Director", "nm1"))), ("t3", html), ("t4", page(credit("Cast", "nm70")))])]
    pages = spark.createDataFrame([*rows, rows[1]], "page_id long, url string, fetched_at timestamp, status int, html string")
    crew = C.fill_title_crew(titles, entries, pages)
    assert sorted(map(tuple, crew.collect())) == [
        ("t1", "nm1", "stored", "nm2", "stored"), ("t2", "nm30", "catalog", "nm50", "page"), ("t3", "nm60", "page", "nm50", "page"),
        ("t4", None, None, None, None), ("t5", None, None, None, None)]
    filled = {row.tconst: tuple(row) for row in C.with_crew(titles, crew).collect()}
    assert filled["t2"] == ("t2", "nm30", "nm50", "b") and filled["t4"] == ("t4", "nm", "nm5x", "d")


@lru_cache(maxsize=None)
def edits(a, b):
    if not a or not b:
        return len(a) + len(b)
    return edits(a[1:], b[1:]) if a[0] == b[0] else 1 + min(edits(a[1:], b), edits(a, b[1:]), edits(a[1:], b[1:]))


def test_near_texts_equal_brute_force(spark):
    draw = random.Random(8)
    texts = {"", "aaaaaaaaaa", "aaaaaaaaaaaa", "abcd", "abcde", "abcdef", "bcdef"}
    for _ in range(60):
        text = "".join(draw.choices("abc", k=draw.randrange(3, 14)))
        texts.add(text)
        for _ in range(3):
            at = draw.randrange(len(text))
            text = draw.choice([text[:at] + text[at + 1:], text[:at] + draw.choice("abcz") + text[at:], text[:at] + "z" + text[at + 1:]])
            texts.add(text)
    want = set()
    for a in texts:
        for b in texts:
            distance = edits(a, b) if a and b and a < b and abs(len(a) - len(b)) < 3 else 9
            if max(len(a), len(b)) >= {1: 5, 2: 10}.get(distance, 99):
                want.add((a, b, distance))
    rows = spark.createDataFrame([(text,) for text in [*texts, *texts, None]], "name string")
    got = near_texts(rows, "name", {1: 5, 2: 10}).collect()
    assert {tuple(row) for row in got} == want and len(got) == len(want) > 100
    # Some pairs found by variants, some by grams, and some with one text on either side of the limit.
    for longest_varied in (0, 9):
        got = near_texts(rows, "name", {1: 5, 2: 10}, longest_varied).collect()
        assert {tuple(row) for row in got} == want and len(got) == len(want)


def test_common_syllables_make_no_candidates(spark):
    # Words with three blocks each of one of six, so every gram is in hundreds of them and none is near another.
    words = spark.createDataFrame([("".join(blocks), 12, 2) for blocks in product(["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"], repeat=3)],
                                  "text string, size int, edits int")
    assert sharing_variants(words).count() == 0
    one_typo = words.unionByName(words.limit(1).selectExpr("concat(text, 'z')", "13", "2").toDF("text", "size", "edits"))
    assert sharing_variants(one_typo).distinct().count() == 1


def test_misspelt_companies(spark):
    names = ["Faro Films", "FARÓ FILMS", "Fario Films", "Fario-Films", "Other", "Othar", "Otha", "日本", None, "desconocido", "Lumen Arcadia", "Lumin Arcadie"]
    titles = spark.createDataFrame([(str(k), None, None, name) for k, name in enumerate([*names, "Faro Films"])], "tconst string, country string, languages string, productionCompany string")
    assert sorted(map(tuple, L.misspelt_companies(titles).collect())) == [
        ("Fario Films", "FARÓ FILMS", 1, 2, 3), ("Lumen Arcadia", "Lumin Arcadie", 2, 1, 1), ("Otha", "Othar", 1, 1, 1), ("Othar", "Other", 1, 1, 1)]


def test_english_labels_share_keys(spark):
    titles = spark.createDataFrame([("1", "España", "Inglés"), ("2", "espana", "English"), ("3", "Spain", "a, b"), ("4", None, None), ("5", " DESCONOCIDO", "multilenguaje"), ("6", "Narnia", "ingles")],
                                   "tconst string, country string, languages string").selectExpr("*", "NULL AS productionCompany")
    words = spark.createDataFrame([(" españa ", "Spain"), ("Inglés", "English"), ("inglés", "Englisch"), ("Grecia", "Greece")], "label string, translation string")
    dims, keys = L.english_dimensions(titles, words)
    assert sorted(map(tuple, dims["dim_country"].collect())) == [(1, "Desconocido"), (2, "Narnia"), (3, "Spain")]
    assert sorted(map(tuple, keys.collect())) == [
        ("1", "Spain", 3, "Englisch", 3), ("2", "Spain", 3, "English", 4), ("3", "Spain", 3, "Multilenguaje", 1),
        ("4", "Desconocido", 1, "Desconocido", 2), ("5", "Desconocido", 1, "Multilenguaje", 1), ("6", "Narnia", 2, "Englisch", 3)]
