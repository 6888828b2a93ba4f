"""Title pages over time, held against brute-force scans of made-up fetches."""

import datetime
import random

import pytest

from marquee.plans import history as H

HOST = "https://www.filmarchive.example"
PAGES = "page_id long, url string, fetched_at timestamp, status int, html string"


def moment(minute):
    return datetime.datetime(2025, 3, 1) + datetime.timedelta(minutes=minute)


def title_page(budget, wins):
    money = f'<li data-field="budget"><span class="value">{budget}</span></li>' if budget else ""
    return f'<section data-field="awards-summary"><span>{wins} wins</span></section>{money}'


@pytest.fixture(scope="module")
def fetches():
    """Made-up fetches of three titles: copies, failures, equal moments, and pages that leave a field out."""
    draw, rows = random.Random(2), []
    for page_id in range(150):
        title = draw.choice(["tt1", "tt2", "tt3"])
        status = draw.choice([200, 200, 200, 503])
        html = (draw.choice(["$1", "$2", "$3", "", "Desconocido"]), draw.choice([0, 0, 5, 7])) if draw.random() < 0.9 else None
        rows.append((page_id, title, draw.randrange(90), status, html))
    return [*rows, *rows[:20]]


@pytest.fixture(scope="module")
def pages(spark, fetches):
    rows = [(k, f"{HOST}/title/{t}/", moment(at), status, html and title_page(*html)) for k, t, at, status, html in fetches]
    rows += [(900, f"{HOST}/title/tt1/awards", moment(1), 200, title_page("$9", 9)), (901, f"{HOST}/name/tt1/", moment(1), 200, "x")]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, PAGES).repartition(4).cache()


def told(fetches):
    """{title: [(minute, page_id, html), ...]} of the fetches that count, in order."""
    best = {}
    for page_id, title, at, status, html in fetches:
        if status == 200 and html:
            best[title, at] = max(best.get((title, at), (-1, None)), (page_id, html))
    return {title: sorted((at, *page) for (t, at), page in best.items() if t == title) for title in ("tt1", "tt2", "tt3")}


def test_history_equals_brute_force(pages, fetches):
    want = set()
    for title, seen in told(fetches).items():
        for place, field in enumerate(["budget", "awards"]):
            periods = []
            for at, _, html in seen:
                value = str(html[place])
                if value not in ("", "Desconocido", "0") and (not periods or periods[-1][0] != value):
                    periods.append((value, at))
            ends = [moment(at) for _, at in periods[1:]] + [None]
            want |= {(title, field, value, moment(at), end) for (value, at), end in zip(periods, ends)}
    got = H.title_field_history(pages).collect()
    assert {tuple(row) for row in got} == want and len(got) == len(want) > 30


def test_listings_show_what_was_known(spark, pages, fetches):
    cards = lambda *titles: "".join(f'<div class="card" data-title="{t}"></div>' for t in titles)
    listings = [(k, draw, k, moment(at), html) for k, (draw, at, html) in enumerate([
        ("Netflix", 0, cards("Óne", "Two")), ("Netflix", 30, cards("Óne", "Two", "Óne", "Nobody")), ("PrimeVideo", 30, cards("one", "Three")),
        ("PrimeVideo", 89, cards("Three", "Two")), ("Netflix", 500, cards("Two")), ("Netflix", 40, None)])]
    listings = spark.createDataFrame([*listings, listings[0]], "page_id long, platform string, snapshot int, fetched_at timestamp, html string")
    basics = spark.createDataFrame([("tt1", "One", "x"), ("tt2", "two", "two"), ("tt3", "Three", None), ("tt4", "Three", "Three")],
                                   "tconst string, primaryTitle string, originalTitle string")
    ratings = spark.createDataFrame([("tt3", "5.0", "10"), ("tt4", "5.0", "9")], "tconst string, averageRating string, numVotes string")
    ids = {"one": "tt1", "óne": "tt1", "two": "tt2", "three": "tt3"}
    want = set()
    for row in listings.distinct().collect():
        for title in {t for t in ("Óne", "one", "Two", "Three", "Nobody") if f'"{t}"' in (row.html or "")}:
            tconst = ids.get(title.lower())
            known = [f for f in told(fetches).get(tconst, []) if moment(f[0]) <= row.fetched_at]
            at, _, html = known[-1] if known else (None, None, (None, None))
            want.add((row.page_id, title, tconst, None if at is None else moment(at), html[1], (html[0] or "Desconocido") if known else None))
    got = H.listing_details_as_of(listings, basics, ratings, pages).collect()
    assert {(r.page_id, r.title, r.tconst, r.page_at, r.awards, r.budget) for r in got} == want and len(got) == len(want) == 10
    assert {(r.title, r.page_at is None) for r in got} >= {("Nobody", True), ("Two", False)}


def test_no_pages_no_history(pages):
    assert H.title_field_history(pages.limit(0)).count() == 0
