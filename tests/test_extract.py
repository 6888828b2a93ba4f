"""Page parsing and extraction on made-up pages."""

import datetime

from marquee.functions.html import parse, select
from marquee.operators import extract as X

HOST = X.DEFAULT_HOST


def test_tree_closes_unclosed_items_and_ignores_scripts():
    doc = parse('<ul><li data-field="a"><span class="value">1 &amp; 2</span><li data-field="b">'
                '<a class="value">B</a></ul><script>x="<li data-field=\\"a\\">no</li>"</script>'
                '<div data-title="Q &quot;x&quot;">t</div><div class="card" data-ti')
    assert [n.get("data-field") for n in doc.find_all("li")] == ["a", "b"]
    assert doc.find("li", data_field="a").text() == "1 & 2"
    assert [n.get("data-title") for n in doc.find_all("div", data_title=True)] == ['Q "x"']
    assert select(doc, ("li", None, {"data-field": "b"}), ("a", "value", None))[0].text() == "B"


def page(i, url, html, status=200, minute=0):
    return (i, HOST + url, datetime.datetime(2025, 3, 1, 10, minute), status, html)


# Made-up stored pages for the tests.
MAIN_OLD = ('<main><section data-field="awards-summary"><span>1 win</span></section>'
            '<ul><li data-field="budget"><span class="value">$10</span></li></ul></main>')
MAIN_NEW = ('<main><section data-field="awards-summary"><span>3 wins</span><span> &amp; 12 nominations</span>'
            '</section><ul><li data-field="budget"><span class="label">b</span><span class="value">€5</span>'
            '<li data-field="release-date"><a class="value">May 4, 2004 (Spain)</a>'
            '<li data-field="languages"><a class="value">English</a><a class="value">French</a></ul>'
            '<section data-field="credits"><div class="credit"><span class="label">Director</span>'
            '<ul><li><a href="/name/nm9/">D</a></ul></div><div class="credit"><span class="label">Stars</span>'
            '<ul><li><a href="/name/nm2/">a</a><li><a href="/name/nm1/">b</a><li><a href="/name/nm2/">c</a>'
            '<li><a href="/name/nm3/">d</a></ul><ul><a href="/name/nm7/">more</a></ul></div></section></main>')
AWARDS = ('<section data-ceremony="golden-reel"><ul><li class="award-row"><span class="result">Winner</span>'
          '<span class="award">Oscar</span><span class="category">Not This</span></li></ul></section>'
          '<section data-ceremony="academy-awards"><ul><li class="award-row"><span class="result">Winner</span>'
          '<span class="award">Oscar</span><span class="category"> Best Sound </span>'
          '<li class="award-row"><span class="result">Nominee</span><span class="award">Oscar</span>'
          '<span class="category">Best Picture</span><li class="award-row"><span class="result">Ganador</span>'
          '<span class="award">Oscar</span><span class="category">Best Picture</span></ul></section>')


def test_title_details_use_latest_usable_fetch(spark):
    rows = [page(1, "/title/tt1/", MAIN_NEW, minute=30),
            page(2, "/title/tt1/", MAIN_OLD, minute=10),       # stored later, fetched earlier
            page(3, "/title/tt1/", None, status=503, minute=50),
            page(1, "/title/tt1/", MAIN_NEW, minute=30),       # exact repeat
            page(4, "/title/tt2/", "<main><ul><li data-field='budget'>", minute=5),
            page(5, "/title/tt1/awards", AWARDS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")
    got = {r["tconst"]: r for r in X.title_details(pages).collect()}
    assert set(got) == {"tt1", "tt2"}
    t1 = got["tt1"]
    assert (t1["awards"], t1["nominations"], t1["budget"]) == (3, 12, "€5")
    assert t1["releaseDate"] == "4/05/2004" and t1["languages"] == "English, French"
    assert t1["cast_ids"] == ["nm2", "nm1", "nm3"] and t1["cast"] == "nm2, nm1, nm3"
    assert t1["productionCompany"] == "Desconocido" and t1["country"] == "Desconocido"
    t2 = got["tt2"]
    assert (t2["awards"], t2["budget"], t2["releaseDate"], t2["cast"]) == (0, "Desconocido", "Desconocido", "")
    oscars = {r["tconst"]: r["oscars"] for r in X.title_oscars(pages).collect()}
    assert oscars == {"tt1": ["Best Sound", "Best Picture"]}


def test_person_pages(spark):
    rows = [page(1, "/es/name/nm1/", '<div data-field="birth-date"><span>Nacimiento</span><span> 4 de mayo de 1963 '
                 '</span></div><section data-field="personal-details"><ul><li data-field="birth-place">'
                 '<a class="value">Vigo, Pontevedra, Galicia, Espa%C3%B1a [ahora X]</a></ul></section>'),
            page(2, "/name/nm1/awards", '<div class="signpost" role="presentation">3 WINS &amp; 4 NOMINATIONS</div>'),
            page(3, "/name/nm2/awards", '<div class="signpost" role="presentation">Won 1 Oscar</div>'),
            page(4, "/name/nm1/", '<p>Won 3 Oscars would be a lot.</p><a href="/x">Won 2 Oscars</a>'),
            page(5, "/name/nm2/", '<p>won 1 oscar</p><a href="/y">Nominated for 3 Oscars</a>'
                 '<a href="/z"><b>Won</b> 1 Oscar</a>')]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")
    bio = X.person_bio(pages)
    assert [tuple(r) for r in bio.collect()] == [("nm1", "4 de mayo de 1963",
                                                  "Vigo, Pontevedra, Galicia, Espa%C3%B1a [ahora X]")]
    fields = X.person_bio_fields(bio).first()
    assert tuple(fields) == ("nm1", "04/05/1963", "Pontevedra", "Galicia", "España")
    assert dict(X.person_wins(pages).collect()) == {"nm1": 3, "nm2": 0}
    assert dict(X.person_oscar_flags(pages).collect()) == {"nm1": True, "nm2": False}


def test_listing_cards_keep_order_and_repeats(spark):
    html = ('<section><div class="card" data-title="Señal &amp; Eco"></div><div class="card"></div>'
            '<div class="card" data-title=" Faro "></div><div class="card" data-title="Señal &amp; Eco"></div>'
            '<div class="card" data-tit')
    pages = spark.createDataFrame([(7, "Netflix", 2, html), (8, "Netflix", 3, None)],
                                  "page_id long, platform string, snapshot int, html string")
    got = [tuple(r) for r in X.listing_cards(pages).orderBy("position").collect()]
    assert got == [(7, "Netflix", 2, 1, "Señal & Eco"), (7, "Netflix", 2, 2, " Faro "),
                   (7, "Netflix", 2, 3, "Señal & Eco")]


def test_a_task_holds_few_pages(spark, capsys):
    pages = spark.range(10).selectExpr("id page_id", "'p' platform", "1 snapshot", "'<div data-title=\"x\"></div>' html")
    cards = X.listing_cards(pages)
    cards.explain()
    plan = capsys.readouterr().out
    # Row-wise evaluation passes 100 rows at a time, Arrow thousands; once, so no page is parsed again for a filter.
    assert plan.count("BatchEvalPython") == 1 and "Arrow" not in plan and "MapIn" not in plan
    assert [row.title for row in cards.collect()] == ["x"] * 10
