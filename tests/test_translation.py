from pyspark.sql import functions as F

from marquee.plans.translation import fit_translator, machine_translated_labels
from marquee.sources.tables import read_table


def test_held_out_phrases(spark, small_dir):
    phrases = read_table(spark, small_dir, "label_phrases").where("english is not null and label is not null")
    held = F.crc32(F.lower(F.trim("label")).cast("binary")) % 4 == 0
    model = fit_translator(phrases.where(~held))
    rows = [(r.label.strip(), r.english.strip()) for r in phrases.where(held).collect()]
    foreign = [(label, english) for label, english in rows if label.lower() != english.lower()]
    right = sum(model.translate(label) == english for label, english in foreign)
    assert len(foreign) > 500 and right > 0.95 * len(foreign)
    assert sum(model.translate(label) == english for label, english in rows) > 0.95 * len(rows)


def test_parts_join_in_new_ways(spark):
    # Names and phrases are made up for the test.
    lands = {"Arlia": "Arlia", "Estados Rojos": "Red States", "Bornia": "Bornland", "Cusia": "Cusland", "Dentia": "Dentland"}
    rows = [(f"Norte de {a}", f"Northern {b}") for a, b in lands.items()] + [(f"Rodada en {a}", f"Filmed in {b}") for a, b in lands.items()]
    rows += [("Rodada en Velmia", "Filmed in Velmland"), (None, "x"), ("x", None), ("", ""), *rows[:2]]
    model = fit_translator(spark.createDataFrame(rows, "label string, english string"))
    assert model.translate("Estados Rojos") == "Red States"
    assert model.translate("norte de  Velmia") == "Northern Velmland"
    assert model.translate("Bornia, Norte de Zurmia ,Cusia") == "Bornland, Northern Zurmland, Cusland"
    assert model.translate("") == "" and model.translate("東京") == "東京"
    assert model.translate(" ".join(["Bornia"] * 5_000)) == " ".join(["Bornland"] * 5_000)


def test_titles_with_odd_labels(spark, odd_dir):
    titles, phrases = read_table(spark, odd_dir, "titles"), read_table(spark, odd_dir, "label_phrases")
    got = machine_translated_labels(titles, phrases).collect()
    assert len({(r.kind, r.label) for r in got}) == len(got) > 0 and all(r.translation is not None for r in got)
    kept = machine_translated_labels(titles, phrases.limit(0)).where("label <> 'Desconocido'").collect()
    assert all(" ".join(r.translation.split()) == ", ".join(x.strip() for x in " ".join(r.label.split()).split(",")) for r in kept)
