"""Column cleaning functions on small, hand-made rows (odd cases included)."""

from pyspark.sql import functions as F

from marquee.functions.bands import age_band, map_codes, reputation_band, season_of_month
from marquee.functions.dates import date_parts, english_long_date, spanish_long_date, strip_parenthesised
from marquee.functions.numbers import euros, money_parts, strict_int
from marquee.functions.text import fold_text, has_token, printed_list, printed_list_tokens, proper_case, slot
from marquee.operators.extract import cast_ids, count_before


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_currency_conversion(spark):
    rates = {"$": 0.5, "€": 1.0, "DEM": 0.25, "₹": 0.01}
    cases = [("$1,000,000 (estimated)", 500000), ("€1.234,56", 1235), ("€1.234", 1234), ("€2.5", 3),
             ("DEM 4,000", 1000), ("DEM 4,000", None), ("100 €", None), ("₹12,34,567", 0),
             ("₹1,50,00,000", None), ("XYZ 5", None), ("Desconocido", None), ("€3,000,000,000", 3000000000),
             (None, None), ("   ", None)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, v string")
    cur, amt = money_parts("v")
    r = spark.createDataFrame(list(rates.items()), "c string, rate double")
    out = df.select("i", cur.alias("cur"), amt.alias("amt")).join(r, F.col("cur") == F.col("c"), "left")
    got = dict(out.select("i", euros(F.col("amt"), F.col("rate")).alias("e")).collect())
    assert [got[i] for i in range(len(cases))] == [c[1] for c in cases]


def test_profession_filter(spark):
    vals = ["actor,director", "casting_director", "actor, director", None, "Director", "director"]
    assert one_col(spark, vals, lambda c: has_token(c, ["director"])) == [True, False, False, False, False, True]


def test_age_and_reputation_bands(spark):
    years = [2008, 2007, 1995, 1994, 1965, 1964, None]
    assert one_col(spark, years, age_band, "int") == [
        "Menor de edad", "Joven", "Joven", "Adulto", "Adulto", "Adulto mayor", "Desconocido"]
    wins = [0, 1, 2, 3, 4, 10, 11, 20, 21, None, -3]
    assert one_col(spark, wins, reputation_band, "int") == [
        "Desconocido", "Poco conocido", "Algo conocido", "Algo conocido", "Conocido", "Conocido", "Muy conocido",
        "Muy conocido", "Estrella consagrada", "Desconocido", "Desconocido"]


def test_seasons_and_type_codes(spark):
    assert one_col(spark, [12, 1, 3, 6, 9, 13, None], season_of_month, "int") == [
        "Navidad", "Invierno", "Primavera", "Verano", "Otoño", "Sin epoca", "Sin epoca"]
    codes = {"movie": 1, "tvMovie": 1, "tvSeries": 2}
    assert one_col(spark, ["tvSeries", "movie", "tvMiniSeries", None, "TVSeries"],
                   lambda c: map_codes(c, codes, 1)) == [2, 1, 1, 1, 1]


def test_strict_int(spark):
    assert one_col(spark, [" 12 ", "118.0", "1h 58m", "\\N", "", None, "-4", "+5", "99999999999"], strict_int) == [
        12, None, None, None, None, None, -4, None, None]


def test_slots(spark):
    got = one_col(spark, ["a, b", "a,b,c,d"], lambda c: F.array(slot(c, 0), slot(c, 1), slot(c, 2)))
    assert got == [["a", "b", None], ["a", "b", "c"]]


def test_printed_lists(spark):
    assert one_col(spark, ["['Best Sound', 'Best Picture']", "[]", None, "['Best Effects, Visual']"],
                   printed_list_tokens) == [["Best Sound", "Best Picture"], [""], None, ["Best Effects", "Visual"]]
    arr = spark.createDataFrame([(["Best Sound", "Writer's Cut"],), ([],), (None,)], "a array<string>")
    assert [r[0] for r in arr.select(printed_list(F.col("a"))).collect()] == [
        "['Best Sound', \"Writer's Cut\"]", "[]", "[]"]


def test_english_release_dates(spark):
    vals = ["May 4, 2004 (Spain)", "February 31, 2004", "May 2004", "2004", "may 4, 2004", "May 4, 2004"]
    got = one_col(spark, vals, lambda c: english_long_date(strip_parenthesised(c)))
    assert got == ["4/05/2004", "31/02/2004", None, None, None, "4/05/2004"]


def test_spanish_birth_dates(spark):
    vals = ["4 de mayo de 1963", "31 de febrero de 1963", "1963", "mayo de 1963", "4 de Mayo de 1963", None,
            "29 de febrero de 2000"]
    assert one_col(spark, vals, spanish_long_date) == ["04/05/1963", None, None, None, None, None, "29/02/2000"]


def test_date_parts(spark):
    df = spark.createDataFrame([("4/05/2004",), ("31/02/2004",), ("Desconocido",), ("",), (None,), ("1/x/2001",)],
                               "v string")
    m, y = date_parts("v")
    assert [tuple(r) for r in df.select(m, y).collect()] == [(5, 2004), (2, 2004), (None, None), (None, None),
                                                             (None, None), (None, 2001)]


def test_counts_before_words(spark):
    vals = ["3 wins & 12 nominations", "1 premio y 1 nominación", "Won 2 Oscars", None, "5 premios y 7 nominaciones"]
    got = one_col(spark, vals, lambda c: F.array(count_before(c, "premio|win"), count_before(c, "nominacione|nomination")))
    assert got == [[3, 12], [1, 0], [0, 0], [0, 0], [5, 7]]


def test_cast_ids(spark):
    df = spark.createDataFrame([(["/name/nm2/", "/name/nm1/?x", "/name/nm2/", "/title/tt1/", "/name/nm3/",
                                  "/name/nm4/"],)], "h array<string>")
    assert df.select(cast_ids(F.col("h"))).first()[0] == ["nm2", "nm1", "nm3"]


def test_fold_and_proper_case(spark):
    assert one_col(spark, ["Pathé Ørn", "Côte d'Ivoire", " ÉCLAIR "], fold_text) == [
        "pathe ørn", "cote d'ivoire", "eclair"]
    assert one_col(spark, ["norsk  BOKMÅL", "côte d'ivoire", "", None], proper_case) == [
        "Norsk Bokmål", "Côte D'ivoire", "", None]
