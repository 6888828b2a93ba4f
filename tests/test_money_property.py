"""Money conversion against an independent pure-Python version of the rules."""

import math
import random
import re

from pyspark.sql import functions as F

from marquee.functions.numbers import euros, money_parts

RATES = {"$": 0.5, "€": 1.0, "DEM": 0.25, "₹": 0.01, "CA$": 0.7}


def python_euros(text):
    if text is None or text.strip(" ") == "" or text == "Desconocido":
        return None
    clean = text.replace("\u202f", " ").strip(" ")
    currency = re.match(r"^([^0-9(]*)", clean).group(1).strip(" ")
    m = re.search(r"[0-9.,]+", clean)
    run = m.group(0) if m else ""
    parts = re.split(r"[.,]", run)
    seps = re.findall(r"[.,]", run)
    rebuilt = parts[0] + "".join(("" if len(parts[i + 1]) == 3 else seps[i]) + parts[i + 1] for i in range(len(seps)))
    try:
        amount = float(rebuilt.replace(",", "."))
    except ValueError:
        return None
    if currency not in RATES:
        return None
    return math.floor(amount * RATES[currency] + 0.5)


def random_money(rnd):
    # Made-up money strings mixing the formats found in scraped pages.
    cur = rnd.choice(list(RATES) + ["XYZ", "", "ESP"])
    digits = "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 10)))
    groups = []
    while digits:
        cut = rnd.choice([1, 2, 3, 3, 3])
        groups.append(digits[:cut])
        digits = digits[cut:]
    number = "".join(g + (rnd.choice([",", ".", ""]) if i < len(groups) - 1 else "") for i, g in enumerate(groups))
    space = rnd.choice(["", " ", "\u202f", "\xa0"])
    suffix = rnd.choice(["", " (estimated)", " USD"])
    text = f"{cur}{space}{number}{suffix}" if rnd.random() < 0.8 else f"{number} {cur}"
    return rnd.choice([text, text, text, "Desconocido", "  ", None])


def test_money_matches_python_rules(spark):
    rnd = random.Random(11)
    values = [random_money(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    cur, amt = money_parts("v")
    rates = spark.createDataFrame(list(RATES.items()), "c string, rate double")
    got = df.select("i", cur.alias("cur"), amt.alias("amt")).join(rates, F.col("cur") == F.col("c"), "left")
    result = dict(got.select("i", euros(F.col("amt"), F.col("rate"))).collect())
    mismatches = [(values[i], result[i], python_euros(values[i])) for i in range(len(values))
                  if result[i] != python_euros(values[i])]
    assert mismatches == []
