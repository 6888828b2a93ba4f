"""Classification of people, months, title types and platform membership."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import col_of

# Age bands as (upper age bound inclusive, label), youngest first, and the
# label for older ages and for an unknown birth year.
AGE_BANDS = [(17, "Menor de edad"), (30, "Joven"), (60, "Adulto")]
AGE_OLDEST = "Adulto mayor"
AGE_UNKNOWN = "Desconocido"

# Reputation bands by number of wins as (low, high, label); NULL, zero,
# negative and unreadable counts are unknown.
REPUTATION_BANDS = [(1, 1, "Poco conocido"), (2, 3, "Algo conocido"), (4, 10, "Conocido"),
                    (11, 20, "Muy conocido")]
REPUTATION_TOP = "Estrella consagrada"
REPUTATION_UNKNOWN = "Desconocido"

# Seasons by month number.
SEASONS = [([12], "Navidad"), ([1, 2], "Invierno"), ([3, 4, 5], "Primavera"),
           ([6, 7, 8], "Verano"), ([9, 10, 11], "Otoño")]
SEASON_NONE = "Sin epoca"


def age_band(birth_year, as_of: int = 2025) -> Column:
    """Band of ``as_of - birth_year``; the year of death is not considered."""
    age = F.lit(as_of) - col_of(birth_year)
    expr = F.when(col_of(birth_year).isNull(), F.lit(AGE_UNKNOWN))
    for bound, label in AGE_BANDS:
        expr = expr.when(age <= bound, F.lit(label))
    return expr.otherwise(F.lit(AGE_OLDEST))


def reputation_band(wins) -> Column:
    w = col_of(wins)
    expr = F.when(w.isNull() | (w <= 0), F.lit(REPUTATION_UNKNOWN))
    for low, high, label in REPUTATION_BANDS:
        expr = expr.when(w.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(REPUTATION_TOP))


def season_of_month(month) -> Column:
    m = col_of(month)
    expr = None
    for months, label in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SEASON_NONE))


def map_codes(c, mapping: dict[str, int], default: int) -> Column:
    """Recode exact values through ``mapping``; anything else (NULL included)
    gets ``default``."""
    v = col_of(c)
    expr = None
    for value, code in mapping.items():
        expr = F.when(v == F.lit(value), F.lit(code)) if expr is None else expr.when(v == F.lit(value), F.lit(code))
    return (expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)).cast("int")


def membership_key(flags: list[Column], keys: list[int], none_key: int = 1, several_key: int = 2) -> Column:
    """No flag gives ``none_key``; two or more ``several_key``; exactly one
    gives that flag's key."""
    count = sum((F.coalesce(f, F.lit(False)).cast("int") for f in flags), F.lit(0))
    expr = F.when(count == 0, F.lit(none_key)).when(count >= 2, F.lit(several_key))
    for f, k in zip(flags, keys):
        expr = expr.when(F.coalesce(f, F.lit(False)), F.lit(k))
    return expr.cast("int")
