"""Release and birth dates: parts, English and Spanish long forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.text import col_of

# English month names, January first, as written on title pages.
ENGLISH_MONTHS = ["January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December"]
# Spanish month names, enero first, as written on Spanish biography pages.
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio",
                  "agosto", "septiembre", "octubre", "noviembre", "diciembre"]


def _month_number(name: Column, months: list[str]) -> Column:
    """Two-digit month number for an exact month name, else NULL."""
    out = F.lit(None).cast("string")
    for i, m in reversed(list(enumerate(months, start=1))):
        out = F.when(name == F.lit(m), F.lit(f"{i:02d}")).otherwise(out)
    return out


def date_parts(c) -> tuple[Column, Column]:
    """(month, year) INT from the 2nd and 3rd '/'-fields of ``d/MM/yyyy`` text.

    Fields are read only when they are digits; there is no calendar check,
    so '31/02/2004' gives (2, 2004). Missing fields give NULL.
    """
    parts = F.split(col_of(c), "/", -1)

    def field(i: int) -> Column:
        v = F.get(parts, i)
        return F.when(v.rlike("^[0-9]+$"), v.try_cast("int"))

    return field(1), field(2)


def strip_parenthesised(c) -> Column:
    """Drop everything from optional white space before the first '(' through
    the last ')'."""
    return F.regexp_replace(col_of(c), "(?U)\\s*\\(.*\\)", "")


def english_long_date(c) -> Column:
    """'Month D, YYYY' (English month in exact case) to 'D/MM/YYYY'.

    The day and year are kept as written (no padding, no calendar check);
    any other form gives NULL.
    """
    s = col_of(c)
    pattern = "^(" + "|".join(ENGLISH_MONTHS) + ") ([0-9]+), ([0-9]+)$"
    ok = s.rlike(pattern)
    month = _month_number(F.regexp_extract(s, pattern, 1), ENGLISH_MONTHS)
    return F.when(ok, F.concat_ws("/", F.regexp_extract(s, pattern, 2), month,
                                  F.regexp_extract(s, pattern, 3)))


def spanish_long_date(c) -> Column:
    """'D de mes de YYYY' to zero-padded 'DD/MM/YYYY' when it is a real date.

    D has one or two digits and the month is a lower-case Spanish name; an
    impossible date such as '31 de febrero de 1963' gives NULL.
    """
    s = col_of(c)
    pattern = "^([0-9]{1,2}) de (" + "|".join(SPANISH_MONTHS) + ") de ([0-9]{4})$"
    ok = s.rlike(pattern)
    day = F.lpad(F.regexp_extract(s, pattern, 1), 2, "0")
    month = _month_number(F.regexp_extract(s, pattern, 2), SPANISH_MONTHS)
    text = F.concat_ws("/", day, month, F.regexp_extract(s, pattern, 3))
    real = F.try_to_date(text, "dd/MM/yyyy").isNotNull()
    return F.when(ok & real, text)
