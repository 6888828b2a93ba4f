"""Lenient numeric parsing and currency conversion.

Sessions run with ANSI mode on, where a bad cast raises; every conversion
here is guarded by a pattern and ``try_cast`` so bad input becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import UNKNOWN, col_of

INT_MAX = 2_147_483_647


def digits_int(c) -> Column:
    """INT when the text is digits only (no sign, no spaces), else NULL."""
    v = col_of(c)
    return F.when(v.rlike("^[0-9]+$"), v.try_cast("int"))


def strict_int(c) -> Column:
    """INT when, after trimming spaces, the text is an optional minus sign and
    digits within the 32-bit range; anything else ('118.0', '1h 58m', '\\N',
    empty) gives NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike("^-?[0-9]+$"), t.try_cast("int"))


def decimal_float(c) -> Column:
    """FLOAT when the text is digits with an optional decimal point and digits."""
    v = col_of(c)
    return F.when(v.rlike("^[0-9]+(\\.[0-9]+)?$"), v.try_cast("float"))


def flag_01(c) -> Column:
    """BOOLEAN from '1' / '0'; anything else NULL."""
    v = col_of(c)
    return F.when(v == "1", F.lit(True)).when(v == "0", F.lit(False))


def bool_text(c) -> Column:
    """BOOLEAN from 'true' / 'false' in any case; anything else NULL."""
    v = F.lower(col_of(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def narrow_to_int(c) -> Column:
    """BIGINT to INT; values outside the 32-bit range become NULL."""
    return col_of(c).try_cast("int")


def money_parts(c) -> tuple[Column, Column]:
    """Split money text into (currency, amount) following the conversion rules.

    1. NULL, blank or exactly 'Desconocido' give NULL.
    2. U+202F becomes a space and the text is trimmed of spaces.
    3. The currency is the trimmed text before the first digit or '('.
    4. The amount is the first run of digits, dots and commas; a separator
       followed by exactly three digits and then a non-word character or the
       end is a thousands mark and is removed; remaining commas become
       decimal points. Text that is not one number gives NULL.
    """
    raw = col_of(c)
    missing = raw.isNull() | (F.trim(raw) == "") | (raw == F.lit(UNKNOWN))
    clean = F.trim(F.regexp_replace(raw, "\u202f", " "))
    currency = F.trim(F.regexp_extract(clean, "^([^0-9(]*)", 1))
    run = F.regexp_extract(clean, "([0-9.,]+)", 1)
    no_thousands = F.regexp_replace(run, "[.,](?=[0-9]{3}([^0-9A-Za-z_]|$))", "")
    amount = F.regexp_replace(no_thousands, ",", ".").try_cast("double")
    return (F.when(~missing, currency), F.when(~missing, amount))


def euros(amount: Column, rate: Column) -> Column:
    """Amount times rate rounded half up to a whole BIGINT; NULL if either is
    NULL or the result does not fit."""
    x = amount * rate
    return F.when(x.isNotNull() & (F.abs(x) < F.lit(9.0e18)), F.floor(x + F.lit(0.5)))


def convert_currency(df: DataFrame, cols: dict[str, str], rates: DataFrame,
                     currency_col: str = "currency", rate_col: str = "rate") -> DataFrame:
    """Add whole-euro BIGINT columns for money text columns.

    ``cols`` maps each source text column to its output column. ``rates``
    holds one row per currency label (symbol or code) with euros per unit;
    it is joined by exact label, so unlisted or empty currencies give NULL.
    The rates table is joined without a hint: the planner broadcasts it when
    its estimated size is below ``spark.sql.autoBroadcastJoinThreshold`` and
    falls back to a shuffle join otherwise.
    """
    small = rates.select(F.col(currency_col).alias("__cur"), F.col(rate_col).alias("__rate"))
    out = df
    for src, dst in cols.items():
        cur, amt = money_parts(src)
        out = out.withColumn(f"__cur_{dst}", cur).withColumn(f"__amt_{dst}", amt)
        r = small.select(F.col("__cur").alias(f"__c_{dst}"), F.col("__rate").alias(f"__r_{dst}"))
        out = out.join(r, out[f"__cur_{dst}"] == r[f"__c_{dst}"], "left")
        out = out.withColumn(dst, euros(F.col(f"__amt_{dst}"), F.col(f"__r_{dst}")))
        out = out.drop(f"__cur_{dst}", f"__amt_{dst}", f"__c_{dst}", f"__r_{dst}")
    return out
