"""Lenient conversion of text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import bool_text, decimal_float, flag_01, strict_int

# Lenient conversions by target name.
LENIENT_CASTS = {"int": strict_int, "float": decimal_float, "boolean01": flag_01, "boolean": bool_text}


def cast_lenient(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text columns in place; unreadable values become NULL.

    ``types`` maps a column to 'int', 'float', 'boolean01' ('1'/'0') or
    'boolean' ('true'/'false' in any case).
    """
    return df.select(*[LENIENT_CASTS[types[c]](c).alias(c) if c in types else F.col(c) for c in df.columns])
