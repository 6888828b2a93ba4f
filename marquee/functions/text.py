"""Text and list cleaning: tokens, slots, printed lists, missing markers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The spellings of "unknown" used across the sources.
UNKNOWN = "Desconocido"
RAW_NULL = "\\N"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Trim ASCII spaces only (other white space such as U+00A0 is kept)."""
    return F.trim(col_of(c))


def split_list(c, sep: str = ",") -> Column:
    """Split a delimited list; NULL stays NULL. Tokens are not trimmed."""
    return F.split(col_of(c), sep, -1)


def trimmed_tokens(c, sep: str = ",") -> Column:
    """Split on ``sep`` and trim spaces from each token."""
    return F.transform(split_list(c, sep), lambda x: F.trim(x))


def has_token(c, wanted: list[str], sep: str = ",") -> Column:
    """True when the untrimmed, case-sensitive token list holds a wanted token.

    NULL lists give false.
    """
    arr = F.array(*[F.lit(w) for w in wanted])
    return F.coalesce(F.arrays_overlap(split_list(c, sep), arr), F.lit(False))


def slot(c, i: int, sep: str = ",") -> Column:
    """The i-th (0-based) token, trimmed; NULL when the list is shorter."""
    return F.trim(F.get(split_list(c, sep), i))


def printed_list_tokens(c) -> Column:
    """Tokens of a printed Python list such as ``['Best Sound', 'Best Picture']``.

    Removes every ``[``, ``]`` and apostrophe, splits on commas and trims
    spaces. ``[]`` gives one empty token; NULL stays NULL.
    """
    stripped = F.regexp_replace(col_of(c), "[\\[\\]']", "")
    return F.transform(F.split(stripped, ",", -1), lambda x: F.trim(x))


def printed_list(c) -> Column:
    """Print an array of names as a Python list literal.

    Items are single-quoted, or double-quoted when they hold an apostrophe;
    an empty or NULL array prints as ``[]``.
    """
    item = F.transform(F.coalesce(col_of(c), F.array().cast("array<string>")),
                       lambda x: F.when(F.instr(x, "'") > 0, F.concat(F.lit('"'), x, F.lit('"')))
                       .otherwise(F.concat(F.lit("'"), x, F.lit("'"))))
    return F.concat(F.lit("["), F.array_join(item, ", "), F.lit("]"))


def missing_to_label(c, label: str = UNKNOWN, markers: tuple[str, ...] = (UNKNOWN,),
                     ignore_case: bool = False, trim_output: bool = True) -> Column:
    """Map NULL, blank and marker spellings to one label.

    The value is trimmed of spaces before comparing; with ``ignore_case`` the
    markers match in any case. The result is the trimmed value, or the value
    as written when ``trim_output`` is false.
    """
    raw = col_of(c)
    t = F.trim(raw)
    probe = F.lower(t) if ignore_case else t
    marks = [m.lower() for m in markers] if ignore_case else list(markers)
    is_missing = raw.isNull() | (t == F.lit("")) | probe.isin(*marks)
    return F.when(is_missing, F.lit(label)).otherwise(t if trim_output else raw)


def classify_list(label_col, several: str = "Multilenguaje") -> Column:
    """Reduce a cleaned list label to ``several`` when it holds a comma."""
    c = col_of(label_col)
    return F.when(F.instr(c, ",") > 0, F.lit(several)).otherwise(c)


def proper_case(c) -> Column:
    """Collapse runs of white space, trim, then capitalise each word.

    In each space-separated word the first character is upper-cased and the
    rest lower-cased; an empty value stays empty.
    """
    collapsed = F.trim(F.regexp_replace(col_of(c), "(?U)\\s+", " "))
    words = F.split(collapsed, " ", -1)
    cap = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                F.lower(F.substring(w, 2, 1 << 30))))
    return F.array_join(cap, " ")


def _fold_one(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s.lower())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).strip(" ")


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Lower-case, decompose (NFD), drop combining marks, trim spaces.

    Spark has no Unicode decomposition, so this runs as an Arrow-batched
    pandas UDF; apply it to distinct values and join back where possible.
    """
    return s.map(_fold_one)


def match_key(folded) -> Column:
    """Keep only ``a-z`` and ``0-9`` of an already folded value."""
    return F.regexp_replace(col_of(folded), "[^a-z0-9]", "")
