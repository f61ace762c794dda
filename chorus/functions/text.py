"""Cell cleaning rules for channel exports: NA tokens, blanks, truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "missing" in the exports (the default NA markers of
# common CSV writers), compared exactly.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# White space: the Unicode White_Space property plus U+001C..U+001F, the
# characters a Python strip() removes.  U+200B (zero-width space) is not one.
BLANK_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
NON_BLANK = r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]"

# A finite decimal number: sign, digits with optional fraction or a fraction
# alone, optional exponent.
NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"

MAX_TEXT_CHARS = 10_000


def na_to_null(col: Column) -> Column:
    """NULL for a missing, empty or NA-token cell; other text kept exactly."""
    return F.when(col.isNull() | (col == "") | col.isin(*NA_TOKENS), F.lit(None)) \
        .otherwise(col)


def strip_blank(col: Column) -> Column:
    """Remove surrounding white space (as defined by BLANK_CLASS)."""
    return F.regexp_replace(col, r"^" + BLANK_CLASS + r"+|" + BLANK_CLASS + r"+$", "")


def has_text(col: Column) -> Column:
    """True when the text is present and holds a non-white-space character."""
    return col.isNotNull() & col.rlike(NON_BLANK)


def truncate(col: Column, n: int = MAX_TEXT_CHARS) -> Column:
    """First ``n`` characters, counted as Unicode code points."""
    return F.substring(col, 1, n)


def rating_value(text: Column) -> Column:
    """Rating text to a number at one decimal place, rounded half away from
    zero; anything that is not a finite decimal number gives NULL."""
    trimmed = strip_blank(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("decimal(10,1)"))
