"""Text expressions shared by the catalog jobs.

Every helper returns a ``Column`` built from Spark's built-in functions, so the
work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode character classes: \s then matches every character
# with the Unicode White_Space property (tabs, line breaks, no-break spaces...).
UNICODE_SPACE_RUN = r"(?U)\s+"
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.btrim(col_of(c), F.lit(" "))


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(col_of(c), _UNICODE_EDGE_SPACE, "")


def is_missing(c: Column | str) -> Column:
    """True for null or empty text, never null itself."""
    return F.coalesce(col_of(c) == F.lit(""), F.lit(True))


def blank_to_default(c: Column | str, default: str) -> Column:
    """Null or empty text becomes ``default``; anything else is kept."""
    return F.coalesce(F.nullif(col_of(c), F.lit("")), F.lit(default))


def null_to_default(c: Column | str, default: str) -> Column:
    """Only a null takes ``default``; empty strings stay empty."""
    return F.coalesce(col_of(c), F.lit(default))


def word_set(c: Column | str) -> Column:
    """Distinct words of a text: lower-cased by Unicode rules, split on white space runs."""
    words = F.split(F.lower(col_of(c)), UNICODE_SPACE_RUN)
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))


def unicode_length(c: Column | str) -> Column:
    """Length in Unicode code points (Spark counts characters, not bytes)."""
    return F.char_length(col_of(c))
