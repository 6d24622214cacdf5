"""Strict readers for number and boolean text.

Spark's own casts are more lenient than a product feed allows (``'1d'`` casts
to 1.0 and ``'1.5'`` to an integer fails only under ANSI mode), so each reader
first checks the text against an explicit pattern and only then casts.  Patterns
end in ``\\z``, because ``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import col_of, trim_spaces

# Decimal-number text: optional sign, digits with an optional fraction (or a
# bare fraction such as ".5"), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer text: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Boolean spellings accepted by the product contract, compared case-insensitively.
TRUE_WORDS = ("true", "yes", "1")
FALSE_WORDS = ("false", "no", "0")


def _present(c: Column) -> Column:
    """Text with surrounding spaces removed and the empty string read as null."""
    return F.nullif(trim_spaces(c), F.lit(""))


def decimal_text_to_double(c: Column | str, allow_nan: bool = False) -> Column:
    """Read decimal-number text as a double; anything else gives null.

    With ``allow_nan`` the exact text ``NaN`` reads as NaN.
    """
    t = _present(col_of(c))
    parsed = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    if allow_nan:
        parsed = F.when(t == F.lit("NaN"), F.lit(float("nan"))).otherwise(parsed)
    return parsed


def floor_price(value: Column | str) -> Column:
    """Null, NaN, zero and negative values become 0.0; positive values are kept."""
    v = col_of(value)
    return F.when((v > F.lit(0.0)) & ~F.isnan(v), v).otherwise(F.lit(0.0))


def price_from_text(c: Column | str) -> Column:
    """Price text to a floored double, as the cleaning job reads it."""
    return floor_price(decimal_text_to_double(c))


def integer_text_to_long(c: Column | str) -> Column:
    t = _present(col_of(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def boolean_text(c: Column | str) -> Column:
    t = F.lower(_present(col_of(c)))
    return (
        F.when(t.isin(*TRUE_WORDS), F.lit(True))
        .when(t.isin(*FALSE_WORDS), F.lit(False))
    )


def present_text(c: Column | str) -> Column:
    """The text after removing surrounding spaces; null when nothing is left."""
    return _present(col_of(c))


def price_text_two_decimals(price: Column | str, integer_digits: int = 16) -> Column:
    """A price written with exactly two decimals, no exponent and no grouping.

    Null when the price is null, not finite or needs more than ``integer_digits``
    digits before the point.
    """
    p = col_of(price)
    as_decimal = p.try_cast(f"decimal({integer_digits + 2},2)")
    return F.when(~F.isnan(p), as_decimal.cast("string"))
