"""JSON text helpers: strict array parsing, URL checks and canonical JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.numbers import present_text
from shelfline.functions.text import col_of

# An absolute URL starts with a scheme: a letter, then letters, digits, '+',
# '-' or '.', then '://'.
URL_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
ANY_WHITE_SPACE = r"(?U)\s"

# A whole JSON text that is an array of strings and nulls, with nothing before or after it.
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING_OR_NULL = r'(?:null|"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+")'
STRING_ARRAY = (rf"^{_JSON_SPACE}\[{_JSON_SPACE}(?:{_JSON_STRING_OR_NULL}{_JSON_SPACE}"
                rf"(?:,{_JSON_SPACE}{_JSON_STRING_OR_NULL}{_JSON_SPACE})*+)?\]{_JSON_SPACE}\z")


def parse_string_array(c: Column | str) -> Column:
    """Parse JSON-array text whose elements are strings or null.

    Surrounding spaces are ignored and empty text reads as null.  Malformed JSON,
    a non-array value, or an array holding numbers, booleans or nested values
    gives null.
    """
    text = present_text(col_of(c))
    return F.when(text.rlike(STRING_ARRAY), F.from_json(text, "array<string>"))


def url_is_valid(url: Column | str) -> Column:
    """Non-null, free of any white space, and starting with a URL scheme."""
    u = col_of(url)
    return F.coalesce(~u.rlike(ANY_WHITE_SPACE) & u.rlike(URL_SCHEME), F.lit(False))


# Short JSON escapes; every other control character below U+0020 is written
# as a lower-case \u00xx escape.
_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_string_literal(c: Column | str) -> Column:
    """The JSON text of a string value: quoted and escaped, or ``null`` for a null.

    Quote, backslash and control characters get standard escapes; all other
    characters, non-ASCII included, are written as themselves.
    """
    s = F.replace(col_of(c), F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit('"'), F.lit('\\"'))
    for code in range(0x20):
        ch = chr(code)
        esc = _SHORT_ESCAPES.get(ch, f"\\u{code:04x}")
        s = F.replace(s, F.lit(ch), F.lit(esc))
    return F.coalesce(F.concat(F.lit('"'), s, F.lit('"')), F.lit("null"))
