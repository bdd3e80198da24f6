"""Text helpers: Unicode white space, first tokens and word splitting.

Spark's ``trim`` removes only spaces and Java's ``\\s`` only ASCII white space, so the
white-space set is spelled out as a regex character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace defines it: tab, line feed, vertical tab, form feed,
# carriage return, the four information separators U+001C to U+001F, space, next line
# U+0085, no-break space U+00A0, ogham space mark U+1680, en quad to hair space
# U+2000 to U+200A, line separator U+2028, paragraph separator U+2029, narrow no-break
# space U+202F, medium mathematical space U+205F and ideographic space U+3000.
WHITE_SPACE = (
    "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# The same characters as a plain string, for Spark's set-based trim.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_FIRST_TOKEN = f"^[^{WHITE_SPACE}]+"
_WORD = "[a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a set-based trim, no regex)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the value is empty or white space only (false for null)."""
    return strip_white_space(c) == F.lit("")


def first_token(c: Column | str) -> Column:
    """The leading run of non-white-space characters ('' when the value starts with white space)."""
    return F.regexp_extract(_col(c), _FIRST_TOKEN, 0)


def words(c: Column | str) -> Column:
    """Maximal runs of ASCII letters a-z in the lower-cased text; an empty array for null."""
    found = F.regexp_extract_all(F.lower(_col(c)), F.lit(_WORD), 0)
    return F.coalesce(found, F.array().cast("array<string>"))
