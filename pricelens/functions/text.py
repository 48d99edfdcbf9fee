"""Text expressions shared by the parsers, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() knows it: Unicode white space plus the
# ASCII file, group, record and unit separators.
_WS = r"[\s\x1c-\x1f]"

# Plain decimal text: optional minus, digits, optionally a dot and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Text that reads as an integer: optional sign, digits, optional fraction.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def ustrip(col: Column) -> Column:
    """Strip Unicode white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def colon_piece(col: Column) -> Column:
    """The part between the first colon and the next colon (or the end); null without a colon."""
    return F.get(F.split(col, ":"), 1)


def lenient_int(col: Column) -> Column:
    """Text as an integer with a fractional part cut off; null when it does not read as one
    or does not fit an INT."""
    s = ustrip(col)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(s.rlike(INTEGER_TEXT), whole.try_cast("int"))


def like_pattern(search: Column) -> Column:
    """'%' + search + '%' as a LIKE pattern with SQL-standard backslash escapes.

    A backslash makes the next character literal. Spark's LIKE only accepts an
    escape before '%', '_' or '\\', so an escape before any other character is
    reduced to that character, which means the same thing.
    """
    cleaned = F.regexp_replace(search, r"(\\\\)|\\([^%_\\])", "$1$2")
    return F.concat(F.lit("%"), cleaned, F.lit("%"))
