"""Column functions that turn the feed's raw text into typed values.

All are native Spark expressions (regular expressions, ``try_cast`` and
``try_make_timestamp_ntz``), so they run inside whole-stage code generation and
never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: ASCII controls 9-13 and 28-31,
# space, NEL, NBSP and the Unicode space separators and line/paragraph separators.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# An integer: optional sign and ASCII digits, spaces around allowed.
_INT_RE = r"^ *([+-]?[0-9]+) *\z"

# Accepted timestamp and date layouts; every field but the year may be unpadded.
_TS_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_TS_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{1,2})\z"
_DATE_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DATE_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def collapse_whitespace(c: Column) -> Column:
    """Replace each run of Unicode white space by one space and trim the ends."""
    return strip_unicode(F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " "))


def is_integer_text(c: Column) -> Column:
    """True when the text is an integer in the feed's sense, whatever its size."""
    return F.coalesce(c.rlike(_INT_RE), F.lit(False))


def parse_int(c: Column) -> Column:
    """32-bit integer from text; NULL for empty, junk, decimals or overflow."""
    return F.when(is_integer_text(c), c.try_cast("int"))


def int_overflow(c: Column) -> Column:
    """True when the text is an integer that does not fit in 32 bits."""
    return is_integer_text(c) & parse_int(c).isNull()


def parse_timestamp(c: Column) -> Column:
    """Zoneless timestamp from ``yyyy-M-dTH:m:s``, ``M/d/yyyy H:m`` or ``yyyy-M-d H:m:s``.

    The whole text must match; offsets, fractions, bare dates and impossible
    dates give NULL.
    """
    return (F.when(c.rlike(_TS_ISO), c.try_cast("timestamp_ntz"))
            .when(c.rlike(_TS_US), F.regexp_replace(c, _TS_US, "$3-$1-$2 $4:00").try_cast("timestamp_ntz")))


def parse_date(c: Column) -> Column:
    """Date from ``yyyy-M-d`` or ``M/d/yyyy``; anything else gives NULL."""
    return (F.when(c.rlike(_DATE_ISO), c.try_cast("date"))
            .when(c.rlike(_DATE_US), F.regexp_replace(c, _DATE_US, "$3-$1-$2").try_cast("date")))
