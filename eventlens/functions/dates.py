"""Parsing of mixed-format date and time text into UTC timestamps and dates.

Each provider writes times its own way. A value is tried against a listed
set of formats, in order, and the first that parses wins; anything else is
NULL. The session time zone is UTC, so a parsed timestamp's calendar date
is its UTC date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.text import strip_space

ISO_DATE = "yyyy-MM-dd"
ISO_ZONED = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"
SPACE_UTC = "yyyy-MM-dd HH:mm:ss"
RFC822_NAMED_ZONE = "dd MMM yyyy HH:mm:ss z"
RFC822_OFFSET = "dd MMM yyyy HH:mm:ss Z"

# Report dates of ACLED-style feeds: ISO day, ISO time with zone, month-first,
# long English month, compact digits.
ACLED_DATE_FORMATS = [ISO_DATE, ISO_ZONED, "MM/dd/yyyy", "d MMMM yyyy", "yyyyMMdd"]
# Strike tracker and airspace times: ISO with zone, space-separated UTC, RFC-822.
TRACKER_FORMATS = [ISO_ZONED, SPACE_UTC]
# News items: RFC-822 or ISO with zone.
NEWS_FORMATS = [ISO_ZONED]

_WEEKDAY_PREFIX = r"^[A-Za-z]{3},\s*"


def parse_timestamp(col: Column | str, formats: list[str], rfc822: bool = False) -> Column:
    """First format that parses the trimmed text, as a UTC timestamp; else NULL."""
    c = strip_space(col)
    tries = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats]
    if rfc822:
        # The weekday is redundant and a weekday pattern is not allowed when parsing.
        bare = F.regexp_replace(c, _WEEKDAY_PREFIX, "")
        tries.append(F.try_to_timestamp(bare, F.lit(RFC822_NAMED_ZONE)))
        tries.append(F.try_to_timestamp(bare, F.lit(RFC822_OFFSET)))
    return F.coalesce(*tries)


def parse_date(col: Column | str, formats: list[str], rfc822: bool = False) -> Column:
    """UTC calendar date of the first format that parses, else NULL."""
    return F.to_date(parse_timestamp(col, formats, rfc822))


def acled_date(col: Column | str) -> Column:
    return parse_date(col, ACLED_DATE_FORMATS)


def tracker_date(col: Column | str) -> Column:
    return parse_date(col, TRACKER_FORMATS, rfc822=True)


def iso_date(col: Column | str) -> Column:
    return parse_date(col, [ISO_DATE])


def news_timestamp(col: Column | str) -> Column:
    return parse_timestamp(col, NEWS_FORMATS, rfc822=True)
