"""Text normalization as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s and \S follow Unicode white space, as Python's str.split does.
_URL = r"(?U)(https?://|www\.)\S+"
_NOT_KEPT = r"(?U)[^a-z0-9\s/_-]"
_WS_RUN = r"(?U)\s+"


def clean_text(col: Column | str) -> Column:
    """Model text: lower-case, URLs and other characters to spaces, white space collapsed.

    Keeps only a-z, 0-9, '/', '_' and '-', so accented letters drop out.
    NULL gives ''.
    """
    c = F.lower(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")))
    c = F.regexp_replace(c, _URL, " ")
    c = F.regexp_replace(c, _NOT_KEPT, " ")
    c = F.regexp_replace(c, _WS_RUN, " ")
    return F.trim(c)


def collapse_ws(col: Column | str) -> Column:
    """Runs of white space to one space, trimmed; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, _WS_RUN, " "))


def clip_summary(col: Column | str, width: int = 420) -> Column:
    """Cut at ``width`` characters and mark the cut with '...'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)


def join_parts(*cols: Column | str) -> Column:
    """Parts joined by single spaces, NULL parts as empty text."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.concat_ws(" ", *parts)


def blank_if_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def strip_space(col: Column | str) -> Column:
    """Text without white space of any kind at its ends; ``trim`` alone drops spaces only."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\r\f\v"))


def unknown_if_blank(col: Column | str) -> Column:
    """Trimmed text; NULL or empty gives 'unknown'."""
    c = strip_space(col)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("unknown"))
