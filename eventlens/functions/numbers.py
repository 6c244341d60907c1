"""Reading numbers out of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.text import strip_space

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_number(col: Column | str) -> Column:
    """Whether trimmed text is a plain decimal number; false for NULL."""
    return F.coalesce(strip_space(col).rlike(DECIMAL_PATTERN), F.lit(False))


def coerce_number(col: Column | str) -> Column:
    """Trimmed text read as a decimal number; NULL, empty or other text gives 0.

    The pattern guard matters: a bare cast would also accept forms such as
    ``1d`` or ``Infinity``.
    """
    c = strip_space(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double")).otherwise(F.lit(0.0))


def zero_if_null(col: Column | str) -> Column:
    """A double column with NULL and NaN read as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(None).cast("double")), F.lit(0.0))


def first_digits(col: Column | str) -> Column:
    """The first run of ASCII digits as an integer, else 0 ('1,200' gives 1)."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")), F.lit(0).cast("bigint"))
