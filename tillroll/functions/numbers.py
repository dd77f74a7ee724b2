"""Lenient but strict-enough number parsing for price and amount texts.

A text is a number when, with outer spaces removed, it is an optionally
signed decimal with an optional fraction and an optional exponent
(``42``, ``-12.50``, ``.5``, ``1e3``, ``2.5E2``).  Spark's own cast is more
generous (``7d``, ``0x1p3``, ``Infinity``), so the shape is checked first and
only then cast.  Everything else, such as ``$19.99`` or ``19,99``, is not a
number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.missing import is_missing_text

DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

MISSING = "missing"
NOT_NUMERIC = "not_numeric"
OUT_OF_RANGE = "out_of_range"
VALID = "valid"

# Inclusive upper and exclusive lower bound of a plausible price or amount.
LOWER_EXCLUSIVE = 0.0
UPPER_INCLUSIVE = 10000.0


def parse_number(c: Column | str) -> Column:
    """The text as a double, or NULL when it is missing or not a plain number."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    return F.when(
        ~is_missing_text(c) & trimmed.rlike(DECIMAL_SHAPE), trimmed.try_cast("double")
    )


def in_range(value: Column, low: float = LOWER_EXCLUSIVE, high: float = UPPER_INCLUSIVE) -> Column:
    """``low < value <= high``; NULL or NaN is out of range."""
    return (value > F.lit(low)) & (value <= F.lit(high)) & ~F.isnan(value)


def number_status(
    c: Column | str, low: float = LOWER_EXCLUSIVE, high: float = UPPER_INCLUSIVE
) -> Column:
    """First failing rule: missing, not_numeric, out_of_range, else valid."""
    c = F.col(c) if isinstance(c, str) else c
    value = parse_number(c)
    return (
        F.when(is_missing_text(c), F.lit(MISSING))
        .when(value.isNull(), F.lit(NOT_NUMERIC))
        .when(~in_range(value, low, high), F.lit(OUT_OF_RANGE))
        .otherwise(F.lit(VALID))
    )
