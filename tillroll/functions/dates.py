"""Lenient parsing of hand-typed transaction dates.

The transaction export holds dates as typed by shop staff: ISO dates, but also
other separators, missing leading zeros, two-digit years, day-first and
month-first orders, a trailing time, outer spaces.  The rule below resolves
every such layout to one calendar date or to NULL:

1. Trim outer spaces.
2. Exactly eight digits read as ``yyyyMMdd``.
3. Four digits, ``-``, one or two digits read as the first day of that month.
4. Otherwise the text must be three numbers ``a``, ``b``, ``c`` joined by one
   ``-``, ``/``, ``.`` or space each, optionally followed by a space and a
   time of day.  If ``a`` has more than two digits or exceeds 31 the order is
   year-month-day; else if ``a`` exceeds 12 it is day-month-year; else
   month-day-year.
5. A one- or two-digit year ``yy`` means ``2000 + yy``, less 100 when that
   lands after :data:`PIVOT_YEAR`.
6. Impossible calendar dates (month 13, 30 February, day 0, year 0) are NULL,
   and so are dates with an impossible time (25:99).

Dates in the future are kept; bounding the year is a separate step.

The rule is one compact column expression: a chain of anchored
``regexp_replace`` rewrites turns every accepted layout into ``#y-M-d``
(the ``#`` marks text that is already rewritten, so no later rule touches
it), and ``try_to_date`` checks the calendar.  Keeping the expression small
matters because Spark copies it into every filter that tests the date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.missing import is_missing_text

# A two-digit year above this is read in the previous century.  The year
# rewrites below encode it: 00-76 become 20yy, 77-99 become 19yy.
PIVOT_YEAR = 2076

MIN_YEAR = 1900
MAX_YEAR = 2100
DEFAULT_AS_OF = _dt.date(2027, 1, 1)

_SEP = "[-/. ]"
_TIME = "( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?"


def _three_numbers(first: str) -> str:
    return rf"^{first}{_SEP}([0-9]+){_SEP}([0-9]+){_TIME}\z"


# (pattern, replacement) rewrites into "#year-month-day", applied in order.
LAYOUT_REWRITES = (
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "#$1-$2-$3"),  # yyyyMMdd
    (r"^([0-9]{4})-([0-9]{1,2})\z", "#$1-$2-1"),  # year and month only
    (_three_numbers("([0-9]{3,}|3[2-9]|[4-9][0-9])"), "#$1-$2-$3"),  # year first
    (_three_numbers("(1[3-9]|2[0-9]|3[01])"), "#$3-$2-$1"),  # day first
    (_three_numbers("([0-9]|0[0-9]|1[0-2])"), "#$3-$1-$2"),  # month first
)
YEAR_REWRITES = (
    (r"^#([0-9])-", "#200$1-"),
    (r"^#([0-6][0-9]|7[0-6])-", "#20$1-"),
    (r"^#(7[7-9]|[89][0-9])-", "#19$1-"),
    (r"^#0+-", "#invalid-"),  # year zero does not exist
)
_CANONICAL = r"^#([0-9]{1,4}-[0-9]+-[0-9]+)\z"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MISSING = "missing"
UNPARSEABLE = "unparseable"
YEAR_OUT_OF_RANGE = "year_out_of_range"
FUTURE = "future"
VALID = "valid"


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of integer parts, or NULL when they name no calendar day."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    days_in_month = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    valid = year.between(1, 9999) & month.between(1, 12) & day.between(F.lit(1), days_in_month)
    return F.when(valid, F.make_date(year, month, day))


def parse_lenient_date(c: Column | str) -> Column:
    """Calendar date of a hand-typed date text, or NULL (no year bounds).

    ISO ``yyyy-MM-dd`` text, the common case, is checked with one simple
    pattern and converted arithmetically; only other layouts go through the
    rewrite chain.
    """
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    iso = calendar_date(
        F.substring(trimmed, 1, 4).cast("int"), F.substring(trimmed, 6, 2).cast("int"), F.substring(trimmed, 9, 2).cast("int")
    )
    text = trimmed
    for pattern, replacement in LAYOUT_REWRITES + YEAR_REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    other = F.try_to_date(F.regexp_extract(text, _CANONICAL, 1), "y-M-d")
    return F.when(trimmed.rlike(_ISO), iso).otherwise(other)


def year_in_bounds(d: Column, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> Column:
    """Year between the bounds, both included; NULL dates fail.

    Written with a single reference to ``d``: a filter on a derived date gets
    the whole derivation copied in for every reference.
    """
    within = F.abs(F.year(d) * 2 - F.lit(min_year + max_year)) <= F.lit(max_year - min_year)
    return F.coalesce(within, F.lit(False))


def date_status(
    c: Column | str,
    d: Column | str | None = None,
    as_of: _dt.date = DEFAULT_AS_OF,
    min_year: int = MIN_YEAR,
    max_year: int = MAX_YEAR,
) -> Column:
    """First matching class of raw text ``c``: missing, unparseable,
    year_out_of_range, future, valid.

    ``d`` is the already parsed date, if the caller has it.  ``future`` dates
    (after ``as_of``) still pass the load; the class only flags them.
    """
    c = F.col(c) if isinstance(c, str) else c
    if d is None:
        d = parse_lenient_date(c)
    elif isinstance(d, str):
        d = F.col(d)
    return (
        F.when(is_missing_text(c), F.lit(MISSING))
        .when(d.isNull(), F.lit(UNPARSEABLE))
        .when(~year_in_bounds(d, min_year, max_year), F.lit(YEAR_OUT_OF_RANGE))
        .when(d > F.lit(as_of), F.lit(FUTURE))
        .otherwise(F.lit(VALID))
    )


def digit_layout(c: Column | str) -> Column:
    """The text with every ASCII digit replaced by ``9``; NULL when missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~is_missing_text(c), F.regexp_replace(c, "[0-9]", "9"))
