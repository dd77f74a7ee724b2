"""Money helpers: report formatting and exact cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def format_money(c: Column | str) -> Column:
    """``$`` followed by the amount with two decimals and no thousands separator."""
    c = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("$"), F.format_string("%.2f", c))


def round_cents(c: Column | str) -> Column:
    """A double amount as exact cents, rounding half away from zero.

    The double is first taken at its shortest decimal spelling (so ``12.345``
    is the decimal 12.345, not its binary neighbour) and then rounded.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("decimal(24,10)"), 2).cast(CENTS)


# Exact accumulator for money sums: up to 20 integer and 18 decimal digits.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_sum(c: Column | str) -> Column:
    """Sum of a double money column, accumulated exactly and rounded once to double.

    Double addition depends on the order rows are added in, so the same
    customer could get 585.66 on one run and 585.6600000000001 on another,
    and equal totals would stop comparing equal.  Each value is taken at its
    shortest decimal spelling, summed as a decimal, and the exact sum is
    converted to the nearest double, whatever the partitioning.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT_SUM_TYPE)).cast("double")
