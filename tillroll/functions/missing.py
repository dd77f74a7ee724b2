"""Missing-value tokens of CSV exports.

Shop exports write a missing value either as nothing at all or as one of the
usual spreadsheet / pandas null spellings.  The load job treats all of them
as SQL NULL.  Matching is exact: no trimming and no case folding, so ``'NA'``
is missing but ``' NA'`` and ``'na'`` are ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 18 texts that CSV readers conventionally read as missing (the pandas
# default list), besides the empty string.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True when the text is NULL, empty or exactly one of :data:`NULL_TOKENS`."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) | c.isin(*NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """The text itself, or NULL when :func:`is_missing_text` holds."""
    c = _col(c)
    return F.when(~is_missing_text(c), c)
