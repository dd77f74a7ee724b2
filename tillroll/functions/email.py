"""Email validation rules of the customer load.

Three rules run in order: a missing email is rejected, then an email equal to
one of a fixed list of known-bad values, then any email whose whole text does
not match :data:`EMAIL_PATTERN`.  Emails are compared byte for byte: there is
no trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.missing import is_missing_text

# Known-bad emails rejected by exact match before the pattern check.
# Five of them (the double dots, the dot or hyphen next to the domain) would
# pass the pattern, so the list is not redundant.
DENY_EMAILS = (
    "invalid_email",
    "user@.com",
    "user@",
    "@example.com",
    "user..name@example.com",
    "user name@example.com",
    "user@example..com",
    "user@.example.com",
    "user@example.com.",
    "user@-example.com",
    "user@example-.com",
)

# Anchored email pattern; the final ``$`` also accepts one trailing newline.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# Java's ``$`` would also stop before a final carriage return or a Unicode
# line separator; UNIX_LINES mode ``(?d)`` limits that to one newline.
_JAVA_EMAIL_PATTERN = "(?d)" + EMAIL_PATTERN

MISSING = "missing"
DENIED = "denied"
BAD_FORMAT = "bad_format"
VALID = "valid"


def email_status(c: Column | str) -> Column:
    """First failing rule of an email: missing, denied, bad_format, else valid."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(is_missing_text(c), F.lit(MISSING))
        .when(c.isin(*DENY_EMAILS), F.lit(DENIED))
        .when(~c.rlike(_JAVA_EMAIL_PATTERN), F.lit(BAD_FORMAT))
        .otherwise(F.lit(VALID))
    )
