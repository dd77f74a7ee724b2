"""Column expressions used by the cleaning rules.

All functions take and return :class:`pyspark.sql.Column` objects built from
``pyspark.sql.functions``; none of them call back into Python per row.
"""

from tillroll.functions.missing import NULL_TOKENS, is_missing_text, null_if_token
from tillroll.functions.email import DENY_EMAILS, EMAIL_PATTERN, email_status
from tillroll.functions.numbers import parse_number, number_status
from tillroll.functions.dates import parse_lenient_date, date_status, digit_layout
from tillroll.functions.categories import CATEGORY_STANDARD, standardize_category
from tillroll.functions.money import format_money, round_cents

__all__ = [
    "NULL_TOKENS",
    "is_missing_text",
    "null_if_token",
    "DENY_EMAILS",
    "EMAIL_PATTERN",
    "email_status",
    "parse_number",
    "number_status",
    "parse_lenient_date",
    "date_status",
    "digit_layout",
    "CATEGORY_STANDARD",
    "standardize_category",
    "format_money",
    "round_cents",
]
