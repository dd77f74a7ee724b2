"""Reference SQL (DuckDB dialect) for the cleaning steps.

The same rules as :mod:`tillroll.plans.cleaning`, written independently as
plain SQL over the raw tables registered as views under their own names.
Tests run these statements in DuckDB and compare them with the Spark jobs.
Each ``*_SQL`` constant is one complete SELECT; :data:`CLEANING_CTES` is the
shared WITH-list they build on.
"""

from __future__ import annotations

from tillroll.functions.dates import PIVOT_YEAR
from tillroll.functions.email import DENY_EMAILS
from tillroll.functions.missing import NULL_TOKENS


def _quote(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


TOKENS = _quote(NULL_TOKENS)
DENY = _quote(DENY_EMAILS)


def missing(col: str) -> str:
    return f"({col} IS NULL OR {col} = '' OR {col} IN ({TOKENS}))"


def nulled(col: str) -> str:
    return f"CASE WHEN {missing(col)} THEN NULL ELSE {col} END"


def number(col: str) -> str:
    shape = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN NOT {missing(col)} AND regexp_full_match(trim({col}), '{shape}') "
        f"THEN TRY_CAST(trim({col}) AS DOUBLE) END"
    )


EMAIL_FULL_MATCH = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?"

THREE_NUMBERS = r"^([0-9]+)[-/. ]([0-9]+)[-/. ]([0-9]+)( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?)?$"


def email_status(col: str) -> str:
    return (
        f"CASE WHEN {missing(col)} THEN 'missing' WHEN {col} IN ({DENY}) THEN 'denied' "
        f"WHEN NOT regexp_full_match({col}, '{EMAIL_FULL_MATCH}') THEN 'bad_format' ELSE 'valid' END"
    )


def _full_year(text: str) -> str:
    v = f"TRY_CAST({text} AS INTEGER)"
    return (
        f"(CASE WHEN length({text}) <= 2 THEN "
        f"(CASE WHEN 2000 + {v} > {PIVOT_YEAR} THEN 1900 + {v} ELSE 2000 + {v} END) ELSE {v} END)"
    )


def parsed_date(col: str) -> str:
    """SQL expression: the lenient date rule applied to text column ``col``."""
    t = f"trim({col})"
    a = f"regexp_extract({t}, '{THREE_NUMBERS}', 1)"
    b = f"regexp_extract({t}, '{THREE_NUMBERS}', 2)"
    c = f"regexp_extract({t}, '{THREE_NUMBERS}', 3)"
    an = f"TRY_CAST({a} AS INTEGER)"
    year_first = f"(length({a}) > 2 OR {an} > 31)"
    day_first = f"({an} > 12)"
    y = f"CASE WHEN {year_first} THEN {_full_year(a)} ELSE {_full_year(c)} END"
    m = f"CASE WHEN {year_first} THEN TRY_CAST({b} AS INTEGER) WHEN {day_first} THEN TRY_CAST({b} AS INTEGER) ELSE {an} END"
    d = f"CASE WHEN {year_first} THEN TRY_CAST({c} AS INTEGER) WHEN {day_first} THEN {an} ELSE TRY_CAST({b} AS INTEGER) END"

    def cal(yy, mm, dd):
        return (
            f"(CASE WHEN ({yy}) BETWEEN 1 AND 9999 THEN "
            f"TRY_CAST(printf('%04d-%02d-%02d', {yy}, {mm}, {dd}) AS DATE) END)"
        )

    compact = cal(f"TRY_CAST(substr({t}, 1, 4) AS INTEGER)", f"TRY_CAST(substr({t}, 5, 2) AS INTEGER)", f"TRY_CAST(substr({t}, 7, 2) AS INTEGER)")
    ym = r"^([0-9]{4})-([0-9]{1,2})$"
    month_only = cal(f"TRY_CAST(regexp_extract({t}, '{ym}', 1) AS INTEGER)", f"TRY_CAST(regexp_extract({t}, '{ym}', 2) AS INTEGER)", "1")
    return (
        f"(CASE WHEN {missing(col)} THEN NULL "
        f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN {compact} "
        f"WHEN regexp_matches({t}, '{ym}') THEN {month_only} "
        f"WHEN regexp_matches({t}, '{THREE_NUMBERS}') THEN {cal(y, m, d)} END)"
    )


def standard_category(col: str) -> str:
    return (
        f"CASE WHEN lower({col}) = 'electronics' THEN 'Electronics' WHEN lower({col}) = 'books' THEN 'Books' "
        f"WHEN lower({col}) = 'home' THEN 'Home' ELSE {col} END"
    )


CLEANING_CTES = f"""
cust_flag AS (
  SELECT {nulled('customer_id')} AS customer_id, {nulled('name')} AS name, {nulled('email')} AS email, row_pos,
         {email_status('email')} AS email_status
  FROM raw_customers
),
cust_email_unique AS (
  SELECT * FROM cust_flag WHERE email_status = 'valid'
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY row_pos) = 1
),
clean_customers AS (
  SELECT customer_id, name, email, row_pos FROM cust_email_unique
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_pos) = 1
),
prod_std AS (
  SELECT product_id, {nulled('name')} AS name, {standard_category(nulled('category'))} AS category,
         {nulled('price')} AS price_text, row_pos
  FROM raw_products
),
prod_id_unique AS (
  SELECT * FROM prod_std QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_pos) = 1
),
prod_nc_unique AS (
  SELECT * FROM prod_id_unique QUALIFY row_number() OVER (PARTITION BY name, category ORDER BY row_pos) = 1
),
clean_products AS (
  SELECT product_id, name, category, price, row_pos FROM (
    SELECT *, {number('price_text')} AS price FROM prod_nc_unique
  ) WHERE price > 0 AND price <= 10000
),
tx_prep AS (
  SELECT {nulled('transaction_id')} AS transaction_id, {nulled('customer_id')} AS customer_id, product_id, {nulled('amount')} AS amount, {nulled('date')} AS date,
         row_pos, arrived_at, {parsed_date('date')} AS transaction_date
  FROM raw_transactions
),
tx_non_empty AS (
  SELECT * FROM tx_prep
  WHERE NOT (transaction_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND amount IS NULL AND date IS NULL)
),
tx_date_valid AS (
  SELECT * FROM tx_non_empty WHERE transaction_date IS NOT NULL AND year(transaction_date) BETWEEN 1900 AND 2100
),
tx_id_unique AS (
  SELECT * FROM tx_date_valid QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_pos) = 1
),
clean_transactions AS (
  SELECT transaction_id, customer_id, product_id, amount_num AS amount, transaction_date, row_pos, arrived_at
  FROM (SELECT *, {number('amount')} AS amount_num FROM tx_id_unique)
  WHERE amount_num > 0 AND amount_num <= 10000
),
loaded_transactions AS (
  SELECT * FROM clean_transactions
  WHERE customer_id IN (SELECT customer_id FROM clean_customers)
    AND product_id IN (SELECT product_id FROM clean_products)
)
"""


def with_cleaning(select: str, extra_ctes: str = "") -> str:
    """A full statement: the cleaning CTEs, any ``extra_ctes``, then ``select``."""
    extra = f",\n{extra_ctes.strip()}" if extra_ctes.strip() else ""
    return f"WITH {CLEANING_CTES.strip()}{extra}\n{select}"


CLEAN_CUSTOMERS_SQL = with_cleaning("SELECT customer_id, name, email FROM clean_customers")
CLEAN_PRODUCTS_SQL = with_cleaning("SELECT product_id, name, category, price FROM clean_products")
CLEAN_TRANSACTIONS_SQL = with_cleaning(
    "SELECT transaction_id, customer_id, product_id, amount, transaction_date FROM clean_transactions"
)
LOADED_TRANSACTIONS_SQL = with_cleaning(
    "SELECT transaction_id, customer_id, product_id, amount, transaction_date FROM loaded_transactions"
)
