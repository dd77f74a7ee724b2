"""Reference SQL (DuckDB dialect) for the raw profiles in :mod:`tillroll.plans.profiling`."""

from __future__ import annotations

from tillroll.plans.cleaning_sql import (
    TOKENS,
    email_status,
    missing,
    number,
    parsed_date,
    standard_category,
    with_cleaning,
)


def _date_status(col: str) -> str:
    d = parsed_date(col)
    return (
        f"CASE WHEN {missing(col)} THEN 'missing' WHEN {d} IS NULL THEN 'unparseable' "
        f"WHEN year({d}) NOT BETWEEN 1900 AND 2100 THEN 'year_out_of_range' "
        f"WHEN {d} > DATE '2027-01-01' THEN 'future' ELSE 'valid' END"
    )


def _number_status(col: str) -> str:
    n = number(col)
    return (
        f"CASE WHEN {missing(col)} THEN 'missing' WHEN {n} IS NULL THEN 'not_numeric' "
        f"WHEN NOT ({n} > 0 AND {n} <= 10000) THEN 'out_of_range' ELSE 'valid' END"
    )


EMAIL_VALIDITY_FLAGS_SQL = f"SELECT row_pos, customer_id, email, {email_status('email')} AS email_status FROM raw_customers"

STANDARDIZED_CATEGORIES_SQL = (
    f"SELECT row_pos, product_id, category, {standard_category('category')} AS standard_category FROM raw_products"
)

CATEGORY_SPELLING_COUNTS_SQL = """
SELECT category, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM raw_products WHERE category IS NOT NULL GROUP BY category ORDER BY n_rows DESC, category
"""

PARSED_TRANSACTION_DATES_SQL = f"""
SELECT row_pos, transaction_id, date, {parsed_date('date')} AS parsed_date, {_date_status('date')} AS date_status
FROM raw_transactions
"""

DATE_DEFECT_COUNTS_SQL = f"""
SELECT {_date_status('date')} AS date_status,
       CASE WHEN {missing('date')} THEN NULL ELSE regexp_replace(date, '[0-9]', '9', 'g') END AS layout,
       count(*) AS n_rows
FROM raw_transactions GROUP BY 1, 2
"""

PARSED_AMOUNTS_SQL = f"""
SELECT row_pos, transaction_id, amount AS amount_text, {number('amount')} AS amount,
       {_number_status('amount')} AS amount_status
FROM raw_transactions
"""

PARSED_PRICES_SQL = f"""
SELECT row_pos, product_id, price AS price_text, {number('price')} AS price, {_number_status('price')} AS price_status
FROM raw_products
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT transaction_id, customer_id, product_id, amount, date, count(*) AS n_rows,
       min(row_pos) AS first_row_pos, count(*) - 1 AS extra_copies
FROM raw_transactions GROUP BY transaction_id, customer_id, product_id, amount, date HAVING count(*) >= 2
"""

CONFLICTING_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS n_rows,
       count(DISTINCT {'c': customer_id, 'p': product_id, 'a': amount, 'd': date}) AS n_versions,
       min(row_pos) AS first_row_pos
FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id
HAVING count(DISTINCT {'c': customer_id, 'p': product_id, 'a': amount, 'd': date}) > 1
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = with_cleaning(
    f"""
SELECT product_id, count(*) AS n_rows,
       count(DISTINCT category) + max(CAST(category IS NULL AS BIGINT)) AS n_categories,
       count(DISTINCT price) + max(CAST(price IS NULL AS BIGINT)) AS n_prices,
       min(row_pos) AS kept_row_pos, arg_min_null(category, row_pos) AS kept_category,
       arg_min_null(price, row_pos) AS kept_price,
       product_id IN (SELECT product_id FROM clean_products) AS loaded
FROM (SELECT product_id, row_pos, {number('price')} AS price,
             CASE WHEN {missing('category')} THEN NULL ELSE {standard_category('category')} END AS category
      FROM raw_products)
GROUP BY product_id HAVING n_categories > 1 OR n_prices > 1
"""
)

PRODUCT_NAME_CATEGORY_DUPLICATES_SQL = with_cleaning(
    """
SELECT name, category, count(*) AS n_products, arg_min(product_id, row_pos) AS kept_product_id,
       list(product_id ORDER BY row_pos)[2:] AS dropped_product_ids
FROM prod_id_unique GROUP BY name, category HAVING count(*) >= 2
"""
)

_VALID_FOLDED = f"""
SELECT customer_id, email, lower(email) AS email_folded, row_pos FROM raw_customers
WHERE ({email_status('email')}) = 'valid'
"""

SHARED_EMAIL_CUSTOMERS_SQL = f"""
SELECT email_folded, count(DISTINCT customer_id) AS n_customer_ids, count(DISTINCT email) AS n_spellings,
       arg_min(customer_id, row_pos) AS first_customer_id
FROM ({_VALID_FOLDED}) GROUP BY email_folded HAVING count(DISTINCT customer_id) >= 2
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE v AS ({_VALID_FOLDED}),
edges AS (
  SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM v a JOIN v b USING (email_folded)
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
labels AS (SELECT src AS customer_id, min(dst) AS cluster_id FROM reach GROUP BY src)
SELECT l.customer_id, l.cluster_id,
       (SELECT count(*) FROM labels x WHERE x.cluster_id = l.cluster_id) AS cluster_size,
       (SELECT count(DISTINCT v.email_folded) FROM v JOIN labels y USING (customer_id)
         WHERE y.cluster_id = l.cluster_id) AS n_emails
FROM labels l
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'raw_customers' AS table_name, 'customer_id' AS key_column, customer_id AS key_value,
       count(*) AS n_rows, min(row_pos) AS first_row_pos
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'raw_customers', 'email', email, count(*), min(row_pos)
FROM raw_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
UNION ALL
SELECT 'raw_products', 'product_id', CAST(product_id AS VARCHAR), count(*), min(row_pos)
FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'raw_transactions', 'transaction_id', transaction_id, count(*), min(row_pos)
FROM raw_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2
"""


def _token_counts(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS n_null, count(*) FILTER (WHERE {column} = '') AS n_empty, "
        f"count(*) FILTER (WHERE regexp_full_match({column}, '\\s+')) AS n_blank, "
        f"count(*) FILTER (WHERE {column} IN ({TOKENS})) AS n_token FROM {table}"
    )


NULL_TOKEN_COUNTS_SQL = "\nUNION ALL\n".join(
    _token_counts(t, c)
    for t, cols in (
        ("raw_customers", ("customer_id", "name", "email")),
        ("raw_products", ("name", "category", "price")),
        ("raw_transactions", ("transaction_id", "customer_id", "amount", "date")),
    )
    for c in cols
)

DAILY_ARRIVALS_SQL = f"""
SELECT arrival_day, count(*) AS n_rows, count(d) AS n_parsed,
       count(*) FILTER (WHERE arrival_day - d > 7) AS n_late
FROM (
  SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day,
         {parsed_date('date')} AS d
  FROM raw_transactions
) GROUP BY arrival_day
"""

RAW_QUALITY_PROFILE_SQL = f"""
SELECT 'customers' AS dataset, 'rows' AS metric, CAST(NULL AS VARCHAR) AS detail, count(*) AS value FROM raw_customers
UNION ALL SELECT 'customers', 'missing_email', NULL, count(*) FILTER (WHERE {missing('email')}) FROM raw_customers
UNION ALL SELECT 'customers', 'invalid_email', NULL, count(*) FILTER (WHERE ({email_status('email')}) <> 'valid')
  FROM raw_customers
UNION ALL SELECT 'products', 'rows', NULL, count(*) FROM raw_products
UNION ALL SELECT 'products', 'category_spellings', NULL, count(DISTINCT category) FROM raw_products
UNION ALL SELECT 'products', 'category_count', category, count(*) FROM raw_products
  WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'transactions', 'rows', NULL, count(*) FROM raw_transactions
UNION ALL SELECT 'transactions', 'missing_date', NULL, count(*) FILTER (WHERE {missing('date')}) FROM raw_transactions
UNION ALL SELECT 'transactions', 'invalid_date', NULL,
  count(*) FILTER (WHERE ({_date_status('date')}) IN ('missing', 'unparseable', 'year_out_of_range'))
  FROM raw_transactions
UNION ALL SELECT 'transactions', 'duplicate_rows', NULL, CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM raw_transactions GROUP BY transaction_id, customer_id, product_id, amount, date
)
"""
