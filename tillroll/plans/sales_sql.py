"""Reference SQL (DuckDB dialect) for the tables and reports in :mod:`tillroll.plans.sales`."""

from __future__ import annotations

from tillroll.plans.cleaning_sql import with_cleaning

SALES_DETAIL_TABLE_SQL = with_cleaning(
    """
SELECT l.transaction_id, l.transaction_date, l.customer_id, c.name AS customer_name, c.email AS customer_email,
       l.product_id, p.name AS product_name, p.category, p.price AS product_price, l.amount
FROM loaded_transactions l JOIN clean_customers c USING (customer_id) JOIN clean_products p USING (product_id)
"""
)

MERGED_CUSTOMER_TRANSACTIONS_SQL = with_cleaning(
    """
SELECT t.transaction_id, coalesce(c.customer_id, o.owner) AS customer_id, t.customer_id AS source_customer_id,
       t.product_id, t.amount, t.transaction_date, c.customer_id IS NULL AS merged
FROM clean_transactions t
LEFT JOIN clean_customers c USING (customer_id)
LEFT JOIN owners o ON o.customer_id = t.customer_id
WHERE t.product_id IN (SELECT product_id FROM clean_products) AND coalesce(c.customer_id, o.owner) IS NOT NULL
""",
    """
owners AS (
  SELECT i.customer_id, e.owner
  FROM (SELECT customer_id, arg_min(email, row_pos) AS email FROM cust_flag WHERE email_status = 'valid' GROUP BY customer_id) i
  JOIN (SELECT email, arg_min(customer_id, row_pos) AS owner FROM cust_flag WHERE email_status = 'valid' GROUP BY email) e USING (email)
)
""",
)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_cleaning(
    """
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS n_customers,
       any_value(na.n) AS n_customers_a, any_value(nb.n) AS n_customers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT customer_id) FROM baskets) / (any_value(na.n) * any_value(nb.n)) AS lift
FROM baskets a JOIN baskets b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN holders na ON na.product_id = a.product_id JOIN holders nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 5
""",
    """
baskets AS (SELECT DISTINCT customer_id, product_id FROM loaded_transactions),
holders AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
""",
)

ROLLING_ACTIVE_CUSTOMERS_SQL = with_cleaning(
    """
SELECT d.day, count(DISTINCT b.customer_id) FILTER (b.day = d.day) AS active_1d,
       count(DISTINCT b.customer_id) FILTER (b.day > d.day - 7) AS active_7d, count(DISTINCT b.customer_id) AS active_30d
FROM calendar d LEFT JOIN bought b ON b.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
""",
    """
bought AS (SELECT DISTINCT customer_id, transaction_date AS day FROM loaded_transactions),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM bought)
""",
)
