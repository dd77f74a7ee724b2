"""Reference SQL (DuckDB dialect) for :mod:`tillroll.plans.revenue` and the load.

``revenue_prior`` is the stored revenue table before the run.
"""

from __future__ import annotations

from tillroll.plans.cleaning_sql import with_cleaning

_FRESH = """
fresh AS (
  SELECT c.customer_id, c.name AS customer_name, c.email AS customer_email,
         COALESCE(CAST(sum(CAST(t.amount AS DECIMAL(20,8))) AS DOUBLE), 0.0) AS total_transaction_amount
  FROM clean_customers c LEFT JOIN loaded_transactions t USING (customer_id)
  GROUP BY c.customer_id, c.name, c.email
),
merged AS (
  SELECT customer_id, customer_name, customer_email, total_transaction_amount FROM fresh
  UNION ALL
  SELECT customer_id, customer_name, customer_email, total_transaction_amount FROM revenue_prior
  WHERE customer_id NOT IN (SELECT customer_id FROM fresh)
)
"""

CUSTOMER_REVENUE_REBUILD_SQL = with_cleaning("SELECT * FROM fresh", _FRESH)

CUSTOMER_REVENUE_EXACT_CENTS_SQL = with_cleaning(
    """
SELECT c.customer_id, c.name AS customer_name, c.email AS customer_email,
       CAST(COALESCE(sum(round(CAST(t.amount AS DECIMAL(24,10)), 2)), 0) AS DECIMAL(18,2)) AS total_cents_amount
FROM clean_customers c LEFT JOIN loaded_transactions t USING (customer_id)
GROUP BY c.customer_id, c.name, c.email
"""
)

REVENUE_RANKING_SQL = with_cleaning(
    """
SELECT rank() OVER (ORDER BY total_transaction_amount DESC) AS position, customer_id, customer_name,
       total_transaction_amount
FROM merged ORDER BY total_transaction_amount DESC, customer_id
""",
    _FRESH,
)

TOP_CUSTOMERS_BY_REVENUE_SQL = with_cleaning(
    """
SELECT CAST(row_number() OVER (ORDER BY total_transaction_amount DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name, customer_email, total_transaction_amount,
       '$' || printf('%.2f', total_transaction_amount) AS amount_text
FROM merged ORDER BY total_transaction_amount DESC, customer_id LIMIT 5
""",
    _FRESH,
)

REVENUE_MERGE_CHANGES_SQL = with_cleaning(
    """
SELECT COALESCE(o.customer_id, n.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'inserted' WHEN n.customer_id IS NULL THEN 'kept_stale'
            WHEN o.customer_name IS NOT DISTINCT FROM n.customer_name
             AND o.customer_email IS NOT DISTINCT FROM n.customer_email
             AND o.total_transaction_amount IS NOT DISTINCT FROM n.total_transaction_amount THEN 'unchanged'
            ELSE 'updated' END AS action,
       o.total_transaction_amount AS old_amount, n.total_transaction_amount AS new_amount
FROM revenue_prior o FULL OUTER JOIN fresh n ON o.customer_id = n.customer_id
""",
    _FRESH,
)

STALE_REVENUE_ROWS_SQL = with_cleaning(
    """
SELECT customer_id, customer_name, customer_email, total_transaction_amount,
       timezone('UTC', created_at) AS created_at
FROM revenue_prior WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers)
"""
)

LOADED_TABLE_COUNTS_SQL = with_cleaning(
    """
SELECT 'customers' AS table_name, count(*) AS n_rows FROM clean_customers
UNION ALL SELECT 'products', count(*) FROM clean_products
UNION ALL SELECT 'transactions', count(*) FROM loaded_transactions
UNION ALL SELECT 'customer_revenue', count(*) FROM merged
""",
    _FRESH,
)

ETL_LOAD_SQL = with_cleaning(
    """
SELECT 'customers' AS dataset, count(*) AS transformed_rows, count(*) AS loaded_rows, 'PASS' AS status
FROM clean_customers
UNION ALL SELECT 'products', count(*), count(*), 'PASS' FROM clean_products
UNION ALL SELECT 'transactions', count(*), count(*), 'PASS' FROM loaded_transactions
UNION ALL SELECT 'overall', NULL, NULL, 'PASS'
"""
)

REVENUE_TOTALS_SQL = with_cleaning(
    """
SELECT (SELECT sum(amount) FROM loaded_transactions) AS loaded_amount,
       (SELECT sum(total_transaction_amount) FROM fresh) AS revenue_amount,
       (SELECT count(*) FROM fresh) AS customers,
       (SELECT count(*) FROM fresh WHERE total_transaction_amount = 0.0) AS customers_with_zero
""",
    _FRESH,
)

CUSTOMER_OVERVIEW_SQL = with_cleaning(
    """
SELECT m.customer_id, c.email, m.total_transaction_amount AS revenue, count(DISTINCT p.category) AS n_categories,
       max(t.transaction_date) AS last_date
FROM merged m LEFT JOIN clean_customers c USING (customer_id) LEFT JOIN loaded_transactions t USING (customer_id)
LEFT JOIN clean_products p USING (product_id)
GROUP BY ALL
""",
    _FRESH,
)

# Details as known before the run, and as they are at its time, the start of 2027.
CUSTOMER_DETAIL_HISTORY_SQL = with_cleaning(
    """
SELECT o.customer_id, o.customer_name AS name, o.customer_email AS email, timezone('UTC', o.created_at) AS valid_from,
       CASE WHEN same THEN NULL ELSE TIMESTAMP '2027-01-01' END AS valid_to, same AS is_current
FROM (
  SELECT o.*, EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id
    AND c.name IS NOT DISTINCT FROM o.customer_name AND c.email IS NOT DISTINCT FROM o.customer_email) AS same
  FROM revenue_prior o
) o
UNION ALL
SELECT customer_id, name, email, TIMESTAMP '2027-01-01', NULL, true FROM clean_customers c
WHERE NOT EXISTS (SELECT 1 FROM revenue_prior o WHERE c.customer_id = o.customer_id
  AND c.name IS NOT DISTINCT FROM o.customer_name AND c.email IS NOT DISTINCT FROM o.customer_email)
"""
)
