"""Reference SQL (DuckDB dialect) for the CSV round trips in :mod:`tillroll.jobs`."""

from __future__ import annotations

from tillroll.plans.cleaning_sql import nulled, number, with_cleaning

RAW_CSV_INGEST_SQL = f"""
SELECT {nulled('transaction_id')} AS transaction_id, {nulled('customer_id')} AS customer_id,
       CAST(product_id AS VARCHAR) AS product_id, {nulled('amount')} AS amount, {nulled('date')} AS date,
       CAST(row_pos AS VARCHAR) AS row_pos,
       strftime(timezone('UTC', arrived_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS arrived_at
FROM raw_transactions
"""

EXPORT_LOADED_TRANSACTIONS_CSV_SQL = with_cleaning(
    """
SELECT transaction_id, customer_id, CAST(product_id AS VARCHAR) AS product_id, CAST(amount AS VARCHAR) AS amount,
       strftime(transaction_date, '%Y-%m-%d') AS transaction_date
FROM loaded_transactions
"""
)

# The loaded transactions as they were before 2026, and as they are now.
_TWO_LOADS = f"""
was_clean AS (
  SELECT * REPLACE ({number('amount')} AS amount) FROM (
    SELECT * FROM tx_date_valid WHERE arrived_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_pos) = 1
  )
),
was AS (
  SELECT transaction_id, customer_id, product_id, amount, transaction_date FROM was_clean
  WHERE amount > 0 AND amount <= 10000 AND customer_id IN (SELECT customer_id FROM clean_customers)
    AND product_id IN (SELECT product_id FROM clean_products)
),
now AS (SELECT transaction_id, customer_id, product_id, amount, transaction_date FROM loaded_transactions)
"""

TRANSACTION_CHANGES_SINCE_SQL = with_cleaning(
    """
SELECT CASE WHEN o.transaction_date IS NULL THEN 'insert' WHEN n.transaction_date IS NULL THEN 'delete' ELSE 'update' END AS change,
       COALESCE(n.transaction_id, o.transaction_id) AS transaction_id,
       CASE WHEN n.transaction_date IS NULL THEN o.customer_id ELSE n.customer_id END AS customer_id,
       CASE WHEN n.transaction_date IS NULL THEN o.product_id ELSE n.product_id END AS product_id,
       CASE WHEN n.transaction_date IS NULL THEN o.amount ELSE n.amount END AS amount,
       COALESCE(n.transaction_date, o.transaction_date) AS transaction_date
FROM was o FULL JOIN now n ON o.transaction_id IS NOT DISTINCT FROM n.transaction_id
WHERE (o.customer_id, o.product_id, o.amount, o.transaction_date) IS DISTINCT FROM (n.customer_id, n.product_id, n.amount, n.transaction_date)
""",
    _TWO_LOADS,
)

MONTHLY_CSV_EXPORTS_SQL = with_cleaning(
    """
SELECT month_start, CASE WHEN o.r IS NULL THEN 'added' WHEN n.r IS NULL THEN 'removed' WHEN o.r = n.r THEN 'kept' ELSE 'replaced' END AS action,
       COALESCE(len(n.r), 0) AS n_transactions, COALESCE(n.total, 0.0) AS amount
FROM (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, list(was ORDER BY transaction_id) AS r FROM was GROUP BY 1) o
FULL JOIN (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, list(now ORDER BY transaction_id) AS r, sum(amount) AS total FROM now GROUP BY 1) n
USING (month_start)
""",
    _TWO_LOADS,
)
