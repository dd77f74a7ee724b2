"""Reference SQL (DuckDB dialect) for the reports in :mod:`tillroll.plans.reports`.

Each constant is one complete statement over the raw tables registered as
views under their own names; tests compare the Spark reports with them.
"""

from __future__ import annotations

from tillroll.plans.cleaning_sql import with_cleaning

REVENUE_BY_CATEGORY_SQL = with_cleaning(
    """
SELECT p.category, count(*) AS n_transactions, count(DISTINCT l.customer_id) AS n_customers,
       sum(l.amount) AS revenue, sum(l.amount) / count(*) AS avg_amount
FROM loaded_transactions l JOIN clean_products p USING (product_id)
GROUP BY p.category
"""
)

REVENUE_BY_MONTH_SQL = with_cleaning(
    """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(*) AS n_transactions,
       count(DISTINCT customer_id) AS n_customers, sum(amount) AS revenue
FROM loaded_transactions GROUP BY 1
"""
)

REVENUE_BY_CUSTOMER_MONTH_SQL = with_cleaning(
    """
SELECT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
       count(*) AS n_transactions, sum(amount) AS revenue
FROM loaded_transactions GROUP BY 1, 2
"""
)

_PRODUCT_SUMMARY = """
product_summary AS (
  SELECT p.product_id, p.name, p.category, p.price,
         count(l.product_id) AS n_transactions, count(DISTINCT l.customer_id) AS n_customers,
         COALESCE(sum(l.amount), 0.0) AS revenue, min(l.transaction_date) AS first_sale,
         max(l.transaction_date) AS last_sale
  FROM clean_products p LEFT JOIN loaded_transactions l USING (product_id)
  GROUP BY p.product_id, p.name, p.category, p.price
)
"""

PRODUCT_REVENUE_SUMMARY_SQL = with_cleaning("SELECT * FROM product_summary", _PRODUCT_SUMMARY)

TOP_PRODUCTS_BY_REVENUE_SQL = with_cleaning(
    """
SELECT CAST(rank AS INTEGER) AS rank, product_id, name, category, revenue FROM (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank FROM product_summary
) WHERE rank <= 10
""",
    _PRODUCT_SUMMARY,
)

TOP_CUSTOMERS_PER_CATEGORY_SQL = with_cleaning(
    """
SELECT category, CAST(rank AS INTEGER) AS rank, customer_id, spend FROM (
  SELECT category, customer_id, spend,
         row_number() OVER (PARTITION BY category ORDER BY spend DESC, customer_id) AS rank
  FROM (SELECT p.category, l.customer_id, sum(l.amount) AS spend
        FROM loaded_transactions l JOIN clean_products p USING (product_id) GROUP BY 1, 2)
) WHERE rank <= 5
"""
)

CUSTOMER_PURCHASE_SPAN_SQL = with_cleaning(
    """
SELECT customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*) AS n_transactions, count(DISTINCT transaction_date) AS n_days, avg(amount) AS avg_amount
FROM loaded_transactions GROUP BY customer_id
"""
)

CATEGORY_PRICE_SUMMARY_SQL = with_cleaning(
    """
SELECT category, count(*) AS n_products, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM clean_products GROUP BY category
"""
)

_PURCHASE_COUNTS = """
SELECT c.customer_id, count(l.customer_id) AS n_transactions, count(DISTINCT l.product_id) AS n_products,
       COALESCE(sum(l.amount), 0.0) AS total_amount
FROM clean_customers c LEFT JOIN loaded_transactions l USING (customer_id)
GROUP BY c.customer_id
"""

CUSTOMER_PURCHASE_COUNTS_SQL = with_cleaning(_PURCHASE_COUNTS)

CUSTOMERS_WITHOUT_PURCHASES_SQL = with_cleaning(
    """
SELECT customer_id, name, email FROM clean_customers
WHERE customer_id NOT IN (SELECT customer_id FROM loaded_transactions WHERE customer_id IS NOT NULL)
"""
)

CUSTOMER_CHURN_FLAGS_SQL = with_cleaning(
    """
SELECT c.customer_id, c.name, c.email, l.last_purchase_date,
       CAST(DATE '2027-01-01' - l.last_purchase_date AS INTEGER) AS days_since, l.lifetime_revenue
FROM clean_customers c
JOIN (SELECT customer_id, max(transaction_date) AS last_purchase_date, sum(amount) AS lifetime_revenue
      FROM loaded_transactions GROUP BY customer_id) l USING (customer_id)
WHERE DATE '2027-01-01' - l.last_purchase_date > 365
"""
)

PURCHASE_COUNT_DISTRIBUTION_SQL = with_cleaning(
    f"""
SELECT n_transactions, count(*) AS n_customers, sum(total_amount) AS revenue
FROM ({_PURCHASE_COUNTS}) GROUP BY n_transactions
"""
)

EMAIL_DOMAIN_CUSTOMER_COUNTS_SQL = with_cleaning(
    r"""
SELECT regexp_replace(lower(regexp_extract(c.email, '[^@]*$')), '\n$', '') AS domain,
       count(*) AS n_customers, sum(COALESCE(r.total, 0.0)) AS revenue
FROM clean_customers c
LEFT JOIN (SELECT customer_id, sum(amount) AS total FROM loaded_transactions GROUP BY 1) r USING (customer_id)
GROUP BY 1 ORDER BY n_customers DESC, domain
"""
)

FUTURE_DATED_LOADED_TRANSACTIONS_SQL = with_cleaning(
    """
SELECT transaction_id, customer_id, transaction_date, amount,
       CAST(transaction_date - DATE '2027-01-01' AS INTEGER) AS days_ahead
FROM loaded_transactions WHERE transaction_date > DATE '2027-01-01'
"""
)

PARTIAL_DUPLICATE_TRANSACTIONS_SQL = with_cleaning(
    """
SELECT customer_id, product_id, amount, count(*) AS n_transactions, count(DISTINCT transaction_date) AS n_dates,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date, amount * count(*) AS total_amount
FROM loaded_transactions GROUP BY 1, 2, 3 HAVING count(DISTINCT transaction_id) >= 2
"""
)

FIRST_PURCHASE_COHORTS_SQL = with_cleaning(
    """
SELECT cohort_month, month_start,
       CAST((year(month_start) - year(cohort_month)) * 12 + month(month_start) - month(cohort_month) AS INTEGER)
         AS months_since,
       count(DISTINCT customer_id) AS n_customers, sum(amount) AS revenue
FROM (
  SELECT l.customer_id, l.amount, CAST(date_trunc('month', l.transaction_date) AS DATE) AS month_start,
         CAST(date_trunc('month', f.first_date) AS DATE) AS cohort_month
  FROM loaded_transactions l
  JOIN (SELECT customer_id, min(transaction_date) AS first_date FROM loaded_transactions GROUP BY 1) f
    USING (customer_id)
) GROUP BY 1, 2
"""
)

LATE_ARRIVALS_SQL = with_cleaning(
    """
SELECT transaction_id, transaction_date, timezone('UTC', arrived_at) AS arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(CAST(transaction_date AS TIMESTAMP))) / 86400000000) AS BIGINT)
         AS lag_days
FROM loaded_transactions
WHERE epoch_us(arrived_at) - epoch_us(CAST(transaction_date AS TIMESTAMP)) > 30 * 86400000000
"""
)

_ORPHANS = """
SELECT t.transaction_id, t.customer_id, t.product_id, t.amount, t.transaction_date,
       CASE WHEN NOT cf AND NOT pf THEN 'both' WHEN NOT cf THEN 'unknown_customer' ELSE 'unknown_product' END
         AS reason
FROM (
  SELECT *, COALESCE(customer_id IN (SELECT customer_id FROM clean_customers), false) AS cf,
            COALESCE(product_id IN (SELECT product_id FROM clean_products), false) AS pf
  FROM clean_transactions
) t WHERE NOT (cf AND pf)
"""

ORPHAN_TRANSACTIONS_SQL = with_cleaning(_ORPHANS)

ORPHAN_CAUSE_BREAKDOWN_SQL = with_cleaning(
    f"""
SELECT customer_cause, product_cause, count(*) AS n_transactions, sum(amount) AS amount FROM (
  SELECT o.amount,
    CASE WHEN o.customer_id IS NULL THEN 'null_id'
         WHEN o.customer_id IN (SELECT customer_id FROM clean_customers) THEN 'ok'
         WHEN o.customer_id IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) THEN 'dropped'
         ELSE 'unknown' END AS customer_cause,
    CASE WHEN o.product_id IS NULL THEN 'null_id'
         WHEN o.product_id IN (SELECT product_id FROM clean_products) THEN 'ok'
         WHEN o.product_id IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL) THEN 'dropped'
         ELSE 'unknown' END AS product_cause
  FROM ({_ORPHANS}) o
) GROUP BY 1, 2
"""
)

# Exact counterparts of the estimating reports; tests check the estimates
# against these within the stated tolerance.
EXACT_DISTINCT_CUSTOMERS_BY_MONTH_SQL = with_cleaning(
    """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, count(*) AS n_transactions,
       count(DISTINCT customer_id) AS exact_customers
FROM loaded_transactions GROUP BY 1
"""
)

EXACT_CUSTOMER_COUNTS_SQL = with_cleaning(
    "SELECT customer_id, count(*) AS n FROM loaded_transactions GROUP BY 1"
)

CATEGORY_AMOUNTS_SQL = with_cleaning(
    """
SELECT p.category, l.amount FROM loaded_transactions l JOIN clean_products p USING (product_id)
"""
)

CATEGORY_REVENUE_SHARE_BY_MONTH_SQL = with_cleaning(
    """
SELECT month_start, category, n_transactions, revenue, revenue / sum(revenue) OVER (PARTITION BY month_start) AS share
FROM (
  SELECT CAST(date_trunc('month', l.transaction_date) AS DATE) AS month_start, p.category,
         count(*) AS n_transactions, sum(l.amount) AS revenue
  FROM loaded_transactions l JOIN clean_products p USING (product_id) GROUP BY 1, 2
)
"""
)

ARRIVAL_LAG_DISTRIBUTION_SQL = with_cleaning(
    """
SELECT lag_bucket, bucket_order, count(*) AS n_transactions, count(*) / sum(count(*)) OVER () AS share
FROM (
  SELECT CASE WHEN lag < 0 THEN 'before_date' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1'
              WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' WHEN lag <= 90 THEN '31-90'
              WHEN lag <= 365 THEN '91-365' ELSE '366+' END AS lag_bucket,
         CASE WHEN lag < 0 THEN 0 WHEN lag = 0 THEN 1 WHEN lag = 1 THEN 2 WHEN lag <= 7 THEN 3 WHEN lag <= 30 THEN 4
              WHEN lag <= 90 THEN 5 WHEN lag <= 365 THEN 6 ELSE 7 END AS bucket_order
  FROM (
    SELECT CAST(floor((epoch_us(arrived_at) - epoch_us(CAST(transaction_date AS TIMESTAMP))) / 86400000000) AS BIGINT)
             AS lag
    FROM loaded_transactions
  )
) GROUP BY 1, 2 ORDER BY bucket_order
"""
)

REVENUE_BY_DOMAIN_MONTH_SQL = with_cleaning(
    r"""
SELECT regexp_replace(lower(regexp_extract(c.email, '[^@]*$')), '\n$', '') AS domain,
       CAST(date_trunc('month', l.transaction_date) AS DATE) AS month_start,
       count(*) AS n_transactions, count(DISTINCT l.customer_id) AS n_customers, sum(l.amount) AS revenue
FROM loaded_transactions l JOIN clean_customers c USING (customer_id)
GROUP BY 1, 2
"""
)
