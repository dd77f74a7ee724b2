"""Reference SQL (DuckDB dialect) for the final state of the transaction feed.

Once every row has landed, the streaming load and the incremental load must
hold exactly what these statements compute from the raw tables.
"""

from __future__ import annotations

from tillroll.plans.cleaning_sql import number, with_cleaning

_FEED = f"""
feed_early AS (
  SELECT *, CASE
      WHEN transaction_id IS NULL AND customer_id IS NULL AND product_id IS NULL AND amount IS NULL AND date IS NULL
        THEN 'empty_row'
      WHEN transaction_id IS NULL THEN 'null_id'
      WHEN transaction_date IS NULL THEN 'bad_date'
      WHEN year(transaction_date) NOT BETWEEN 1900 AND 2100 THEN 'year_out_of_range' END AS early
  FROM tx_prep
),
feed_kept AS (
  SELECT *, {number('amount')} AS amount_value FROM feed_early WHERE early IS NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrived_at, row_pos) = 1
),
feed_outcome AS (
  SELECT row_pos, transaction_id, customer_id, product_id, amount_value AS amount, transaction_date, arrived_at,
         CASE WHEN amount_value IS NULL THEN 'bad_amount'
              WHEN NOT (amount_value > 0 AND amount_value <= 10000) THEN 'amount_out_of_range'
              WHEN customer_id NOT IN (SELECT customer_id FROM clean_customers)
                OR product_id NOT IN (SELECT product_id FROM clean_products)
                OR customer_id IS NULL OR product_id IS NULL THEN 'orphan'
              ELSE 'emitted' END AS outcome
  FROM feed_kept
  UNION ALL
  SELECT row_pos, transaction_id, customer_id, product_id, NULL, transaction_date, arrived_at,
         COALESCE(early, 'duplicate_transaction_id')
  FROM feed_early WHERE row_pos NOT IN (SELECT row_pos FROM feed_kept)
)
"""

STREAM_CLEAN_TRANSACTIONS_SQL = with_cleaning(
    """
SELECT transaction_id, customer_id, product_id, amount, transaction_date, timezone('UTC', arrived_at) AS arrived_at
FROM feed_outcome WHERE outcome = 'emitted'
""",
    _FEED,
)

STREAM_REJECTED_ROWS_SQL = with_cleaning(
    "SELECT row_pos, transaction_id, timezone('UTC', arrived_at) AS arrived_at, outcome AS reason "
    "FROM feed_outcome WHERE outcome <> 'emitted'",
    _FEED,
)

STREAM_CUSTOMER_REVENUE_SQL = with_cleaning(
    """
SELECT customer_id, count(*) AS n_transactions, sum(amount) AS revenue, timezone('UTC', max(arrived_at)) AS last_arrival
FROM feed_outcome WHERE outcome = 'emitted' GROUP BY customer_id
""",
    _FEED,
)

STREAM_DAILY_REVENUE_LATE_CUTOFF_SQL = with_cleaning(
    """
SELECT transaction_date AS day,
       count(*) FILTER (WHERE on_time) AS n_transactions,
       COALESCE(sum(amount) FILTER (WHERE on_time), 0.0) AS revenue,
       count(*) FILTER (WHERE NOT on_time) AS n_dropped_late
FROM (
  SELECT *, epoch_us(arrived_at) <= epoch_us(CAST(transaction_date AS TIMESTAMP)) + 31 * 86400000000 AS on_time
  FROM feed_outcome WHERE outcome = 'emitted'
) GROUP BY transaction_date
""",
    _FEED,
)

STREAM_BATCH_STAGE_COUNTS_SQL = with_cleaning(
    """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_day, outcome, count(*) AS n_rows
FROM feed_outcome GROUP BY 1, 2
""",
    _FEED,
)

INCREMENTAL_TRANSACTION_LOAD_SQL = with_cleaning(
    """
SELECT transaction_id, customer_id, product_id, amount, transaction_date
FROM feed_outcome WHERE outcome = 'emitted'
""",
    _FEED,
)

STREAM_LATE_ROWS_BY_DAY_SQL = with_cleaning(
    """
SELECT transaction_date AS day, count(*) AS n_late, max(CAST(floor(lag / 86400000000) AS BIGINT)) AS max_lag_days
FROM (
  SELECT transaction_date, epoch_us(arrived_at) - epoch_us(CAST(transaction_date AS TIMESTAMP)) AS lag
  FROM feed_outcome WHERE outcome = 'emitted'
) WHERE lag > 31 * 86400000000 GROUP BY transaction_date
""",
    _FEED,
)
