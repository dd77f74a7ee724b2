"""Reference SQL (DuckDB dialect) for :mod:`tillroll.plans.quarantine`."""

from __future__ import annotations

from tillroll.plans.cleaning_sql import number, with_cleaning

_REJECTED = f"""
rejected AS (
  SELECT 'raw_customers' AS table_name, row_pos,
         CASE email_status WHEN 'missing' THEN 'missing_email' WHEN 'denied' THEN 'denied_email'
                           ELSE 'bad_email_format' END AS reason
  FROM cust_flag WHERE email_status <> 'valid'
  UNION ALL SELECT 'raw_customers', row_pos, 'duplicate_email' FROM cust_flag
    WHERE email_status = 'valid' AND row_pos NOT IN (SELECT row_pos FROM cust_email_unique)
  UNION ALL SELECT 'raw_customers', row_pos, 'duplicate_customer_id' FROM cust_email_unique
    WHERE row_pos NOT IN (SELECT row_pos FROM clean_customers)
  UNION ALL SELECT 'raw_products', row_pos, 'duplicate_product_id' FROM prod_std
    WHERE row_pos NOT IN (SELECT row_pos FROM prod_id_unique)
  UNION ALL SELECT 'raw_products', row_pos, 'duplicate_name_category' FROM prod_id_unique
    WHERE row_pos NOT IN (SELECT row_pos FROM prod_nc_unique)
  UNION ALL SELECT 'raw_products', row_pos,
         CASE WHEN {number('price_text')} IS NULL THEN 'bad_price' ELSE 'price_out_of_range' END
  FROM prod_nc_unique WHERE row_pos NOT IN (SELECT row_pos FROM clean_products)
  UNION ALL SELECT 'raw_transactions', row_pos, 'empty_row' FROM tx_prep
    WHERE row_pos NOT IN (SELECT row_pos FROM tx_non_empty)
  UNION ALL SELECT 'raw_transactions', row_pos,
         CASE WHEN transaction_date IS NULL THEN 'bad_date' ELSE 'year_out_of_range' END
  FROM tx_non_empty WHERE row_pos NOT IN (SELECT row_pos FROM tx_date_valid)
  UNION ALL SELECT 'raw_transactions', row_pos, 'duplicate_transaction_id' FROM tx_date_valid
    WHERE row_pos NOT IN (SELECT row_pos FROM tx_id_unique)
  UNION ALL SELECT 'raw_transactions', row_pos,
         CASE WHEN {number('amount')} IS NULL THEN 'bad_amount' ELSE 'amount_out_of_range' END
  FROM tx_id_unique WHERE row_pos NOT IN (SELECT row_pos FROM clean_transactions)
  UNION ALL SELECT 'raw_transactions', row_pos, 'orphan' FROM clean_transactions
    WHERE row_pos NOT IN (SELECT row_pos FROM loaded_transactions)
)
"""

REJECTED_ROWS_QUARANTINE_SQL = with_cleaning("SELECT * FROM rejected", _REJECTED)

STAGE_ROW_COUNTS_SQL = with_cleaning(
    """
SELECT 'customers' AS dataset, 'raw' AS stage, count(*) AS n_rows FROM raw_customers
UNION ALL SELECT 'customers', 'email_valid', count(*) FROM cust_flag WHERE email_status = 'valid'
UNION ALL SELECT 'customers', 'email_unique', count(*) FROM cust_email_unique
UNION ALL SELECT 'customers', 'clean', count(*) FROM clean_customers
UNION ALL SELECT 'products', 'raw', count(*) FROM raw_products
UNION ALL SELECT 'products', 'id_unique', count(*) FROM prod_id_unique
UNION ALL SELECT 'products', 'name_category_unique', count(*) FROM prod_nc_unique
UNION ALL SELECT 'products', 'clean', count(*) FROM clean_products
UNION ALL SELECT 'transactions', 'raw', count(*) FROM raw_transactions
UNION ALL SELECT 'transactions', 'non_empty', count(*) FROM tx_non_empty
UNION ALL SELECT 'transactions', 'date_valid', count(*) FROM tx_date_valid
UNION ALL SELECT 'transactions', 'id_unique', count(*) FROM tx_id_unique
UNION ALL SELECT 'transactions', 'clean', count(*) FROM clean_transactions
UNION ALL SELECT 'transactions', 'loaded', count(*) FROM loaded_transactions
"""
)


def _nulls(table: str, source: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {source}"
        for c in columns
    )


REQUIRED_COLUMN_NULLS_SQL = with_cleaning(
    "SELECT * FROM ("
    + "\nUNION ALL ".join(
        [
            _nulls("customers", "clean_customers", ("customer_id", "name", "email")),
            _nulls("products", "clean_products", ("product_id", "name", "category", "price")),
            _nulls(
                "transactions",
                "loaded_transactions",
                ("transaction_id", "customer_id", "product_id", "amount", "transaction_date"),
            ),
        ]
    )
    + ")"
)
