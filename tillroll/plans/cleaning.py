"""Cleaning steps of the load job, one function per raw export.

Step order is part of the specification and changes results:

* customers: email rules (missing, deny list, pattern), then keep the first
  row per email, then the first row per customer id.
* products: standardise the category, keep the first row per product id,
  then per (name, category), and only then check the price, so a product
  whose first row has a bad price is gone even if a later row was good.
* transactions: drop all-empty rows, parse and bound the date, keep the first
  row per transaction id, then check the amount.  A bad date lets a later
  row of the same id win; a bad amount does not.

"First" always means lowest ``row_pos``.  Every function takes and returns
DataFrames; nothing is computed until an action runs.  The ``*_staged``
functions keep ``row_pos`` (and ``arrived_at``) so later steps can trace each
surviving row back to its raw row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.categories import standardize_category
from tillroll.functions.dates import MAX_YEAR, MIN_YEAR, parse_lenient_date, year_in_bounds
from tillroll.functions.email import VALID, email_status
from tillroll.functions.missing import null_if_token
from tillroll.functions.numbers import in_range, parse_number
from tillroll.operators.dedup import keep_first
from tillroll.operators.integrity import keep_referenced

CUSTOMER_COLUMNS = ("customer_id", "name", "email")
PRODUCT_COLUMNS = ("product_id", "name", "category", "price")
TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "product_id", "amount", "transaction_date")
TRANSACTION_DATA_COLUMNS = ("transaction_id", "customer_id", "product_id", "amount", "date")


# --------------------------------------------------------------------------- customers


def customers_with_email_status(raw_customers: DataFrame) -> DataFrame:
    """Customers without null tokens, plus ``email_status`` (missing, denied, bad_format, valid)."""
    texts = {c: null_if_token(c) for c in CUSTOMER_COLUMNS}
    return raw_customers.withColumns(texts).withColumn("email_status", email_status("email"))


def customers_email_valid(raw_customers: DataFrame) -> DataFrame:
    return customers_with_email_status(raw_customers).where(F.col("email_status") == VALID).drop("email_status")


def customers_email_unique(raw_customers: DataFrame) -> DataFrame:
    return keep_first(customers_email_valid(raw_customers), ["email"])


def clean_customers_staged(raw_customers: DataFrame) -> DataFrame:
    """Clean customers with ``row_pos``: one row per surviving raw row."""
    return keep_first(customers_email_unique(raw_customers), ["customer_id"]).select(*CUSTOMER_COLUMNS, "row_pos")


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    return clean_customers_staged(raw_customers).select(*CUSTOMER_COLUMNS)


# --------------------------------------------------------------------------- products


def products_standardized(raw_products: DataFrame) -> DataFrame:
    """Null tokens removed from name, category and price; category standardised."""
    return raw_products.select(
        "product_id",
        null_if_token("name").alias("name"),
        standardize_category(null_if_token("category")).alias("category"),
        null_if_token("price").alias("price_text"),
        "row_pos",
    )


def products_id_unique(raw_products: DataFrame) -> DataFrame:
    return keep_first(products_standardized(raw_products), ["product_id"])


def products_name_category_unique(raw_products: DataFrame) -> DataFrame:
    return keep_first(products_id_unique(raw_products), ["name", "category"])


def clean_products_staged(raw_products: DataFrame) -> DataFrame:
    priced = products_name_category_unique(raw_products).withColumn("price", parse_number("price_text"))
    return priced.where(F.col("price").isNotNull() & in_range(F.col("price"))).select(*PRODUCT_COLUMNS, "row_pos")


def clean_products(raw_products: DataFrame) -> DataFrame:
    return clean_products_staged(raw_products).select(*PRODUCT_COLUMNS)


# --------------------------------------------------------------------------- transactions


def transactions_prepared(raw_transactions: DataFrame, *extra: str) -> DataFrame:
    """Null tokens removed from every text; ``transaction_date`` parsed; columns ``extra`` as they are."""
    return raw_transactions.select(
        null_if_token("transaction_id").alias("transaction_id"),
        null_if_token("customer_id").alias("customer_id"),
        "product_id",
        null_if_token("amount").alias("amount"),
        null_if_token("date").alias("date"),
        "row_pos",
        "arrived_at",
        *extra,
    ).withColumn("transaction_date", parse_lenient_date("date"))


def is_empty_row() -> F.Column:
    """All five data columns NULL (after null tokens are removed)."""
    cond = None
    for c in TRANSACTION_DATA_COLUMNS:
        cond = F.col(c).isNull() if cond is None else cond & F.col(c).isNull()
    return cond


def date_passes(min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> F.Column:
    return year_in_bounds(F.col("transaction_date"), min_year, max_year)


def transactions_non_empty(raw_transactions: DataFrame) -> DataFrame:
    return transactions_prepared(raw_transactions).where(~is_empty_row())


def transactions_date_valid(raw_transactions: DataFrame) -> DataFrame:
    return transactions_non_empty(raw_transactions).where(date_passes())


def transactions_id_unique(raw_transactions: DataFrame) -> DataFrame:
    """First row per transaction id (NULL ids are one group).

    Exact repeats of a row share its transaction id, so this step also
    removes every exact repeat: the first row of an id is always the first of
    its own group of identical rows.  A separate whole-row de-duplication
    would only add a shuffle without changing the result.
    """
    return keep_first(transactions_date_valid(raw_transactions), ["transaction_id"])


def clean_transactions_staged(raw_transactions: DataFrame) -> DataFrame:
    amounted = transactions_id_unique(raw_transactions).withColumn("amount", parse_number("amount"))
    return amounted.where(F.col("amount").isNotNull() & in_range(F.col("amount"))).select(
        *TRANSACTION_COLUMNS, "row_pos", "arrived_at"
    )


def clean_transactions(raw_transactions: DataFrame) -> DataFrame:
    return clean_transactions_staged(raw_transactions).select(*TRANSACTION_COLUMNS)


def loaded_transactions_staged(
    clean_tx: DataFrame, clean_cust: DataFrame, clean_prod: DataFrame
) -> DataFrame:
    """Clean transactions whose customer and product survived cleaning."""
    return keep_referenced(clean_tx, {"customer_id": clean_cust, "product_id": clean_prod})


@dataclass
class CleanTables:
    """The three cleaned exports and the loadable transactions, with ``row_pos``."""

    customers: DataFrame
    products: DataFrame
    transactions: DataFrame
    loaded: DataFrame

    @classmethod
    def from_raw(cls, raw_customers: DataFrame, raw_products: DataFrame, raw_transactions: DataFrame) -> "CleanTables":
        customers = clean_customers_staged(raw_customers)
        products = clean_products_staged(raw_products)
        transactions = clean_transactions_staged(raw_transactions)
        loaded = loaded_transactions_staged(transactions, customers, products)
        return cls(customers, products, transactions, loaded)

    def customers_out(self) -> DataFrame:
        return self.customers.select(*CUSTOMER_COLUMNS)

    def products_out(self) -> DataFrame:
        return self.products.select(*PRODUCT_COLUMNS)

    def loaded_out(self) -> DataFrame:
        return self.loaded.select(*TRANSACTION_COLUMNS)
