"""Ready-to-run jobs: each reads the raw exports from a folder and returns a DataFrame.

Every function here has the signature ``(spark, data_dir)``.  ``data_dir``
holds the exports as ``raw_customers.parquet``, ``raw_products.parquet``,
``raw_transactions.parquet`` and, for the revenue merge,
``revenue_prior.parquet`` (the revenue table left by an earlier run).

Jobs that write tables (the load, the revenue merge, the quarantine, CSV
exports) write below the session's shared folder (``spark.checkpoint.dir``),
each run in its own new sub-folder, and return what they read back.
"""

from __future__ import annotations

import datetime as _dt
import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.plans import cleaning, profiling, quarantine, reports, revenue, sales, sketches
from tillroll.plans import load as loading
from tillroll.plans.cleaning import CleanTables
from tillroll.plans.load import run_load, stored_table_counts
from tillroll.plans.segments import rfm_segments
from tillroll.plans.synth import generate_exports
from tillroll.plans.upkeep import HISTORY_COLUMNS, Erasures, corrected, with_todays_details
from tillroll.session import shared_dir, stored
from tillroll.sources.csv import read_csv_text
from tillroll.sources.exports import read_monthly_csv, replace_csv, replace_monthly_csv
from tillroll.sources.raw import RAW_CUSTOMERS, RAW_PRODUCTS, RAW_TRANSACTIONS, REVENUE_PRIOR, read_export_csv, read_intact_csv, read_raw
from tillroll.sources.store import TableStore
from tillroll.streaming.incremental import IncrementalLoader, arrival_day


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/tillroll-runs/{job}-{uuid.uuid4().hex[:12]}"


def run_time() -> _dt.datetime:
    """Now, to the second, as an aware UTC time (so it means the same in any session time zone)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def _raw(spark: SparkSession, data_dir: str):
    return tuple(read_raw(spark, data_dir, n) for n in (RAW_CUSTOMERS, RAW_PRODUCTS, RAW_TRANSACTIONS))


def _tables(spark: SparkSession, data_dir: str) -> CleanTables:
    return CleanTables.from_raw(*_raw(spark, data_dir))


# ------------------------------------------------------------------ cleaning


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers that pass the email rules, first row per email, then per customer id."""
    return cleaning.clean_customers(read_raw(spark, data_dir, RAW_CUSTOMERS))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with standard categories, first row per id and per (name, category), valid price."""
    return cleaning.clean_products(read_raw(spark, data_dir, RAW_PRODUCTS))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with a parsed, year-bounded date, first row per id, valid amount."""
    return cleaning.clean_transactions(read_raw(spark, data_dir, RAW_TRANSACTIONS))


def loaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions whose customer and product survived cleaning: what the load stores."""
    return _tables(spark, data_dir).loaded_out()


# ------------------------------------------------------------------ load and revenue


def etl_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Runs the whole load and returns the produced-against-stored reconciliation.

    ``target`` is the folder of the store that receives the tables, read
    afterwards with ``TableStore(spark, target).read("transactions")``; a later
    load into it replaces them.  Without it, each run gets a new store.
    """
    store = TableStore(spark, target or run_folder(spark, "etl_load"))
    return run_load(spark, store, *_raw(spark, data_dir), load_time=run_time())


def _load_and_refresh(spark: SparkSession, data_dir: str, job: str, target: str | None = None) -> tuple[TableStore, CleanTables]:
    """Runs the load, seeds the stored revenue table with the prior one, merges fresh revenue."""
    store = TableStore(spark, target or run_folder(spark, job))
    raw = _raw(spark, data_dir)
    run_load(spark, store, *raw, load_time=run_time())
    store.replace(revenue.REVENUE_TABLE, read_raw(spark, data_dir, REVENUE_PRIOR), clustered_by="customer_id")
    stored_customers = store.read("customers").select("customer_id", "name", "email")
    fresh = revenue.fresh_revenue(stored_customers, store.read("transactions"))
    revenue.refresh_revenue_table(store, fresh, run_time())
    return store, CleanTables.from_raw(*raw)


def customer_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored revenue table after the load and the keyed merge of fresh revenue into the prior table."""
    store, _ = _load_and_refresh(spark, data_dir, "customer_revenue_refresh")
    return store.read(revenue.REVENUE_TABLE)


def customer_revenue_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per cleaned customer written from scratch (0.0 for customers without purchases)."""
    tables = _tables(spark, data_dir)
    store = TableStore(spark, run_folder(spark, "customer_revenue_rebuild"))
    fresh = revenue.fresh_revenue(tables.customers_out(), tables.loaded_out())
    revenue.rebuild_revenue_table(store, fresh, run_time())
    return store.read(revenue.REVENUE_TABLE).drop("created_at")


def customer_revenue_exact_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per cleaned customer as exact decimal cents, independent of row order."""
    tables = _tables(spark, data_dir)
    return revenue.exact_cents_revenue(tables.customers_out(), tables.loaded_out())


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest totals of the merged revenue table, with the amount formatted as money."""
    store, _ = _load_and_refresh(spark, data_dir, "top_customers_by_revenue")
    return revenue.top_customers(store.read(revenue.REVENUE_TABLE), 5)


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the merged revenue table with its position by total, highest first."""
    store, _ = _load_and_refresh(spark, data_dir, "revenue_ranking")
    return revenue.ranking(store.read(revenue.REVENUE_TABLE))


def loaded_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the stored tables after the load and the revenue merge, read back from storage."""
    store, _ = _load_and_refresh(spark, data_dir, "loaded_table_counts")
    return stored_table_counts(spark, store)


CUSTOMER_OVERVIEW_SQL = """
SELECT r.customer_id, c.email, r.total_transaction_amount AS revenue,
       count(DISTINCT p.category) AS n_categories, max(t.transaction_date) AS last_date
FROM customer_revenue r
LEFT JOIN customers c ON c.customer_id = r.customer_id
LEFT JOIN transactions t ON t.customer_id = r.customer_id
LEFT JOIN products p ON p.product_id = t.product_id
GROUP BY r.customer_id, c.email, r.total_transaction_amount
"""


def ask(spark: SparkSession, database: str, location: str, query: str) -> DataFrame:
    """The answer to ``query`` over the tables of the last complete load into ``location``.

    The query names the tables customers, products, transactions and
    customer_revenue.  They are declared in the Spark database ``database``
    first, so this works in any session that can reach ``location``.
    """
    TableStore(spark, location).declare(database)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(query)  # names are looked up here, not when rows are read
    finally:
        spark.catalog.setCurrentDatabase(before)


def sql_on_loaded_database(
    spark: SparkSession, data_dir: str, database: str | None = None, location: str | None = None, query: str = CUSTOMER_OVERVIEW_SQL
) -> DataFrame:
    """Loads the exports and merges revenue into a named database, then answers ``query`` from it.

    By default: every customer of the revenue table with their email, revenue,
    number of product categories bought, and last purchase.
    """
    location = location or run_folder(spark, "database")
    _load_and_refresh(spark, data_dir, "database", location)
    return ask(spark, database or f"sales_{uuid.uuid4().hex[:12]}", location, query)


def revenue_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the revenue merge does to each customer: inserted, updated, unchanged or kept stale."""
    tables = _tables(spark, data_dir)
    fresh = revenue.fresh_revenue(tables.customers_out(), tables.loaded_out())
    return revenue.merge_changes(read_raw(spark, data_dir, REVENUE_PRIOR), fresh)


def stale_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior revenue rows of customers that are no longer among the cleaned customers."""
    customers = cleaning.clean_customers(read_raw(spark, data_dir, RAW_CUSTOMERS))
    return revenue.stale_rows(read_raw(spark, data_dir, REVENUE_PRIOR), customers)


def revenue_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded amounts against fresh revenue totals, PASS when they agree."""
    tables = _tables(spark, data_dir)
    fresh = revenue.fresh_revenue(tables.customers_out(), tables.loaded_out())
    return revenue.balance_check(tables.loaded_out(), fresh)


# ------------------------------------------------------------------ reports over loaded data


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and distinct buyers per standard category."""
    t = _tables(spark, data_dir)
    return reports.revenue_by_category(t.loaded_out(), t.products_out())


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and distinct buyers per calendar month of the transaction date."""
    return reports.revenue_by_month(_tables(spark, data_dir).loaded_out())


def revenue_by_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and transactions per customer and calendar month."""
    return reports.revenue_by_customer_month(_tables(spark, data_dir).loaded_out())


def product_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per cleaned product (zero for products never sold), with first and last sale."""
    t = _tables(spark, data_dir)
    return reports.product_revenue_summary(t.products_out(), t.loaded_out())


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cleaned products with the highest revenue."""
    t = _tables(spark, data_dir)
    return reports.top_products_by_revenue(reports.product_revenue_summary(t.products_out(), t.loaded_out()))


def top_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five biggest spenders in each standard category."""
    t = _tables(spark, data_dir)
    return reports.top_customers_per_category(t.loaded_out(), t.products_out())


def customer_purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, purchase count, active days and average amount per buying customer."""
    return reports.customer_purchase_span(_tables(spark, data_dir).loaded_out())


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product count and price statistics per standard category of the clean catalogue."""
    return reports.category_price_summary(clean_products(spark, data_dir))


def customer_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, distinct products and amount per cleaned customer, zero when none."""
    t = _tables(spark, data_dir)
    return reports.customer_purchase_counts(t.customers_out(), t.loaded_out())


def customers_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers without any loaded transaction."""
    t = _tables(spark, data_dir)
    return reports.customers_without_purchases(t.customers_out(), t.loaded_out())


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose last loaded purchase is over a year before the run date, with lifetime revenue."""
    t = _tables(spark, data_dir)
    return reports.customer_churn_flags(t.customers_out(), t.loaded_out())


def purchase_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cleaned customers made 0, 1, 2, ... purchases, with their revenue."""
    t = _tables(spark, data_dir)
    return reports.purchase_count_distribution(reports.customer_purchase_counts(t.customers_out(), t.loaded_out()))


def email_domain_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers and their revenue per email domain."""
    t = _tables(spark, data_dir)
    return reports.email_domain_customer_counts(revenue.fresh_revenue(t.customers_out(), t.loaded_out()))


def future_dated_loaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded transactions dated after the run date, with how many days ahead."""
    return reports.future_dated(_tables(spark, data_dir).loaded_out())


def partial_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of loaded transactions repeating customer, product and amount under other ids."""
    return reports.partial_duplicates(_tables(spark, data_dir).loaded_out())


def first_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and revenue per first-purchase month, followed month by month."""
    return reports.first_purchase_cohorts(_tables(spark, data_dir).loaded_out())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded transactions that landed more than thirty days after their date."""
    return reports.late_arrivals(_tables(spark, data_dir).loaded)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions dropped by the reference check, with which reference was missing."""
    t = _tables(spark, data_dir)
    clean_tx = t.transactions.select(*cleaning.TRANSACTION_COLUMNS)
    return reports.orphan_transactions(clean_tx, t.customers_out(), t.products_out())


def orphan_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphans split by whether the missing customer or product was cleaned away or never existed."""
    raw_c, raw_p, raw_t = _raw(spark, data_dir)
    t = CleanTables.from_raw(raw_c, raw_p, raw_t)
    clean_tx = t.transactions.select(*cleaning.TRANSACTION_COLUMNS)
    orphans = reports.orphan_transactions(clean_tx, t.customers_out(), t.products_out())
    return reports.orphan_cause_breakdown(orphans, t.customers_out(), t.products_out(), raw_c, raw_p)


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog++), with exact transaction counts."""
    return reports.approx_distinct_customers_by_month(_tables(spark, data_dir).loaded_out())


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quartiles and 95th percentile per standard category."""
    t = _tables(spark, data_dir)
    return reports.approx_amount_quantiles_by_category(t.loaded_out(), t.products_out())


def approx_heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least one percent of the loaded transactions."""
    return reports.heavy_hitter_customers(_tables(spark, data_dir).loaded_out())


def audit_sample_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of loaded transactions decided by seed and transaction id."""
    return reports.audit_sample(_tables(spark, data_dir).loaded_out(), seed=42)


# ------------------------------------------------------------------ raw profiles


def email_validity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw customer email classified as missing, denied, bad_format or valid."""
    return profiling.email_validity_flags(read_raw(spark, data_dir, RAW_CUSTOMERS))


def standardized_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw product category next to its standard spelling."""
    return profiling.standardized_categories(read_raw(spark, data_dir, RAW_PRODUCTS))


def category_spelling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each raw category spelling occurs, most frequent first."""
    return profiling.category_spelling_counts(read_raw(spark, data_dir, RAW_PRODUCTS))


def parsed_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw transaction date with its parsed value and defect class."""
    return profiling.parsed_transaction_dates(read_raw(spark, data_dir, RAW_TRANSACTIONS))


def date_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction dates counted per defect class and digit layout."""
    return profiling.date_defect_counts(read_raw(spark, data_dir, RAW_TRANSACTIONS))


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw transaction amount with its parsed value and defect class."""
    return profiling.parsed_amounts(read_raw(spark, data_dir, RAW_TRANSACTIONS))


def parsed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw product price with its parsed value and defect class."""
    return profiling.parsed_prices(read_raw(spark, data_dir, RAW_PRODUCTS))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of raw transaction rows identical in all data columns."""
    return profiling.exact_duplicate_groups(read_raw(spark, data_dir, RAW_TRANSACTIONS))


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids whose raw rows disagree in content."""
    return profiling.conflicting_transaction_ids(read_raw(spark, data_dir, RAW_TRANSACTIONS))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids whose raw rows disagree on category or price, with the version the load keeps."""
    return profiling.product_category_conflicts(read_raw(spark, data_dir, RAW_PRODUCTS))


def product_name_category_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products collapsed by the name-and-category rule, with the surviving id."""
    return profiling.product_name_category_duplicates(read_raw(spark, data_dir, RAW_PRODUCTS))


def shared_email_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid emails (exact or ignoring case) used by more than one customer id."""
    return profiling.shared_email_customers(read_raw(spark, data_dir, RAW_CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked through shared emails into connected clusters."""
    return profiling.customer_identity_clusters(read_raw(spark, data_dir, RAW_CUSTOMERS))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that occur more than once in the raw exports."""
    return profiling.duplicate_key_report(*_raw(spark, data_dir))


def null_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, empty strings, blanks and null-token texts per raw text column."""
    c, p, t = _raw(spark, data_dir)
    return profiling.null_token_counts({RAW_CUSTOMERS: c, RAW_PRODUCTS: p, RAW_TRANSACTIONS: t})


def approx_distinct_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Exact rows and NULLs and estimated distinct values per raw column.

    Transactions are summed up day by day in the store at ``target``; a later
    run into it reads only the days that arrived since.
    """
    c, p, t = _raw(spark, data_dir)
    store = TableStore(spark, target or run_folder(spark, "distinct_sketches"))
    sketches.add_days(store, RAW_TRANSACTIONS, t, arrival_day())
    return profiling.approx_distinct_counts({RAW_CUSTOMERS: c, RAW_PRODUCTS: p}).unionByName(sketches.estimates(store, RAW_TRANSACTIONS))


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transaction rows landed per UTC day, with parseable and late counts."""
    return profiling.daily_arrivals(read_raw(spark, data_dir, RAW_TRANSACTIONS))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the raw exports: emails, dates, category spellings, exact repeats."""
    return profiling.raw_quality_profile(*_raw(spark, data_dir))


# ------------------------------------------------------------------ rejected rows and checks


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the load does not keep, with the first rule that removed it, as a stored table."""
    store = TableStore(spark, run_folder(spark, "rejected_rows_quarantine"))
    store.replace("quarantine", quarantine.rejected_rows(*_raw(spark, data_dir)))
    return store.read("quarantine")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning stage, per dataset."""
    return quarantine.stage_row_counts(*_raw(spark, data_dir))


def required_column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the required columns of the tables the load would write."""
    return quarantine.required_column_nulls(_tables(spark, data_dir))


# ------------------------------------------------------------------ incremental load


def incremental_transaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the feed in two scheduled runs (first half of the arrival days, then the rest).

    A third run finds nothing new and leaves the table unchanged.
    """
    raw_c, raw_p, raw_t = _raw(spark, data_dir)
    tables = CleanTables.from_raw(raw_c, raw_p, raw_t)
    store = TableStore(spark, run_folder(spark, "incremental_transaction_load"))
    store.publish(
        [
            store.stage("dim_customers", tables.customers.select("customer_id")),
            store.stage("dim_products", tables.products.select("product_id")),
        ]
    )
    customers, products = store.read("dim_customers"), store.read("dim_products")
    middle = raw_t.select(F.percentile_approx(F.unix_date(arrival_day()), 0.5).alias("d")).first()["d"]
    loader = IncrementalLoader(spark, store)
    # The export is complete, so its last day counts as over.
    last = raw_t.agg(F.max(arrival_day()).alias("d")).first()["d"]
    now = last and _dt.datetime.combine(last + _dt.timedelta(days=1), _dt.time(), _dt.timezone.utc)
    if middle is not None:
        loader.run(raw_t, customers, products, until_day=_dt.date(1970, 1, 1) + _dt.timedelta(days=int(middle)), now=now)
    loader.run(raw_t, customers, products, now=now)
    loader.run(raw_t, customers, products, now=now)
    return loader.transactions()


# ------------------------------------------------------------------ CSV, synthetic data, segments


def raw_csv_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Round trip of the raw transaction export through headered CSV at ``folder`` (default: a new one)."""
    raw = read_raw(spark, data_dir, RAW_TRANSACTIONS)
    return read_csv_text(spark, replace_csv(raw, folder or run_folder(spark, "raw_csv_ingest")), raw.columns)


def export_loaded_transactions_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Loaded transactions exported as headered CSV, in place of the last export at ``folder``, and read back as text."""
    loaded = _tables(spark, data_dir).loaded_out()
    return read_csv_text(spark, replace_csv(loaded, folder or run_folder(spark, "transactions_csv")), loaded.columns)


def _loaded_before(spark: SparkSession, data_dir: str, since: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The loaded transactions as they were before the rows that arrived from ``since`` on, and as they are now."""
    raw_c, raw_p, raw_t = _raw(spark, data_dir)
    customers, products = (stored(keys, "dimension-keys") for keys in (cleaning.clean_customers(raw_c).select("customer_id"), cleaning.clean_products(raw_p).select("product_id")))
    both = (cleaning.clean_transactions(rows) for rows in (raw_t.where(F.col("arrived_at") < F.lit(since)), raw_t))
    return tuple(stored(cleaning.loaded_transactions_staged(rows, customers, products), "loaded") for rows in both)


SINCE = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def monthly_csv_exports(spark: SparkSession, data_dir: str, folder: str | None = None, since: _dt.datetime = SINCE) -> DataFrame:
    """One CSV export per month below ``folder``, first as of ``since``, then brought up to date.

    Returns what the update did to each month, and the month's sales as its export now has them.
    """
    folder = folder or run_folder(spark, "monthly_csv_exports")
    for loaded in _loaded_before(spark, data_dir, since):
        actions = replace_monthly_csv(loaded, "transaction_date", folder)
    exported = read_monthly_csv(spark, folder, loaded.columns).groupBy("month").agg(
        F.count("*").alias("n_transactions"), exact_sum(F.col("amount").cast("double")).alias("amount")
    )
    return actions.join(exported, "month", "left").select(
        F.to_date("month", "yyyy-MM").alias("month_start"), "action",
        F.coalesce("n_transactions", F.lit(0)).cast("long").alias("n_transactions"), F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def transaction_changes_since(spark: SparkSession, data_dir: str, since: _dt.datetime = SINCE) -> DataFrame:
    """Inserts, updates and deletes that bring a copy of the loaded transactions as of ``since`` up to date."""
    return sales.changes(*_loaded_before(spark, data_dir, since), key="transaction_id")


def generate_dirty_test_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generates exports as large as the given ones, writes them, and profiles their defects."""
    sizes = [read_raw(spark, data_dir, n).count() for n in (RAW_CUSTOMERS, RAW_PRODUCTS, RAW_TRANSACTIONS)]
    base_transactions = max(1, int(sizes[2] / 1.08))
    out = run_folder(spark, "generate_dirty_test_data")
    for name, df in generate_exports(spark, sizes[0], sizes[1], base_transactions).items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    return profiling.raw_quality_profile(*_raw(spark, out))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend segments of the cleaned customers."""
    t = _tables(spark, data_dir)
    return rfm_segments(t.customers_out(), t.loaded_out())


def category_revenue_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month and category with the category's share of the month."""
    t = _tables(spark, data_dir)
    return reports.category_revenue_share_by_month(t.loaded_out(), t.products_out())


def arrival_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded transactions by how many days after their date they landed."""
    return reports.arrival_lag_distribution(_tables(spark, data_dir).loaded)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions left by a load and its rerun on the same exports, with row counts per version."""
    store = TableStore(spark, run_folder(spark, "load_history"))
    raw = _raw(spark, data_dir)
    run_load(spark, store, *raw, load_time=run_time())
    run_load(spark, store, *raw, load_time=run_time())
    return loading.load_history(spark, store)


def revenue_by_domain_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and buyers per customer email domain and calendar month."""
    t = _tables(spark, data_dir)
    return reports.revenue_by_domain_month(t.customers_out(), t.loaded_out())


# ------------------------------------------------------------------ tables for analysts


PLAIN_EXPORTS = {
    RAW_CUSTOMERS: ("customer_id", "name", "email"),
    RAW_PRODUCTS: ("product_id", "name", "category", "price"),
    RAW_TRANSACTIONS: ("transaction_id", "customer_id", "product_id", "amount", "date"),
}


def load_database(spark: SparkSession, customers, products, transactions, target: str) -> DataFrame:
    """Loads three CSV exports (paths) into the store at ``target`` and merges revenue there.

    Returns the stored revenue table.  The comparison of produced and stored
    row counts is kept as table ``load_report``.  An export that cannot be read
    or fails a check stops the run and leaves the stored tables as they were.
    """
    store = TableStore(spark, target)
    paths = {RAW_CUSTOMERS: customers, RAW_PRODUCTS: products, RAW_TRANSACTIONS: transactions}
    raw = [read_export_csv(spark, path, name) for name, path in paths.items()]
    store.replace("load_report", run_load(spark, store, *raw, load_time=run_time()))
    people = store.read("customers").select("customer_id", "name", "email")
    revenue.refresh_revenue_table(store, revenue.fresh_revenue(people, store.read("transactions")), run_time())
    return store.read(revenue.REVENUE_TABLE)


def database_from_csv_exports(spark: SparkSession, data_dir: str, exports: str | None = None, target: str | None = None) -> DataFrame:
    """Writes the raw tables as plain CSV exports, loads those into a database and returns its revenue table.

    ``exports`` and ``target`` are the folders of both; without them, each run gets new ones.
    """
    folder = exports or run_folder(spark, "csv_exports")
    paths = [
        replace_csv(read_raw(spark, data_dir, name).orderBy("row_pos").select(*columns), f"{folder}/{name}")
        for name, columns in PLAIN_EXPORTS.items()
    ]
    return load_database(spark, *paths, target=target or run_folder(spark, "database"))


def sales_detail_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Loaded transactions with customer and product details, stored by month in ``target`` and read back."""
    t = _tables(spark, data_dir)
    store = TableStore(spark, target or run_folder(spark, "sales_detail_table"))
    return sales.replace_sales_table(store, sales.sales_detail(t.loaded_out(), t.customers_out(), t.products_out()))


def pseudonymised_transactions(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """A shareable copy of the loaded transactions, with keyed pseudonyms for customers.

    Copies made with the same ``secret`` can be linked.  Without one, a new secret is drawn and forgotten.
    """
    t = _tables(spark, data_dir)
    store = TableStore(spark, run_folder(spark, "pseudonymised_transactions"))
    store.replace("shared_transactions", sales.pseudonymised(t.loaded_out(), t.products_out(), secret or secrets.token_hex(32)))
    return store.read("shared_transactions")


def merged_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with the sales of repeated customers moved to the customer who kept their email."""
    raw_c, raw_p, raw_t = _raw(spark, data_dir)
    merged = sales.merged_customer_transactions(
        cleaning.clean_transactions(raw_t), sales.customer_owners(raw_c), cleaning.clean_products(raw_p)
    )
    store = TableStore(spark, run_folder(spark, "merged_customer_transactions"))
    store.replace("merged_transactions", merged)
    return store.read("merged_transactions")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that at least five customers bought, and how far that exceeds chance."""
    return sales.products_bought_together(stored(sales.baskets(_tables(spark, data_dir).loaded_out()), "baskets"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers of the last 1, 7 and 30 days, for every day."""
    loaded = _tables(spark, data_dir).loaded_out().select("customer_id", "transaction_date")
    return sales.rolling_active_customers(stored(loaded.distinct(), "buying-days"))


# ------------------------------------------------------------------ between loads


def customer_detail_history(
    spark: SparkSession, data_dir: str, target: str | None = None, run_time: _dt.datetime = _dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc)
) -> DataFrame:
    """Every version of each customer's name and email with the time it was valid.

    The first run into the store at ``target`` takes the details of the prior
    revenue table as those known before; later runs go on from the stored history.
    """
    store = TableStore(spark, target or run_folder(spark, "customer_detail_history"))
    if store.exists("customer_history"):
        history = store.read("customer_history")
    else:
        known = read_raw(spark, data_dir, REVENUE_PRIOR)
        history = known.select(
            "customer_id", F.col("customer_name").alias("name"), F.col("customer_email").alias("email"),
            F.col("created_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"),
        )
    store.replace("customer_history", with_todays_details(history, clean_customers(spark, data_dir), run_time))
    return store.read("customer_history").select(*HISTORY_COLUMNS)


def load_with_corrections(spark: SparkSession, data_dir: str, corrections: DataFrame, target: str | None = None) -> DataFrame:
    """Replaces the stored transactions by those of the exports with corrected dates and amounts, and returns them.

    ``corrections`` has ``row_pos``, ``date`` and ``amount`` as text; they are
    stored beside the table, and the export stays as it is.  Rows that are
    still rejected go to the table ``quarantine``.  The result tells each row's
    place in the export, and whether it was corrected.  A corrected sale
    without an id is kept like any other.
    """
    store = TableStore(spark, target or run_folder(spark, "load_with_corrections"))
    store.replace("corrections", corrections)
    corrections = store.read("corrections")
    raw_c, raw_p, raw_t = _raw(spark, data_dir)
    fixed = stored(corrected(raw_t, corrections), "corrected")
    cleaned = CleanTables.from_raw(raw_c, raw_p, fixed)
    # Both the load and the quarantine look references up in these.
    customers, products = stored(cleaned.customers, "customers"), stored(cleaned.products, "products")
    loaded = stored(cleaning.loaded_transactions_staged(cleaned.transactions, customers, products), "loaded")
    tables = CleanTables(customers, products, cleaned.transactions, loaded)
    written = {"transactions": loading.stamped(loaded, cleaning.TRANSACTION_COLUMNS, run_time()), "quarantine": quarantine.rejected_rows(raw_c, raw_p, fixed, tables)}
    store.publish([store.stage(name, rows) for name, rows in written.items()])
    return loaded.join(corrections.select("row_pos", F.lit(True).alias("corrected")), "row_pos", "left").select(
        *cleaning.TRANSACTION_COLUMNS, "row_pos", F.coalesce("corrected", F.lit(False)).alias("corrected")
    )


def load_without_erased(spark: SparkSession, data_dir: str, requested: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Loads everything but erased customers, and returns the stored revenue table.

    ``requested`` adds customers to erase, by ``customer_id``; the store at
    ``target`` remembers them, so later loads leave them out too.  Table
    ``erasure_report`` has the number of rows left out of each input.
    """
    store = TableStore(spark, target or run_folder(spark, "load_without_erased"))
    erasures = Erasures(store)
    raw_c, raw_p, raw_t = _raw(spark, data_dir)
    if requested is not None:
        erasures.add(requested, raw_c)
    whole = {RAW_CUSTOMERS: raw_c, RAW_TRANSACTIONS: raw_t, REVENUE_PRIOR: store.read(revenue.REVENUE_TABLE) if store.exists(revenue.REVENUE_TABLE) else read_raw(spark, data_dir, REVENUE_PRIOR)}
    left = {name: erasures.without(rows) for name, rows in whole.items()}
    counts = [(name, rows.count() - left[name].count()) for name, rows in whole.items()]
    store.replace("erasure_report", spark.createDataFrame(counts, "table_name string, erased_rows long"))
    run_load(spark, store, left[RAW_CUSTOMERS], raw_p, left[RAW_TRANSACTIONS], load_time=run_time())
    store.replace(revenue.REVENUE_TABLE, left[REVENUE_PRIOR], clustered_by="customer_id")
    fresh = revenue.fresh_revenue(store.read("customers"), store.read("transactions"))
    revenue.refresh_revenue_table(store, fresh, run_time())
    return store.read(revenue.REVENUE_TABLE).drop("created_at")


def load_intact_records(spark: SparkSession, customers, products, transactions, target: str | None = None) -> DataFrame:
    """Loads CSV exports (paths) without their damaged records, and returns the stored transactions.

    Damaged records go to the table ``damaged_records`` with their export and
    their text; ``record_report`` counts intact and damaged records per export.
    """
    store = TableStore(spark, target or run_folder(spark, "load_intact_records"))
    paths = {RAW_CUSTOMERS: customers, RAW_PRODUCTS: products, RAW_TRANSACTIONS: transactions}
    parts = {name: read_intact_csv(spark, path, name) for name, path in paths.items()}
    damaged = reduce(DataFrame.union, (bad.select(F.lit(name).alias("export"), "record") for name, (_, bad) in parts.items()))
    store.replace("damaged_records", damaged)
    counts = [(name, good.count(), bad.count()) for name, (good, bad) in parts.items()]
    store.replace("record_report", spark.createDataFrame(counts, "export string, intact long, damaged long"))
    run_load(spark, store, *(good for good, _ in parts.values()), load_time=run_time())
    return store.read("transactions").drop("created_at")
