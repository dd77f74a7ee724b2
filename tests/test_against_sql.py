"""Every job with a deterministic result against its reference SQL in DuckDB (sf0.01)."""

from __future__ import annotations

import pytest

from tests.compare import same_rows
from tillroll import jobs
from tillroll.plans import cleaning_sql, exports_sql, profiling_sql, quarantine_sql, reports_sql, revenue_sql, sales_sql
from tillroll.streaming import feed_sql

CASES = {
    "sql_on_loaded_database": (jobs.sql_on_loaded_database, revenue_sql.CUSTOMER_OVERVIEW_SQL),
    "customer_detail_history": (jobs.customer_detail_history, revenue_sql.CUSTOMER_DETAIL_HISTORY_SQL),
    "clean_customers": (jobs.clean_customers, cleaning_sql.CLEAN_CUSTOMERS_SQL),
    "clean_products": (jobs.clean_products, cleaning_sql.CLEAN_PRODUCTS_SQL),
    "clean_transactions": (jobs.clean_transactions, cleaning_sql.CLEAN_TRANSACTIONS_SQL),
    "loaded_transactions": (jobs.loaded_transactions, cleaning_sql.LOADED_TRANSACTIONS_SQL),
    "revenue_by_category": (jobs.revenue_by_category, reports_sql.REVENUE_BY_CATEGORY_SQL),
    "revenue_by_month": (jobs.revenue_by_month, reports_sql.REVENUE_BY_MONTH_SQL),
    "revenue_by_customer_month": (jobs.revenue_by_customer_month, reports_sql.REVENUE_BY_CUSTOMER_MONTH_SQL),
    "product_revenue_summary": (jobs.product_revenue_summary, reports_sql.PRODUCT_REVENUE_SUMMARY_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, reports_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_customers_per_category": (jobs.top_customers_per_category, reports_sql.TOP_CUSTOMERS_PER_CATEGORY_SQL),
    "customer_purchase_span": (jobs.customer_purchase_span, reports_sql.CUSTOMER_PURCHASE_SPAN_SQL),
    "category_price_summary": (jobs.category_price_summary, reports_sql.CATEGORY_PRICE_SUMMARY_SQL),
    "customer_purchase_counts": (jobs.customer_purchase_counts, reports_sql.CUSTOMER_PURCHASE_COUNTS_SQL),
    "customers_without_purchases": (jobs.customers_without_purchases, reports_sql.CUSTOMERS_WITHOUT_PURCHASES_SQL),
    "customer_churn_flags": (jobs.customer_churn_flags, reports_sql.CUSTOMER_CHURN_FLAGS_SQL),
    "purchase_count_distribution": (jobs.purchase_count_distribution, reports_sql.PURCHASE_COUNT_DISTRIBUTION_SQL),
    "email_domain_customer_counts": (
        jobs.email_domain_customer_counts,
        reports_sql.EMAIL_DOMAIN_CUSTOMER_COUNTS_SQL,
    ),
    "future_dated_loaded_transactions": (
        jobs.future_dated_loaded_transactions,
        reports_sql.FUTURE_DATED_LOADED_TRANSACTIONS_SQL,
    ),
    "partial_duplicate_transactions": (
        jobs.partial_duplicate_transactions,
        reports_sql.PARTIAL_DUPLICATE_TRANSACTIONS_SQL,
    ),
    "first_purchase_cohorts": (jobs.first_purchase_cohorts, reports_sql.FIRST_PURCHASE_COHORTS_SQL),
    "late_arrivals": (jobs.late_arrivals, reports_sql.LATE_ARRIVALS_SQL),
    "orphan_transactions": (jobs.orphan_transactions, reports_sql.ORPHAN_TRANSACTIONS_SQL),
    "orphan_cause_breakdown": (jobs.orphan_cause_breakdown, reports_sql.ORPHAN_CAUSE_BREAKDOWN_SQL),
    "merged_customer_transactions": (jobs.merged_customer_transactions, sales_sql.MERGED_CUSTOMER_TRANSACTIONS_SQL),
    "sales_detail_table": (jobs.sales_detail_table, sales_sql.SALES_DETAIL_TABLE_SQL),
    "products_bought_together": (jobs.products_bought_together, sales_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "rolling_active_customers": (jobs.rolling_active_customers, sales_sql.ROLLING_ACTIVE_CUSTOMERS_SQL),
    "email_validity_flags": (jobs.email_validity_flags, profiling_sql.EMAIL_VALIDITY_FLAGS_SQL),
    "standardized_categories": (jobs.standardized_categories, profiling_sql.STANDARDIZED_CATEGORIES_SQL),
    "category_spelling_counts": (jobs.category_spelling_counts, profiling_sql.CATEGORY_SPELLING_COUNTS_SQL),
    "parsed_transaction_dates": (jobs.parsed_transaction_dates, profiling_sql.PARSED_TRANSACTION_DATES_SQL),
    "date_defect_counts": (jobs.date_defect_counts, profiling_sql.DATE_DEFECT_COUNTS_SQL),
    "parsed_amounts": (jobs.parsed_amounts, profiling_sql.PARSED_AMOUNTS_SQL),
    "parsed_prices": (jobs.parsed_prices, profiling_sql.PARSED_PRICES_SQL),
    "exact_duplicate_groups": (jobs.exact_duplicate_groups, profiling_sql.EXACT_DUPLICATE_GROUPS_SQL),
    "conflicting_transaction_ids": (jobs.conflicting_transaction_ids, profiling_sql.CONFLICTING_TRANSACTION_IDS_SQL),
    "product_category_conflicts": (jobs.product_category_conflicts, profiling_sql.PRODUCT_CATEGORY_CONFLICTS_SQL),
    "product_name_category_duplicates": (
        jobs.product_name_category_duplicates,
        profiling_sql.PRODUCT_NAME_CATEGORY_DUPLICATES_SQL,
    ),
    "shared_email_customers": (jobs.shared_email_customers, profiling_sql.SHARED_EMAIL_CUSTOMERS_SQL),
    "customer_identity_clusters": (jobs.customer_identity_clusters, profiling_sql.CUSTOMER_IDENTITY_CLUSTERS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, profiling_sql.DUPLICATE_KEY_REPORT_SQL),
    "null_token_counts": (jobs.null_token_counts, profiling_sql.NULL_TOKEN_COUNTS_SQL),
    "daily_arrivals": (jobs.daily_arrivals, profiling_sql.DAILY_ARRIVALS_SQL),
    "raw_quality_profile": (jobs.raw_quality_profile, profiling_sql.RAW_QUALITY_PROFILE_SQL),
    "customer_revenue_rebuild": (jobs.customer_revenue_rebuild, revenue_sql.CUSTOMER_REVENUE_REBUILD_SQL),
    "customer_revenue_exact_cents": (
        jobs.customer_revenue_exact_cents,
        revenue_sql.CUSTOMER_REVENUE_EXACT_CENTS_SQL,
    ),
    "revenue_ranking": (jobs.revenue_ranking, revenue_sql.REVENUE_RANKING_SQL),
    "top_customers_by_revenue": (jobs.top_customers_by_revenue, revenue_sql.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "revenue_merge_changes": (jobs.revenue_merge_changes, revenue_sql.REVENUE_MERGE_CHANGES_SQL),
    "stale_revenue_rows": (jobs.stale_revenue_rows, revenue_sql.STALE_REVENUE_ROWS_SQL),
    "loaded_table_counts": (jobs.loaded_table_counts, revenue_sql.LOADED_TABLE_COUNTS_SQL),
    "etl_load": (jobs.etl_load, revenue_sql.ETL_LOAD_SQL),
    "rejected_rows_quarantine": (jobs.rejected_rows_quarantine, quarantine_sql.REJECTED_ROWS_QUARANTINE_SQL),
    "stage_row_counts": (jobs.stage_row_counts, quarantine_sql.STAGE_ROW_COUNTS_SQL),
    "required_column_nulls": (jobs.required_column_nulls, quarantine_sql.REQUIRED_COLUMN_NULLS_SQL),
    "raw_csv_ingest": (jobs.raw_csv_ingest, exports_sql.RAW_CSV_INGEST_SQL),
    "export_loaded_transactions_csv": (
        jobs.export_loaded_transactions_csv,
        exports_sql.EXPORT_LOADED_TRANSACTIONS_CSV_SQL,
    ),
    "incremental_transaction_load": (jobs.incremental_transaction_load, feed_sql.INCREMENTAL_TRANSACTION_LOAD_SQL),
    "category_revenue_share_by_month": (
        jobs.category_revenue_share_by_month,
        reports_sql.CATEGORY_REVENUE_SHARE_BY_MONTH_SQL,
    ),
    "arrival_lag_distribution": (jobs.arrival_lag_distribution, reports_sql.ARRIVAL_LAG_DISTRIBUTION_SQL),
    "revenue_by_domain_month": (jobs.revenue_by_domain_month, reports_sql.REVENUE_BY_DOMAIN_MONTH_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_dir, duck, name):
    job, sql = CASES[name]
    df = job(spark, small_dir)
    got = df.collect()
    want = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.execute(sql).description]
    assert df.columns == cols, f"columns {df.columns} vs {cols}"
    ok, message = same_rows(got, want)
    assert ok, message
