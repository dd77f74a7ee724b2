"""Data-quality profiles of the raw exports.

These reports look at the exports *before* cleaning: how values are spelled,
which defects occur how often, where keys repeat.  Each is a single pass of
row-wise expressions followed by grouped counts, so they scale with the
exports like the cleaning itself.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.categories import standardize_category
from tillroll.functions.dates import (
    DEFAULT_AS_OF,
    MISSING,
    UNPARSEABLE,
    YEAR_OUT_OF_RANGE,
    date_status,
    digit_layout,
    parse_lenient_date,
)
from tillroll.functions.email import VALID, email_status
from tillroll.functions.missing import NULL_TOKENS
from tillroll.functions.numbers import number_status, parse_number
from tillroll.operators.components import connected_components
from tillroll.operators.integrity import flag_references
from tillroll.operators.totals import with_grand_total
from tillroll.plans.cleaning import TRANSACTION_DATA_COLUMNS, clean_products, products_id_unique, products_standardized
from tillroll.sources.raw import RAW_TEXT_COLUMNS

DAY_MICROS = 86_400_000_000


def email_validity_flags(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select("row_pos", "customer_id", "email", email_status("email").alias("email_status"))


def standardized_categories(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(
        "row_pos", "product_id", "category", standardize_category("category").alias("standard_category")
    )


def category_spelling_counts(raw_products: DataFrame) -> DataFrame:
    counts = raw_products.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return (
        with_grand_total(counts, "n_rows", "__all")
        .select("category", "n_rows", (F.col("n_rows") / F.col("__all")).alias("share"))
        .orderBy(F.col("n_rows").desc(), F.col("category").asc())
    )


def parsed_transaction_dates(raw_transactions: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    parsed = raw_transactions.select("row_pos", "transaction_id", "date").withColumn(
        "parsed_date", parse_lenient_date("date")
    )
    return parsed.withColumn("date_status", date_status("date", "parsed_date", as_of))


def date_defect_counts(raw_transactions: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return (
        parsed_transaction_dates(raw_transactions, as_of)
        .groupBy("date_status", digit_layout("date").alias("layout"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def parsed_amounts(raw_transactions: DataFrame) -> DataFrame:
    return raw_transactions.select(
        "row_pos",
        "transaction_id",
        F.col("amount").alias("amount_text"),
        parse_number("amount").alias("amount"),
        number_status("amount").alias("amount_status"),
    )


def parsed_prices(raw_products: DataFrame) -> DataFrame:
    return raw_products.select(
        "row_pos",
        "product_id",
        F.col("price").alias("price_text"),
        parse_number("price").alias("price"),
        number_status("price").alias("price_status"),
    )


def exact_duplicate_groups(raw_transactions: DataFrame) -> DataFrame:
    """Groups of rows identical in all five data columns (NULL equals NULL)."""
    return (
        raw_transactions.groupBy(*TRANSACTION_DATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_pos").alias("first_row_pos"))
        .where(F.col("n_rows") >= 2)
        .withColumn("extra_copies", F.col("n_rows") - 1)
    )


def conflicting_transaction_ids(raw_transactions: DataFrame) -> DataFrame:
    version = F.struct("customer_id", "product_id", "amount", "date")
    return (
        raw_transactions.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(version).alias("n_versions"),
            F.min("row_pos").alias("first_row_pos"),
        )
        .where(F.col("n_versions") > 1)
    )


def product_category_conflicts(raw_products: DataFrame) -> DataFrame:
    """Product ids whose raw rows disagree on the standard category or the price.

    ``kept_*`` describe the id's first row, the one de-duplication keeps;
    ``loaded`` tells whether that row also passes the later cleaning rules.
    """
    versions = products_standardized(raw_products).where(F.col("product_id").isNotNull())
    versions = versions.withColumn("price", parse_number("price_text"))

    def distinct(column: str) -> F.Column:
        return F.count_distinct(column) + F.max(F.col(column).isNull().cast("long"))

    conflicts = (
        versions.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            distinct("category").alias("n_categories"),
            distinct("price").alias("n_prices"),
            F.min(F.struct("row_pos", "category", "price")).alias("__kept"),
        )
        .where((F.col("n_categories") > 1) | (F.col("n_prices") > 1))
    )
    return flag_references(conflicts, {"product_id": clean_products(raw_products)}).select(
        "product_id",
        "n_rows",
        "n_categories",
        "n_prices",
        F.col("__kept.row_pos").alias("kept_row_pos"),
        F.col("__kept.category").alias("kept_category"),
        F.col("__kept.price").alias("kept_price"),
        F.col("product_id_found").alias("loaded"),
    )


def product_name_category_duplicates(raw_products: DataFrame) -> DataFrame:
    """(name, standard category) groups that the product de-duplication collapses.

    The output lists every dropped product id, so each group's ids are
    gathered into one array; the array is the result itself.
    """
    ordered = F.array_sort(F.collect_list(F.struct("row_pos", "product_id")))
    grouped = (
        products_id_unique(raw_products)
        .groupBy("name", "category")
        .agg(F.count(F.lit(1)).alias("n_products"), ordered.alias("__ids"))
        .where(F.col("n_products") >= 2)
    )
    return grouped.select(
        "name",
        "category",
        "n_products",
        F.col("__ids")[0]["product_id"].alias("kept_product_id"),
        F.transform(F.slice("__ids", 2, F.size("__ids") - 1), lambda s: s["product_id"]).alias(
            "dropped_product_ids"
        ),
    )


def valid_email_rows(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.where(email_status("email") == VALID).withColumn("email_folded", F.lower("email"))


def shared_email_customers(raw_customers: DataFrame) -> DataFrame:
    return (
        valid_email_rows(raw_customers)
        .groupBy("email_folded")
        .agg(
            F.count_distinct("customer_id").alias("n_customer_ids"),
            F.count_distinct("email").alias("n_spellings"),
            F.min_by("customer_id", "row_pos").alias("first_customer_id"),
        )
        .where(F.col("n_customer_ids") >= 2)
    )


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Customer ids linked through shared (case-folded) valid emails."""
    links = valid_email_rows(raw_customers).select("customer_id", "email_folded")
    labels = connected_components(links, "customer_id", "email_folded", "cluster_id")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    emails = (
        links.join(labels, "customer_id")
        .groupBy("cluster_id")
        .agg(F.count_distinct("email_folded").alias("n_emails"))
    )
    return labels.join(sizes, "cluster_id").join(emails, "cluster_id").select(
        "customer_id", "cluster_id", "cluster_size", "n_emails"
    )


def duplicate_key_report(
    raw_customers: DataFrame, raw_products: DataFrame, raw_transactions: DataFrame
) -> DataFrame:
    keys = [
        ("raw_customers", raw_customers, "customer_id"),
        ("raw_customers", raw_customers, "email"),
        ("raw_products", raw_products, "product_id"),
        ("raw_transactions", raw_transactions, "transaction_id"),
    ]
    parts = []
    for table, df, key in keys:
        parts.append(
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_pos").alias("first_row_pos"))
            .where(F.col("n_rows") >= 2)
            .select(
                F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "n_rows", "first_row_pos"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stack(agg_row: DataFrame, table: str, columns: list[str], metrics: list[str]) -> DataFrame:
    """Turns one wide aggregate row into one row per column (``<col>__<metric>`` fields)."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").alias(m) for m in metrics]) for c in columns
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("s")).select(
        F.lit(table).alias("table_name"), "s.*"
    )


def null_token_counts(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw text column: rows, NULLs, empty strings, blanks and null-token texts."""
    parts = []
    for table, df in raws.items():
        columns = list(RAW_TEXT_COLUMNS[table])
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in columns:
            col = F.col(c)
            aggs += [
                F.count_if(col.isNull()).alias(f"{c}__n_null"),
                F.count_if(col == F.lit("")).alias(f"{c}__n_empty"),
                F.count_if(col.rlike(r"(?U)^\s+$")).alias(f"{c}__n_blank"),
                F.count_if(col.isin(*NULL_TOKENS)).alias(f"{c}__n_token"),
            ]
        agg = df.agg(*aggs)
        for c in columns:
            agg = agg.withColumn(f"{c}__n_rows", F.col("__rows"))
        parts.append(_stack(agg, table, columns, ["n_rows", "n_null", "n_empty", "n_blank", "n_token"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", *[F.col(m).cast("bigint").alias(m) for m in ["n_rows", "n_null", "n_empty", "n_blank", "n_token"]]
    )


def approx_distinct_counts(raws: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per raw column: exact rows and NULLs, HyperLogLog++ distinct estimate.

    Each row is unpivoted into one (column, value) pair per column, and the
    pairs are aggregated per column.  One sketch per group keeps the
    aggregation buffer small, where one row holding a sketch for every
    column would carry tens of thousands of buffer fields.  Values are
    compared as text, which is one-to-one within a column's type.
    """
    parts = []
    for table, df in raws.items():
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in df.columns])
        )
        parts.append(
            df.select(pairs.alias("p"))
            .select("p.*")
            .groupBy("column_name")
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("v").isNull()).alias("n_nulls"),
                F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct"),
            )
            .select(F.lit(table).alias("table_name"), "column_name", "n_rows", "n_nulls", "approx_distinct")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def arrival_day(col: str = "arrived_at") -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(DAY_MICROS)).cast("int"))


def daily_arrivals(raw_transactions: DataFrame, late_after_days: int = 7) -> DataFrame:
    parsed = raw_transactions.select(arrival_day().alias("arrival_day"), parse_lenient_date("date").alias("__d"))
    return parsed.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("__d").isNotNull()).alias("n_parsed"),
        F.count_if(F.datediff("arrival_day", "__d") > late_after_days).alias("n_late"),
    )


def raw_quality_profile(
    raw_customers: DataFrame, raw_products: DataFrame, raw_transactions: DataFrame, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """(dataset, metric, detail, value) rows describing defects in the raw exports."""

    def metric_rows(dataset: str, agg: DataFrame, metrics: list[str]) -> DataFrame:
        structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics]
        return agg.select(F.explode(F.array(*structs)).alias("s")).select(
            F.lit(dataset).alias("dataset"), "s.metric", F.lit(None).cast("string").alias("detail"), "s.value"
        )

    cust = raw_customers.select(email_status("email").alias("st")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("st") == "missing").alias("missing_email"),
        F.count_if(F.col("st") != VALID).alias("invalid_email"),
    )
    prod = raw_products.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("category").alias("category_spellings")
    )
    spellings = (
        raw_products.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("value"))
        .select(
            F.lit("products").alias("dataset"),
            F.lit("category_count").alias("metric"),
            F.col("category").alias("detail"),
            F.col("value").cast("bigint").alias("value"),
        )
    )
    dstat = date_status("date", None, as_of)
    tx = raw_transactions.select(dstat.alias("st")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("st") == MISSING).alias("missing_date"),
        F.count_if(F.col("st").isin(MISSING, UNPARSEABLE, YEAR_OUT_OF_RANGE)).alias("invalid_date"),
    )
    dups = exact_duplicate_groups(raw_transactions).agg(
        F.coalesce(F.sum("extra_copies"), F.lit(0)).alias("duplicate_rows")
    )
    return (
        metric_rows("customers", cust, ["rows", "missing_email", "invalid_email"])
        .unionByName(metric_rows("products", prod, ["rows", "category_spellings"]))
        .unionByName(spellings)
        .unionByName(metric_rows("transactions", tx, ["rows", "missing_date", "invalid_date"]))
        .unionByName(metric_rows("transactions", dups, ["duplicate_rows"]))
    )


__all__ = [
    "email_validity_flags",
    "standardized_categories",
    "category_spelling_counts",
    "parsed_transaction_dates",
    "date_defect_counts",
    "parsed_amounts",
    "parsed_prices",
    "exact_duplicate_groups",
    "conflicting_transaction_ids",
    "product_category_conflicts",
    "product_name_category_duplicates",
    "shared_email_customers",
    "customer_identity_clusters",
    "duplicate_key_report",
    "null_token_counts",
    "approx_distinct_counts",
    "daily_arrivals",
    "raw_quality_profile",
]
