"""Reports over the loaded transactions and the cleaned dimensions.

All reports aggregate first and join afterwards wherever the join key is
unique on the dimension side, so a customer or product holding a large share
of the transactions is combined map-side instead of being shipped whole to
one task.  Distinct counts (``n_customers``) are exact unless a report's name
says it estimates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum

from tillroll.functions.dates import DEFAULT_AS_OF
from tillroll.operators.integrity import flag_references
from tillroll.operators.ranking import top_k, top_k_per_group
from tillroll.operators.totals import with_grand_total

DAY_MICROS = 86_400_000_000


def month_start(col: str = "transaction_date") -> F.Column:
    return F.trunc(F.col(col), "month")


def with_category(loaded: DataFrame, products: DataFrame) -> DataFrame:
    return loaded.join(products.select("product_id", "category"), "product_id")


def revenue_by_category(loaded: DataFrame, products: DataFrame) -> DataFrame:
    return (
        with_category(loaded, products)
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count_distinct("customer_id").alias("n_customers"),
            exact_sum("amount").alias("revenue"),
        )
        .withColumn("avg_amount", F.col("revenue") / F.col("n_transactions"))
    )


def revenue_by_month(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy(month_start().alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_distinct("customer_id").alias("n_customers"),
        exact_sum("amount").alias("revenue"),
    )


def revenue_by_customer_month(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("customer_id", month_start().alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_transactions"), exact_sum("amount").alias("revenue")
    )


def product_revenue_summary(products: DataFrame, loaded: DataFrame) -> DataFrame:
    sales = loaded.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_distinct("customer_id").alias("__buyers"),
        exact_sum("amount").alias("__revenue"),
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
    )
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "name",
        "category",
        "price",
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce(F.col("__buyers"), F.lit(0)).cast("bigint").alias("n_customers"),
        F.coalesce(F.col("__revenue"), F.lit(0.0)).alias("revenue"),
        "first_sale",
        "last_sale",
    )


def top_products_by_revenue(summary: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(summary, [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return best.select(F.col("rank").cast("int").alias("rank"), "product_id", "name", "category", "revenue")


def top_customers_per_category(loaded: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    spend = with_category(loaded, products).groupBy("category", "customer_id").agg(exact_sum("amount").alias("spend"))
    best = top_k_per_group(spend, ["category"], [F.col("spend").desc(), F.col("customer_id").asc()], k)
    return best.select("category", F.col("rank").cast("int").alias("rank"), "customer_id", "spend")


def customer_purchase_span(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.count_distinct("transaction_date").alias("n_days"),
        F.avg("amount").alias("avg_amount"),
    )


def category_price_summary(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def customer_purchase_counts(customers: DataFrame, loaded: DataFrame) -> DataFrame:
    per_customer = loaded.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_distinct("product_id").alias("__products"),
        exact_sum("amount").alias("__total"),
    )
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce(F.col("__products"), F.lit(0)).cast("bigint").alias("n_products"),
        F.coalesce(F.col("__total"), F.lit(0.0)).alias("total_amount"),
    )


def customers_without_purchases(customers: DataFrame, loaded: DataFrame) -> DataFrame:
    return customers.join(loaded.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", "name", "email"
    )


def customer_churn_flags(
    customers: DataFrame, loaded: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, min_days: int = 365
) -> DataFrame:
    """Cleaned customers whose last loaded purchase is more than ``min_days`` before ``as_of``.

    Customers who never bought, or with a purchase dated after ``as_of``, are left out.
    """
    per_customer = loaded.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase_date"), exact_sum("amount").alias("lifetime_revenue")
    )
    days_since = F.datediff(F.lit(as_of), F.col("last_purchase_date"))
    gone = per_customer.withColumn("days_since", days_since).where(F.col("days_since") > min_days)
    return customers.join(gone, "customer_id").select(
        "customer_id", "name", "email", "last_purchase_date", "days_since", "lifetime_revenue"
    )


def purchase_count_distribution(purchase_counts: DataFrame) -> DataFrame:
    return purchase_counts.groupBy("n_transactions").agg(
        F.count(F.lit(1)).alias("n_customers"), exact_sum("total_amount").alias("revenue")
    )


def email_domain(col: str) -> F.Column:
    """Text after the last ``@``, lower-cased, without one final newline."""
    return F.regexp_replace(F.lower(F.substring_index(F.col(col), "@", -1)), r"\n\z", "")


def email_domain_customer_counts(fresh_revenue: DataFrame) -> DataFrame:
    return (
        fresh_revenue.groupBy(email_domain("customer_email").alias("domain"))
        .agg(F.count(F.lit(1)).alias("n_customers"), exact_sum("total_transaction_amount").alias("revenue"))
        .orderBy(F.col("n_customers").desc(), F.col("domain").asc())
    )


def future_dated(loaded: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return loaded.where(F.col("transaction_date") > F.lit(as_of)).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        F.datediff(F.col("transaction_date"), F.lit(as_of)).cast("int").alias("days_ahead"),
    )


def partial_duplicates(loaded: DataFrame) -> DataFrame:
    return (
        loaded.groupBy("customer_id", "product_id", "amount")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count_distinct("transaction_id").alias("__ids"),
            F.count_distinct("transaction_date").alias("n_dates"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
        .where(F.col("__ids") >= 2)
        .select(
            "customer_id",
            "product_id",
            "amount",
            "n_transactions",
            "n_dates",
            "first_date",
            "last_date",
            (F.col("amount") * F.col("n_transactions")).alias("total_amount"),
        )
    )


def first_purchase_cohorts(loaded: DataFrame) -> DataFrame:
    """Buyers and revenue per (first-purchase month, activity month).

    The first month per customer is a grouped minimum (one row per customer)
    joined back on the customer id, rather than a window over each customer's
    rows, so the largest customer is never held in one task.
    """
    cohorts = loaded.groupBy("customer_id").agg(F.trunc(F.min("transaction_date"), "month").alias("cohort_month"))
    activity = loaded.select("customer_id", month_start().alias("month_start"), "amount")
    return (
        activity.join(cohorts, "customer_id")
        .groupBy("cohort_month", "month_start")
        .agg(F.count_distinct("customer_id").alias("n_customers"), exact_sum("amount").alias("revenue"))
        .select(
            "cohort_month",
            "month_start",
            F.months_between("month_start", "cohort_month").cast("int").alias("months_since"),
            "n_customers",
            "revenue",
        )
    )


def late_arrivals(loaded_staged: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Loaded rows whose kept raw row landed more than ``min_lag_days`` after its date.

    Time arithmetic is on absolute microseconds, so the result does not depend
    on the session time zone.
    """
    start = F.unix_date("transaction_date").cast("bigint") * F.lit(DAY_MICROS)
    elapsed = F.unix_micros("arrived_at") - start
    return loaded_staged.where(elapsed > F.lit(min_lag_days * DAY_MICROS)).select(
        "transaction_id",
        "transaction_date",
        "arrived_at",
        F.floor(elapsed / F.lit(DAY_MICROS)).cast("bigint").alias("lag_days"),
    )


def orphan_transactions(clean_tx: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    flagged = flag_references(clean_tx, {"customer_id": customers, "product_id": products})
    cust_ok, prod_ok = F.col("customer_id_found"), F.col("product_id_found")
    reason = (
        F.when(~cust_ok & ~prod_ok, F.lit("both"))
        .when(~cust_ok, F.lit("unknown_customer"))
        .when(~prod_ok, F.lit("unknown_product"))
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *clean_tx.columns, "reason"
    )


def orphan_cause_breakdown(
    orphans: DataFrame,
    clean_customers: DataFrame,
    clean_products: DataFrame,
    raw_customers: DataFrame,
    raw_products: DataFrame,
) -> DataFrame:
    flagged = flag_references(orphans, {"customer_id": clean_customers, "product_id": clean_products}, "_clean")
    flagged = flag_references(flagged, {"customer_id": raw_customers, "product_id": raw_products}, "_raw")

    def cause(key: str) -> F.Column:
        return (
            F.when(F.col(key).isNull(), F.lit("null_id"))
            .when(F.col(key + "_clean"), F.lit("ok"))
            .when(F.col(key + "_raw"), F.lit("dropped"))
            .otherwise(F.lit("unknown"))
        )

    return flagged.groupBy(
        cause("customer_id").alias("customer_cause"), cause("product_id").alias("product_cause")
    ).agg(F.count(F.lit(1)).alias("n_transactions"), exact_sum("amount").alias("amount"))


def approx_distinct_customers_by_month(loaded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (``rsd`` relative error)."""
    return loaded.groupBy(month_start().alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def approx_amount_quantiles_by_category(loaded: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 95th percentile per category from a mergeable quantile sketch."""
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        with_category(loaded, products)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_transactions"), q.alias("__q"))
        .select(
            "category",
            "n_transactions",
            *[F.col("__q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
        )
    )


def heavy_hitter_customers(loaded: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of the loaded rows.

    Counts per customer are combined map-side, so each task sends one partial
    count per customer it saw; the total is the sum of those counts, attached
    as a one-row grand total.  The counts are exact, which is within any
    estimate tolerance.
    """
    counts = loaded.groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("est_transactions"))
    with_total = with_grand_total(counts, "est_transactions", "__n")
    return with_total.where(F.col("est_transactions") >= F.lit(min_share) * F.col("__n")).select(
        "customer_id", "est_transactions", (F.col("est_transactions") / F.col("__n")).alias("share")
    )


def audit_sample(loaded: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a hash of seed and id.

    Unlike ``DataFrame.sample``, the decision depends only on the seed and the
    transaction id, never on partitioning or task retries.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("transaction_id")), F.lit(buckets))
    return loaded.where(draw < F.lit(int(round(fraction * buckets))))


def category_revenue_share_by_month(loaded: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (month, category) and its share of the month's revenue.

    Month totals come from a second grouping of the (month, category) rows,
    joined back on the month, so no window spans the whole table.
    """
    per_cell = (
        with_category(loaded, products)
        .groupBy(month_start().alias("month_start"), "category")
        .agg(F.count(F.lit(1)).alias("n_transactions"), exact_sum("amount").alias("revenue"))
    )
    per_month = per_cell.groupBy("month_start").agg(F.sum("revenue").alias("__month_revenue"))
    return per_cell.join(per_month, "month_start").select(
        "month_start",
        "category",
        "n_transactions",
        "revenue",
        F.when(F.col("__month_revenue") != 0, F.col("revenue") / F.col("__month_revenue")).alias("share"),
    )


# Arrival lag buckets: (label, lowest lag in days, highest lag in days).
LAG_BUCKETS = (
    ("before_date", None, -1),
    ("0", 0, 0),
    ("1", 1, 1),
    ("2-7", 2, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("91-365", 91, 365),
    ("366+", 366, None),
)


def arrival_lag_distribution(loaded_staged: DataFrame) -> DataFrame:
    """How long loaded transactions took to land, in whole days after the start of their date.

    One row per lag bucket that occurs: n_transactions and the share of all
    loaded rows.  Rows that landed before their own date (future-dated
    entries) form the ``before_date`` bucket.
    """
    start = F.unix_date("transaction_date").cast("bigint") * F.lit(DAY_MICROS)
    lag = F.floor((F.unix_micros("arrived_at") - start) / F.lit(DAY_MICROS))
    bucket = None
    for label, low, high in LAG_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lag >= low)
        if high is not None:
            cond = cond & (lag <= high)
        bucket = (F.when if bucket is None else bucket.when)(cond, F.lit(label))
    order = F.create_map(*[x for i, (label, _, _) in enumerate(LAG_BUCKETS) for x in (F.lit(label), F.lit(i))])
    counts = loaded_staged.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("n_transactions"))
    return (
        with_grand_total(counts, "n_transactions", "__all")
        .select(
            "lag_bucket",
            F.element_at(order, F.col("lag_bucket")).alias("bucket_order"),
            "n_transactions",
            (F.col("n_transactions") / F.col("__all")).alias("share"),
        )
        .orderBy("bucket_order")
    )


def revenue_by_domain_month(customers: DataFrame, loaded: DataFrame) -> DataFrame:
    """Revenue, transactions and buyers per email domain and calendar month.

    Transactions are summed per (customer, month) first, so the join to the
    customers' domains pairs one row per customer and month with one row per
    customer.
    """
    per_customer_month = loaded.groupBy("customer_id", month_start().alias("month_start")).agg(
        F.count(F.lit(1)).alias("__n"), exact_sum("amount").alias("__revenue")
    )
    domains = customers.select("customer_id", email_domain("email").alias("domain"))
    return (
        per_customer_month.join(domains, "customer_id")
        .groupBy("domain", "month_start")
        .agg(
            F.sum("__n").cast("bigint").alias("n_transactions"),
            F.count(F.lit(1)).alias("n_customers"),
            exact_sum("__revenue").alias("revenue"),
        )
    )
