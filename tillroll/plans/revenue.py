"""Revenue per customer and the keyed merge into the stored revenue table.

Revenue is the sum of loaded transaction amounts per cleaned customer, with
0.0 for customers without purchases.  Amounts are summed per customer
*before* joining the customers: customer ids are unique after cleaning, so
the result is the same as grouping the left join, but the aggregation is
combined map-side (a customer holding a tenth of all rows adds one partial
sum per task to the shuffle) and the join then pairs one row with one row.

The stored table is refreshed by a keyed merge ("insert or replace"): every
fresh row replaces the stored row with the same customer id; stored rows of
customers that are no longer fresh stay untouched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from pyspark.sql import types as T

from tillroll.functions.money import CENTS, format_money, round_cents
from tillroll.operators.integrity import repeated_keys
from tillroll.operators.ranking import position_desc, top_k
from tillroll.session import stored
from tillroll.sources.store import TableStore

REVENUE_TABLE = "customer_revenue"
REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("total_transaction_amount", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
REVENUE_COLUMNS = tuple(f.name for f in REVENUE_SCHEMA.fields)


def amount_per_customer(loaded: DataFrame) -> DataFrame:
    return loaded.groupBy("customer_id").agg(exact_sum("amount").alias("__total"))


def fresh_revenue(clean_customers: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per cleaned customer: id, name, email and total amount (0.0 if none)."""
    return clean_customers.join(amount_per_customer(loaded), "customer_id", "left").select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.coalesce(F.col("__total"), F.lit(0.0)).alias("total_transaction_amount"),
    )


def exact_cents_revenue(clean_customers: DataFrame, loaded: DataFrame) -> DataFrame:
    """As :func:`fresh_revenue`, summing amounts rounded to cents as exact decimals.

    Decimal addition is associative, so the totals do not depend on how rows
    are partitioned or ordered.
    """
    per_customer = loaded.groupBy("customer_id").agg(F.sum(round_cents("amount")).alias("__cents"))
    return clean_customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.coalesce(F.col("__cents"), F.lit(0).cast(CENTS)).cast(CENTS).alias("total_cents_amount"),
    )


def merge_revenue(stored: DataFrame, fresh: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """Keyed merge: fresh rows (stamped ``run_time``) plus stored rows without a fresh row.

    A full join, because it leaves a stored table that is clustered by customer
    where it is: only the fresh rows are shuffled.
    """
    values = REVENUE_COLUMNS[1:]
    stamped = fresh.withColumn("created_at", F.lit(run_time).cast("timestamp"))
    sides = (rows.select("customer_id", F.struct(*values).alias(name)) for name, rows in (("old", stored), ("new", stamped)))
    return next(sides).join(next(sides), "customer_id", "full").select("customer_id", F.coalesce("new", "old").alias("row")).select("customer_id", "row.*")


def merge_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """How the merge treats every customer: inserted, updated, unchanged or kept_stale."""
    old = stored.select(
        "customer_id",
        F.col("customer_name").alias("__old_name"),
        F.col("customer_email").alias("__old_email"),
        F.col("total_transaction_amount").alias("old_amount"),
        F.lit(True).alias("__in_old"),
    )
    new = fresh.select(
        "customer_id",
        F.col("customer_name").alias("__new_name"),
        F.col("customer_email").alias("__new_email"),
        F.col("total_transaction_amount").alias("new_amount"),
        F.lit(True).alias("__in_new"),
    )
    both = old.join(new, "customer_id", "full")
    same = (
        F.col("__old_name").eqNullSafe(F.col("__new_name"))
        & F.col("__old_email").eqNullSafe(F.col("__new_email"))
        & F.col("old_amount").eqNullSafe(F.col("new_amount"))
    )
    action = (
        F.when(F.col("__in_old").isNull(), F.lit("inserted"))
        .when(F.col("__in_new").isNull(), F.lit("kept_stale"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return both.select("customer_id", action.alias("action"), "old_amount", "new_amount")


def stale_rows(stored: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Stored revenue rows of customers that are no longer among the cleaned ones."""
    return stored.select(*REVENUE_COLUMNS).join(clean_customers.select("customer_id"), "customer_id", "left_anti")


def ranking(revenue: DataFrame) -> DataFrame:
    """Every row with its competition position by total, highest first."""
    ranked = position_desc(revenue, "total_transaction_amount", "position")
    return ranked.select("position", "customer_id", "customer_name", "total_transaction_amount").orderBy(
        F.col("total_transaction_amount").desc(), F.col("customer_id").asc()
    )


def top_customers(revenue: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest totals, with the total formatted as money."""
    best = top_k(revenue, [F.col("total_transaction_amount").desc(), F.col("customer_id").asc()], k)
    return best.select(
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "customer_name",
        "customer_email",
        "total_transaction_amount",
        format_money("total_transaction_amount").alias("amount_text"),
    )


def balance_check(loaded: DataFrame, fresh: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row: loaded amount against revenue total, PASS when they agree."""
    loaded_sum = loaded.agg(exact_sum("amount").alias("loaded_amount"), F.lit(1).alias("__k"))
    revenue_sum = fresh.agg(
        exact_sum("total_transaction_amount").alias("revenue_amount"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("total_transaction_amount") == 0.0).alias("customers_with_zero"),
        F.lit(1).alias("__k"),
    )
    both = loaded_sum.join(revenue_sum, "__k")
    la = F.coalesce(F.col("loaded_amount"), F.lit(0.0))
    ra = F.coalesce(F.col("revenue_amount"), F.lit(0.0))
    agree = F.abs(la - ra) <= F.lit(tolerance) * F.greatest(F.abs(la), F.abs(ra), F.lit(1e-300))
    return both.select(
        la.alias("loaded_amount"),
        ra.alias("revenue_amount"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("customers_with_zero").cast("bigint").alias("customers_with_zero"),
        F.when(agree | (la == ra), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


class RepeatedKeyError(ValueError):
    pass


def _check_unique(revenue: DataFrame) -> None:
    if repeated_keys(revenue, "customer_id").limit(1).count() > 0:
        raise RepeatedKeyError("fresh revenue repeats a customer_id")


def refresh_revenue_table(store: TableStore, fresh: DataFrame, run_time: _dt.datetime) -> dict:
    """Creates the revenue table when absent, merges ``fresh`` into it, publishes.

    ``fresh`` is computed once, into a written copy that the check and the
    merge read.  Fails before publishing when it repeats a customer id.  Returns
    the published version and the row count read back from the stored table.
    """
    store.create_if_absent(REVENUE_TABLE, REVENUE_SCHEMA)
    fresh = stored(fresh, "fresh-revenue")
    _check_unique(fresh)
    merged = merge_revenue(store.read(REVENUE_TABLE), fresh, run_time)
    published = store.replace(REVENUE_TABLE, merged, clustered_by="customer_id")
    published["n_rows"] = store.read(REVENUE_TABLE).count()
    return published


def rebuild_revenue_table(store: TableStore, fresh: DataFrame, run_time: _dt.datetime) -> dict:
    """Full-refresh write of the revenue table from ``fresh`` alone.

    The new version is written, checked for repeated customer ids and only then published.
    """
    stamped = fresh.withColumn("created_at", F.lit(run_time).cast("timestamp"))
    published = store.stage(REVENUE_TABLE, stamped.select(*REVENUE_COLUMNS), clustered_by="customer_id")
    _check_unique(store.spark.read.schema(REVENUE_SCHEMA).parquet(published["path"]))
    store.publish([published])
    published["n_rows"] = store.read(REVENUE_TABLE).count()
    return published
