"""Tables and reports built from the loaded transactions for analysts outside the load.

Joins with customers and products go through :func:`with_parent`, which keeps
the rows of a very frequent customer divisible.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.dedup import keep_first
from tillroll.operators.integrity import keep_referenced, with_parent
from tillroll.plans.cleaning import customers_email_valid
from tillroll.session import stored
from tillroll.sources.store import TableStore

SALES_TABLE = "sales_detail"
SALES_MONTH = "sales_month"
ACTIVE_DAYS = (1, 7, 30)


def sales_detail(loaded: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each loaded transaction beside its customer's and its product's details."""
    people = customers.select("customer_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"))
    goods = products.select("product_id", F.col("name").alias("product_name"), "category", F.col("price").alias("product_price"))
    return with_parent(with_parent(loaded, people, "customer_id"), goods, "product_id").select(
        "transaction_id", "transaction_date", "customer_id", "customer_name", "customer_email",
        "product_id", "product_name", "category", "product_price", "amount",
    )


def replace_sales_table(store: TableStore, detail: DataFrame) -> DataFrame:
    """Stores ``detail`` divided by calendar month in place of the last table, and reads it back.

    Rows are dealt by ranges of month and id, so a month gets few files and a
    busy one is still written by several tasks.
    """
    monthly = detail.withColumn(SALES_MONTH, F.date_format("transaction_date", "yyyy-MM"))
    version = store.reserve(SALES_TABLE)
    monthly.repartitionByRange(SALES_MONTH, "transaction_id").write.partitionBy(SALES_MONTH).parquet(version["path"])
    store.publish([version])
    return store.spark.read.schema(monthly.schema).parquet(*store.paths(SALES_TABLE)).select(detail.columns)


def changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``change`` (insert, update or delete) and the new row, or the old one of a delete, for each ``key`` that differs.

    Both tables hold each key once; null is a key like any other.
    """
    sides = [rows.select(F.struct(*before.columns).alias(name)) for name, rows in (("old", before), ("new", after))]
    both = sides[0].join(sides[1], F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")), "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*")


def pseudonymised(loaded: DataFrame, products: DataFrame, secret: str) -> DataFrame:
    """Loaded transactions with their category, and a keyed pseudonym instead of the customer.

    The pseudonym is the HMAC-SHA256 of the customer id under ``secret``.  It
    is computed in Python, because Spark writes the literals of an expression
    to its plans and event logs, and the secret would be one.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()

    @F.pandas_udf("string")
    def customer_key(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(lambda one: hmac.digest(key, one.encode(), hashlib.sha256).hex())

    keyed = loaded.withColumn("customer_key", customer_key("customer_id")).drop("customer_id")
    return with_parent(keyed, products.select("product_id", "category"), "product_id").select(
        "transaction_id", "customer_key", "product_id", "category", "amount", "transaction_date"
    )


def customer_owners(raw_customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``owner``: the cleaned customer who stands for it.

    A cleaned customer stands for themselves.  Any other id with a valid email
    belongs to the customer who used the email of its first valid row first.
    """
    valid = customers_email_valid(raw_customers).select("customer_id", "email", "row_pos")
    by_email = keep_first(valid, ["email"]).select("email", F.col("customer_id").alias("owner")).where("owner is not null")
    by_id = keep_first(valid.where("customer_id is not null"), ["customer_id"]).select("customer_id", "email")
    cleaned = by_email.select(F.col("owner").alias("customer_id")).distinct().withColumn("cleaned", F.lit(True))
    owned = with_parent(by_id, by_email, "email", "left").join(cleaned, "customer_id", "left")
    owner = F.when(F.col("cleaned"), F.col("customer_id")).otherwise(F.col("owner"))
    return owned.select("customer_id", owner.alias("owner")).where("owner is not null")


def merged_customer_transactions(transactions: DataFrame, owners: DataFrame, products: DataFrame) -> DataFrame:
    """Clean transactions of known products, each under the customer who owns its id."""
    sold = keep_referenced(transactions, {"product_id": products})
    return with_parent(sold, owners, "customer_id").select(
        "transaction_id", F.col("owner").alias("customer_id"), F.col("customer_id").alias("source_customer_id"),
        "product_id", "amount", "transaction_date", (F.col("owner") != F.col("customer_id")).alias("merged"),
    )


def baskets(loaded: DataFrame) -> DataFrame:
    """The different products of every customer."""
    return loaded.select("customer_id", "product_id").distinct()


PAIRS_PER_TASK = 2_000_000
BLOCK_PRODUCTS = 1_000  # of one basket; pairs of larger baskets are built block by block, in several tasks


def products_bought_together(baskets: DataFrame, min_customers: int = 5, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that at least ``min_customers`` baskets hold, with their lift.

    Each product sets its ``min_customers - 1`` largest baskets aside.  Of the
    baskets that hold a pair often enough, the smallest is then set aside by
    neither product, so pairs are built from the other baskets alone.  What was
    set aside is looked up for those found.  A customer who bought nearly
    everything thus costs a few rows for each product, not one for each pair.
    ``baskets`` is read several times and should be a stored table.
    """
    if min_customers < 1:
        raise ValueError("min_customers must be at least 1")
    # Numbered by size, so the larger number belongs to a basket at least as large.
    sizes = baskets.groupBy("customer_id").count().orderBy("count").select("customer_id", F.monotonically_increasing_id().alias("basket"))
    sizes = stored(sizes, "numbered-baskets")
    held = stored(with_parent(baskets, sizes, "customer_id").select("basket", "product_id"), "held-products")
    counts = held.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_customers)
    largest = Window.partitionBy("product_id").orderBy(F.desc("basket"))
    top = held.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= min_customers)
    top = top.groupBy("product_id").agg(  # the limit is the largest basket that is not set aside
        F.min("basket").alias("limit"), F.collect_list(F.when(F.col("place") < min_customers, F.col("basket"))).alias("aside")
    )
    goods = stored(counts.join(top, "product_id"), "products")
    sides = {x: goods.select(*(F.col(c).alias(f"{c}_{x}") for c in ("product_id", "n", "limit", "aside"))) for x in "ab"}

    others = with_parent(held, goods.drop("n"), "product_id").where("basket <= limit")
    blocks = others.groupBy("basket").agg(F.count("*").alias("left"), F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    others = stored(with_parent(others, blocks, "basket"), "paired-baskets")
    tasks = 1 + int(others.agg(F.sum("left")).first()[0] or 0) // (2 * PAIRS_PER_TASK)
    own, every = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    keys = ["basket", "block_a", "block_b"]
    first, second = (
        others.select("basket", *(F.col(c).alias(f"{c}_{x}") for c in ("product_id", "limit", "aside")), own.alias(f"block_{x}"), every.alias(f"block_{y}")).repartition(tasks, *keys)
        for x, y in ("ab", "ba")
    )
    # A basket that both products set aside holds both.  One that only the first sets aside may hold the second if it is within the second's limit.
    shared = F.size(F.array_intersect("aside_a", "aside_b"))
    open_a, open_b = F.expr("filter(aside_a, one -> one <= limit_b)"), F.expr("filter(aside_b, one -> one <= limit_a)")
    built = first.join(second.hint("merge"), keys).where("product_id_a < product_id_b")
    built = built.select("product_id_a", "product_id_b", shared.alias("shared"), (F.size(open_a) + F.size(open_b)).alias("open"))
    pairs = built.groupBy("product_id_a", "product_id_b", "shared", "open").count().withColumn("known", F.col("count") + F.col("shared"))
    pairs = pairs.where(F.col("known") + F.col("open") >= min_customers).select("product_id_a", "product_id_b", "known")
    for x in "ab":
        pairs = with_parent(pairs, sides[x], f"product_id_{x}")
    pairs = stored(pairs.withColumns({"open_a": open_a, "open_b": open_b}).drop("limit_a", "limit_b", "aside_a", "aside_b"), "product-pairs")
    asked = (pairs.select("product_id_a", "product_id_b", F.explode(f"open_{x}").alias("basket"), F.col(f"product_id_{y}").alias("product_id")) for x, y in ("ab", "ba"))
    found = reduce(DataFrame.union, asked).join(held, ["basket", "product_id"], "left_semi").groupBy("product_id_a", "product_id_b").agg(F.count("*").alias("found"))
    n_both = F.col("known") + F.coalesce("found", F.lit(0))
    counted = pairs.join(found, ["product_id_a", "product_id_b"], "left").withColumn("n_customers", n_both.cast("long")).where(F.col("n_customers") >= min_customers)
    lift = F.col("n_customers").cast("double") * F.col("all_baskets") / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.join(F.broadcast(sizes.agg(F.count("*").alias("all_baskets")))).select(  # one row
        "product_id_a", "product_id_b", "n_customers", F.col("n_a").alias("n_customers_a"), F.col("n_b").alias("n_customers_b"), lift.alias("lift")
    )


def rolling_active_customers(loaded: DataFrame, widths: Sequence[int] = ACTIVE_DAYS) -> DataFrame:
    """For every day, the distinct customers who bought in the last ``widths`` days.

    A purchase keeps its customer active until the window has passed or the
    next purchase takes over.  So each counts one in on its day and one out at
    that end, and a running sum over the days gives distinct customers.
    """
    names = [f"active_{w}d" for w in widths]
    days = loaded.select("customer_id", F.col("transaction_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    starts = F.struct("day", *(F.lit(1).alias(n) for n in names))
    ends = [
        F.struct(F.least(F.date_add("day", w), "following").alias("day"), *(F.lit(-int(n == name)).alias(n) for n in names))
        for w, name in zip(widths, names)
    ]
    changes = days.withColumn("following", following).select(F.inline(F.array(starts, *ends)))
    changes = changes.groupBy("day").agg(*(F.sum(n).alias(n) for n in names))
    calendar = loaded.agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each calendar day
    return calendar.join(changes, "day", "left").select("day", *(F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names))
