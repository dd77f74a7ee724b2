"""Small hand-built raw exports for rule tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.raw import RAW_SCHEMAS

LANDED = dt.datetime(2024, 6, 1, 12, 0, 0)


def customers(spark: SparkSession, rows) -> DataFrame:
    """rows: (customer_id, name, email); row_pos is the list position."""
    return spark.createDataFrame(
        [(c, n, e, i) for i, (c, n, e) in enumerate(rows)], RAW_SCHEMAS["raw_customers"]
    )


def products(spark: SparkSession, rows) -> DataFrame:
    """rows: (product_id, name, category, price)."""
    return spark.createDataFrame(
        [(p, n, c, pr, i) for i, (p, n, c, pr) in enumerate(rows)], RAW_SCHEMAS["raw_products"]
    )


def transactions(spark: SparkSession, rows) -> DataFrame:
    """rows: (transaction_id, customer_id, product_id, amount, date[, arrived_at])."""
    out = []
    for i, r in enumerate(rows):
        arrived = r[5] if len(r) > 5 else LANDED
        out.append((r[0], r[1], r[2], r[3], r[4], i, arrived))
    return spark.createDataFrame(out, RAW_SCHEMAS["raw_transactions"])
