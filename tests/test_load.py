"""The load job, the revenue merge and the table store.

All names, emails and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests import helpers as H
from tillroll.plans import revenue
from tillroll.session import shared_dir
from tillroll.sources.store import TableStore

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)
T1 = dt.datetime(2027, 1, 2, 3, 4, 5)


def new_store(spark):
    return TableStore(spark, f"{shared_dir(spark)}/test-store-{uuid.uuid4().hex[:8]}")


def sample_exports(spark, name_b="B"):
    cust = H.customers(spark, [("c1", "A", "a@x.com"), ("c2", name_b, "b@x.com"), ("c3", "C", "c@x.com")])
    prod = H.products(spark, [(1, "P", "Home", "5"), (2, "Q", "Books", "7.50")])
    tx = H.transactions(
        spark,
        [("t1", "c1", 1, "5", "2020-01-01"), ("t2", "c1", 2, "2.5", "2020-01-02"), ("t3", "c2", 1, "1", "2020-02-01")],
    )
    return cust, prod, tx


def test_upsert_replaces_matching_keys_and_keeps_others(spark):
    store = new_store(spark)
    old = spark.createDataFrame(
        [("A", "a", "a@x", 1.0, T0), ("B", "b", "b@x", 2.0, T0)], revenue.REVENUE_SCHEMA
    )
    store.replace(revenue.REVENUE_TABLE, old)
    fresh = spark.createDataFrame(
        [("B", "b", "b@x", 5.0), ("C", "c", "c@x", 3.0)],
        "customer_id string, customer_name string, customer_email string, total_transaction_amount double",
    )
    out = revenue.refresh_revenue_table(store, fresh, T1)
    assert out["n_rows"] == 3
    got = {r.customer_id: (r.total_transaction_amount, r.created_at) for r in store.read(revenue.REVENUE_TABLE).collect()}
    assert got == {"A": (1.0, T0), "B": (5.0, T1), "C": (3.0, T1)}


def test_a_merge_leaves_the_stored_table_where_it_is(spark):
    store = new_store(spark)
    old = spark.range(1000).select(F.col("id").cast("string").alias("customer_id"), F.lit("a").alias("customer_name"), F.lit("e").alias("customer_email"), F.lit(1.0).alias("total_transaction_amount"), F.lit(T0).alias("created_at"))
    store.replace(revenue.REVENUE_TABLE, old, clustered_by="customer_id")
    fresh = spark.range(900, 1100).select(F.col("id").cast("string").alias("customer_id"), F.lit("b").alias("customer_name"), F.lit("e").alias("customer_email"), F.lit(2.0).alias("total_transaction_amount"))
    merged = revenue.merge_revenue(store.read(revenue.REVENUE_TABLE), fresh, T1)
    assert {r.customer_name: r["count"] for r in merged.groupBy("customer_name").count().collect()} == {"a": 900, "b": 200}
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.split("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_upsert_creates_table_and_rejects_repeated_ids(spark):
    store = new_store(spark)
    fresh = spark.createDataFrame(
        [("B", "b", "b@x", 5.0), ("B", "b", "b@x", 3.0)],
        "customer_id string, customer_name string, customer_email string, total_transaction_amount double",
    )
    with pytest.raises(revenue.RepeatedKeyError):
        revenue.refresh_revenue_table(store, fresh, T1)
    assert store.exists(revenue.REVENUE_TABLE) and store.read(revenue.REVENUE_TABLE).count() == 0


def test_customer_without_purchases_gets_zero(spark):
    cust, prod, tx = sample_exports(spark)
    from tillroll.plans.cleaning import CleanTables

    t = CleanTables.from_raw(cust, prod, tx)
    totals = {r.customer_id: r.total_transaction_amount for r in revenue.fresh_revenue(t.customers_out(), t.loaded_out()).collect()}
    assert totals == {"c1": 7.5, "c2": 1.0, "c3": 0.0}
    check = revenue.balance_check(t.loaded_out(), revenue.fresh_revenue(t.customers_out(), t.loaded_out())).first()
    assert check.status == "PASS" and check.customers == 3 and check.customers_with_zero == 1


def test_merge_changes_classifies_every_customer(spark):
    old = spark.createDataFrame([("A", "a", "a@x", 1.0, T0), ("B", "b", "b@x", 2.0, T0), ("D", "d", "d@x", 4.0, T0)], revenue.REVENUE_SCHEMA)
    fresh = spark.createDataFrame(
        [("B", "b", "b@x", 5.0), ("C", "c", "c@x", 3.0), ("D", "d", "d@x", 4.0)],
        "customer_id string, customer_name string, customer_email string, total_transaction_amount double",
    )
    got = {r.customer_id: r.action for r in revenue.merge_changes(old, fresh).collect()}
    assert got == {"A": "kept_stale", "B": "updated", "C": "inserted", "D": "unchanged"}


def test_store_appends_and_republished_parts(spark):
    store = new_store(spark)
    store.append("t", spark.range(3), tag="a")
    store.append("t", spark.range(3, 5), tag="b")
    store.append("t", spark.range(3, 5), tag="b")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    store.replace("t", spark.range(1))
    assert store.read("t").count() == 1


def test_load_history_lists_every_version(spark, tiny_dir):
    from tillroll import jobs

    rows = jobs.load_history(spark, tiny_dir).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == {"customers", "products", "transactions"}
    for versions in by_table.values():
        assert [r.is_current for r in versions] == [False, False, True]
        assert versions[0].n_rows == 0 and versions[1].n_rows == versions[2].n_rows > 0
