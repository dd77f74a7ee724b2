"""Nothing is lost or stopped by hot keys, long chains, late rows, or very small and very large amounts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tests.helpers import customers, products, transactions
from tillroll.functions.money import exact_sum
from tillroll.functions.numbers import parse_number
from tillroll.jobs import etl_load
from tillroll.operators.components import connected_components
from tillroll.operators.integrity import keep_referenced
from tillroll.operators.dedup import keep_first
from tillroll.session import RECOMMENDED_CONF, shared_dir
from tillroll.sources.store import TableStore


def test_sums_keep_small_and_large_amounts(spark):
    df = spark.createDataFrame([(1e-9,), (2.5e13,), (2.5e13,)], "v double")
    assert df.agg(exact_sum("v").alias("s")).first()["s"] == 5e13
    assert df.where("v < 1").agg(exact_sum("v").alias("s")).first()["s"] == 1e-9


def test_a_chain_of_a_thousand_is_one_component(spark):
    df = spark.createDataFrame([(n, link) for n in range(1000) for link in (n, n + 1)], "node long, link long")
    assert {r.component for r in connected_components(df, "node", "link").collect()} == {0}


def test_a_hot_key_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("customer_id"), F.sha1(F.col("id").cast("string")).alias("x"))
        parents = keep_first(rows.select("customer_id", F.monotonically_increasing_id().alias("row_pos")), ["customer_id"])
        joined = keep_referenced(rows, {"customer_id": parents})
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_orphans_are_dropped_before_the_shuffle(spark, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        **{k: v for k, v in RECOMMENDED_CONF.items() if "bloomFilter" in k}, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for name, rows in (("parents", 100), ("rows", 10_000)):
            spark.range(rows).select(F.sha1(F.col("id").cast("string")).alias("customer_id")).write.parquet(f"{tmp_path}/{name}")
        kept = keep_referenced(spark.read.parquet(f"{tmp_path}/rows"), {"customer_id": spark.read.parquet(f"{tmp_path}/parents")})
        assert len(kept.collect()) == 100
        assert "might_contain" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_second_load_replaces_the_first(spark, tmp_path):
    target = f"{shared_dir(spark)}/target-{uuid.uuid4().hex[:8]}"
    for run, name in enumerate(("Ann", "Bea")):
        folder = f"{tmp_path}/{run}"
        customers(spark, [("c1", name, "a@x.com")]).write.parquet(f"{folder}/raw_customers.parquet")
        products(spark, [(1, "Pen", "books", "5.00")]).write.parquet(f"{folder}/raw_products.parquet")
        transactions(spark, [("t1", "c1", 1, "10.00", "2024-01-02")]).write.parquet(f"{folder}/raw_transactions.parquet")
        etl_load(spark, folder, target)
        assert [r.name for r in TableStore(spark, target).read("customers").collect()] == [name]


def test_a_final_newline_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "v string")
    assert [r[0] for r in df.select(parse_number("v")).collect()] == [12.0, None]
