"""Recency-frequency-spend segments of the cleaned customers.

Each customer with loaded purchases is described by days since the last
purchase, number of purchases and total spend.  The three values are
log-scaled, standardised and clustered with Spark ML's distributed k-means
into ``k`` segments; segments are numbered 1..k by increasing average
spend.  Customers without purchases form segment 0.

Clustering reads the values many times, so they are stored first and the
purchases behind them are read once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum

from tillroll.functions.dates import DEFAULT_AS_OF
from tillroll.session import stored


def rfm_features(customers: DataFrame, loaded: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    per_customer = loaded.groupBy("customer_id").agg(
        F.max("transaction_date").alias("__last"),
        F.count(F.lit(1)).alias("frequency"),
        exact_sum("amount").alias("monetary"),
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("__last")).alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
    )


def rfm_segments(
    customers: DataFrame, loaded: DataFrame, k: int = 4, seed: int = 42, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    feats = stored(rfm_features(customers, loaded, as_of), "rfm-features")
    buyers = feats.where(F.col("frequency") > 0).select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("__r"),
        F.log1p("frequency").alias("__f"),
        F.log1p("monetary").alias("__m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            KMeans(featuresCol="__features", predictionCol="__cluster", k=k, seed=seed),
        ]
    )
    clustered = pipeline.fit(buyers).transform(buyers)
    # Number clusters by average spend: a table of k rows.
    order = clustered.groupBy("__cluster").agg(F.avg("monetary").alias("__avg")).withColumn(
        "segment", F.row_number().over(Window.orderBy("__avg", "__cluster"))
    )
    labelled = clustered.join(order.select("__cluster", "segment"), "__cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )
    idle = feats.where(F.col("frequency") == 0).withColumn("segment", F.lit(0))
    return labelled.unionByName(idle)
