"""Attaching grand totals to grouped rows without a global window.

A window with no ``partitionBy`` moves every row into one task.  Instead the
total is computed as a one-row aggregate and joined on a constant key; the
one-row side is broadcast, which is safe because its size is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_K = "__total_key"


def with_grand_total(df: DataFrame, column: str, alias: str) -> DataFrame:
    """``df`` plus ``alias`` = sum of ``column`` over all rows of ``df``."""
    total = df.agg(F.sum(column).alias(alias)).withColumn(_K, F.lit(1))
    return df.withColumn(_K, F.lit(1)).join(F.broadcast(total), _K).drop(_K)
