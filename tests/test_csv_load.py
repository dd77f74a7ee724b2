"""The load from CSV files gives the same stored tables as the load from Parquet exports."""

from __future__ import annotations

import datetime as dt
import uuid
from tillroll.session import shared_dir
from tillroll.sources.exports import replace_csv
from tillroll.sources.raw import RAW_PRODUCTS, read_export_csv

LOAD_TIME = dt.datetime(2027, 1, 10, 12, 0, 0)


def test_junk_in_numeric_csv_columns_becomes_null(spark):
    path = f"{shared_dir(spark)}/csv-junk-{uuid.uuid4().hex[:8]}"
    # Made-up product rows with a broken id and position.
    df = spark.createDataFrame(
        [("7", "Pen", "Books", "5", "0"), ("abc", "Cup", "Home", "6", "x")],
        "product_id string, name string, category string, price string, row_pos string",
    )
    got = read_export_csv(spark, replace_csv(df, path), RAW_PRODUCTS).orderBy("name").collect()
    assert [(r.product_id, r.row_pos) for r in got] == [(None, None), (7, 0)]
