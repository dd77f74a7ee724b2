"""The raw exports and their declared schemas.

Raw tables are read by column name with their declared types; unknown extra
columns are ignored and a missing optional column is filled with a default.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import stored
from tillroll.sources.csv import DAMAGED, read_csv_records, read_csv_text

RAW_CUSTOMERS = "raw_customers"
RAW_PRODUCTS = "raw_products"
RAW_TRANSACTIONS = "raw_transactions"
REVENUE_PRIOR = "revenue_prior"

RAW_SCHEMAS: dict[str, T.StructType] = {
    RAW_CUSTOMERS: T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("row_pos", T.LongType()),
        ]
    ),
    RAW_PRODUCTS: T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("price", T.StringType()),
            T.StructField("row_pos", T.LongType()),
        ]
    ),
    RAW_TRANSACTIONS: T.StructType(
        [
            T.StructField("transaction_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("amount", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("row_pos", T.LongType()),
            T.StructField("arrived_at", T.TimestampType()),
        ]
    ),
    REVENUE_PRIOR: T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("customer_email", T.StringType()),
            T.StructField("total_transaction_amount", T.DoubleType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
}

# Text columns of each raw export (what a CSV export would hold as text).
RAW_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    RAW_CUSTOMERS: ("customer_id", "name", "email"),
    RAW_PRODUCTS: ("name", "category", "price"),
    RAW_TRANSACTIONS: ("transaction_id", "customer_id", "amount", "date"),
}

# Columns a raw export may lack, with the value used instead.
OPTIONAL_COLUMNS: dict[str, dict[str, str | None]] = {RAW_CUSTOMERS: {"name": "Unknown"}, RAW_TRANSACTIONS: {"arrived_at": None}}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(
    df: DataFrame, schema: T.StructType, defaults: Mapping[str, str] | None = None, lenient: bool = False
) -> DataFrame:
    """Projects ``df`` onto ``schema`` by column name, casting each column.

    Columns missing from ``df`` take their value from ``defaults`` (a
    missing column without default is an error); extra columns are dropped.
    With ``lenient``, text that does not convert to the declared type (a
    product id of ``abc``) becomes NULL instead of failing the job.
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            col = F.col(field.name)
            converted = col.try_cast(field.dataType) if lenient else col.cast(field.dataType)
            cols.append(converted.alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"input lacks required column {field.name!r}")
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw export from ``<data_dir>/<name>.parquet``, conformed to its schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, RAW_SCHEMAS[name], OPTIONAL_COLUMNS.get(name))


def read_exports(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_raw(spark, data_dir, n) for n in names}


def read_export_csv(spark: SparkSession, path: str | Sequence[str], name: str) -> DataFrame:
    """A raw export from headered CSV: read as text by column name, then conformed.

    Columns bind by header name, and text that does not fit a declared numeric
    or timestamp type becomes NULL.  Null tokens are left to the cleaning, so a
    load from CSV treats them like one from Parquet.  Files without ``row_pos``
    are taken in the order of their names and rows.
    """
    return conform(read_csv_text(spark, path, position="row_pos", null_tokens=False), RAW_SCHEMAS[name], OPTIONAL_COLUMNS.get(name), lenient=True)


def read_intact_csv(spark: SparkSession, path: str | Sequence[str], name: str) -> tuple[DataFrame, DataFrame]:
    """A raw export as by :func:`read_export_csv`, without its damaged records, and the text of those as ``record``."""
    records = stored(read_csv_records(spark, path, position="row_pos"), "records")
    intact = records.where(F.col(DAMAGED).isNull()).drop(DAMAGED)
    damaged = records.where(F.col(DAMAGED).isNotNull()).select(F.col(DAMAGED).alias("record"))
    return conform(intact, RAW_SCHEMAS[name], OPTIONAL_COLUMNS.get(name), lenient=True), damaged
