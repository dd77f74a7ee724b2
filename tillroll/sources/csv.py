"""CSV import and export of tables as text.

Export writes a new folder of headered CSV files
(:mod:`~tillroll.sources.exports` replaces one): every value is quoted when it needs to be, quotes inside values are doubled, and outer spaces are kept
(Spark's writer trims them unless told otherwise).  NULL is written as an
empty field and the empty string as ``""``.  Timestamps are written in UTC as
ISO-8601 with microseconds.

Import reads by header name with every column as text and maps the empty
string and the usual null tokens to NULL.  ``multi_line`` (on by default)
lets quoted values span lines; it reads each file in one task, so exports
should be written as many moderate files rather than one huge file.  The
reader fails on a malformed file instead of skipping rows.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.missing import null_if_token

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, divided_by: str | None = None) -> None:
    """Writes ``df`` as headered CSV into the new folder ``path``, with a folder for each value of ``divided_by``."""
    writer = df.write.partitionBy(divided_by) if divided_by else df.write
    (
        writer.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .option("dateFormat", "yyyy-MM-dd")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(path)
    )


def read_csv_text(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | None = None,
    multi_line: bool = True,
    position: str | None = None,
    null_tokens: bool = True,
    added: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Reads headered CSV by column name, all columns as text, null tokens as NULL.

    Without ``null_tokens`` only empty fields are NULL, and text stays as written.

    ``columns`` selects (and orders) columns by header name; a missing one is
    an error.  ``position`` names a column that gives the order of the rows;
    where the files lack it, it is made from the order of their names and the
    rows' order in them.  ``added`` columns may use the file's ``_metadata``.
    """
    df = _reader(spark, multi_line).option("mode", "FAILFAST").csv(path if isinstance(path, str) else list(path))
    names = list(columns) if columns is not None else df.columns
    if position is not None and position not in df.columns:
        df = _with_position(df, position)
        names = [*(c for c in names if c != position), position]
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    more = [value.alias(name) for name, value in (added or {}).items()]
    return df.select(*[null_if_token(F.col(c)).alias(c) if null_tokens else F.col(c) for c in names], *more)


def _reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


DAMAGED = "__damaged"


def read_csv_records(spark: SparkSession, path: str | Sequence[str], position: str, multi_line: bool = True) -> DataFrame:
    """As :func:`read_csv_text` without null tokens, but damaged records do not fail the read.

    Column ``__damaged`` has the text of a record with more or fewer fields
    than the header, and null for an intact one.
    """
    paths = path if isinstance(path, str) else list(path)
    header = _reader(spark, multi_line).csv(paths).columns
    schema = ", ".join(f"`{c}` string" for c in [*header, DAMAGED])
    df = _reader(spark, multi_line).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", DAMAGED).schema(schema).csv(paths)
    return df if position in header else _with_position(df, position)


def _with_position(df: DataFrame, name: str) -> DataFrame:
    """Adds the order of the rows: rank of the file, start of its block, number within the task.

    A task reads no more bytes than lie between the starts of two blocks of a
    file, so rows of a later block always get higher numbers.
    """
    plain = "^file:/+"
    files = sorted((re.sub(plain, "file:/", f) for f in df.inputFiles()), key=_by_number)
    ranks = df.sparkSession.createDataFrame(list(enumerate(files)), "__rank long, __file string")
    in_task = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = df.select("*", F.regexp_replace("_metadata.file_path", plain, "file:/").alias("__file"), (F.col("_metadata.file_block_start") + in_task).alias("__at"))
    ranked = placed.join(F.broadcast(ranks), "__file")  # one short row for each file
    return ranked.select(*df.columns, (F.shiftleft("__rank", 42) + F.col("__at")).cast("string").alias(name))


def _by_number(file: str) -> str:
    """Sorts names with their numbers by value: ``part-99999`` comes before ``part-100000``."""
    return re.sub(r"\d+", lambda number: number[0].zfill(20), file)
