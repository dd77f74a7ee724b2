"""Cleaning rules on hand-built rows, one behaviour per test.

All names, emails and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import helpers as H
from tillroll.functions.dates import parse_lenient_date
from tillroll.functions.email import email_status
from tillroll.functions.numbers import number_status, parse_number
from tillroll.plans import cleaning
from tillroll.plans.cleaning import CleanTables


def texts(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_chained_deduplication_keeps_only_first_row(spark):
    raw = H.customers(spark, [("1", "A", "a@x.com"), ("1", "B", "b@x.com"), ("2", "C", "b@x.com")])
    got = [tuple(r) for r in cleaning.clean_customers(raw).collect()]
    assert got == [("1", "A", "a@x.com")]


def test_filters_run_before_deduplication(spark):
    raw = H.customers(spark, [("1", "A", "user@"), ("1", "B", "a@x.com")])
    assert [r.name for r in cleaning.clean_customers(raw).collect()] == ["B"]


def test_emails_compare_byte_for_byte(spark):
    raw = H.customers(spark, [("1", "A", "A@x.com"), ("2", "B", "a@x.com"), ("3", "C", " a@x.com")])
    assert sorted(r.customer_id for r in cleaning.clean_customers(raw).collect()) == ["1", "2"]


def test_missing_name_column_becomes_unknown(spark):
    from tillroll.sources.raw import OPTIONAL_COLUMNS, RAW_SCHEMAS, conform

    raw = spark.createDataFrame([("1", "a@x.com", 0)], "customer_id string, email string, row_pos bigint")
    conformed = conform(raw, RAW_SCHEMAS["raw_customers"], OPTIONAL_COLUMNS["raw_customers"])
    assert [r.name for r in cleaning.clean_customers(conformed).collect()] == ["Unknown"]


def test_email_status_classes(spark):
    values = [None, "", "NA", "user@", "user..name@example.com", "a b@x.com", "x@y.co", "x@y.co\n", "x@y.co\r", "X@Y.COM"]
    got = [r.s for r in texts(spark, values).select(email_status("v").alias("s")).collect()]
    assert got == [
        "missing",
        "missing",
        "missing",
        "denied",
        "denied",
        "bad_format",
        "valid",
        "valid",
        "bad_format",
        "valid",
    ]


def test_category_standardisation_and_fallback(spark):
    raw = H.products(
        spark, [(1, "P1", "hOmE", "5"), (2, "P2", "toys", "5"), (3, "P3", " Home", "5"), (4, "P4", "BOOKS", "5")]
    )
    got = {r.product_id: r.category for r in cleaning.clean_products(raw).collect()}
    assert got == {1: "Home", 2: "toys", 3: " Home", 4: "Books"}


def test_standardise_before_name_category_deduplication(spark):
    raw = H.products(spark, [(1, "Pen", "books", "5"), (2, "Pen", "BOOKS", "5")])
    assert [r.product_id for r in cleaning.clean_products(raw).collect()] == [1]


def test_bad_first_price_hides_a_good_later_row(spark):
    raw = H.products(spark, [(1, "P", "Home", "abc"), (1, "P", "Home", "5")])
    assert cleaning.clean_products(raw).count() == 0


def test_number_bounds_and_shapes(spark):
    values = ["-1", "0", "0.01", "1e3", "10000", "10000.01", "inf", "Infinity", "1d", "0x1p3", " 42.10 ", "$19.99", "19,99", "NaN"]
    rows = texts(spark, values).select(parse_number("v").alias("n"), number_status("v").alias("s")).collect()
    assert [r.s for r in rows] == [
        "out_of_range",
        "out_of_range",
        "valid",
        "valid",
        "valid",
        "out_of_range",
        "not_numeric",
        "not_numeric",
        "not_numeric",
        "not_numeric",
        "valid",
        "not_numeric",
        "not_numeric",
        "missing",
    ]
    assert rows[3].n == 1000.0 and rows[10].n == 42.1


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2024-13-45", None),
        ("2024-00-15", None),
        ("2024-01-00", None),
        ("invalid_date", None),
        ("2024/01/15", dt.date(2024, 1, 15)),
        ("15-01-2024", dt.date(2024, 1, 15)),
        ("01-15-2024", dt.date(2024, 1, 15)),
        ("2024.01.15", dt.date(2024, 1, 15)),
        ("2024 01 15", dt.date(2024, 1, 15)),
        ("2024-1-5", dt.date(2024, 1, 5)),
        ("24-01-15", dt.date(2015, 1, 24)),
        ("24-1-5", dt.date(2005, 1, 24)),
        ("05-01-2024", dt.date(2024, 5, 1)),
        ("20171105", dt.date(2017, 11, 5)),
        ("2017-01", dt.date(2017, 1, 1)),
        (" 2019-03-04 ", dt.date(2019, 3, 4)),
        ("2017-01-02 16:08:05", dt.date(2017, 1, 2)),
        ("17-10-3", dt.date(2003, 10, 17)),
        ("1-2-80", dt.date(1980, 1, 2)),
        ("45-01-02", dt.date(2045, 1, 2)),
        ("0000-00-00", None),
        ("0000-01-01", None),
        ("1800-04-01", dt.date(1800, 4, 1)),
        ("31/31/2020", None),
        ("", None),
        (" ", None),
        ("??", None),
    ],
)
def test_lenient_dates(spark, text, expected):
    got = texts(spark, [text]).select(parse_lenient_date("v").alias("d")).first().d
    assert got == expected


def test_year_bounds_and_bad_date_lets_later_row_win(spark):
    raw = H.transactions(
        spark,
        [
            ("t1", "c", 1, "5", "1899-12-31"),
            ("t2", "c", 1, "5", "1900-01-01"),
            ("t3", "c", 1, "5", "2100-12-31"),
            ("t4", "c", 1, "5", "2101-01-01"),
            ("t5", "c", 1, "5", "not a date"),
            ("t5", "c", 1, "7", "2020-01-01"),
        ],
    )
    got = {r.transaction_id: r.amount for r in cleaning.clean_transactions(raw).collect()}
    assert got == {"t2": 5.0, "t3": 5.0, "t5": 7.0}


def test_bad_amount_hides_a_later_duplicate(spark):
    raw = H.transactions(spark, [("t1", "c", 1, "-5", "2020-01-01"), ("t1", "c", 1, "5", "2020-01-01")])
    assert cleaning.clean_transactions(raw).count() == 0


def test_empty_rows_are_dropped_and_exact_copies_removed(spark):
    raw = H.transactions(
        spark,
        [(None, None, None, None, None), ("t1", "c", 1, "5", "2020-01-01"), ("t1", "c", 1, "5", "2020-01-01")],
    )
    assert [r.transaction_id for r in cleaning.clean_transactions(raw).collect()] == ["t1"]


def test_orphans_are_removed_after_cleaning(spark):
    cust = H.customers(spark, [("c1", "A", "a@x.com"), ("c2", "B", "bad")])
    prod = H.products(spark, [(1, "P", "Home", "5"), (2, "Q", "Home", "abc")])
    tx = H.transactions(
        spark,
        [
            ("t1", "c1", 1, "5", "2020-01-01"),
            ("t2", "c2", 1, "5", "2020-01-01"),
            ("t3", "c1", 2, "5", "2020-01-01"),
            ("t4", "c9", 1, "5", "2020-01-01"),
            ("t5", None, 1, "5", "2020-01-01"),
        ],
    )
    tables = CleanTables.from_raw(cust, prod, tx)
    assert [r.transaction_id for r in tables.loaded_out().collect()] == ["t1"]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from tillroll import jobs
    from tillroll.sources.raw import read_raw

    raw = [read_raw(spark, small_dir, n) for n in ("raw_customers", "raw_products", "raw_transactions")]
    one = CleanTables.from_raw(*[r.coalesce(1) for r in raw]).loaded_out()
    many = CleanTables.from_raw(*[r.repartition(7) for r in raw]).loaded_out()
    assert sorted(one.collect()) == sorted(many.collect())
    assert jobs.loaded_transactions(spark, small_dir).count() == one.count()


def test_keys_are_unique_after_cleaning(spark, small_dir):
    from tillroll import jobs

    for job, key in [
        (jobs.clean_customers, "customer_id"),
        (jobs.clean_customers, "email"),
        (jobs.clean_products, "product_id"),
        (jobs.clean_transactions, "transaction_id"),
    ]:
        df = job(spark, small_dir)
        assert df.groupBy(key).count().where(F.col("count") > 1).count() == 0


def test_null_tokens_are_null_in_ids_and_names(spark):
    raw = H.customers(spark, [("NULL", "n/a", "a@x.com"), ("n/a", "B", "b@x.com"), ("1", "NA", "c@x.com"), ("2", "D", "None")])
    assert sorted((tuple(r) for r in cleaning.clean_customers(raw).collect()), key=str) == [("1", None, "c@x.com"), (None, None, "a@x.com")]
    raw = H.transactions(spark, [("NULL", "n/a", 1, "5", "2024-01-02"), ("", "c", 1, "6", "2024-01-02"), ("<NA>", "nan", None, "", "NA")])
    assert [tuple(r) for r in cleaning.clean_transactions(raw).collect()] == [(None, None, 1, 5.0, dt.date(2024, 1, 2))]


def test_impossible_times_are_no_dates(spark):
    good = ["2024-01-02 0:00", "2024-01-02 9:05", "2024-01-02 23:59:59.123", "2.1.24 19:00"]
    bad = ["2024-01-02 25:99", "2024-01-02 24:00", "2024-01-02 12:60", "2024-01-02 12:00:60", "1/2/24 99:00:00"]
    parsed = [r.d for r in texts(spark, good + bad).select(parse_lenient_date("v").alias("d")).collect()]
    assert all(parsed[: len(good)]) and parsed[len(good) :] == [None] * len(bad)
