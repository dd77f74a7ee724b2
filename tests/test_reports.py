"""Reports over small exports, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.helpers import customers, products, transactions
from tillroll.plans.profiling import product_category_conflicts
from tillroll.plans.reports import customer_churn_flags


def test_churn_starts_after_the_given_number_of_days(spark):
    people = spark.createDataFrame([(c, c, f"{c}@mail.com") for c in "abcd"], "customer_id string, name string, email string")
    bought = [("a", 2.0, dt.date(2026, 1, 1)), ("b", 1.5, dt.date(2025, 12, 31)), ("b", 1.0, dt.date(2020, 1, 1)), ("c", 9.0, dt.date(2020, 1, 1)), ("c", 9.0, dt.date(2028, 1, 1))]
    loaded = spark.createDataFrame(bought, "customer_id string, amount double, transaction_date date")
    found = customer_churn_flags(people, loaded, dt.date(2027, 1, 1), 365).collect()
    assert [tuple(r) for r in found] == [("b", "b", "b@mail.com", dt.date(2025, 12, 31), 366, 2.5)]


def test_conflicts_compare_read_values_and_nulls(spark):
    raw = products(spark, [
        (1, "pen", "books", "42.10"), (1, "ink", "BOOKS", " 42.10 "),  # the same once read
        (2, "cup", "Home", "n/a"), (2, "cup", "Home", "3"), (2, "cup", None, "3"),
        (3, "hat", "Home", "5"), (3, "hat", "Books", "5"),
    ])
    found = sorted(tuple(r) for r in product_category_conflicts(raw).collect())
    assert found == [(2, 3, 2, 2, 2, "Home", None, False), (3, 2, 2, 1, 5, "Home", 5.0, True)]
