"""Tables and reports for analysts over small exports, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import uuid

from tests.helpers import customers, products
from tillroll import jobs
from tillroll.plans import sales
from tillroll.session import shared_dir
from tillroll.sources.csv import write_csv
from tillroll.sources.store import TableStore


def new_folder(spark) -> str:
    return f"{shared_dir(spark)}/sales-{uuid.uuid4().hex[:8]}"


def test_owner_is_the_first_user_of_the_email(spark):
    people = customers(spark, [
        ("a", "A", "one@mail.com"), ("b", "B", "one@mail.com"), ("b", "B", "two@mail.com"),  # b keeps its own id by its second row
        ("c", "C", "one@mail.com"), ("d", "D", "no mail"), ("d", "D", "two@mail.com"), ("e", "E", None), (None, "F", "six@mail.com"), ("g", "G", "six@mail.com"),
    ])
    owners = {r.customer_id: r.owner for r in sales.customer_owners(people).collect()}
    assert owners == {"a": "a", "b": "b", "c": "a", "d": "b"}


def test_pairs_equal_a_count_of_all_pairs(spark):
    draw = random.Random(3)
    held = {f"c{n}": set(draw.sample(range(12), draw.randint(1, 5))) for n in range(30)} | {"all": set(range(12)), "most": set(range(11))}
    rows = spark.createDataFrame([(c, p) for c, goods in held.items() for p in goods], "customer_id string, product_id long")
    for least in (1, 2, 3, 6):
        found = {(r.product_id_a, r.product_id_b): (r.n_customers, r.n_customers_a, r.n_customers_b, round(r.lift, 9)) for r in sales.products_bought_together(rows, least).collect()}
        expected = {}
        for a, b in itertools.combinations(range(12), 2):
            n, n_a, n_b = (sum(wanted <= goods for goods in held.values()) for wanted in ({a, b}, {a}, {b}))
            if n >= least:
                expected[a, b] = n, n_a, n_b, round(n * len(held) / (n_a * n_b), 9)
        assert found == expected


def test_large_baskets_build_few_pairs(spark):
    """Twelve customers who bought 300 products each cost pairs only where enough of them share a product, in blocks or not."""
    rows = spark.range(12 * 300).selectExpr("concat('c', id % 12) as customer_id", "(id div 12) + 300 * (id % 12 div 4) as product_id")
    for least, expected in ((4, 3 * 300 * 299 // 2), (5, 0)):
        for block in (50, 1000):
            found = sales.products_bought_together(rows, least, block)
            assert found.count() == expected == found.where("n_customers = 4 and lift = 3").distinct().count()


def test_customers_count_once_in_each_window(spark):
    day = lambda n: dt.date(2024, 1, n)
    bought = spark.createDataFrame([("a", day(1)), ("a", day(1)), ("a", day(3)), ("b", day(3)), ("b", day(12))], "customer_id string, transaction_date date")
    found = [tuple(r) for r in sales.rolling_active_customers(bought).orderBy("day").collect()]
    daily, weekly, monthly = zip(*(r[1:] for r in found))
    assert [r[0] for r in found] == [day(n) for n in range(1, 13)]
    assert daily == (1, 0, 2, 0, 0, 0, 0, 0, 0, 0, 0, 1)
    assert weekly == (1, 1, 2, 2, 2, 2, 2, 2, 2, 0, 0, 1)
    assert monthly == (1, 1, *[2] * 10)
    assert sales.rolling_active_customers(bought.limit(0)).count() == 0


def test_pseudonyms_follow_id_and_secret(spark):
    loaded = spark.createDataFrame([("t", "ä", 1, 2.0, dt.date(2024, 1, 1)), ("u", "ä", 1, 2.0, None), ("v", "b", 1, 2.0, None)], "transaction_id string, customer_id string, product_id long, amount double, transaction_date date")
    goods = products(spark, [(1, "pen", "Books", "4")])
    shared = sales.pseudonymised(loaded, goods, "made-up secret")
    keys = lambda df: {r.transaction_id: r.customer_key for r in df.collect()}
    first, other = keys(shared), keys(sales.pseudonymised(loaded, goods, "another"))
    assert first == keys(shared) and first["t"] == first["u"] != first["v"]
    assert not set(first.values()) & set(other.values())
    assert "made-up secret" not in shared._jdf.queryExecution().toString()


def test_sales_table_is_replaced_with_its_months(spark):
    columns = "transaction_id string, transaction_date date, amount double"
    store = TableStore(spark, new_folder(spark))
    for rows in ([("t", dt.date(2024, 1, 5), 1.0), ("u", dt.date(2024, 2, 5), 2.0)], [("u", dt.date(2024, 2, 5), 3.0)], []):
        assert sorted(tuple(r) for r in sales.replace_sales_table(store, spark.createDataFrame(rows, columns)).collect()) == rows


def test_database_from_plain_csv_files(spark):
    folder = new_folder(spark)

    def export(name: str, columns: str, *parts) -> str:
        for n, rows in enumerate(parts):
            write_csv(spark.createDataFrame(rows, columns).coalesce(1), f"{folder}/{name}/part={n}")
        return [f"{folder}/{name}/part={n}" for n in range(len(parts))]

    people = export("people", "customer_id string, email string", [("a", "a@mail.com")], [("b", "a@mail.com"), ("c", "c@mail.com")])
    goods = export("goods", "product_id long, name string, category string, price string", [(1, "pen", "books", "4")])
    bought = export("bought", "transaction_id string, customer_id string, product_id long, amount string, date string", [("t", "a", 1, "4", "2024-01-02")], [("t", "a", 1, "5", "2024-01-02"), ("u", "a", 1, "6", "2024-01-02"), ("v", "b", 1, "6", "2024-01-02")])
    for _ in range(2):
        table = jobs.load_database(spark, people, goods, bought, f"{folder}/database")
        assert sorted(tuple(r)[:4] for r in table.collect()) == [("a", "Unknown", "a@mail.com", 10.0), ("c", "Unknown", "c@mail.com", 0.0)]
    assert {r.status for r in TableStore(spark, f"{folder}/database").read("load_report").collect()} == {"PASS"}


def test_database_equals_revenue_built_from_the_raw_tables(spark, tiny_dir):
    built = jobs.database_from_csv_exports(spark, tiny_dir).drop("created_at")
    direct = jobs.customer_revenue_rebuild(spark, tiny_dir)
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, direct.select(built.columns).collect()))
