"""Corrections, erasure, damaged records and the history of details.

All people, emails and records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid
from tillroll.session import shared_dir
from tillroll.sources.raw import RAW_PRODUCTS, read_intact_csv

T0, T1, T2 = (dt.datetime(year, 1, 1) for year in (2025, 2026, 2027))


def new_folder(spark):
    return f"{shared_dir(spark)}/upkeep-{uuid.uuid4().hex[:8]}"


def test_damaged_records_are_set_aside(spark, tmp_path):
    text = 'product_id,name,category,price\n1,"Pen, ""blue""\nor red",Books,5\n2,Cup\n3,Mug,Home,5,x\n4,,Home,\n'
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "b.csv").write_text("product_id,name,category,price\n5,Hat,Home,6\n")
    intact, damaged = read_intact_csv(spark, str(tmp_path), RAW_PRODUCTS)
    assert [(r.product_id, r.name, r.price) for r in intact.orderBy("row_pos").collect()] == [(1, 'Pen, "blue"\nor red', "5"), (4, None, None), (5, "Hat", "6")]
    assert sorted(r.record.strip() for r in damaged.collect()) == ["2,Cup", "3,Mug,Home,5,x"]
