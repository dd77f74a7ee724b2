"""CSV export and import as text.

The values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tillroll.session import shared_dir
from tillroll.sources.csv import read_csv_text, write_csv


def folder(spark, name):
    return f"{shared_dir(spark)}/csv-{name}-{uuid.uuid4().hex[:8]}"


def test_awkward_text_survives_a_round_trip(spark):
    rows = [
        ("a,b", 'say "hi"', "line one\nline two", 1, dt.datetime(2024, 5, 6, 7, 8, 9, 123456)),
        ("  padded  ", "Ünïcödé ✓", "", 2, dt.datetime(2024, 1, 1)),
        (None, "NA", "nan", 3, dt.datetime(2024, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, n bigint, ts timestamp")
    path = folder(spark, "round")
    write_csv(df, path)
    got = {r.n: r for r in read_csv_text(spark, path).collect()}
    assert got["1"].a == "a,b" and got["1"].b == 'say "hi"' and got["1"].c == "line one\nline two"
    assert got["1"].ts == "2024-05-06T07:08:09.123456Z"
    assert got["2"].a == "  padded  " and got["2"].b == "Ünïcödé ✓" and got["2"].c is None
    assert got["3"].a is None and got["3"].b is None and got["3"].c is None
    assert len(got) == 3


def test_columns_bind_by_header_name(spark):
    df = spark.createDataFrame([("x", "y")], "first string, second string")
    path = folder(spark, "names")
    write_csv(df, path)
    got = read_csv_text(spark, path, ["second", "first"]).first()
    assert (got.second, got.first) == ("y", "x")
    with pytest.raises(ValueError):
        read_csv_text(spark, path, ["third"])


def test_an_unreadable_file_fails_the_read(spark, tmp_path):
    bad = tmp_path / "bad.csv"
    bad.write_text('a,b\n"unterminated,1\n2,3,4,5\n')
    with pytest.raises(Exception):
        read_csv_text(spark, str(bad)).collect()
