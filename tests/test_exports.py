"""Exports at fixed paths, and the changes between two loads.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tests.compare import same_rows
from tillroll import jobs
from tillroll.plans import exports_sql, sales
from tillroll.session import shared_dir
from tillroll.sources.csv import read_csv_text
from tillroll.sources.exports import NotAnExportError, read_monthly_csv, replace_csv, replace_monthly_csv

COLUMNS = "transaction_id string, amount double, day date"


def new_folder(spark):
    return f"{shared_dir(spark)}/exports-{uuid.uuid4().hex}"


def test_a_second_export_takes_the_place_of_the_first(spark):
    path = new_folder(spark)
    for values in ([("a",), ("b",)], [("c",)], []):
        df = spark.createDataFrame(values, "v string")
        assert replace_csv(df, path) == path
        assert sorted(tuple(r) for r in spark.read.option("header", True).schema("v string").csv(path).collect()) == values
    earlier = read_csv_text(spark, f"{path}.earlier/*")
    assert sorted(r.v for r in earlier.collect()) == ["a", "b", "c"]


def test_other_data_is_left_alone(spark):
    path = new_folder(spark)
    spark.range(3).write.parquet(path)
    with pytest.raises(NotAnExportError):
        replace_csv(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3


def test_only_changed_months_are_written(spark):
    folder, day = new_folder(spark), dt.date
    first = [("a", 1.5, day(2024, 1, 2)), ("b", 2.0, day(2024, 2, 2)), ("c", 3.0, day(2024, 3, 2)), ("n", 1.0, None)]
    second = [first[0], ("b", 2.5, day(2024, 2, 2)), ("d", 4.0, day(2024, 4, 2)), ("e", 4.0, day(2024, 4, 3))]
    files = lambda: {r[0] for r in spark.read.text(f"{folder}/month=2024-01").select("_metadata.file_path").collect()}
    replace_monthly_csv(spark.createDataFrame(first, COLUMNS), "day", folder)
    january = files()
    done = replace_monthly_csv(spark.createDataFrame(second, COLUMNS), "day", folder)
    assert {r.month: r.action for r in done.collect()} == {"2024-01": "kept", "2024-02": "replaced", "2024-03": "removed", "2024-04": "added"}
    assert files() == january
    read = read_monthly_csv(spark, folder, ["transaction_id", "amount", "day"]).collect()
    assert sorted((r.transaction_id, float(r.amount), r.day, r.month) for r in read) == [(i, a, str(d), str(d)[:7]) for i, a, d in second]


def test_changes_turn_the_old_table_into_the_new_one(spark):
    old = [("a", 1.0, None), ("b", 2.0, None), (None, 3.0, None), ("d", 4.0, None)]
    new = [("a", 1.0, None), ("b", 2.5, None), (None, 3.5, None), ("e", None, None)]
    found = sales.changes(spark.createDataFrame(old, COLUMNS), spark.createDataFrame(new, COLUMNS), "transaction_id")
    assert {(r.change, r.transaction_id, r.amount) for r in found.collect()} == {("update", "b", 2.5), ("update", None, 3.5), ("delete", "d", 4.0), ("insert", "e", None)}


@pytest.mark.parametrize("job, sql", [(jobs.monthly_csv_exports, exports_sql.MONTHLY_CSV_EXPORTS_SQL), (jobs.transaction_changes_since, exports_sql.TRANSACTION_CHANGES_SINCE_SQL)])
def test_jobs_match_their_sql(spark, small_dir, duck, job, sql):
    ok, message = same_rows(job(spark, small_dir).collect(), duck.execute(sql).fetchall())
    assert ok, message
