"""Customer segments read the purchases once, however often the clustering reads its values."""

from __future__ import annotations

import datetime as dt

from tillroll.plans.segments import rfm_segments


def test_purchases_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    bought = [(f"c{i}", dt.date(2024, 1, 1 + i % 28), float(1 + i % 7)) for i in range(40) for _ in range(1 + i % 5)]
    loaded = spark.createDataFrame(bought, "customer_id string, transaction_date date, amount double")
    customers = spark.createDataFrame([(f"c{i}",) for i in range(45)], "customer_id string")
    segments = rfm_segments(customers, loaded.mapInArrow(counted, loaded.schema)).collect()
    assert read.value == len(bought)
    assert {r.customer_id for r in segments if r.segment == 0} == {f"c{i}" for i in range(40, 45)}
    assert len(segments) == 45
