"""Property tests on small random inputs (made up for the tests)."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum
from tillroll.operators.dedup import keep_first

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", "a "]))


@settings(max_examples=15, deadline=None)
@given(st.lists(keys, min_size=1, max_size=40), st.randoms(use_true_random=False))
def test_keep_first_matches_python(spark, key_list, rng):
    positions = list(range(len(key_list)))
    rng.shuffle(positions)
    rows = list(zip(key_list, positions))
    df = spark.createDataFrame(rows, "k string, row_pos long").repartition(3)
    got = sorted(((r.k is None, r.k or ""), r.row_pos) for r in keep_first(df, ["k"]).collect())
    first = {}
    for k, pos in rows:
        if k not in first or pos < first[k]:
            first[k] = pos
    assert got == sorted(((k is None, k or ""), pos) for k, pos in first.items())


def test_exact_sum_does_not_depend_on_partitioning(spark):
    rng = random.Random(4)
    amounts = [round(rng.uniform(0.01, 500), 2) for _ in range(5000)]
    df = spark.createDataFrame([(i % 7, a) for i, a in enumerate(amounts)], "g int, amount double")
    results = set()
    for parts in (1, 3, 16):
        got = df.repartition(parts).groupBy("g").agg(exact_sum("amount").alias("s")).orderBy("g").collect()
        results.add(tuple(r.s for r in got))
    assert len(results) == 1
    total = df.agg(exact_sum("amount").alias("s")).first().s
    assert abs(total - sum(amounts)) < 1e-6
    assert df.agg(F.sum("amount")).first()[0] is not None
