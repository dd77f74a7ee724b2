"""Operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.dedup import keep_first, mark_first
from tillroll.operators.ranking import position_desc, top_k_per_group


def test_position_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    values = [float(rng.choice([0, 0, 0, 1, 2.5, 3, 7, 7, 10])) + rng.choice([0, 0.25]) for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: r.position for r in position_desc(df, "v", rows_per_range=40).collect()}
    want = {i: 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}
    assert got == want


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), f"k{i}", float(rng.randint(0, 20))) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    got = sorted((r.g, r.rank, r.k) for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], 5).collect())
    want = []
    for g in "abc":
        best = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(best)]
    assert got == sorted(want)


def test_keep_first_on_a_hot_key(spark):
    rows = [("hot", i) for i in range(500)] + [(f"k{i}", 1000 + i) for i in range(50)]
    rng = random.Random(1)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, row_pos long").repartition(6)
    got = {r.k: r.row_pos for r in keep_first(df, ["k"]).collect()}
    assert got["hot"] == 0 and len(got) == 51


def test_first_rows_are_marked_on_a_hot_key(spark):
    rows = [("hot", i, i % 3 > 0) for i in range(9000)] + [(None, 9000 + i, i > 1) for i in range(4)] + [("none", 9100, None)]
    df = spark.createDataFrame(rows, "k string, row_pos long, good boolean").repartition(6)
    marked = mark_first(df, ["k"], F.col("good"), "first").collect()
    assert len(marked) == len(rows)
    assert sorted(r.row_pos for r in marked if r.first) == [1, 9002]


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    links = [(f"n{rng.randint(0, 60)}", f"e{rng.randint(0, 40)}") for _ in range(90)]
    links += [(f"n{i}", f"e{i + 100}") for i in range(60, 70)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, link in links:
        a, b = find(node), find("#" + link)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for node, _ in links:
        members.setdefault(find(node), set()).add(node)
    want = {n: min(group) for group in members.values() for n in group}
    df = spark.createDataFrame(links, "node string, link string")
    got = {r.node: r.component for r in connected_components(df, "node", "link").collect()}
    assert got == want


def test_keep_first_treats_null_keys_as_one_group(spark):
    df = spark.createDataFrame([(None, 3), ("a", 2), (None, 1), ("a", 5)], "k string, row_pos long")
    assert sorted((r.k or "", r.row_pos) for r in keep_first(df, ["k"]).collect()) == [("", 1), ("a", 2)]
