"""Connected components of links, labelled by their smallest node.

Two rules alternate until no link changes.  *Large star*: every node points
its larger neighbours at the smallest node it knows.  *Small star*: every
node points itself and its smaller neighbours at the smallest of them.  Each
rule keeps the components as they are and at least halves long chains, so
the number of passes grows with the logarithm of the longest chain, and no
limit on passes is needed.

Each pass is a grouped minimum (combined before the shuffle) and an equi-join
of two stored tables.  Both join sides are shuffled for that join alone, so
adaptive execution can split a node that holds a large share of all links.
Stored passes also end the lineage: a lost executor repeats one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def connected_components(links: DataFrame, node: str, link: str, label: str = "component") -> DataFrame:
    """``(node, label)`` for every distinct non-null node of a two-sided table.

    A row says that ``node`` carries ``link`` (a customer id and an email);
    nodes sharing a link are connected.  Rows with a null side are ignored.
    """
    carried = stored(links.select(F.col(node).alias("node"), F.col(link).alias("link")).dropna().distinct())
    hubs = stored(carried.groupBy("link").agg(F.min("node").alias("hub")))
    pairs = carried.join(hubs, "link").select("node", "hub")
    roots = component_roots(pairs, "node", "hub")
    return (
        carried.select("node").distinct()
        .join(roots, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("root", "node").alias(label))
    )


def component_roots(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every node that is not the smallest of its component.

    Pairs of a node with itself, and pairs with a null, link nothing.
    """
    low, high = F.least(left, right), F.greatest(left, right)
    edges = stored(pairs.where(F.col(left) != F.col(right)).select(high.alias("node"), low.alias("root")).distinct())
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges))
    return edges


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: count, and sums over a hash and over its high bits."""
    h = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("centre", "other")
    lowest = stored(both.groupBy("centre").agg(F.least("centre", F.min("other")).alias("low")))
    return stored(
        both.where("other > centre").join(lowest, "centre").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = stored(edges.groupBy("node").agg(F.min("root").alias("low")))
    moved = edges.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return stored(moved.union(lowest.toDF("node", "root")).distinct())
