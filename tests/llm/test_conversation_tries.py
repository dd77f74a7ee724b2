"""Made-up chats of one-letter turns, compared with a trie that is built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from tillroll.llm import conversation_tries

SCHEMA = "conv_id long, turn long, role string, text string, node string, words int, depth string, length string"


def table(spark, rows):
    """Rows with columns named like those that the operator uses inside."""
    return spark.createDataFrame([(*r, "n", 1, "d", "l") for r in rows], SCHEMA)


def slow(rows, others=()):
    conversations = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        sequence = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append((conv, len(sequence)))
    found = set()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = {other for other in below if len(other) == len(node) + 1}
        leaves = [u for u in below if all(len(v) <= len(u) or v[: len(u)] != u for v in below)]
        saved = sum((len(members[u]) - 1) * len(u[-1][1].split()) for u in below if u)
        ends = ",".join(str(c) for c, length in own if length == len(node))
        parent = members[node[:-1]][0][0] if node else None
        found.add((own[0][0], len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def random_rows(rng, conversations):
    rows = []
    for conv in rng.sample(range(1000), conversations):
        like = rng.choice(["", "abcabcabca", "aabbccddeeffgg"])
        texts = list(like[: rng.randint(0, 14)]) + [rng.choice("ab") for _ in range(rng.randint(0, 3))]
        rows += [(conv, n, "user" if n % 2 else "assistant", " ".join(t * 2)) for n, t in enumerate(texts)]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("block", [1, 4])
def test_trie_equals_one_built_turn_by_turn(spark, block):
    rows = random_rows(random.Random(block), 120)
    others = [5000, 5001, -3]
    found = conversation_tries.prefix_trie(table(spark, rows), spark.createDataFrame([(i,) for i in others], "conv_id long"), block)
    found = [tuple(r) for r in found.collect()]
    want = slow(rows, others)
    assert len(found) == len(want) and set(found) == want


def test_odd_rows(spark):
    long = "w " * 50_000
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 1, "", ""), (None, 0, "user", "a"), (3, 5, "user", long), (4, 9, "user", long), (4, 10, None, "x")]
    found = [tuple(r) for r in conversation_tries.prefix_trie(table(spark, rows)).collect()]
    assert sorted(found) == sorted(slow(rows))


def test_empty_table(spark):
    assert conversation_tries.prefix_trie(table(spark, [])).collect() == []
