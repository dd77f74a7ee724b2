import random

import numpy as np
import xxhash

from tests.llm.rows import documents, invented, odd_texts
from tillroll.llm import near_duplicates as nd


def slow_simhash(text: str | None, size: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: list[int]) -> list[int]:
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = [invented(rng, 300) for _ in range(40)]
    for text in texts[:20]:
        words = text.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = list(enumerate(texts, 10)) + odd_texts(rng)
    found = nd.near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    prints = [slow_simhash(t, 4) for _, t in rows]
    groups = slow_groups(prints)
    smallest = {g: min((i for (i, _), own in zip(rows, groups) if own == g and i is not None), default=None) for g in set(groups)}
    want = sorted((str(i), f"{p:016x}", smallest[g]) for (i, _), p, g in zip(rows, prints, groups))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == want


def test_near_fingerprints_always_share_a_key():
    rng = np.random.default_rng(3)
    ours = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    theirs = ours.copy()
    for row in range(len(ours)):
        for bit in rng.choice(64, 4, replace=False):
            theirs[row] ^= np.uint64(1) << np.uint64(bit)
    shared = [set() for _ in ours]
    for key, row in zip(*nd.keys(ours)):
        shared[row].add(key)
    met = np.zeros(len(ours), bool)
    for key, row in zip(*nd.keys(theirs)):
        met[row] |= key in shared[row]
    assert met.all()


def test_large_keys_connect_like_small_ones():
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    prints = np.unique([centre ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 2, replace=False))) for _ in range(200)])
    left, right = nd.links_under_keys(np.zeros(len(prints), np.int32), prints, 4)
    assert len(left) == len(prints) - 1 and (np.bitwise_count(left ^ right) <= 4).all()


def test_empty_table(spark):
    assert nd.near_duplicates(documents(spark, [])).collect() == []
