"""SimHash groups against a comparison of all fingerprints. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnlens.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    root = dict(zip(prints, prints))
    for a in prints:
        for b in prints:
            if bin(prints[a] ^ prints[b]).count("1") <= radius and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 3)
    pick = random.Random(2)
    texts = [" ".join(pick.choices("abcdefghij", k=pick.randint(1, 40))) for _ in range(60)]
    texts += [t + " x" for t in texts] + [None, "", " \n", "Two Words", "two\x0bwords", "no break here", "a b " * 20_000]
    rows = [(i, t, "own", 1) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, print string, least int"), radius=12).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    want = components(prints, 12)
    assert {i: r.component_id for i, r in found.items()} == want and 5 < len(set(want.values())) < len(rows) - 5


@pytest.mark.parametrize("size", [300, 2000, 21_000])
def test_tiles_connect_what_is_close(size):
    random = np.random.default_rng(size)
    one = random.integers(0, 2**63, size, dtype=np.uint64)
    other = one[:50] ^ np.uint64(0b1011 << 20)
    links = simhash.close_links(one, np.concatenate([other, random.integers(0, 2**63, 100, dtype=np.uint64)]), 3)
    assert {(int(a), int(b)) for a, b in zip(one, other)} <= set(links) and len(links) < 60
    near = np.unique(one[0] ^ (np.uint64(1) << np.arange(40, dtype=np.uint64)))
    assert len(simhash.close_links(np.concatenate([one[1:], near]), None, 2)) == 39


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "something else"), (9, None)], "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.simhash_groups(docs).collect())
    assert found == [("7", "7"), ("7", "7"), ("9", "9"), ("None", "7"), ("None", "None")]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
    assert simhash.simhash_groups(docs.where(F.col("doc_id") == 9)).first().fingerprint == "0" * 16
