import random
from itertools import combinations

import numpy as np

from tickframe.llm import simhash
from tickframe.llm.components import connected_components


def _components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, n) for n in range(101, 140)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert dict(map(tuple, found)) == _components(linked, [x for x in links if x[0] != x[1]])
    assert len(found) == len(linked)


def test_all_close_fingerprints_are_found(spark):
    """Also for a crowd of near copies around one fingerprint, which shares its anchors."""
    rng = random.Random(2)
    center, prints = rng.getrandbits(64), {rng.getrandbits(64) for _ in range(200)}
    prints |= {center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(400)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in list(prints)[:100]}
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    expected = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 2}
    for crowd in (5, 10_000):
        found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), 2, crowd).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_every_word_has_one_nearest_anchor():
    words = np.random.default_rng(1).integers(0, 2**63, 500, dtype=np.uint64)
    nearest = np.array([a[0] for a in simhash.anchors(words, 0)])
    assert [len(a) for a in simhash.anchors(words, 0)] == [1] * 500
    assert np.bitwise_count(nearest ^ (words & np.uint64(2**61 - 1))).max() <= 7


def test_fingerprints_are_those_of_spark_hashes(spark, make_docs):
    text = "The Quick brown\tfox jumps over é the lazy dog"
    words = [w.lower() for w in text.split()]
    rows = spark.createDataFrame([(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)], "s string").selectExpr("xxhash64(s) h").collect()
    bits = sum(1 << b for b in range(64) if 2 * sum((r["h"] >> b) & 1 for r in rows) > len(rows))
    assert simhash.fingerprint(text) == bits


def test_groups_of_odd_documents(make_docs):
    docs = make_docs([(7, None), (5, " \n"), (9, "One two"), (8, "one  TWO"), (8, "one  TWO"), (3, "something else entirely, on its own here")])
    found = sorted(map(tuple, simhash.near_duplicates(docs).collect()))
    assert [(i, c) for i, _, c in found] == [(3, 3), (5, 5), (7, 5), (8, 8), (8, 8), (9, 8)]
    assert found[1][1] == "0" * 16
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
