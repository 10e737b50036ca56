"""Fingerprints and groups against a brute-force version."""

from __future__ import annotations

import random

import xxhash

from walletlake.llm.components import connected_components
from walletlake.llm.simhash import fingerprint, near_duplicates


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(p, seed=42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = [[str(rng.randrange(10**6)) for _ in range(rng.choice([3, 60, 300]))] for _ in range(12)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "oNE"), (905, "É x"), (906, "é x")]
    for i in range(250):  # made-up near copies: a few words changed
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(["new", "other"])
        rows.append((i * 7 % 251, " ".join(words)))
    prints = {i: slow_fingerprint(t) for i, t in rows}
    assert all(fingerprint((t or "").encode()) == prints[i] for i, t in rows)
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = slow_components(prints, linked)
    assert 20 < len(set(expected.values())) < 230
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (None, "c d e f")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_documents_without_id_do_not_join_unrelated_groups(spark):
    """Two made-up texts, each with a near copy that has no id."""
    rows = []
    for i in (1, 2):
        text = " ".join(f"{i}word{k}" for k in range(1001))
        near = next(t for t in (f"{text} end{k}" for k in range(1000)) if 0 < (fingerprint(t.encode()) ^ fingerprint(text.encode())).bit_count() <= 4)
        rows += [(i, text), (None, near)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, 1), (0, 2), (1, 1), (2, 2)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    expected = slow_components({n for pair in links for n in pair}, links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == expected
