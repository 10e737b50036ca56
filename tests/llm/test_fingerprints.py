"""Fingerprints, edits and searches against brute-force versions on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from walletlake.llm.fingerprints import fingerprint_edits, likeness, simhash, within_radius

MASK = 2**64 - 1


def mix(h):
    h = (h ^ h >> 30) * 0xBF58476D1CE4E5B9 & MASK
    h = (h ^ h >> 27) * 0x94D049BB133111EB & MASK
    return h ^ h >> 31


def slow_simhash(text):
    words = [xxhash.xxh64_intdigest(w) for w in text.encode().lower().split()]
    terms = Counter(w >> 20 for w in words)
    terms.update(mix((a * 0x9E3779B97F4A7C15 + b) & MASK) >> 20 for a, b in zip(words, words[1:]))
    votes = [0] * 64
    for term, n in terms.items():
        h = mix(term << 20)
        for bit in range(64):
            votes[bit] += round(16 * (1 + math.log2(n))) * (1 if h >> bit & 1 else -1)
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def texts(seed, count):
    rng = random.Random(seed)
    words = ["the", "The", "of", "é", "É", "日本", "x.", *[f"w{i}" for i in range(300)]]
    return ["", " \n", "one", "one", *(rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(count))]


def test_fingerprints_match_brute_force():
    rows = texts(1, 600)
    assert simhash(pa.array([t.encode() for t in rows])).tolist() == [slow_simhash(t) for t in rows]


def test_edits_and_neighbours(spark):
    rows = [(i * 7 % 601, t) for i, t in enumerate(texts(2, 500))] + [(-5, None)]
    expected = {}
    ordered = sorted(rows, reverse=True)
    for (i, text), (_, other) in zip(ordered, ordered[1:] + ordered[:1]):
        text, other = text or "", other or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        expected[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), *map(slow_simhash, (text, edited, other)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_chars", "2 AS part").repartition(3)
    got = fingerprint_edits(docs)
    assert {r[0]: (r[1], r[2], *(x % 2**64 for x in r[3:])) for r in got.collect()} == expected
    assert got.count() == len(rows)


def test_few_rows_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in fingerprint_edits(docs).collect()) == [(0, 0), (0, 5), (4, 5), (4, 5)]
    alone = fingerprint_edits(docs.limit(1)).collect()
    assert len(alone) == 1 and alone[0]["fingerprint"] == alone[0]["next_fingerprint"]
    assert fingerprint_edits(docs.limit(0)).count() == 0


def test_search_finds_every_pair_once(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 40, np.uint64)
    prints = {0, 2**64 - 1}
    for b in base.tolist():  # made-up near copies: up to six bits changed
        prints |= {b ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 7), False)) for _ in range(12)}
    prints = sorted(prints)
    for radius in (0, 3, 5):
        expected = {(a, b, (a ^ b).bit_count()) for a in prints[::3] for b in prints if (a ^ b).bit_count() <= radius}
        signed = lambda xs: spark.createDataFrame([(x - 2**64 if x >> 63 else x,) for x in xs], "fingerprint long")
        got = [(r[0] % 2**64, r[1] % 2**64, r[2]) for r in within_radius(signed(prints[::3]), signed(prints), radius).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_likeness(spark):
    row = spark.sql("SELECT 5L a, -1L b, 4294967295L c, 65535L d, 0L e").select(
        likeness(F.col("a"), F.col("a")), likeness(F.col("b"), F.col("e")), likeness(F.col("c"), F.col("e")), likeness(F.col("d"), F.col("e"))).first()
    assert row[0] == 1 and row[1] == 0 and abs(row[2]) < 1e-9 and abs(row[3] - math.sqrt(0.5)) < 1e-9
