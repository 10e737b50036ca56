"""The audit of sources against a brute-force version on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from walletlake.llm.divergence import SharedTrees, audit_sources


def slow_audit(rows, least=10, top=10):
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        groups = {s: c for (l, s), c in counts.items() if l == lang}
        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pair = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            term = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ["Ab", "c", "é", "ß", "日"] for b in ["", "x", "YZ", "ö", "q", "rr"]]
    rows = [(None, "en", "a"), ("", None, None), ("12 34 _", "de", "only"), ("few few", "xx", "s1"), ("few", "xx", "s2"), ("", "xx", "s3")]
    for i in range(500):
        source = rng.choice(["a", "a", "a", "b", "c", None, "é"])
        mine = words[:20] if source == "a" else words[5:]
        text = rng.choice([" ", "1", "\n"]).join(rng.choice(mine) for _ in range(rng.randrange(30)))
        rows.append((text, rng.choice(["en", "en", "de", None]), source))
    expected = slow_audit(rows)
    assert len(expected) > 150
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS n", "2 AS total").repartition(4)
    for cells in (1 << 18, 16):  # one segment a language, and many
        assert {tuple(r) for r in audit_sources(docs, cells=cells).collect()} == expected
    assert audit_sources(docs.limit(0)).count() == 0


def test_trees_share_equal_stretches():
    """Pairs of counts and their numbers are right, and zeros cost one node a level."""
    rng = np.random.default_rng(1)
    counts = np.where(rng.random((4, 1000)) < 0.02, rng.integers(1, 4, (4, 1000)), 0)
    trees = SharedTrees(counts)
    left, right, times = trees.meet(1, 2)
    got = {(int(trees.leaves[a]), int(trees.leaves[b])): int(n) for a, b, n in zip(left, right, times)}
    expected = Counter(zip(counts[1].tolist(), counts[2].tolist()))
    expected[0, 0] += trees.padding
    assert got == expected
    assert sum(len(low) for low, _ in trees.halves) < 700
