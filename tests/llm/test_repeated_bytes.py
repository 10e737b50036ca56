"""Byte repeats against a brute-force version on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from walletlake.llm.repeated_bytes import remove_repeated_bytes


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        out.append((len(d), sum(gone), runs, bytes(c for c, g in zip(d, gone) if not g)))
    return out


def made_up_texts(rng, n, length):
    """Invented letters, with shared passages at any place, copies with small edits, and periodic runs."""
    letters = lambda k: "".join(rng.choice("abcdeé ") for _ in range(k))
    shared = [letters(rng.randrange(length // 2, 4 * length)) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(shared) if rng.random() < 0.5 else letters(rng.randrange(2 * length)) for _ in range(rng.randrange(5))]
        text = list("".join(parts))
        for _ in range(rng.randrange(3)):
            if text:
                text[rng.randrange(len(text))] = "#"
        texts.append("".join(text))
    return texts + ["ab" * length, "a" * (3 * length), "a" * length, None, "", shared[0], shared[0], letters(length - 1)]


def test_matches_brute_force(spark):
    for seed, length, part, group_bytes in ((1, 400, 32, 8 << 20), (2, 400, 32, 6000), (3, 90, 16, 2500)):
        texts = made_up_texts(random.Random(seed), 70, length)
        expected = brute_force(texts, length)
        docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes long").repartition(3)
        out = remove_repeated_bytes(docs, length=length, part=part, group_bytes=group_bytes)
        assert out.columns == ["doc_id", "text", "n_bytes", "n_removed", "n_spans"]
        got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["text"])) for r in out.collect()}
        assert got == dict(enumerate(expected))


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
