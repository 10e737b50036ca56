"""Passage removal against a brute-force version on small made-up texts."""

from __future__ import annotations

import random
import re

from walletlake.llm.repeated_words import remove_repeated_passages


def brute_force(rows, window=13):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - window + 1):
            key = tuple(w[s:s + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - window + 1):
            if first[tuple(w[s:s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def made_up_rows(seed=5, n=60):
    """Invented texts that share passages, with copies, odd white space and non-ASCII words."""
    rng = random.Random(seed)
    vocabulary = ["a", "bé", "c,", "dd", "e f", "ß", "g", "　h"]
    shared = [[rng.choice(vocabulary) for _ in range(rng.randrange(10, 40))] for _ in range(6)]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(rng.randrange(0, 5)):
            parts += rng.choice(shared) if rng.random() < 0.6 else [str(rng.random()) for _ in range(rng.randrange(1, 30))]
        rows.append((i * 3 % n, rng.choice([" ", "\n", "\t\t", "  "]).join(parts)))
    return rows


def test_matches_brute_force(spark):
    rows = made_up_rows() + [(1000, None), (1001, ""), (1002, "   "), (1003, "x " * 5000), (1004, "x " * 20), (2, made_up_rows()[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = brute_force(rows)
    assert sum(r[2] for r in expected) > 100
    for group_bytes in (8 << 20, 1500):
        got = remove_repeated_passages(docs, rejoin=True, group_bytes=group_bytes)
        assert sorted(map(tuple, got.select("doc_id", "n_words", "n_removed", "text").collect())) == expected


def test_copies_in_neighbouring_rows(spark):
    """Made-up texts whose only other copy is the next row of the same partition."""
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    texts = []
    for n in range(13, 20):
        texts += [words(f"same{n}_", n)] * 2
    texts += [words("period", 7) * 6] * 2 + [words("head", 9) + words("border", 13), words("border", 13) + words("tail", 9)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    expected = brute_force(rows)
    assert [r[2] for r in expected[1::2]] == [*range(13, 20), 42, 13]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), rejoin=True)
    assert sorted(map(tuple, got.select("doc_id", "n_words", "n_removed", "text").collect())) == expected


def test_other_columns_survive_and_untouched_texts_stay(spark):
    passage = " ".join(f"w{i}" for i in range(15))
    rows = [(1, f"{passage}  end", "x", 7), (2, f"start {passage}", None, 8), (None, passage, "y", 9), (3, "a\n b", "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rest string, `n_words` long")
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert got[1]["text"] == f"{passage}  end" and got[2]["text"] == "start" and got[None]["text"] == ""
    assert got[3]["text"] == "a\n b" and got[3]["n_words"] == 2 and got[2]["rest"] is None and got[1]["rest"] == "x"
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    assert remove_repeated_passages(docs).columns == ["doc_id", "text", "rest", "n_words", "n_removed"]


def test_names_that_differ_only_in_case(spark):
    docs = spark.createDataFrame([(1, "a b", 7)], "doc_id long, Text string, N_words long")
    assert remove_repeated_passages(docs).columns == ["doc_id", "Text", "N_words", "n_removed"]
    assert tuple(remove_repeated_passages(docs).first()) == (1, "a b", 2, 0)
