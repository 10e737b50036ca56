"""Benchmark hits against a brute-force version on small made-up texts."""

from __future__ import annotations

import random
import re

from walletlake.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ascii_upper(words):
    return ["".join(c.upper() if c.isascii() else c for c in w) for w in words]


def brute_force(docs, items, window=13):
    out = []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, item_text in items:
            own = words_of(item_text)
            n = min(window, len(own))
            parts = {tuple(own[s:s + n]) for s in range(len(own) - n + 1)} if n else set()
            for s in range(len(words) - n + 1):
                if n and tuple(words[s:s + n]) in parts:
                    hit.update(range(s, s + n))
                    found.add("" if item is None else str(item))
        out.append((i, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["Ab", "c", "dé", "7", "x9", "ßa"])
    long_items = [(i, " ".join(word() for _ in range(rng.randrange(15, 30)))) for i in range(12)]
    items = [*long_items, (40, "one, TWO"), (41, "seven"), (42, None), (43, "?!"), (None, "no id here"), (44, long_items[0][1])]
    docs = [(90, None), (91, ""), (92, "...")]
    for i in range(90):
        parts = [" ".join(str(rng.randrange(50)) for _ in range(rng.randrange(40)))]
        if rng.random() < 0.7:
            text = rng.choice(items)[1] or ""
            cut = text.split()[rng.randrange(3):]
            parts.insert(rng.randrange(2), rng.choice(["; ", " ", "\n--"]).join(ascii_upper(cut)))
        docs.append((i, " - ".join(parts)))
    expected = sorted(brute_force(docs, items))
    assert sum(r[4] for r in expected) > 10
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (64 << 20, 300):
        got = find_contamination(frame, benchmark, max_benchmark_bytes=limit)
        assert sorted(map(tuple, got.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect())) == expected


def test_cut_removes_hit_stretches_only(spark):
    item = " ".join(f"q{i}" for i in range(14))
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}! After é", "a"), (2, "clean  text", "b"), (3, None, None)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    out = find_contamination(docs, benchmark, cut=True)
    assert out.columns == ["doc_id", "text", "items", "n_words", "n_hit", "contaminated"]
    got = {r["doc_id"]: r for r in out.collect()}
    assert got[1]["text"] == "Before, ! After é" and got[1]["items"] == ["7"] and got[1]["contaminated"]
    assert got[2]["text"] == "clean  text" and got[3]["text"] == "" and not got[3]["contaminated"]
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0
