"""Collocations against a brute-force version on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from walletlake.llm.collocations import mine_collocations


def slow_collocations(rows, least=10, top=2000):
    counts, total, out = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least:
                cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                longer = [c for other, c in f.items() if len(phrase) == 2 and len(other) == 3 and c >= least and phrase in (other[:2], other[1:])]
                if not any(100 * c >= 50 * a for c in longer):
                    found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(7)
    words = ["a", "B", "b", "new", "York", "YORK", "é", "É", "x.y", "ça", "日本", "\x00", "of"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", "\n", "\r\n", "\x0b", ",", "?"]
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("...", ""), ("one", "xx")]
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(1, 60)))
        rows.append((text, rng.choice(["en", "en", "en", "de", "", None])))
    rows += [("new york city", "fr")] * 30 + [("york city hall", "fr")] * 9  # repeated rows
    got = mine_collocations(spark.createDataFrame(rows, "text string, lang string").repartition(5))
    expected = slow_collocations(rows)
    assert len(expected) > 100 and {tuple(r) for r in got.collect()} == expected
    few = mine_collocations(spark.createDataFrame(rows, "text string, lang string"), top=7)
    assert {tuple(r) for r in few.collect()} == slow_collocations(rows, top=7)


def test_one_long_text_and_no_rows(spark):
    """A text of several slices' length is one text; an empty table has no phrases."""
    text = "alpha beta gamma. " * 1_500_000
    docs = spark.createDataFrame([(text, "en", 1)], "text string, lang string, n long")
    assert [tuple(r) for r in mine_collocations(docs).collect()] == [("en", 1, "alpha beta gamma", *[1_500_000] * 3, 4_500_000, 1_000_000)]
    assert mine_collocations(docs.limit(0)).count() == 0
