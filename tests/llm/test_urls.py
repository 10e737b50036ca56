"""Rules against plain string handling, and the character models on held-out addresses."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import xxhash

from walletlake.llm.urls import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def expected_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:].split("?")[0].split("#")[0]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path


def expected_rule(host, path):
    fits = [r for r in RULES if (host == r.split("/", 1)[0] or host.endswith("." + r.split("/", 1)[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/en/a?b#c", "x://example.net/en", "x://net/", "x://net", "x://subnet/", "x://a.org/fr/x\ny",
           "x://É.ORG/fr/", "x://example.com:80/de/", "x://example.com/de/?x=://q.net/", "a://b://c.net/", "x://h?q=/en/", "x://h#/en/", "x://myexample.com/de/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(odd)], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in judge_urls(pages, RULES).collect()}
    assert len(rows) == len(odd)
    for i, url in enumerate(odd):
        host, path = expected_parts(url)
        rule = expected_rule(host, path)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule), url
        assert rows[i]["verdict"] == RULES[rule] if rule else rows[i]["verdict"] in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_models_separate_addresses_no_rule_covers(spark):
    rng = random.Random(4)
    good = lambda: "/".join(rng.choice(["guide", "lesson", "history", "science"]) for _ in range(3))
    bad = lambda: "-".join(rng.choice(["win", "casino", "xxx", "bonus", "pills"]) for _ in range(4)) + str(rng.randrange(10**4))
    made_up = [(i, f"http://{'ok.example' if i % 2 else 'no.example'}/{good() if i % 2 else bad()}") for i in range(3000)]
    made_up += [(i, f"http://other.test/{good() if i % 2 else bad()}") for i in range(3000, 3600)]
    out = judge_urls(spark.createDataFrame(made_up, "page_id long, url string"), {"ok.example/": "allow", "no.example/": "block"})
    open_ones = [r for r in out.collect() if r["rule"] is None]
    right = sum(r["verdict"] == ("allow" if r["page_id"] % 2 else "block") for r in open_ones)
    assert len(open_ones) == 600 and right > 0.97 * 600


def expected_scores(pages, verdicts, order):
    """Scores of the addresses without a verdict, from counts kept in dictionaries."""
    seen = {"allow": Counter(), "block": Counter()}
    for address, verdict in zip(pages, verdicts):
        if verdict and signed(xxhash.xxh64_intdigest(address.encode(), 42)) % 10:
            text = "\0" + address
            for i in range(1, len(text)):
                for n in range(min(i, order) + 1):
                    seen[verdict].update([text[i - n:i + 1], ("context", text[i - n:i])])
    scores = []
    for address, verdict in zip(pages, verdicts):
        text, ratio = "\0" + address, 0.0
        for i in range(1, len(text)):
            chance = {"allow": 1 / 256, "block": 1 / 256}
            for n in range(min(i, order) + 1):
                for side, counts in seen.items():
                    chance[side] = (counts[text[i - n:i + 1]] + 4 * chance[side]) / (counts["context", text[i - n:i]] + 4)
            ratio += math.log(chance["allow"]) - math.log(chance["block"])
        scores.append(None if verdict else ratio / max(1, len(address)))
    return scores


def signed(number):
    return number - (number >> 63 << 64)


@pytest.mark.parametrize("order", [5, 6])
def test_scores_follow_exact_counts_on_varied_addresses(spark, order):
    rng = random.Random(8)
    made_up = [("ok.example", "no.example", "other.test")[i % 3] + "/" + "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789-") for _ in range(40)) for i in range(3000)]
    verdicts = [("allow", "block", None)[i % 3] for i in range(3000)]
    pages = spark.createDataFrame([(i, f"http://{a}") for i, a in enumerate(made_up)], "page_id long, url string")
    expected = expected_scores(made_up, verdicts, order)
    out = judge_urls(pages, {"ok.example/": "allow", "no.example/": "block"}, order=order, group_bytes=10_000)
    got = {r["page_id"]: r["score"] for r in out.collect()}
    assert [got[i] for i in range(3000)] == [None if e is None else pytest.approx(e, abs=1e-9) for e in expected]
