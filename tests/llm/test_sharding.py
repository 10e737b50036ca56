"""Shard laws: even sizes, gapless slots, and movement only into an appended shard."""

from __future__ import annotations

import zlib
from collections import defaultdict

from walletlake.llm.sharding import shard_documents


def test_laws(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "repeat('é', id % 50) AS text", "1 AS shard")
    rows = shard_documents(docs, 40).collect()
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        text = ("é" * (r["doc_id"] % 50)).encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        assert r["grown_shard"] in (r["shard"], 40)
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.25 * min(sizes.values())
    moved = sum(r["grown_shard"] == 40 for r in rows)
    assert 0.7 < moved * 41 / len(rows) < 1.3
    grown = {r["doc_id"]: r["shard"] for r in shard_documents(docs, 41).collect()}
    assert grown == {r["doc_id"]: r["grown_shard"] for r in rows}


def test_missing_values_and_plan(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (4, ""), (4, "")], "doc_id long, text string")
    out = shard_documents(docs, 3)
    assert len({(r["shard"], r["slot"]) for r in out.collect()}) == 4
    assert sorted(r["size"] for r in out.collect()) == [16, 16, 16, 17]
    assert shard_documents(docs.limit(0), 3).count() == 0
    assert {r["shard"] for r in shard_documents(docs, 1).collect()} == {0}
    assert "Python" not in out._jdf.queryExecution().toString()
