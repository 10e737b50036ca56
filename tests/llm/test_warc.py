"""Archives give back every page, and the same pages give the same files."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

from walletlake.llm.warc import read_archives, write_archives


def made_up_pages():
    rng = random.Random(9)
    big = ["<p>" + "é" * n + "</p>" for n in (60, 100, 5000)]
    pages = [(i, f"http://h/{i}", rng.choice([*big, "short", None, "", "WARC/1.1\r\n\r\n" * 20, f"<b>{i}</b>" * 40])) for i in rng.sample(range(-50, 5000), 300)]
    return pages + [(6000, None, big[0]), (6001, "http://a b\r\nX: 1", big[0])]


def test_round_trip(spark, tmp_path):
    pages = made_up_pages()
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", i)
    files = []
    for partitions in (2, 7):
        folder = str(tmp_path / f"archive-{partitions}")
        manifest = write_archives(frame.repartition(partitions), folder, shard_bytes=60_000, file_bytes=2_000)
        rows = {r["page_id"]: r for r in read_archives(manifest, folder).collect()}
        assert len(rows) == len(pages) == sum(r["records"] for r in manifest.collect())
        for i, _, html in pages:
            payload, row = (html or "").encode(), rows[i]
            assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
            revisit = len(payload) >= 100 and first[html] != i
            assert (row["record_type"], row["refers_to"]) == (("revisit", first[html]) if revisit else ("response", None))
            assert row["html"] == (None if revisit else html or "")
        names = sorted(n for n in os.listdir(folder) if n.endswith(".gz"))
        assert len(names) > 10 and not [n for n in os.listdir(folder) if n.endswith(".tmp")]
        files.append({n: open(f"{folder}/{n}", "rb").read() for n in names})
        assert all(gzip.decompress(content).startswith(b"WARC/1.1\r\n") for content in files[-1].values())
    assert files[0] == files[1]


def test_odd_tables(spark, tmp_path):
    frame = spark.createDataFrame([(None, None, "x" * 200), (None, "u", "x" * 200), (4, "u", "x" * 200), (4, "u", "x" * 200), (5, "u", "x" * 200)], "page_id long, url string, html string")
    folder = str(tmp_path / "odd")
    rows = read_archives(write_archives(frame, folder), folder).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in rows) == [
        (0, "response", 0), (0, "response", 0), (4, "response", 0), (4, "response", 0), (5, "revisit", 4)]
    folder = str(tmp_path / "empty")
    assert read_archives(write_archives(frame.limit(0), folder), folder).count() == 0
