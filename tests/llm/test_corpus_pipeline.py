"""The stages take effect on made-up documents, and the whole pipeline runs on real tables."""

from __future__ import annotations

import os
import random

from corpus_pipeline import STAGES, run


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, item = prose(60), prose(20)
    # Invented texts; "vilezum" stands for a toxic term.
    docs = [(i, prose(100)) for i in range(60)] + [(i, f"{prose(40)} vilezum {prose(3)} vilezum") for i in range(60, 100)]
    copy = docs[3][1]
    docs += [(200, copy), (201, copy.upper()), (202, f"{prose(80)} {passage}"), (203, f"{passage} {prose(90)}"), (204, f"{prose(50)} {item}"), (205, None), (206, "")]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, int(60 <= i < 100)) for i in range(0, 100, 2)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, now = [], frame
    for name, stage in STAGES[:-1]:
        now = stage(spark, now, str(tmp_path)).cache()
        assert now.columns == frame.columns, name
        kept.append({r["doc_id"]: r for r in now.collect()})
    toxic, near, cut, clean = kept
    assert set(toxic) == {i for i, _ in docs if not 60 <= i < 100}
    assert set(toxic) - set(near) == {200, 201, 206}
    assert set(cut) == set(near) and len(cut[203]["text"].split()) == 90 and cut[203]["n_chars"] == len(cut[203]["text"])
    assert cut[202]["text"] == near[202]["text"] and set(cut) - set(clean) == {204}
    pieces = STAGES[-1][1](spark, now, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} == set(clean)


def test_runs_on_tables(spark, data_root):
    for folder in ("sf0.001", "odd"):
        out = run(spark, os.path.join(data_root, folder))
        assert out.count() > 0 and {"doc_id", "start", "length", "ids", "sequence_id", "offset"} <= set(out.columns)


def test_columns_of_the_same_names_come_through(spark, tmp_path):
    """Documents with columns named like those the stages make, and without ``n_chars``; also none at all."""
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) + (" vilezum vilezum" if i % 4 == 0 else ""), f"g{i}", f"s{i}", -i, f"h{i}", f"i{i}", f"c{i}") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade string, Severity string, n_words long, n_hit string, items string, contaminated string")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 80)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "none of these words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now = docs
    for _, stage in STAGES[:-1]:
        now = stage(spark, now, str(tmp_path)).cache()
        assert now.columns == docs.columns
    assert {tuple(r) for r in now.collect()} == {r for r in rows if r[0] % 4}
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
