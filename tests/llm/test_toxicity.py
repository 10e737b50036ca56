"""Ordinal severity on made-up graded texts and on held-out labelled documents."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from walletlake.llm.toxicity import fit_severity, score_severity


def test_four_grades_are_told_apart(spark):
    """Invented words stand for terms of growing severity."""
    rng = random.Random(6)
    terms = [[], ["mildzor"], ["mildzor", "roughzak"], ["mildzor", "roughzak", "vilezum"]]
    rows = []
    for i in range(1600):
        grade = i % 4
        words = [str(rng.randrange(3000)) for _ in range(rng.randrange(5, 80))] + [t + rng.choice(["", "s", "ish"]) for t in terms[grade]]
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_severity(docs.drop("grade"), docs.filter("doc_id < 1000").select("doc_id", "grade"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 3
    out = score_severity(docs.filter("doc_id >= 1000").withColumnRenamed("grade", "true"), model).collect()
    assert sum(r["grade"] == r["true"] for r in out) > 0.95 * len(out)
    means = [sum(r["severity"] for r in out if r["true"] == g) / 150 for g in range(4)]
    assert all(abs(m - g) < 0.4 for g, m in enumerate(means))


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("grade"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_severity(docs, labels.filter(~held))
    out = score_severity(docs, model).withColumnRenamed("grade", "found").join(labels.filter(held), "doc_id")
    counts = {(r["grade"], r["found"]): r["count"] for r in out.groupBy("grade", "found").count().collect()}
    toxic = counts.get((1, 1), 0) + counts.get((1, 0), 0)
    # Some texts labelled toxic hold no toxic term at all and can't be found.
    assert toxic > 30 and counts.get((1, 1), 0) >= 0.9 * toxic
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "bad " * 9000, None)], "doc_id long, text string, severity string")
    labels = spark.createDataFrame([(1, 0), (1, 0), (None, 1), (2, None), (9, 1)], "doc_id long, grade int")
    for some in (labels, labels.limit(0), labels.filter("doc_id = 1"), labels.filter("doc_id = 9")):
        out = score_severity(docs, fit_severity(docs, some))
        assert out.columns == ["doc_id", "text", "severity", "grade"] and len(out.collect()) == 3
    assert score_severity(docs.limit(0), fit_severity(docs.limit(0), labels)).count() == 0
