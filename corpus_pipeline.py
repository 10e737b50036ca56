"""Turn raw documents into training sequences.

Toxic documents go, one document of every group of near-duplicates stays, passages that an earlier document
holds are cut, documents contaminated with benchmark items go, and the rest is packed. Every stage
takes ``(spark, docs, data_dir)`` and works on all that the one before kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm.decontamination import find_contamination
from walletlake.llm.frames import stored
from walletlake.llm.packing import pack_documents
from walletlake.llm.repeated_words import remove_repeated_passages
from walletlake.llm.simhash import near_duplicates
from walletlake.llm.toxicity import fit_severity, score_severity


def beside(docs: DataFrame, made: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step``, which adds the columns ``made``, and return the columns of ``docs``. Columns of these
    names that ``docs`` brings along are set aside meanwhile."""
    aside = {c: f"_kept_{i}" for i, c in enumerate(docs.columns) if c.lower() in made}
    return step(docs.withColumnsRenamed(aside)).select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose grade, learnt from the labelled ones, is the clean one (0)."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).select("doc_id", F.col("toxic").alias("grade"))
    model = fit_severity(docs, labels)
    return beside(docs, ["severity", "grade"], lambda rows: score_severity(rows, model).filter("grade = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every SimHash group. Documents without id stay; rows that
    share an id stay or go together."""
    surplus = near_duplicates(docs, shingle=4, max_bits=4).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of 13 words and more that an earlier one holds. ``n_chars``
    follows the text where it changed."""
    def cut(rows: DataFrame) -> DataFrame:
        out = remove_repeated_passages(rows)
        length = F.when(F.col("n_removed") > 0, F.length("text"))
        return out.withColumn("n_chars", length.otherwise(F.col("n_chars")).cast("long")) if "n_chars" in rows.columns else out

    return beside(docs, ["n_words", "n_removed"], cut)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in passages of benchmark items."""
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return beside(docs, ["n_words", "n_hit", "items", "contaminated"], lambda rows: find_contamination(rows, items).filter("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; each stage's result is written to the shared
    folder and read back by the next."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
