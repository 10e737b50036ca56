"""Jobs taking ``(spark, data_dir)``: each applies one operator of this package to its whole
table and returns a row per input row, with digests in place of long texts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm import collocations, decontamination, divergence, embeddings, fingerprints, packing, repeated_bytes, repeated_words, sharding, simhash, toxicity, urls, warc
from walletlake.llm.frames import shared_folder, stored

SHARDS = 40
SEARCHED = 50
URL_RULES = {"net/": urls.BLOCK, "example.net/en/": urls.ALLOW, "example.com/de/": urls.BLOCK, "org/fr/": urls.ALLOW}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are cut out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    out = repeated_words.remove_repeated_passages(docs, rejoin=True)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark items, and whether it is contaminated."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    out = decontamination.find_contamination(docs, _table(spark, data_dir, "benchmark"))
    return out.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                      F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates that it belongs to."""
    out = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, and where it would go if one shard more were appended."""
    out = sharding.shard_documents(_table(spark, data_dir, "documents"), SHARDS)
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule, if any."""
    out = urls.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return out.select("page_id", "host", "path", "rule", "verdict", "score")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and grade of toxic language in each document, learnt from the labelled ones. The
    labels know two grades: 0, and 1 for toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).select("doc_id", "severity", "grade")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links, group and representative of each embedding."""
    return embeddings.link_similar(_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a new shared folder, and list the records read back from them."""
    folder = f"{shared_folder(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    manifest = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document keeps once long strings found elsewhere are cut out."""
    out = repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each source apart."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and of its edited text, how alike they are, and how alike the next document is.
    ``n_near`` counts the other documents within three bits, for every document whose id SEARCHED divides."""
    docs = stored(fingerprints.fingerprint_edits(_table(spark, data_dir, "documents").select("doc_id", "text")), "fingerprints")
    copies = docs.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    asked = docs.filter(F.col("doc_id") % SEARCHED == 0).select("fingerprint").distinct()
    near = fingerprints.within_radius(asked, copies.select("fingerprint")).join(copies, "fingerprint")
    near = near.groupBy(F.col("query").alias("fingerprint")).agg((F.sum("copies") - 1).alias("n_near"))
    text = lambda c: F.lower(F.lpad(F.hex(c), 16, "0")).alias(c)
    return docs.join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", text("fingerprint"), text("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.when(F.col("doc_id") % SEARCHED == 0, F.col("n_near")).alias("n_near"))
