"""Deal documents into shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BLOCKS = 1024


def jump_path(key: Column, shards: int) -> Column:
    """Where ``key`` lies among ``shards`` shards (``at``), and the first shard number beyond that it jumps to
    as shards are appended (``next``).

    From shard b a key jumps to (b + 1) / u, rounded down, where u in (0, 1] is drawn from the key and b.
    The path doesn't depend on the number of shards, which only says where it ends, so appending one
    shard moves only the keys that jump into it. Every jump goes up, so ``shards`` steps always do.
    """
    state = lambda at, then: F.struct(F.lit(at).cast("long").alias("at"), F.lit(then).cast("long").alias("next"))

    def jump(path: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, path["next"]), 33) + 1) / F.lit(2.0**31)
        further = F.struct(path["next"].alias("at"), F.floor((path["next"] + 1) / draw).cast("long").alias("next"))
        return F.when(path["next"] < shards, further).otherwise(path)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), state(0, 0), jump)


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Assign every document to one of ``shards`` shards by its id.

    Returns the id column, ``size`` (UTF-8 bytes of the text plus ``overhead``), ``text_crc32``, ``shard``, ``slot``
    (place within the shard, without gaps from 0) and ``grown_shard`` (the shard if one more is
    appended). A null text has no bytes. Rows that share an id, or have none, share a shard and get slots of
    their own. Slots are numbered in blocks, so no task ever sorts a whole shard.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    key = F.col(f"`{id_col}`")
    path = jump_path(key, shards)
    block = F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_BLOCKS)).cast("int")
    placed = docs.select(key.alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         path.alias("path"), block.alias("block"))
    placed = placed.select("id", "size", "text_crc32", "block", F.col("path.at").cast("int").alias("shard"),
                           F.when(F.col("path.next") == shards, shards).otherwise(F.col("path.at")).cast("int").alias("grown_shard"))
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    starts = counts.select("shard", "block", before.alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")) - 1
    return placed.withColumn("within", within).join(starts, ["shard", "block"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"), "grown_shard")
