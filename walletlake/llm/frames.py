"""Helpers shared by the operators of this package: carrying unknown columns along, and
keeping intermediate tables where every executor can read them."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.session import use_checkpoints


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as Spark should see it; checkpoints go there too."""
    use_checkpoints(spark)
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it back, which cuts its
    lineage: later jobs read files instead of computing it again."""
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str | Column) -> Column:
    """A text's UTF-8 bytes; null counts as empty."""
    col = F.col(f"`{text}`") if isinstance(text, str) else text
    return F.coalesce(col.cast("string"), F.lit("")).cast("binary")


def _others(columns: list[str], replaced: list[str]) -> list[str]:
    names = {c.lower() for c in replaced}
    return [c for c in columns if c.lower() not in names]


def carried(docs: DataFrame, replaced: list[str]) -> Column:
    """All columns of ``docs`` but the replaced ones as one struct, so that no name of the
    caller's can clash with those an operator works with. Like Spark, this takes names that differ only in case as one."""
    kept = [F.col(f"`{c}`") for c in _others(docs.columns, replaced)]
    return F.struct(*kept) if kept else F.struct(F.lit(True).alias("_"))


def text_within(rest: pa.StructArray, columns: list[str], text_col: str, replaced: list[str]) -> pa.Array:
    """The texts in a column made by ``carried``, for operators that read texts and return them unchanged; a null text
    has no bytes."""
    return rest.field([c.lower() for c in _others(columns, replaced)].index(text_col.lower()))


def unpacked(df: DataFrame, docs: DataFrame, replaced: dict[str, str]) -> DataFrame:
    """Undo ``carried``: the columns of ``docs`` in their order, with the columns named in
    ``replaced`` (result name to working name) in place of their namesakes or at the end."""
    made, given = {c.lower(): w for c, w in replaced.items()}, {c.lower() for c in docs.columns}
    cols = [F.col(made[c.lower()]).alias(c) if c.lower() in made else F.col(f"rest.`{c}`").alias(c) for c in docs.columns]
    return df.select(*cols, *[F.col(w).alias(c) for c, w in replaced.items() if c.lower() not in given])
