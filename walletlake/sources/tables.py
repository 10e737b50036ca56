"""Reading the raw feeds and the row rules every job shares.

The rules here are the data contract of the feeds: soft-deleted rows, change-log operations
that appear in several versions, card rows re-sent by the issuer, and house accounts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.session import ensure_utc
from walletlake.sources.schemas import SCHEMAS

HOUSE_PREFIX = "hse_"

# Marks a change log that is already down to the current row of each id, so that many rules can share one such table.
CURRENT = "_is_current"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed as Parquet with its declared schema (column pruning and filter pushdown
    happen at this scan)."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy access to the feeds under one folder: ``Tables(spark, path).operations``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        ensure_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def not_true(col: str | Column) -> Column:
    """NULL-safe 'flag is not true' (soft-delete flags are NULL on live rows)."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.coalesce(c, F.lit(False))


def is_true(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))


def live_rows(df: DataFrame, deleted_col: str = "is_deleted") -> DataFrame:
    """Keep replicated rows whose delete flag is NULL or false."""
    return df.filter(not_true(deleted_col))


def is_house(user_col: str | Column) -> Column:
    """House (internal) accounts carry ids starting with ``hse_``."""
    c = F.col(user_col) if isinstance(user_col, str) else user_col
    return c.startswith(HOUSE_PREFIX)


def latest_by_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (later columns break ties). Rows of a key
    that are equal in ``order`` must be copies of each other.

    Every column is an aggregate of its own, so Spark drops those that a query doesn't use and
    never reads them. Rows aggregate partially before the shuffle; a hot key costs one combined
    row per map task instead of a whole skewed window partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    latest = F.struct(*[F.col(c) for c in order])
    picked = [F.max_by(F.col(c), latest).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*picked).select(*df.columns)


def current_operations(operations: DataFrame) -> DataFrame:
    """The current version of every operation id: latest ``updated_at`` wins (rows that share
    id and ``updated_at`` are identical copies). Deleted versions are kept with their flag."""
    if CURRENT in operations.columns:
        return operations.drop(CURRENT)
    return latest_by_key(operations, "id", ["updated_at"])


def live_operations(operations: DataFrame) -> DataFrame:
    """Current version of each operation, dropped when that version is deleted."""
    return live_rows(current_operations(operations))


def latest_card_rows(cards: DataFrame) -> DataFrame:
    """Latest row per issuer transaction id (greatest timestamp, then greatest id).

    Fees and other rows without an issuer id are all kept.
    """
    if CURRENT in cards.columns:
        return cards.drop(CURRENT)
    keyed = cards.filter(F.col("provider_transaction_id").isNotNull())
    unkeyed = cards.filter(F.col("provider_transaction_id").isNull())
    latest = latest_by_key(keyed, "provider_transaction_id", ["timestamp", "id"])
    return latest.unionByName(unkeyed)


def monitored_card_rows(cards: DataFrame) -> DataFrame:
    """Card rows the monitoring rules look at: latest version, declines removed. Cards are
    USD-denominated, so ``amount`` is already USD."""
    return latest_card_rows(cards).filter(F.col("status") != "DECLINED")


def customer_postings(entries: DataFrame) -> DataFrame:
    """Ledger postings of customers: live, non-zero and not on a house account."""
    return entries.filter(not_true("is_deleted") & (F.col("amount") != 0) & ~is_house("user_id"))


def settled_payments(operations: DataFrame) -> DataFrame:
    """Live settled PAYMENT operations; sender ``user_id``, recipient ``counterparty_id``."""
    ops = live_operations(operations)
    return ops.filter((F.col("product") == "PAYMENT") & (F.col("status") == "SETTLED"))
