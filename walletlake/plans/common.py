"""Shared pieces of the jobs: parameters, the rate book and the oracle SQL files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm.frames import stored
from walletlake.operators.rates import RateBook
from walletlake.sources.tables import CURRENT, Tables, current_operations, latest_card_rows, live_rows

# Reporting cut-off of the jobs that look back from "now"; jobs never read the clock.
AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def rate_book(t: Tables) -> RateBook:
    """One rate book per set of tables, so its size check runs once."""
    book = t._cache.get("__book__")
    if book is None:
        book = RateBook(t.exchange_rates)
        t._cache["__book__"] = book
    return book


def monitored_tables(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The current row of each operation and card transaction, found and stored once for jobs that run many rules over them."""
    operations = current_operations(t.operations.drop("journal_id", "reverse_transfer_id", "note", "provider_reference"))
    return tuple(stored(rows, name).withColumn(CURRENT, F.lit(True)) for rows, name in (
        (operations, "current-operations"), (latest_card_rows(t.card_transactions), "current-card-rows")))


def with_current_operations(t: Tables) -> Tables:
    """The same feeds with the current row of each operation found and stored once, for jobs that need them in many places."""
    current = Tables(t.spark, t.data_dir)
    operations = stored(current_operations(t.operations.drop("note")), "current-operations").withColumn(CURRENT, F.lit(True))
    current._cache.update(t._cache, operations=operations)
    return current


def live_asset_ids(t: Tables) -> list[str]:
    """Ids of live assets, in table order. The asset list is small fixed reference data, so
    reading it to the driver to name pivot columns is bounded."""
    return [r["id"] for r in live_rows(t.assets).select("id").collect()]


def oracle_sql(name: str) -> str:
    """Independent DuckDB SQL stating what the job ``name`` returns, over views named after
    the feeds."""
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def has_oracle_sql(name: str) -> bool:
    return os.path.exists(os.path.join(SQL_DIR, f"{name}.sql"))
