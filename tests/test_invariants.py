"""Invariants of the jobs: the ledger holds each customer posting at most once and unchanged,
results do not depend on partition counts, and no plan pairs rows without a key or runs
Python row by row."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from walletlake.plans import (
     features, ledger,
)
from walletlake.plans.common import tables
from walletlake.sources.tables import customer_postings


def _rows(df):
    cols = sorted(df.columns)
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_ledger_holds_each_posting_at_most_once_and_unchanged(spark, sf_dir):
    led = ledger.build_ledger(spark, sf_dir)
    posts = customer_postings(tables(spark, sf_dir).ledger_entries).select(
        F.col("id").alias("_id"), F.col("journal_id").alias("_j"), F.col("user_id").alias("_u"),
        F.col("currency").alias("_c"), F.col("amount").alias("_a"))
    assert led.groupBy("ledger_entry_id").count().filter(F.col("count") > 1).count() == 0
    joined = led.join(posts, F.col("ledger_entry_id") == F.col("_id"), "left")
    assert joined.filter(F.col("_id").isNull()).count() == 0, "ledger row without a customer posting"
    changed = joined.filter((F.col("ledger_amount") != F.col("_a")) | (F.col("main_party_user_id") != F.col("_u"))
                            | (F.col("ledger_currency") != F.col("_c")) | (F.col("journal_id") != F.col("_j")))
    assert changed.count() == 0
    orphans = ledger.orphan_postings(spark, sf_dir).select("ledger_entry_id")
    assert orphans.join(led, "ledger_entry_id", "left_anti").count() == 0
