"""Ledger jobs over the feeds in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlake.operators import ledger as ops
from walletlake.plans.common import rate_book, tables
from walletlake.sources.tables import live_rows


def escrow_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold and resolve legs of payment invitations with their customer postings."""
    t = tables(spark, data_dir)
    return ops.escrow_legs(live_rows(t.payment_invitations), t.ledger_entries)


def value_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin and destination rates, USD amounts, flat-fee USD and corridor per transfer."""
    t = tables(spark, data_dir)
    return ops.value_transfers(t.transfers, rate_book(t), t.assets)


def orphan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer postings no operation claims."""
    t = tables(spark, data_dir)
    return ops.orphan_postings(t.ledger_entries, t.operations, t.transfers)


def posting_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The other customer of each payment or merchant-order posting."""
    t = tables(spark, data_dir)
    return ops.posting_counterparties(t.ledger_entries, t.journals)


def collapse_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transfer that reached the ledger."""
    t = tables(spark, data_dir)
    return ops.collapse_transfers(t.ledger_entries, t.transfers)


def classify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """House-account routing of live payments and payout reasons."""
    return ops.classify_payments(tables(spark, data_dir).operations)


def parallel_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-rate USD valuation of both sides of every transfer."""
    t = tables(spark, data_dir)
    return ops.parallel_valuation(t.transfers, t.daily_rates, rate_book(t))


def latest_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per issuer transaction id with clearing state."""
    return ops.latest_card_transactions(tables(spark, data_dir).card_transactions)


def cash_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled deposits and withdrawals with both valuations and user traits."""
    t = tables(spark, data_dir)
    return ops.cash_movements(t.operations, t.users, rate_book(t), t.daily_rates)


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical customer-side ledger with USD values, counterparties and orphans."""
    t = tables(spark, data_dir)
    valued = ops.value_transfers(t.transfers, rate_book(t), t.assets)
    return ops.build_ledger(t.ledger_entries, t.operations, t.transfers, t.journals, valued)
