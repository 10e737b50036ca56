"""Volume, revenue, cost and value-segment jobs over the feeds in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlake.operators import finance as ops
from walletlake.operators import gains
from walletlake.plans.common import rate_book, tables


def itemize_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD volume per claimed customer posting, raw and adjusted."""
    t = tables(spark, data_dir)
    return ops.itemize_volume(t.ledger_entries, t.operations, t.transfers, rate_book(t))


def operation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit plus credit USD volume per operation."""
    t = tables(spark, data_dir)
    return ops.operation_volume(t.ledger_entries, t.operations, rate_book(t))


def sales_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airtime, data-bundle and crypto-buy revenue."""
    t = tables(spark, data_dir)
    return ops.sales_revenue(t.operations, rate_book(t))


def fx_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """FX fee revenue per cross-currency transfer."""
    t = tables(spark, data_dir)
    return ops.fx_revenue(t.transfers, t.operations, rate_book(t)).drop("created_at")


def fee_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quoted fee with kind, USD value and revenue flag."""
    t = tables(spark, data_dir)
    return ops.fee_collections(t.transfers, rate_book(t))


def provider_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider cost of deposit and withdrawal attempts from the tariff table."""
    t = tables(spark, data_dir)
    return ops.provider_costs(t.operations, rate_book(t), ops.tariff_table(spark))


def card_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issuer cost per card transaction."""
    return ops.card_costs(tables(spark, data_dir).card_transactions)


def allocate_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly brokerage cost split evenly over the month's stock trades."""
    t = tables(spark, data_dir)
    return ops.allocate_monthly_cost(t.operations, t.transfers, rate_book(t))


def card_spend_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interchange revenue on cleared card spend."""
    return ops.card_spend_revenue(tables(spark, data_dir).card_transactions)


def whales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who together earn up to 80% of a month's FX fee revenue."""
    t = tables(spark, data_dir)
    return ops.whales(ops.fx_revenue(t.transfers, t.operations, rate_book(t)))


def lifetime_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime USD volume and journals per user, with the reward share."""
    t = tables(spark, data_dir)
    return ops.lifetime_volume(t.operations, rate_book(t))


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users segmented by lifetime volume quartiles and outlier fences."""
    t = tables(spark, data_dir)
    return ops.value_segments(t.users, ops.lifetime_volume(t.operations, rate_book(t)))


def crypto_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised gain or loss of every crypto sale, for tax statements."""
    t = tables(spark, data_dir)
    return gains.crypto_gains(gains.crypto_trades(t.operations, t.transfers, t.assets, rate_book(t)))
