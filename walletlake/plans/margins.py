"""Revenue, cost and margin jobs over the feeds in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm.frames import stored
from walletlake.operators import finance
from walletlake.operators import margins as ops
from walletlake.plans.common import rate_book, tables
from walletlake.sources.tables import CURRENT, Tables, current_operations, latest_card_rows


def _revenue(spark, t, current_cards=None):
    return ops.revenue_lines(t.operations, t.transfers, t.card_transactions, rate_book(t), ops.biller_table(spark), current_cards)


def _costs(spark, t, current_cards=None):
    return ops.cost_lines(t.operations, current_cards or t.card_transactions, rate_book(t), finance.tariff_table(spark),
                          ops.commission_table(spark), t.transfers)


def _margin(spark, t, current_cards=None):
    volume = finance.operation_volume(t.ledger_entries, t.operations, rate_book(t))
    return ops.contribution_margin(_revenue(spark, t, current_cards), _costs(spark, t, current_cards), volume)


def user_margins(spark: SparkSession, data_dir: str, t: Tables | None = None) -> DataFrame:
    """Lifetime contribution margin of each user, from all their operations and card transactions. ``t`` are the feeds
    where the caller has their current operations already."""
    t = t or tables(spark, data_dir)
    owners = current_operations(t.operations).select(F.col("id").alias("source_id"), "user_id").union(t.card_transactions.select("id", "user_id"))
    cards = stored(latest_card_rows(t.card_transactions.drop("provider_details")), "current-card-rows").withColumn(CURRENT, F.lit(True))
    return _margin(spark, t, cards).join(owners, "source_id").groupBy("user_id").agg(F.sum("total_cm_usd").alias("margin_usd"))


def revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All revenue streams in one schema with local and USD amounts."""
    return _revenue(spark, tables(spark, data_dir))


def contribution_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """FX, product and total contribution margin per operation or card transaction."""
    return _margin(spark, tables(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue minus cost for airtime, data, crypto and fee streams."""
    t = tables(spark, data_dir)
    return ops.product_margin(_revenue(spark, t), _costs(spark, t))


def fx_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """FX margin against the settlement rate, and operating expense."""
    t = tables(spark, data_dir)
    return ops.fx_margin(t.transfers, t.operations, t.daily_rates, rate_book(t))


def quote_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quote: debited, fees, credited and gain or loss in three valuations."""
    t = tables(spark, data_dir)
    return ops.quote_waterfall(t.transfers, t.daily_rates, rate_book(t))


def crypto_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, unit prices, spread and market gap per crypto trade."""
    t = tables(spark, data_dir)
    return ops.crypto_economics(t.operations, t.transfers, t.daily_rates, rate_book(t), t.assets)


def withdrawal_limit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-withdrawal user-months with a negative 30-day contribution margin."""
    t = tables(spark, data_dir)
    return ops.withdrawal_limit_users(t.operations, _margin(spark, t), rate_book(t))


def revenue_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue lines with currency pair, carried-forward settlement rate and parallel values."""
    t = tables(spark, data_dir)
    return ops.revenue_details(_revenue(spark, t), t.operations, t.transfers, t.daily_rates, rate_book(t))
