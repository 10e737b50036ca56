"""Transaction-monitoring jobs over the feeds in ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from walletlake.operators import graphs
from walletlake.operators import monitoring as ops
from walletlake.plans.common import rate_book, tables
from walletlake.sources.tables import is_house, settled_payments


def pass_through_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received 100+ USD, then sent out 95-120% of it within the next hour."""
    t = tables(spark, data_dir)
    return ops.pass_through_alerts(ops.valued_payments(t.operations, rate_book(t)))


def cumulative_send_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments sent over the seven days to 2024-06-30 first exceeding 1,000 USD."""
    t = tables(spark, data_dir)
    return ops.cumulative_send_alerts(ops.valued_payments(t.operations, rate_book(t)),
                                      dt.date(2024, 6, 30))


def counterparty_fan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten or more distinct senders to one recipient within six hours."""
    t = tables(spark, data_dir)
    return ops.counterparty_fan_alerts(ops.valued_payments(t.operations, rate_book(t)))


def received_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments received from abroad over the seven days to 2024-06-30 exceeding their currency's limit."""
    t = tables(spark, data_dir)
    return ops.received_value_alerts(t.operations, t.transfers, dt.date(2024, 6, 30))


def fan_out_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten or more distinct recipients of one sender within six hours."""
    t = tables(spark, data_dir)
    return ops.fan_out_alerts(t.operations, t.payment_invitations)


def case_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per case review that the case tool reported."""
    return ops.case_reviews(tables(spark, data_dir).case_feedback)


def weekly_card_load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card loads of one week reaching 500 USD."""
    t = tables(spark, data_dir)
    return ops.weekly_card_load_alerts(t.operations, rate_book(t))


def card_period_total_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card day or month totals reaching fixed limits."""
    return ops.card_period_total_alerts(tables(spark, data_dir).card_transactions)


def card_category_spread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card spend in one day across five or more merchant categories."""
    return ops.card_category_spread_alerts(tables(spark, data_dir).card_transactions)


def merchant_concentration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty or more card debits at one merchant in a week."""
    return ops.merchant_concentration_alerts(tables(spark, data_dir).card_transactions)


def credit_structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Many small card credits adding up to 100 USD within 30 days."""
    return ops.credit_structuring_alerts(tables(spark, data_dir).card_transactions)


def card_balance_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time a user's running card balance reaches 2,000 USD."""
    return ops.card_balance_breach_alerts(tables(spark, data_dir).card_transactions)


def dormant_card_reactivation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card activity after 120 days or more of silence."""
    return ops.dormant_card_reactivation_alerts(tables(spark, data_dir).card_transactions)


def rapid_movement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet days with 1,000 USD in and at least 90% of it out."""
    t = tables(spark, data_dir)
    return ops.rapid_movement_alerts(t.ledger_entries, rate_book(t))


def trade_peer_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trade counts well above the trailing peer average."""
    t = tables(spark, data_dir)
    return ops.trade_peer_outlier_alerts(t.operations, rate_book(t))


def third_party_trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments funding trades, or sales funding payments, within a day."""
    t = tables(spark, data_dir)
    return ops.third_party_trade_alerts(t.operations, rate_book(t))


def traced_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments on the trails of money that left flagged accounts."""
    t = tables(spark, data_dir)
    return graphs.traced_payments(settled_payments(t.operations).filter(~is_house("user_id")), t.identity_links)
