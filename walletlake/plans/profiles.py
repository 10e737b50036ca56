"""Case-file, context, holdings, acquisition, audience and feed jobs over ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletlake.operators import features, finance
from walletlake.operators import ledger as ledger_ops
from walletlake.operators import profiles as ops
from walletlake.plans.common import AS_OF, monitored_tables, rate_book, tables


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet, stock and card holdings per user at the latest rates."""
    t = tables(spark, data_dir)
    return ops.holdings(t.operations, t.ledger_entries, t.card_transactions, rate_book(t))


def transfer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and IP arrays of both sides of each operation."""
    t = tables(spark, data_dir)
    return ops.transfer_context(t.operations, t.identity_links, t.app_events)


def transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transfer: provider, envelopes, description and on-ledger flag."""
    t = tables(spark, data_dir)
    return ops.transaction_details(t.operations, t.transfers, t.ledger_entries, t.external_records)


def transaction_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting-level wide view with both parties, payment methods and chargeback flag."""
    t = tables(spark, data_dir)
    valued = ledger_ops.value_transfers(t.transfers, rate_book(t), t.assets)
    ledger = ledger_ops.build_ledger(t.ledger_entries, t.operations, t.transfers, t.journals, valued)
    return ops.transaction_views(ledger, t.users, t.identity_links, t.external_records, t.operations)


def payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments nested by kind per user with labels and a sharing fingerprint."""
    return ops.payment_methods(tables(spark, data_dir).identity_links)


def resolve_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider collection that funded each deposit."""
    t = tables(spark, data_dir)
    return ops.resolve_funding(t.operations, t.external_records)


def risk_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk signals per user, plus deleted and invalid users."""
    t = tables(spark, data_dir)
    return ops.risk_register(t.identity_links, t.users, t.operations, AS_OF)


def subject_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One case file per alerted user."""
    t = tables(spark, data_dir)
    operations, cards = monitored_tables(t)
    alerted = ops.alert_history_latest(ops.all_alerts(operations, t.ledger_entries, cards, rate_book(t)))
    risks = ops.risk_register(t.identity_links, t.users, operations, AS_OF)
    return ops.subject_profile(alerted, t.users, t.identity_links, risks)


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide demographic and value row per user."""
    t = tables(spark, data_dir)
    return ops.demographic_features(t.users, t.app_events, t.identity_links, t.operations, rate_book(t), t.transfers, AS_OF)


def credit_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users eligible for the credit pilot, with purpose flags and bands."""
    t = tables(spark, data_dir)
    return ops.credit_eligibility(t.users, t.operations, t.identity_links, rate_book(t), AS_OF)


def offer_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-offer, upsell and cross-sell audiences."""
    t = tables(spark, data_dir)
    segments = finance.value_segments(t.users, finance.lifetime_volume(t.operations, rate_book(t)))
    return ops.offer_audiences(t.users, t.app_events, t.operations, segments, AS_OF)


def campaign_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer and user: app opened during the offer and reward paid."""
    t = tables(spark, data_dir)
    return ops.campaign_response(t.app_events, t.operations)


def attribute_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral, first-device install or unknown acquisition per user."""
    t = tables(spark, data_dir)
    return ops.attribute_acquisition(t.users, t.identity_links)


def acquisition_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad and referral spend against installs and signups per ad set and day."""
    t = tables(spark, data_dir)
    return ops.acquisition_costs(t.acquisition_records, t.users, t.identity_links, t.operations, rate_book(t))


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and update range of each base segment."""
    return ops.segment_stats(tables(spark, data_dir).users)


def disallowed_card_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled GBP or USD card deposits from a non-debit card."""
    t = tables(spark, data_dir)
    return ops.disallowed_card_funding(t.operations, t.risk_records)


def status_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product feed events with an always-populated hourly feed."""
    t = tables(spark, data_dir)
    return ops.status_feeds(t.operations, t.transfers)


def support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conversation: turns by author, state, and turns until the first reply and the close."""
    return ops.support_metrics(tables(spark, data_dir).conversations)


def investigation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: history percentile, pair count, the sender's latest contacts and
    document, and ranked open flags."""
    t = tables(spark, data_dir)
    ranks = features.transfer_percentile_in_history(t.operations, rate_book(t))
    return ops.investigation_views(ranks, t.identity_links, AS_OF)
