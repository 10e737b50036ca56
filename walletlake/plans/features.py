"""User profile and feature jobs over the feeds in ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from walletlake.operators import features as ops
from walletlake.operators import ledger as ledger_ops
from walletlake.plans.common import AS_OF, rate_book, tables


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with names, tier, contacts, referrer and markers."""
    t = tables(spark, data_dir)
    return ops.user_dimension(t.users, t.identity_links)


def first_last_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest OS, app version and IP per user."""
    return ops.first_last_profile(tables(spark, data_dir).app_events)


def stitch_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest analytics id per user plus ids merged with it (one hop)."""
    t = tables(spark, data_dir)
    return ops.stitch_identities(t.app_events, t.identity_links)


def onboarding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarding duration, distinct IPs and the busiest IP's user count."""
    return ops.onboarding_features(tables(spark, data_dir).app_events)


def signup_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name frequency among the 24 hours of signups before 2024-06-28."""
    return ops.signup_frequencies(tables(spark, data_dir).users, dt.datetime(2024, 6, 28, tzinfo=dt.timezone.utc))


def verification_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of minutes from signup completion to document submission by OS."""
    return ops.verification_timing(tables(spark, data_dir).app_events)


def holding_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from a crypto inflow to the next outflow of that asset."""
    return ops.holding_period(tables(spark, data_dir).ledger_entries)


def user_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices, IPs, instruments, contacts, invitees and counterparties per user."""
    t = tables(spark, data_dir)
    return ops.user_link_counts(t.identity_links, t.operations)


def transfer_percentile_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's percent rank in its sender's history and the pair's payment count."""
    t = tables(spark, data_dir)
    return ops.transfer_percentile_in_history(t.operations, rate_book(t))


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day engagement features per user."""
    t = tables(spark, data_dir)
    return ops.engagement_features(t.operations, t.app_events, t.users, rate_book(t), AS_OF)


def horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactional features per user over 7 to 180 day horizons since signup and before
    the cut-off, from the canonical ledger."""
    t = tables(spark, data_dir)
    valued = ledger_ops.value_transfers(t.transfers, rate_book(t), t.assets)
    ledger = ledger_ops.build_ledger(t.ledger_entries, t.operations, t.transfers, t.journals, valued)
    return ops.horizon_features(ledger, t.users, AS_OF)
