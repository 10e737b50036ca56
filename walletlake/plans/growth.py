"""Growth, retention and audience jobs over the feeds in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.operators import features, finance, identity
from walletlake.operators import growth as ops
from walletlake.plans import margins
from walletlake.plans.common import AS_OF, rate_book, tables, with_current_operations


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by currency with active users per 30-day age."""
    t = tables(spark, data_dir)
    return ops.cohort_retention(t.users, t.operations, AS_OF)


def retention_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per product among the product's users."""
    t = tables(spark, data_dir)
    return ops.retention_by_activity(t.users, t.operations)


def app_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly app-use flags for the 12 months after signup."""
    t = tables(spark, data_dir)
    return ops.app_retention(t.users, t.app_events)


def referral_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral edges with signup times, referrer totals and settled siblings."""
    t = tables(spark, data_dir)
    return ops.referral_graph_edges(t.users, t.identity_links)


def event_rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly app-event counts by type, OS and app version."""
    return ops.event_rollup_hourly(tables(spark, data_dir).app_events)


def activation_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent base members who never loaded a card."""
    t = tables(spark, data_dir)
    return ops.activation_audience(t.users, t.operations, AS_OF)


def reactivation_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older base members with no payment sent in 60 days."""
    t = tables(spark, data_dir)
    return ops.reactivation_audience(t.users, t.operations, AS_OF)


def cross_sell_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value base members who never traded stocks."""
    t = tables(spark, data_dir)
    segments = finance.value_segments(t.users, finance.lifetime_volume(t.operations, rate_book(t)))
    return ops.cross_sell_audience(t.users, t.operations, segments)


def rollout_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable rollout percentile by signup position."""
    return ops.rollout_percentiles(tables(spark, data_dir).users)


def reportable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean users who are monetised or active, with product-use flags."""
    t = tables(spark, data_dir)
    return ops.reportable_users(t.users, t.operations, t.transfers, t.identity_links)


def adoption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock traders' activity before and after their first trade."""
    return ops.adoption_impact(tables(spark, data_dir).operations)


def active_transactors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payment and card activity per user."""
    t = tables(spark, data_dir)
    return ops.active_transactors(t.operations, t.users, t.card_transactions)


def daily_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five seeded random large payments per day for manual review."""
    t = tables(spark, data_dir)
    return ops.daily_review_sample(t.operations, rate_book(t))


def volume_quantile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate USD quantiles at 200 levels per product."""
    t = tables(spark, data_dir)
    return ops.volume_quantile_grid(t.operations, rate_book(t))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day dimension over the span of ledger activity (no market holidays are landed)."""
    entries = tables(spark, data_dir).ledger_entries
    return ops.calendar(entries.select(F.to_date("timestamp").alias("day")))


def retention_by_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly, monthly and quarterly cohorts by traits, with the lifetime margin of their users."""
    t = with_current_operations(tables(spark, data_dir))
    return ops.retention_by_traits(t.users, features.user_dimension(t.users, t.identity_links), identity.invalid_users(t.users, t.identity_links, t.operations, AS_OF),
                                   t.operations, margins.user_margins(spark, data_dir, t), AS_OF)


def referral_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users of the referral graph, with payouts and volume."""
    t = tables(spark, data_dir)
    return ops.referral_graph_nodes(t.users, features.user_dimension(t.users, t.identity_links), t.identity_links, t.operations,
                                    finance.lifetime_volume(t.operations, rate_book(t)), rate_book(t))
