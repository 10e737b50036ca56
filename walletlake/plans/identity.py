"""Identity, KYC and fraud-signal jobs over the feeds in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.operators import graphs
from walletlake.operators import identity as ops
from walletlake.plans.common import AS_OF, tables


def watchlist_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist matches to review, with review level and latest assignee."""
    t = tables(spark, data_dir)
    records = t.risk_records
    matches = records.filter("kind = 'WATCHLIST_MATCH'").select(
        "id", "user_id", "status", F.col("subject").alias("watchlist"), F.col("value").alias("match_type"), "created_at")
    assigned = records.filter("kind = 'ASSIGNMENT'").select(
        "user_id", F.col("subject").alias("type"), F.col("value").alias("admin_id"), F.col("created_at").alias("assigned_at"),
        F.lit(None).cast("string").alias("analyst_email"), F.col("detail").alias("analyst_level"))
    return ops.watchlist_queue(matches, t.users, t.identity_links, assigned)


def active_account_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active account flags per user, their count and a blocked marker."""
    return ops.active_account_flags(tables(spark, data_dir).identity_links, AS_OF)


def denylist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """User identifiers equal to a live denylist entry."""
    return ops.denylist_hits(tables(spark, data_dir).identity_links)


def invalid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged invitees, flagged users and users inactive after their first 28 days."""
    t = tables(spark, data_dir)
    return ops.invalid_users(t.users, t.identity_links, t.operations, AS_OF)


def referral_farm_invitees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settled invitees beyond the third of one referrer on one device."""
    return ops.referral_farm_invitees(tables(spark, data_dir).identity_links)


def referrer_ip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referrer's largest group of invitees on one IP."""
    return ops.referrer_ip_clusters(tables(spark, data_dir).identity_links)


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users sharing devices or payment instruments with others."""
    return ops.shared_identifiers(tables(spark, data_dir).identity_links)


def selfie_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose latest selfie match scores 0.92 or more."""
    return ops.selfie_match_flags(tables(spark, data_dir).identity_links)


def selfie_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily selfie-match review queue: high scores plus a seeded sample of the band below."""
    t = tables(spark, data_dir)
    return ops.selfie_review_queue(t.identity_links, t.users)


def lookalike_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handles resembling the previous user's handle in name order."""
    return ops.lookalike_handles(tables(spark, data_dir).users)


def identity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gibberish names, implausible birth dates and missing fields per user."""
    return ops.identity_quality(tables(spark, data_dir).users, AS_OF)


def verification_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evidence row per user for verification review."""
    t = tables(spark, data_dir)
    return ops.verification_state(t.users, t.identity_links)


def kyc_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time of each onboarding step and the furthest stage per user."""
    return ops.kyc_funnel(tables(spark, data_dir).app_events)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document rejection reasons of the last six months, ranked."""
    return ops.rejection_reasons(tables(spark, data_dir).identity_links, AS_OF)


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts joined by shared devices or payment instruments, with the flagged ones in each."""
    return graphs.account_rings(tables(spark, data_dir).identity_links)
