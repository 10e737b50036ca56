"""Jobs that maintain published tables: each computes its result, writes it as the next
version of its table, checks what was written and returns it.

Tables live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), else the
shared warehouse folder, one per job and input folder. A version becomes readable only after
its checks pass, so a failed check never replaces the last good table. The valued-transfer
and merchant-order tables refresh incrementally: a rerun recomputes only rows updated since
the stored maximum minus a lookback and replaces them by key; the hourly event rollup
recomputes only the hours that received new events.
"""

from __future__ import annotations

import hashlib
import json
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.operators import features, finance, growth
from walletlake.operators import ledger as ledger_ops
from walletlake.operators import reports
from walletlake.operators.balances import wallet_balances as wallet_balance_rows
from walletlake.operators import profiles
from walletlake.plans import closing, incremental
from walletlake.plans.common import rate_book, tables
from walletlake.sources.sinks import BucketedTable, VersionedTable, changed_since, publish_version, table_root
from walletlake.sources.tables import Tables, customer_postings

VALID_TIERS = ["TIER_0", "TIER_1", "TIER_2", "TIER_3", "UNVERIFIED"]


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    key = hashlib.sha256((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:16]
    return os.path.join(table_root(spark), f"{name}-{key}")


def published_table(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """The versioned table of job ``name`` over the feeds in ``data_dir``."""
    return VersionedTable(spark, _table_path(spark, data_dir, name), checked=True)


def _refresh(table: VersionedTable, stored: DataFrame | None, fresh: DataFrame, touched: DataFrame, key: str,
             name: str, unique: list[str], rules=None) -> DataFrame:
    """Replace the stored rows of every touched key by the fresh rows and publish."""
    merged = fresh if stored is None else \
        stored.join(touched.select(F.col(key)).distinct(), key, "left_anti").unionByName(fresh)
    return publish_version(table, merged, name, unique, rules)


def value_transfers(spark: SparkSession, data_dir: str, lookback: str = "12 HOURS") -> DataFrame:
    """The valued-transfer table. The first run values every transfer; a rerun re-values the
    transfers updated within ``lookback`` of the stored maximum ``updated_at`` (and newer)
    and replaces them by transfer id. Checks: unique transfer id, both rates present."""
    t = tables(spark, data_dir)
    table = published_table(spark, data_dir, "value_transfers")
    stored = table.read()
    changed = t.transfers
    if stored is not None:
        mark = stored.agg(F.max("source_updated_at")).scalar() - F.expr(f"INTERVAL {lookback}")
        changed = t.transfers.filter(mark.isNull() | (F.col("updated_at") >= mark))
    fresh = ledger_ops.value_transfers(changed, rate_book(t), t.assets, keep=("updated_at",)) \
        .withColumnRenamed("updated_at", "source_updated_at")
    touched = changed.select(F.col("id").alias("transfer_id"))
    out = _refresh(table, stored, fresh, touched, "transfer_id", "value_transfers", ["transfer_id"], {
        "origin_rate not NULL": F.col("origin_rate").isNull(),
        "destination_rate not NULL": F.col("destination_rate").isNull()})
    return out.drop("source_updated_at")


def merchant_orders(spark: SparkSession, data_dir: str, lookback: str = "1 DAY") -> DataFrame:
    """The merchant-order table. A rerun reprocesses operations updated since the stored
    maximum ``updated_at`` minus ``lookback`` and replaces their rows by operation id (an
    order whose latest version was deleted leaves the table)."""
    t = tables(spark, data_dir)
    table = published_table(spark, data_dir, "merchant_orders")
    stored = table.read()
    changed = t.operations
    if stored is not None:
        mark = stored.agg(F.max("source_updated_at")).scalar() - F.expr(f"INTERVAL {lookback}")
        changed = t.operations.filter(mark.isNull() | (F.col("updated_at") >= mark))
    # Every version of a touched id is at or after the mark up to its latest, so the latest
    # version of each touched id is among the changed rows.
    fresh = reports.merchant_orders(changed, t.users, rate_book(t), keep=("updated_at",)) \
        .withColumnRenamed("updated_at", "source_updated_at")
    touched = changed.select(F.col("id").alias("operation_id"))
    out = _refresh(table, stored, fresh, touched, "operation_id", "merchant_orders", ["operation_id"])
    return out.drop("source_updated_at")


def wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance table, refreshed whole; one row per (user, currency)."""
    t = tables(spark, data_dir)
    return publish_version(published_table(spark, data_dir, "wallet_balances"),
                           wallet_balance_rows(t.ledger_entries, rate_book(t)), "wallet_balances",
                           ["user_id", "currency"])


def daily_customer_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of money owed to customers per day and currency, refreshed whole."""
    return publish_version(published_table(spark, data_dir, "daily_customer_funds"), closing.daily_customer_funds(spark, data_dir),
                           "daily_customer_funds", ["day", "currency"], {"owed not negative": F.col("owed") < 0, "overdrawn not positive": F.col("overdrawn") > 0})


def collapse_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer-level table; checks transfer id is unique."""
    t = tables(spark, data_dir)
    return publish_version(published_table(spark, data_dir, "collapse_transfers"),
                           ledger_ops.collapse_transfers(t.ledger_entries, t.transfers), "collapse_transfers",
                           ["transfer_id"])


def reconcile_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciliation table, refreshed whole."""
    t = tables(spark, data_dir)
    return publish_version(published_table(spark, data_dir, "reconcile_external"),
                           reports.reconcile_external(t.external_records, t.operations), "reconcile_external")


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension table; checks user id is unique and tiers are known."""
    t = tables(spark, data_dir)
    return publish_version(published_table(spark, data_dir, "user_dimension"),
                           features.user_dimension(t.users, t.identity_links), "user_dimension", ["user_id"],
                           {"tier in TIER_0..TIER_3 or UNVERIFIED": ~F.col("tier").isin(*VALID_TIERS)})


def rollout_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollout percentiles; checks every percentile is in (0, 1] and user id is unique."""
    t = tables(spark, data_dir)
    return publish_version(published_table(spark, data_dir, "rollout_percentiles"),
                           growth.rollout_percentiles(t.users), "rollout_percentiles", ["user_id"],
                           {"percentile in (0, 1]": (F.col("percentile") <= 0) | (F.col("percentile") > 1)})


def lifetime_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime volume; checks the reward share is between 0 and 100."""
    t = tables(spark, data_dir)
    return publish_version(published_table(spark, data_dir, "lifetime_volume"),
                           finance.lifetime_volume(t.operations, rate_book(t)), "lifetime_volume", ["user_id"],
                           {"reward_share between 0 and 100": ~F.col("reward_share").between(0, 100)})


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value segments; checks user id is unique."""
    t = tables(spark, data_dir)
    segments = finance.value_segments(t.users, finance.lifetime_volume(t.operations, rate_book(t)))
    return publish_version(published_table(spark, data_dir, "value_segments"), segments, "value_segments", ["user_id"])


def event_rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly event rollup, refreshed by hour. Every stored hour keeps the number of feed rows that
    it was made from. A rerun counts the feed's rows by hour, which reads one column, and
    recomputes the hours whose number changed, however late their rows landed."""
    t = tables(spark, data_dir)
    table = published_table(spark, data_dir, "event_rollup_hourly")
    stored, events = table.read(), t.app_events
    hour = F.date_trunc("hour", "client_event_time").alias("hour")
    counts = events.select(hour).groupBy("hour").agg(F.count("*").alias("hour_rows"))
    if stored is not None:
        counts = counts.join(stored.select("hour", "hour_rows").distinct(), ["hour", "hour_rows"], "left_anti")
        events = events.join(counts, F.date_trunc("hour", "client_event_time") == counts["hour"], "left_semi")
    rows = growth.event_rollup_hourly(events).join(counts, "hour")
    if stored is not None:
        rows = stored.join(counts, "hour", "left_anti").unionByName(rows)
    out = publish_version(table, rows, "event_rollup_hourly", ["hour", "event_type", "os", "app_version"])
    return out.drop("hour_rows")


def active_users_by_span(spark: SparkSession, data_dir: str, lookback: str = "1 DAY") -> DataFrame:
    """Active users per day, week and month, from a table of hourly sketches that is kept up to date.

    A rerun reads only events uploaded since ``lookback`` before the latest upload that the table has seen, however long ago
    they happened, and merges them into their hours. Sketches count a user once however often they are added."""
    table, events = published_table(spark, data_dir, "active_users_hourly"), tables(spark, data_dir).app_events
    stored = table.read()
    sketches = growth.hourly_user_sketches(changed_since(events, stored, "server_upload_time", lookback, mark="uploaded"))
    if stored is not None:
        sketches = growth.merge_user_sketches(stored.unionByName(sketches))
    return growth.active_users_by_span(publish_version(table, sketches, "active_users_hourly", ["hour", "event_type"]))


# -- the stored ledger --------------------------------------------------------------------------------

# Feeds that the ledger is made of, with the column that says how new a row is.
LEDGER_FEEDS = {"ledger_entries": "timestamp", "operations": "updated_at", "transfers": "updated_at"}
FEEDS_NOTE = "_FEEDS"
ROWS_PER_BUCKET = 2_000_000
MOST_BUCKETS = 100_000  # what Spark allows unless told otherwise


def ledger_table(spark: SparkSession, data_dir: str) -> BucketedTable:
    """The table that keeps the ledger, bucketed by main party."""
    return BucketedTable(spark, _table_path(spark, data_dir, "ledger_by_user"), "main_party_user_id", checked=True)


def _landed(t: Tables, known: dict) -> dict:
    """Per feed its rows, its newest time and how many rows are no newer than the newest that ``known`` tells of."""
    out = {}
    for feed, at in LEDGER_FEEDS.items():
        micros = F.unix_micros(at)
        known_part = micros.isNull() | (micros <= known.get(feed, {}).get("newest", 0))
        out[feed] = getattr(t, feed).agg(F.count("*").alias("rows"), F.coalesce(F.max(micros), F.lit(0)).alias("newest"),
                                         F.count_if(known_part).alias("known")).first().asDict()
    return out


def stored_ledger(spark: SparkSession, data_dir: str, lookback_hours: int = 12, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The ledger from its stored table, brought up to date first where the feeds have grown.

    Nothing new: the table is read as it is. New rows: only their journals are rebuilt. Rows that landed late, older than what
    the table had seen: everything is rebuilt. Users with over a quarter of the rows that a bucket should hold are split over several.
    """
    t, table = tables(spark, data_dir), ledger_table(spark, data_dir)
    versions = table.versions()
    known = json.loads(table.read_note(versions[-1], FEEDS_NOTE) or "{}") if versions else {}
    landed = _landed(t, known)
    if known and all(landed[f][c] == known[f][c] for f in LEDGER_FEEDS for c in ("rows", "newest")):
        return table.open(versions[-1])
    valued = ledger_ops.value_transfers(t.transfers, rate_book(t), t.assets)
    feeds = (t.ledger_entries, t.operations, t.transfers, t.journals, valued)
    if not known or any(landed[f]["known"] > known[f]["rows"] for f in LEDGER_FEEDS):
        rows = ledger_ops.build_ledger(*feeds)
    else:
        since = min(known[f]["newest"] for f in LEDGER_FEEDS) - lookback_hours * 3_600_000_000
        mark = spark.range(1).select(F.timestamp_micros(F.lit(since)).alias("mark"))
        rows = incremental.refresh_ledger(table.open(versions[-1]).select(*ledger_ops.LEDGER_COLUMNS), *feeds, mark=mark)
    counts = customer_postings(t.ledger_entries).groupBy(F.col("user_id").alias("key")).agg(F.count("*").alias("n"))
    buckets = min(MOST_BUCKETS, max(1, math.ceil(landed["ledger_entries"]["rows"] / rows_per_bucket)))
    written = publish_version(table, table.deal(rows, "ledger_entry_id", counts, max(1, rows_per_bucket // 4)), "ledger_by_user", ["ledger_entry_id"],
                              {"main party not NULL": F.col("main_party_user_id").isNull()}, buckets=buckets)
    table.write_note(table.versions()[-1], FEEDS_NOTE, json.dumps(landed))
    return written


def ledger_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical ledger from its stored table, which is refreshed first."""
    return stored_ledger(spark, data_dir).select(*ledger_ops.LEDGER_COLUMNS)


def transaction_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting-level wide view over the stored ledger, with both parties, payment methods and chargeback flag."""
    t = tables(spark, data_dir)
    return profiles.transaction_views(stored_ledger(spark, data_dir), t.users, t.identity_links, t.external_records, t.operations)
