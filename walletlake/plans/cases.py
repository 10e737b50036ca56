"""Jobs around the case tool: which alerts it has yet to hear of, and what became of those it has."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.operators import cases as ops
from walletlake.operators import monitoring, profiles
from walletlake.operators.windows import MICROS_PER_DAY, trailing_sum
from walletlake.plans.common import monitored_tables, rate_book, tables
from walletlake.plans.published import published_table
from walletlake.sources.sinks import publish_version

LAST_DAY = dt.date(2024, 6, 30)


def alert_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed, decided and reported alerts per rule. Payloads that can't be read go, unchanged and with the reason, to the
    table ``unreadable_feedback``, where they can be fetched to be sent again."""
    feedback = tables(spark, data_dir).case_feedback
    publish_version(published_table(spark, data_dir, "unreadable_feedback"), ops.unreadable_feedback(feedback), "unreadable_feedback")
    return ops.alert_rule_outcomes(feedback)


def alert_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest alert per user and rule that went to the case tool."""
    return ops.alert_history_latest(tables(spark, data_dir).case_feedback)


def every_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rule``, ``user_id``, ``triggered_at`` and ``txn_ids`` of all monitoring rules."""
    t = tables(spark, data_dir)
    operations, cards = monitored_tables(t)
    rules = profiles.all_alerts(operations, t.ledger_entries, cards, rate_book(t)) + [
        monitoring.received_value_alerts(operations, t.transfers, LAST_DAY), monitoring.fan_out_alerts(operations, t.payment_invitations),
        profiles.disallowed_card_funding(operations, t.risk_records)]
    alerts = None
    for rule in rules:
        rows = rule.select("rule", "user_id", "triggered_at", "txn_ids")
        alerts = rows if alerts is None else alerts.union(rows)
    return alerts


def file_new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every monitoring rule and hand over, as one list, the alerts that the case tool hasn't heard of.

    What is handed over is first written to the table ``filed_alerts``, marked with the number of the run, and read back from
    there. A run that stops before that leaves no trace and can be repeated; one that finished files nothing twice."""
    table = published_table(spark, data_dir, "filed_alerts")
    filed, run = table.read(), table.next_version()
    fresh = ops.new_alerts(every_alert(spark, data_dir), tables(spark, data_dir).case_feedback, filed).withColumn("run", F.lit(run).cast("long"))
    known = fresh if filed is None else filed.unionByName(fresh)
    return publish_version(table, known, "filed_alerts", ["alert_id"]).filter(F.col("run") == run).drop("run")


def alert_limit_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whom each weekly sending limit would alert, and reported users it would catch or miss."""
    t = tables(spark, data_dir)
    sent = monitoring.valued_payments(t.operations, rate_book(t)).withColumn("usd", F.coalesce("usd", F.lit(0)))
    weekly = trailing_sum(sent, ["user_id"], "created_at", "usd", "total_usd", 7 * MICROS_PER_DAY)
    return ops.alert_limit_trial(weekly, t.case_feedback)
