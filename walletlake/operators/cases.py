"""What the case tool reports back about alerts, and which alerts it has yet to hear of.

Deliveries of the case tool may be cut off in transit. Those are set aside with the reason, and
everything else goes on without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.operators.quantiles import exact_quantiles

_DELIVERY = ("struct<case:struct<reviews:array<struct<token:string,status:string,decisions:array<struct<choice_name:string,decision_made_at:string>>,"
             "alerts:array<struct<id:string,rule:string,triggered_at:string>>>>>>")
REPORTED = "file_report"

# Rules that the case tool knows under another name than ours.
TOOL_NAMES = {"CARD_BALANCE_BREACH": "CARD_BALANCE", "CREDIT_STRUCTURING": "CARD_STRUCTURING", "TRADE_PEER_OUTLIER": "TRADE_OUTLIER"}


def _problem():
    text = F.trim("feedback")
    return (F.when(F.coalesce(text, F.lit("")) == "", "empty")
            .when(F.try_parse_json("feedback").isNotNull(), None)
            .when(text.startswith("{") & ~text.endswith("}"), "cut off").otherwise("not JSON"))


def unreadable_feedback(feedback: DataFrame) -> DataFrame:
    """Deliveries whose payload isn't JSON, unchanged, with the ``reason``: ``empty``, ``cut off`` or ``not JSON``."""
    return feedback.withColumn("reason", _problem()).filter("reason IS NOT NULL")


def current_reviews(feedback: DataFrame) -> DataFrame:
    """Every review as the latest delivery that holds it has it: by ``sent_at``, then by id, in whatever order they arrived.
    Columns ``user_id``, ``sent_at``, ``delivery`` (its id) and ``review``. Unreadable deliveries hold none."""
    readable = feedback.filter(_problem().isNull()).select("id", "user_id", "sent_at", F.explode(F.from_json("feedback", _DELIVERY)["case"]["reviews"]).alias("review"))
    latest = readable.filter("review.token IS NOT NULL").groupBy("review.token").agg(F.max_by(F.struct("user_id", "sent_at", F.col("id").alias("delivery"), "review"), F.struct("sent_at", "id")).alias("r"))
    return latest.select("r.*")


def reviewed_alerts(feedback: DataFrame) -> DataFrame:
    """One row per alert that the case tool holds: ``alert_id``, ``rule``, ``user_id``, ``triggered_at``, ``decided`` (in a completed review),
    ``reported`` (a report was decided on there) and ``first_decision_at`` (in its completed reviews).

    An alert may sit in several reviews. Should they name different rules, the latest delivery is right."""
    alerts = current_reviews(feedback).select("*", F.explode("review.alerts").alias("alert")).filter("alert.id IS NOT NULL")
    done = F.col("review.status") == "completed"
    decided_at = F.array_min(F.transform("review.decisions", lambda d: F.try_to_timestamp(d["decision_made_at"])))
    latest = lambda c: F.max_by(c, F.struct("sent_at", "delivery", "review.token"))
    return alerts.groupBy(F.col("alert.id").alias("alert_id")).agg(
        latest("alert.rule").alias("rule"), latest("user_id").alias("user_id"), latest(F.try_to_timestamp("alert.triggered_at")).alias("triggered_at"),
        F.coalesce(F.bool_or(done), F.lit(False)).alias("decided"),
        F.coalesce(F.bool_or(done & F.exists("review.decisions", lambda d: d["choice_name"] == REPORTED)), F.lit(False)).alias("reported"),
        F.min(F.when(done, decided_at)).alias("first_decision_at"))


def alert_history_latest(feedback: DataFrame) -> DataFrame:
    """The latest alert sent per user and rule, as the case tool holds it, and how many there were."""
    alerts = reviewed_alerts(feedback).filter("user_id IS NOT NULL AND rule IS NOT NULL")
    latest = F.max_by(F.struct("triggered_at", "alert_id", "decided", "reported"), F.struct("triggered_at", "alert_id"))
    return alerts.groupBy("rule", "user_id").agg(latest.alias("a"), F.count("*").alias("n_alerts")).select("rule", "user_id", "a.*", "n_alerts")


def reported_users(feedback: DataFrame) -> DataFrame:
    """Users about whom any delivery holds a completed review with the decision to file a report."""
    reviews = feedback.filter(_problem().isNull()).select("user_id", F.explode(F.from_json("feedback", _DELIVERY)["case"]["reviews"]).alias("review"))
    return reviews.filter(F.col("user_id").isNotNull() & (F.col("review.status") == "completed")
                          & F.exists("review.decisions", lambda d: d["choice_name"] == REPORTED)).select("user_id").distinct()


def alert_rule_outcomes(feedback: DataFrame) -> DataFrame:
    """Per monitoring rule: its alerts, how many were decided and reported, the reported share of the decided ones, and the
    median hours from an alert to the first decision on it, over decided alerts with both times."""
    alerts = reviewed_alerts(feedback).filter("rule IS NOT NULL")
    counts = alerts.groupBy("rule").agg(F.count("*").alias("n_alerts"), F.count_if("decided").alias("n_decided"), F.count_if("reported").alias("n_reported"))
    hours = (F.unix_micros("first_decision_at") - F.unix_micros("triggered_at")) / F.lit(3_600_000_000.0)
    medians = exact_quantiles(alerts.filter("decided").select("rule", hours.alias("hours")), ["rule"], "hours", [0.5])
    return counts.join(medians, "rule", "left").select(
        "rule", "n_alerts", "n_decided", "n_reported", F.try_divide("n_reported", "n_decided").alias("reported_share"), F.col("quantiles")[0].alias("median_hours"))


def new_alerts(alerts: DataFrame, feedback: DataFrame, filed: DataFrame | None = None) -> DataFrame:
    """Alerts that the case tool hasn't heard of, one row each: ``alert_id``, ``rule`` (the tool's name), ``user_id``, ``triggered_at`` and ``txn_ids``.

    An alert is filed if one of the same rule and user, triggered then or later, is in the tool's deliveries or among
    those handed over before (``filed``): analysts saw the account as it stood at that time. Ids follow from rule,
    user and time, so that an alert found again keeps its id. Alerts of one rule, user and time are one, with
    all transactions behind them.
    """
    rule = F.coalesce(F.create_map(*[F.lit(x) for pair in TOOL_NAMES.items() for x in pair])[F.col("rule")], F.col("rule"))
    found = alerts.select(rule.alias("rule"), "user_id", "triggered_at", F.explode_outer("txn_ids").alias("txn_id"))
    found = found.groupBy("rule", "user_id", "triggered_at").agg(F.array_sort(F.collect_set("txn_id")).alias("txn_ids"))
    known = reviewed_alerts(feedback).select("rule", "user_id", "triggered_at")
    if filed is not None:
        known = known.union(filed.select("rule", "user_id", "triggered_at"))
    marks = known.groupBy("rule", "user_id").agg(F.max("triggered_at").alias("mark"))
    fresh = found.join(marks, ["rule", "user_id"], "left").filter(F.col("mark").isNull() | (F.col("triggered_at") > F.col("mark")))
    key = F.concat_ws("|", "rule", "user_id", F.unix_micros("triggered_at").cast("string"))
    return fresh.select(F.concat(F.lit("alr_"), F.substring(F.sha2(key, 256), 1, 16)).alias("alert_id"), "rule", "user_id", "triggered_at", "txn_ids")


def alert_limit_trial(weekly: DataFrame, feedback: DataFrame, limits=(250, 500, 1000, 2000, 4000)) -> DataFrame:
    """How many users each weekly sending limit would alert, and how many reported users it would catch or miss.

    ``weekly`` holds ``user_id`` and ``total_usd``, the payments a user sent in the week up to each payment. Only each
    user's greatest total matters, so limits are compared with one row per user. Reported users who sent nothing are missed.
    """
    peaks = weekly.groupBy("user_id").agg(F.max("total_usd").alias("peak"))
    users = peaks.join(reported_users(feedback).withColumn("reported", F.lit(True)), "user_id", "full")
    over = lambda limit: F.coalesce(F.col("peak") > limit, F.lit(False))
    reported = F.coalesce("reported", F.lit(False))
    tried = [F.struct(F.lit(limit).alias("limit_usd"), F.count_if(over(limit)).alias("n_alerted"), F.count_if(over(limit) & reported).alias("n_caught"),
                      F.count_if(~over(limit) & reported).alias("n_missed")) for limit in limits]
    return users.agg(F.array(*tried).alias("t")).select(F.inline("t"))
