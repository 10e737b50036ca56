"""Transaction-monitoring rules.

Every rule returns ``rule, user_id, triggered_at, txn_ids`` (ids as strings) plus its own
columns. Rules that look at a time window around each transaction are written without
pairing every transaction of a user with every other: windows become bucketed equi-joins,
running sums or interval counts, so a user with a huge share of the traffic is spread over
many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.core import date_lit, json_str, sorted_ids, week_start
from walletlake.llm.frames import stored
from walletlake.operators.rates import RateBook
from walletlake.operators.windows import (
    MICROS_PER_DAY, MICROS_PER_HOUR, gather_between, next_row, previous_row, running_sum, trailing_sum,
)
from walletlake.sources.tables import (
    customer_postings, live_operations, live_rows, monitored_card_rows, settled_payments,
)


def valued_payments(operations: DataFrame, book: RateBook) -> DataFrame:
    """Live settled payments with ``usd`` valued at their creation time."""
    return book.usd(settled_payments(operations), "amount", "currency", "created_at", "usd")


def _first_crossing(rows: DataFrame, keys: list[str], total: str, value: str,
                    crossed, before_crossing) -> DataFrame:
    """From rows carrying a non-decreasing running ``total``, the first row where ``crossed``
    holds, plus the ids of every row up to and including it (the rows whose total before
    themselves still satisfied ``before_crossing``)."""
    prev = F.col(total) - F.col(value)
    hits = rows.filter(crossed(F.col(total))).groupBy(*keys).agg(F.min(F.struct("created_at", "id", F.col(total).alias("t"))).alias("_x"))
    return _with_ids(hits, rows.filter(before_crossing(prev)), keys)


def _with_ids(groups: DataFrame, rows: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Add ``txn_ids`` to the groups that alert; ids of all other groups are never gathered."""
    hit = groups.select(*keys)
    ids = rows.join(hit, keys, "left_semi").groupBy(*keys).agg(sorted_ids(id_col).alias("txn_ids"))
    return groups.join(ids, keys)


# Width of the size classes of amounts, as natural logarithm. Amounts whose ratio lies within 0.78 and
# 1.28 are in the same class or in neighbouring ones.
_SIZE_CLASS = 0.25


def _size_class(amount: str) -> Column:
    return F.floor(F.ln(F.col(amount).cast("double")) / _SIZE_CLASS)


def _near_classes(amount: str) -> Column:
    return F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: _size_class(amount) + step))


def _exact(number: float) -> Column:
    """A limit as an exact decimal, so that amounts right on it compare as equal."""
    return F.lit(str(number)).cast("decimal(9,4)")


# -- payments ---------------------------------------------------------------------------------

def pass_through_alerts(payments: DataFrame, limit: float = 100, within_minutes: int = 60,
                        low: float = 0.95, high: float = 1.20) -> DataFrame:
    """A received payment of at least ``limit`` USD, then a payment sent by the same user
    strictly later and within ``within_minutes``, worth ``low``..``high`` of it (ratio rounded
    to 2 places). One alert per pair."""
    credits = payments.filter(F.col("usd") >= limit).select(
        F.col("counterparty_id").alias("c_user"), F.col("id").alias("c_id"),
        F.col("created_at").alias("c_ts"), F.col("usd").alias("c_usd"),
        (F.col("created_at") + F.expr(f"INTERVAL {within_minutes} MINUTES")).alias("c_end"), _near_classes("usd").alias("c_size"))
    debits = payments.select(F.col("user_id").alias("d_user"), F.col("id").alias("d_id"),
                             F.col("created_at").alias("d_ts"), F.col("usd").alias("d_usd"), _size_class("usd").alias("d_size"))
    # Only amounts of similar size are paired.
    pairs = gather_between(credits, debits, [("c_user", "d_user"), ("c_size", "d_size")], "c_ts", "c_end", "d_ts",
                           within_minutes * 60_000_000, lo_inclusive=False)
    ratio = F.round(F.col("d_usd") / F.col("c_usd"), 2)
    return (pairs.withColumn("ratio", ratio).filter(F.col("ratio").between(low, high))
            .select(F.lit("PASS_THROUGH").alias("rule"), F.col("c_user").alias("user_id"),
                    F.col("d_ts").alias("triggered_at"),
                    F.array(F.col("c_id").cast("string"), F.col("d_id").cast("string")).alias("txn_ids"),
                    F.col("ratio").cast("double").alias("ratio")))


def cumulative_send_alerts(payments: DataFrame, as_of: dt.date, limit: float = 1000,
                           days: int = 7) -> DataFrame:
    """Payments sent on dates [as_of - days, as_of] in time order; alert where the running
    total of |USD| first exceeds ``limit``, with every payment up to it as evidence."""
    lo, hi = date_lit(as_of - dt.timedelta(days=days)), date_lit(as_of)
    rows = payments.filter(F.to_date("created_at").between(lo, hi)) \
        .withColumn("_v", F.coalesce(F.abs("usd"), F.lit(0)))
    rows = running_sum(rows, ["user_id"], "created_at", "_v", "_t", tie_cols=["id"])
    out = _first_crossing(rows, ["user_id"], "_t", "_v", lambda t: t > limit, lambda p: p <= limit)
    return out.select(F.lit("CUMULATIVE_SENT").alias("rule"), "user_id",
                      F.col("_x.created_at").alias("triggered_at"), "txn_ids",
                      F.col("_x.t").cast("decimal(18,4)").alias("total_usd"))


def counterparty_fan_alerts(payments: DataFrame, min_senders: int = 10, hours: int = 6) -> DataFrame:
    """A recipient whose received payments in [p - hours, p] come from ``min_senders`` or more
    distinct senders, at the earliest such payment p per recipient and UTC day.

    Distinct senders are counted without pairing payments: each payment q opens an interval
    [q, min(next payment of the same sender, q + hours)] during which its sender counts; the
    count at p is a running sum of interval starts and ends.

    Every day of a recipient is looked at on its own, together with the payments of the
    ``hours`` before it. Most days bring fewer than ``min_senders`` payments, so only the
    others are kept, stored once and counted.
    """
    width = F.expr(f"INTERVAL {hours} HOURS")
    rec = payments.filter(F.col("counterparty_id").isNotNull()).select(
        F.col("counterparty_id").alias("r"), F.col("user_id").alias("s"), "id", "created_at",
        F.explode(F.sequence(F.to_date("created_at"), F.to_date(F.col("created_at") + width))).alias("day"))
    rec = rec.withColumn("_received", F.count("*").over(Window.partitionBy("r", "day"))) \
        .filter(F.col("_received") >= min_senders).drop("_received")
    rec = stored(rec, "busy-recipient-days")
    # Only a next payment within ``hours`` matters, and it lies on the same or a later day
    # no more than (hours // 24 + 1) days on.
    paid = next_row(rec, ["r", "day", "s"], "created_at", ["id"], "_nx", within_days=hours // 24 + 1) \
        .withColumn("_next", F.col("_nx.created_at")).drop("_nx")
    end = F.least(F.coalesce("_next", F.col("created_at") + width + F.expr("INTERVAL 1 MICROSECOND")),
                  F.col("created_at") + width + F.expr("INTERVAL 1 MICROSECOND"))
    starts = paid.select("r", "day", "id", "created_at", F.lit(1).alias("_d"),
                         (F.to_date("created_at") == F.col("day")).alias("_probe"))
    ends = paid.select("r", "day", F.lit(None).cast("string").alias("id"), end.alias("created_at"),
                       F.lit(-1).alias("_d"), F.lit(False).alias("_probe"))
    counted = running_sum(starts.unionByName(ends), ["r", "day"], "created_at", "_d", "_n")
    hits = counted.filter(F.col("_probe") & (F.col("_n") >= min_senders))
    first = (hits.groupBy("r", "day")
             .agg(F.min(F.struct("created_at", "id", "_n")).alias("_p"))
             .select("r", "day", F.col("_p.created_at").alias("p_ts"), F.col("_p._n").alias("n"),
                     (F.col("_p.created_at") - width).alias("p_lo")))
    facts = rec.select(F.col("r").alias("f_r"), F.col("day").alias("f_day"), F.col("id").alias("f_id"),
                       F.col("created_at").alias("f_ts"))
    ev = gather_between(first, facts, [("r", "f_r"), ("day", "f_day")], "p_lo", "p_ts", "f_ts", MICROS_PER_HOUR)
    return (ev.groupBy("r", "p_ts", "n").agg(sorted_ids("f_id").alias("txn_ids"))
            .select(F.lit("FAN_IN").alias("rule"), F.col("r").alias("user_id"),
                    F.col("p_ts").alias("triggered_at"), "txn_ids",
                    F.col("n").cast("bigint").alias("n_counterparties")))


# Most that a user may receive from abroad within a week, by currency. Rand payments count from anywhere.
RECEIVED_LIMITS = {"NGN": "435048.34", "UGX": "10221266.36", "TZS": "1476.31", "GHS": "60000", "RWF": "100000", "ZAR": "1041"}
COUNTED_FROM_ANYWHERE = ["ZAR"]


def received_value_alerts(operations: DataFrame, transfers: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Payments received from abroad on dates [as_of - days, as_of]: per recipient and currency, the first at which
    their running total exceeds the currency's limit, with every payment up to it, in order."""
    lo, hi = date_lit(as_of - dt.timedelta(days=days)), date_lit(as_of)
    received = settled_payments(operations).filter(F.col("counterparty_id").isNotNull() & F.to_date("created_at").between(lo, hi)) \
        .select("id", F.col("counterparty_id").alias("user_id"), "created_at", "transfer_id")
    limit = F.create_map(*[x for c, most in RECEIVED_LIMITS.items() for x in (F.lit(c), F.lit(most).cast("decimal(18,4)"))])
    t = transfers.filter((F.col("origin_currency") != F.col("destination_currency")) | F.col("destination_currency").isin(*COUNTED_FROM_ANYWHERE)) \
        .select(F.col("id").alias("transfer_id"), F.col("destination_currency").alias("currency"), F.coalesce("destination_amount", F.lit(0)).alias("_v")) \
        .withColumn("_limit", F.try_element_at(limit, F.col("currency"))).filter("_limit IS NOT NULL")
    keys = ["user_id", "currency"]
    rows = running_sum(received.join(t, "transfer_id"), keys, "created_at", "_v", "_t", tie_cols=["id"])
    first = rows.filter(F.col("_t") > F.col("_limit")).groupBy(*keys).agg(F.min(F.struct("created_at", "id", F.col("_t").alias("t"))).alias("_x"))
    upto = rows.join(first, keys).filter(F.struct("created_at", "id") <= F.struct("_x.created_at", "_x.id"))
    return upto.groupBy(*keys, "_x").agg(F.array_sort(F.collect_list(F.struct("created_at", "id"))).alias("_ids")).select(
        F.lit("CUMULATIVE_RECEIVED").alias("rule"), *keys, F.col("_x.created_at").alias("triggered_at"), F.col("_ids.id").alias("txn_ids"),
        F.col("_x.t").cast("decimal(18,4)").alias("total"))


def fan_out_alerts(operations: DataFrame, invitations: DataFrame, min_recipients: int = 10, hours: int = 6) -> DataFrame:
    """A sender whose payments and claimed invitations reach ``min_recipients`` distinct people within ``hours``: fan-in
    with the parties swapped."""
    paid = settled_payments(operations).select("id", F.col("counterparty_id").alias("user_id"), F.col("user_id").alias("counterparty_id"), "created_at")
    invited = live_rows(invitations).filter(F.col("status") == "SETTLED").select(
        "id", F.col("recipient_id").alias("user_id"), F.col("sender_id").alias("counterparty_id"), "created_at")
    found = counterparty_fan_alerts(paid.union(invited).filter(F.col("user_id").isNotNull()), min_recipients, hours)
    return found.withColumn("rule", F.lit("FAN_OUT")).withColumnRenamed("n_counterparties", "n_recipients")


# -- card loads and card activity -----------------------------------------------------------

def weekly_card_load_alerts(operations: DataFrame, book: RateBook, limit: float = 500) -> DataFrame:
    """Settled card loads per user and Monday-start week; alert at the first load where the
    running USD total reaches ``limit``, with the loads up to it."""
    loads = live_operations(operations).filter(
        (F.col("product") == "CARD_LOAD") & (F.col("status") == "SETTLED"))
    loads = book.usd(loads, "amount", "currency", "created_at", "usd") \
        .withColumn("week_start", week_start("created_at")) \
        .withColumn("_v", F.coalesce("usd", F.lit(0)))
    rows = running_sum(loads, ["user_id", "week_start"], "created_at", "_v", "_t", tie_cols=["id"])
    out = _first_crossing(rows, ["user_id", "week_start"], "_t", "_v",
                          lambda t: t >= limit, lambda p: p < limit)
    return out.select(F.lit("WEEKLY_CARD_LOAD").alias("rule"), "user_id",
                      F.col("_x.created_at").alias("triggered_at"), "txn_ids", "week_start",
                      F.col("_x.t").cast("decimal(18,4)").alias("total_usd"))


def card_period_total_alerts(cards: DataFrame, daily_credit: float = 1000,
                             daily_debit: float = 1000, monthly_debit: float = 5000) -> DataFrame:
    """Card days whose credits or debits, or calendar months whose debits, reach a limit.
    Each row feeds its periods in one scan; one aggregation covers all three rules."""
    rows = monitored_card_rows(cards)
    day, month = F.to_date("timestamp"), F.trunc(F.to_date("timestamp"), "month")
    is_c, is_d = F.col("entry_type") == "CREDIT", F.col("entry_type") == "DEBIT"
    def tag(rule, start, limit):
        return F.struct(F.lit(rule).alias("rule"), start.alias("period_start"),
                        F.lit(limit).cast("decimal(18,4)").alias("lim"))
    periods = F.when(is_c, F.array(tag("CARD_DAILY_CREDIT", day, daily_credit))) \
        .when(is_d, F.array(tag("CARD_DAILY_DEBIT", day, daily_debit),
                            tag("CARD_MONTHLY_DEBIT", month, monthly_debit)))
    tagged = rows.withColumn("_p", F.explode(periods)).select("user_id", "id", "timestamp", "amount", "_p.*")
    agg = tagged.groupBy("rule", "user_id", "period_start", "lim").agg(
        F.max("timestamp").alias("triggered_at"), F.sum("amount").cast("decimal(18,4)").alias("total_usd"))
    hits = agg.filter(F.col("total_usd") >= F.col("lim"))
    return _with_ids(hits, tagged, ["rule", "user_id", "period_start"]).select(
        "rule", "user_id", "triggered_at", "txn_ids", "period_start", "total_usd")


def card_category_spread_alerts(cards: DataFrame, min_categories: int = 5,
                                limit: float = 200) -> DataFrame:
    """A user's card spend debits in one day spanning ``min_categories`` merchant categories
    and totalling at least ``limit`` USD."""
    rows = monitored_card_rows(cards).filter((F.col("entry_type") == "DEBIT") & (F.col("type") == "SPEND"))
    rows = rows.withColumn("day", F.to_date("timestamp"))
    agg = rows.groupBy("user_id", "day").agg(
        F.count_distinct(json_str("provider_details", "mcc_group")).alias("n_categories"),
        F.sum("amount").cast("decimal(18,4)").alias("total_usd"),
        F.max("timestamp").alias("triggered_at"))
    hits = agg.filter((F.col("n_categories") >= min_categories) & (F.col("total_usd") >= limit))
    return _with_ids(hits, rows, ["user_id", "day"]) \
        .select(F.lit("CATEGORY_SPREAD").alias("rule"), "user_id", "triggered_at", "txn_ids",
                "day", "n_categories", "total_usd")


def merchant_concentration_alerts(cards: DataFrame, min_count: int = 20,
                                  limit: float = 500) -> DataFrame:
    """``min_count`` or more card spend debits at one merchant in a week totalling ``limit``
    USD; the earliest qualifying merchant per user and week (by first row, then name)."""
    rows = monitored_card_rows(cards).filter((F.col("entry_type") == "DEBIT") & (F.col("type") == "SPEND")) \
        .withColumn("merchant", json_str("provider_details", "merchant_name")) \
        .filter(F.col("merchant").isNotNull()).withColumn("week_start", week_start("timestamp"))
    groups = rows.groupBy("user_id", "week_start", "merchant").agg(
        F.count("*").alias("_n"), F.sum("amount").alias("_t"),
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("triggered_at"))
    pick = (groups.filter((F.col("_n") >= min_count) & (F.col("_t") >= limit))
            .groupBy("user_id", "week_start")
            .agg(F.min(F.struct("_first", "merchant", "triggered_at", "_t")).alias("_g"))
            .select("user_id", "week_start", "_g.merchant", "_g.triggered_at",
                    F.col("_g._t").cast("decimal(18,4)").alias("total_usd")))
    ids = rows.join(pick.select("user_id", "week_start", "merchant"),
                    ["user_id", "week_start", "merchant"], "left_semi") \
        .groupBy("user_id", "week_start").agg(sorted_ids("id").alias("txn_ids"))
    return pick.join(ids, ["user_id", "week_start"]).select(
        F.lit("MERCHANT_CONCENTRATION").alias("rule"), "user_id", "triggered_at", "txn_ids",
        "week_start", "merchant", "total_usd")


def credit_structuring_alerts(cards: DataFrame, low: float = 1, high: float = 10,
                              limit: float = 100, days: int = 30) -> DataFrame:
    """Small card credits (each ``low``..``high`` USD) whose total over (c - days, c] reaches
    ``limit``: the first such credit c per user, with the window's credits as evidence."""
    small = monitored_card_rows(cards).filter(
        (F.col("entry_type") == "CREDIT") & F.col("amount").between(low, high)) \
        .select("user_id", "id", "timestamp", "amount")
    summed = trailing_sum(small, ["user_id"], "timestamp", "amount", "_w", days * MICROS_PER_DAY)
    first = (summed.filter(F.col("_w") >= limit).groupBy("user_id")
             .agg(F.min(F.struct("timestamp", "id", "_w")).alias("_c"))
             .select(F.col("user_id").alias("a_user"), F.col("_c.timestamp").alias("a_ts"),
                     F.col("_c._w").alias("a_total"),
                     (F.col("_c.timestamp") - F.expr(f"INTERVAL {days} DAYS")).alias("a_lo")))
    facts = small.select(F.col("user_id").alias("f_user"), F.col("id").alias("f_id"),
                         F.col("timestamp").alias("f_ts"))
    ev = gather_between(first, facts, [("a_user", "f_user")], "a_lo", "a_ts", "f_ts",
                        MICROS_PER_DAY, lo_inclusive=False)
    return (ev.groupBy("a_user", "a_ts", "a_total").agg(sorted_ids("f_id").alias("txn_ids"))
            .select(F.lit("CREDIT_STRUCTURING").alias("rule"), F.col("a_user").alias("user_id"),
                    F.col("a_ts").alias("triggered_at"), "txn_ids",
                    F.col("a_total").cast("decimal(18,4)").alias("total_usd")))


def card_balance_breach_alerts(cards: DataFrame, limit: float = 2000) -> DataFrame:
    """The first row at which a user's signed running card balance reaches ``limit``."""
    rows = monitored_card_rows(cards)
    signed = F.when(F.col("entry_type") == "CREDIT", F.col("amount")) \
        .when(F.col("entry_type") == "DEBIT", -F.col("amount")).otherwise(F.lit(0))
    rows = running_sum(rows.withColumn("_s", signed), ["user_id"], "timestamp", "_s", "_b", tie_cols=["id"])
    first = rows.filter(F.col("_b") >= limit).groupBy("user_id").agg(
        F.min(F.struct("timestamp", "id", "_b")).alias("_x"))
    return first.select(F.lit("CARD_BALANCE_BREACH").alias("rule"), "user_id",
                        F.col("_x.timestamp").alias("triggered_at"),
                        F.array(F.col("_x.id").cast("string")).alias("txn_ids"),
                        F.col("_x._b").cast("decimal(18,4)").alias("balance_usd"))


def dormant_card_reactivation_alerts(cards: DataFrame, gap_days: int = 120) -> DataFrame:
    """Card rows that follow a gap of ``gap_days`` or more on the same card. The previous row
    comes from per-(card, day) windows with a carry from earlier days."""
    rows = previous_row(monitored_card_rows(cards), ["card_id"], "timestamp", ["id"], "_prev")
    gap = F.unix_micros("timestamp") - F.unix_micros("_prev.timestamp")
    hit = rows.filter(F.col("_prev").isNotNull() & (gap >= F.lit(gap_days * MICROS_PER_DAY)))
    return hit.select(F.lit("DORMANT_REACTIVATION").alias("rule"), "user_id",
                      F.col("timestamp").alias("triggered_at"),
                      F.array(F.col("_prev.id").cast("string"), F.col("id").cast("string")).alias("txn_ids"),
                      "card_id", F.floor(gap / F.lit(MICROS_PER_DAY)).cast("bigint").alias("gap_days"))


# -- wallet -----------------------------------------------------------------------------------

def rapid_movement_alerts(entries: DataFrame, book: RateBook, limit: float = 1000,
                          ratio: float = 0.9) -> DataFrame:
    """User-days whose credits reach ``limit`` USD while debits are at least ``ratio`` of them."""
    posts = customer_postings(entries).withColumn("day", F.to_date("timestamp"))
    agg = book.usd(posts, "amount", "currency", "timestamp", "usd").groupBy("user_id", "day").agg(
        F.sum(F.when(F.col("amount") > 0, F.col("usd"))).cast("decimal(18,4)").alias("credits_usd"),
        F.sum(F.when(F.col("amount") < 0, F.abs("usd"))).cast("decimal(18,4)").alias("debits_usd"),
        F.max("timestamp").alias("triggered_at"))
    hits = agg.filter((F.col("credits_usd") >= limit) & (F.col("debits_usd") >= F.col("credits_usd") * _exact(ratio)))
    return _with_ids(hits, posts, ["user_id", "day"]) \
        .select(F.lit("RAPID_MOVEMENT").alias("rule"), "user_id", "triggered_at", "txn_ids",
                "day", "credits_usd", "debits_usd")


# -- trading ----------------------------------------------------------------------------------

def trade_peer_outlier_alerts(operations: DataFrame, book: RateBook, uplift: float = 1.25,
                              floor_usd: float = 500, days: int = 7) -> DataFrame:
    """User-days whose trade count is at least ``uplift`` x the trailing ``days`` trades per
    active trader (days d-7..d-1) and whose trades total ``floor_usd`` USD."""
    trades = live_operations(operations).filter(
        F.col("product").isin("STOCK_TRADE", "CRYPTO_TRADE") & (F.col("status") == "SETTLED"))
    trades = trades.withColumn("day", F.to_date("created_at"))
    ud = book.usd(trades, "amount", "currency", "created_at", "usd").groupBy("user_id", "day").agg(
        F.count("*").alias("n_trades"), F.sum("usd").cast("decimal(18,4)").alias("total_usd"),
        F.max("created_at").alias("triggered_at"))
    ahead = ud.select("user_id", "n_trades", F.explode(F.sequence(
        F.date_add("day", 1), F.date_add("day", days))).alias("day"))
    base = ahead.groupBy("day").agg(
        (F.sum("n_trades") / F.count_distinct("user_id")).cast("double").alias("baseline"))
    out = ud.join(base, "day").filter(
        (F.col("n_trades") >= F.col("baseline") * uplift) & (F.col("total_usd") >= floor_usd))
    return _with_ids(out, trades, ["user_id", "day"]).select(F.lit("TRADE_PEER_OUTLIER").alias("rule"), "user_id", "triggered_at",
                      "txn_ids", "day", "n_trades", "baseline", "total_usd")


def third_party_trade_alerts(operations: DataFrame, book: RateBook, low: float = 0.8,
                             high: float = 1.25, floor_usd: float = 100) -> DataFrame:
    """A payment received that funds a buy of similar value, or a sale that funds a payment
    sent, on the same or the next UTC day, in the same currency."""
    ops = live_operations(operations).filter(
        (F.col("status") == "SETTLED") & F.col("product").isin("PAYMENT", "STOCK_TRADE", "CRYPTO_TRADE"))
    pay = ops.filter(F.col("product") == "PAYMENT")
    trades = book.usd(ops.filter(F.col("product") != "PAYMENT"), "amount", "currency", "created_at", "usd")

    def pairs(rule, first, second, trade_is_first):
        f = first.select(F.col("_u").alias("f_u"), F.col("id").alias("f_id"),
                         F.col("created_at").alias("f_ts"), F.col("currency").alias("f_cur"),
                         F.col("amount").alias("f_amt"), F.col("usd").alias("f_usd"),
                         _size_class("amount").alias("_size"),
                         F.explode(F.array(F.to_date("created_at"),
                                           F.date_add(F.to_date("created_at"), 1))).alias("_d"))
        s = second.select(F.col("_u").alias("s_u"), F.col("id").alias("s_id"),
                          F.col("created_at").alias("s_ts"), F.col("currency").alias("s_cur"),
                          F.col("amount").alias("s_amt"), F.col("usd").alias("s_usd"),
                          F.to_date("created_at").alias("_d"), _near_classes("amount").alias("_size"))
        j = f.join(s, (f["f_u"] == s["s_u"]) & (f["f_cur"] == s["s_cur"]) & (f["_d"] == s["_d"]) & (f["_size"] == s["_size"]))
        trade_amt, pay_amt = ("f_amt", "s_amt") if trade_is_first else ("s_amt", "f_amt")
        trade_usd = "f_usd" if trade_is_first else "s_usd"
        j = j.filter((F.col("s_ts") >= F.col("f_ts"))
                     & F.col(trade_amt).between(F.col(pay_amt) * _exact(low), F.col(pay_amt) * _exact(high))
                     & (F.col(trade_usd) >= floor_usd))
        return j.select(F.lit(rule).alias("rule"), F.col("f_u").alias("user_id"),
                        F.col("s_ts").alias("triggered_at"),
                        F.array(F.col("f_id").cast("string"), F.col("s_id").cast("string")).alias("txn_ids"))

    received = pay.withColumn("_u", F.col("counterparty_id")).withColumn("usd", F.lit(None).cast("decimal(18,4)"))
    sent = pay.withColumn("_u", F.col("user_id")).withColumn("usd", F.lit(None).cast("decimal(18,4)"))
    buys = trades.filter(F.col("side") == "BUY").withColumn("_u", F.col("user_id"))
    sells = trades.filter(F.col("side") == "SELL").withColumn("_u", F.col("user_id"))
    return pairs("P2P_THEN_BUY", received, buys, False).unionByName(
        pairs("SELL_THEN_P2P", sells, sent, True))


# -- case-review feedback -----------------------------------------------------------------------

_DECISION = "struct<action_name:string,choice_id:string,choice_name:string,decision_made_at:string>"
# The part of a case-management feedback payload the review table reads.
FEEDBACK_SCHEMA = (
    "struct<case:struct<created_at:string,updated_at:string,reviews:array<struct<"
    "token:string,status:string,workflow:string,created_at:string,first_activity_at:string,completed_at:string,"
    "internal_control_number:string,assignee:struct<name:string,email:string>,"
    f"decisions:array<{_DECISION}>,alerts:array<string>,text_entries:array<string>>>>>")


def case_reviews(feedback: DataFrame) -> DataFrame:
    """One row per review token from case feedback payloads: case, user, analyst, status,
    stage, first decision and the review's times. A token re-sent in several payloads keeps
    the copy from the latest-updated case. Payloads that do not parse yield no reviews."""
    parsed = feedback.select("case_token", "user_id", F.from_json("feedback", FEEDBACK_SCHEMA).alias("_f"))
    reviews = parsed.select("case_token", "user_id", F.col("_f.case.created_at").alias("_cc"),
                            F.col("_f.case.updated_at").alias("_cu"), F.explode("_f.case.reviews").alias("r"))
    reviews = reviews.filter(F.col("r.token").isNotNull())

    def ts(c):
        return F.try_to_timestamp(c)
    first = F.try_element_at(F.col("r.decisions"), F.lit(1))
    rows = reviews.select(
        F.col("r.token").alias("review_token"), F.col("case_token").alias("case_id"), "user_id",
        ts(F.col("_cc")).alias("case_created_at"), ts(F.col("_cu")).alias("case_updated_at"),
        F.col("r.assignee.name").alias("analyst_name"), F.col("r.assignee.email").alias("analyst_email"),
        F.col("r.status").alias("status"), F.col("r.workflow").alias("stage"),
        F.col("r.internal_control_number").alias("internal_control_number"),
        first["action_name"].alias("first_action"), first["choice_name"].alias("first_choice"),
        ts(first["decision_made_at"]).alias("first_decision_at"),
        F.when(F.col("r.decisions").isNull(), 0).otherwise(F.size("r.decisions")).alias("n_decisions"),
        F.when(F.col("r.alerts").isNull(), 0).otherwise(F.size("r.alerts")).alias("n_alerts"),
        ts(F.col("r.created_at")).alias("review_created_at"), ts(F.col("r.first_activity_at")).alias("first_activity_at"),
        ts(F.col("r.completed_at")).alias("completed_at"))
    rest = [c for c in rows.columns if c not in ("review_token", "case_updated_at", "case_id")]
    best = F.max(F.struct("case_updated_at", "case_id", *rest)).alias("_b")
    out = rows.groupBy("review_token").agg(best)
    return out.select("review_token", F.col("_b.case_id").alias("case_id"), F.col("_b.case_updated_at").alias("case_updated_at"),
                      *[F.col(f"_b.{c}").alias(c) for c in rest],
                      ((F.unix_seconds(F.col("_b.first_decision_at")) - F.unix_seconds(F.col("_b.review_created_at")))
                       / 60).cast("double").alias("minutes_to_decision"))
