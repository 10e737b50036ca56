"""User profiles and features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.functions.core import days_between, json_str, minutes_between, row_digest, ts_lit
from walletlake.llm.frames import stored
from walletlake.operators.quantiles import exact_quantiles
from walletlake.operators.rates import RateBook
from walletlake.operators.windows import next_matching, running_sum
from walletlake.sources.tables import customer_postings, live_operations, settled_payments

CRYPTO_ASSETS = ["BTC", "ETH", "USDC"]

# Product buckets of the activity features: purchases include bills and data bundles.
BUCKETS = {
    "purchases": ["AIRTIME", "BILL", "DATA"],
    "p2p": ["PAYMENT"],
    "investments": ["STOCK_TRADE", "CRYPTO_TRADE"],
    "deposits": ["DEPOSIT", "CARD_LOAD"],
}


def _latest_value(links: DataFrame, kind: str, name: str) -> DataFrame:
    return links.filter(F.col("kind") == kind).groupBy("user_id").agg(
        F.max(F.struct("created_at", "id", "value")).alias("_v")).select("user_id", F.col("_v.value").alias(name))


def user_dimension(users: DataFrame, links: DataFrame) -> DataFrame:
    """One row per user: trimmed names, tier, latest phone and email, referrer and markers."""
    ref = links.filter(F.col("kind") == "REFERRAL").groupBy(F.col("other_user_id").alias("user_id")).agg(
        F.min(F.struct("created_at", "id", "user_id")).alias("_r")).select("user_id", F.col("_r.user_id").alias("referrer_id"))
    blocked = links.filter((F.col("kind") == "FLAG") & (F.col("value") == "BLOCKED") & F.col("removed_at").isNull()) \
        .select("user_id").distinct().withColumn("_b", F.lit(True))
    u = users.select(F.col("id").alias("user_id"), F.trim("first_name").alias("first_name"),
                     F.trim("last_name").alias("last_name"), "tier", "is_deleted")
    j = u.join(_latest_value(links, "PHONE", "latest_phone"), "user_id", "left") \
        .join(_latest_value(links, "EMAIL", "latest_email"), "user_id", "left") \
        .join(ref, "user_id", "left").join(blocked, "user_id", "left")
    return j.select("user_id", "first_name", "last_name", "tier", "latest_phone", "latest_email", "referrer_id",
                    F.when(F.col("referrer_id").isNotNull(), "REFERRAL").otherwise("UNKNOWN").alias("acquisition"),
                    F.coalesce("_b", F.lit(False)).alias("is_blocked"),
                    F.coalesce("is_deleted", F.lit(False)).alias("is_deleted"))


def first_last_profile(events: DataFrame) -> DataFrame:
    """First and latest OS, app version and IP per user, each attribute on its own (ties:
    the smaller value)."""
    e = events.filter(F.col("user_id").isNotNull()).select(
        "user_id", "client_event_time", F.lower(F.trim("os_name")).alias("os"), "app_version",
        F.col("ip_address").alias("ip"))
    t = F.unix_micros("client_event_time")
    aggs = []
    for c in ["os", "app_version", "ip"]:
        aggs.append(F.min(F.when(F.col(c).isNotNull(), F.struct(t.alias("t"), F.col(c).alias("v")))).alias(f"_f_{c}"))
        aggs.append(F.min(F.when(F.col(c).isNotNull(), F.struct((-t).alias("t"), F.col(c).alias("v")))).alias(f"_l_{c}"))
    a = e.groupBy("user_id").agg(*aggs)
    return a.select("user_id", F.col("_f_os.v").alias("first_os"), F.col("_l_os.v").alias("latest_os"),
                    F.col("_f_app_version.v").alias("first_app_version"),
                    F.col("_l_app_version.v").alias("latest_app_version"),
                    F.col("_f_ip.v").alias("first_ip"), F.col("_l_ip.v").alias("latest_ip"))


def stitch_identities(events: DataFrame, links: DataFrame) -> DataFrame:
    """Each user's highest analytics id plus the ids merged with it in either direction
    (one hop only)."""
    anchors = events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("amplitude_id").alias("anchor_id"))
    m = links.filter(F.col("kind") == "ANALYTICS_MERGE").select(
        F.col("value").try_cast("bigint").alias("a"), F.col("detail").try_cast("bigint").alias("b")) \
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = m.select(F.col("a").alias("_x"), F.col("b").alias("_y")).unionByName(
        m.select(F.col("b").alias("_x"), F.col("a").alias("_y"))).distinct()
    j = anchors.join(edges, anchors["anchor_id"] == edges["_x"], "left")
    out = j.groupBy("user_id", "anchor_id").agg(F.collect_set("_y").alias("_linked"))
    return out.select("user_id", "anchor_id",
                      F.array_sort(F.array_distinct(F.concat(F.array("anchor_id"), "_linked"))).alias("analytics_ids"))


def onboarding_features(events: DataFrame) -> DataFrame:
    """Duration, distinct IPs and the busiest of those IPs for events up to the end of
    onboarding (the first signup_completed)."""
    e = events.filter(F.col("user_id").isNotNull())
    per_user = e.groupBy("user_id").agg(
        F.min(F.when(F.col("event_type") == "signup_completed", F.col("client_event_time"))).alias("_end"),
        F.min("client_event_time").alias("_start")).filter(F.col("_end").isNotNull())
    ip_users = e.filter(F.col("ip_address").isNotNull()).groupBy("ip_address").agg(
        F.count_distinct("user_id").alias("_ip_users"))
    onb = e.join(per_user.select("user_id", "_end"), "user_id").filter(F.col("client_event_time") <= F.col("_end")) \
        .filter(F.col("ip_address").isNotNull()).select("user_id", "ip_address").distinct() \
        .join(ip_users, "ip_address")
    ips = onb.groupBy("user_id").agg(F.count("*").alias("n_ips"), F.max("_ip_users").alias("max_users_on_ip"))
    j = per_user.join(ips, "user_id", "left")
    return j.select("user_id", minutes_between("_start", "_end").alias("duration_minutes"),
                    F.coalesce("n_ips", F.lit(0)).cast("bigint").alias("n_ips"),
                    F.coalesce("max_users_on_ip", F.lit(0)).cast("bigint").alias("max_users_on_ip"))


def signup_frequencies(users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How often each recent signup's normalised full name occurs among the last 24 hours'
    signups."""
    cut = ts_lit(as_of)
    u = users.filter((F.col("created_at") >= cut - F.expr("INTERVAL 24 HOURS")) & (F.col("created_at") < cut)
                     & ~F.coalesce("is_internal", F.lit(False)))
    key = F.concat(F.lower(F.trim(F.coalesce("first_name", F.lit("")))), F.lit(" "),
                   F.lower(F.trim(F.coalesce("last_name", F.lit("")))))
    u = u.select(F.col("id").alias("user_id"), key.alias("name_key"))
    freq = u.groupBy("name_key").agg(F.count("*").alias("name_frequency"))
    return u.join(freq, "name_key").select("user_id", "name_key", "name_frequency")


def verification_timing(events: DataFrame) -> DataFrame:
    """Interpolated quartiles of minutes from signup completion to document submission, by
    the operating system of the user's earliest event that names one."""
    e = events.filter(F.col("user_id").isNotNull())
    per_user = e.groupBy("user_id").agg(
        F.min(F.when(F.col("event_type") == "signup_completed", F.col("client_event_time"))).alias("_c"),
        F.min(F.when(F.col("event_type") == "kyc_document_submitted", F.col("client_event_time"))).alias("_d"),
        F.min(F.when(F.col("os_name").isNotNull(), F.struct("client_event_time", F.lower(F.trim("os_name")).alias("os"))))
        .alias("_os"))
    v = per_user.select(F.col("_os.os").alias("os"), minutes_between("_c", "_d").alias("m")).filter(F.col("m") > 0)
    q = F.col("quantiles")
    return exact_quantiles(v, ["os"], "m", [0.25, 0.5, 0.75]).select(
        "os", F.col("n").alias("n_users"), q[0].alias("p25_minutes"), q[1].alias("p50_minutes"), q[2].alias("p75_minutes"))


def holding_period(entries: DataFrame, assets=tuple(CRYPTO_ASSETS)) -> DataFrame:
    """Mean days from each crypto inflow to the next strictly later outflow of the same
    user and asset. The next outflow is found per (user, asset, day) with a carry from later
    days, so a user with a huge history is spread over many window partitions."""
    p = customer_postings(entries).filter(F.col("currency").isin(*assets))
    p = next_matching(p, ["user_id", "currency"], "timestamp", ["id"], F.col("amount") < 0, "_next")
    pairs = p.filter((F.col("amount") > 0) & F.col("_next").isNotNull())
    d = days_between("timestamp", "_next.timestamp")
    return pairs.groupBy("user_id", "currency").agg(F.avg(d).alias("mean_days"), F.count("*").alias("n_pairs"))


def user_link_counts(links: DataFrame, operations: DataFrame) -> DataFrame:
    """Distinct devices, IPs, instruments, contacts, invitees and payment counterparties."""
    l = links.filter(F.col("user_id").isNotNull())
    def cnt(kinds, colname="value"):
        return F.count_distinct(F.when(F.col("kind").isin(*kinds), F.col(colname)))
    a = l.groupBy("user_id").agg(cnt(["DEVICE"]).alias("n_devices"), cnt(["IP"]).alias("n_ips"),
                                 cnt(["INSTRUMENT"]).alias("n_instruments"),
                                 cnt(["PHONE", "EMAIL"]).alias("n_contacts"),
                                 cnt(["REFERRAL"], "other_user_id").alias("n_invitees"))
    pay = live_operations(operations).filter((F.col("product") == "PAYMENT") & F.col("counterparty_id").isNotNull())
    pairs = pay.select("user_id", F.col("counterparty_id").alias("_o")).unionByName(
        pay.select(F.col("counterparty_id").alias("user_id"), F.col("user_id").alias("_o")))
    b = pairs.groupBy("user_id").agg(F.count_distinct("_o").alias("n_counterparties"))
    j = a.join(b, "user_id", "full")
    cols = ["n_devices", "n_ips", "n_instruments", "n_contacts", "n_invitees", "n_counterparties"]
    return j.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def transfer_percentile_in_history(operations: DataFrame, book: RateBook) -> DataFrame:
    """Percent rank of each settled payment's USD value within its sender's payments, and
    the number of payments between the same two parties.

    Ranks come from counts of smaller values (a running count over each sender's distinct
    values, bucketed by magnitude), so a heavy sender is not one window partition.
    """
    pay = book.usd(settled_payments(operations), "amount", "currency", "created_at", "amount_usd")
    pay = stored(pay.select("id", "user_id", "counterparty_id", "amount_usd"), "ranked-payments")
    vals = pay.groupBy("user_id", "amount_usd").agg(F.count("*").alias("_k"))
    order = F.coalesce(F.col("amount_usd").cast("double"), F.lit(-1e300))
    mag = F.signum(order) * F.floor(F.log10(F.abs(order) + 1) * 4)
    vals = running_sum(vals.withColumn("_o", order),
                       ["user_id"], "_o", "_k", "_le", tie_cols=["amount_usd"], bucket=mag)
    totals = vals.groupBy("user_id").agg(F.sum("_k").alias("_n"))
    vals = vals.join(totals, "user_id").withColumn(
        "pct", F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("_le") - F.col("_k")) / (F.col("_n") - 1)))
    pairs = pay.groupBy(F.col("user_id").alias("_pu"), F.col("counterparty_id").alias("_pc")).agg(
        F.count("*").alias("pair_count"))
    ranks = vals.select(F.col("user_id").alias("_vu"), F.col("amount_usd").alias("_va"), "pct")
    out = pay.join(ranks, (pay["user_id"] == ranks["_vu"]) & pay["amount_usd"].eqNullSafe(ranks["_va"]))
    out = out.join(pairs, (out["user_id"] == pairs["_pu"]) & out["counterparty_id"].eqNullSafe(pairs["_pc"]))
    return out.select(F.col("id").alias("operation_id"), "user_id", "amount_usd", F.col("pct").cast("double"),
                      F.col("pair_count").cast("bigint"))


def engagement_features(operations: DataFrame, events: DataFrame, users: DataFrame, book: RateBook,
                        as_of: dt.datetime, days: int = 90) -> DataFrame:
    """90-day engagement per user: recency, count and USD per product bucket, price-screen
    views and an active marker."""
    cut = ts_lit(as_of)
    start = cut - F.expr(f"INTERVAL {days} DAYS")
    ops = live_operations(operations).filter(
        (F.col("status") == "SETTLED") & (F.col("created_at") >= start) & (F.col("created_at") < cut))
    # A payment is an activity of both its parties.
    both = (F.col("product") == "PAYMENT") & F.col("counterparty_id").isNotNull() & (F.col("counterparty_id") != F.col("user_id"))
    ops = book.usd(ops, "amount", "currency", "created_at", "usd").select(
        "product", "side", "created_at", "usd", F.explode(F.when(both, F.array("user_id", "counterparty_id")).otherwise(F.array("user_id"))).alias("user_id"))
    aggs = [F.max("created_at").alias("_last")]
    traded = ~F.col("product").isin(*BUCKETS["investments"]) | F.coalesce(F.col("side").isin("BUY", "SELL"), F.lit(False))
    for name, ps in BUCKETS.items():
        inb = F.col("product").isin(*ps) & traded
        aggs.append(F.count(F.when(inb, 1)).alias(f"{name}_count"))
        aggs.append(F.coalesce(F.sum(F.when(inb, F.col("usd"))), F.lit(0)).cast("decimal(18,4)").alias(f"{name}_usd"))
    act = ops.groupBy("user_id").agg(*aggs)
    views = events.filter((F.col("event_type") == "screen_view")
                          & (json_str("event_properties", "screen") == "price")
                          & (F.col("client_event_time") >= start) & (F.col("client_event_time") < cut)
                          & F.col("user_id").isNotNull()) \
        .select("user_id", row_digest(events.columns).alias("_row")).distinct().groupBy("user_id").agg(F.count("*").alias("price_views"))
    u = users.filter(~F.coalesce("is_internal", F.lit(False)) & ~F.coalesce("is_business", F.lit(False))).select(F.col("id").alias("user_id"))
    j = u.join(act, "user_id", "left").join(views, "user_id", "left")
    recency = F.when(F.col("_last").isNull(), F.lit(-1)).otherwise(
        F.floor(days_between("_last", cut)).cast("int"))
    cols = ["user_id", recency.cast("int").alias("recency_days")]
    for name in BUCKETS:
        cols.append(F.coalesce(f"{name}_count", F.lit(0)).cast("bigint").alias(f"{name}_count"))
        cols.append(F.coalesce(f"{name}_usd", F.lit(0)).cast("decimal(18,4)").alias(f"{name}_usd"))
    cols += [F.coalesce("price_views", F.lit(0)).cast("bigint").alias("price_views"),
             (F.col("_last").isNotNull() | F.col("price_views").isNotNull()).alias("is_active")]
    return j.select(*cols)


# Ledger transfer types of the horizon feature buckets; purchases include bills and data.
HORIZON_BUCKETS = {
    "purchases": ["AIRTIME_SETTLED", "BILL_SETTLED", "DATA_SETTLED"],
    "p2p": ["PAYMENT_SETTLED"],
    "investments": ["STOCK_TRADE_SETTLED", "CRYPTO_TRADE_SETTLED"],
    "deposits": ["DEPOSIT_SETTLED", "CARD_LOAD_SETTLED"],
}
HORIZON_DAYS = (7, 14, 21, 28, 90, 180)


def horizon_features(ledger: DataFrame, users: DataFrame, as_of: dt.datetime, buckets=None,
                     horizons=HORIZON_DAYS) -> DataFrame:
    """Per user, count and absolute USD of ledger rows per bucket in the first ``h`` days
    after signup and in the ``h`` days before ``as_of``, for every horizon ``h``; zero when
    there are none. Rows of reversed transfers and rows after ``as_of`` do not count.

    Both bounds compare the row's date (at midnight) strictly with signup + h days and with
    as_of - h days, so the rows are first summed per (user, day, bucket): a user with a huge
    ledger becomes one row per active day and bucket before meeting the user table.
    """
    buckets = buckets or HORIZON_BUCKETS
    cut = ts_lit(as_of)
    bucket = F.lit(None).cast("string")
    for name, types in reversed(list(buckets.items())):
        bucket = F.when(F.col("transfer_type").isin(*types), F.lit(name)).otherwise(bucket)
    rows = ledger.filter(~F.coalesce("is_original_transfer_reversed", F.lit(False)) & (F.col("hlo_updated_at") < cut)) \
        .withColumn("_bucket", bucket).filter(F.col("_bucket").isNotNull())
    daily = rows.groupBy(F.col("main_party_user_id").alias("user_id"), F.to_date("hlo_updated_at").alias("_day"),
                         "_bucket").agg(F.count("*").alias("_n"),
                                        F.sum(F.abs("ledger_amount_in_usd")).alias("_usd"))
    u = users.select(F.col("id").alias("user_id"), F.col("created_at").alias("_signup"))
    j = u.join(daily, "user_id", "left")
    day = F.to_timestamp(F.col("_day"))
    aggs, cols = [], ["user_id"]
    for name in buckets:
        for h in horizons:
            first = (F.col("_bucket") == name) & (day < F.col("_signup") + F.expr(f"INTERVAL {h} DAYS"))
            past = (F.col("_bucket") == name) & (day > cut - F.expr(f"INTERVAL {h} DAYS"))
            for when_, label in ((first, "first"), (past, "past")):
                n, v = f"{name}_count_{label}_{h}_days", f"{name}_value_in_usd_{label}_{h}_days"
                aggs += [F.sum(F.when(when_, F.col("_n"))).alias(n), F.sum(F.when(when_, F.col("_usd"))).alias(v)]
                cols += [F.coalesce(n, F.lit(0)).cast("bigint").alias(n),
                         F.coalesce(v, F.lit(0)).cast("decimal(18,4)").alias(v)]
    return j.groupBy("user_id").agg(*aggs).select(*cols)
