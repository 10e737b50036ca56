"""Case files, context views, holdings, acquisition, audiences and operational feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.functions.core import days_between, json_str, ts_lit
from walletlake.llm.frames import stored
from walletlake.operators import features, finance, identity, monitoring
from walletlake.operators.balances import wallet_balances
from walletlake.operators.rates import RateBook
from walletlake.operators.reports import operation_keys, record_keys
from walletlake.operators.windows import MICROS_PER_DAY, gather_between
from walletlake.sources.sinks import PART, join_by_key
from walletlake.sources.tables import customer_postings, latest_card_rows, live_operations, not_true

VERIFIED_TIERS = ["TIER_1", "TIER_2", "TIER_3"]


def _kind(links: DataFrame, kind: str) -> DataFrame:
    return links.filter(F.col("kind") == kind)


def _user_values(links: DataFrame, kind: str, name: str) -> DataFrame:
    """Sorted distinct identifier values of one kind per user (a user holds few)."""
    return _kind(links, kind).filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.array_sort(F.collect_set("value")).alias(name))


# -- holdings and context -----------------------------------------------------------------------------

def holdings(operations: DataFrame, entries: DataFrame, cards: DataFrame, book: RateBook) -> DataFrame:
    """Per user: wallet balance, positive stock position and card balance in USD at the
    latest rates, keeping users whose total is positive."""
    wallet = wallet_balances(entries, book).groupBy("user_id").agg(
        F.sum(F.coalesce("balance_usd", F.lit(0))).alias("wallet_usd"))
    trades = finance.settled_unreversed(operations).filter(F.col("product") == "STOCK_TRADE")
    trades = book.attach(trades, "currency", None, {"_r": "latest"})
    sign = F.when(F.col("side") == "BUY", 1).when(F.col("side") == "SELL", -1).otherwise(0)
    stock = trades.groupBy("user_id").agg(F.sum(sign * F.col("amount") * F.col("_r")).alias("_net"))
    stock = stock.select("user_id", F.greatest(F.col("_net"), F.lit(0)).alias("stock_equity_usd"))
    card_rows = latest_card_rows(cards).filter(F.col("status") == "CLEARED")
    signed = F.when(F.col("entry_type") == "CREDIT", F.col("amount")).when(F.col("entry_type") == "DEBIT", -F.col("amount"))
    card = card_rows.groupBy("user_id").agg(F.coalesce(F.sum(signed), F.lit(0)).alias("card_usd"))
    j = wallet.join(stock, "user_id", "full").join(card, "user_id", "full")
    cols = {c: F.coalesce(c, F.lit(0)).cast("decimal(18,4)") for c in ["wallet_usd", "stock_equity_usd", "card_usd"]}
    j = j.select("user_id", *[v.alias(k) for k, v in cols.items()])
    total = (F.col("wallet_usd") + F.col("stock_equity_usd") + F.col("card_usd")).cast("decimal(18,4)")
    return j.withColumn("total_usd", total).filter(F.col("total_usd") > 0)


def transfer_context(operations: DataFrame, links: DataFrame, events: DataFrame) -> DataFrame:
    """Device and IP arrays of the sending and receiving side of each operation's transfer. The feeds hold no locations.
    Identifiers are gathered per user first, so each transfer joins two small rows. Users are looked up in hash tables: operations
    that hold the arrays of one side are never sorted to find those of the other."""
    devices = _user_values(links, "DEVICE", "devices")
    ips = _kind(links, "IP").select("user_id", F.col("value").alias("ip")).unionByName(
        events.filter(F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
        .select("user_id", F.col("ip_address").alias("ip")))
    ips = ips.groupBy("user_id").agg(F.array_sort(F.collect_set("ip")).alias("ips"))
    ctx = devices.join(ips, "user_id", "full")
    ops = live_operations(operations).select(F.col("id").alias("operation_id"), "transfer_id", "product",
                                             F.col("user_id").alias("sender_id"), F.col("counterparty_id").alias("receiver_id"))
    s = ctx.select(F.col("user_id").alias("_s"), F.col("devices").alias("sender_devices"), F.col("ips").alias("sender_ips"))
    r = ctx.select(F.col("user_id").alias("_r"), F.col("devices").alias("receiver_devices"), F.col("ips").alias("receiver_ips"))
    j = ops.join(s.hint("shuffle_hash"), ops["sender_id"] == s["_s"], "left").join(r.hint("shuffle_hash"), ops["receiver_id"] == r["_r"], "left")
    return j.select("operation_id", "transfer_id", "product", "sender_id", "receiver_id", "sender_devices",
                    "sender_ips", "receiver_devices", "receiver_ips")


def transaction_details(operations: DataFrame, transfers: DataFrame, entries: DataFrame,
                        external: DataFrame) -> DataFrame:
    """Per transfer, on or off the ledger: provider, provider id, an internal JSON envelope
    of the operation, the matched provider record's payload, a short description and whether
    customer postings exist on its journal."""
    ops = live_operations(operations)
    legs = ops.select(F.col("id").alias("operation_id"), "transfer_id", "product", "status", "provider",
                      "provider_reference", "user_id", "amount", "currency", F.lit(False).alias("is_reversal")) \
        .unionByName(ops.filter(F.col("reverse_transfer_id").isNotNull()).select(
            F.col("id").alias("operation_id"), F.col("reverse_transfer_id").alias("transfer_id"), "product", "status",
            "provider", "provider_reference", "user_id", "amount", "currency", F.lit(True).alias("is_reversal")))
    legs = legs.groupBy("transfer_id").agg(F.min(F.struct(*[c for c in legs.columns if c != "transfer_id"])).alias("_l")) \
        .select("transfer_id", "_l.*")
    recs = external.filter(F.col("type") != "CHARGEBACK").dropDuplicates(["external_id"])
    matched = record_keys(recs).join(operation_keys(ops), ["k", "v"]).groupBy("operation_id").agg(
        F.min(F.struct("external_id")).alias("_e"))
    matched = matched.join(recs.select(F.col("external_id").alias("_x"), F.col("data").alias("external_envelope")),
                           F.col("_e.external_id") == F.col("_x")).select(F.col("operation_id").alias("_mo"), "external_envelope")
    posted = customer_postings(entries).select(F.col("journal_id").alias("_pj")).distinct().withColumn("_on", F.lit(True))
    t = transfers.select(F.col("id").alias("transfer_id"), "journal_id", "status", "origin_currency", "origin_amount",
                         "created_at").withColumnRenamed("status", "transfer_status")
    j = t.join(legs, "transfer_id", "left").join(matched, F.col("operation_id") == F.col("_mo"), "left") \
        .join(posted, F.col("journal_id") == F.col("_pj"), "left")
    internal = F.to_json(F.struct("operation_id", "product", "status", "transfer_status", "user_id", "amount", "currency",
                                  "is_reversal"), {"ignoreNullFields": "false"})
    desc = F.concat_ws(" ", F.coalesce("product", F.lit("TRANSFER")), F.when(F.col("is_reversal"), F.lit("reversal")),
                       F.col("origin_amount").cast("string"), F.col("origin_currency"), F.lower("transfer_status"))
    return j.select("transfer_id", "operation_id", "provider", F.col("provider_reference").alias("provider_id"),
                    internal.alias("internal_envelope"), "external_envelope", desc.alias("description"),
                    F.coalesce("_on", F.lit(False)).alias("is_on_ledger"), "created_at")


def transaction_views(ledger: DataFrame, users: DataFrame, links: DataFrame, external: DataFrame,
                      operations: DataFrame) -> DataFrame:
    """Posting-level wide view: ledger row, both parties' names and currencies, the main
    party's payment-method kinds and whether a chargeback names the operation. The feeds hold no locations.

    What is known of the main party comes first and in one join, which leaves a ledger that is bucketed by
    main party where it lies."""
    u = users.select(F.col("id").alias("_u"), F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")).alias("_name"),
                     F.col("primary_currency").alias("_pc"))
    kinds = _kind(links, "INSTRUMENT").filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("_ku")).agg(
        F.array_sort(F.collect_set("detail")).alias("payment_methods"))
    main = u.join(kinds, F.col("_u") == F.col("_ku"), "full").select(
        F.coalesce("_u", "_ku").alias("_mu"), F.col("_name").alias("main_party_name"), F.col("_pc").alias("main_party_currency"), "payment_methods")
    cb_refs = external.filter(F.col("type") == "CHARGEBACK").select(json_str("data", "flw_ref").alias("_ref")).distinct()
    charged = live_operations(operations).join(cb_refs, F.col("provider_reference") == F.col("_ref"), "left_semi") \
        .select(F.col("id").alias("_cb_op"), F.lit(True).alias("_charged"))
    j = join_by_key(ledger, "main_party_user_id", main, "_mu") \
        .join(u.select(F.col("_u").alias("_cu"), F.col("_name").alias("counter_party_name"),
                       F.col("_pc").alias("counter_party_currency")), F.col("counter_party_user_id") == F.col("_cu"), "left") \
        .join(charged, F.col("hlo_id") == F.col("_cb_op"), "left")
    return j.select(*[c for c in ledger.columns if c != PART], "main_party_name", "main_party_currency", "counter_party_name",
                    "counter_party_currency", "payment_methods", F.coalesce("_charged", F.lit(False)).alias("has_chargeback"))


def payment_methods(links: DataFrame) -> DataFrame:
    """Per linked account (user): its instruments nested by kind, each with a display label
    (kind and last four characters), and the sorted labels as a sharing fingerprint."""
    ins = _kind(links, "INSTRUMENT").filter(F.col("user_id").isNotNull())
    label = F.concat(F.coalesce("detail", F.lit("UNKNOWN")), F.lit(" ****"), F.substring(F.col("value"), -4, 4))
    ins = ins.select("user_id", F.col("detail").alias("kind"), F.col("value").alias("instrument_id"), label.alias("label"))
    per_kind = ins.groupBy("user_id", "kind").agg(
        F.array_sort(F.collect_set(F.struct("instrument_id", "label"))).alias("instruments"))
    return per_kind.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("kind", "instruments"))).alias("methods"),
        F.sum(F.size("instruments")).alias("n_instruments"),
        F.array_join(F.array_sort(F.flatten(F.collect_list(F.transform("instruments", lambda x: x["label"])))), ", ")
        .alias("fingerprint"))


FUNDING_CHANNELS = [("card_gw", "CARD"), ("bank_xfer", "BANK"), ("mm_alpha", "MOBILE"), ("mm_beta", "MOBILE")]


def resolve_funding(operations: DataFrame, external: DataFrame) -> DataFrame:
    """Link each live deposit to the provider collection that funded it: a record naming the
    operation id (the webhook) wins over a provider reference, which wins over a transfer id;
    deposits with no record stay, with NULL funding."""
    deps = live_operations(operations).filter(F.col("product") == "DEPOSIT")
    recs = external.filter(F.col("type") == "COLLECTION").dropDuplicates(["external_id"])
    keys = record_keys(recs).join(operation_keys(deps), ["k", "v"])
    rank = F.when(F.col("k") == "OPID", 0).when(F.col("k") == "REF", 1).otherwise(2)
    best = keys.groupBy("operation_id").agg(F.min(F.struct(rank.alias("_rk"), "k", "external_id")).alias("_b"))
    channel = F.create_map(*[x for pair in FUNDING_CHANNELS for x in (F.lit(pair[0]), F.lit(pair[1]))])
    j = deps.join(best, deps["id"] == best["operation_id"], "left") \
        .join(recs.select(F.col("external_id").alias("_x"), F.col("status").alias("external_status")),
              F.col("_b.external_id") == F.col("_x"), "left")
    return j.select(F.col("id").alias("operation_id"), "user_id", "provider",
                    F.coalesce(channel[F.col("provider")], F.lit("OTHER")).alias("channel"),
                    F.col("_b.external_id").alias("external_id"), F.col("_b.k").alias("match_key"), "external_status")


# -- risk and case files ------------------------------------------------------------------------------------

def risk_register(links: DataFrame, users: DataFrame, operations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Risk signals per user as (user_id, risk_type, reason) rows, plus deleted and invalid
    users."""
    parts = [
        identity.active_account_flags(links, as_of).select("user_id", F.lit("ACCOUNT_FLAG").alias("risk_type"),
                                                           F.array_join("flags", ",").alias("reason")),
        identity.denylist_hits(links).select("user_id", F.lit("DENYLIST").alias("risk_type"), F.col("kind").alias("reason")),
        identity.selfie_match_flags(links).select("user_id", F.lit("SELFIE_MATCH").alias("risk_type"),
                                                  F.col("matched_user_id").alias("reason")),
        identity.shared_identifiers(links).select("user_id", F.concat(F.lit("SHARED_"), F.col("kind")).alias("risk_type"),
                                                  F.col("n_other_users").cast("string").alias("reason")),
        identity.referral_farm_invitees(links).select(F.col("invitee_id").alias("user_id"),
                                                      F.lit("REFERRAL_FARM").alias("risk_type"), F.col("referrer_id").alias("reason")),
        identity.lookalike_handles(users).filter("is_lookalike").select(
            "user_id", F.lit("LOOKALIKE_HANDLE").alias("risk_type"), F.col("previous_user_id").alias("reason")),
        identity.identity_quality(users, as_of).filter("is_gibberish_name").select(
            "user_id", F.lit("GIBBERISH_NAME").alias("risk_type"), F.lit("name").alias("reason")),
        identity.identity_quality(users, as_of).filter("is_implausible_birth_date").select(
            "user_id", F.lit("IMPLAUSIBLE_BIRTH_DATE").alias("risk_type"), F.lit("birth_date").alias("reason")),
        users.filter(F.coalesce("is_deleted", F.lit(False))).select(
            F.col("id").alias("user_id"), F.lit("DELETED_USER").alias("risk_type"), F.lit("deleted").alias("reason")),
        identity.invalid_users(users, links, operations, as_of).select(
            "user_id", F.lit("INVALID_USER").alias("risk_type"), F.col("reasons").alias("reason")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def alert_history_latest(alerts: list[DataFrame]) -> DataFrame:
    """Union the sent alerts of every rule and keep the latest alert per user and rule, with
    the number of alerts the user had under that rule."""
    cols = ["rule", "user_id", "triggered_at", "txn_ids"]
    allr = alerts[0].select(*cols)
    for a in alerts[1:]:
        allr = allr.unionByName(a.select(*cols))
    return allr.groupBy("rule", "user_id").agg(
        F.max(F.struct("triggered_at", "txn_ids")).alias("_l"), F.count("*").alias("n_alerts")) \
        .select("rule", "user_id", F.col("_l.triggered_at").alias("triggered_at"), F.col("_l.txn_ids").alias("txn_ids"),
                "n_alerts")


def subject_profile(alerted: DataFrame, users: DataFrame, links: DataFrame, risks: DataFrame) -> DataFrame:
    """One case file per alerted user: identity, documents, devices, IPs, contacts and risk
    signals, each child gathered into an array before the joins so rows never multiply."""
    subjects = alerted.groupBy("user_id").agg(F.array_sort(F.collect_set("rule")).alias("alert_rules"))
    u = users.select(F.col("id").alias("user_id"), "first_name", "last_name", "tier", "primary_currency", "birth_date",
                     "created_at")
    docs = _kind(links, "KYC_DOCUMENT").groupBy("user_id").agg(F.array_sort(F.collect_list(
        F.struct(F.col("value").alias("document_number"), F.col("detail").alias("detail"), "status", "created_at")))
        .alias("documents"))
    r = risks.groupBy("user_id").agg(F.array_sort(F.collect_set("risk_type")).alias("risk_types"))
    j = subjects.join(u, "user_id", "left").join(docs, "user_id", "left") \
        .join(_user_values(links, "DEVICE", "devices"), "user_id", "left") \
        .join(_user_values(links, "IP", "ips"), "user_id", "left") \
        .join(_user_values(links, "PHONE", "phones"), "user_id", "left") \
        .join(_user_values(links, "EMAIL", "emails"), "user_id", "left").join(r, "user_id", "left")
    return j


def investigation_views(payment_ranks: DataFrame, links: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One investigation row per payment: its percentile in the sender's history and the
    pair's payment count (from ``transfer_percentile_in_history``), the sender's latest
    phone, email and identity document, and the sender's open flags ranked newest first.

    Everything about the sender is gathered into one row per user before it meets the
    payments, so a sender with many payments joins a single small row."""
    def latest(kind, fields):
        rows = _kind(links, kind).filter(F.col("user_id").isNotNull())
        return rows.groupBy(F.col("user_id").alias("_u")).agg(F.max(F.struct("created_at", "id", *fields)).alias("_l"))
    phone = latest("PHONE", ["value"]).select("_u", F.col("_l.value").alias("latest_phone"))
    email = latest("EMAIL", ["value"]).select(F.col("_u").alias("_ue"), F.col("_l.value").alias("latest_email"))
    doc = latest("KYC_DOCUMENT", ["value", "detail", "status"]).select(
        F.col("_u").alias("_ud"), F.col("_l.value").alias("document_number"),
        F.split(F.col("_l.detail"), r"\|")[0].alias("document_type"), F.col("_l.status").alias("document_status"))
    flags = identity.active_flags(links, as_of).groupBy(F.col("user_id").alias("_uf")).agg(
        F.array_sort(F.collect_list(F.struct((-F.unix_micros("created_at")).alias("_k"), F.col("value").alias("flag"),
                                             F.col("created_at").alias("flagged_at")))).alias("_f"))
    flags = flags.select("_uf", F.transform("_f", lambda x, i: F.struct((i + 1).alias("rank"), x["flag"].alias("flag"),
                                                                        x["flagged_at"].alias("flagged_at"))).alias("open_flags"))
    u = payment_ranks.join(phone, payment_ranks["user_id"] == phone["_u"], "left") \
        .join(email, F.col("user_id") == F.col("_ue"), "left").join(doc, F.col("user_id") == F.col("_ud"), "left") \
        .join(flags, F.col("user_id") == F.col("_uf"), "left")
    empty = F.array().cast("array<struct<rank:int,flag:string,flagged_at:timestamp>>")
    return u.select("operation_id", "user_id", "amount_usd", "pct", "pair_count", "latest_phone", "latest_email",
                    "document_number", "document_type", "document_status",
                    F.coalesce("open_flags", empty).alias("open_flags"),
                    F.coalesce(F.size("open_flags"), F.lit(0)).alias("n_open_flags"))


# -- features, eligibility and audiences -------------------------------------------------------------------

def demographic_features(users: DataFrame, events: DataFrame, links: DataFrame, operations: DataFrame,
                         book: RateBook, transfers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Wide user row: age, account age, first and latest device profile, highest selfie
    score, value segment and monetised marker."""
    cut = ts_lit(as_of)
    quality = identity.identity_quality(users, as_of).select("user_id", "is_implausible_birth_date")
    u = users.filter(~F.coalesce("is_internal", F.lit(False))).select(
        F.col("id").alias("user_id"), "birth_date", "created_at", "tier")
    age = F.floor(F.months_between(F.to_date(cut), F.col("birth_date")) / 12).cast("int")
    profile = features.first_last_profile(events)
    selfie = _kind(links, "SELFIE_MATCH").groupBy("user_id").agg(F.max("score").alias("highest_selfie_score"))
    segs = finance.value_segments(users, finance.lifetime_volume(operations, book)).select("user_id", "segment")
    s = finance.settled_unreversed(operations)
    fees = transfers.select(F.col("id").alias("_t"), ((F.coalesce("flat_fee_amount", F.lit(0)) > 0)
                                                      | (F.coalesce("exchange_rate_fee_percentage", F.lit(0)) > 0)).alias("_f"))
    monetised = s.join(fees, s["transfer_id"] == fees["_t"]).groupBy("user_id").agg(F.max("_f").alias("is_monetised"))
    j = u.join(quality, "user_id", "left").join(profile, "user_id", "left").join(selfie, "user_id", "left") \
        .join(segs, "user_id", "left").join(monetised, "user_id", "left")
    return j.select("user_id", F.when(~F.col("is_implausible_birth_date"), age).alias("age_years"),
                    F.floor(days_between("created_at", cut)).cast("int").alias("account_age_days"), "tier",
                    "first_os", "latest_os", "first_app_version", "latest_app_version", "highest_selfie_score", "segment",
                    F.coalesce("is_monetised", F.lit(False)).alias("is_monetised"))


def credit_eligibility(users: DataFrame, operations: DataFrame, links: DataFrame, book: RateBook,
                       as_of: dt.datetime, currencies=("NGN", "KES"), max_risk: float = 0.7) -> DataFrame:
    """Clean, verified users in the pilot currencies whose risk share is at most ``max_risk``
    and whose reward share does not round to 25, 33, 50 or 100, with purpose flags and bands."""
    open_flags = _kind(links, "FLAG").filter(F.col("removed_at").isNull()).select(F.col("user_id").alias("_f")).distinct()
    u = users.filter(not_true("is_deleted") & ~F.coalesce("is_internal", F.lit(False))
                     & F.col("tier").isin(*VERIFIED_TIERS) & F.col("primary_currency").isin(*currencies))
    u = u.join(open_flags, u["id"] == open_flags["_f"], "left_anti")
    risks = risk_register(links, users, operations, as_of).groupBy("user_id").agg(
        (F.count_distinct("risk_type") / F.lit(11.0)).alias("risk_share"))
    vol = finance.lifetime_volume(operations, book)
    s = finance.settled_unreversed(operations).groupBy("user_id").agg(
        *[F.max(F.col("product") == p).alias(n) for p, n in
          [("PAYMENT", "uses_payments"), ("CARD_LOAD", "uses_cards"), ("DEPOSIT", "uses_deposits"),
           ("AIRTIME", "uses_airtime")]])
    j = u.select(F.col("id").alias("user_id"), "primary_currency", "created_at").join(risks, "user_id", "left") \
        .join(vol, "user_id").join(s, "user_id", "left")
    j = j.withColumn("risk_share", F.coalesce("risk_share", F.lit(0.0)))
    odd_share = F.round("reward_share").isin(25, 33, 50, 100)
    j = j.filter((F.col("risk_share") <= max_risk) & ~odd_share)
    vol_band = F.when(F.col("total_usd") < 100, "LOW").when(F.col("total_usd") < 1000, "MID").otherwise("HIGH")
    tenure = days_between("created_at", ts_lit(as_of))
    tenure_band = F.when(tenure < 90, "NEW").when(tenure < 365, "ESTABLISHED").otherwise("LOYAL")
    return j.select("user_id", F.col("primary_currency").alias("currency"), "risk_share", "reward_share", "total_usd",
                    vol_band.alias("volume_band"), tenure_band.alias("tenure_band"),
                    *[F.coalesce(c, F.lit(False)).alias(c) for c in ["uses_payments", "uses_cards", "uses_deposits", "uses_airtime"]])


def offer_audiences(users: DataFrame, events: DataFrame, operations: DataFrame, segments: DataFrame,
                    as_of: dt.datetime) -> DataFrame:
    """First-offer, upsell and cross-sell audiences. First offer: verified, or joined
    unverified within 7 days. Upsell: verified within 60 days and redeemed an offer (a
    settled cashback after viewing it). Cross-sell: viewed but did not redeem, and has left
    the non-activated segment."""
    cut = ts_lit(as_of)
    base = users.filter(not_true("is_deleted") & ~F.coalesce("is_internal", F.lit(False))
                        & F.col("primary_currency").isNotNull()).select(F.col("id").alias("user_id"), "tier", "created_at")
    verified = F.col("tier").isin(*VERIFIED_TIERS)

    def recent(days):
        return F.col("created_at") >= cut - F.expr(f"INTERVAL {days} DAYS")

    views = events.filter((F.col("event_type") == "offer_viewed") & F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.min("client_event_time").alias("_viewed"))
    cash = finance.settled_unreversed(operations).filter(F.col("product") == "CASHBACK") \
        .select(F.col("user_id").alias("_cu"), F.col("created_at").alias("_paid"))
    redeemed = views.join(cash, (views["user_id"] == cash["_cu"]) & (cash["_paid"] >= views["_viewed"]), "left_semi") \
        .select("user_id").withColumn("_redeemed", F.lit(True))
    seg = segments.select(F.col("user_id").alias("_su"), "segment")
    j = base.join(views, "user_id", "left").join(redeemed, "user_id", "left").join(seg, F.col("user_id") == F.col("_su"), "left")
    first = j.filter(verified | (~verified & recent(7))).select("user_id", F.lit("FIRST_OFFER").alias("audience"))
    upsell = j.filter(verified & recent(60) & F.coalesce("_redeemed", F.lit(False))).select(
        "user_id", F.lit("UPSELL").alias("audience"))
    cross = j.filter(F.col("_viewed").isNotNull() & F.col("_redeemed").isNull()
                     & (F.coalesce("segment", F.lit("Non-activated User")) != "Non-activated User")).select(
        "user_id", F.lit("CROSS_SELL").alias("audience"))
    return first.unionByName(upsell).unionByName(cross)


def campaign_response(events: DataFrame, operations: DataFrame, days: int = 7) -> DataFrame:
    """Per offer and user: the first view, whether the app was opened during the offer
    window and when a cashback reward was paid in it. Windows meet activity through a
    day-bucketed equi-join."""
    e = events.filter(F.col("user_id").isNotNull())
    offers = e.filter(F.col("event_type") == "offer_viewed").groupBy(
        "user_id", json_str("event_properties", "offer_id").alias("offer_id")).agg(
        F.min("client_event_time").alias("viewed_at"))
    offers = offers.withColumn("_end", F.col("viewed_at") + F.expr(f"INTERVAL {days} DAYS")) \
        .withColumnRenamed("user_id", "_ou")
    opens = e.filter(F.col("event_type") == "app_open").select(F.col("user_id").alias("_eu"), F.col("client_event_time").alias("_et"))
    opened = gather_between(offers, opens, [("_ou", "_eu")], "viewed_at", "_end", "_et", MICROS_PER_DAY) \
        .select("_ou", "offer_id").distinct().withColumn("opened_app", F.lit(True))
    cash = finance.settled_unreversed(operations).filter(F.col("product") == "CASHBACK") \
        .select(F.col("user_id").alias("_cu"), F.col("created_at").alias("_ct"))
    paid = gather_between(offers, cash, [("_ou", "_cu")], "viewed_at", "_end", "_ct", MICROS_PER_DAY) \
        .groupBy("_ou", "offer_id").agg(F.min("_ct").alias("reward_paid_at"))
    j = offers.join(opened, ["_ou", "offer_id"], "left").join(paid, ["_ou", "offer_id"], "left")
    return j.select("offer_id", F.col("_ou").alias("user_id"), "viewed_at",
                    F.coalesce("opened_app", F.lit(False)).alias("opened_app"), "reward_paid_at")


def attribute_acquisition(users: DataFrame, links: DataFrame) -> DataFrame:
    """Acquisition source per user: the earliest referral naming them; else the first time
    their first device was seen (an install that may predate them on a shared device); else
    unknown."""
    ref = _kind(links, "REFERRAL").groupBy(F.col("other_user_id").alias("user_id")).agg(
        F.min(F.struct("created_at", "id", "user_id")).alias("_r"))
    dev = _kind(links, "DEVICE").filter(F.col("user_id").isNotNull())
    first_dev = dev.groupBy("user_id").agg(F.min(F.struct("created_at", "id", "value")).alias("_d"))
    installs = dev.groupBy(F.col("value").alias("_dv")).agg(F.min("created_at").alias("install_at"))
    u = users.select(F.col("id").alias("user_id"))
    j = u.join(ref, "user_id", "left").join(first_dev, "user_id", "left") \
        .join(installs, F.col("_d.value") == F.col("_dv"), "left")
    source = F.when(F.col("_r").isNotNull(), "REFERRAL").when(F.col("_d").isNotNull(), "INSTALL").otherwise("UNKNOWN")
    return j.select("user_id", source.alias("source"), F.col("_r.user_id").alias("referrer_id"),
                    F.col("_d.value").alias("device_id"), F.when(F.col("_r").isNull(), F.col("install_at")).alias("install_at"))


AD_SET = ["ad_partner", "campaign", "ad_set_name"]


def acquisition_costs(records: DataFrame, users: DataFrame, links: DataFrame, operations: DataFrame, book: RateBook) -> DataFrame:
    """Spend, installs and signups per ad set and day. Referrals are a partner ``Referral`` of their own: its spend is the
    bonuses paid, and installs of referred users count for it, not for the ad they came through. An install
    counts once per device, for its earliest record; a signup is an install whose user exists."""
    day = lambda c: F.to_date(c).alias("day")
    spend = records.filter(F.col("kind") == "COST").groupBy(*AD_SET, day("occurred_at")).agg(F.sum("cost_usd").alias("spend"))
    bonus = finance.settled_unreversed(operations).filter(F.col("product") == "REFERRAL_BONUS")
    referral = book.usd(bonus, "amount", "currency", "created_at", "_usd").groupBy(day("created_at")).agg(F.sum("_usd").alias("spend")) \
        .select(F.lit("Referral").alias("ad_partner"), *[F.lit(None).cast("string").alias(c) for c in AD_SET[1:]], "day", "spend")
    first = records.filter((F.col("kind") == "INSTALL") & F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.min(F.struct("occurred_at", "id", "user_id", *AD_SET)).alias("i")).select("i.*")
    known = users.filter(~F.coalesce("is_internal", F.lit(False))).select(F.col("id").alias("_u"))
    referred = links.filter("kind = 'REFERRAL' AND other_user_id IS NOT NULL").select(F.col("other_user_id").alias("_r")).distinct()
    first = first.join(referred, F.col("user_id") == F.col("_r"), "left")
    own = F.col("_r").isNull()
    first = first.withColumns({c: F.when(own, F.col(c)).otherwise(F.lit("Referral") if c == "ad_partner" else F.lit(None)) for c in AD_SET})
    installs = first.join(known, F.col("user_id") == F.col("_u"), "left").groupBy(*AD_SET, day("occurred_at")).agg(
        F.count("*").alias("installs"), F.count_distinct("_u").alias("signups"))
    rows = spend.union(referral).select("*", F.lit(0).alias("installs"), F.lit(0).alias("signups")).unionByName(installs.withColumn("spend", F.lit(0)))
    return rows.groupBy(*AD_SET, "day").agg(F.sum("spend").cast("decimal(18,4)").alias("spend_usd"), F.sum("installs").alias("installs"), F.sum("signups").alias("signups"))


def segment_stats(users: DataFrame) -> DataFrame:
    """Size and first and last profile update of each base segment (currency and tier)."""
    u = users.filter(not_true("is_deleted") & ~F.coalesce("is_internal", F.lit(False)))
    seg = F.concat_ws(":", F.lit("BASE"), F.coalesce("primary_currency", F.lit("NONE")), F.coalesce("tier", F.lit("NONE")))
    return u.groupBy(seg.alias("segment")).agg(F.count("*").alias("size"), F.min("updated_at").alias("first_updated_at"),
                                                F.max("updated_at").alias("last_updated_at"))


def disallowed_card_funding(operations: DataFrame, records: DataFrame | None = None, currencies=("GBP", "USD"), card_provider: str = "card_gw",
                            allowed=("DEBIT",)) -> DataFrame:
    """Settled card deposits in the listed currencies whose funding card type is not an allowed one. The
    latest card check among the risk ``records`` states the type, else the deposit's details;
    deposits without a stated type are not judged."""
    d = live_operations(operations).filter((F.col("product") == "DEPOSIT") & (F.col("status") == "SETTLED")
                                           & F.col("currency").isin(*currencies) & (F.col("provider") == card_provider))
    d = d.withColumn("_checked", F.lit(None).cast("string"))
    if records is not None:
        checks = records.filter(F.col("kind") == "CARD_CHECK").groupBy(F.col("subject").alias("_op")).agg(F.max_by("value", F.struct("created_at", "id")).alias("_checked"))
        d = d.drop("_checked").join(checks, F.col("id") == F.col("_op"), "left")
    kind = F.upper(F.coalesce("_checked", json_str("details", "card_type"), json_str("details", "funding.type")))
    d = d.withColumn("card_type", kind).filter(F.col("card_type").isNotNull() & ~F.col("card_type").isin(*allowed))
    return d.select(F.lit("DISALLOWED_CARD_FUNDING").alias("rule"), "user_id", F.col("created_at").alias("triggered_at"),
                    F.array(F.col("id")).alias("txn_ids"), "currency", "amount", "card_type")


# -- operational feeds ---------------------------------------------------------------------------------------

def status_feeds(operations: DataFrame, transfers: DataFrame, always_on: str = "DEPOSIT") -> DataFrame:
    """Time, status, provider and error of each product feed; hours in which the always-on
    feed has no row get a placeholder row so monitors never read an empty hour."""
    ops = live_operations(operations)
    t = transfers.select(F.col("id").alias("_t"), F.col("status").alias("_ts"))
    j = ops.join(t, ops["transfer_id"] == t["_t"], "left")
    rows = j.select(F.col("product").alias("feed"), F.col("updated_at").alias("event_time"), "status", "provider",
                    F.when(F.col("_ts") == "FAILED", F.lit("TRANSFER_FAILED")).alias("error"))
    bounds = ops.agg(F.min(F.date_trunc("hour", "updated_at")).alias("lo"), F.max(F.date_trunc("hour", "updated_at")).alias("hi"))
    hours = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("event_time"))
    covered = rows.filter(F.col("feed") == always_on).select(F.date_trunc("hour", "event_time").alias("event_time")).distinct()
    pad = hours.join(covered, "event_time", "left_anti").select(
        F.lit(always_on).alias("feed"), "event_time", F.lit("PLACEHOLDER").alias("status"),
        F.lit(None).cast("string").alias("provider"), F.lit("NO_EVENTS").alias("error"))
    return rows.unionByName(pad)


def support_metrics(conversations: DataFrame) -> DataFrame:
    """Per conversation: turns by author, the latest state, and the turns from the user's first one to the first
    agent reply and to the close (an agent's turn that nobody answered). The feed holds no times."""
    c = conversations.filter(F.col("conv_id").isNotNull())
    agent = F.col("role") == "assistant"
    agg = c.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.count(F.when(F.col("role") == "user", 1)).alias("n_user_turns"),
        F.count(F.when(agent, 1)).alias("n_agent_turns"), F.count(F.when(F.col("role") == "system", 1)).alias("n_system_turns"),
        F.min(F.when(agent, F.col("turn"))).alias("_first_agent"), F.min(F.when(F.col("role") == "user", F.col("turn"))).alias("_first_user"),
        F.max(F.struct("turn", "role")).alias("_last"))
    state = F.when(F.col("_last.role") == "assistant", "WAITING_ON_USER").when(F.col("_last.role") == "user", "WAITING_ON_AGENT") \
        .otherwise("OPEN")
    return agg.select("conv_id", "n_turns", "n_user_turns", "n_agent_turns", "n_system_turns", state.alias("latest_state"),
                      (F.col("_first_agent") - F.col("_first_user")).alias("turns_to_first_reply"),
                      F.when(F.col("_last.role") == "assistant", F.col("_last.turn") - F.col("_first_user")).alias("turns_to_close"))


def all_alerts(operations: DataFrame, entries: DataFrame, cards: DataFrame, book: RateBook) -> list[DataFrame]:
    """The outputs of every monitoring rule, for history and case files. Payments are valued and stored once for all rules."""
    pay = stored(monitoring.valued_payments(operations, book).select("id", "user_id", "counterparty_id", "created_at", "usd"), "valued-payments")
    return [monitoring.pass_through_alerts(pay), monitoring.cumulative_send_alerts(pay, dt.date(2024, 6, 30)),
            monitoring.counterparty_fan_alerts(pay), monitoring.weekly_card_load_alerts(operations, book),
            monitoring.card_period_total_alerts(cards), monitoring.card_category_spread_alerts(cards),
            monitoring.merchant_concentration_alerts(cards), monitoring.credit_structuring_alerts(cards),
            monitoring.card_balance_breach_alerts(cards), monitoring.dormant_card_reactivation_alerts(cards),
            monitoring.rapid_movement_alerts(entries, book), monitoring.trade_peer_outlier_alerts(operations, book),
            monitoring.third_party_trade_alerts(operations, book)]

