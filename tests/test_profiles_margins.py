"""Hand-computed and brute-force cases for the margin, holdings, case-file, audience and feed
operators, on small rows built here (every id, name and amount is made up for the tests),
plus a run of every such job over the odd-rows copy of the feeds."""

from __future__ import annotations

import datetime as dt
import inspect
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_cases import T, frame, op, usd_ticks
from walletlake.operators import finance
from walletlake.plans import margins as margin_jobs
from walletlake.plans.common import rate_book, tables
from walletlake.operators import margins, profiles
from walletlake.operators.rates import RateBook
from walletlake.plans import margins as margin_jobs
from walletlake.plans import profiles as profile_jobs


def _jobs():
    out = []
    for mod in (margin_jobs, profile_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                out.append((name, fn))
    return sorted(out)


JOBS = _jobs()


def N(*args) -> dt.datetime:
    """A collected timestamp: Spark returns UTC instants as naive datetimes in a UTC session."""
    return dt.datetime(*args)


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs_on_odd_rows_with_a_stable_schema(spark, data_root, name, job):
    """Nulls, repeated rows and repeated keys must not break a job, and the output schema
    must not depend on the data."""
    odd = job(spark, os.path.join(data_root, "odd"))
    odd.count()
    small = job(spark, os.path.join(data_root, "sf0.001"))
    assert [(f.name, f.dataType) for f in odd.schema] == [(f.name, f.dataType) for f in small.schema]


# -- holdings --------------------------------------------------------------------------------------------

def test_holdings_adds_wallet_stock_and_card(spark):
    ticks = frame(spark, "exchange_rates", [
        {"id": 1, "currency": "USD", "rate": Decimal("1"), "timestamp": T(2024, 1, 1)},
        {"id": 2, "currency": "NGN", "rate": Decimal("0.002"), "timestamp": T(2024, 1, 1)},
        {"id": 3, "currency": "NGN", "rate": Decimal("0.001"), "timestamp": T(2024, 2, 1)},
    ])
    entries = frame(spark, "ledger_entries", [
        {"id": 1, "journal_id": 1, "user_id": "u1", "currency": "NGN", "amount": Decimal("5000"), "timestamp": T(2024, 1, 2)},
        {"id": 2, "journal_id": 2, "user_id": "u1", "currency": "USD", "amount": Decimal("3"), "timestamp": T(2024, 1, 2)},
        {"id": 3, "journal_id": 3, "user_id": "u1", "currency": "USD", "amount": Decimal("99"), "timestamp": T(2024, 1, 2),
         "is_deleted": True},
        {"id": 4, "journal_id": 4, "user_id": "u2", "currency": "USD", "amount": Decimal("-10"), "timestamp": T(2024, 1, 2)},
    ])
    operations = frame(spark, "operations", [
        op(1, "STOCK_TRADE", "u1", T(2024, 1, 5), 20, side="BUY"),
        op(2, "STOCK_TRADE", "u1", T(2024, 1, 6), 8, side="SELL"),
        # A sell larger than the buys: the position is floored at zero.
        op(3, "STOCK_TRADE", "u2", T(2024, 1, 6), 8, side="SELL"),
        # Reversed trades do not count.
        op(4, "STOCK_TRADE", "u1", T(2024, 1, 7), 500, side="BUY", reverse_transfer_id=40),
    ])
    cards = frame(spark, "card_transactions", [
        {"id": "c1", "user_id": "u1", "card_id": "k1", "timestamp": T(2024, 1, 3), "type": "LOAD", "entry_type": "CREDIT",
         "status": "CLEARED", "currency": "USD", "amount": Decimal("50"), "provider_transaction_id": "p1"},
        {"id": "c2", "user_id": "u1", "card_id": "k1", "timestamp": T(2024, 1, 4), "type": "SPEND", "entry_type": "DEBIT",
         "status": "AUTHORIZED", "currency": "USD", "amount": Decimal("20"), "provider_transaction_id": "p2"},
        {"id": "c3", "user_id": "u1", "card_id": "k1", "timestamp": T(2024, 1, 5), "type": "SPEND", "entry_type": "DEBIT",
         "status": "CLEARED", "currency": "USD", "amount": Decimal("20"), "provider_transaction_id": "p2"},
    ])
    out = {r["user_id"]: r for r in profiles.holdings(operations, entries, cards, RateBook(ticks)).collect()}
    # Wallet: 5000 NGN at the latest tick (0.001) plus 3 USD; the deleted posting is ignored.
    assert out["u1"]["wallet_usd"] == Decimal("8.0000")
    assert out["u1"]["stock_equity_usd"] == Decimal("12.0000")
    # The spend's authorisation and clearing share an issuer id and count once.
    assert out["u1"]["card_usd"] == Decimal("30.0000")
    assert out["u1"]["total_usd"] == Decimal("50.0000")
    assert "u2" not in out


# -- payment methods and funding -------------------------------------------------------------------------

def test_payment_methods_nest_by_kind_with_a_fingerprint(spark):
    links = frame(spark, "identity_links", [
        {"id": 1, "kind": "INSTRUMENT", "user_id": "u1", "value": "card-000011112222", "detail": "CARD"},
        {"id": 2, "kind": "INSTRUMENT", "user_id": "u1", "value": "bank-99998888", "detail": "BANK"},
        {"id": 3, "kind": "INSTRUMENT", "user_id": "u1", "value": "card-000011112222", "detail": "CARD"},
        {"id": 4, "kind": "INSTRUMENT", "user_id": "u2", "value": "card-555", "detail": None},
        {"id": 5, "kind": "DEVICE", "user_id": "u1", "value": "d1"},
        {"id": 6, "kind": "INSTRUMENT", "user_id": None, "value": "card-777", "detail": "CARD"},
    ])
    out = {r["user_id"]: r for r in profiles.payment_methods(links).collect()}
    assert set(out) == {"u1", "u2"}
    assert out["u1"]["n_instruments"] == 2
    assert out["u1"]["fingerprint"] == "BANK ****8888, CARD ****2222"
    assert [m["kind"] for m in out["u1"]["methods"]] == ["BANK", "CARD"]
    assert out["u2"]["fingerprint"] == "UNKNOWN ****-555"


def test_resolve_funding_prefers_the_webhook_then_the_reference(spark):
    operations = frame(spark, "operations", [
        op(1, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="card_gw", provider_reference="R1"),
        op(2, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="bank_xfer", provider_reference="R2"),
        op(3, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="mm_beta", provider_reference="R3"),
        op(4, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="other_psp"),
        op(5, "WITHDRAWAL", "u1", T(2024, 1, 1), 10, provider_reference="R5"),
    ])
    external = frame(spark, "external_records", [
        {"external_id": "x1", "type": "COLLECTION", "status": "ok", "data": '{"reference": "R1"}'},
        {"external_id": "x2", "type": "COLLECTION", "status": "ok", "data": '{"meta": {"tx_ref": "op1"}}'},
        {"external_id": "x3", "type": "COLLECTION", "status": "late", "data": '{"reference": "R2"}'},
        {"external_id": "x3", "type": "COLLECTION", "status": "late", "data": '{"reference": "R2"}'},
        {"external_id": "x4", "type": "COLLECTION", "status": "ok", "data": '{"transfer": {"id": 3}}'},
        {"external_id": "x5", "type": "PAYOUT", "status": "ok", "data": '{"reference": "R5"}'},
    ])
    out = {r["operation_id"]: r for r in profiles.resolve_funding(operations, external).collect()}
    assert set(out) == {"op1", "op2", "op3", "op4"}
    assert (out["op1"]["external_id"], out["op1"]["match_key"], out["op1"]["channel"]) == ("x2", "OPID", "CARD")
    assert (out["op2"]["external_id"], out["op2"]["external_status"], out["op2"]["channel"]) == ("x3", "late", "BANK")
    assert (out["op3"]["external_id"], out["op3"]["match_key"], out["op3"]["channel"]) == ("x4", "TID", "MOBILE")
    assert out["op4"]["external_id"] is None and out["op4"]["channel"] == "OTHER"


# -- alert history and case files -------------------------------------------------------------------------

def test_alert_history_keeps_the_latest_alert_with_a_count(spark):
    schema = "rule string, user_id string, triggered_at timestamp, txn_ids array<string>, extra int"
    a = spark.createDataFrame([("R1", "u1", T(2024, 1, 1), ["1"], 0), ("R1", "u1", T(2024, 1, 3), ["2", "3"], 0),
                               ("R1", "u2", T(2024, 1, 2), ["4"], 0)], schema)
    b = spark.createDataFrame([("R2", "u1", T(2024, 1, 1), ["9"], 1)], schema)
    out = {(r["rule"], r["user_id"]): r for r in profiles.alert_history_latest([a, b]).collect()}
    assert out[("R1", "u1")]["triggered_at"] == N(2024, 1, 3) and out[("R1", "u1")]["n_alerts"] == 2
    assert out[("R1", "u1")]["txn_ids"] == ["2", "3"]
    assert out[("R1", "u2")]["n_alerts"] == 1 and out[("R2", "u1")]["txn_ids"] == ["9"]


def test_subject_profile_never_multiplies_rows(spark):
    alerted = spark.createDataFrame([("R1", "u1"), ("R2", "u1"), ("R1", "u9")], "rule string, user_id string")
    users = frame(spark, "users", [{"id": "u1", "first_name": "Ada", "tier": "TIER_1"}])
    links = frame(spark, "identity_links", [
        {"id": 1, "kind": "DEVICE", "user_id": "u1", "value": "d1"},
        {"id": 2, "kind": "DEVICE", "user_id": "u1", "value": "d2"},
        {"id": 3, "kind": "IP", "user_id": "u1", "value": "10.0.0.1"},
        {"id": 4, "kind": "KYC_DOCUMENT", "user_id": "u1", "value": "A1", "detail": "PASSPORT|", "status": "ACCEPTED"},
        {"id": 5, "kind": "KYC_DOCUMENT", "user_id": "u1", "value": "A2", "detail": "ID|BLUR", "status": "REJECTED"},
        {"id": 6, "kind": "PHONE", "user_id": "u1", "value": "+100"},
    ])
    risks = spark.createDataFrame([("u1", "DENYLIST", "DEVICE"), ("u1", "SHARED_DEVICE", "2")],
                                  "user_id string, risk_type string, reason string")
    out = {r["user_id"]: r for r in profiles.subject_profile(alerted, users, links, risks).collect()}
    assert set(out) == {"u1", "u9"}
    u1 = out["u1"]
    assert u1["alert_rules"] == ["R1", "R2"] and u1["devices"] == ["d1", "d2"] and len(u1["documents"]) == 2
    assert u1["risk_types"] == ["DENYLIST", "SHARED_DEVICE"] and u1["first_name"] == "Ada"
    assert out["u9"]["first_name"] is None and out["u9"]["devices"] is None


# -- audiences, acquisition and feeds -----------------------------------------------------------------------

def test_campaign_response_matches_a_brute_force_window(spark):
    events = frame(spark, "app_events", [
        {"user_id": "u1", "client_event_time": T(2024, 1, 1, 12), "event_type": "offer_viewed",
         "event_properties": '{"offer_id": "o1"}'},
        {"user_id": "u1", "client_event_time": T(2024, 1, 3, 12), "event_type": "offer_viewed",
         "event_properties": '{"offer_id": "o1"}'},
        {"user_id": "u1", "client_event_time": T(2024, 1, 8, 11), "event_type": "app_open"},
        {"user_id": "u2", "client_event_time": T(2024, 1, 1), "event_type": "offer_viewed",
         "event_properties": '{"offer_id": "o1"}'},
        {"user_id": "u2", "client_event_time": T(2024, 1, 8, 0, 0, 1), "event_type": "app_open"},
        {"user_id": "u2", "client_event_time": T(2023, 12, 31), "event_type": "app_open"},
        {"user_id": None, "client_event_time": T(2024, 1, 2), "event_type": "app_open"},
    ])
    operations = frame(spark, "operations", [
        op(1, "CASHBACK", "u1", T(2024, 1, 5), 1), op(2, "CASHBACK", "u1", T(2024, 1, 2), 1),
        op(3, "CASHBACK", "u2", T(2024, 1, 9), 1),
    ])
    got = {(r["offer_id"], r["user_id"]): (r["viewed_at"], r["opened_app"], r["reward_paid_at"])
           for r in profiles.campaign_response(events, operations).collect()}
    # Brute force: first view per (offer, user), then scan every open and cashback.
    ev = events.collect()
    cash = [(r["user_id"], r["created_at"]) for r in operations.collect()]
    want = {}
    for e in ev:
        if e["event_type"] == "offer_viewed":
            key = ("o1", e["user_id"])
            want[key] = min(want.get(key, e["client_event_time"]), e["client_event_time"])
    expected = {}
    for (offer, user), seen in want.items():
        end = seen + dt.timedelta(days=7)
        opened = any(e["user_id"] == user and e["event_type"] == "app_open" and seen <= e["client_event_time"] <= end
                     for e in ev)
        paid = [t for u, t in cash if u == user and seen <= t <= end]
        expected[(offer, user)] = (seen, opened, min(paid) if paid else None)
    assert got == expected
    assert got[("o1", "u1")] == (N(2024, 1, 1, 12), True, N(2024, 1, 2))
    assert got[("o1", "u2")][1] is False


def test_attribute_acquisition_orders_sources(spark):
    users = frame(spark, "users", [{"id": u} for u in ("u1", "u2", "u3", "u4")])
    links = frame(spark, "identity_links", [
        {"id": 1, "kind": "REFERRAL", "user_id": "r1", "other_user_id": "u1", "created_at": T(2024, 1, 2)},
        {"id": 2, "kind": "REFERRAL", "user_id": "r2", "other_user_id": "u1", "created_at": T(2024, 1, 1)},
        {"id": 3, "kind": "DEVICE", "user_id": "u2", "value": "d9", "created_at": T(2024, 2, 1)},
        {"id": 4, "kind": "DEVICE", "user_id": "u2", "value": "d8", "created_at": T(2024, 3, 1)},
        # Another user on the same device earlier: the install predates u2.
        {"id": 5, "kind": "DEVICE", "user_id": "u3", "value": "d9", "created_at": T(2024, 1, 15)},
    ])
    out = {r["user_id"]: r for r in profiles.attribute_acquisition(users, links).collect()}
    assert (out["u1"]["source"], out["u1"]["referrer_id"], out["u1"]["install_at"]) == ("REFERRAL", "r2", None)
    assert (out["u2"]["source"], out["u2"]["device_id"], out["u2"]["install_at"]) == ("INSTALL", "d9", N(2024, 1, 15))
    assert out["u4"]["source"] == "UNKNOWN"


def test_segment_stats_counts_live_external_users(spark):
    users = frame(spark, "users", [
        {"id": "u1", "primary_currency": "NGN", "tier": "TIER_1", "updated_at": T(2024, 1, 1)},
        {"id": "u2", "primary_currency": "NGN", "tier": "TIER_1", "updated_at": T(2024, 3, 1)},
        {"id": "u3", "primary_currency": None, "tier": None, "updated_at": T(2024, 2, 1)},
        {"id": "u4", "primary_currency": "NGN", "tier": "TIER_1", "updated_at": T(2024, 5, 1), "is_deleted": True},
        {"id": "hse_1", "primary_currency": "NGN", "tier": "TIER_1", "updated_at": T(2024, 5, 1), "is_internal": True},
    ])
    out = {r["segment"]: r for r in profiles.segment_stats(users).collect()}
    assert out["BASE:NGN:TIER_1"]["size"] == 2
    assert out["BASE:NGN:TIER_1"]["last_updated_at"] == N(2024, 3, 1)
    assert out["BASE:NONE:NONE"]["size"] == 1


def test_disallowed_card_funding_judges_only_stated_card_types(spark):
    operations = frame(spark, "operations", [
        op(1, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="card_gw", details='{"card_type": "credit"}'),
        op(2, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="card_gw", details='{"card_type": "DEBIT"}'),
        op(3, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="card_gw", details='{"funding": {"type": "prepaid"}}'),
        op(4, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="card_gw", details=None),
        op(5, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="card_gw", currency="NGN", details='{"card_type": "credit"}'),
        op(6, "DEPOSIT", "u1", T(2024, 1, 1), 10, provider="card_gw", status="FAILED", details='{"card_type": "credit"}'),
    ])
    out = {r["txn_ids"][0]: r["card_type"] for r in profiles.disallowed_card_funding(operations).collect()}
    assert out == {"op1": "CREDIT", "op3": "PREPAID"}


def test_status_feeds_pads_empty_hours_of_the_always_on_feed(spark):
    operations = frame(spark, "operations", [
        op(1, "DEPOSIT", "u1", T(2024, 1, 1, 10, 5), 10, provider="card_gw"),
        op(2, "PAYMENT", "u1", T(2024, 1, 1, 11, 30), 10),
        op(3, "DEPOSIT", "u1", T(2024, 1, 1, 13, 59), 10, provider="card_gw"),
    ])
    transfers = frame(spark, "transfers", [{"id": 2, "status": "FAILED"}])
    rows = profiles.status_feeds(operations, transfers).collect()
    pads = sorted(r["event_time"] for r in rows if r["status"] == "PLACEHOLDER")
    assert pads == [N(2024, 1, 1, 11), N(2024, 1, 1, 12)]
    assert [r["error"] for r in rows if r["feed"] == "PAYMENT"] == ["TRANSFER_FAILED"]


def test_support_metrics_per_conversation(spark):
    # Made-up support chats: turn positions only matter, texts are placeholders.
    conv = frame(spark, "conversations", [
        {"conv_id": 1, "turn": 0, "role": "system", "text": "x"}, {"conv_id": 1, "turn": 1, "role": "user", "text": "x"},
        {"conv_id": 1, "turn": 2, "role": "user", "text": "x"}, {"conv_id": 1, "turn": 3, "role": "assistant", "text": "x"},
        {"conv_id": 2, "turn": 0, "role": "user", "text": "x"},
    ])
    out = {r["conv_id"]: r for r in profiles.support_metrics(conv).collect()}
    assert (out[1]["n_turns"], out[1]["n_user_turns"], out[1]["n_agent_turns"]) == (4, 2, 1)
    assert out[1]["latest_state"] == "WAITING_ON_USER" and out[1]["turns_to_first_reply"] == 2
    assert out[1]["turns_to_close"] == 2
    assert out[2]["latest_state"] == "WAITING_ON_AGENT" and out[2]["turns_to_first_reply"] is None


# -- margins ------------------------------------------------------------------------------------------------

REV_SCHEMA = ("revenue_id string, stream string, source_id string, operation_id string, product string, monetised_user_id string, "
              "currency string, gross decimal(18,4), discount decimal(18,4), net decimal(18,4), "
              "gross_usd decimal(18,4), discount_usd decimal(18,4), net_usd decimal(18,4), revenue_at timestamp")


def _rev(spark, rows):
    full = [(None, stream, src, src, None, None, "USD", None, None, None, None, None, Decimal(str(v)), T(2024, 1, 1))
            for stream, src, v in rows]
    return spark.createDataFrame(full, REV_SCHEMA)


def test_contribution_and_product_margin(spark):
    revenue = _rev(spark, [("FX_FEE", "a", 2), ("AIRTIME", "a", 5), ("FLAT_FEE", "a", 1), ("DATA", "b", 3)])
    costs = spark.createDataFrame([("a", "NETWORK_COST", Decimal("4")), ("a", "PROVIDER_FEE", Decimal("0.5")),
                                   ("c", "CARD_ISSUER_FEE", Decimal("0.1"))],
                                  "source_id string, cost_type string, cost_usd decimal(18,4)")
    volume = spark.createDataFrame([("a", Decimal("100"))], "operation_id string, total_volume_usd decimal(18,4)")
    cm = {r["source_id"]: r for r in margins.contribution_margin(revenue, costs, volume).collect()}
    assert cm["a"]["fx_cm_usd"] == Decimal("2") and cm["a"]["product_revenue_usd"] == Decimal("6")
    assert cm["a"]["total_cm_usd"] == Decimal("3.5") and cm["a"]["volume_usd"] == Decimal("100")
    assert cm["c"]["total_cm_usd"] == Decimal("-0.1")
    pm = {(r["operation_id"], r["stream"]): r for r in margins.product_margin(revenue, costs).collect()}
    # Only network and crypto costs are product costs; FX revenue is not a product stream.
    assert set(pm) == {("a", "AIRTIME"), ("a", "FLAT_FEE"), ("b", "DATA")}
    assert pm[("a", "AIRTIME")]["margin_usd"] == Decimal("1") and pm[("b", "DATA")]["cost_usd"] == Decimal("0")


def test_margin_rows_are_operations_or_card_rows(spark, sf_dir):
    """On real feeds every margin belongs to an operation or card transaction, and nothing is lost on the way."""
    t, book = tables(spark, sf_dir), rate_book(tables(spark, sf_dir))
    lines = margin_jobs.revenue_lines(spark, sf_dir).cache()
    assert lines.select("stream").distinct().count() >= 8 and lines.filter("stream = 'CARD_PROCESSING_FEES'").count() > 0
    assert lines.filter("operation_id IS NULL").count() == 0 and lines.select("revenue_id").distinct().count() == lines.count()
    costs = margins.cost_lines(t.operations, t.card_transactions, book, finance.tariff_table(spark), margins.commission_table(spark), t.transfers)
    margin = margin_jobs.contribution_margin(spark, sf_dir).cache()
    known = t.operations.select("id").union(t.card_transactions.select("id"))
    assert margin.join(known, margin["source_id"] == known["id"], "left_anti").count() == 0
    total = lambda df, c: df.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0]
    assert abs(total(margin, "total_cm_usd") - (total(lines, "net_usd") - total(costs, "cost_usd"))) < Decimal("0.01")
    products = margin_jobs.product_margin(spark, sf_dir)
    assert products.join(known, products["operation_id"] == known["id"], "left_anti").count() == 0


def test_withdrawal_limit_users_uses_the_months_last_30_days(spark):
    rows = [op(i, "WITHDRAWAL", "u1", T(2024, 2, 1 + i % 20, 10), 1) for i in range(1, 26)]
    rows += [op(100, "WITHDRAWAL", "u2", T(2024, 3, 5), 20000), op(101, "WITHDRAWAL", "u3", T(2024, 3, 5), 20000)]
    rows += [op(200, "PAYMENT", "u1", T(2024, 1, 31), 1), op(201, "PAYMENT", "u1", T(2024, 1, 29), 1),
             op(202, "PAYMENT", "u2", T(2024, 3, 2), 1), op(203, "PAYMENT", "u3", T(2024, 3, 1), 1)]
    operations = frame(spark, "operations", rows)
    # Margins per operation: u1's January 31 loss lies in February's 30-day window (Jan 31 -
    # Feb 29 in 2024), its January 29 gain does not; u3's March 1 loss is outside March's window.
    margin = spark.createDataFrame([("op200", Decimal("-5")), ("op201", Decimal("100")), ("op202", Decimal("-1")),
                                    ("op203", Decimal("-7")), ("op1", Decimal("2"))],
                                   "source_id string, total_cm_usd decimal(18,4)")
    out = {(r["user_id"], r["month"]): r for r in
           margins.withdrawal_limit_users(operations, margin, RateBook(usd_ticks(spark))).collect()}
    assert set(out) == {("u1", dt.date(2024, 2, 1)), ("u2", dt.date(2024, 3, 1))}
    assert out[("u1", dt.date(2024, 2, 1))]["n_withdrawals"] == 25
    assert out[("u1", dt.date(2024, 2, 1))]["margin_30d_usd"] == Decimal("-3")
    assert out[("u2", dt.date(2024, 3, 1))]["margin_30d_usd"] == Decimal("-1")


def test_quote_waterfall_splits_fees_by_side(spark):
    fee = lambda role, kind, amt: {"user_role": role, "fee_type": kind, "currency": "USD", "origin_amount": None,
                                   "flat_fee_amount": None, "debited_amount": Decimal(amt)}
    transfers = frame(spark, "transfers", [
        {"id": 1, "origin_currency": "USD", "destination_currency": "USD", "created_at": T(2024, 1, 2),
         "quote": {"quote_id": 7, "origin_amount_before_fees": Decimal("100"), "destination_amount_before_fees": Decimal("100"),
                   "valid_until": None, "fees": [fee("SENDER", "FLAT", "1"), fee("SENDER", "FX", "2"),
                                                 fee("RECIPIENT", "FLAT", "0.5")]}},
        {"id": 2, "origin_currency": "USD", "destination_currency": "USD", "created_at": T(2024, 1, 2), "quote": None},
    ])
    daily = frame(spark, "daily_rates", [])
    out = margins.quote_waterfall(transfers, daily, RateBook(usd_ticks(spark))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["amount_debited"], r["sender_flat_fee"], r["sender_fx_fee"]) == (Decimal("103"), Decimal("1"), Decimal("2"))
    assert (r["recipient_fees"], r["amount_credited"]) == (Decimal("0.5"), Decimal("99.5"))
    assert r["gain_official_usd"] == pytest.approx(3.5) and r["gain_market_usd"] == pytest.approx(3.5)


def test_settlement_rates_carry_over_missing_market_days(spark):
    ticks = frame(spark, "exchange_rates", [
        {"id": 1, "currency": "USD", "rate": Decimal("1"), "timestamp": T(2023, 12, 1)},
        {"id": 2, "currency": "NGN", "rate": Decimal("0.001"), "timestamp": T(2023, 12, 1)},
        {"id": 3, "currency": "KES", "rate": Decimal("0.01"), "timestamp": T(2023, 12, 1)},
    ])
    daily = frame(spark, "daily_rates", [
        {"rate_date": dt.date(2024, 1, 1), "currency": "NGN", "rate": Decimal("1500"), "rate_type": "market",
         "published_at": T(2024, 1, 1, 9)},
        # A later-published correction of the same day wins.
        {"rate_date": dt.date(2024, 1, 1), "currency": "NGN", "rate": Decimal("1400"), "rate_type": "market",
         "published_at": T(2024, 1, 1, 18)},
        {"rate_date": dt.date(2024, 1, 3), "currency": "NGN", "rate": Decimal("1600"), "rate_type": "market",
         "published_at": T(2024, 1, 3, 9)},
    ])
    transfers = frame(spark, "transfers", [
        {"id": 1, "origin_currency": "USD", "destination_currency": "NGN", "origin_amount": Decimal("10"),
         "destination_amount": Decimal("14000"), "created_at": T(2024, 1, 1, 12)},
        {"id": 2, "origin_currency": "USD", "destination_currency": "NGN", "origin_amount": Decimal("10"),
         "destination_amount": Decimal("14000"), "created_at": T(2024, 1, 2, 12)},
        {"id": 3, "origin_currency": "USD", "destination_currency": "NGN", "origin_amount": Decimal("10"),
         "destination_amount": Decimal("16000"), "created_at": T(2024, 1, 3, 12)},
        {"id": 4, "origin_currency": "USD", "destination_currency": "KES", "origin_amount": Decimal("10"),
         "destination_amount": Decimal("1000"), "created_at": T(2024, 1, 2, 12)},
    ])
    book = RateBook(ticks)
    rates = {(r["destination_currency"], r["day"]): (r["settlement_rate"], r["settlement_rate_date"])
             for r in margins.settlement_rates(transfers, daily, book).collect()}
    assert rates[("NGN", dt.date(2024, 1, 1))] == (1400.0, dt.date(2024, 1, 1))
    assert rates[("NGN", dt.date(2024, 1, 2))] == (1400.0, dt.date(2024, 1, 1))
    assert rates[("NGN", dt.date(2024, 1, 3))] == (1600.0, dt.date(2024, 1, 3))
    # KES has no market series: the inverse official rate.
    assert rates[("KES", dt.date(2024, 1, 2))][0] == pytest.approx(100.0)

    lines = margins._line(transfers.filter(F.col("id") == 2), "FX_FEE", F.col("id"), F.lit("op2"), F.lit("TRANSFER"), F.lit("u1"),
                          F.lit("USD"), F.lit(1), F.lit(0), F.col("created_at"))
    operations = frame(spark, "operations", [])
    out = margins.revenue_details(lines, operations, transfers, daily, book).collect()
    assert len(out) == 1 and out[0]["transfer_id"] == 2 and out[0]["currency_pair"] == "USD-NGN"
    assert out[0]["settlement_rate"] == 1400.0
    # The NGN side has no market rate on Jan 2, so its parallel value and the gain are unknown.
    assert out[0]["destination_parallel_usd"] is None and out[0]["parallel_gain_usd"] is None


def test_investigation_views_rank_open_flags_and_keep_one_row_per_payment(spark):
    ranks = spark.createDataFrame([("p1", "u1", Decimal("5"), 0.0, 2), ("p2", "u1", Decimal("9"), 1.0, 2),
                                   ("p3", "u2", Decimal("1"), 0.0, 1)],
                                  "operation_id string, user_id string, amount_usd decimal(18,4), pct double, pair_count bigint")
    links = frame(spark, "identity_links", [
        {"id": 1, "kind": "PHONE", "user_id": "u1", "value": "+1", "created_at": T(2024, 1, 1)},
        {"id": 2, "kind": "PHONE", "user_id": "u1", "value": "+2", "created_at": T(2024, 2, 1)},
        {"id": 3, "kind": "KYC_DOCUMENT", "user_id": "u1", "value": "D1", "detail": "PASSPORT|", "status": "ACCEPTED",
         "created_at": T(2024, 1, 5)},
        {"id": 4, "kind": "FLAG", "user_id": "u1", "value": "AML_REVIEW", "created_at": T(2024, 1, 1)},
        {"id": 5, "kind": "FLAG", "user_id": "u1", "value": "CHARGEBACK", "created_at": T(2024, 3, 1)},
        # Removed before the cut-off: no longer open.
        {"id": 6, "kind": "FLAG", "user_id": "u1", "value": "BLOCKED", "created_at": T(2024, 2, 1),
         "removed_at": T(2024, 2, 2)},
    ])
    out = {r["operation_id"]: r for r in profiles.investigation_views(ranks, links, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)).collect()}
    assert set(out) == {"p1", "p2", "p3"}
    p1 = out["p1"]
    assert (p1["latest_phone"], p1["document_number"], p1["document_type"]) == ("+2", "D1", "PASSPORT")
    assert [(f["rank"], f["flag"]) for f in p1["open_flags"]] == [(1, "CHARGEBACK"), (2, "AML_REVIEW")]
    assert p1["n_open_flags"] == 2 and out["p3"]["open_flags"] == [] and out["p3"]["n_open_flags"] == 0
