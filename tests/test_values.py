"""Hand-computed values of margin, profile and audience operators. All users, transfers and events are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from walletlake.operators import growth, identity, margins, profiles
from walletlake.operators.rates import RateBook
from tests.test_cases import T, frame, op

AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def book(spark):
    tick = lambda i, currency, rate: {"id": i, "currency": currency, "rate": Decimal(rate), "timestamp": T(2023, 12, 1)}
    return RateBook(frame(spark, "exchange_rates", [tick(1, "USD", "1"), tick(2, "NGN", "0.001"), tick(3, "BTC", "50000")]))


def market(spark):
    """1,250 NGN to the dollar on 1 May, where the official rate is 1,000."""
    return frame(spark, "daily_rates", [{"rate_date": dt.date(2024, 5, 1), "currency": "NGN", "rate": Decimal("1250"), "published_at": T(2024, 5, 1)}])


def test_fx_margin_against_the_settlement_rate(spark, book):
    transfers = frame(spark, "transfers", [{"id": 1, "status": "SETTLED", "origin_currency": "USD", "origin_amount": Decimal(100), "destination_currency": "NGN",
                                            "destination_amount": Decimal(120000), "exchange_rate": Decimal(1200), "exchange_rate_fee_percentage": Decimal(5), "created_at": T(2024, 5, 1, 9)}])
    row = margins.fx_margin(transfers, frame(spark, "operations", [op(1, "PAYMENT", "a", T(2024, 5, 1), 100)]), market(spark), book).first()
    # 1200 instead of 1250 NGN a dollar leaves 4 percent of 100 USD; the fee of 5 percent covers it and 1 USD more.
    assert (row["customer_rate"], row["settlement_rate"]) == (1200, 1250)
    assert [round(row[c], 9) for c in ("fx_margin_usd", "fx_revenue_usd", "operating_expense_usd")] == [4, 5, 1]


def test_crypto_economics_of_a_buy_and_a_sale(spark, book):
    buy = {"id": 1, "origin_currency": "NGN", "origin_amount": Decimal(600000), "destination_currency": "BTC", "destination_amount": Decimal("0.01")}
    sell = {"id": 2, "origin_currency": "BTC", "origin_amount": Decimal("0.01"), "destination_currency": "USD", "destination_amount": Decimal(450)}
    transfers = frame(spark, "transfers", [t | {"created_at": T(2024, 5, 1)} for t in (buy, sell)])
    operations = frame(spark, "operations", [op(1, "CRYPTO_TRADE", "a", T(2024, 5, 1), 1, side="BUY"), op(2, "CRYPTO_TRADE", "a", T(2024, 5, 1), 1, side="SELL")])
    assets = frame(spark, "assets", [{"id": "BTC", "type": "CRYPTO"}, {"id": "USD", "type": "FIAT"}])
    rows = {r["operation_id"]: r for r in margins.crypto_economics(operations, transfers, market(spark), book, assets).collect()}
    values = lambda i: [round(rows[i][c], 6) for c in ("customer_unit_price_usd", "fair_unit_price_usd", "spread_gain_usd", "parallel_gap_usd")]
    assert values("op1") == [60000, 50000, 100, 120]  # 600,000 NGN are 600 USD officially and 480 on the market
    assert values("op2") == [45000, 50000, 50, 0]


def link(i, kind, user, value=None, **more):
    return {"id": i, "kind": kind, "user_id": user, "value": value, "created_at": T(2024, 1, 1)} | more


def test_transfer_context_names_both_sides(spark):
    links = frame(spark, "identity_links", [link(1, "DEVICE", "a", "d2"), link(2, "DEVICE", "a", "d1"), link(3, "IP", "b", "9.9.9.9")])
    events = frame(spark, "app_events", [{"user_id": "a", "ip_address": "1.1.1.1"}, {"user_id": "a", "ip_address": "1.1.1.1"}, {"user_id": None, "ip_address": "2.2.2.2"}])
    operations = frame(spark, "operations", [op(1, "PAYMENT", "a", T(2024, 5, 1), 1, counterparty_id="b"), op(2, "DEPOSIT", "c", T(2024, 5, 1), 1)])
    rows = {r["operation_id"]: tuple(r)[3:] for r in profiles.transfer_context(operations, links, events).collect()}
    assert rows == {"op1": ("a", "b", ["d1", "d2"], ["1.1.1.1"], None, ["9.9.9.9"]), "op2": ("c", None, None, None, None, None)}


def test_transaction_details_on_and_off_the_ledger(spark):
    transfers = frame(spark, "transfers", [{"id": i, "journal_id": i, "status": "SETTLED", "origin_currency": "USD", "origin_amount": Decimal(5), "created_at": T(2024, 5, 1)} for i in (1, 2, 3)])
    operations = frame(spark, "operations", [op(1, "DEPOSIT", "a", T(2024, 5, 1), 5, provider="bank", provider_reference="ref1", reverse_transfer_id=2)])
    entries = frame(spark, "ledger_entries", [{"id": 1, "journal_id": 1, "user_id": "a", "currency": "USD", "amount": Decimal(5), "timestamp": T(2024, 5, 1)},
                                              {"id": 2, "journal_id": 3, "user_id": "hse_float", "currency": "USD", "amount": Decimal(5), "timestamp": T(2024, 5, 1)}])
    external = frame(spark, "external_records", [{"external_id": "x1", "type": "COLLECTION", "data": json.dumps({"reference": "ref1"}), "created_at": T(2024, 5, 1)}])
    rows = {r["transfer_id"]: r for r in profiles.transaction_details(operations, transfers, entries, external).collect()}
    assert [rows[i]["is_on_ledger"] for i in (1, 2, 3)] == [True, False, False]
    assert [rows[i]["description"] for i in (1, 2, 3)] == ["DEPOSIT 5.0000 USD settled", "DEPOSIT reversal 5.0000 USD settled", "TRANSFER 5.0000 USD settled"]
    assert (rows[1]["provider"], rows[1]["provider_id"], json.loads(rows[1]["external_envelope"])) == ("bank", "ref1", {"reference": "ref1"})
    assert json.loads(rows[2]["internal_envelope"])["is_reversal"] is True and rows[3]["operation_id"] is None


def test_transaction_views_add_parties_and_chargebacks(spark):
    ledger = spark.createDataFrame([("op1", "a", "b"), ("op2", "b", None)], "hlo_id string, main_party_user_id string, counter_party_user_id string")
    users = frame(spark, "users", [{"id": "a", "first_name": " Ada ", "last_name": "Obi", "primary_currency": "NGN"}, {"id": "b", "first_name": "Ben", "primary_currency": "KES"}])
    links = frame(spark, "identity_links", [link(1, "INSTRUMENT", "a", "v1", detail="CARD"), link(2, "INSTRUMENT", "a", "v2", detail="BANK"), link(3, "INSTRUMENT", "a", "v3", detail="BANK")])
    external = frame(spark, "external_records", [{"external_id": "x", "type": "CHARGEBACK", "data": json.dumps({"flw_ref": "r2"})}])
    operations = frame(spark, "operations", [op(1, "DEPOSIT", "a", T(2024, 5, 1), 5, provider_reference="r1"), op(2, "DEPOSIT", "b", T(2024, 5, 1), 5, provider_reference="r2")])
    rows = {r["hlo_id"]: r for r in profiles.transaction_views(ledger, users, links, external, operations).collect()}
    assert tuple(rows["op1"])[3:] == ("Ada Obi", "NGN", "Ben", "KES", ["BANK", "CARD"], False)
    assert rows["op2"]["has_chargeback"] and rows["op2"]["counter_party_name"] is None


def person(i, **more):
    return {"id": i, "first_name": "Amara", "last_name": "Okoro", "tag": f"tag{i}", "primary_currency": "NGN", "tier": "TIER_2", "birth_date": dt.date(1990, 7, 2),
            "created_at": T(2024, 1, 1), "updated_at": T(2024, 1, 1), "is_internal": False} | more


def test_risk_register_names_each_signal(spark):
    links = frame(spark, "identity_links", [
        link(1, "FLAG", "a", "FRAUD"), link(2, "DEVICE", "a", "d"), link(3, "DEVICE", "b", "d"), link(4, "DENYLIST", None, "d", status="DEVICE"),
        link(5, "SELFIE_MATCH", "b", other_user_id="a", score=0.95)])
    users = frame(spark, "users", [person("a", tag="zebra"), person("b", tag="quick"), person("c", is_deleted=True, tag=None)])
    used = frame(spark, "operations", [op(i, "DEPOSIT", u, T(2024, 6, 1), 1) for i, u in enumerate("ab")])
    got = {tuple(r) for r in profiles.risk_register(links, users, used, AS_OF).collect()}
    assert got == {("a", "ACCOUNT_FLAG", "FRAUD"), ("a", "INVALID_USER", "FLAGGED"), ("a", "SHARED_DEVICE", "1"), ("b", "SHARED_DEVICE", "1"), ("a", "DENYLIST", "DEVICE"),
                   ("b", "DENYLIST", "DEVICE"), ("b", "SELFIE_MATCH", "a"), ("c", "DELETED_USER", "deleted")}


def test_demographic_features_of_one_user(spark, book):
    users = frame(spark, "users", [person("a"), person("b", birth_date=dt.date(1900, 1, 1), created_at=T(2024, 6, 30, 12)), person("hse_x", is_internal=True)])
    events = frame(spark, "app_events", [{"user_id": "a", "client_event_time": T(2024, m, 1), "os_name": o, "app_version": v} for m, o, v in ((1, "ios", "1.0"), (5, "android", "2.0"))])
    links = frame(spark, "identity_links", [link(1, "SELFIE_MATCH", "a", score=0.5), link(2, "SELFIE_MATCH", "a", score=0.7)])
    transfers = frame(spark, "transfers", [{"id": 1, "flat_fee_amount": Decimal(1)}, {"id": 2, "exchange_rate_fee_percentage": Decimal(0)}])
    operations = frame(spark, "operations", [op(1, "PAYMENT", "a", T(2024, 5, 1), 5), op(2, "PAYMENT", "b", T(2024, 6, 30), 5)])
    rows = {r["user_id"]: r for r in profiles.demographic_features(users, events, links, operations, book, transfers, AS_OF).collect()}
    a, b = rows["a"], rows["b"]
    assert len(rows) == 2 and (a["age_years"], a["account_age_days"], a["highest_selfie_score"], a["is_monetised"]) == (33, 182, 0.7, True)
    assert (a["first_os"], a["latest_os"], a["first_app_version"], a["latest_app_version"]) == ("ios", "android", "1.0", "2.0")
    assert (b["age_years"], b["account_age_days"], b["first_os"], b["is_monetised"]) == (None, 0, None, False)


def test_credit_eligibility_bands_and_exclusions(spark, book):
    users = frame(spark, "users", [person("low", tag="zebra"), person("flag", tag="quick"), person("usd", tag="lemon", primary_currency="USD"), person("half", tag="orbit"),
                                   person("old", tag="vivid", created_at=T(2023, 1, 1), primary_currency="KES")])
    links = frame(spark, "identity_links", [link(1, "FLAG", "flag", "FRAUD")])
    pay = lambda i, u, amount, product="PAYMENT": op(i, product, u, T(2024, 6, 1), amount)
    operations = frame(spark, "operations", [pay(1, "low", 99), pay(2, "flag", 50), pay(3, "usd", 50), pay(4, "half", 50), pay(5, "half", 50, "CASHBACK"), pay(6, "old", 1000, "AIRTIME")])
    rows = {r["user_id"]: r for r in profiles.credit_eligibility(users, operations, links, book, AS_OF).collect()}
    assert set(rows) == {"low", "old"}  # half of what "half" received were rewards
    assert [(rows[u]["volume_band"], rows[u]["tenure_band"], rows[u]["uses_payments"], rows[u]["uses_airtime"], rows[u]["risk_share"]) for u in ("low", "old")] == [
        ("LOW", "ESTABLISHED", True, False, 0.0), ("HIGH", "LOYAL", False, True, 0.0)]


def test_offer_audiences(spark):
    users = frame(spark, "users", [person("new", tier="UNVERIFIED", created_at=T(2024, 6, 28)), person("stale", tier="UNVERIFIED"), person("upsell", created_at=T(2024, 6, 1)), person("cross")])
    events = frame(spark, "app_events", [{"user_id": u, "event_type": "offer_viewed", "client_event_time": T(2024, 6, 10)} for u in ("upsell", "cross")])
    operations = frame(spark, "operations", [op(1, "CASHBACK", "upsell", T(2024, 6, 11), 1), op(2, "CASHBACK", "cross", T(2024, 6, 9), 1)])
    segments = spark.createDataFrame([("upsell", "High Base"), ("cross", "Low Value")], "user_id string, segment string")
    got = {tuple(r) for r in profiles.offer_audiences(users, events, operations, segments, AS_OF).collect()}
    assert got == {("new", "FIRST_OFFER"), ("upsell", "FIRST_OFFER"), ("cross", "FIRST_OFFER"), ("upsell", "UPSELL"), ("cross", "CROSS_SELL")}


def test_acquisition_costs_set_referrals_apart(spark, book):
    record = lambda i, kind, partner, **more: {"id": i, "kind": kind, "ad_partner": partner, "campaign": "c", "ad_set_name": "s", "occurred_at": T(2024, 5, 1, i), "cost_usd": Decimal(0)} | more
    rows = [
        record(1, "COST", "Ads", cost_usd=Decimal(10)), record(2, "COST", "Ads", cost_usd=Decimal(-2)), record(3, "INSTALL", "Ads", device_id="d1", user_id="a"),
        record(4, "INSTALL", "Other", device_id="d1", user_id="a"), record(5, "INSTALL", "Ads", device_id="d2"), record(6, "INSTALL", "Ads", device_id="d3", user_id="invited")]
    schema = "id long, kind string, ad_partner string, campaign string, ad_set_name string, occurred_at timestamp, cost_usd decimal(18,4), device_id string, user_id string"
    records = spark.createDataFrame([tuple(r.get(c.split()[0]) for c in schema.split(", ")) for r in rows], schema)
    links = frame(spark, "identity_links", [link(1, "REFERRAL", "a", other_user_id="invited")])
    operations = frame(spark, "operations", [op(1, "REFERRAL_BONUS", "a", T(2024, 5, 1), 3)])
    rows = {r["ad_partner"]: (float(r["spend_usd"]), r["installs"], r["signups"]) for r in profiles.acquisition_costs(records, frame(spark, "users", [person("a"), person("invited")]), links, operations, book).collect()}
    assert rows == {"Ads": (8.0, 2, 1), "Referral": (3.0, 1, 1)}


def test_cross_sell_leaves_out_who_ever_traded(spark):
    users = frame(spark, "users", [person(u) for u in ("rich", "trader", "poor")])
    segments = spark.createDataFrame([("rich", "Top User"), ("trader", "High Base"), ("poor", "Low Value")], "user_id string, segment string")
    got = growth.cross_sell_audience(users, frame(spark, "operations", [op(1, "STOCK_TRADE", "trader", T(2024, 1, 2), 1)]), segments)
    assert [tuple(r) for r in got.collect()] == [("rich", "NGN", "Top User")]


def test_selfie_queue_takes_all_high_pairs_and_ten_of_the_band(spark):
    users = frame(spark, "users", [person("old", created_at=T(2023, 1, 1)), *[person(f"u{i}") for i in range(40)]])
    links = [link(i, "SELFIE_MATCH", f"u{i}", other_user_id="old", score=0.93 if i < 15 else 0.9 if i < 35 else 0.5) for i in range(40)]
    links.append(link(99, "SELFIE_MATCH", "old", other_user_id="u1", score=0.99))  # the other user must be the older one
    rows = identity.selfie_review_queue(frame(spark, "identity_links", links), users).collect()
    assert sorted(r["user_id"] for r in rows if r["reason"] == "HIGH") == sorted(f"u{i}" for i in range(15))
    band = {r["user_id"] for r in rows if r["reason"] == "SAMPLED"}
    assert len(band) == 10 and band < {f"u{i}" for i in range(15, 35)}
