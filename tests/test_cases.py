"""Hand-computed cases for the operators, on small rows built here (all values are made up
for the tests)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from walletlake.functions.text import jaro_winkler
from walletlake.operators import features, finance, identity, ledger, monitoring
from walletlake.operators.rates import RateBook
from walletlake.operators.windows import gather_between, running_sum, trailing_sum
from walletlake.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def T(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def usd_ticks(spark, start=T(2023, 12, 1)):
    """One USD tick of rate 1 long before every case, so amounts are already USD."""
    return frame(spark, "exchange_rates", [{"id": 1, "currency": "USD", "rate": Decimal("1"), "timestamp": start}])


def op(i, product, user, at, amount, status="SETTLED", **kw):
    row = {"id": f"op{i}", "product": product, "user_id": user, "journal_id": i, "transfer_id": i,
           "status": status, "currency": "USD", "amount": Decimal(str(amount)), "created_at": at,
           "updated_at": at}
    row.update(kw)
    return row


# -- rates ----------------------------------------------------------------------------------------

def test_rate_book_modes(spark):
    ticks = frame(spark, "exchange_rates", [
        {"id": 1, "currency": "NGN", "rate": Decimal("0.001"), "timestamp": T(2024, 1, 1, 10, 5)},
        {"id": 2, "currency": "NGN", "rate": Decimal("0.002"), "timestamp": T(2024, 1, 1, 11, 0)},
        {"id": 3, "currency": "NGN", "rate": Decimal("0.003"), "timestamp": T(2024, 1, 1, 14, 30)},
    ])
    book = RateBook(ticks)
    facts = spark.createDataFrame(
        [(1, "NGN", T(2024, 1, 1, 10, 58)), (2, "NGN", T(2024, 1, 1, 9, 0)), (3, "NGN", T(2024, 1, 1, 13, 0)),
         (4, "NGN", T(2024, 2, 1)), (5, "XXX", T(2024, 1, 1, 12))], "k int, cur string, ts timestamp")
    out = {r["k"]: r for r in book.attach(facts, "cur", "ts", {
        "asof": "asof", "strict": "asof_strict", "near": "nearest_hour", "latest": "latest"}).collect()}
    # 10:58 sits in the 10 o'clock hour: the nearest tick of that hour is 10:05, not 11:00.
    assert out[1]["near"] == Decimal("0.001") and out[1]["asof"] == Decimal("0.001")
    # Before the first tick: the earliest tick for asof, nothing for the strict lookup.
    assert out[2]["asof"] == Decimal("0.001") and out[2]["strict"] is None and out[2]["near"] is None
    # An hour without ticks carries the last earlier tick.
    assert out[3]["asof"] == Decimal("0.002") and out[3]["near"] is None
    # After the last tick: the last tick.
    assert out[4]["asof"] == Decimal("0.003") and out[4]["latest"] == Decimal("0.003")
    assert out[5]["asof"] is None


def test_value_transfers_resolves_each_side(spark):
    ticks = frame(spark, "exchange_rates", [
        {"id": 1, "currency": "USD", "rate": Decimal("1"), "timestamp": T(2024, 1, 1)},
        {"id": 2, "currency": "NGN", "rate": Decimal("0.002"), "timestamp": T(2024, 1, 1, 10, 5)},
        {"id": 3, "currency": "NGN", "rate": Decimal("0.004"), "timestamp": T(2024, 1, 1, 11, 0)},
    ])
    assets = frame(spark, "assets", [{"id": "USD", "type": "FIAT"}, {"id": "NGN", "type": "FIAT"}])
    transfers = frame(spark, "transfers", [
        {"id": 1, "origin_currency": "USD", "origin_amount": Decimal("10"), "origin_rate_id": 1,
         "destination_currency": "NGN", "destination_amount": Decimal("5000"), "destination_rate_id": None,
         "flat_fee_amount": Decimal("1"), "flat_fee_currency": "USD", "created_at": T(2024, 1, 1, 10, 58)},
        {"id": 2, "origin_currency": "ZZZ", "origin_amount": Decimal("1"), "destination_currency": "USD",
         "destination_amount": Decimal("1"), "created_at": T(2024, 1, 1, 12)},
    ])
    rows = ledger.value_transfers(transfers, RateBook(ticks), assets).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["origin_rate"] == Decimal("1") and r["destination_rate"] == Decimal("0.002")
    assert r["destination_amount_usd"] == Decimal("10.0000") and r["flat_fee_usd"] == Decimal("1.0000")
    assert r["corridor"] == "CROSS_BORDER_FIAT"


# -- monitoring -------------------------------------------------------------------------------------

def test_pass_through_only_the_first_debit_alerts(spark):
    t0 = T(2024, 3, 1, 12)
    ops = frame(spark, "operations", [
        op(1, "PAYMENT", "x", t0, 100, counterparty_id="a"),
        op(2, "PAYMENT", "a", t0 + dt.timedelta(minutes=60), 95, counterparty_id="y"),
        op(3, "PAYMENT", "a", t0 + dt.timedelta(minutes=5), 94, counterparty_id="y"),
        op(4, "PAYMENT", "a", t0, 100, counterparty_id="y"),
    ])
    pay = monitoring.valued_payments(ops, RateBook(usd_ticks(spark)))
    rows = monitoring.pass_through_alerts(pay).collect()
    assert [(r["user_id"], r["txn_ids"], r["ratio"]) for r in rows] == [("a", ["op1", "op2"], 0.95)]


def test_cumulative_send_evidence_runs_to_the_crossing(spark):
    t0 = T(2024, 6, 29, 8)
    ops = frame(spark, "operations", [
        op(i, "PAYMENT", "s", t0 + dt.timedelta(minutes=i), amt, counterparty_id="r")
        for i, amt in [(1, 60), (2, 40), (3, 10), (4, 5)]])
    pay = monitoring.valued_payments(ops, RateBook(usd_ticks(spark)))
    rows = monitoring.cumulative_send_alerts(pay, dt.date(2024, 6, 30), limit=100).collect()
    assert len(rows) == 1
    assert rows[0]["txn_ids"] == ["op1", "op2", "op3"] and rows[0]["total_usd"] == Decimal("110.0000")


@pytest.mark.parametrize("senders,alerts", [(9, 0), (10, 1)])
def test_fan_in_needs_ten_distinct_senders(spark, senders, alerts):
    t0 = T(2024, 3, 1, 12)
    rows = [op(i, "PAYMENT", f"s{i % senders}", t0 + dt.timedelta(minutes=i), 5, counterparty_id="r")
            for i in range(10)]
    pay = monitoring.valued_payments(frame(spark, "operations", rows), RateBook(usd_ticks(spark)))
    out = monitoring.counterparty_fan_alerts(pay).collect()
    assert len(out) == alerts
    if alerts:
        assert out[0]["n_counterparties"] == 10 and len(out[0]["txn_ids"]) == 10


def test_fan_in_equals_brute_force_across_midnight(spark):
    rng, t0 = random.Random(3), T(2024, 3, 1, 12)
    rows = [(f"p{i % 380}", rng.choice([*"abcde", None]), rng.choice(["r1", "r1", "r2", None]), t0 + dt.timedelta(minutes=rng.randrange(3 * 1440))) for i in range(400)]
    pay = spark.createDataFrame([*rows, ("p", "a", "r1", None)], "id string, user_id string, counterparty_id string, created_at timestamp")
    got = {(r["user_id"], r["triggered_at"]): (r["txn_ids"], r["n_counterparties"])
           for r in monitoring.counterparty_fan_alerts(pay, min_senders=4).collect()}

    expected, alerted = {}, set()
    for _, _, r, at in sorted(rows, key=lambda p: p[3]):
        seen = [p for p in rows if p[2] == r and r and dt.timedelta(0) <= at - p[3] <= dt.timedelta(hours=6)]
        # Payments without a sender count as one sender per calendar day.
        n = len({p[1] or p[3].date() for p in seen})
        if n >= 4 and (r, at.date()) not in alerted:
            alerted.add((r, at.date()))
            expected[r, at.replace(tzinfo=None)] = (sorted(p[0] for p in seen), n)
    assert len(expected) > 4 and got == expected


def test_fan_in_counts_only_busy_days_of_recipients(spark):
    t0 = T(2024, 3, 1, 12)
    rows = [(f"p{i}", f"s{i}", "busy" if i < 3 else f"r{i}", t0 + dt.timedelta(minutes=i)) for i in range(60)]
    alerts = monitoring.counterparty_fan_alerts(spark.createDataFrame(rows, "id string, user_id string, counterparty_id string, created_at timestamp"), min_senders=3)
    assert spark.read.parquet(*alerts.inputFiles()).select("r").distinct().collect() == [("busy",)]
    assert [r["txn_ids"] for r in alerts.collect()] == [["p0", "p1", "p2"]]


def test_percentiles_of_payments_without_recipient_or_value(spark):
    t0 = T(2024, 3, 1)
    rows = [op(1, "PAYMENT", "a", t0, 5, counterparty_id="b"), op(2, "PAYMENT", "a", t0, 5), op(3, "PAYMENT", "a", t0, 9),
            op(4, "PAYMENT", "a", t0, 7, currency="XXX", counterparty_id="b"), op(5, "PAYMENT", None, t0, 5), op(6, "PAYMENT", "c", t0, 1)]
    newer = {**rows[0], "amount": Decimal("20"), "updated_at": t0 + dt.timedelta(hours=1)}
    out = features.transfer_percentile_in_history(frame(spark, "operations", [*rows, newer, newer]), RateBook(usd_ticks(spark)))
    # Unknown values come before all others; payments to nobody are a pair of their own; those of nobody have no history.
    assert {r["operation_id"]: (r["amount_usd"], round(r["pct"], 3), r["pair_count"]) for r in out.collect()} == {
        "op4": (None, 0.0, 2), "op2": (5, 0.333, 2), "op3": (9, 0.667, 2), "op1": (20, 1.0, 2), "op6": (1, 0.0, 1)}


def test_card_balance_breach_first_crossing(spark):
    cards = frame(spark, "card_transactions", [
        {"id": f"c{i}", "user_id": "u", "card_id": "k", "timestamp": T(2024, 1, 1, i), "type": "LOAD",
         "entry_type": e, "status": "CLEARED", "currency": "USD", "amount": Decimal(a),
         "provider_transaction_id": f"p{i}"}
        for i, (e, a) in enumerate([("CREDIT", "1500"), ("DEBIT", "100"), ("CREDIT", "600"), ("CREDIT", "50")])])
    rows = monitoring.card_balance_breach_alerts(cards).collect()
    assert [(r["txn_ids"], r["balance_usd"]) for r in rows] == [(["c2"], Decimal("2000.0000"))]


def test_dormant_card_flags_the_row_after_the_gap(spark):
    cards = frame(spark, "card_transactions", [
        {"id": "a", "user_id": "u", "card_id": "k", "timestamp": T(2024, 1, 1), "type": "SPEND",
         "entry_type": "DEBIT", "status": "CLEARED", "currency": "USD", "amount": Decimal("1")},
        {"id": "b", "user_id": "u", "card_id": "k", "timestamp": T(2024, 5, 1), "type": "SPEND",
         "entry_type": "DEBIT", "status": "CLEARED", "currency": "USD", "amount": Decimal("1")},
    ])
    rows = monitoring.dormant_card_reactivation_alerts(cards).collect()
    assert [(r["txn_ids"], r["gap_days"]) for r in rows] == [(["a", "b"], 121)]


# -- balances, revenue and costs ------------------------------------------------------------------


def test_capped_percentage_tariff(spark):
    ops = frame(spark, "operations", [
        op(1, "DEPOSIT", "u", T(2024, 1, 2), 10000, provider="p", provider_reference="r1"),
        op(2, "DEPOSIT", "u", T(2024, 1, 2), 30000, provider="p", provider_reference="r2")])
    tariffs = finance.tariff_table(spark, [("p", 0.0, 1e12, None, None, 0.5, 100.0)])
    rows = {r["operation_id"]: r["cost_usd"] for r in
            finance.provider_costs(ops, RateBook(usd_ticks(spark)), tariffs).collect()}
    assert rows == {"op1": pytest.approx(50.0), "op2": pytest.approx(100.0)}
    # A cap without a capped percentage limits nothing and costs nothing.
    flat = finance.tariff_table(spark, [("p", 0.0, 1e12, 2.0, None, None, 100.0)])
    assert {r["cost_usd"] for r in finance.provider_costs(ops, RateBook(usd_ticks(spark)), flat).collect()} == {2.0}


def test_monthly_cost_is_split_evenly(spark):
    ops = frame(spark, "operations", [op(i, "STOCK_TRADE", "u", T(2024, 3, 2, i), 250000, side="BUY")
                                      for i in range(1, 5)])
    transfers = frame(spark, "transfers", [
        {"id": i, "origin_currency": "USD", "origin_amount": Decimal("250000"), "destination_currency": "USD",
         "destination_amount": Decimal("250000"), "flat_fee_amount": Decimal("7500"), "flat_fee_currency": "USD",
         "created_at": T(2024, 3, 2, i)} for i in range(1, 5)])
    rows = finance.allocate_monthly_cost(ops, transfers, RateBook(usd_ticks(spark))).collect()
    assert [r["cost_per_trade_usd"] for r in rows] == [pytest.approx(3000.0)] * 4


@pytest.mark.parametrize("revenues,whales", [([50, 30, 20], 2), ([90, 10], 0)])
def test_whales(spark, revenues, whales):
    fx = spark.createDataFrame(
        [(f"u{i}", Decimal(v), T(2024, 1, 5)) for i, v in enumerate(revenues)],
        "monetised_user_id string, fx_fee_usd decimal(18,4), created_at timestamp")
    rows = finance.whales(fx).collect()
    assert sum(r["is_whale"] for r in rows) == whales


def test_value_segments_example(spark):
    users = frame(spark, "users", [{"id": f"u{i}", "tier": "TIER_1", "created_at": T(2023, 1, 1),
                                    "updated_at": T(2023, 1, 1), "is_admin": False, "is_internal": False,
                                    "is_business": False} for i in range(5)])
    volume = spark.createDataFrame([(f"u{i}", Decimal(v)) for i, v in enumerate([1, 2, 3, 4, 100])],
                                   "user_id string, total_usd decimal(18,4)")
    seg = {r["user_id"]: r["segment"] for r in finance.value_segments(users, volume).collect()}
    assert [seg[f"u{i}"] for i in range(5)] == ["Low Value", "Low Value", "Middle Base", "Middle Base",
                                                 "Slight Outlier"]


# -- identity and features -----------------------------------------------------------------------

def test_stitch_is_one_hop(spark):
    events = frame(spark, "app_events", [{"user_id": "u", "amplitude_id": 1, "client_event_time": T(2024, 1, 1),
                                          "server_upload_time": T(2024, 1, 1), "event_type": "login"}])
    links = frame(spark, "identity_links", [
        {"id": 1, "kind": "ANALYTICS_MERGE", "value": "1", "detail": "2", "created_at": T(2024, 1, 1)},
        {"id": 2, "kind": "ANALYTICS_MERGE", "value": "2", "detail": "3", "created_at": T(2024, 1, 1)}])
    rows = features.stitch_identities(events, links).collect()
    assert rows[0]["analytics_ids"] == [1, 2]


def test_jaro_winkler_known_values():
    assert jaro_winkler("martha", "marhta") == pytest.approx(0.9611, abs=1e-4)
    assert jaro_winkler("dwayne", "duane") == pytest.approx(0.84, abs=1e-4)
    assert jaro_winkler("abc", "abc") == 1.0 and jaro_winkler("abc", "xyz") == 0.0
    # Characters, not bytes: an accented letter is one character.
    assert jaro_winkler("émile", "émile") == 1.0


def test_lookalike_previous_row_crosses_partitions(spark):
    # Made-up names and handles.
    rows = [{"id": f"u{i:03d}", "first_name": f"name{i:03d}", "last_name": "x", "tag": f"@h{i % 7}abc",
             "created_at": T(2024, 1, 1), "updated_at": T(2024, 1, 1), "is_admin": False,
             "is_internal": False, "is_business": False} for i in range(120)]
    rows.append({"id": "u999", "first_name": None, "last_name": None, "tag": "@first",
                 "created_at": T(2024, 1, 1), "updated_at": T(2024, 1, 1), "is_admin": False,
                 "is_internal": False, "is_business": False})
    users = frame(spark, "users", rows).repartition(5)
    out = {r["user_id"]: r["previous_user_id"] for r in identity.lookalike_handles(users).collect()}
    ordered = ["u999"] + [f"u{i:03d}" for i in range(120)]
    assert out == {ordered[i]: ordered[i - 1] for i in range(1, len(ordered))}


# -- window operators against brute force ------------------------------------------------------------

def test_running_and_trailing_sums_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    base = T(2024, 1, 1)
    data = [(rnd.choice(["hot", "hot", "hot", "a", "b"]), i, base + dt.timedelta(hours=rnd.randint(0, 24 * 60)),
             rnd.randint(1, 9)) for i in range(400)]
    df = spark.createDataFrame(data, "k string, id int, ts timestamp, v int")
    run = {r["id"]: r["s"] for r in running_sum(df, ["k"], "ts", "v", "s", tie_cols=["id"]).collect()}
    trail = {r["id"]: r["w"] for r in trailing_sum(df, ["k"], "ts", "v", "w", 30 * 86_400_000_000).collect()}
    for k, i, ts, v in data:
        same = [d for d in data if d[0] == k]
        assert run[i] == sum(d[3] for d in same if (d[2], d[1]) <= (ts, i))
        assert trail[i] == sum(d[3] for d in same if ts - dt.timedelta(days=30) < d[2] <= ts)


def test_gather_between_matches_brute_force(spark):
    base = T(2024, 1, 1)
    anchors = spark.createDataFrame([("a", base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=m + 90))
                                     for m in (0, 50, 400)], "ak string, lo timestamp, hi timestamp")
    facts = spark.createDataFrame([("a", i, base + dt.timedelta(minutes=10 * i)) for i in range(60)],
                                  "fk string, fid int, fts timestamp")
    got = sorted((r["lo"], r["fid"]) for r in
                 gather_between(anchors, facts, [("ak", "fk")], "lo", "hi", "fts", 3_600_000_000).collect())
    want = sorted(((base + dt.timedelta(minutes=m)).replace(tzinfo=None), i) for m in (0, 50, 400) for i in range(60)
                  if m <= 10 * i <= m + 90)
    assert got == want


# -- sampling and approximate answers ----------------------------------------------------------------

def test_daily_review_sample_is_bounded_and_repeatable(spark, sf_dir):
    from walletlake.plans import growth as plans
    a = plans.daily_review_sample(spark, sf_dir)
    rows = a.collect()
    per_day = {}
    for r in rows:
        per_day[r["day"]] = per_day.get(r["day"], 0) + 1
        assert r["amount_usd"] >= 500
    assert all(n <= 5 for n in per_day.values())
    assert sorted(r["operation_id"] for r in rows) == sorted(r["operation_id"] for r in plans.daily_review_sample(spark, sf_dir).collect())


def test_volume_quantiles_within_rank_error(spark, sf_dir):
    from walletlake.plans import growth as plans
    from walletlake.plans.common import rate_book, tables
    from walletlake.sources.tables import live_operations
    t = tables(spark, sf_dir)
    grid = plans.volume_quantile_grid(spark, sf_dir).collect()
    values = live_operations(t.operations).filter(F.col("status") == "SETTLED")
    values = rate_book(t).usd(values, "amount", "currency", "created_at", "usd").filter(F.col("usd").isNotNull())
    by_product = {}
    for r in values.select("product", F.col("usd").cast("double").alias("v")).collect():
        by_product.setdefault(r["product"], []).append(r["v"])
    for r in grid:
        vs = sorted(by_product[r["product"]])
        n = len(vs)
        lo = sum(1 for v in vs if v < r["value"])
        hi = sum(1 for v in vs if v <= r["value"])
        target = r["p"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_calendar_days_parts_and_holidays(spark):
    from walletlake.operators.growth import calendar
    days = spark.createDataFrame([(dt.date(2024, 2, 28),), (dt.date(2024, 3, 3),), (None,)], "day date")
    holidays = spark.createDataFrame([(dt.date(2024, 3, 1), "NG", "made-up holiday"),
                                      (dt.date(2024, 3, 1), "KE", "made-up holiday")], "date date, market string, name string")
    rows = {r["date"]: r for r in calendar(days, holidays).collect()}
    assert sorted(rows) == [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 2),
                            dt.date(2024, 3, 3)]
    sunday = rows[dt.date(2024, 3, 3)]
    assert (sunday["day_of_week"], sunday["day_name"], sunday["is_weekend"]) == (0, "Sunday", True)
    assert sunday["week_start"] == dt.date(2024, 2, 26) and rows[dt.date(2024, 2, 29)]["month_end"] == dt.date(2024, 2, 29)
    assert rows[dt.date(2024, 3, 1)]["holiday_markets"] == ["KE", "NG"] and rows[dt.date(2024, 3, 2)]["holiday_markets"] == []
    assert (rows[dt.date(2024, 3, 1)]["quarter"], rows[dt.date(2024, 2, 28)]["day_of_year"]) == (1, 59)
    assert calendar(spark.createDataFrame([(None,)], "day date")).count() == 0


def test_ledger_heavy_journal_path_equals_shuffled_path(spark, data_root):
    """Forcing every journal down the broadcast path must give the same ledger as the
    journal-keyed shuffle."""
    import os
    from walletlake.plans.common import rate_book, tables
    t = tables(spark, os.path.join(data_root, "sf0.001"))
    valued = ledger.value_transfers(t.transfers, rate_book(t), t.assets)
    normal = ledger.build_ledger(t.ledger_entries, t.operations, t.transfers, t.journals, valued)
    heavy = ledger.build_ledger(t.ledger_entries, t.operations, t.transfers, t.journals, valued, heavy_postings=1,
                                heavy_fraction=1.0)
    assert normal.count() == heavy.count() > 0
    assert normal.exceptAll(heavy).count() == 0 and heavy.exceptAll(normal).count() == 0
