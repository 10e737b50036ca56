"""Rings of accounts on made-up links: long chains, crowds, flags and repeated rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.test_cases import T
from walletlake.operators.graphs import account_rings, connected_components, traced_payments
from walletlake.operators.identity import shared_identifiers

LINKS = "kind string, user_id string, value string, removed_at timestamp"


def test_rings_of_a_small_graph(spark):
    rows = [("DEVICE", "a", "d1", None), ("DEVICE", "b", "d1", None), ("INSTRUMENT", "b", "c1", None), ("INSTRUMENT", "c", "c1", None),
            ("DEVICE", "a", "d1", None), ("FLAG", "c", "FRAUD", None), ("FLAG", "c", "OTHER", None),  # repeated rows and flags count once
            ("DEVICE", "x", "c1", None), ("INSTRUMENT", "x", "d1", None),  # the same value of another kind
            ("DEVICE", "y", "D1", None), ("DEVICE", "z", "d9", None), ("DEVICE", None, "d9", None), ("DEVICE", "y", None, None), ("DEVICE", "z", None, None),
            ("IP", "y", "1.1.1.1", None), ("IP", "z", "1.1.1.1", None)]
    got = account_rings(spark.createDataFrame(rows, LINKS)).collect()
    assert {tuple(r) for r in got} == {(u, "a", 3, 2, 1) for u in "abc"}
    assert len(got) == 3
    assert account_rings(spark.createDataFrame([], LINKS)).count() == 0


def test_a_removed_flag_does_not_count_but_a_removed_device_links(spark):
    rows = spark.sql("""SELECT * FROM VALUES ('DEVICE', 'b', 'd', TIMESTAMP'2024-01-01'), ('DEVICE', 'a', 'd', NULL), ('FLAG', 'a', 'FRAUD', TIMESTAMP'2024-02-01')
                        AS t(kind, user_id, value, removed_at)""")
    assert {tuple(r) for r in account_rings(rows).collect()} == {("a", "a", 2, 1, 0), ("b", "a", 2, 1, 0)}


def test_a_chain_of_a_thousand_accounts_is_one_ring(spark):
    chain = spark.range(1000).select(F.explode(F.array("id", F.col("id") + 1)).alias("value"), F.lpad(F.conv(F.hash("id").cast("string"), 10, 16), 16, "0").alias("h"), "id")
    links = chain.select(F.lit("DEVICE").alias("kind"), F.concat("h", F.lit("-"), "id").alias("user_id"), F.col("value").cast("string").alias("value"), F.lit(None).cast("timestamp").alias("removed_at"))
    row = account_rings(links).agg(F.count("*"), F.count_distinct("ring_id"), F.min("ring_id") == F.min("user_id"), F.min("ring_size"), F.min("n_shared_values")).first()
    assert tuple(row) == (1000, 1, True, 1000, 999)


def test_a_device_with_a_hundred_thousand_users(spark):
    links = spark.range(100_000).selectExpr("'DEVICE' kind", "concat('u', id) user_id", "'hot' value", "CAST(NULL AS TIMESTAMP) removed_at")
    assert account_rings(links).agg(F.count("*"), F.min("ring_size"), F.max("ring_id")).first()[:] == (100_000, 100_000, "u0")


def test_components_of_numbers(spark):
    links = spark.createDataFrame([(3, 2), (2, 1), (9, 8), (5, 5), (None, 4)], "a int, b int")
    assert {tuple(r) for r in connected_components(links).collect()} == {(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)}


def slow_trails(payments, flagged):
    found = {}
    for source in flagged:
        level = [p for p in payments if p[1] == source]
        steps = 1
        while level:
            found |= {(source, p[0]): steps for p in level}
            level = [p for p in payments if (source, p[0]) not in found and any(q[2] == p[1] and dt.timedelta(0) < p[3] - q[3] <= dt.timedelta(days=7) for q in level)]
            steps += 1
    return found


def test_trails_match_brute_force(spark):
    rng, payments = random.Random(2), []
    for i in range(700):
        when = T(2024, 5, 1) + dt.timedelta(hours=6 * rng.randrange(240))  # whole quarters of days: many gaps of exactly seven days
        payments.append((f"p{i}", f"u{rng.randrange(60)}", rng.choice([f"u{rng.randrange(60)}", None]), when, "USD", None))
    payments += [("x1", "F", "A", T(2024, 5, 1), "USD", None), ("x2", "A", "B", T(2024, 5, 3), "USD", None), ("x3", "B", "C", T(2024, 5, 20), "USD", None)]
    flags = spark.createDataFrame([("FLAG", u, "FRAUD", None) for u in ("F", "u1", "u1", "u2", "nobody")] + [("FLAG", "u3", "FRAUD", T(2024, 1, 1))], LINKS)
    sent = spark.createDataFrame(payments, "id string, user_id string, counterparty_id string, created_at timestamp, currency string, amount decimal(18,4)")
    got = {(r["source_id"], r["operation_id"]): r["n_steps"] for r in traced_payments(sent, flags).collect()}
    expected = slow_trails(payments, ["F", "u1", "u2"])
    assert got == expected and got["F", "x2"] == 2 and ("F", "x3") not in got and max(got.values()) == 4


def test_sharers_are_counted_alike_whatever_is_a_crowd(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["DEVICE", "INSTRUMENT"]), f"u{rng.randrange(80)}", f"v{int(rng.random() ** 3 * 60)}", None) for _ in range(500)]
    held = {(k, u, v) for k, u, v, _ in rows}
    expected = {}
    for kind, user in {(k, u) for k, u, _ in held}:
        mine = {v for k, u, v in held if (k, u) == (kind, user)}
        others = [(u, v) for k, u, v in held if k == kind and u != user and v in mine]
        if others:
            expected[user, kind] = (len({u for u, _ in others}), len({v for _, v in others}))
    for crowd in (1, 5, 1000):
        got = shared_identifiers(spark.createDataFrame(rows, LINKS), crowd=crowd).collect()
        assert {(r["user_id"], r["kind"]): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_a_crowd_makes_no_pairs(spark):
    """A hundred thousand users of one device, each sharing another one with a friend."""
    hot = spark.range(100_000).selectExpr("'DEVICE' kind", "concat('u', id) user_id", "'hot' value", "CAST(NULL AS TIMESTAMP) removed_at")
    friends = spark.range(100_000).selectExpr("'DEVICE' kind", "concat('u', id) user_id", "concat('d', id div 2) value", "CAST(NULL AS TIMESTAMP) removed_at")
    row = shared_identifiers(hot.union(friends)).agg(F.count("*"), F.min("n_other_users"), F.max("n_other_users"), F.min("n_shared_values")).first()
    assert tuple(row) == (100_000, 99_999, 99_999, 2)
