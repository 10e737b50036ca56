"""Gains on crypto against a queue in plain Python, on made-up trades."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from walletlake.operators.gains import crypto_gains
from tests.test_cases import T

TRADES = "id string, user_id string, currency string, created_at timestamp, bought decimal(18,4), sold decimal(18,4), usd decimal(18,4)"


def test_the_first_units_bought_are_sold_first(spark):
    rows = [("a", "u", "BTC", T(2024, 1, 1), 2, 0, 10), ("b", "u", "BTC", T(2024, 1, 2), 2, 0, 30), ("c", "u", "BTC", T(2024, 1, 3), 0, 3, 90)]
    got = crypto_gains(spark.createDataFrame([(*r[:4], *map(Decimal, r[4:])) for r in rows], TRADES)).collect()
    assert [tuple(map(str, r[4:])) for r in got] == [("3.0000", "0.0000", "90.0000", "25.0000", "65.0000")]


def test_matches_a_queue(spark):
    rng, rows = random.Random(11), []
    for i in range(1500):
        when = T(2024, 1, 1 + rng.randrange(20), rng.randrange(3))  # many trades at the same time
        units, usd = Decimal(rng.randrange(1, 90000)) / 10000, Decimal(rng.randrange(10**6)) / 10000
        buy = rng.random() < 0.5
        rows.append((f"o{i}", rng.choice("uuuvw"), rng.choice(["BTC", "ETH"]), when, units * buy, units * (not buy), usd))
    lots, expected = defaultdict(deque), {}
    for i, user, coin, _, bought, sold, usd in sorted(rows, key=lambda r: (r[3], r[0])):
        held = lots[user, coin]
        if bought:
            held.append([Fraction(bought), Fraction(usd) / Fraction(bought)])
            continue
        left, cost = Fraction(sold), Fraction(0)
        while left and held:
            used = min(left, held[0][0])
            cost, left, held[0][0] = cost + used * held[0][1], left - used, held[0][0] - used
            if not held[0][0]:
                held.popleft()
        cost = (Decimal(cost.numerator) / Decimal(cost.denominator)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        expected[i] = (sold, Decimal(left.numerator) / Decimal(left.denominator), usd, cost, usd - cost)
    got = crypto_gains(spark.createDataFrame(rows, TRADES).repartition(5)).collect()
    assert {r["operation_id"]: tuple(r)[4:] for r in got} == expected and len(got) == len(expected)
    assert sum(e[1] > 0 for e in expected.values()) > 40
