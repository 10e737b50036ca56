"""The two-phase window helpers against brute force on random rows spread over a few days,
with repeated timestamps and one key holding most rows (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from walletlake.operators.windows import next_matching, next_row, previous_row


def _rows(seed=7, n=400):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    out = []
    for i in range(n):
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        # Coarse minutes over five days, so equal timestamps and day edges both occur.
        ts = start + dt.timedelta(minutes=rng.randrange(0, 5 * 24 * 60, 30))
        out.append((key, ts, i, rng.choice([-1, 1]) * rng.randint(1, 9)))
    return out


def test_previous_row_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int, amount int")
    got = {r["id"]: (r["_p"]["ts"], r["_p"]["id"]) if r["_p"] else None
           for r in previous_row(df, ["k"], "ts", ["id"], "_p").collect()}
    want = {}
    for k, ts, i, _ in rows:
        before = [(t2, i2) for k2, t2, i2, _ in rows if k2 == k and (t2, i2) < (ts, i)]
        want[i] = max(before) if before else None
    assert got == want


def test_next_matching_matches_brute_force(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int, amount int")
    got = {r["id"]: (r["_n"]["ts"], r["_n"]["id"]) if r["_n"] else None
           for r in next_matching(df, ["k"], "ts", ["id"], F.col("amount") < 0, "_n").collect()}
    want = {}
    for k, ts, i, _ in rows:
        after = [(t2, i2) for k2, t2, i2, a2 in rows if k2 == k and t2 > ts and a2 < 0]
        want[i] = min(after) if after else None
    assert got == want


def test_next_row_matches_brute_force(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int, amount int")
    got = {r["id"]: (r["_n"]["ts"], r["_n"]["id"]) if r["_n"] else None
           for r in next_row(df, ["k"], "ts", ["id"], "_n").collect()}
    want = {}
    for k, ts, i, _ in rows:
        after = [(t2, i2) for k2, t2, i2, _ in rows if k2 == k and (t2, i2) > (ts, i)]
        want[i] = min(after) if after else None
    assert got == want


def test_next_row_within_days_matches_brute_force(spark):
    rows = _rows(seed=9)
    df = spark.createDataFrame(rows, "k string, ts timestamp, id int, amount int")
    got = {r["id"]: (r["_n"]["ts"], r["_n"]["id"]) if r["_n"] else None
           for r in next_row(df, ["k"], "ts", ["id"], "_n", within_days=1).collect()}
    want = {}
    for k, ts, i, _ in rows:
        after = [(t2, i2) for k2, t2, i2, _ in rows if k2 == k and (t2, i2) > (ts, i)]
        nxt = min(after) if after else None
        want[i] = nxt if nxt and (nxt[0].date() - ts.date()).days <= 1 else None
    assert got == want


def test_ranged_neighbours_match_a_journal_window(spark):
    """Neighbours across range-partition edges equal lag and lead over whole journals, with
    many small partitions so that journals are split between them."""
    from pyspark.sql import Window

    from walletlake.operators.ledger import _ranged_neighbours

    rng = random.Random(3)
    rows = [(rng.choice([1, 2, 3, 4]) if i % 5 else i, rng.randint(-50, 50), i, f"u{rng.randint(1, 30)}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "journal_id long, amount int, id int, user_id string")
    saved = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "50")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = {r["id"]: (r["_prev_user"], r["_next_user"]) for r in _ranged_neighbours(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", saved[1])
    w = Window.partitionBy("journal_id").orderBy("amount", "id")
    want = {r["id"]: (r["p"], r["n"]) for r in
            df.select("id", F.lag("user_id").over(w).alias("p"), F.lead("user_id").over(w).alias("n")).collect()}
    assert got == want
