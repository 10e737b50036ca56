"""Cohorts by traits and active users per span against plain Python, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from walletlake.operators import growth
from walletlake.plans import published
from walletlake.plans.common import AS_OF
from tests.test_cases import T, frame


def start_of(granularity, day):
    if granularity == "WEEK":
        return day - dt.timedelta(days=day.weekday())
    return day.replace(day=1, month=day.month if granularity == "MONTH" else (day.month - 1) // 3 * 3 + 1)


def test_every_granularity_equals_its_own_computation(spark):
    rng, base = random.Random(5), T(2024, 1, 1)
    people, used = {}, []
    for i in range(120):
        created = base + dt.timedelta(minutes=rng.randrange(250_000))
        people[f"u{i}"] = {"id": f"u{i}", "created_at": created, "updated_at": created, "is_admin": False, "is_internal": False, "is_business": i % 5 == 0,
                           "primary_currency": rng.choice(["NGN", None]), "tier": rng.choice(["TIER_1", "TIER_2"])}
    for i in range(900):
        a, b = rng.choice(list(people)), rng.choice([*people, None])
        used.append({"id": f"o{i}", "user_id": a, "counterparty_id": b, "product": "PAYMENT", "status": rng.choice(["SETTLED", "SETTLED", "FAILED"]), "reverse_transfer_id": rng.choice([None] * 9 + [1]),
                     "created_at": base, "updated_at": base + dt.timedelta(minutes=rng.randrange(300_000)), "is_deleted": rng.choice([None, False, True])})
    margin, invalid = {"u3": 2.5, "u4": -1.0, "u5": 7.0}, {"u1", "u4"}
    users, operations = frame(spark, "users", list(people.values())), frame(spark, "operations", used)
    dimension = users.select(F.col("id").alias("user_id"), F.lit("UNKNOWN").alias("acquisition"), (F.col("id") == "u7").alias("is_blocked"), F.lit(False).alias("is_deleted"))
    got = growth.retention_by_traits(users, dimension, spark.createDataFrame([(i,) for i in invalid], "user_id string"), operations,
                                     spark.createDataFrame(list(margin.items()), "user_id string, margin_usd double"), AS_OF)

    end, expected = AS_OF.replace(tzinfo=base.tzinfo), {}
    for granularity, days in (("WEEK", 7), ("MONTH", 30), ("QUARTER", 90)):
        groups = defaultdict(set)
        for i, p in people.items():
            if p["created_at"] < end:
                groups[start_of(granularity, p["created_at"].date()), p["is_business"], i == "u7", i not in invalid, p["primary_currency"], p["tier"]].add(i)
        ages = defaultdict(set)
        for o in used:
            if o["status"] == "SETTLED" and o["reverse_transfer_id"] is None and not o["is_deleted"] and o["updated_at"] < end:
                for i in {o["user_id"], o["counterparty_id"]} - {None}:
                    if o["updated_at"] >= people[i]["created_at"]:
                        ages[(o["updated_at"] - people[i]["created_at"]) // dt.timedelta(days=days)].add(i)
        for key, members in groups.items():
            for age in range((end - dt.datetime.combine(key[0], dt.time(), end.tzinfo)) // dt.timedelta(days=days) + 1):
                active = members & ages[age]
                expected[granularity, *key, age] = (len(members), len(active), sum(margin.get(i, 0) for i in members), sum(margin.get(i, 0) for i in active))
    rows = {(r["granularity"], r["cohort"], r["is_business"], r["is_blocked"], r["is_valid"], r["primary_currency"], r["tier"], r["age"]):
            (r["cohort_size"], r["active_users"], r["margin_usd"], r["active_margin_usd"]) for r in got.collect()}
    assert len(expected) > 500 and rows == expected


def test_repeated_users_count_each_time_and_operations_of_nobody_never(spark):
    day = T(2024, 6, 3)
    person = {"id": "u1", "created_at": day, "updated_at": day, "is_admin": False, "is_internal": False, "is_business": False}
    paid = {"product": "PAYMENT", "status": "SETTLED", "created_at": day, "updated_at": day + dt.timedelta(days=8)}
    users = frame(spark, "users", [person, person, {**person, "id": None}])
    operations = frame(spark, "operations", [{**paid, "id": "o1", "user_id": "u1"}, {**paid, "id": "o2"}])
    dimension = spark.createDataFrame([("u1", None, False, False)], "user_id string, acquisition string, is_blocked boolean, is_deleted boolean")
    margins = spark.createDataFrame([("u1", 1.5), (None, 9.0)], "user_id string, margin_usd double")
    got = growth.retention_by_traits(users, dimension, spark.createDataFrame([], "user_id string"), operations, margins, AS_OF)
    weeks = got.filter("granularity = 'WEEK'").orderBy("age").select("age", "cohort_size", "active_users", "margin_usd", "active_margin_usd")
    assert [tuple(r) for r in weeks.collect()] == [(age, 2, 2 * (age == 1), 3.0, 3.0 * (age == 1)) for age in range(5)]


def test_active_users_within_the_stated_error_and_kept_up_to_date(spark, tmp_path):
    """Late events reach their day, week and month, and a rerun reads only what was uploaded since."""
    events = spark.range(60_000).selectExpr(
        "concat('u', id % 23000) AS user_id", "id AS amplitude_id", "IF(id % 3 = 0, 'open', 'pay') AS event_type", "timestamp_seconds(1706000000 + pmod(xxhash64(id), 3000000)) AS client_event_time",
        "timestamp_seconds(1710000000 + id) AS server_upload_time", *[f"CAST(NULL AS STRING) AS {c}" for c in ("ip_address", "os_name", "app_version", "event_properties")])
    path = str(tmp_path / "app_events.parquet")
    events.filter("amplitude_id < 40000").write.parquet(path)
    published.active_users_by_span(spark, str(tmp_path), lookback="1 MINUTE").count()
    late = events.filter("amplitude_id >= 39990")
    late.union(late).write.mode("append").parquet(path)
    got = {tuple(r)[:3]: r["n_users"] for r in published.active_users_by_span(spark, str(tmp_path), lookback="1 MINUTE").collect()}
    landed = spark.read.parquet(path)
    exact = {}
    for span in ("DAY", "WEEK", "MONTH"):
        day = F.to_date(F.date_trunc(span, "client_event_time"))
        for kind in (F.col("event_type"), F.lit(None).cast("string")):
            exact |= {(span, r[0], r[1]): r[2] for r in landed.groupBy(day.alias("d"), kind.alias("k")).agg(F.count_distinct("user_id")).collect()}
    assert got.keys() == exact.keys() and max(exact.values()) > 15_000
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
