"""Rules of the period-closing jobs that SQL can't state."""

from __future__ import annotations

from collections import Counter

from walletlake.operators.closing import crypto_rollout_buckets


def test_rollout_buckets_depend_on_the_id_alone_and_are_even(spark):
    users = spark.range(12000).selectExpr("concat('usr_', id) id", "CAST(NULL AS STRING) primary_currency")
    operations = users.selectExpr("concat('op', id) id", "id user_id", "'CRYPTO_TRADE' product", "'SETTLED' status", "TIMESTAMP'2024-01-01' updated_at", "false is_deleted")
    all_users = {r["user_id"]: r["percentile"] for r in crypto_rollout_buckets(operations, users).collect()}
    some = {r["user_id"]: r["percentile"] for r in crypto_rollout_buckets(operations.sample(0.2, seed=1).repartition(5), users).collect()}
    assert len(all_users) == 12000 and some.items() <= all_users.items()
    shares = Counter(all_users.values())
    assert sorted(shares) == [i / 100 for i in range(1, 101)] and max(shares.values()) < 180 and min(shares.values()) > 60
