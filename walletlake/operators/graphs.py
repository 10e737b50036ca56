"""Connected groups in graphs given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.session import use_checkpoints


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link to another one.

    ``links`` has columns ``a`` and ``b`` of one sortable type; nulls and links from a node to itself say nothing. Each round links
    every node's larger neighbours, then its smaller ones, to the smallest it knows, so chains halve
    and the number of rounds grows with the logarithm of the longest one. A node with very many links costs a partial
    minimum per task. Rounds are checkpointed in the shared folder, so a lost executor repeats one round at most.
    """
    use_checkpoints(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root"))
        upward = both.filter("other > node").join(nearest, "node").select(F.col("other").alias("node"), "root").distinct()
        best = upward.groupBy("node").agg(F.min("root").alias("least"))
        downward = upward.join(best, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = downward.union(best).distinct().checkpoint()
    return edges.select("node", F.col("root").alias("component")).union(edges.select("root", "root").distinct())


def account_rings(links: DataFrame, kinds=("DEVICE", "INSTRUMENT")) -> DataFrame:
    """Rings of accounts joined, directly or through others, by devices or payment instruments that they share.

    One row per user in a ring of two or more: ``ring_id`` (its smallest user), ``ring_size``, ``n_shared_values`` (identifiers
    held by two or more of its users) and ``n_flagged`` (users with a flag not removed). Removed links count:
    accounts once run from one phone belong together. Every holder of a value is linked to its smallest holder
    alone, so a value held by a crowd makes as many links as it has holders.
    """
    held = links.filter(F.col("kind").isin(*kinds) & F.col("user_id").isNotNull() & F.col("value").isNotNull()).select("user_id", "kind", "value").distinct()
    shared = held.groupBy("kind", "value").agg(F.min("user_id").alias("first"), F.count("*").alias("holders")).filter("holders > 1")
    rings = connected_components(held.join(shared, ["kind", "value"]).select(F.col("user_id").alias("a"), F.col("first").alias("b")))
    rings = rings.select(F.col("node").alias("user_id"), F.col("component").alias("ring_id"))
    values = shared.join(rings, F.col("first") == F.col("user_id")).groupBy("ring_id").agg(F.count("*").alias("n_shared_values"))
    flagged = links.filter("kind = 'FLAG' AND removed_at IS NULL").select("user_id").distinct().withColumn("flagged", F.lit(1))
    sizes = rings.join(flagged, "user_id", "left").groupBy("ring_id").agg(F.count("*").alias("ring_size"), F.count("flagged").alias("n_flagged"))
    return rings.join(sizes, "ring_id").join(values, "ring_id").select("user_id", "ring_id", "ring_size", "n_shared_values", "n_flagged")


def traced_payments(payments: DataFrame, links: DataFrame, within_days: int = 7) -> DataFrame:
    """Every payment on a trail of money that left a flagged account, with the steps of the shortest trail that ends with it.

    ``payments`` are settled payments that customers sent. A trail goes on with any payment that its last recipient sends later
    and at most ``within_days`` days on. A round finds the payments one step further. Arrivals are summed up per source, account
    and day before they meet payments: on the days between, any arrival will do; on the first and the last day only
    the earliest and the latest one matter. So an account where many trails meet costs a row per day, not one
    for every pair of an arrival and a payment. Rounds end when no trail gets longer, and are checkpointed.
    """
    use_checkpoints(payments.sparkSession)
    sent = payments.select(F.col("user_id").alias("sender"), F.col("id").alias("operation_id"), F.col("counterparty_id").alias("recipient_id"),
                           F.col("created_at").alias("paid_at"), "currency", "amount").checkpoint()
    flagged = links.filter("kind = 'FLAG' AND removed_at IS NULL AND user_id IS NOT NULL").select(F.col("user_id").alias("source_id")).distinct()
    columns = ["source_id", "operation_id", "recipient_id", "paid_at", "currency", "amount"]
    newest = sent.join(flagged, F.col("sender") == F.col("source_id")).select(*columns, F.lit(1).alias("n_steps")).checkpoint()
    found, step, span = newest, 1, F.expr(f"INTERVAL {within_days} DAYS")
    while not newest.isEmpty():
        step += 1
        arrived = newest.filter("recipient_id IS NOT NULL").groupBy("source_id", F.col("recipient_id").alias("sender"), F.to_date("paid_at").alias("_day")).agg(F.min("paid_at").alias("_first"), F.max("paid_at").alias("_last"))
        arrived = arrived.select("source_id", "sender", "_first", "_last", F.posexplode(F.sequence("_day", F.date_add("_day", within_days))).alias("_later", "_day"))
        reach = arrived.groupBy("source_id", "sender", "_day").agg(
            F.min(F.when(F.col("_later") == 0, F.col("_first"))).alias("_today"), F.max(F.when(F.col("_later") == within_days, F.col("_last"))).alias("_edge"),
            F.bool_or(F.col("_later").between(1, within_days - 1)).alias("_between"))
        on = (sent["sender"] == reach["sender"]) & (F.to_date("paid_at") == reach["_day"])
        in_time = F.col("_between") | F.coalesce(F.col("_today") < F.col("paid_at"), F.lit(False)) | F.coalesce(F.col("paid_at") <= F.col("_edge") + span, F.lit(False))
        further = sent.join(reach, on).filter(in_time).select(*columns, F.lit(step).alias("n_steps"))
        newest = further.join(found.select("source_id", "operation_id"), ["source_id", "operation_id"], "left_anti").select(*columns, "n_steps").checkpoint()
        found = found.union(newest)
    return found.select("source_id", "operation_id", F.col("n_steps").cast("bigint"), "recipient_id", "paid_at", "currency", "amount")
