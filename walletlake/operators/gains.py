"""Realised gains on crypto, first bought first sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.core import money
from walletlake.operators.rates import RateBook
from walletlake.operators.windows import running_max_before, running_sum
from walletlake.sources.tables import live_operations

_KEY = ["user_id", "currency"]


def crypto_trades(operations: DataFrame, transfers: DataFrame, assets: DataFrame, book: RateBook) -> DataFrame:
    """Settled crypto trades not reversed: ``id``, user, coin, time, ``bought`` and ``sold`` units (one of them 0), and the other side's worth in USD."""
    ops = live_operations(operations).filter("product = 'CRYPTO_TRADE' AND status = 'SETTLED' AND reverse_transfer_id IS NULL AND side IN ('BUY', 'SELL')")
    t = transfers.select(F.col("id").alias("transfer_id"), "origin_currency", "origin_amount", "destination_currency", "destination_amount")
    buy = F.col("side") == "BUY"
    of = lambda mine, other, c: F.when(buy, F.col(f"{mine}_{c}")).otherwise(F.col(f"{other}_{c}"))
    trades = ops.select("id", "user_id", "created_at", "side", "transfer_id").join(t, "transfer_id").select(
        "id", "user_id", "created_at", "side", of("destination", "origin", "currency").alias("currency"), of("destination", "origin", "amount").alias("units"),
        of("origin", "destination", "currency").alias("_paid_in"), of("origin", "destination", "amount").alias("_paid"))
    coins = assets.filter("type = 'CRYPTO'").select(F.col("id").alias("currency"))
    trades = book.usd(trades.filter("units > 0").join(coins, "currency", "left_semi"), "_paid", "_paid_in", "created_at", "usd").filter("usd IS NOT NULL")
    side = lambda wanted, name: F.when(F.col("side") == wanted, F.col("units")).otherwise(0).cast("decimal(18,4)").alias(name)
    return trades.select("id", *_KEY, "created_at", side("BUY", "bought"), side("SELL", "sold"), "usd")


def _cost_of_first(edges: DataFrame, buys: DataFrame) -> DataFrame:
    """What the first ``at`` units that a user bought of a coin cost: every edge with its ``cost``.

    The purchase that holds unit ``at`` is looked up by day first, among the few days on which the user bought the
    coin, then among that day's purchases, so a user with very many trades is spread over their days.
    """
    days = buys.groupBy(*_KEY, F.to_date("created_at").alias("day")).agg(F.max("b").alias("last"))
    days = days.groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("last", "day"))).alias("days"))
    day = F.filter("days", lambda d: d["last"] >= F.col("at"))[0]["day"]
    asked = edges.join(days, _KEY).select(*_KEY, day.alias("day"), F.col("at").alias("b"), "id", "end", F.lit(None).alias("lot"))
    lots = buys.select(*_KEY, F.to_date("created_at").alias("day"), "b", F.lit(None).alias("id"), F.lit(None).alias("end"), F.struct("b", "bought", "usd", "spent").alias("lot"))
    downwards = Window.partitionBy(*_KEY, "day").orderBy(F.desc("b")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.unionByName(lots).withColumn("lot", F.last("lot", True).over(downwards)).filter("id IS NOT NULL")
    unused = ((F.col("lot.b") - F.col("b")).cast("decimal(18,4)") / F.col("lot.bought")).cast("decimal(22,20)")
    # Narrow types, so that the result keeps 17 decimals and is rounded only once.
    return found.select("id", "end", (F.col("lot.spent").cast("decimal(24,4)") - F.col("lot.usd") * unused).alias("cost"))


def crypto_gains(trades: DataFrame) -> DataFrame:
    """One row per sale: units, those no earlier purchase covers (they cost nothing), proceeds, cost of the units used up, and gain.

    A user's purchases of a coin are laid end to end, and covered sales use them up from the start. Units sold without cover so far are the
    greatest lead of all sales over all purchases at any time before; what is left of a sale covers a stretch of the
    line, whose cost is that of all units up to its end minus that of all up to its start. No sale is paired with purchases.
    """
    rows = running_sum(trades, _KEY, "created_at", "bought", "b", ["id"])
    rows = running_sum(rows, _KEY, "created_at", "sold", "s", ["id"]).withColumn("lead", F.col("s") - F.col("b"))
    rows = running_max_before(rows, _KEY, "created_at", "lead", "_led", ["id"])
    before = F.greatest(F.coalesce("_led", F.lit(0)), F.lit(0))
    rows = rows.withColumn("_open", before).withColumn("uncovered", F.greatest(F.col("lead") - F.col("_open"), F.lit(0)))
    sales = rows.filter("sold > 0").withColumn("_to", F.col("s") - F.col("_open") - F.col("uncovered"))
    sales = sales.withColumn("_from", F.col("_to") - (F.col("sold") - F.col("uncovered")))

    buys = running_sum(rows.filter("bought > 0").select("id", *_KEY, "created_at", "bought", "usd", "b"), _KEY, "created_at", "usd", "spent", ["id"])
    ends = F.explode(F.array(F.struct(F.lit(1).alias("end"), F.col("_to").alias("at")), F.struct(F.lit(-1).alias("end"), F.col("_from").alias("at"))))
    edges = sales.select("id", *_KEY, ends.alias("e")).select("id", *_KEY, "e.*").filter("at > 0")
    cost = _cost_of_first(edges, buys).groupBy("id").agg(F.sum(F.when(F.col("end") > 0, F.col("cost")).otherwise(-F.col("cost"))).alias("_cost"))
    out = sales.join(cost, "id", "left").withColumn("cost_usd", money(F.coalesce("_cost", F.lit(0))))
    dec = lambda c, name: F.col(c).cast("decimal(18,4)").alias(name)
    return out.select(F.col("id").alias("operation_id"), *_KEY, F.col("created_at").alias("sold_at"), dec("sold", "units"), dec("uncovered", "uncovered_units"),
                      dec("usd", "proceeds_usd"), "cost_usd", (F.col("usd") - F.col("cost_usd")).cast("decimal(18,4)").alias("gain_usd"))
