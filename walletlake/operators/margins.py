"""Revenue lines, costs and contribution margin per operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.functions.core import json_str, money, month_start
from walletlake.operators import finance
from walletlake.operators.closing import card_fees
from walletlake.operators.ledger import parallel_valuation
from walletlake.operators.rates import RateBook, attach_market_rate, broadcast_if_small, market_rates
from walletlake.sources.tables import latest_card_rows, live_operations

REVENUE_COLUMNS = ["revenue_id", "stream", "source_id", "operation_id", "product", "monetised_user_id", "currency", "gross",
                   "discount", "net", "gross_usd", "discount_usd", "net_usd", "revenue_at"]

# Commission kept by the wallet on airtime and data bundles, by network (percent of face value).
DEFAULT_COMMISSIONS = [("net_a", 4.0), ("net_b", 5.0), ("net_c", 6.0)]
# Commission paid by billers, by biller (percent of the bill); unlisted billers earn nothing known.
DEFAULT_BILLER_RATES = [("net_fibre", 1.5), ("tv_plus", 2.0)]


def commission_table(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or DEFAULT_COMMISSIONS, "network string, commission_pct double")


def biller_table(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or DEFAULT_BILLER_RATES, "biller string, rate_pct double")


def _line(df: DataFrame, stream, source_id, operation_id, product, user, currency, gross, discount, at) -> DataFrame:
    return df.select(F.lit(stream).alias("stream") if isinstance(stream, str) else stream.alias("stream"),
                     source_id.cast("string").alias("source_id"), operation_id.alias("operation_id"), product.alias("product"),
                     user.alias("monetised_user_id"), currency.alias("currency"),
                     gross.cast("decimal(18,4)").alias("gross"), discount.cast("decimal(18,4)").alias("discount"),
                     at.alias("revenue_at"))


def revenue_lines(operations: DataFrame, transfers: DataFrame, cards: DataFrame, book: RateBook,
                  billers: DataFrame, current_cards: DataFrame | None = None) -> DataFrame:
    """Revenue streams in one schema (gross, discount, net, local and USD, monetised user):
    airtime, data, crypto buys, FX fees, flat fees, stock-trading fees, percentage fees,
    bill commissions, card interchange and card processing fees. The key is a hash of stream and
    source id. ``operation_id`` is the operation, or card transaction, that earned the line.
    ``current_cards`` are the latest card rows where the caller has them already."""
    current_cards = current_cards or cards
    sales = finance.sales_revenue(operations, book)
    ops = live_operations(operations).select(F.col("id").alias("_oid"), "created_at")
    sales = sales.join(ops, sales["operation_id"] == ops["_oid"])
    parts = [_line(sales, F.when(F.col("stream") == "CRYPTO_TRADE", "CRYPTO_BUY").otherwise(F.col("stream")),
                   F.col("operation_id"), F.col("operation_id"), F.col("stream"), F.col("user_id"), F.col("currency"), F.col("gross"),
                   F.col("discount"), F.col("created_at"))]
    fx = finance.fx_revenue(transfers, operations, book, keep_operation=True)
    parts.append(_line(fx, "FX_FEE", F.col("transfer_id"), F.col("operation_id"), F.lit("TRANSFER"), F.col("monetised_user_id"),
                       F.col("currency"), F.col("fx_fee"), F.lit(0), F.col("created_at")))
    # One operation names a transfer; if several do, the smallest id earns its fees.
    settled = finance.settled_unreversed(operations).groupBy(F.col("transfer_id").alias("_tid")).agg(
        F.min(F.struct(F.col("id").alias("_oid"), "product", F.col("user_id").alias("_payer"))).alias("_op")).select("_tid", "_op.*")
    flat = transfers.filter(F.coalesce(F.col("flat_fee_amount"), F.lit(0)) > 0).join(
        settled, F.col("id") == F.col("_tid"))
    parts.append(_line(flat, F.when(F.col("product") == "STOCK_TRADE", "STOCK_TRADING_FEE").otherwise("FLAT_FEE"),
                       F.col("id"), F.col("_oid"), F.col("product"), F.col("_payer"),
                       F.coalesce("flat_fee_currency", "origin_currency"), F.col("flat_fee_amount"), F.lit(0),
                       F.col("created_at")))
    fees = finance.fee_collections(transfers, book).filter((F.col("fee_kind") == "PERCENTAGE") & F.col("is_revenue"))
    fees = fees.join(settled, fees["transfer_id"] == settled["_tid"]) \
        .join(transfers.select(F.col("id").alias("_t2"), F.col("created_at").alias("_at")), F.col("transfer_id") == F.col("_t2"))
    parts.append(_line(fees, "PERCENTAGE_FEE", F.concat_ws(":", F.col("transfer_id").cast("string"), F.col("fee_index").cast("string")),
                       F.col("_oid"), F.col("product"), F.col("_payer"), F.col("currency"), F.col("debited_amount"), F.lit(0), F.col("_at")))
    bills = finance.settled_unreversed(operations).filter(F.col("product") == "BILL") \
        .withColumn("_biller", json_str("details", "biller"))
    bills = bills.join(F.broadcast(billers), F.col("_biller") == F.col("biller"))
    parts.append(_line(bills, "BILL_COMMISSION", F.col("id"), F.col("id"), F.col("product"), F.col("user_id"), F.col("currency"),
                       money(F.col("amount") * F.col("rate_pct") / 100), F.lit(0), F.col("created_at")))
    spend = finance.card_spend_revenue(current_cards)
    card_rows = latest_card_rows(current_cards).select(F.col("id").alias("_cid"), "timestamp")
    spend = spend.join(card_rows, spend["id"] == card_rows["_cid"])
    parts.append(_line(spend, "CARD_INTERCHANGE", F.col("id"), F.col("id"), F.lit("CARD"), F.col("user_id"), F.lit("USD"),
                       F.col("revenue_usd"), F.lit(0), F.col("timestamp")))
    fees = card_fees(cards)
    parts.append(_line(fees, "CARD_PROCESSING_FEES", F.col("id"), F.col("id"), F.lit("CARD"), F.col("user_id"), F.col("currency"),
                       F.col("amount"), F.lit(0), F.col("timestamp")))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    lines = lines.withColumn("net", (F.col("gross") - F.col("discount")).cast("decimal(18,4)"))
    lines = book.attach(lines, "currency", "revenue_at", {"_r": "asof"})
    return lines.select(
        F.md5(F.concat_ws("|", "stream", "source_id")).alias("revenue_id"), "stream", "source_id", "operation_id", "product",
        "monetised_user_id", "currency", "gross", "discount", "net",
        money(F.col("gross") * F.col("_r")).alias("gross_usd"), money(F.col("discount") * F.col("_r")).alias("discount_usd"),
        money(F.col("net") * F.col("_r")).alias("net_usd"), "revenue_at")


def cost_lines(operations: DataFrame, cards: DataFrame, book: RateBook, tariffs: DataFrame,
               commissions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Costs per source in one long table: provider tariffs of cash movements, the network's
    share of airtime and data, the crypto bought for a crypto sale, and card issuer fees."""
    prov = finance.provider_costs(operations, book, tariffs).filter(F.col("cost_usd").isNotNull()).select(
        F.col("operation_id").alias("source_id"), F.lit("PROVIDER_FEE").alias("cost_type"),
        F.col("cost_usd").cast("decimal(18,4)").alias("cost_usd"))
    goods = finance.settled_unreversed(operations).filter(F.col("product").isin("AIRTIME", "DATA")) \
        .withColumn("_net", json_str("details", "network"))
    goods = goods.join(F.broadcast(commissions), F.col("_net") == F.col("network"), "left")
    goods = book.usd(goods, "amount", "currency", "created_at", "_usd")
    goods = goods.select(F.col("id").alias("source_id"), F.lit("NETWORK_COST").alias("cost_type"),
                         money(F.col("_usd") * (1 - F.coalesce("commission_pct", F.lit(0.0)) / 100)).alias("cost_usd"))
    crypto = finance.settled_unreversed(operations).filter((F.col("product") == "CRYPTO_TRADE") & (F.col("side") == "BUY"))
    t = transfers.select(F.col("id").alias("_tid"), "destination_currency", "destination_amount", F.col("created_at").alias("_tat"))
    crypto = book.usd(crypto.join(t, F.col("transfer_id") == F.col("_tid")), "destination_amount",
                      "destination_currency", "_tat", "_dusd")
    crypto = crypto.select(F.col("id").alias("source_id"), F.lit("CRYPTO_COST").alias("cost_type"),
                           F.col("_dusd").alias("cost_usd"))
    card = finance.card_costs(cards).select(F.col("id").alias("source_id"), F.lit("CARD_ISSUER_FEE").alias("cost_type"),
                                            "cost_usd")
    return prov.unionByName(goods).unionByName(crypto).unionByName(card)


def contribution_margin(revenue: DataFrame, costs: DataFrame, volume: DataFrame) -> DataFrame:
    """Per operation (or card transaction): FX revenue, product revenue, costs and the
    FX, product and total contribution margin, with the operation's processed volume. Rows are keyed by
    ``source_id``, the id of the operation or card transaction; fees of a transfer count for its operation."""
    r = revenue.groupBy(F.col("operation_id").alias("source_id"), "stream").agg(F.sum("net_usd").alias("_v"))
    per_src = r.groupBy("source_id").agg(
        F.coalesce(F.sum(F.when(F.col("stream") == "FX_FEE", F.col("_v"))), F.lit(0)).alias("fx_revenue_usd"),
        F.coalesce(F.sum(F.when(F.col("stream") != "FX_FEE", F.col("_v"))), F.lit(0)).alias("product_revenue_usd"))
    c = costs.groupBy("source_id").agg(F.sum("cost_usd").alias("cost_usd"))
    j = per_src.join(c, "source_id", "full").join(
        volume.select(F.col("operation_id").alias("source_id"), F.col("total_volume_usd").alias("volume_usd")),
        "source_id", "left")
    fx = F.coalesce("fx_revenue_usd", F.lit(0))
    prod = F.coalesce("product_revenue_usd", F.lit(0))
    cost = F.coalesce("cost_usd", F.lit(0))
    return j.select("source_id", "volume_usd", fx.cast("decimal(18,4)").alias("fx_revenue_usd"),
                    prod.cast("decimal(18,4)").alias("product_revenue_usd"), cost.cast("decimal(18,4)").alias("cost_usd"),
                    fx.cast("decimal(18,4)").alias("fx_cm_usd"), (prod - cost).cast("decimal(18,4)").alias("product_cm_usd"),
                    (fx + prod - cost).cast("decimal(18,4)").alias("total_cm_usd"))


def product_margin(revenue: DataFrame, costs: DataFrame) -> DataFrame:
    """Net revenue minus cost per operation for airtime, data, crypto buys and fee streams. The cost of the goods
    counts against the stream that sells them, never against a fee on the same operation."""
    streams = ["AIRTIME", "DATA", "CRYPTO_BUY", "FLAT_FEE", "STOCK_TRADING_FEE", "PERCENTAGE_FEE", "BILL_COMMISSION"]
    r = revenue.filter(F.col("stream").isin(*streams)).groupBy("operation_id", "stream").agg(
        F.sum("net_usd").alias("net_revenue_usd"))
    c = costs.filter(F.col("cost_type").isin("NETWORK_COST", "CRYPTO_COST")).groupBy(F.col("source_id").alias("_sid")).agg(
        F.sum("cost_usd").alias("cost_usd"))
    j = r.join(c, (F.col("operation_id") == F.col("_sid")) & F.col("stream").isin("AIRTIME", "DATA", "CRYPTO_BUY"), "left")
    return j.select("operation_id", "stream", "net_revenue_usd",
                    F.coalesce("cost_usd", F.lit(0)).cast("decimal(18,4)").alias("cost_usd"),
                    (F.col("net_revenue_usd") - F.coalesce("cost_usd", F.lit(0))).cast("decimal(18,4)").alias("margin_usd"))


def units_per_usd(df: DataFrame, book: RateBook, markets: DataFrame, currency: str, ts: str, name: str) -> DataFrame:
    """Units of ``currency`` per USD: the day's market rate when the currency has one, else
    the inverse of the official as-of rate."""
    out = attach_market_rate(df.withColumn(f"_{name}_d", F.to_date(ts)), markets, currency, f"_{name}_d", f"_{name}_m")
    out = book.attach(out, currency, ts, {f"_{name}_o": "asof"})
    return out.withColumn(name, F.coalesce(F.col(f"_{name}_m").cast("double"),
                                           F.lit(1.0) / F.col(f"_{name}_o").cast("double"))) \
        .drop(f"_{name}_d", f"_{name}_m", f"_{name}_o")


def fx_margin(transfers: DataFrame, operations: DataFrame, daily_rates: DataFrame, book: RateBook) -> DataFrame:
    """FX margin of each cross-currency transfer: (1 - customer rate / settlement rate) x
    origin amount before fees x origin rate; operating expense is the rest of FX revenue."""
    fx = finance.fx_revenue(transfers, operations, book).select(F.col("transfer_id").alias("_ft"), "fx_fee_usd")
    t = transfers.join(fx, transfers["id"] == fx["_ft"])
    markets = market_rates(daily_rates)
    t = units_per_usd(t, book, markets, "origin_currency", "created_at", "_o_upu")
    t = units_per_usd(t, book, markets, "destination_currency", "created_at", "_d_upu")
    t = book.attach(t, "origin_currency", "created_at", {"_orate": "asof"})
    settlement = F.col("_d_upu") / F.col("_o_upu")
    base = F.coalesce(F.col("quote.origin_amount_before_fees"), F.col("origin_amount")).cast("double")
    margin = (F.lit(1.0) - F.col("exchange_rate").cast("double") / settlement) * base * F.col("_orate").cast("double")
    return t.select(F.col("id").alias("transfer_id"), F.col("exchange_rate").cast("double").alias("customer_rate"),
                    settlement.alias("settlement_rate"), margin.alias("fx_margin_usd"),
                    F.col("fx_fee_usd").cast("double").alias("fx_revenue_usd"),
                    (F.col("fx_fee_usd").cast("double") - margin).alias("operating_expense_usd"))


def quote_waterfall(transfers: DataFrame, daily_rates: DataFrame, book: RateBook) -> DataFrame:
    """Per quote: amount debited, fees by side and type, amount credited, and the gain or
    loss (debited minus credited in USD) under official, mixed and market valuations."""
    t = transfers.filter(F.col("quote").isNotNull())
    def fee_sum(role, kind):
        return F.aggregate(F.filter("quote.fees", lambda f: (f["user_role"] == role) & (f["fee_type"] == kind)),
                           F.lit(0).cast("decimal(18,4)"), lambda acc, f: (acc + F.coalesce(f["debited_amount"], F.lit(0))).cast("decimal(18,4)"))
    sender_fees = F.aggregate(F.filter("quote.fees", lambda f: f["user_role"] == "SENDER"), F.lit(0).cast("decimal(18,4)"),
                              lambda acc, f: (acc + F.coalesce(f["debited_amount"], F.lit(0))).cast("decimal(18,4)"))
    recip_fees = F.aggregate(F.filter("quote.fees", lambda f: f["user_role"] == "RECIPIENT"), F.lit(0).cast("decimal(18,4)"),
                             lambda acc, f: (acc + F.coalesce(f["debited_amount"], F.lit(0))).cast("decimal(18,4)"))
    t = t.select("id", F.col("quote.quote_id").alias("quote_id"), "origin_currency", "destination_currency", "created_at",
                 (F.col("quote.origin_amount_before_fees") + sender_fees).cast("decimal(18,4)").alias("amount_debited"),
                 fee_sum("SENDER", "FLAT").alias("sender_flat_fee"), fee_sum("SENDER", "FX").alias("sender_fx_fee"),
                 recip_fees.alias("recipient_fees"),
                 (F.col("quote.destination_amount_before_fees") - recip_fees).cast("decimal(18,4)").alias("amount_credited"))
    markets = market_rates(daily_rates)
    t = book.attach(t, "origin_currency", "created_at", {"_or": "asof"})
    t = book.attach(t, "destination_currency", "created_at", {"_dr": "asof"})
    t = units_per_usd(t, book, markets, "origin_currency", "created_at", "_om")
    t = units_per_usd(t, book, markets, "destination_currency", "created_at", "_dm")
    deb_off = F.col("amount_debited").cast("double") * F.col("_or").cast("double")
    cred_off = F.col("amount_credited").cast("double") * F.col("_dr").cast("double")
    deb_mkt = F.col("amount_debited").cast("double") / F.col("_om")
    cred_mkt = F.col("amount_credited").cast("double") / F.col("_dm")
    return t.select(F.col("id").alias("transfer_id"), "quote_id", "amount_debited", "sender_flat_fee", "sender_fx_fee",
                    "recipient_fees", "amount_credited", (deb_off - cred_off).alias("gain_official_usd"),
                    (deb_off - cred_mkt).alias("gain_mixed_usd"), (deb_mkt - cred_mkt).alias("gain_market_usd"))


def crypto_economics(operations: DataFrame, transfers: DataFrame, daily_rates: DataFrame, book: RateBook,
                     assets: DataFrame) -> DataFrame:
    """Per settled crypto trade: asset and units, the customer's and the fair unit price,
    the spread gained, and the gap between official and market value of the fiat side."""
    crypto = assets.filter(F.col("type") == "CRYPTO").select(F.col("id").alias("_cid"))
    ops = finance.settled_unreversed(operations).filter(F.col("product") == "CRYPTO_TRADE") \
        .select(F.col("id").alias("operation_id"), "side", "user_id", "transfer_id")
    t = ops.join(transfers, ops["transfer_id"] == transfers["id"])
    buy = F.col("side") == "BUY"
    t = t.select("operation_id", "side", "user_id", "created_at",
                 F.when(buy, F.col("destination_currency")).otherwise(F.col("origin_currency")).alias("asset"),
                 F.when(buy, F.col("destination_amount")).otherwise(F.col("origin_amount")).alias("units"),
                 F.when(buy, F.col("origin_currency")).otherwise(F.col("destination_currency")).alias("fiat"),
                 F.when(buy, F.col("origin_amount")).otherwise(F.col("destination_amount")).alias("fiat_amount"))
    t = t.join(F.broadcast(crypto), F.col("asset") == F.col("_cid"), "left_semi").filter(F.col("units") > 0)
    t = book.usd(t, "fiat_amount", "fiat", "created_at", "fiat_usd")
    t = book.attach(t, "asset", "created_at", {"fair_unit_price_usd": "asof"})
    t = units_per_usd(t, book, market_rates(daily_rates), "fiat", "created_at", "_upu")
    cust = F.col("fiat_usd").cast("double") / F.col("units").cast("double")
    fair = F.col("fair_unit_price_usd").cast("double")
    spread = F.when(buy, cust - fair).otherwise(fair - cust) * F.col("units").cast("double")
    return t.select("operation_id", "user_id", "side", "asset", "units", "fiat", "fiat_amount", "fiat_usd",
                    cust.alias("customer_unit_price_usd"), fair.alias("fair_unit_price_usd"), spread.alias("spread_gain_usd"),
                    (F.col("fiat_usd").cast("double") - F.col("fiat_amount").cast("double") / F.col("_upu")).alias("parallel_gap_usd"))


def withdrawal_limit_users(operations: DataFrame, margin: DataFrame, book: RateBook, max_count: int = 25,
                           max_usd: float = 10000.0, days: int = 30) -> DataFrame:
    """User-months with ``max_count`` or more settled withdrawals or more than ``max_usd``
    withdrawn, whose contribution margin over the month's last ``days`` days is negative."""
    w = finance.settled_unreversed(operations).filter(F.col("product") == "WITHDRAWAL")
    w = book.usd(w, "amount", "currency", "created_at", "_usd").withColumn("month", month_start("created_at"))
    per = w.groupBy("user_id", "month").agg(F.count("*").alias("n_withdrawals"),
                                            F.sum("_usd").cast("decimal(18,4)").alias("withdrawal_usd"))
    per = per.filter((F.col("n_withdrawals") >= max_count) | (F.col("withdrawal_usd") > max_usd))
    # Margin rows are summed per (user, month) over the month's last ``days`` days before
    # they meet the flagged user-months, so a heavy user costs one row per month, not one
    # row per operation in a single join task.
    live = live_operations(operations).select(F.col("id").alias("_op"), F.col("user_id").alias("_u"), "created_at")
    # A row can fall in the window of its own month and, when ``days`` is longer than the next
    # month, in that month's window too; both candidates are checked.
    m = margin.select("source_id", "total_cm_usd").join(live, F.col("source_id") == F.col("_op"))
    own = month_start("created_at")
    m = m.select("_u", "total_cm_usd", F.to_date("created_at").alias("_d"),
                 F.explode(F.array(own, F.add_months(own, 1))).alias("month"))
    end = F.add_months(F.col("month"), 1)
    m = m.filter((F.col("_d") < end) & (F.col("_d") >= F.date_sub(end, days))) \
        .groupBy(F.col("_u").alias("user_id"), "month").agg(F.sum("total_cm_usd").alias("_cm"))
    out = per.join(m, ["user_id", "month"], "left").select(
        "user_id", "month", "n_withdrawals", "withdrawal_usd",
        F.coalesce("_cm", F.lit(0)).cast("decimal(18,4)").alias("margin_30d_usd"))
    return out.filter(F.col("margin_30d_usd") < 0)


# -- revenue details ------------------------------------------------------------------------------

# Streams whose source is a transfer id (percentage fees add ":<fee index>").
TRANSFER_STREAMS = ["FX_FEE", "FLAT_FEE", "STOCK_TRADING_FEE", "PERCENTAGE_FEE"]
# Streams whose parallel gain is the origin minus the destination parallel value.
PARALLEL_GAIN_STREAMS = ["FX_FEE", "CRYPTO_BUY"]


def settlement_rates(transfers: DataFrame, daily_rates: DataFrame, book: RateBook) -> DataFrame:
    """Settlement rate (destination units per origin unit) per currency pair and day that
    transfers use: market units per USD of each side that day (the inverse official rate at
    the day's start for a currency without a market series). A day missing from a market
    series carries the pair's latest earlier rate, with the date it was set.

    The fill runs over one row per (pair, day), a table as large as pairs times days rather
    than as the transfers, so its per-pair window stays small whatever the pair's volume."""
    pairs = transfers.select("origin_currency", "destination_currency", F.to_date("created_at").alias("day")).distinct()
    markets = market_rates(daily_rates)
    series = daily_rates.select(F.col("currency").alias("_sc")).distinct().withColumn("_has", F.lit(True))
    side = pairs
    for name in ("origin", "destination"):
        ccy = f"{name}_currency"
        side = side.join(series.withColumnRenamed("_sc", f"_{name}_sc").withColumnRenamed("_has", f"_{name}_has"),
                         F.col(ccy) == F.col(f"_{name}_sc"), "left")
        side = attach_market_rate(side, markets, ccy, "day", f"_{name}_m")
        side = book.attach(side, ccy, F.to_timestamp("day"), {f"_{name}_o": "asof"})
        upu = F.when(F.col(f"_{name}_has"), F.col(f"_{name}_m").cast("double")) \
            .otherwise(F.lit(1.0) / F.col(f"_{name}_o").cast("double"))
        side = side.withColumn(f"_{name}_upu", upu)
    rate = F.col("_destination_upu") / F.col("_origin_upu")
    side = side.select("origin_currency", "destination_currency", "day", rate.alias("_rate"))
    w = Window.partitionBy("origin_currency", "destination_currency").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return side.select("origin_currency", "destination_currency", "day",
                       F.last("_rate", ignorenulls=True).over(w).alias("settlement_rate"),
                       F.last(F.when(F.col("_rate").isNotNull(), F.col("day")), ignorenulls=True).over(w)
                       .alias("settlement_rate_date"))


def revenue_details(lines: DataFrame, operations: DataFrame, transfers: DataFrame, daily_rates: DataFrame,
                    book: RateBook) -> DataFrame:
    """Revenue lines with their transfer: currency pair, the day's settlement rate (carried
    forward over missing market days), both sides' parallel USD values and, for FX and
    crypto lines, the parallel gain (origin minus destination parallel value)."""
    ops = live_operations(operations).select(F.col("id").alias("_op"), F.col("transfer_id").alias("_op_t"))
    from_source = F.split(F.col("source_id"), ":")[0].try_cast("bigint")
    l = lines.join(ops, F.col("source_id") == F.col("_op"), "left")
    l = l.withColumn("transfer_id", F.when(F.col("stream").isin(*TRANSFER_STREAMS), from_source).otherwise(F.col("_op_t"))) \
        .drop("_op", "_op_t")
    t = transfers.select(F.col("id").alias("_t"), "origin_currency", "destination_currency",
                         F.to_date("created_at").alias("_day"))
    par = parallel_valuation(transfers, daily_rates, book).withColumnRenamed("transfer_id", "_pt")
    rates = settlement_rates(transfers, daily_rates, book).select(
        F.col("origin_currency").alias("_ro"), F.col("destination_currency").alias("_rd"), F.col("day").alias("_rday"),
        "settlement_rate", "settlement_rate_date")
    rates = broadcast_if_small(rates, rates.count())
    j = l.join(t, F.col("transfer_id") == F.col("_t"), "left").join(par, F.col("transfer_id") == F.col("_pt"), "left")
    j = j.join(rates, (F.col("origin_currency") == F.col("_ro")) & (F.col("destination_currency") == F.col("_rd"))
               & (F.col("_day") == F.col("_rday")), "left")
    gain = F.when(F.col("stream").isin(*PARALLEL_GAIN_STREAMS),
                  (F.col("origin_parallel_usd") - F.col("destination_parallel_usd")).cast("decimal(18,4)"))
    return j.select(*lines.columns, "transfer_id", "origin_currency", "destination_currency",
                    F.concat_ws("-", "origin_currency", "destination_currency").alias("currency_pair"),
                    "settlement_rate", "settlement_rate_date", "origin_parallel_usd", "destination_parallel_usd",
                    gain.alias("parallel_gain_usd"))
