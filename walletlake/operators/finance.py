"""Volume, revenue, fees, costs and value segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.functions.core import json_str, money, month_start, safe_ratio
from walletlake.operators.quantiles import exact_quantiles
from walletlake.operators.rates import RateBook
from walletlake.operators.windows import running_sum
from walletlake.session import use_checkpoints
from walletlake.sources.tables import customer_postings, latest_card_rows, live_operations

CRYPTO_ASSETS = ["BTC", "ETH", "USDC"]
REWARD_PRODUCTS = ["CASHBACK", "REFERRAL_BONUS"]


def settled_unreversed(operations: DataFrame) -> DataFrame:
    """Live operations that settled and were not reversed."""
    return live_operations(operations).filter(
        (F.col("status") == "SETTLED") & F.col("reverse_transfer_id").isNull())


def posting_claims(operations: DataFrame, transfers: DataFrame) -> DataFrame:
    """(journal, live operation) claims: an operation claims its own journal (kind 0) and the
    journal of its reversal transfer (kind 1)."""
    live = live_operations(operations).select(
        F.col("id").alias("operation_id"), "product", "status", "reverse_transfer_id",
        F.col("journal_id").alias("_own_j"))
    own = live.withColumn("claim_journal", F.col("_own_j")).withColumn("claim_kind", F.lit(0))
    tj = transfers.select(F.col("id").alias("_tid"), F.col("journal_id").alias("claim_journal"))
    rev = live.filter(F.col("reverse_transfer_id").isNotNull()) \
        .join(tj, F.col("reverse_transfer_id") == F.col("_tid")).drop("_tid") \
        .withColumn("claim_kind", F.lit(1))
    return own.unionByName(rev).drop("_own_j")


def _claimed_postings(entries: DataFrame, operations: DataFrame, transfers: DataFrame) -> DataFrame:
    posts = customer_postings(entries)
    claims = posting_claims(operations, transfers)
    joined = posts.join(claims, posts["journal_id"] == claims["claim_journal"])
    # A posting claimed twice keeps its own-journal operation first.
    best = F.min(F.struct("claim_kind", "operation_id", "product", "status", "reverse_transfer_id")).alias("_c")
    cols = [c for c in posts.columns]
    return joined.groupBy(*cols).agg(best).select(*cols, "_c.*")


def itemize_volume(entries: DataFrame, operations: DataFrame, transfers: DataFrame,
                   book: RateBook) -> DataFrame:
    """Absolute USD volume per claimed customer posting, and the volume that counts after
    failed, reversed and non-crypto-side trade activity is set to zero."""
    posts = _claimed_postings(entries, operations, transfers)
    posts = book.usd(posts, F.abs("amount"), "currency", "timestamp", "volume_usd")
    valid = (F.col("status") == "SETTLED") & F.col("reverse_transfer_id").isNull() \
        & ~((F.col("product") == "CRYPTO_TRADE") & ~F.col("currency").isin(*CRYPTO_ASSETS))
    return posts.select(F.col("id").alias("ledger_entry_id"), "operation_id", "product", "user_id",
                        "volume_usd",
                        F.when(valid, F.col("volume_usd")).otherwise(F.lit(0)).cast("decimal(18,4)")
                        .alias("adjusted_volume_usd"))


def operation_volume(entries: DataFrame, operations: DataFrame, book: RateBook) -> DataFrame:
    """Debit side plus credit side in USD per live operation, from the postings of its own
    journal; a user-to-user payment therefore counts twice."""
    posts = customer_postings(entries)
    live = live_operations(operations).select(F.col("id").alias("operation_id"), "product",
                                              F.col("journal_id").alias("_j"))
    posts = posts.join(live, posts["journal_id"] == live["_j"])
    posts = book.usd(posts, "amount", "currency", "timestamp", "usd")
    agg = posts.groupBy("operation_id", "product").agg(
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.abs("usd"))), F.lit(0)).alias("_d"),
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.abs("usd"))), F.lit(0)).alias("_c"))
    return agg.select("operation_id", "product",
                      F.col("_d").cast("decimal(18,4)").alias("debit_volume_usd"),
                      F.col("_c").cast("decimal(18,4)").alias("credit_volume_usd"),
                      (F.col("_d") + F.col("_c")).cast("decimal(18,4)").alias("total_volume_usd"))


def sales_revenue(operations: DataFrame, book: RateBook) -> DataFrame:
    """Airtime (face value less its discount), data bundles and crypto buys of settled,
    unreversed operations: gross, discount and net, with net in USD."""
    ops = settled_unreversed(operations).filter(
        F.col("product").isin("AIRTIME", "DATA")
        | ((F.col("product") == "CRYPTO_TRADE") & (F.col("side") == "BUY")))
    pct = F.coalesce(json_str("details", "discount_pct").cast("double"), F.lit(0.0))
    discount = F.when(F.col("product") == "AIRTIME", money(F.col("amount").cast("double") * pct / 100)) \
        .otherwise(F.lit(0).cast("decimal(18,4)"))
    ops = ops.withColumn("gross", F.col("amount")).withColumn("discount", discount) \
        .withColumn("net", (F.col("gross") - F.col("discount")).cast("decimal(18,4)"))
    ops = book.usd(ops, "net", "currency", "created_at", "net_usd")
    return ops.select(F.col("id").alias("operation_id"), F.col("product").alias("stream"), "user_id",
                      "currency", "gross", "discount", "net", "net_usd")


def fx_revenue(transfers: DataFrame, operations: DataFrame, book: RateBook, keep_operation: bool = False) -> DataFrame:
    """FX fee per settled cross-currency transfer of a settled, unreversed operation: the
    quoted FX fee when present, else the fee percentage of the origin amount. With
    ``keep_operation`` also the id of that operation."""
    ops = settled_unreversed(operations).groupBy("transfer_id").agg(
        F.min(F.struct("id", "user_id", "counterparty_id")).alias("_op"))
    t = transfers.filter((F.col("origin_currency") != F.col("destination_currency"))
                         & (F.col("status") == "SETTLED"))
    t = t.join(ops, t["id"] == ops["transfer_id"])
    fx = F.try_element_at(F.filter("quote.fees", lambda f: f["fee_type"] == "FX"), F.lit(1))
    t = t.withColumn("_fx", fx)
    fee = F.coalesce(F.col("_fx.debited_amount"),
                     money(F.col("exchange_rate_fee_percentage") / 100 * F.col("origin_amount")))
    t = t.withColumn("fx_fee", fee.cast("decimal(18,4)"))
    t = book.usd(t, "fx_fee", "origin_currency", "created_at", "fx_fee_usd")
    payer = F.when(F.col("_fx.user_role") == "RECIPIENT", F.col("_op.counterparty_id")) \
        .otherwise(F.col("_op.user_id"))
    return t.select(F.col("id").alias("transfer_id"), payer.alias("monetised_user_id"),
                    F.col("origin_currency").alias("currency"), "fx_fee", "fx_fee_usd", "created_at",
                    *[F.col("_op.id").alias("operation_id")] * keep_operation)


def fee_collections(transfers: DataFrame, book: RateBook) -> DataFrame:
    """One row per quoted fee: kind (FX, FLAT or PERCENTAGE), USD value and revenue flag."""
    t = transfers.filter(F.col("quote").isNotNull()).select(
        F.col("id").alias("transfer_id"), F.col("quote.quote_id").alias("quote_id"), "status",
        "created_at", F.posexplode("quote.fees").alias("fee_index", "_f"))
    kind = F.when(F.col("_f.fee_type") == "FX", "FX") \
        .when(F.coalesce(F.col("_f.flat_fee_amount") == F.col("_f.debited_amount"), F.lit(False)), "FLAT") \
        .otherwise("PERCENTAGE")
    t = t.select("transfer_id", "quote_id", F.col("fee_index").cast("int"), "status", "created_at",
                 F.col("_f.user_role").alias("user_role"), kind.alias("fee_kind"),
                 F.col("_f.currency").alias("currency"), F.col("_f.debited_amount").alias("debited_amount"))
    t = book.usd(t, "debited_amount", "currency", "created_at", "debited_usd")
    return t.select("transfer_id", "quote_id", "fee_index", "user_role", "fee_kind", "currency",
                    "debited_amount", "debited_usd", (F.col("status") == "SETTLED").alias("is_revenue"))


# Tiered provider tariffs: (provider, low_usd, high_usd, fixed_usd, pct, capped_pct, cap_usd).
DEFAULT_TARIFFS = [
    ("card_gw", 0.0, 1e12, 0.30, 2.9, None, None),
    ("bank_xfer", 0.0, 1000.0, 0.50, None, 0.5, 100.0),
    ("bank_xfer", 1000.0, 1e12, 1.00, None, 0.5, 100.0),
    ("mm_alpha", 0.0, 100.0, 0.10, 1.0, None, None),
    ("mm_alpha", 100.0, 1e12, 0.25, 0.75, None, None),
    ("mm_beta", 0.0, 1e12, None, 1.5, 0.5, 25.0),
]


def tariff_table(spark: SparkSession, rows=None) -> DataFrame:
    schema = ("provider string, low_usd double, high_usd double, fixed_usd double, pct double, "
              "capped_pct double, cap_usd double")
    return spark.createDataFrame(rows if rows is not None else DEFAULT_TARIFFS, schema)


def provider_costs(operations: DataFrame, book: RateBook, tariffs: DataFrame) -> DataFrame:
    """Cost of every deposit or withdrawal attempt with a provider reference, from the tier
    of its provider's tariff that covers the USD amount (NULL when no tier covers it)."""
    ops = live_operations(operations).filter(
        F.col("product").isin("DEPOSIT", "WITHDRAWAL") & F.col("provider_reference").isNotNull())
    ops = book.usd(ops, "amount", "currency", "created_at", "amount_usd")
    tiers = F.broadcast(tariffs.withColumnRenamed("provider", "_tp"))
    amt = F.col("amount_usd").cast("double")
    j = ops.join(tiers, (F.col("provider") == F.col("_tp")) & (amt >= F.col("low_usd")) & (amt < F.col("high_usd")), "left")
    # A cap limits the capped percentage and costs nothing where the tier has none.
    capped = F.when(F.col("capped_pct").isNotNull(), F.least(amt * F.col("capped_pct") / 100, F.col("cap_usd")))
    cost = (F.coalesce("fixed_usd", F.lit(0.0)) + amt * F.coalesce("pct", F.lit(0.0)) / 100 + F.coalesce(capped, F.lit(0.0)))
    return j.select(F.col("id").alias("operation_id"), "provider", "amount_usd",
                    F.when(F.col("_tp").isNotNull(), cost).alias("cost_usd"))


def card_costs(cards: DataFrame, first_use: float = 0.25, first_of_month: float = 0.10,
               decline: float = 0.45, per_txn: float = 0.035) -> DataFrame:
    """Issuer cost per card transaction. First rows per card and per card-month come from
    grouped minima, so a busy card never lands in one window partition."""
    rows = latest_card_rows(cards).withColumn("_m", month_start("timestamp"))
    first_card = rows.groupBy("card_id").agg(F.min(F.struct("timestamp", "id")).alias("_f")) \
        .select(F.col("_f.id").alias("_fc_id"))
    first_month = rows.groupBy("card_id", "_m").agg(F.min(F.struct("timestamp", "id")).alias("_f")) \
        .select(F.col("_f.id").alias("_fm_id"))
    j = rows.join(first_card, rows["id"] == first_card["_fc_id"], "left") \
        .join(first_month, rows["id"] == first_month["_fm_id"], "left")
    cost = (F.lit(per_txn) + F.when(F.col("_fc_id").isNotNull(), first_use).otherwise(0)
            + F.when(F.col("_fm_id").isNotNull(), first_of_month).otherwise(0)
            + F.when(F.col("type") == "DECLINE", decline).otherwise(0))
    return j.select("id", "card_id", "timestamp", money(cost).alias("cost_usd"))


def allocate_monthly_cost(operations: DataFrame, transfers: DataFrame, book: RateBook,
                          volume_share: float = 0.004, revenue_share: float = 0.4,
                          floor_usd: float = 10000.0) -> DataFrame:
    """Monthly brokerage cost, the greatest of a volume share, a revenue share and a floor,
    split evenly over the month's settled, unreversed stock trades."""
    trades = settled_unreversed(operations).filter(F.col("product") == "STOCK_TRADE") \
        .withColumn("month", month_start("created_at"))
    trades = book.usd(trades, "amount", "currency", "created_at", "_vol")
    fees = transfers.select(F.col("id").alias("_tid"), "flat_fee_amount",
                            F.coalesce("flat_fee_currency", "origin_currency").alias("_fee_ccy"))
    trades = trades.join(fees, trades["transfer_id"] == fees["_tid"], "left")
    trades = book.usd(trades, "flat_fee_amount", "_fee_ccy", "created_at", "_rev")
    monthly = trades.groupBy("month").agg(
        F.coalesce(F.sum("_vol"), F.lit(0)).cast("double").alias("_v"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("_r"), F.count("*").alias("_n"))
    monthly = monthly.withColumn("monthly_cost_usd", F.greatest(
        F.col("_v") * volume_share, F.col("_r") * revenue_share, F.lit(floor_usd)))
    return trades.select(F.col("id").alias("operation_id"), "month").join(monthly, "month").select(
        "operation_id", "month", "monthly_cost_usd",
        (F.col("monthly_cost_usd") / F.col("_n")).alias("cost_per_trade_usd"))


def card_spend_revenue(cards: DataFrame, share: float = 0.0475) -> DataFrame:
    """Interchange revenue on each cleared card spend (cards are USD)."""
    rows = latest_card_rows(cards).filter((F.col("type") == "SPEND") & (F.col("status") == "CLEARED"))
    return rows.select("id", "user_id", F.to_date("timestamp").alias("spend_date"),
                       money(F.col("amount") * F.lit(share).cast("decimal(10,6)")).alias("revenue_usd"))


def whales(fx: DataFrame, share: float = 0.8) -> DataFrame:
    """Per month, users ordered by FX revenue (largest first, then user id) whose cumulative
    share, their own revenue included, stays within ``share``.

    The cumulative sum is a two-phase running sum bucketed by order of magnitude of revenue,
    so a month's users are spread over many window partitions.
    """
    rev = fx.filter(F.col("monetised_user_id").isNotNull()) \
        .groupBy(month_start("created_at").alias("month"),
                 F.col("monetised_user_id").alias("user_id")) \
        .agg(F.sum("fx_fee_usd").cast("decimal(18,4)").alias("revenue_usd")) \
        .filter(F.col("revenue_usd") > 0)
    rev = rev.withColumn("_ord", -F.col("revenue_usd"))
    bucket = -F.floor(F.log2(F.col("revenue_usd").cast("double")) * 8)
    cum = running_sum(rev, ["month"], "_ord", "revenue_usd", "_cum", tie_cols=["user_id"], bucket=bucket)
    totals = rev.groupBy("month").agg(F.sum("revenue_usd").alias("_tot"))
    out = cum.join(totals, "month").withColumn(
        "cumulative_share", F.col("_cum").cast("double") / F.col("_tot").cast("double"))
    return out.select("month", "user_id", "revenue_usd", "cumulative_share",
                      (F.col("cumulative_share") <= share).alias("is_whale"))


def lifetime_volume(operations: DataFrame, book: RateBook) -> DataFrame:
    """Lifetime USD volume and distinct journals per user, split into rewards and the rest."""
    ops = settled_unreversed(operations)
    ops = book.usd(ops, "amount", "currency", "created_at", "usd")
    is_reward = F.col("product").isin(*REWARD_PRODUCTS)
    agg = ops.groupBy("user_id").agg(
        F.coalesce(F.sum("usd"), F.lit(0)).alias("_t"),
        F.coalesce(F.sum(F.when(is_reward, F.col("usd"))), F.lit(0)).alias("_r"),
        F.count_distinct("journal_id").alias("n_journals"),
        F.count_distinct(F.when(is_reward, F.col("journal_id"))).alias("n_reward_journals"))
    return agg.select(
        "user_id", F.col("_t").cast("decimal(18,4)").alias("total_usd"),
        F.col("_r").cast("decimal(18,4)").alias("reward_usd"),
        (F.col("_t") - F.col("_r")).cast("decimal(18,4)").alias("non_reward_usd"),
        "n_journals", "n_reward_journals",
        (F.lit(100.0) * safe_ratio(F.col("_r"), F.col("_t"))).alias("reward_share"))


SEGMENTS = ["Invalid User", "Tier_0 User", "Non-activated User", "Low Value", "Middle Base",
            "High Base", "Slight Outlier", "Outlier Base", "Top User"]
HIGH_VALUE_SEGMENTS = ["High Base", "Slight Outlier", "Outlier Base", "Top User"]


def value_segments(users: DataFrame, volume: DataFrame) -> DataFrame:
    """Segment users by lifetime USD volume at the interpolated quartiles and the
    Q3 + 1.5 IQR fence, splitting outliers again at their own quartiles.

    Quartiles are exact, found without one task that holds all volumes; each pass is a scalar subquery evaluated once.
    """
    u = users.filter(~F.coalesce("is_internal", F.lit(False))).select(
        F.col("id").alias("user_id"), "is_deleted", "tier")
    v = u.join(volume.select("user_id", "total_usd"), "user_id", "left") \
        .withColumn("volume_usd", F.coalesce("total_usd", F.lit(0)).cast("decimal(18,4)")) \
        .withColumn("_v", F.col("volume_usd").cast("double"))
    aside = (F.when(F.coalesce("is_deleted", F.lit(False)), "Invalid User")
             .when(F.col("tier") == "TIER_0", "Tier_0 User")
             .when(F.col("_v") == 0, "Non-activated User"))
    use_checkpoints(users.sparkSession)
    v = v.withColumn("_aside", aside).checkpoint()  # read once for every quartile
    rest = v.filter(F.col("_aside").isNull())
    q = exact_quantiles(rest, [], "_v", [0.25, 0.75]).select("quantiles").scalar()
    q1, q3 = q[0], q[1]
    fence = q3 + 1.5 * (q3 - q1)
    outl = rest.filter(F.col("_v") > fence)
    qo = exact_quantiles(outl, [], "_v", [0.25, 0.75]).select("quantiles").scalar()
    rest = rest.withColumn("_q1", q1).withColumn("_q3", q3).withColumn("_fence", fence) \
        .withColumn("_q1o", qo[0]).withColumn("_q3o", qo[1])
    seg = (F.when(F.col("_v") <= F.col("_q1"), "Low Value").when(F.col("_v") <= F.col("_q3"), "Middle Base")
           .when(F.col("_v") <= F.col("_fence"), "High Base").when(F.col("_v") <= F.col("_q1o"), "Slight Outlier")
           .when(F.col("_v") <= F.col("_q3o"), "Outlier Base").otherwise("Top User"))
    ranked = rest.select("user_id", "volume_usd", seg.alias("segment"))
    return v.filter(F.col("_aside").isNotNull()).select("user_id", "volume_usd", F.col("_aside").alias("segment")) \
        .unionByName(ranked)
