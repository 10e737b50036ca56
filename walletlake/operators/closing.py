"""What finance needs to close a period: checks of the books, money owed to customers, restated
months, opening balances, dated commissions and payouts to fund in advance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletlake.functions.core import date_lit, json_str, money
from walletlake.operators import balances
from walletlake.operators.finance import settled_unreversed
from walletlake.operators.rates import RateBook
from walletlake.sources.tables import HOUSE_PREFIX, is_true, live_operations, live_rows, not_true

# Commission on data bundles in percent: (network, rate, first day, last day), both days included.
DATED_RATES = [
    ("net_a", 3.0, dt.date(2024, 1, 1), dt.date(2024, 3, 31)),
    ("net_a", 3.5, dt.date(2024, 4, 1), dt.date(2024, 12, 31)),
    ("net_b", 4.0, dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
    ("net_c", 2.5, dt.date(2024, 2, 1), dt.date(2024, 12, 31)),
]
RECEIVE_ONLY = ["DEPOSIT", "CARD_UNLOAD", "CASHBACK", "REFERRAL_BONUS"]


def dated_rates(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(DATED_RATES if rows is None else rows, "rate_network string, rate_pct double, first_day date, last_day date")


def dated_commissions(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Commission on settled, unreversed data bundles at the rate in force on the day of purchase; rate and
    commission are NULL where none was."""
    data = settled_unreversed(operations).filter(F.col("product") == "DATA") \
        .select("id", json_str("details", "network").alias("network"), "currency", "amount", F.to_date("created_at").alias("day"))
    in_force = (F.col("network") == F.col("rate_network")) & F.col("day").between(F.col("first_day"), F.col("last_day"))
    return data.join(rates, in_force, "left").select(
        F.col("id").alias("operation_id"), "network", "currency", "amount", "rate_pct",
        money(F.col("amount") * F.col("rate_pct").cast("decimal(9,4)") / 100).alias("commission"))


def card_fees(cards: DataFrame) -> DataFrame:
    """Cleared fees charged to card users; each row is a fee of its own."""
    return cards.filter((F.col("type") == "FEE") & (F.col("entry_type") == "DEBIT") & (F.col("status") == "CLEARED"))


def card_fee_revenue(cards: DataFrame, book: RateBook) -> DataFrame:
    """Every cleared card fee charged to a user, in the form of the other revenue streams."""
    return book.usd(card_fees(cards), "amount", "currency", "timestamp", "net_usd").select(
        F.col("id").alias("transaction_id"), F.lit("CARD_PROCESSING_FEES").alias("stream"), F.col("user_id").alias("monetised_user_id"),
        "currency", F.col("amount").alias("gross"), F.lit(0).cast("decimal(18,4)").alias("discount"), F.col("amount").alias("net"), "net_usd")


def quarterly_balances(entries: DataFrame, users: DataFrame, links: DataFrame, book: RateBook, first: dt.date, last: dt.date) -> DataFrame:
    """Opening USD balance at each quarter start of users who aren't staff and carry no open flag."""
    flagged = links.filter((F.col("kind") == "FLAG") & F.col("removed_at").isNull()).select(F.col("user_id").alias("id"))
    clean = users.filter(~F.col("is_admin")).join(flagged, "id", "left_anti")
    opening = balances.period_balances(entries, clean, book, first, last)
    return opening.filter(F.month("month_start") % 3 == 1).withColumnRenamed("month_start", "quarter_start")


def prefunding_peaks(operations: DataFrame) -> DataFrame:
    """Per provider and currency, the days with the greatest net payout; days that tie are all kept."""
    moves = live_operations(operations).filter(
        F.col("product").isin("DEPOSIT", "WITHDRAWAL") & (F.col("status") == "SETTLED") & F.col("provider").isNotNull())
    out = F.when(F.col("product") == "WITHDRAWAL", F.col("amount")).otherwise(-F.col("amount"))
    days = moves.groupBy("provider", "currency", F.to_date("created_at").alias("day")).agg(
        F.sum(out).cast("decimal(18,4)").alias("net_payout"), F.count("*").alias("n_operations"))
    peak = F.max("net_payout").over(Window.partitionBy("provider", "currency"))
    return days.withColumn("_peak", peak).filter((F.col("net_payout") == F.col("_peak")) & (F.col("_peak") > 0)).drop("_peak")


def unbalanced_journals(entries: DataFrame, journals: DataFrame) -> DataFrame:
    """Journals in one currency whose postings don't cancel out."""
    sums = live_rows(entries).groupBy("journal_id").agg(
        F.min("currency").alias("currency"), F.max("currency").alias("_last"), F.sum("amount").cast("decimal(18,4)").alias("imbalance"),
        F.count("*").alias("n_postings")).filter((F.col("currency") == F.col("_last")) & (F.col("imbalance") != 0))
    types = journals.select(F.col("id").alias("journal_id"), F.col("type").alias("journal_type"))
    return sums.join(types, "journal_id", "left").select("journal_id", "journal_type", "currency", "imbalance", "n_postings")


def monthly_restatement(operations: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Settled totals per month, product and currency as they stood when the month was closed and as they
    stand now. An operation's few versions are gathered in one row, so one shuffle serves both."""
    share = F.when((F.col("status") == "SETTLED") & not_true("is_deleted"), F.col("amount")).otherwise(F.lit(0)).cast("decimal(18,4)")
    latest = lambda c: F.max_by(c, "updated_at").alias(c)
    per_id = operations.withColumn("share", share).groupBy("id").agg(
        latest("created_at"), latest("product"), latest("currency"), latest("share"), F.collect_set(F.struct("updated_at", "share")).alias("versions"))
    month = F.trunc(F.to_date("created_at"), "month")
    close = F.to_timestamp(F.add_months(month, 1))
    at_close = F.coalesce(F.array_max(F.filter("versions", lambda v: v["updated_at"] < close))["share"], F.lit(0))
    rows = per_id.select(month.alias("month"), "product", "currency", "share", at_close.cast("decimal(18,4)").alias("closed"))
    total = lambda c: F.sum(c).cast("decimal(18,4)")
    return rows.filter(F.col("month").between(date_lit(first), date_lit(last))).groupBy("month", "product", "currency").agg(
        total("closed").alias("total_at_close"), total("share").alias("total_now"), total(F.col("share") - F.col("closed")).alias("difference"),
        F.count_if(F.col("share") != F.col("closed")).alias("n_changed"))


def daily_customer_funds(entries: DataFrame, book: RateBook, last: dt.date) -> DataFrame:
    """Money owed to customers at the end of each day and currency, up to ``last``.

    A customer's balance changes only on days with postings. Each such day yields the change of what the
    customer is owed and overdrawn by; these changes are summed per day, and running sums over the
    days of a currency give the totals, without a row for every customer and day.
    """
    posts = entries.filter(not_true("is_deleted") & ~F.col("user_id").startswith(HOUSE_PREFIX)).withColumn("day", F.to_date("timestamp"))
    daily = posts.filter(F.col("day") <= date_lit(last)).groupBy("currency", "user_id", "day").agg(F.sum("amount").alias("net"))
    balance = F.sum("net").over(Window.partitionBy("currency", "user_id").orderBy("day"))
    moves = daily.withColumn("now", balance).withColumn("was", F.col("now") - F.col("net"))
    zero = F.lit(0).cast("decimal(38,4)")
    change = lambda of: of(F.col("now")) - of(F.col("was"))
    days = moves.groupBy("currency", "day").agg(
        F.sum(change(lambda b: F.greatest(b, zero))).alias("owed"), F.sum(change(lambda b: F.least(b, zero))).alias("overdrawn"),
        F.sum(change(lambda b: (b > 0).cast("long"))).alias("n_customers"))
    spine = days.groupBy("currency").agg(F.explode(F.sequence(F.min("day"), date_lit(last))).alias("day"))
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = lambda c, kind: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias(c)
    funds = spine.join(days, ["currency", "day"], "left").select("day", "currency", run("owed", "decimal(38,4)"), run("overdrawn", "decimal(38,4)"), run("n_customers", "long"))
    night = F.to_timestamp(F.date_add("day", 1)) - F.expr("INTERVAL 1 MICROSECOND")
    return book.attach(funds.withColumn("_night", night), "currency", "_night", {"_rate": "asof"}).select(
        "day", "currency", "owed", "overdrawn", "n_customers", (F.col("owed").cast("double") * F.col("_rate").cast("double")).alias("owed_usd"))


def customer_funds_rollforward(entries: DataFrame, journals: DataFrame, book: RateBook, first: dt.date, last: dt.date) -> DataFrame:
    """How customer funds got from the opening to the closing balance of every month from ``first`` to ``last``, per currency.

    Lines are OPENING, the movements by journal type (UNKNOWN where the journal is missing), REVALUATION (what changing rates
    added) and CLOSING, which is the next month's OPENING; in local currency and in USD the others add up to CLOSING. Balances
    take the last rate before the month begins or ends, movements that of their own time. Postings are summed per journal
    before journals are looked up, so one with very many postings stays a few rows.
    """
    posts = entries.filter(not_true("is_deleted") & ~F.col("user_id").startswith(HOUSE_PREFIX) & (F.to_date("timestamp") < F.add_months(date_lit(last), 1)))
    posts = book.usd(posts, "amount", "currency", "timestamp", "usd")
    month = F.greatest(F.trunc("timestamp", "month"), F.add_months(date_lit(first), -1)).alias("month")  # all earlier ones as one
    sums = [F.sum("amount").cast("decimal(38,4)").alias("amount"), F.sum("usd").cast("decimal(38,4)").alias("amount_usd")]
    per_journal = posts.groupBy("journal_id", "currency", month).agg(*sums)
    typed = per_journal.join(journals.select(F.col("id").alias("journal_id"), "type"), "journal_id", "left")
    moves = typed.groupBy("currency", "month", F.coalesce("type", F.lit("UNKNOWN")).alias("line")).agg(F.sum("amount").cast("decimal(38,4)").alias("amount"), F.sum("amount_usd").cast("decimal(38,4)").alias("amount_usd"))

    months = moves.groupBy("currency", "month").agg(*[F.sum(c).alias(c) for c in ("amount", "amount_usd")])
    spine = months.groupBy("currency").agg(F.explode(F.sequence(F.min("month"), date_lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    grid = spine.join(months, ["currency", "month"], "left").withColumn("closing", F.sum("amount").over(so_far).cast("decimal(22,4)"))
    before = F.expr("INTERVAL 1 MICROSECOND")
    grid = book.attach(grid.withColumn("_end", F.to_timestamp(F.add_months("month", 1)) - before), "currency", "_end", {"_rate": "asof"})
    grid = book.attach(grid.withColumn("_start", F.to_timestamp("month") - before), "currency", "_start", {"_old": "asof"})
    opening = F.coalesce(F.lag("closing").over(Window.partitionBy("currency").orderBy("month")), F.lit(0)).cast("decimal(22,4)")
    value = lambda balance, rate: F.round(F.col(balance) * F.col(rate), 4).cast("decimal(38,4)")
    grid = grid.withColumn("opening", opening).withColumn("_o", value("opening", "_old")).withColumn("_c", value("closing", "_rate"))
    moved = F.when(F.col("amount").isNull(), 0).otherwise(F.col("amount_usd"))
    line = lambda name, amount, usd: F.struct(F.lit(name).alias("line"), amount.cast("decimal(38,4)").alias("amount"), usd.cast("decimal(38,4)").alias("amount_usd"))
    standing = grid.select("currency", "month", F.inline(F.array(
        line("OPENING", F.col("opening"), F.col("_o")), line("CLOSING", F.col("closing"), F.col("_c")), line("REVALUATION", F.lit(0), F.col("_c") - F.col("_o") - moved))))
    return standing.unionByName(moves).filter(F.col("month") >= date_lit(first)).select("month", "currency", "line", "amount", "amount_usd")


def transfer_overview(transfers: DataFrame, operations: DataFrame, users: DataFrame, book: RateBook) -> DataFrame:
    """One row per transfer with its operation, both parties and their tiers, and USD values."""
    live = live_operations(operations).select("id", "product", "side", "user_id", "counterparty_id", "transfer_id", "reverse_transfer_id")
    details = [F.col("id").alias("operation_id"), "product", "side", "user_id", "counterparty_id", F.col("reverse_transfer_id").isNotNull().alias("reversed")]
    named = live.select(F.col("transfer_id").alias("_t"), F.struct(F.lit(False).alias("is_reversal"), *details).alias("op")).union(
        live.select(F.col("reverse_transfer_id"), F.struct(F.lit(True).alias("is_reversal"), *details)))
    named = named.filter(F.col("_t").isNotNull()).groupBy("_t").agg(F.min("op").alias("op"))
    t = transfers.join(named, F.col("id") == F.col("_t"), "left").select("*", "op.*")
    only_receives = F.col("product").isin(*RECEIVE_ONLY) | ((F.col("product") == "STOCK_TRADE") & F.coalesce(F.col("side").isin("SELL", "DIVIDEND"), F.lit(False)))
    payer = F.when(~only_receives, F.col("user_id"))
    payee = F.when(F.col("product").isin("PAYMENT", "ORDER"), F.col("counterparty_id")).when(only_receives | (F.col("product") == "CRYPTO_TRADE"), F.col("user_id"))
    back = F.coalesce("is_reversal", F.lit(False))
    t = t.withColumns({"sender_id": F.when(back, payee).otherwise(payer), "receiver_id": F.when(back, payer).otherwise(payee)})
    for party in ("sender", "receiver"):
        t = t.join(users.select(F.col("id").alias(f"{party}_id"), F.col("tier").alias(f"{party}_tier")), f"{party}_id", "left")
    for side in ("origin", "destination"):
        t = book.usd(t, f"{side}_amount", f"{side}_currency", "created_at", f"{side}_amount_usd")
    return t.select(F.col("id").alias("transfer_id"), "operation_id", "product", "status", back.alias("is_reversal"),
                    (~back & F.coalesce("reversed", F.lit(False))).alias("is_reversed"), "sender_id", "sender_tier", "receiver_id", "receiver_tier",
                    "origin_currency", "origin_amount", "origin_amount_usd", "destination_currency", "destination_amount", "destination_amount_usd", "created_at")


def daily_acquisition_report(records: DataFrame, operations: DataFrame, users: DataFrame, book: RateBook, first: dt.date, last: dt.date) -> DataFrame:
    """Ad and referral spend of each day beside its signups and how many of them ever transacted or deposited."""
    day = lambda c: F.to_date(c).alias("day")
    ads = records.filter(F.col("kind") == "COST").groupBy(day("occurred_at")).agg(F.sum("cost_usd").alias("ads"))
    bonus = live_operations(operations).filter((F.col("product") == "REFERRAL_BONUS") & (F.col("status") == "SETTLED"))
    referral = book.usd(bonus, "amount", "currency", "created_at", "usd").groupBy(day("created_at")).agg(F.sum("usd").alias("referral"))
    settled = settled_unreversed(operations).filter(~F.col("product").isin("CASHBACK", "REFERRAL_BONUS"))
    active = settled.select("product", F.explode(F.array("user_id", "counterparty_id")).alias("id"), F.col("user_id").alias("_own")) \
        .groupBy("id").agg(F.lit(True).alias("transacted"), F.max((F.col("product") == "DEPOSIT") & (F.col("id") == F.col("_own"))).alias("deposited"))
    people = users.filter(~is_true("is_internal") & ~is_true("is_admin")).select("id", day("created_at"))
    signups = people.join(active, "id", "left").groupBy("day").agg(
        F.count("*").alias("signups"), F.count_if("transacted").alias("n_transacted"), F.count_if("deposited").alias("n_deposited"))
    days = records.sparkSession.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day"))
    usd = lambda *c: sum((F.coalesce(x, F.lit(0)) for x in c), F.lit(0)).cast("decimal(18,4)")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return days.join(ads, "day", "left").join(referral, "day", "left").join(signups, "day", "left").select(
        "day", usd("ads").alias("ad_spend_usd"), usd("referral").alias("referral_spend_usd"), usd("ads", "referral").alias("total_spend_usd"),
        count("signups"), count("n_transacted"), count("n_deposited"))


def crypto_rollout_buckets(operations: DataFrame, users: DataFrame) -> DataFrame:
    """A percentile from 0.01 to 1 for every user who traded crypto, from a hash of the id alone, so that nobody
    changes group as users join."""
    traders = live_operations(operations).filter((F.col("product") == "CRYPTO_TRADE") & F.col("status").isin("SETTLED", "REVERSED")).select(F.col("user_id").alias("id"))
    return users.join(traders, "id", "left_semi").select(
        F.col("id").alias("user_id"), "primary_currency", ((F.pmod(F.xxhash64("id"), F.lit(100)) + 1) / 100.0).cast("double").alias("percentile"))
