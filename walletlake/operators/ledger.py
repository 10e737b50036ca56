"""The customer ledger: valued transfers, postings with their operations, counterparties,
transfer-level collapse, and the second (market-rate) valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.core import money
from walletlake.operators.rates import RateBook, attach_market_rate, market_rates
from walletlake.sources.tables import (
    customer_postings, is_house, latest_card_rows, live_operations, live_rows,
)

# Currencies that also have a published market (parallel) rate series.
PARALLEL_CURRENCIES = ["NGN", "GHS"]


def classify_corridor(origin_type, destination_type, same_currency):
    """Corridor of a currency pair from the two asset types."""
    return (F.when(same_currency & (origin_type == "FIAT"), "LOCAL_FIAT")
            .when(same_currency & (origin_type == "CRYPTO"), "LOCAL_CRYPTO")
            .when(same_currency, "LOCAL_OTHER")
            .when((origin_type == "FIAT") & (destination_type == "FIAT"), "CROSS_BORDER_FIAT")
            .when(((origin_type == "CRYPTO") & destination_type.isin("CRYPTO", "FIAT"))
                  | ((destination_type == "CRYPTO") & origin_type.isin("CRYPTO", "FIAT")), "CRYPTO_TRADE")
            .otherwise("CROSS_BORDER_OTHER"))


def value_transfers(transfers: DataFrame, book: RateBook, assets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Attach origin and destination rates, USD amounts, flat-fee USD and the corridor (plus
    the transfer columns named in ``keep``).

    Each side resolves its rate on its own: the tick named by the side's rate id; else the
    tick of the side's currency nearest in the same UTC hour (tie: earlier); else the latest
    tick at or before the transfer. Unknown currencies and unresolved rates drop the row.
    """
    kinds = live_rows(assets).select("id", "type")
    t = transfers.select("id", "origin_currency", "origin_amount", "origin_rate_id",
                         "destination_currency", "destination_amount", "destination_rate_id",
                         "flat_fee_amount", "flat_fee_currency", "created_at", *keep)
    t = t.join(F.broadcast(kinds.withColumnRenamed("id", "_oc").withColumnRenamed("type", "_ot")),
               F.col("origin_currency") == F.col("_oc"))
    t = t.join(F.broadcast(kinds.withColumnRenamed("id", "_dc").withColumnRenamed("type", "_dt")),
               F.col("destination_currency") == F.col("_dc"))
    t = book.attach_by_id(t, "origin_rate_id", "_o_id")
    t = book.attach_by_id(t, "destination_rate_id", "_d_id")
    t = book.attach(t, "origin_currency", "created_at", {"_o_near": "nearest_hour", "_o_asof": "asof_strict"})
    t = book.attach(t, "destination_currency", "created_at", {"_d_near": "nearest_hour", "_d_asof": "asof_strict"})
    t = t.withColumn("origin_rate", F.coalesce("_o_id", "_o_near", "_o_asof")) \
        .withColumn("destination_rate", F.coalesce("_d_id", "_d_near", "_d_asof")) \
        .filter(F.col("origin_rate").isNotNull() & F.col("destination_rate").isNotNull())
    fee_rate = F.when(F.col("flat_fee_currency") == F.col("origin_currency"), F.col("origin_rate")) \
        .otherwise(F.col("destination_rate"))
    has_fee = F.col("flat_fee_amount").isNotNull() & (F.col("flat_fee_amount") != 0)
    return t.select(
        F.col("id").alias("transfer_id"), "origin_rate", "destination_rate",
        money(F.col("origin_amount") * F.col("origin_rate")).alias("origin_amount_usd"),
        money(F.col("destination_amount") * F.col("destination_rate")).alias("destination_amount_usd"),
        F.when(has_fee, money(F.col("flat_fee_amount") * fee_rate)).alias("flat_fee_usd"),
        classify_corridor(F.col("_ot"), F.col("_dt"),
                          F.col("origin_currency") == F.col("destination_currency")).alias("corridor"), *keep)


def claimed_journals(operations: DataFrame, transfers: DataFrame) -> DataFrame:
    """Journals some operation row claims: its own journal, or the journal of the transfer
    its ``reverse_transfer_id`` names. Deleted operation rows still claim."""
    own = operations.select(F.col("journal_id").alias("jid"))
    rev = operations.filter(F.col("reverse_transfer_id").isNotNull()) \
        .select(F.col("reverse_transfer_id").alias("_tid")).distinct()
    rev_j = transfers.join(rev, transfers["id"] == rev["_tid"], "left_semi").select(F.col("journal_id").alias("jid"))
    return own.unionByName(rev_j).filter(F.col("jid").isNotNull()).distinct()


def orphan_postings(entries: DataFrame, operations: DataFrame, transfers: DataFrame) -> DataFrame:
    """Customer postings no operation claims, typed as dead-end ledger entries."""
    posts = customer_postings(entries)
    claimed = claimed_journals(operations, transfers)
    orphans = posts.join(claimed, posts["journal_id"] == claimed["jid"], "left_anti")
    return orphans.select(
        F.col("id").alias("ledger_entry_id"), "journal_id", "user_id", "currency", "amount",
        F.col("timestamp").alias("ledger_timestamp"),
        F.lit("DEAD_END_LEDGER_ENTRY").alias("transfer_type"),
        F.lit(None).cast("decimal(18,10)").alias("ledger_rate"),
        F.lit(None).cast("decimal(18,4)").alias("ledger_amount_in_usd"))


def posting_counterparties(entries: DataFrame, journals: DataFrame,
                           journal_types=("P2P_PAYMENT", "MERCHANT_ORDER", "REVERSAL")) -> DataFrame:
    """The other customer of a payment or merchant-order journal: the previous posting by
    amount (then id), else the next. Journals hold a handful of postings, so the window
    partitions stay small."""
    posts = customer_postings(entries)
    kept = journals.filter(F.col("type").isin(*journal_types)).select(F.col("id").alias("_jid"))
    posts = posts.join(kept, posts["journal_id"] == kept["_jid"], "left_semi")
    w = Window.partitionBy("journal_id").orderBy("amount", "id")
    return posts.select(
        F.col("id").alias("ledger_entry_id"), "journal_id", "user_id", "amount",
        F.coalesce(F.lag("user_id").over(w), F.lead("user_id").over(w)).alias("counterparty_user_id"))


def collapse_transfers(entries: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per transfer that reached the ledger: sender (the user with the largest total
    debit), receiver (the largest total credit; in an exchange between currencies both are the
    same user), debit and credit totals and the posting count."""
    posts = customer_postings(entries)
    per_user = posts.groupBy("journal_id", "user_id").agg(
        F.sum(F.when(F.col("amount") < 0, F.col("amount"))).alias("_deb"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("_cred"), F.count("*").alias("_n"))
    per_j = per_user.groupBy("journal_id").agg(
        F.min(F.when(F.col("_deb") < 0, F.struct(F.col("_deb"), F.col("user_id")))).alias("_s"),
        F.min(F.when(F.col("_cred") > 0, F.struct((-F.col("_cred")).alias("_cred"), F.col("user_id")))).alias("_r"),
        F.coalesce(F.sum("_deb"), F.lit(0)).cast("decimal(18,4)").alias("debit_total"),
        F.coalesce(F.sum("_cred"), F.lit(0)).cast("decimal(18,4)").alias("credit_total"),
        F.sum("_n").alias("n_postings"))
    t = transfers.select(F.col("id").alias("transfer_id"), F.col("journal_id").alias("_tj"))
    return t.join(per_j, t["_tj"] == per_j["journal_id"]).select(
        "transfer_id", "journal_id", F.col("_s.user_id").alias("sender_user_id"),
        F.col("_r.user_id").alias("receiver_user_id"), "debit_total", "credit_total",
        F.col("n_postings").cast("bigint").alias("n_postings"))


def classify_payments(operations: DataFrame) -> DataFrame:
    """Route live payments by house-account parties; label house payouts by their note."""
    pay = live_operations(operations).filter(F.col("product") == "PAYMENT")
    from_house, to_house = is_house("user_id"), F.coalesce(is_house("counterparty_id"), F.lit(False))
    cls = (F.when(from_house & to_house, "HOUSE_TO_HOUSE").when(to_house, "TO_HOUSE")
           .when(from_house, "FROM_HOUSE").otherwise("USER_TO_USER"))
    note = F.lower(F.trim(F.coalesce("note", F.lit(""))))
    reason = (F.when(note.contains("cashback"), "CASHBACK").when(note.contains("referral"), "REFERRAL")
              .when(note.contains("activation"), "ACTIVATION").otherwise("OTHER"))
    return pay.select(F.col("id").alias("operation_id"), "user_id", "counterparty_id",
                      cls.alias("payment_class"),
                      F.when(from_house & ~to_house, reason).alias("payout_reason"))


def parallel_valuation(transfers: DataFrame, daily_rates: DataFrame, book: RateBook) -> DataFrame:
    """Second USD valuation: currencies with a market series use that day's market rate
    (NULL when the day is missing); the rest keep the official as-of valuation."""
    markets = market_rates(daily_rates)
    market_ccy = daily_rates.select(F.col("currency").alias("_mc")).distinct()
    t = transfers.select("id", "origin_currency", "origin_amount", "destination_currency",
                         "destination_amount", "created_at", F.to_date("created_at").alias("_day"))
    out = t
    for side in ("origin", "destination"):
        ccy, amt = f"{side}_currency", f"{side}_amount"
        out = out.join(F.broadcast(market_ccy.withColumnRenamed("_mc", f"_{side}_mc")),
                       F.col(ccy) == F.col(f"_{side}_mc"), "left")
        out = attach_market_rate(out, markets, ccy, "_day", f"_{side}_m")
        out = book.attach(out, ccy, "created_at", {f"_{side}_r": "asof_strict"})
        value = F.when(F.col(f"_{side}_mc").isNotNull(), F.try_divide(F.col(amt), F.col(f"_{side}_m"))) \
            .otherwise(F.col(amt) * F.col(f"_{side}_r"))
        out = out.withColumn(f"{side}_parallel_usd", money(value))
    return out.select(F.col("id").alias("transfer_id"), "origin_parallel_usd", "destination_parallel_usd")


def latest_card_transactions(cards: DataFrame) -> DataFrame:
    """Latest row per issuer transaction id with USD value and decoded clearing state."""
    rows = latest_card_rows(cards)
    return rows.select("id", "provider_transaction_id", "user_id", "card_id", "timestamp", "type",
                       "entry_type", "status", F.col("amount").cast("decimal(18,4)").alias("amount_usd"),
                       (F.col("status") == "CLEARED").alias("is_cleared"))


def cash_movements(operations: DataFrame, users: DataFrame, book: RateBook,
                   daily_rates: DataFrame) -> DataFrame:
    """Settled deposits and withdrawals with provider, user traits, the official USD value
    and the market-rate USD value for currencies with a market series."""
    ops = live_operations(operations).filter(
        F.col("product").isin("DEPOSIT", "WITHDRAWAL") & (F.col("status") == "SETTLED"))
    ops = book.usd(ops, "amount", "currency", "created_at", "amount_usd")
    ops = attach_market_rate(ops.withColumn("_day", F.to_date("created_at")), market_rates(daily_rates),
                             "currency", "_day", "_m")
    par = F.when(F.col("currency").isin(*PARALLEL_CURRENCIES), money(F.try_divide(F.col("amount"), F.col("_m")))) \
        .otherwise(F.col("amount_usd"))
    u = users.select(F.col("id").alias("_uid"), F.col("tier").alias("user_tier"),
                     F.col("primary_currency").alias("user_currency"))
    ops = ops.join(u, ops["user_id"] == u["_uid"], "left")
    return ops.select(F.col("id").alias("operation_id"), "user_id",
                      F.when(F.col("product") == "DEPOSIT", "IN").otherwise("OUT").alias("direction"),
                      "provider", "currency", "amount", "amount_usd", par.alias("parallel_usd"),
                      "user_tier", "user_currency", "created_at")


# -- the canonical ledger ------------------------------------------------------------------------

# Products whose original leg keeps only debits and whose reversal keeps only credits.
DIRECTIONAL_PRODUCTS = ["AIRTIME", "BILL", "DATA", "CARD_LOAD"]
# Products whose postings all land on the user's side as credits (loads out of a card).
CREDIT_ONLY_PRODUCTS = ["CARD_UNLOAD"]
REWARD_PRODUCTS = ["CASHBACK", "REFERRAL_BONUS"]
# Products whose counterparty is the other customer in the same journal.
COUNTERPARTY_PRODUCTS = ["PAYMENT", "ORDER", "CRYPTO_TRADE"]

LEDGER_COLUMNS = [
    "ledger_entry_id", "transfer_id", "is_original_transfer_reversed", "is_transfer_reversal",
    "transfer_type", "journal_id", "journal_type", "hlo_id", "hlo_table", "hlo_status", "corridor",
    "hlo_created_at", "hlo_updated_at", "ledger_currency", "ledger_amount", "ledger_rate",
    "ledger_amount_in_usd", "ledger_timestamp", "main_party_user_id", "counter_party_user_id",
    "activity_type",
]


def operation_legs(operations: DataFrame, transfers: DataFrame) -> DataFrame:
    """One leg per live operation for its original transfer and one for its reversal.

    Both legs carry ``is_original_transfer_reversed``; only the second is a reversal. A
    journal claimed twice keeps one leg (the original first), so every posting joins at most
    one leg.
    """
    ops = live_operations(operations)
    base = ops.select(F.col("id").alias("hlo_id"), F.col("product").alias("hlo_table"),
                      F.col("status").alias("hlo_status"), "side", F.col("created_at").alias("hlo_created_at"),
                      F.col("updated_at").alias("hlo_updated_at"), "transfer_id", "journal_id",
                      "reverse_transfer_id", F.col("reverse_transfer_id").isNotNull().alias("is_original_transfer_reversed"))
    original = base.withColumn("is_transfer_reversal", F.lit(False))
    tj = transfers.select(F.col("id").alias("_rt"), F.col("journal_id").alias("_rj"))
    reversal = base.filter(F.col("reverse_transfer_id").isNotNull()).join(tj, F.col("reverse_transfer_id") == F.col("_rt")) \
        .withColumn("transfer_id", F.col("reverse_transfer_id")).withColumn("journal_id", F.col("_rj")) \
        .drop("_rt", "_rj").withColumn("is_transfer_reversal", F.lit(True))
    legs = original.unionByName(reversal).drop("reverse_transfer_id")
    cols = [c for c in legs.columns if c != "journal_id"]
    best = F.min(F.struct(F.col("is_transfer_reversal").alias("_k"), *cols)).alias("_l")
    return legs.filter(F.col("journal_id").isNotNull()).groupBy("journal_id").agg(best) \
        .select("journal_id", *[F.col(f"_l.{c}").alias(c) for c in cols])


def _kept(amount, product, side, reversal):
    """Which postings a leg keeps: directional products keep debits on the original and
    credits on the reversal; stock trades keep the trade side (flipped on reversal)."""
    debit, credit = amount < 0, amount > 0
    directional = F.when(reversal, credit).otherwise(debit)
    stock = F.when(side == "BUY", F.when(reversal, credit).otherwise(debit)) \
        .when(side.isin("SELL", "DIVIDEND"), F.when(reversal, debit).otherwise(credit)).otherwise(F.lit(True))
    return (F.when(product.isin(*DIRECTIONAL_PRODUCTS), directional)
            .when(product.isin(*CREDIT_ONLY_PRODUCTS), credit)
            .when(product == "STOCK_TRADE", stock).otherwise(F.lit(True)))


def classify_activity(product, amount, corridor, reversal):
    """Activity label: rewards grouped, payments by direction and corridor, else the product
    (reversals marked)."""
    direction = F.when(amount < 0, F.lit("SENT")).otherwise(F.lit("RECEIVED"))
    reach = F.when(F.coalesce(corridor, F.lit("")).startswith("LOCAL"), F.lit("LOCAL")).otherwise(F.lit("CROSS_BORDER"))
    return (F.when(product.isin(*REWARD_PRODUCTS), F.lit("REWARDS"))
            .when(reversal, F.concat(product, F.lit("_REVERSAL")))
            .when(product == "PAYMENT", F.concat_ws("_", F.lit("P2P"), direction, reach))
            .otherwise(product))


# Postings per journal above which a journal is treated as heavy: its postings meet their
# claim through a broadcast instead of a journal-keyed shuffle. Heavy journals are found in a
# sample of the postings' journal ids; a journal needs a share of the sample that only a
# journal of about that size reaches, so the list of heavy journals is bounded by the sample
# size divided by that share.
HEAVY_JOURNAL_POSTINGS = 1_000_000
HEAVY_SAMPLE_FRACTION = 0.001


def build_ledger(entries: DataFrame, operations: DataFrame, transfers: DataFrame, journals: DataFrame,
                 valued: DataFrame, heavy_postings: int = HEAVY_JOURNAL_POSTINGS,
                 heavy_fraction: float = HEAVY_SAMPLE_FRACTION) -> DataFrame:
    """The canonical customer-side ledger: one USD-valued row per kept posting of a product
    leg, plus orphan postings typed as dead-end entries.

    Legs (about one per operation) are enriched with transfer rates and corridor and attached
    to every claimed journal before they meet the postings, so the largest table is scanned
    and shuffled once, on journal id: a posting whose journal nobody claims is an orphan, one
    whose journal has a leg is a ledger row, and the counterparty window reuses that
    partitioning. A journal is either unclaimed or claimed, so orphans never share a window
    partition with claimed postings.

    A journal holding more than ``heavy_postings`` postings (a bulk adjustment, say) would make
    one task of that shuffle. Such journals are spotted in a seeded ``heavy_fraction`` sample
    of the journal ids (half the expected hits suffice); their postings take their claim from
    a broadcast of those few journals and skip the shuffle. Both routes give the same rows, so
    the sample only decides where work runs, never what is counted. Only a heavy journal
    claimed by a counterparty product still needs its rows together, for the window.
    """
    legs = operation_legs(operations, transfers)
    rates = valued.select(F.col("transfer_id").alias("_vt"), "origin_rate", "destination_rate", "corridor")
    legs = legs.join(rates, legs["transfer_id"] == rates["_vt"], "left").drop("_vt").withColumn("_has_leg", F.lit(True))
    claims = claimed_journals(operations, transfers).select(F.col("jid").alias("journal_id"), F.lit(True).alias("_claimed"))
    sides = claims.join(legs, "journal_id", "left")
    jt = journals.select(F.col("id").alias("_jid"), F.col("type").alias("journal_type"))
    posts = customer_postings(entries)
    min_hits = max(1, int(heavy_postings * heavy_fraction / 2))
    heavy = posts.select(F.col("journal_id").alias("_hj")).sample(fraction=heavy_fraction, seed=17) \
        .groupBy("_hj").count().filter(F.col("count") >= min_hits).select("_hj")
    n_heavy = heavy.count()
    if n_heavy == 0:
        return _ledger_rows(posts.join(sides, "journal_id", "left"), jt)
    heavy = F.broadcast(heavy)
    normal = posts.join(heavy, F.col("journal_id") == F.col("_hj"), "left_anti").join(sides, "journal_id", "left")
    heavy_sides = F.broadcast(sides.join(heavy, F.col("journal_id") == F.col("_hj"), "left_semi"))
    heavy_types = F.broadcast(jt.join(heavy, F.col("_jid") == F.col("_hj"), "left_semi"))
    hot = posts.join(heavy, F.col("journal_id") == F.col("_hj"), "left_semi").join(heavy_sides, "journal_id", "left")
    paired = F.coalesce(F.col("hlo_table").isin(*COUNTERPARTY_PRODUCTS), F.lit(False))
    return _ledger_rows(normal, jt) \
        .unionByName(_ledger_rows(hot.filter(~paired), heavy_types, counterparty="none")) \
        .unionByName(_ledger_rows(hot.filter(paired), heavy_types, counterparty="ranged"))


def _ranged_neighbours(j: DataFrame) -> DataFrame:
    """Add ``_prev_user`` and ``_next_user``: the users of the postings just before and after
    each posting of its journal in (amount, id) order, without gathering a journal into one
    task. Rows are range partitioned by (journal, amount, id); neighbours come from inside
    each partition, and at partition edges from the last row of the nearest earlier and the
    first row of the nearest later non-empty partition (one small row per partition)."""
    r = j.repartitionByRange("journal_id", "amount", "id").withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", "journal_id").orderBy("amount", "id")
    r = r.withColumn("_lag", F.lag("user_id").over(w)).withColumn("_lead", F.lead("user_id").over(w)) \
        .withColumn("_pos_first", F.row_number().over(w) == 1) \
        .withColumn("_pos_last", F.row_number().over(w.orderBy(F.col("amount").desc(), F.col("id").desc())) == 1)
    edge = F.struct("journal_id", "amount", "id", "user_id")
    ends = r.groupBy("_pid").agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("_pid").rowsBetween(1, Window.unboundedFollowing)
    ends = ends.select("_pid", F.last("_last", True).over(before).alias("_in"),
                       F.first("_first", True).over(after).alias("_out"))
    r = r.join(F.broadcast(ends), "_pid", "left")
    carry_in = F.when(F.col("_pos_first") & (F.col("_in.journal_id") == F.col("journal_id")), F.col("_in.user_id"))
    carry_out = F.when(F.col("_pos_last") & (F.col("_out.journal_id") == F.col("journal_id")), F.col("_out.user_id"))
    return r.withColumn("_prev_user", F.coalesce("_lag", carry_in)).withColumn("_next_user", F.coalesce("_lead", carry_out)) \
        .drop("_pid", "_lag", "_lead", "_pos_first", "_pos_last", "_in", "_out")


def _ledger_rows(j: DataFrame, jt: DataFrame, counterparty: str = "window") -> DataFrame:
    """Ledger rows from postings already joined to their journal's claim and leg. The
    counterparty comes from a journal window, from range-partitioned neighbours (for very
    large journals), or is left out (``"none"``: the rows' product has no counterparty)."""
    j = j.join(jt, F.col("journal_id") == F.col("_jid"), "left")
    orphan = F.col("_claimed").isNull()
    reversal = F.coalesce(F.col("is_transfer_reversal"), F.lit(False))
    kept = _kept(F.col("amount"), F.col("hlo_table"), F.coalesce("side", F.lit("")), reversal)
    j = j.filter(orphan | (F.coalesce(F.col("_has_leg"), F.lit(False)) & kept))
    paired = F.col("hlo_table").isin(*COUNTERPARTY_PRODUCTS)
    if counterparty == "window":
        w = Window.partitionBy("journal_id").orderBy("amount", "id")
        cp = F.when(paired, F.coalesce(F.lag("user_id").over(w), F.lead("user_id").over(w)))
    elif counterparty == "ranged":
        j = _ranged_neighbours(j)
        cp = F.when(paired, F.coalesce(F.col("_prev_user"), F.col("_next_user")))
    else:
        cp = F.lit(None).cast("string")
    rate = F.when(F.col("amount") < 0, F.col("origin_rate")).otherwise(F.col("destination_rate"))
    status = F.concat_ws("_", "hlo_table", "hlo_status")
    ttype = (F.when(orphan, F.lit("DEAD_END_LEDGER_ENTRY"))
             .when(reversal, F.concat(F.col("hlo_table"), F.lit("_REVERSAL"))).otherwise(status))
    activity = F.when(orphan, F.lit("DEAD_END_LEDGER_ENTRY")).otherwise(
        classify_activity(F.col("hlo_table"), F.col("amount"), F.col("corridor"), reversal))
    return j.select(
        F.col("id").alias("ledger_entry_id"), "transfer_id",
        F.coalesce(F.col("is_original_transfer_reversed"), F.lit(False)).alias("is_original_transfer_reversed"),
        reversal.alias("is_transfer_reversal"), ttype.alias("transfer_type"), "journal_id", "journal_type", "hlo_id",
        "hlo_table", "hlo_status", "corridor", "hlo_created_at", "hlo_updated_at",
        F.col("currency").alias("ledger_currency"), F.col("amount").alias("ledger_amount"), rate.alias("ledger_rate"),
        money(F.col("amount") * rate).alias("ledger_amount_in_usd"), F.col("timestamp").alias("ledger_timestamp"),
        F.col("user_id").alias("main_party_user_id"), cp.alias("counter_party_user_id"), activity.alias("activity_type")) \
        .select(*LEDGER_COLUMNS)


# -- payment invitations ---------------------------------------------------------------------------

INVITATION_TABLE = "PAYMENT_INVITATION"
# Invitation states whose legs read as an attempt rather than a completed payment.
ATTEMPT_STATES = ["CANCELLED", "PENDING", "EXPIRED", "FAILED"]


def invitation_legs(invitations: DataFrame) -> DataFrame:
    """Hold and resolve legs of payment invitations.

    The hold leg (initial transfer) moves the sender's money into escrow. The resolve leg
    (completed transfer) releases it: to the recipient, or back to the sender when no
    recipient claimed it, in which case the resolve leg is a reversal and both legs carry
    ``is_original_transfer_reversed``.
    """
    if "note" not in invitations.columns:
        invitations = invitations.withColumn("note", F.lit(None).cast("string"))
    returned = F.col("recipient_id").isNull() & (F.col("completed_transfer_id").isNotNull()
                                                 | F.col("completed_journal_id").isNotNull())
    base = invitations.select(
        F.col("id").alias("hlo_id"), F.col("status").alias("hlo_status"), F.col("created_at").alias("hlo_created_at"),
        F.col("updated_at").alias("hlo_updated_at"), F.col("sender_id").alias("outgoing_user_id"),
        F.col("recipient_id").alias("incoming_user_id"), "recipient_matcher", "note", "initial_transfer_id",
        "initial_journal_id", "completed_transfer_id", "completed_journal_id",
        returned.alias("is_original_transfer_reversed"))
    hold = base.filter(F.col("initial_transfer_id").isNotNull()).select(
        "*", F.lit("HOLD").alias("leg"), F.col("initial_transfer_id").alias("transfer_id"),
        F.col("initial_journal_id").alias("journal_id"), F.lit(False).alias("is_transfer_reversal"))
    # Some resolutions name only their journal.
    resolve = base.filter(F.col("completed_transfer_id").isNotNull() | F.col("completed_journal_id").isNotNull()).select(
        "*", F.lit("RESOLVE").alias("leg"), F.col("completed_transfer_id").alias("transfer_id"),
        F.col("completed_journal_id").alias("journal_id"), F.col("is_original_transfer_reversed").alias("is_transfer_reversal"))
    legs = hold.unionByName(resolve)
    ttype = F.when(F.col("is_transfer_reversal"), F.lit(INVITATION_TABLE + "_REVERSAL")) \
        .otherwise(F.concat(F.lit(INVITATION_TABLE + "_"), F.col("hlo_status")))
    matcher = F.coalesce(F.col("recipient_matcher"), F.lit("an unknown recipient"))
    attempt = F.col("is_transfer_reversal") | F.col("hlo_status").isin(*ATTEMPT_STATES)
    desc = F.when(attempt, F.concat(F.lit("Attempted payment invitation to "), matcher)) \
        .when(F.col("hlo_status") == "SETTLED",
              F.concat_ws(" ", F.lit("Payment invitation to"), matcher,
                          F.when(F.trim(F.coalesce("note", F.lit(""))) != "", F.concat(F.lit("with "), F.trim("note")))))
    return legs.select("hlo_id", F.lit(INVITATION_TABLE).alias("hlo_table"), "leg", "transfer_id", "journal_id",
                       "hlo_status", "is_original_transfer_reversed", "is_transfer_reversal",
                       ttype.alias("transfer_type"), "outgoing_user_id", "incoming_user_id",
                       desc.alias("description"), "hlo_created_at", "hlo_updated_at").distinct()


def escrow_legs(invitations: DataFrame, entries: DataFrame) -> DataFrame:
    """Every invitation leg with the customer postings of its journal (one row per
    posting; a leg whose journal has not reached the ledger keeps one row with NULL
    posting columns). Postings meet the legs on journal id, which spreads evenly."""
    legs = invitation_legs(invitations)
    posts = customer_postings(entries).select(
        F.col("journal_id").alias("_pj"), F.col("id").alias("ledger_entry_id"), F.col("user_id").alias("ledger_user_id"),
        F.col("currency").alias("ledger_currency"), F.col("amount").alias("ledger_amount"),
        F.col("timestamp").alias("ledger_timestamp"))
    return legs.join(posts, legs["journal_id"] == posts["_pj"], "left").drop("_pj")
