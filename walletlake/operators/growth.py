"""Growth, retention and audience jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.core import month_start, row_digest, ts_lit
from walletlake.llm.frames import stored
from walletlake.operators.finance import HIGH_VALUE_SEGMENTS
from walletlake.operators.rates import RateBook
from walletlake.operators.windows import MICROS_PER_DAY, sample_per_group
from walletlake.sources.tables import HOUSE_PREFIX, latest_card_rows, live_operations, not_true, settled_payments


def _external(users: DataFrame) -> DataFrame:
    return users.filter(~F.coalesce("is_internal", F.lit(False)))


def _age(start: str, end: str, period_days: int):
    """Whole fixed-length periods from ``start`` to ``end``."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(period_days * MICROS_PER_DAY)).cast("int")


def product_use(operations: DataFrame) -> DataFrame:
    """(user, product, created_at) of live settled operations."""
    return live_operations(operations).filter(F.col("status") == "SETTLED") \
        .select("user_id", "product", "created_at")


def cohort_retention(users: DataFrame, operations: DataFrame, as_of: dt.datetime,
                     period_days: int = 30) -> DataFrame:
    """Monthly signup cohorts by primary currency: size and active users at each age in
    fixed periods, zero-filled up to the cohort's age at ``as_of``.

    Cohorts are counted first and only then expanded over ages, so the grid has one row per
    cohort and age rather than per user.
    """
    u = _external(users).select(F.col("id").alias("user_id"), "created_at",
                                month_start("created_at").alias("cohort_month"),
                                F.col("primary_currency").alias("currency"))
    sizes = u.groupBy("cohort_month", "currency").agg(F.count("*").alias("cohort_size"))
    cut = ts_lit(as_of)
    grid = sizes.withColumn("age", F.explode(F.sequence(
        F.lit(0), F.floor((F.unix_micros(cut) - F.unix_micros(F.to_timestamp("cohort_month")))
                          / F.lit(period_days * MICROS_PER_DAY)).cast("int"))))
    use = product_use(operations).select(F.col("user_id").alias("_uid"), F.col("created_at").alias("_at"))
    act = u.join(use, u["user_id"] == use["_uid"]).filter(F.col("_at") >= F.col("created_at")) \
        .withColumn("age", _age("created_at", "_at", period_days)) \
        .groupBy("cohort_month", "currency", "age").agg(F.count_distinct("user_id").alias("active_users"))
    j = grid.join(act, (grid["cohort_month"] == act["cohort_month"]) & grid["currency"].eqNullSafe(act["currency"])
                  & (grid["age"] == act["age"]), "left")
    return j.select(grid["cohort_month"], grid["currency"], grid["age"], "cohort_size",
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"))


def retention_by_activity(users: DataFrame, operations: DataFrame, period_days: int = 30) -> DataFrame:
    """Per product: among users who ever used it, how many used it at each age since signup."""
    u = _external(users).select(F.col("id").alias("user_id"), "created_at",
                                month_start("created_at").alias("cohort_month"))
    use = product_use(operations).select(F.col("user_id").alias("_uid"), "product", F.col("created_at").alias("_at"))
    j = u.join(use, u["user_id"] == use["_uid"])
    sizes = j.select("product", "cohort_month", "user_id").distinct() \
        .groupBy("product", "cohort_month").agg(F.count("*").alias("cohort_size"))
    act = j.filter(F.col("_at") >= F.col("created_at")).withColumn("age", _age("created_at", "_at", period_days)) \
        .groupBy("product", "cohort_month", "age").agg(F.count_distinct("user_id").alias("active_users"))
    return act.join(sizes, ["product", "cohort_month"]).select(
        "product", "cohort_month", "age", "cohort_size", "active_users")


def app_retention(users: DataFrame, events: DataFrame, months: int = 12) -> DataFrame:
    """Per user, 1 when the app was used in calendar month K after the signup month."""
    u = _external(users).select(F.col("id").alias("user_id"), month_start("created_at").alias("signup_month"))
    use = events.filter(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_uid"), month_start("client_event_time").alias("_m")).distinct()
    j = u.join(use, u["user_id"] == use["_uid"], "left").withColumn(
        "_k", F.months_between("_m", "signup_month").cast("int"))
    aggs = [F.max(F.when(F.col("_k") == k, 1).otherwise(0)).cast("int").alias(f"m{k}") for k in range(1, months + 1)]
    return j.groupBy("user_id", "signup_month").agg(*aggs)


def referral_graph_edges(users: DataFrame, links: DataFrame) -> DataFrame:
    """Referral edges (latest row per pair) with both signup times, referrer totals and
    settled siblings."""
    e = links.filter(F.col("kind") == "REFERRAL").groupBy(
        F.col("user_id").alias("referrer_id"), F.col("other_user_id").alias("invitee_id")).agg(
        F.max(F.struct("created_at", "id", "status")).alias("_e")).select(
        "referrer_id", "invitee_id", F.col("_e.status").alias("status"))
    per_ref = e.groupBy("referrer_id").agg(F.count("*").alias("n_referrer_invites"),
                                           F.count(F.when(F.col("status") == "SETTLED", 1)).alias("_settled"))
    uc = users.select(F.col("id").alias("_u"), F.col("created_at").alias("_c"))
    j = e.join(per_ref, "referrer_id") \
        .join(uc.withColumnRenamed("_u", "_ru").withColumnRenamed("_c", "referrer_created_at"),
              F.col("referrer_id") == F.col("_ru"), "left") \
        .join(uc.withColumnRenamed("_u", "_iu").withColumnRenamed("_c", "invitee_created_at"),
              F.col("invitee_id") == F.col("_iu"), "left")
    sib = F.col("_settled") - F.when(F.col("status") == "SETTLED", 1).otherwise(0)
    return j.select("referrer_id", "invitee_id", "status", "referrer_created_at", "invitee_created_at",
                    "n_referrer_invites", sib.cast("bigint").alias("settled_siblings"))


def event_rollup_hourly(events: DataFrame) -> DataFrame:
    """Hourly event counts by type, normalised OS and app version (exact copies once).

    Copies are recognised by a digest of the whole row, so the de-duplication shuffles the
    grouping columns and 32 bytes per event instead of whole events with their payloads."""
    e = events.select(F.date_trunc("hour", "client_event_time").alias("hour"), "event_type",
                      F.lower(F.trim("os_name")).alias("os"), "app_version", "user_id",
                      row_digest(events.columns).alias("_row")).distinct()
    return e.groupBy("hour", "event_type", "os", "app_version").agg(
        F.count("*").alias("n_events"), F.count_distinct("user_id").alias("n_users"))


def base_members(users: DataFrame) -> DataFrame:
    """Members of the base campaign segment: external, not deleted, with a currency."""
    return _external(users).filter(not_true("is_deleted") & F.col("primary_currency").isNotNull()) \
        .select(F.col("id").alias("user_id"), F.col("primary_currency").alias("currency"), "created_at")


def _users_of(operations: DataFrame, products, as_sender: bool = True) -> DataFrame:
    return product_use(operations).filter(F.col("product").isin(*products))


def activation_audience(users: DataFrame, operations: DataFrame, as_of: dt.datetime,
                        product: str = "CARD_LOAD", short_window_currencies=("NGN", "UGX"),
                        short_days: int = 7, long_days: int = 30) -> DataFrame:
    """Recent base members (7 days for some currencies, 30 otherwise) who never used the
    product."""
    cut = ts_lit(as_of)
    m = base_members(users)
    days = F.when(F.col("currency").isin(*short_window_currencies), short_days).otherwise(long_days)
    m = m.filter((F.col("created_at") >= cut - F.make_dt_interval(days=days)) & (F.col("created_at") < cut))
    used = _users_of(operations, [product]).select(F.col("user_id").alias("_u")).distinct()
    return m.join(used, m["user_id"] == used["_u"], "left_anti").select("user_id", "currency")


def reactivation_audience(users: DataFrame, operations: DataFrame, as_of: dt.datetime,
                          product: str = "PAYMENT", days: int = 60) -> DataFrame:
    """Base members older than ``days`` with no use of the product as sender in the last
    ``days``."""
    cut = ts_lit(as_of)
    start = cut - F.expr(f"INTERVAL {days} DAYS")
    m = base_members(users).filter(F.col("created_at") < start)
    recent = _users_of(operations, [product]).filter((F.col("created_at") >= start) & (F.col("created_at") < cut)) \
        .select(F.col("user_id").alias("_u")).distinct()
    return m.join(recent, m["user_id"] == recent["_u"], "left_anti").select("user_id", "currency")


def cross_sell_audience(users: DataFrame, operations: DataFrame, segments: DataFrame,
                        product: str = "STOCK_TRADE") -> DataFrame:
    """High-value base members who never used the product."""
    m = base_members(users)
    hv = segments.filter(F.col("segment").isin(*HIGH_VALUE_SEGMENTS)).select(F.col("user_id").alias("_s"), "segment")
    used = _users_of(operations, [product]).select(F.col("user_id").alias("_u")).distinct()
    return m.join(hv, m["user_id"] == hv["_s"]).join(used, m["user_id"] == used["_u"], "left_anti") \
        .select("user_id", "currency", "segment")


def rollout_percentiles(users: DataFrame) -> DataFrame:
    """Stable rollout percentile in (0, 1] by signup position.

    Positions come from per-hour counts with a prefix sum over the (few) hours plus a row
    number inside each hour, so no window spans the whole user table.
    """
    u = _external(users).select(F.col("id").alias("user_id"), "created_at",
                                F.date_trunc("hour", "created_at").alias("_h"))
    per_h = u.groupBy("_h").agg(F.count("*").alias("_n"))
    w_all = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_h.withColumn("_off", F.coalesce(F.sum("_n").over(w_all), F.lit(0)))
    total = per_h.agg(F.sum("_n")).scalar()
    w = Window.partitionBy("_h").orderBy("created_at", "user_id")
    j = u.withColumn("_rn", F.row_number().over(w)).join(offsets.select("_h", "_off"), "_h")
    return j.select("user_id", ((F.col("_off") + F.col("_rn")) / total).cast("double").alias("percentile"))


def reportable_users(users: DataFrame, operations: DataFrame, transfers: DataFrame, links: DataFrame) -> DataFrame:
    """Clean users who are monetised or have three or more settled operations, with
    product-use flags."""
    open_flag = links.filter((F.col("kind") == "FLAG") & F.col("removed_at").isNull()).select(
        F.col("user_id").alias("_f")).distinct()
    clean = _external(users).filter(not_true("is_deleted")).select(F.col("id").alias("user_id"))
    clean = clean.join(open_flag, clean["user_id"] == open_flag["_f"], "left_anti")
    s = live_operations(operations).filter((F.col("status") == "SETTLED") & F.col("reverse_transfer_id").isNull())
    fees = transfers.select(F.col("id").alias("_tid"),
                            ((F.coalesce("flat_fee_amount", F.lit(0)) > 0)
                             | (F.coalesce("exchange_rate_fee_percentage", F.lit(0)) > 0)).alias("_fee"))
    s = s.join(fees, s["transfer_id"] == fees["_tid"], "left")
    agg = s.groupBy("user_id").agg(
        F.count("*").alias("n_settled"), F.coalesce(F.max("_fee"), F.lit(False)).alias("is_monetised"),
        *[F.max(F.col("product") == p).alias(n) for p, n in
          [("PAYMENT", "used_payments"), ("CARD_LOAD", "used_cards"), ("STOCK_TRADE", "used_stocks"),
           ("CRYPTO_TRADE", "used_crypto")]])
    out = clean.join(agg, "user_id").filter(F.col("is_monetised") | (F.col("n_settled") >= 3))
    return out.select("user_id", "n_settled", "is_monetised", "used_payments", "used_cards", "used_stocks", "used_crypto")


def adoption_impact(operations: DataFrame) -> DataFrame:
    """For stock traders: trade count and other settled activity strictly before and after
    the first trade."""
    s = live_operations(operations).filter(F.col("status") == "SETTLED")
    first = s.filter(F.col("product") == "STOCK_TRADE").groupBy("user_id").agg(
        F.min("created_at").alias("first_trade_at"), F.count("*").alias("n_trades"))
    j = s.join(first, "user_id")
    other = F.col("product") != "STOCK_TRADE"
    agg = j.groupBy("user_id", "first_trade_at", "n_trades").agg(
        F.count(F.when(other & (F.col("created_at") < F.col("first_trade_at")), 1)).alias("other_before"),
        F.count(F.when(other & (F.col("created_at") > F.col("first_trade_at")), 1)).alias("other_after"))
    return agg


def active_transactors(operations: DataFrame, users: DataFrame, cards: DataFrame) -> DataFrame:
    """Monthly activity per user from payments (local or cross-border by the parties'
    primary currencies) and cleared card spend."""
    pay = settled_payments(operations)
    pc = users.select(F.col("id").alias("_u"), F.col("primary_currency").alias("_pc"))
    pay = pay.join(pc.withColumnRenamed("_u", "_su").withColumnRenamed("_pc", "_spc"), F.col("user_id") == F.col("_su"), "left") \
        .join(pc.withColumnRenamed("_u", "_ru").withColumnRenamed("_pc", "_rpc"), F.col("counterparty_id") == F.col("_ru"), "left")
    local = F.coalesce(F.col("_spc") == F.col("_rpc"), F.lit(False))
    pay = pay.select("user_id", "counterparty_id", month_start("created_at").alias("month"), local.alias("_local"))
    sides = pay.select("user_id", "month", "_local").unionByName(
        pay.filter(F.col("counterparty_id").isNotNull()).select(F.col("counterparty_id").alias("user_id"), "month", "_local"))
    sides = sides.select("user_id", "month", F.when(F.col("_local"), 1).otherwise(0).alias("_l"),
                         F.when(F.col("_local"), 0).otherwise(1).alias("_x"), F.lit(0).alias("_c"))
    spend = latest_card_rows(cards).filter((F.col("type") == "SPEND") & (F.col("status") == "CLEARED")) \
        .select("user_id", month_start("timestamp").alias("month"), F.lit(0).alias("_l"), F.lit(0).alias("_x"),
                F.lit(1).alias("_c"))
    return sides.unionByName(spend).groupBy("user_id", "month").agg(
        F.sum("_l").cast("bigint").alias("n_local"), F.sum("_x").cast("bigint").alias("n_cross_border"),
        F.sum("_c").cast("bigint").alias("n_card_spend"))


def daily_review_sample(operations: DataFrame, book: RateBook, floor_usd: float = 500,
                        per_day: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``per_day`` seeded random settled payments of at least ``floor_usd`` per day."""
    pay = book.usd(settled_payments(operations), "amount", "currency", "created_at", "amount_usd")
    cand = pay.filter(F.col("amount_usd") >= floor_usd).withColumn("day", F.to_date("created_at"))
    return sample_per_group(cand, ["day"], per_day, seed, "id").select(
        F.col("id").alias("operation_id"), "day", "amount_usd")


def volume_quantile_grid(operations: DataFrame, book: RateBook, levels: int = 200,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate USD amount quantiles at ``levels`` evenly spaced ranks per product, from
    one mergeable sketch per product instead of one query per level."""
    ops = live_operations(operations).filter(F.col("status") == "SETTLED")
    ops = book.usd(ops, "amount", "currency", "created_at", "usd").filter(F.col("usd").isNotNull())
    ps = F.array(*[F.lit(i / levels) for i in range(levels)])
    q = ops.groupBy("product").agg(F.percentile_approx(F.col("usd").cast("double"), ps, accuracy).alias("_q"))
    return q.select("product", F.posexplode("_q").alias("i", "value")).select(
        "product", F.col("i").cast("int"), (F.col("i") / F.lit(float(levels))).alias("p"), F.col("value").cast("double"))


def calendar(days: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """One row per day between the earliest and latest ``day`` of ``days`` (a date column),
    with week, month, quarter and year parts (day of week: Sunday 0 .. Saturday 6; weeks
    start on Monday) and, when ``holidays`` (date, market, name) is given, the markets that
    close that day. The span is one aggregate row, so the day sequence is as long as the
    time covered, not as large as the data."""
    span = days.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).filter(F.col("_lo").isNotNull())
    d = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    out = d.select(
        "date", (F.dayofweek("date") - 1).alias("day_of_week"), F.date_format("date", "EEEE").alias("day_name"),
        F.dayofmonth("date").alias("day_of_month"), F.dayofyear("date").alias("day_of_year"),
        F.weekofyear("date").alias("week_of_year"), F.to_date(F.date_trunc("week", "date")).alias("week_start"),
        F.month("date").alias("month"), F.date_format("date", "MMMM").alias("month_name"),
        F.trunc("date", "month").alias("month_start"), F.last_day("date").alias("month_end"),
        F.quarter("date").alias("quarter"), F.year("date").alias("year"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"))
    if holidays is None:
        return out.withColumn("holiday_markets", F.array().cast("array<string>"))
    closed = holidays.groupBy(F.col("date").alias("_hd")).agg(F.array_sort(F.collect_set("market")).alias("_m"))
    out = out.join(closed, F.col("date") == F.col("_hd"), "left")
    return out.withColumn("holiday_markets", F.coalesce("_m", F.array().cast("array<string>"))).drop("_hd", "_m")


# Cohort periods and the days of one step of age in each.
GRANULARITIES = {"WEEK": 7, "MONTH": 30, "QUARTER": 90}
TRAITS = ["is_admin", "is_internal", "is_business", "is_deleted", "is_blocked", "is_valid", "primary_currency", "tier", "acquisition"]


def retention_by_traits(users: DataFrame, dimension: DataFrame, invalid: DataFrame, operations: DataFrame, margins: DataFrame,
                        as_of: dt.datetime) -> DataFrame:
    """Weekly, monthly and quarterly signup cohorts by user traits: size, active users at each age, and their margin.

    ``dimension`` is the user dimension, ``invalid`` names users judged invalid, ``margins`` holds ``user_id`` and ``margin_usd``. Users are
    active through settled operations not reversed, on either side, from signup until ``as_of``. All granularities come
    from one pass over users and one over their activity: a user's active ages are made distinct first, then both are
    rolled up together, so that no join has to match traits that may be NULL.
    """
    cut = ts_lit(as_of)
    marks = dimension.select("user_id", "acquisition", "is_blocked", "is_deleted")
    u = users.filter(F.col("created_at") < cut).withColumnRenamed("id", "user_id").drop("is_deleted").join(marks, "user_id")
    u = u.join(invalid.select("user_id", F.lit(False).alias("_ok")), "user_id", "left").join(margins, "user_id", "left")
    u = u.select("user_id", "created_at", F.coalesce("_ok", F.lit(True)).alias("is_valid"), F.coalesce(F.col("margin_usd").cast("double"), F.lit(0.0)).alias("margin"),
                 *[t for t in TRAITS if t != "is_valid"])
    u = stored(u, "cohort-users")  # read three times below, while margins are costly to find
    steps = F.explode(F.array(*[F.struct(F.lit(g).alias("granularity"), F.to_date(F.date_trunc(g, "created_at")).alias("cohort"), F.lit(days).alias("days"))
                                for g, days in GRANULARITIES.items()]))
    age = lambda start, end: F.floor((F.unix_micros(end) - F.unix_micros(start)) / (F.col("days") * MICROS_PER_DAY)).cast("int")

    group = ["granularity", "cohort", *TRAITS]
    sizes = u.withColumn("_s", steps).select("*", "_s.*").groupBy(*group, "days").agg(F.count("*").alias("size"), F.sum("margin").alias("margin"))
    sizes = sizes.withColumn("age", F.explode(F.sequence(F.lit(0), age(F.to_timestamp("cohort"), cut)))).select(*group, "age", "size", "margin", F.lit(0).alias("active"), F.lit(0.0).alias("active_margin"))

    settled = live_operations(operations).filter((F.col("status") == "SETTLED") & F.col("reverse_transfer_id").isNull() & (F.col("updated_at") < cut))
    seen = settled.select(F.explode(F.array_distinct(F.array("user_id", "counterparty_id"))).alias("user_id"), "updated_at").filter("user_id IS NOT NULL")
    ages = seen.join(u.select("user_id", "created_at"), "user_id").filter("updated_at >= created_at").withColumn("_s", steps).select("*", "_s.*")
    ages = ages.select("user_id", "granularity", "cohort", age("created_at", "updated_at").alias("age")).distinct()
    active = ages.join(u, "user_id").groupBy(*group, "age").agg(F.count("*").alias("active"), F.sum("margin").alias("active_margin"))
    rows = sizes.unionByName(active.withColumns({"size": F.lit(0), "margin": F.lit(0.0)})).groupBy(*group, "age").agg(
        F.sum("size").alias("cohort_size"), F.sum("active").alias("active_users"), F.sum("margin").alias("margin_usd"), F.sum("active_margin").alias("active_margin_usd"))
    return rows.select(*group, "age", "cohort_size", "active_users", "margin_usd", "active_margin_usd")


def referral_graph_nodes(users: DataFrame, dimension: DataFrame, links: DataFrame, operations: DataFrame, volume: DataFrame, book: RateBook) -> DataFrame:
    """Everyone who referred or was referred, house accounts aside: names, the referral bonuses paid to them, their lifetime
    volume (``volume``), and whether their selfie resembled another user's. What a user never had is 0."""
    referrals = links.filter("kind = 'REFERRAL'")
    nodes = referrals.select(F.explode(F.array("user_id", "other_user_id")).alias("id")).distinct()
    u = users.filter(~F.col("id").startswith(HOUSE_PREFIX)).join(nodes, "id", "left_semi").select(F.col("id").alias("user_id"), "primary_currency", "created_at")
    bonuses = live_operations(operations).filter("product = 'REFERRAL_BONUS' AND status = 'SETTLED' AND reverse_transfer_id IS NULL")
    bonuses = book.usd(bonuses, "amount", "currency", "created_at", "usd").groupBy("user_id").agg(F.count("*").alias("n_payouts"), F.sum("usd").alias("payout_usd"))
    similar = links.filter("kind = 'SELFIE_MATCH' AND user_id IS NOT NULL").select("user_id", F.lit(True).alias("has_similar_selfie")).distinct()
    for side in (dimension.select("user_id", "first_name", "last_name"), bonuses, volume, similar):
        u = u.join(side, "user_id", "left")
    amount = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(18,4)").alias(c)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return u.select("user_id", "first_name", "last_name", "primary_currency", "created_at", count("n_payouts"), *map(amount, ["payout_usd", "total_usd", "reward_usd", "non_reward_usd"]),
                    count("n_journals"), F.coalesce("has_similar_selfie", F.lit(False)).alias("has_similar_selfie"))


# 2 to this power of counters in each sketch of distinct users: a standard error of 0.8 percent.
SKETCH_SIZE = 14


def hourly_user_sketches(events: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct users of every hour and event type, and the latest upload it has seen."""
    known = events.filter(F.col("user_id").isNotNull() & F.col("client_event_time").isNotNull())
    return known.groupBy(F.date_trunc("hour", "client_event_time").alias("hour"), "event_type").agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"), F.max("server_upload_time").alias("uploaded"))


def merge_user_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per hour and event type. Events that went into several sketches count once."""
    return sketches.groupBy("hour", "event_type").agg(F.hll_union_agg("users").alias("users"), F.max("uploaded").alias("uploaded"))


def active_users_by_span(sketches: DataFrame) -> DataFrame:
    """Distinct users per UTC day, week from Monday and month, for each event type and (type NULL) for all together, estimated
    from hourly sketches."""
    spans = F.explode(F.array(*[F.struct(F.lit(s).alias("span"), F.to_date(F.date_trunc(s, "hour")).alias("first_day")) for s in ("DAY", "WEEK", "MONTH")]))
    types = F.explode(F.array_distinct(F.array("event_type", F.lit(None))))
    rows = sketches.select("users", "hour", types.alias("event_type")).select("users", "event_type", spans.alias("s"))
    return rows.groupBy("s.span", "s.first_day", "event_type").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("n_users")) \
        .select("span", "first_day", "event_type", "n_users")
