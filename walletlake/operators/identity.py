"""Identity, KYC and fraud signals from identity links, users and app events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.core import minutes_between, ts_lit
from walletlake.functions.text import has_no_vowel, has_non_name_char, jaro_winkler_udf, round_half_up
from walletlake.operators.windows import running_sum, sample_per_group
from walletlake.sources.tables import live_operations, not_true

IDENTIFIER_KINDS = ["DEVICE", "INSTRUMENT", "PHONE", "EMAIL", "KYC_DOCUMENT"]


def _kind(links: DataFrame, kind: str) -> DataFrame:
    return links.filter(F.col("kind") == kind)


def active_flags(links: DataFrame, as_of: dt.datetime, require_created: bool = True) -> DataFrame:
    """FLAG rows in force at ``as_of``: not yet removed (and, by default, already created)."""
    cut = ts_lit(as_of)
    f = _kind(links, "FLAG").filter(F.col("user_id").isNotNull()
                                    & (F.col("removed_at").isNull() | (F.col("removed_at") > cut)))
    return f.filter(F.col("created_at") <= cut) if require_created else f


def active_account_flags(links: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active flag names per user, their count and whether BLOCKED is among them."""
    f = active_flags(links, as_of).groupBy("user_id").agg(
        F.array_sort(F.collect_set("value")).alias("flags"))
    return f.select("user_id", "flags", F.size("flags").cast("bigint").alias("n_flags"),
                    F.array_contains("flags", "BLOCKED").alias("is_blocked"))


def denylist_values(links: DataFrame) -> DataFrame:
    return _kind(links, "DENYLIST").filter(F.col("removed_at").isNull()) \
        .select(F.col("value").alias("_deny")).distinct()


def denylist_hits(links: DataFrame) -> DataFrame:
    """Distinct (user, kind, value) identifiers equal to a live denylist entry."""
    ids = links.filter(F.col("kind").isin(*IDENTIFIER_KINDS) & F.col("user_id").isNotNull())
    deny = denylist_values(links)
    return ids.join(deny, ids["value"] == deny["_deny"], "left_semi") \
        .select("user_id", "kind", "value").distinct()


def invalid_users(users: DataFrame, links: DataFrame, operations: DataFrame,
                  as_of: dt.datetime, grace_days: int = 28) -> DataFrame:
    """Users judged invalid, with their reasons in a fixed order joined by commas."""
    cut = ts_lit(as_of)
    u = users.filter(~F.coalesce("is_internal", F.lit(False)) & not_true("is_deleted")) \
        .select(F.col("id").alias("user_id"), "created_at")
    flagged = active_flags(links, as_of, require_created=False).select("user_id").distinct() \
        .withColumn("_flagged", F.lit(True))
    invitees = _kind(links, "REFERRAL").select(F.col("other_user_id").alias("user_id")).distinct() \
        .withColumn("_invitee", F.lit(True))
    settled = live_operations(operations).filter(F.col("status") == "SETTLED") \
        .select(F.col("user_id").alias("_ou"), F.col("created_at").alias("_oc"))
    grace = F.expr(f"INTERVAL {grace_days} DAYS")
    late = u.join(settled, (u["user_id"] == settled["_ou"]) & (settled["_oc"] >= u["created_at"] + grace),
                  "left_semi").select("user_id").withColumn("_late", F.lit(True))
    j = u.join(flagged, "user_id", "left").join(invitees, "user_id", "left").join(late, "user_id", "left")
    reasons = F.concat_ws(",", F.array_compact(F.array(
        F.when(F.col("_flagged") & F.col("_invitee"), F.lit("FLAGGED_INVITEE")),
        F.when(F.col("_flagged"), F.lit("FLAGGED")),
        F.when((F.col("created_at") + grace <= cut) & F.col("_late").isNull(),
               F.lit("NO_ACTIVITY_AFTER_DAY_28")))))
    return j.select("user_id", reasons.alias("reasons")).filter(F.col("reasons") != "")


def referral_farm_invitees(links: DataFrame, keep_first: int = 3) -> DataFrame:
    """Settled invitees beyond the ``keep_first`` earliest of one referrer on one device."""
    refs = _kind(links, "REFERRAL").filter(F.col("status") == "SETTLED").groupBy(
        F.col("user_id").alias("referrer_id"), F.col("other_user_id").alias("invitee_id")
    ).agg(F.min("created_at").alias("_ref_at"))
    devices = _kind(links, "DEVICE").select(F.col("user_id").alias("invitee_id"),
                                            F.col("value").alias("device_id")).distinct()
    j = refs.join(devices, "invitee_id")
    # The position in (time, invitee) order is a running count split by day, so a farm with
    # a huge number of invitees on one device is still spread over many window partitions.
    j = running_sum(j, ["referrer_id", "device_id"], "_ref_at", F.lit(1), "rank", tie_cols=["invitee_id"])
    return j.filter(F.col("rank") > keep_first) \
        .select("referrer_id", "device_id", "invitee_id", F.col("rank").cast("int"))


def referrer_ip_clusters(links: DataFrame) -> DataFrame:
    """Each referrer's largest group of invitees sharing one IP (tie: smallest IP)."""
    refs = _kind(links, "REFERRAL").select(F.col("user_id").alias("referrer_id"),
                                           F.col("other_user_id").alias("invitee_id"))
    ips = _kind(links, "IP").select(F.col("user_id").alias("invitee_id"), F.col("value").alias("ip"))
    per_ip = refs.join(ips, "invitee_id").groupBy("referrer_id", "ip").agg(
        F.count_distinct("invitee_id").alias("n"))
    best = per_ip.groupBy("referrer_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "ip")).alias("_b"))
    return best.select("referrer_id", F.col("_b.ip").alias("cluster_ip"),
                       (-F.col("_b.neg")).cast("bigint").alias("largest_cluster"))


def shared_identifiers(links: DataFrame, kinds=("DEVICE", "INSTRUMENT"), crowd: int = 1000) -> DataFrame:
    """Users sharing a device or instrument with others: how many others and how many of
    their values are shared.

    A user holding one shared value gets its count from that value's holder count. For users of several, co-holders
    are paired only on values with up to ``crowd`` holders. Users of more crowded values are grouped by the set of
    crowded values that they hold, and whole groups are counted: two users meet in a crowd if
    their groups have a value in common. Pairs of users who do are left out, so nobody counts twice.
    """
    ids = links.filter(F.col("kind").isin(*kinds) & F.col("user_id").isNotNull()) \
        .select("user_id", "kind", "value").distinct()
    holders = ids.groupBy("kind", "value").agg(F.count("*").alias("_h")).filter(F.col("_h") > 1)
    shared = ids.join(holders, ["kind", "value"])
    crowded = F.col("_h") > crowd
    users = shared.groupBy("user_id", "kind").agg(F.count("*").alias("n_shared_values"), F.sum(F.col("_h") - 1).alias("_single"),
                                                  F.array_sort(F.collect_list(F.when(crowded, F.col("value")))).alias("_crowds"))
    groups = users.filter(F.size("_crowds") > 0).groupBy("kind", "_crowds").agg(F.count("*").alias("_members"))
    by_value = groups.select("kind", F.col("_crowds").alias("_theirs"), "_members", F.explode("_crowds").alias("value"))
    met = groups.select("kind", "_crowds", F.explode("_crowds").alias("value")).join(by_value, ["kind", "value"]) \
        .select("kind", "_crowds", "_theirs", "_members").distinct().groupBy("kind", "_crowds").agg((F.sum("_members") - 1).alias("_in_crowds"))

    small = shared.filter(~crowded).select("user_id", "kind", "value").join(users, ["user_id", "kind"])
    others = small.select("kind", "value", F.col("user_id").alias("_other"), F.col("_crowds").alias("_theirs"))
    pairs = small.filter("n_shared_values > 1").join(others, ["kind", "value"]).filter((F.col("_other") != F.col("user_id")) & ~F.arrays_overlap("_crowds", "_theirs"))
    paired = pairs.groupBy("user_id", "kind").agg(F.count_distinct("_other").alias("_paired"))
    out = users.join(met, ["kind", "_crowds"], "left").join(paired, ["user_id", "kind"], "left")
    several = F.coalesce("_in_crowds", F.lit(0)) + F.coalesce("_paired", F.lit(0))
    return out.select("user_id", "kind", F.when(F.col("n_shared_values") == 1, F.col("_single")).otherwise(several).cast("bigint").alias("n_other_users"),
                      F.col("n_shared_values").cast("bigint").alias("n_shared_values"))


def latest_selfie_match(links: DataFrame) -> DataFrame:
    """Latest SELFIE_MATCH per user (tie: higher score, then smaller id)."""
    m = _kind(links, "SELFIE_MATCH")
    best = m.groupBy("user_id").agg(F.max(F.struct(
        "created_at", "score", (-F.col("id")).alias("_nid"), "other_user_id")).alias("_m"))
    return best.select("user_id", F.col("_m.other_user_id").alias("matched_user_id"),
                       F.col("_m.score").alias("score"), F.col("_m.created_at").alias("matched_at"))


def selfie_match_flags(links: DataFrame, threshold: float = 0.92) -> DataFrame:
    """Users whose latest selfie match scores at least ``threshold`` against another user."""
    return latest_selfie_match(links).filter(F.col("score") >= threshold)


def selfie_review_queue(links: DataFrame, users: DataFrame, high: float = 0.92, low: float = 0.88,
                        per_day: int = 10, seed: int = 17) -> DataFrame:
    """Every pair above ``high`` plus up to ``per_day`` seeded random pairs a day in
    [``low``, ``high``], where the matched user signed up first."""
    m = _kind(links, "SELFIE_MATCH")
    pairs = m.groupBy("user_id", "other_user_id").agg(
        F.max(F.struct("created_at", "score")).alias("_m"))
    pairs = pairs.select("user_id", "other_user_id", F.col("_m.created_at").alias("created_at"),
                         F.col("_m.score").alias("score"))
    uc = users.select(F.col("id").alias("_uid"), F.col("created_at").alias("_u_at"))
    oc = users.select(F.col("id").alias("_oid"), F.col("created_at").alias("_o_at"))
    pairs = pairs.join(uc, pairs["user_id"] == uc["_uid"]).join(oc, pairs["other_user_id"] == oc["_oid"]) \
        .filter(F.col("_o_at") < F.col("_u_at")).withColumn("day", F.to_date("created_at"))
    hi = pairs.filter(F.col("score") > high).withColumn("reason", F.lit("HIGH"))
    band = pairs.filter(F.col("score").between(low, high)) \
        .withColumn("_pair", F.concat_ws("|", "user_id", "other_user_id"))
    sampled = sample_per_group(band, ["day"], per_day, seed, "_pair").withColumn("reason", F.lit("SAMPLED"))
    cols = ["user_id", "other_user_id", "day", "score", "reason"]
    return hi.select(*cols).unionByName(sampled.select(*cols))


def lookalike_handles(users: DataFrame, threshold: int = 70) -> DataFrame:
    """Similarity of each handle to the previous user's handle in (first, last, id) order.

    The global "previous row" is found without a single-partition window: rows are range
    partitioned by the sort key, the lag is taken inside each partition, and the first row of
    each partition takes the last row of the nearest earlier non-empty partition.
    """
    u = users.filter(F.col("tag").isNotNull()).select(
        F.col("id").alias("user_id"), "first_name", "last_name", F.lower("tag").alias("_tag"))
    order = [F.col("first_name").asc_nulls_first(), F.col("last_name").asc_nulls_first(), F.col("user_id").asc()]
    ranged = u.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(*order)
    lagged = ranged.withColumn("_prev", F.lag(F.struct("user_id", "_tag")).over(w))
    key = F.struct(F.col("first_name").isNotNull(), "first_name", F.col("last_name").isNotNull(),
                   "last_name", "user_id")
    tails = ranged.groupBy("_pid").agg(F.max(F.struct(key.alias("k"), F.struct("user_id", "_tag").alias("row"))).alias("_t"))
    tw = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("_pid", F.last(F.col("_t.row"), True).over(tw).alias("_carry"))
    j = lagged.join(F.broadcast(carry), "_pid", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    j = j.withColumn("_p", prev).filter(F.col("_p").isNotNull())
    sim = round_half_up(F.lit(100.0) * jaro_winkler_udf(F.col("_tag"), F.col("_p._tag"))).cast("int")
    return j.select("user_id", F.col("_p.user_id").alias("previous_user_id"), sim.alias("similarity")) \
        .withColumn("is_lookalike", F.col("similarity") > threshold)


def identity_quality(users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Gibberish names, implausible birth dates and missing profile fields per user."""
    u = users.filter(~F.coalesce("is_internal", F.lit(False)))
    fn, ln = F.trim("first_name"), F.trim("last_name")
    def bad(n):
        return n.isNull() | (n == "") | has_no_vowel(n) | has_non_name_char(n)
    gib = bad(fn) | bad(ln) | F.coalesce(F.lower(fn) == F.lower(ln), F.lit(False))
    adult = F.add_months(F.lit(as_of.date()), -18 * 12)
    birth = F.coalesce((F.col("birth_date") < F.lit(dt.date(1920, 1, 1))) | (F.col("birth_date") > adult), F.lit(False))
    missing = sum(F.col(c).isNull().cast("int") for c in ["tag", "primary_currency", "birth_date"])
    return u.select(F.col("id").alias("user_id"), F.coalesce(gib, F.lit(True)).alias("is_gibberish_name"),
                    birth.alias("is_implausible_birth_date"), missing.cast("int").alias("n_missing"))


def verification_state(users: DataFrame, links: DataFrame) -> DataFrame:
    """One evidence row per user: documents, highest selfie score and denylist hit."""
    docs = _kind(links, "KYC_DOCUMENT").groupBy("user_id").agg(
        F.count("*").alias("n_documents"),
        F.count(F.when(F.col("status") == "ACCEPTED", 1)).alias("n_accepted"),
        F.min("created_at").alias("first_submitted_at"))
    selfie = _kind(links, "SELFIE_MATCH").groupBy("user_id").agg(F.max("score").alias("highest_selfie_score"))
    hits = denylist_hits(links).select("user_id").distinct().withColumn("_hit", F.lit(True))
    u = users.select(F.col("id").alias("user_id"), "tier")
    j = u.join(docs, "user_id", "left").join(selfie, "user_id", "left").join(hits, "user_id", "left")
    return j.select("user_id", "tier", F.coalesce("n_documents", F.lit(0)).cast("bigint").alias("n_documents"),
                    F.coalesce("n_accepted", F.lit(0)).cast("bigint").alias("n_accepted"),
                    "first_submitted_at", "highest_selfie_score",
                    F.coalesce("_hit", F.lit(False)).alias("is_denylisted"))


KYC_STEPS = [("signup_started", "started_at", "STARTED"), ("signup_completed", "completed_at", "COMPLETED"),
             ("kyc_document_submitted", "document_at", "DOCUMENT"), ("selfie_submitted", "selfie_at", "SELFIE")]


def kyc_funnel(events: DataFrame) -> DataFrame:
    """First time of each onboarding step per user, the furthest stage and step gaps."""
    e = events.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(*[s for s, _, _ in KYC_STEPS]))
    agg = e.groupBy("user_id").agg(*[F.min(F.when(F.col("event_type") == s, F.col("client_event_time"))).alias(c)
                                     for s, c, _ in KYC_STEPS])
    stage = F.lit(None).cast("string")
    for _, c, label in KYC_STEPS:
        stage = F.when(F.col(c).isNotNull(), F.lit(label)).otherwise(stage)
    return agg.select("user_id", *[c for _, c, _ in KYC_STEPS], stage.alias("stage"),
                      minutes_between("started_at", "completed_at").alias("minutes_to_complete"),
                      minutes_between("completed_at", "document_at").alias("minutes_to_document"))


def rejection_reasons(links: DataFrame, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Document rejection reasons of the last ``months`` ranked by distinct documents."""
    cut = ts_lit(as_of)
    start = F.add_months(cut, -months).cast("timestamp")
    d = _kind(links, "KYC_DOCUMENT").filter((F.col("status") == "REJECTED") & (F.col("created_at") >= start)
                                            & (F.col("created_at") < cut))
    reason = F.when(F.instr("detail", "|") > 0, F.expr("substr(detail, instr(detail, '|') + 1)"))
    d = d.withColumn("reason", reason).filter(F.col("reason").isNotNull() & (F.col("reason") != ""))
    agg = d.groupBy("reason").agg(F.count_distinct("value").alias("n_documents"))
    return agg.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("n_documents").desc())).cast("int"))


# Review level of each watchlist match status; statuses not listed map to OTHER.
WATCHLIST_LEVELS = {
    "TIER_1": ["POTENTIAL_MATCH"],
    "TIER_3": ["POTENTIAL_MATCH_ESCALATED", "FURTHER_INVESTIGATION_REQUIRED"],
    "COMPLETED": ["TRUE_MATCH_BLOCKED", "TRUE_MATCH_ALLOWED", "NO_MATCH"],
    "MLRO": ["TRUE_MATCH_RECOMMEND_ALLOW", "TRUE_MATCH_RECOMMEND_BLOCK"],
}


def watchlist_queue(matches: DataFrame, users: DataFrame, links: DataFrame,
                    assignments: DataFrame | None = None) -> DataFrame:
    """Watchlist review queue: each distinct match of a user holding an accepted identity
    document, its review level, the user's total match count, tier and names, the accepted
    document's type and the user's latest watchlist assignment.

    Counts and the latest assignment are grouped per user before they join back, so a user
    with many matches costs one row per side instead of a user-wide window.
    """
    level = F.lit("OTHER")
    for name, statuses in reversed(list(WATCHLIST_LEVELS.items())):
        level = F.when(F.col("status").isin(*statuses), F.lit(name)).otherwise(level)
    docs = _kind(links, "KYC_DOCUMENT").filter((F.col("status") == "ACCEPTED") & F.col("user_id").isNotNull())
    docs = docs.groupBy("user_id").agg(F.max(F.struct("created_at", "id", F.split("detail", r"\|")[0].alias("t")))
                                       .alias("_d")).select("user_id", F.col("_d.t").alias("document_type"))
    m = matches.filter(F.col("user_id").isNotNull())
    counts = m.groupBy("user_id").agg(F.count("id").alias("num_total_alerts"))
    u = users.select(F.col("id").alias("user_id"), F.col("tier").alias("user_tier"), "first_name", "last_name",
                     F.col("birth_date").alias("date_of_birth"))
    j = m.select("user_id", "status", "watchlist", "match_type").distinct() \
        .join(docs, "user_id").join(counts, "user_id").join(u, "user_id", "left")
    cols = ["admin_id", "assigned_at", "analyst_email", "analyst_level"]
    if assignments is not None:
        a = assignments.filter((F.col("type") == "WATCHLIST") & F.col("user_id").isNotNull())
        a = a.groupBy("user_id").agg(F.max(F.struct("assigned_at", "admin_id", "analyst_email", "analyst_level"))
                                     .alias("_a")).select("user_id", *[F.col(f"_a.{c}").alias(c) for c in cols])
        j = j.join(a.withColumn("_assigned", F.lit(True)), "user_id", "left")
    else:
        j = j.select("*", F.lit(None).cast("string").alias("admin_id"), F.lit(None).cast("timestamp").alias("assigned_at"),
                     F.lit(None).cast("string").alias("analyst_email"), F.lit(None).cast("string").alias("analyst_level"),
                     F.lit(None).cast("boolean").alias("_assigned"))
    return j.select("user_id", "status", "watchlist", "match_type", "user_tier", "first_name", "last_name",
                    "date_of_birth", "document_type", F.coalesce("_assigned", F.lit(False)).alias("is_assigned_alert"),
                    "num_total_alerts", level.alias("watchlist_alert_level"), *cols)
