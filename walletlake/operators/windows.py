"""Window operators written so that no window partition grows with a single hot key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.core import col

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def running_sum(df: DataFrame, keys: list[str], ts: str, value: str | Column, name: str,
                tie_cols: list[str] | None = None, bucket: Column | None = None) -> DataFrame:
    """Cumulative sum of ``value`` per ``keys`` in ``ts`` order.

    Without ``tie_cols`` rows with equal ``ts`` share one total (a RANGE frame); with them the
    order is ``ts`` then ``tie_cols`` row by row.

    Two phases keep partitions small for a key with many rows: totals per (key, day) get a
    prefix sum over the few days of each key, and only one key-day is windowed row by row.
    """
    b = bucket if bucket is not None else F.to_date(F.col(ts))
    v = col(value)
    base = df.withColumn("_rs_bucket", b).withColumn("_rs_v", v)
    day_tot = base.groupBy(*keys, "_rs_bucket").agg(F.sum("_rs_v").alias("_rs_day"))
    w_days = Window.partitionBy(*keys).orderBy("_rs_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = day_tot.withColumn("_rs_carry", F.coalesce(F.sum("_rs_day").over(w_days), F.lit(0))) \
        .drop("_rs_day")
    if tie_cols:
        w = (Window.partitionBy(*keys, "_rs_bucket").orderBy(F.col(ts), *[F.col(c) for c in tie_cols])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        w = (Window.partitionBy(*keys, "_rs_bucket").orderBy(F.col(ts))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    out = base.join(carry, [*keys, "_rs_bucket"], "left")
    out = out.withColumn(name, F.col("_rs_carry") + F.coalesce(F.sum("_rs_v").over(w), F.lit(0)))
    return out.drop("_rs_bucket", "_rs_v", "_rs_carry")


def running_max_before(df: DataFrame, keys: list[str], ts: str, value: str, name: str, tie_cols: list[str]) -> DataFrame:
    """Greatest ``value`` among the rows of the same key before each row in (ts, tie_cols) order, NULL on the key's
    first row; split by day like ``running_sum``."""
    base = df.withColumn("_rm_b", F.to_date(F.col(ts)))
    days = base.groupBy(*keys, "_rm_b").agg(F.max(value).alias("_rm_day"))
    earlier = Window.partitionBy(*keys).orderBy("_rm_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.withColumn("_rm_carry", F.max("_rm_day").over(earlier)).drop("_rm_day")
    same_day = Window.partitionBy(*keys, "_rm_b").orderBy(ts, *tie_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = base.join(carry, [*keys, "_rm_b"], "left").withColumn(name, F.greatest(F.max(value).over(same_day), "_rm_carry"))
    return out.drop("_rm_b", "_rm_carry")


def previous_row(df: DataFrame, keys: list[str], ts: str, tie_cols: list[str], name: str) -> DataFrame:
    """Add ``name`` = struct(ts, *tie_cols) of the previous row of the same key in (ts,
    tie_cols) order, NULL on the key's first row.

    Two phases, as in ``running_sum``: rows are windowed per (key, day), and the first row of
    a day takes the last row of the key's latest earlier active day, found over one row per
    active day. A key with many rows never fills one window partition.
    """
    order = F.struct(F.col(ts).alias(ts), *[F.col(c).alias(c) for c in tie_cols])
    base = df.withColumn("_pr_b", F.to_date(F.col(ts))).withColumn("_pr_o", order)
    days = base.groupBy(*keys, "_pr_b").agg(F.max("_pr_o").alias("_pr_last"))
    carry = days.withColumn("_pr_carry", F.lag("_pr_last").over(Window.partitionBy(*keys).orderBy("_pr_b"))) \
        .drop("_pr_last")
    w = Window.partitionBy(*keys, "_pr_b").orderBy(F.col(ts), *[F.col(c) for c in tie_cols])
    out = base.join(carry, [*keys, "_pr_b"], "left")
    out = out.withColumn(name, F.coalesce(F.lag("_pr_o").over(w), F.col("_pr_carry")))
    return out.drop("_pr_b", "_pr_o", "_pr_carry")


def next_row(df: DataFrame, keys: list[str], ts: str, tie_cols: list[str], name: str,
             within_days: int | None = None) -> DataFrame:
    """Add ``name`` = struct(ts, *tie_cols) of the next row of the same key in (ts, tie_cols)
    order, NULL on the key's last row; split by day like ``previous_row``.

    With ``within_days`` only a next row at most that many calendar days later is looked for
    (NULL beyond): each active day offers its first row to the days before it, an equi-join
    instead of a window over the key's days."""
    order = F.struct(F.col(ts).alias(ts), *[F.col(c).alias(c) for c in tie_cols])
    base = df.withColumn("_nr_b", F.to_date(F.col(ts))).withColumn("_nr_o", order)
    days = base.groupBy(*keys, "_nr_b").agg(F.min("_nr_o").alias("_nr_first"))
    if within_days is None:
        carry = days.withColumn("_nr_carry", F.lead("_nr_first").over(Window.partitionBy(*keys).orderBy("_nr_b"))) \
            .drop("_nr_first")
    else:
        offers = days.select(*keys, "_nr_b", "_nr_first", F.explode(F.sequence(F.lit(1), F.lit(within_days))).alias("_nr_k"))
        carry = offers.groupBy(*keys, F.date_sub("_nr_b", F.col("_nr_k")).alias("_nr_b")) \
            .agg(F.min("_nr_first").alias("_nr_carry"))
    w = Window.partitionBy(*keys, "_nr_b").orderBy(F.col(ts), *[F.col(c) for c in tie_cols])
    out = base.join(carry, [*keys, "_nr_b"], "left")
    out = out.withColumn(name, F.coalesce(F.lead("_nr_o").over(w), F.col("_nr_carry")))
    return out.drop("_nr_b", "_nr_o", "_nr_carry")


def next_matching(df: DataFrame, keys: list[str], ts: str, tie_cols: list[str], cond: Column,
                  name: str) -> DataFrame:
    """Add ``name`` = struct(ts, *tie_cols) of the earliest row of the same key with a strictly
    later ``ts`` for which ``cond`` holds (NULL when there is none).

    Two phases: a reverse window inside each (key, day) finds a match later the same day;
    otherwise the first match of the key's nearest later day with one, found over one row per
    active day.
    """
    order = F.struct(F.col(ts).alias(ts), *[F.col(c).alias(c) for c in tie_cols])
    base = df.withColumn("_nm_b", F.to_date(F.col(ts))).withColumn("_nm_m", F.when(cond, order))
    days = base.groupBy(*keys, "_nm_b").agg(F.min("_nm_m").alias("_nm_first"))
    later = Window.partitionBy(*keys).orderBy(F.col("_nm_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = days.withColumn("_nm_carry", F.min("_nm_first").over(later)).drop("_nm_first")
    neg_t = -F.unix_micros(F.col(ts))
    same_day = Window.partitionBy(*keys, "_nm_b").orderBy(neg_t).rangeBetween(Window.unboundedPreceding, -1)
    out = base.join(carry, [*keys, "_nm_b"], "left")
    out = out.withColumn(name, F.coalesce(F.min("_nm_m").over(same_day), F.col("_nm_carry")))
    return out.drop("_nm_b", "_nm_m", "_nm_carry")


def trailing_sum(df: DataFrame, keys: list[str], ts: str, value: str | Column, name: str,
                 width_micros: int) -> DataFrame:
    """Sum of ``value`` over the key's rows with time in (ts - width, ts].

    Rows are cut into blocks one window wide; each block is windowed together with a copy of
    the block before it, so a window partition never holds more than two widths of one key.
    """
    e = F.unix_micros(F.col(ts))
    blk = F.floor(e / F.lit(width_micros))
    base = df.withColumn("_tw_e", e).withColumn("_tw_v", col(value))
    own = base.withColumn("_tw_blk", blk).withColumn("_tw_own", F.lit(True))
    ctx = base.withColumn("_tw_blk", blk + 1).withColumn("_tw_own", F.lit(False))
    w = Window.partitionBy(*keys, "_tw_blk").orderBy("_tw_e").rangeBetween(-(width_micros - 1), 0)
    out = own.unionByName(ctx).withColumn(name, F.sum("_tw_v").over(w)).filter("_tw_own")
    return out.drop("_tw_e", "_tw_v", "_tw_blk", "_tw_own")


def gather_between(anchors: DataFrame, facts: DataFrame, keys: list[tuple[str, str]],
                   anchor_lo: str, anchor_hi: str, fact_ts: str, bucket_micros: int,
                   lo_inclusive: bool = True) -> DataFrame:
    """Join each anchor row to the fact rows of the same key with time in [lo, hi] (or
    (lo, hi]), as an equi-join on the key and a time bucket plus a residual filter.

    ``keys`` pairs an anchor column with a fact column. Anchors are exploded over the buckets
    their interval touches, so the join never compares an anchor with a fact far away in time.
    """
    lo_b = F.floor(F.unix_micros(F.col(anchor_lo)) / F.lit(bucket_micros))
    hi_b = F.floor(F.unix_micros(F.col(anchor_hi)) / F.lit(bucket_micros))
    a = anchors.withColumn("_gb", F.explode(F.sequence(lo_b, hi_b)))
    f = facts.withColumn("_gb", F.floor(F.unix_micros(F.col(fact_ts)) / F.lit(bucket_micros)))
    cond = [a[x] == f[y] for x, y in keys] + [a["_gb"] == f["_gb"]]
    lower = f[fact_ts] >= a[anchor_lo] if lo_inclusive else f[fact_ts] > a[anchor_lo]
    joined = a.join(f, cond, "inner").filter(lower & (f[fact_ts] <= a[anchor_hi]))
    return joined.drop(a["_gb"]).drop(f["_gb"])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key by ``order`` (ascending columns unless stated).

    Uses ``row_number() = 1``, which Spark plans with a per-partition group limit before the
    shuffle; use ``latest_by_key`` where a grouped max of a struct fits instead.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def sample_per_group(df: DataFrame, keys: list[str], k: int, seed: int, id_col: str) -> DataFrame:
    """Up to ``k`` rows per group, chosen by a seeded hash of the row id (repeatable)."""
    w = Window.partitionBy(*keys).orderBy(F.xxhash64(F.lit(seed), F.col(id_col)), F.col(id_col))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")
