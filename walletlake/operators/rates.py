"""Exchange-rate lookups: the rate in force at an instant, the nearest tick in the same hour,
a tick by id, the latest tick overall and the day's market (parallel) rate.

Design: a per-currency window over every fact row would put all rows of a busy currency into
one task. Instead the ticks are folded into one row per (currency, UTC hour) holding that
hour's ticks (sorted) and the last tick before the hour. A fact row joins that table on
(currency, hour) and picks its rate with array functions, so the lookup is an equi-join that
partitions as finely as the facts do.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.core import col, money

# Rows of a rate table that may be broadcast (about 100 bytes a row plus the hour's ticks).
BROADCAST_ROWS = 500_000

_ids = itertools.count()


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side whose row count has been measured and is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


class RateBook:
    """Official FX ticks: ``rate`` is USD per unit, so USD = amount x rate."""

    def __init__(self, ticks: DataFrame, broadcast_rows: int = BROADCAST_ROWS):
        t = ticks.select(F.col("id").alias("tid"), F.col("currency").alias("cur"),
                         F.col("rate"), F.col("timestamp").alias("ts"))
        self.ticks = t
        self.broadcast_rows = broadcast_rows
        tick = F.struct("ts", "tid", "rate")
        self.bounds = t.groupBy("cur").agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
        per_hour = t.groupBy("cur", F.date_trunc("hour", "ts").alias("hour")).agg(
            F.array_sort(F.collect_list(tick)).alias("ticks"))
        spine = self.bounds.select(
            "cur", F.explode(F.sequence(F.date_trunc("hour", "first.ts"),
                                        F.date_trunc("hour", "last.ts"),
                                        F.expr("INTERVAL 1 HOUR"))).alias("hour"))
        carry_w = Window.partitionBy("cur").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        self.hours = (spine.join(per_hour, ["cur", "hour"], "left")
                      .withColumn("carry", F.last(F.try_element_at("ticks", F.lit(-1)), True).over(carry_w)))
        self._hour_rows: int | None = None
        self._tick_rows: int | None = None
        self._bound_rows: int | None = None

    # -- sizes, measured once per book ------------------------------------------------------
    # The hour and tick tables derive from fixed reference data and feed every valuation in
    # a job, so they are kept in executor memory once; the size check materialises them.
    # A lost executor simply recomputes its share from the lineage.
    def _hours_side(self) -> DataFrame:
        if self._hour_rows is None:
            self.hours = self.hours.persist()
            self._hour_rows = self.hours.count()
        return self.hours  # its rows hold any number of ticks; Spark broadcasts it only by measured bytes

    def _bounds_side(self) -> DataFrame:
        if self._bound_rows is None:
            self.bounds = self.bounds.persist()
            self._bound_rows = self.bounds.count()
        return broadcast_if_small(self.bounds, self._bound_rows, self.broadcast_rows)

    def _ticks_side(self) -> DataFrame:
        if self._tick_rows is None:
            self.ticks = self.ticks.persist()
            self._tick_rows = self.ticks.count()
        return broadcast_if_small(self.ticks, self._tick_rows, self.broadcast_rows)

    # -- lookups ----------------------------------------------------------------------------
    def attach(self, df: DataFrame, currency: str | Column, ts: str | Column | None,
               outputs: dict[str, str]) -> DataFrame:
        """Add rate columns named by ``outputs`` ({name: mode}). Modes:

        - ``asof``: latest tick at or before ``ts``; the earliest tick when none is earlier;
          NULL for a currency without ticks.
        - ``asof_strict``: latest tick at or before ``ts``, else NULL.
        - ``nearest_hour``: tick in the same UTC clock hour nearest to ``ts`` (tie: the
          earlier), else NULL.
        - ``latest``: the latest tick of the currency overall.
        """
        p = f"_rb{next(_ids)}_"
        cur = col(currency)
        t = col(ts) if ts is not None else None
        bounds = self._bounds_side().select(F.col("cur").alias(p + "cur"),
                                            F.col("first").alias(p + "first"),
                                            F.col("last").alias(p + "last"))
        out = df.join(bounds, cur == F.col(p + "cur"), "left")
        needs_hours = any(m != "latest" for m in outputs.values())
        if needs_hours:
            hour = F.date_trunc("hour", t)
            key = F.least(F.greatest(hour, F.date_trunc("hour", F.col(p + "first.ts"))),
                          F.date_trunc("hour", F.col(p + "last.ts")))
            out = out.withColumn(p + "key", key)
            hours = self._hours_side().select(F.col("cur").alias(p + "hcur"),
                                              F.col("hour").alias(p + "hour"),
                                              F.col("ticks").alias(p + "ticks"),
                                              F.col("carry").alias(p + "carry"))
            out = out.join(hours, (F.col(p + "cur") == F.col(p + "hcur"))
                           & (F.col(p + "key") == F.col(p + "hour")), "left")
            before = F.try_element_at(F.filter(F.col(p + "ticks"), lambda x: x["ts"] <= t), F.lit(-1))
            same_hour = F.col(p + "key") == F.date_trunc("hour", t)
            nearest = F.try_element_at(F.array_sort(F.transform(
                F.col(p + "ticks"),
                lambda x: F.struct(F.abs(F.unix_micros(x["ts"]) - F.unix_micros(t)).alias("d"),
                                   x["ts"].alias("ts"), x["rate"].alias("rate")))), F.lit(1))
        exprs = {}
        for name, mode in outputs.items():
            if mode == "asof":
                exprs[name] = F.coalesce(before["rate"], F.col(p + "carry.rate"), F.col(p + "first.rate"))
            elif mode == "asof_strict":
                exprs[name] = F.coalesce(before["rate"], F.col(p + "carry.rate"))
            elif mode == "nearest_hour":
                exprs[name] = F.when(same_hour, nearest["rate"])
            elif mode == "latest":
                exprs[name] = F.col(p + "last.rate")
            else:
                raise ValueError(f"unknown rate mode {mode!r}")
        out = out.withColumns(exprs)
        return out.drop(*[c for c in out.columns if c.startswith(p)])

    def attach_by_id(self, df: DataFrame, rate_id: str | Column, name: str) -> DataFrame:
        """Add the rate of the tick whose id equals ``rate_id`` (NULL when unknown)."""
        p = f"_rb{next(_ids)}_"
        ticks = self._ticks_side().select(F.col("tid").alias(p + "tid"), F.col("rate").alias(name))
        return df.join(ticks, col(rate_id) == F.col(p + "tid"), "left").drop(p + "tid")

    def usd(self, df: DataFrame, amount: str | Column, currency: str | Column,
            ts: str | Column, name: str, rate_name: str | None = None) -> DataFrame:
        """Add ``name`` = amount x the as-of rate at ``ts``, rounded half-up to 4 places."""
        r = rate_name or f"_{name}_rate"
        out = self.attach(df, currency, ts, {r: "asof"})
        out = out.withColumn(name, money(col(amount) * F.col(r)))
        return out if rate_name else out.drop(r)


def market_rates(daily_rates: DataFrame) -> DataFrame:
    """Published market rate per (currency, date): the row with the latest ``published_at``.
    Market rates are units per USD, so USD = amount / rate."""
    best = F.max(F.struct("published_at", "rate")).alias("_b")
    return (daily_rates.groupBy("currency", "rate_date").agg(best)
            .select("currency", "rate_date", F.col("_b.rate").alias("rate")))


def attach_market_rate(df: DataFrame, markets: DataFrame, currency: str | Column,
                       day: str | Column, name: str, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Add the market rate of (currency, day); one row per currency-day, size-checked."""
    p = f"_mr{next(_ids)}_"
    side = markets.select(F.col("currency").alias(p + "c"), F.col("rate_date").alias(p + "d"),
                          F.col("rate").alias(name))
    side = broadcast_if_small(side, side.count(), limit)
    out = df.join(side, (col(currency) == F.col(p + "c")) & (col(day) == F.col(p + "d")), "left")
    return out.drop(p + "c", p + "d")
